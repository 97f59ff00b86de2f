"""Data-accuracy review: repeated ledger rows and their removal.

Two rows are copies when all 14 columns are equal, NULL equal to NULL and text
compared exactly. Rows are exchanged first and then grouped, about TASK_ROWS in
a task, so a task's memory does not grow with the ledger. Rows with very many
copies are counted where they are read instead, so even a group of copies holding
a third of the ledger collapses to one row per task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.schema import LEDGER_COLUMNS


# Ledger rows that one task groups.
TASK_ROWS = 250_000
# Rows are counted in this many buckets by their hash. A bucket far above the others holds a row with many copies.
BUCKETS = 10_000


def count_copies(stops: DataFrame) -> DataFrame:
    """Each distinct row of the ledger once, with ``copies``, the number of its members."""
    stops = stops.select(*LEDGER_COLUMNS)
    bucket = F.pmod(F.xxhash64(*LEDGER_COLUMNS), F.lit(BUCKETS))
    sizes = dict(map(tuple, stops.groupBy(bucket.alias("bucket")).count().collect()))
    total = sum(sizes.values())
    large = [b for b, rows in sizes.items() if rows >= max(TASK_ROWS, 10 * total // BUCKETS)]

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*LEDGER_COLUMNS).agg(F.count("*").alias("copies"))

    tasks = total // TASK_ROWS + 1
    if not large:
        return counted(stops.repartition(tasks, *LEDGER_COLUMNS))
    return counted(stops.filter(~bucket.isin(large)).repartition(tasks, *LEDGER_COLUMNS)).union(counted(stops.filter(bucket.isin(large))))


def find_repeated_stops(stops: DataFrame) -> DataFrame:
    """One row per set of copies with at least two members, with ``copies``."""
    return count_copies(stops).filter(F.col("copies") >= 2)


FIND_REPEATED_STOPS_SQL = f"""
SELECT {", ".join(LEDGER_COLUMNS)}, count(*) AS copies
FROM traffic_stops GROUP BY ALL HAVING count(*) >= 2
"""


def dedupe_stop_ledger(stops: DataFrame) -> DataFrame:
    """The ledger with each distinct row kept once; values, types and NULLs unchanged."""
    return count_copies(stops).drop("copies")


def write_deduped_ledger(stops: DataFrame, path: str) -> DataFrame:
    """Store the deduplicated ledger at ``path`` and read it back."""
    dedupe_stop_ledger(stops).write.mode("errorifexists").parquet(path)
    return stops.sparkSession.read.parquet(path)


DEDUPE_STOP_LEDGER_SQL = """
SELECT DISTINCT * FROM traffic_stops
"""
