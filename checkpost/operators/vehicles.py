"""Vehicle histories, plate lookups, distinct-vehicle estimates and suspect alerts.

Plates are typed inconsistently, so vehicles are matched on a ``vehicle_key``:
the plate with all white space removed, upper-cased (``rc43qf2109`` and
``RC 43 QF 2109`` are one vehicle). The per-vehicle summary is aggregated once
(partial aggregation first, so a placeholder plate on a tenth of all rows costs
one row per task) and stored; submissions are then joined to that summary, never
to raw ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.functions import vehicle_key
from checkpost.operators.joins import join_lookup
from checkpost.schema import LEDGER_COLUMNS

# Relative standard deviation of the distinct-vehicle sketches (HyperLogLog++).
# 1 % keeps a 5 % tolerance at five standard errors.
DEFAULT_RELATIVE_SD = 0.01


def with_vehicle_key(df: DataFrame, plate_column: str = "vehicle_number") -> DataFrame:
    return df.withColumn("vehicle_key", vehicle_key(plate_column))


def vehicle_stop_history(stops: DataFrame) -> DataFrame:
    """One row per vehicle key: stops, first and last date, arrests, searches, drug stops, countries."""
    keyed = with_vehicle_key(stops).filter(F.col("vehicle_key").isNotNull())
    return keyed.groupBy("vehicle_key").agg(
        F.count("*").alias("stops"),
        F.min("stop_date").alias("first_stop_date"),
        F.max("stop_date").alias("last_stop_date"),
        F.count_if(F.col("is_arrested")).alias("arrests"),
        F.count_if(F.col("search_conducted")).alias("searches"),
        F.count_if(F.col("drugs_related_stop")).alias("drug_stops"),
        F.count_distinct("country_name").alias("countries"),
    )


def write_vehicle_history(stops: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Store the per-vehicle summary keyed by vehicle_key and read it back.

    Rows are clustered by key (hash-partitioned, sorted within files), so a
    lookup of one key prunes most row groups by their min/max statistics.
    """
    history = vehicle_stop_history(stops)
    if partitions:
        history = history.repartition(partitions, "vehicle_key")
    history.sortWithinPartitions("vehicle_key").write.mode("errorifexists").parquet(path)
    return stops.sparkSession.read.parquet(path)


VEHICLE_STOP_HISTORY_SQL = """
SELECT vehicle_key, count(*) AS stops, min(stop_date) AS first_stop_date, max(stop_date) AS last_stop_date,
       count(*) FILTER (WHERE is_arrested) AS arrests, count(*) FILTER (WHERE search_conducted) AS searches,
       count(*) FILTER (WHERE drugs_related_stop) AS drug_stops, count(DISTINCT country_name) AS countries
FROM (SELECT *, nullif(upper(regexp_replace(vehicle_number, '\\s+', '', 'g')), '') AS vehicle_key
      FROM traffic_stops)
WHERE vehicle_key IS NOT NULL GROUP BY vehicle_key
"""


def write_plate_index(stops: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Store the ledger with its ``vehicle_key``, range-partitioned and sorted by key.

    Each file then holds a narrow, sorted band of keys, so the Parquet min/max
    statistics let a lookup of one plate skip almost every file and row group.
    A key held by a third of all rows still lands in consecutive files of
    bounded size, since range partitioning samples the key distribution.
    """
    keyed = with_vehicle_key(stops)
    if partitions:
        keyed = keyed.repartitionByRange(partitions, "vehicle_key")
    else:
        keyed = keyed.repartitionByRange("vehicle_key")
    keyed.sortWithinPartitions("vehicle_key").write.mode("errorifexists").parquet(path)
    return stops.sparkSession.read.parquet(path)


def stops_of_vehicle(stops: DataFrame, plate: str) -> DataFrame:
    """Every ledger row of one plate however it was typed; a blank plate finds nothing.

    A ledger stored with a ``vehicle_key`` column (:func:`write_plate_index`)
    is filtered on it directly, so the equality reaches the Parquet scan.
    """
    key = vehicle_key(F.lit(plate))
    if "vehicle_key" in stops.columns:
        return stops.filter(F.col("vehicle_key") == key).select(*LEDGER_COLUMNS)
    return stops.filter(vehicle_key("vehicle_number") == key).select(*LEDGER_COLUMNS)


STOPS_OF_VEHICLE_SQL = """
SELECT * FROM traffic_stops
WHERE nullif(upper(regexp_replace(vehicle_number, '\\s+', '', 'g')), '') = 'RC43QF2109'
"""


def approx_unique_vehicles(stops: DataFrame, relative_sd: float = DEFAULT_RELATIVE_SD) -> DataFrame:
    """Estimated distinct non-NULL plates (HyperLogLog++) and the exact row count."""
    return stops.agg(
        F.approx_count_distinct("vehicle_number", relative_sd).alias("approx_unique_vehicles"),
        F.count("*").alias("total_rows"),
    )


def approx_unique_vehicles_by_country(
    stops: DataFrame, relative_sd: float = DEFAULT_RELATIVE_SD
) -> DataFrame:
    """Estimated distinct plates and exact stops per country.

    Sketches merge across tasks, so a dominant country is never gathered in one place.
    """
    return (
        stops.groupBy("country_name")
        .agg(
            F.approx_count_distinct("vehicle_number", relative_sd).alias("approx_vehicles"),
            F.count("*").alias("total_stops"),
        )
        .orderBy(F.col("country_name").asc_nulls_first())
    )


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per request_id; copies of a submission are identical, so any copy will do."""
    return submissions.dropDuplicates(["request_id"])


def _requests_with_history(
    submissions: DataFrame, history: DataFrame, extra: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    requests = with_vehicle_key(distinct_submissions(submissions)).select(
        "request_id", "vehicle_key", *extra
    )
    summary = history.select(
        "vehicle_key",
        F.col("stops").alias("ledger_stops"),
        F.col("arrests").alias("ledger_arrests"),
        F.col("searches").alias("ledger_searches"),
        F.col("drug_stops").alias("ledger_drug_stops"),
        F.col("last_stop_date"),
    )
    joined = join_lookup(requests, summary, "vehicle_key", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "request_id",
        "vehicle_key",
        F.coalesce("ledger_stops", zero).alias("ledger_stops"),
        F.coalesce("ledger_arrests", zero).alias("ledger_arrests"),
        F.coalesce("ledger_searches", zero).alias("ledger_searches"),
        F.coalesce("ledger_drug_stops", zero).alias("ledger_drug_stops"),
        "last_stop_date",
        *extra,
    )


def enrich_submissions_with_history(submissions: DataFrame, history: DataFrame) -> DataFrame:
    """Attach each submitted vehicle's ledger history (from :func:`vehicle_stop_history`).

    Submissions without a key or without a match get zero counts and a NULL date.
    """
    return _requests_with_history(submissions, history)


ENRICH_SUBMISSIONS_WITH_HISTORY_SQL = """
WITH req AS (
  SELECT DISTINCT request_id, nullif(upper(regexp_replace(vehicle_number, '\\s+', '', 'g')), '') AS vehicle_key
  FROM stop_submissions),
hist AS (
  SELECT vehicle_key, count(*) AS n, count(*) FILTER (WHERE is_arrested) AS a,
         count(*) FILTER (WHERE search_conducted) AS s, count(*) FILTER (WHERE drugs_related_stop) AS d,
         max(stop_date) AS last_stop_date
  FROM (SELECT *, nullif(upper(regexp_replace(vehicle_number, '\\s+', '', 'g')), '') AS vehicle_key FROM traffic_stops)
  WHERE vehicle_key IS NOT NULL GROUP BY vehicle_key)
SELECT req.request_id, req.vehicle_key, coalesce(n, 0) AS ledger_stops, coalesce(a, 0) AS ledger_arrests,
       coalesce(s, 0) AS ledger_searches, coalesce(d, 0) AS ledger_drug_stops, last_stop_date
FROM req LEFT JOIN hist ON req.vehicle_key = hist.vehicle_key
"""
