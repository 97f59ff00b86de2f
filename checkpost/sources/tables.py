"""Reading and writing the ledger, the raw stop log and the submissions.

Tables live as Parquet folders (column pruning and filter pushdown reach the
scan) or in a relational database over JDBC. A folder of tables holds one
``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.schema import LEDGER_COLUMNS, SUBMISSION_COLUMNS

LEDGER_TABLE = "traffic_stops"
RAW_LOG_TABLE = "stop_log_csv"
SUBMISSIONS_TABLE = "stop_submissions"
POST_STOPS_TABLE = "post_stops"
FLAGS_TABLE = "flagged_vehicles"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every row and column of one stored table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed stop ledger with its 14 columns."""
    return scan_table(spark, tables_dir, LEDGER_TABLE).select(*LEDGER_COLUMNS)


def read_stop_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw stop log, every value text, columns as exported."""
    return scan_table(spark, tables_dir, RAW_LOG_TABLE)


def read_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered form submissions, copies included."""
    return scan_table(spark, tables_dir, SUBMISSIONS_TABLE).select(*SUBMISSION_COLUMNS)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported stop log: header row, comma separated, every value text.

    Columns are named from the header, so later steps bind them by name whatever
    their order in the file. No type inference: a time of day must stay text;
    blanks around values are kept, since cleaning decides what they mean.
    Quoted values may hold line breaks, so one task reads a whole file.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> str:
    """Store a DataFrame as a Parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_ledger(stops: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Store a ledger partitioned by stop year, so date filters prune whole folders."""
    with_year = stops.withColumn("stop_year", F.year("stop_date"))
    return write_table(with_year, path, partition_by=["stop_year"], mode=mode)


def read_stored_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger stored by :func:`write_ledger` back with its 14 columns."""
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table from a relational database, split into parallel range reads.

    Credentials come from the caller's ``properties``. Without a numeric
    ``partition_column`` the whole table is read by a single task, so pass one
    for anything large.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )


def write_jdbc_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append"
) -> None:
    """Write rows to a relational table; each partition writes over its own connection."""
    df.write.jdbc(url, table, mode=mode, properties=properties)
