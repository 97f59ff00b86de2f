"""Keeping the submission ledger: one row per submission, however often it is delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from checkpost.functions import exactly_one, request_gender_key
from checkpost.schema import LEDGER_COLUMNS, SUBMISSION_COLUMNS, SUBMISSION_SCHEMA

PARTITION_COLUMN = "logged_date"
LEDGER_SCHEMA = StructType([*SUBMISSION_SCHEMA, StructField(PARTITION_COLUMN, DateType())])


def utc_date(timestamp: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def not_yet_in(known: DataFrame, batch: DataFrame) -> DataFrame:
    """The distinct submissions of ``batch`` whose request_id isn't in ``known``, with their logging date.

    ``known`` holds request ids and is partitioned by the UTC date of ``logged_at``. Copies of a
    submission are identical, so a copy can only match rows of its own logging date: only the
    partitions whose dates occur in the batch are read (a short list, one entry per day).
    """
    fresh = batch.dropDuplicates(["request_id"]).withColumn(PARTITION_COLUMN, utc_date("logged_at"))
    dates = [r[0] for r in fresh.select(PARTITION_COLUMN).distinct().collect()]
    in_batch_dates = F.col(PARTITION_COLUMN).isin([d for d in dates if d is not None])
    if None in dates:
        in_batch_dates = in_batch_dates | F.col(PARTITION_COLUMN).isNull()
    return fresh.join(known.filter(in_batch_dates).select("request_id"), "request_id", "left_anti")


def merge_submissions(batch: DataFrame, ledger_path: str) -> DataFrame:
    """Upsert a delivered batch into the submission ledger at ``ledger_path`` by request_id.

    Copies within the batch are removed, and request_ids already in the ledger
    are skipped with an anti-join on the key, so merging overlapping batches, or
    the same batch again, adds no row and changes none: the ledger depends only
    on the set of request_ids delivered so far.

    The ledger is stored partitioned by the UTC date of ``logged_at``, of which :func:`not_yet_in` reads
    only the batch's dates.
    """
    spark, batch = batch.sparkSession, batch.select(*SUBMISSION_COLUMNS)
    try:
        fresh = not_yet_in(spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path), batch)
    except AnalysisException:  # no ledger yet
        fresh = batch.dropDuplicates(["request_id"]).withColumn(PARTITION_COLUMN, utc_date("logged_at"))
    # few files per day, and a very large day still split over several tasks
    fresh.hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(ledger_path)
    return read_submission_ledger(spark, ledger_path)


def read_submission_ledger(spark, ledger_path: str) -> DataFrame:
    """The stored submission ledger with the submission columns."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).select(*SUBMISSION_COLUMNS)


def start_central_ledger(stops: DataFrame, path: str) -> DataFrame:
    """Store a stop ledger to which submissions can be added; stops already there have no request_id."""
    stops.select(F.lit(None).cast("long").alias("request_id"), *LEDGER_COLUMNS).write.parquet(path)
    return stops.sparkSession.read.parquet(path)


def as_stops(submissions: DataFrame) -> DataFrame:
    """Submissions with the ledger's columns and types in place of their own.

    The entry form records no violation, outcome or arrest: the first two stay NULL, the flag is false.
    """
    return submissions.withColumns({
        "driver_gender": F.when(F.col("driver_gender").isNotNull(), request_gender_key("driver_gender")),
        "search_conducted": exactly_one("search_conducted") == 1,
        "drugs_related_stop": exactly_one("drugs_related_stop") == 1,
        "search_type": F.coalesce(F.nullif("search_type", F.lit("")), F.lit("None")),
        "violation": F.lit(None).cast("string"),
        "stop_outcome": F.lit(None).cast("string"),
        "is_arrested": F.lit(False),
    })


def add_submissions(submissions: DataFrame, path: str) -> DataFrame:
    """Append submissions to the central ledger at ``path``, typed like its stops, each request_id once."""
    spark = submissions.sparkSession
    ledger = spark.read.parquet(path)
    known = ledger.filter("request_id is not null").select("request_id")
    typed = as_stops(submissions.dropDuplicates(["request_id"]))
    typed.join(known, "request_id", "left_anti").select(*ledger.columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


CENTRAL_LEDGER_SQL = """
SELECT NULL AS request_id, * FROM traffic_stops
UNION ALL
SELECT DISTINCT request_id, stop_date, stop_time, country_name,
       CASE WHEN driver_gender IS NULL THEN NULL WHEN lower(driver_gender) LIKE 'm%' THEN 'M' ELSE 'F' END,
       driver_age, driver_race, NULL, coalesce(search_conducted = '1', false), coalesce(nullif(search_type, ''), 'None'),
       NULL, false, stop_duration, coalesce(drugs_related_stop = '1', false), vehicle_number
FROM stop_submissions
"""
