"""Structured Streaming jobs over delivered form submissions.

Delivery is at least once: copies of a submission share ``request_id``, are
identical, and may arrive any time after the first. Every job removes copies
with streaming deduplication on ``request_id`` (state kept in the state store,
RocksDB in the recommended settings, so it spills to disk and is checkpointed).
No watermark drops rows: a copy, or a stop logged out of order, is handled
whenever it arrives.

Progress is recorded in a checkpoint folder. Append-only results go to the
file sink, which commits each micro-batch exactly once through its own log.
Running totals are written per micro-batch into a folder of their own: the
hourly counts in update mode (only the windows a batch changed), the single
row of live totals in complete mode. A folder counts once a commit row names it,
so half-written results are never read, replayed batches count once and nothing
is deleted; readers take the newest version of each row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from checkpost.functions import CLOCK_PATTERN, exactly_one, vehicle_key
from checkpost.operators import posts, prediction
from checkpost.operators.ledger import merge_submissions, read_submission_ledger
from checkpost.schema import SUBMISSION_COLUMNS, SUBMISSION_SCHEMA
from checkpost.session import new_table_path
from checkpost.sources import FLAGS_TABLE, POST_STOPS_TABLE, SUBMISSIONS_TABLE, scan_table

DEFAULT_MAX_DELAY_HOURS = 24


def read_submission_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Submissions arriving as Parquet files in ``source_dir``, read as a stream."""
    reader = spark.readStream.schema(SUBMISSION_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(*SUBMISSION_COLUMNS)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- exactly-once ledger


def start_submission_ledger(
    stream: DataFrame, ledger_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each batch of submissions into the submission ledger, each submission once.

    Batches go through :func:`checkpost.operators.ledger.merge_submissions`, so a
    replayed batch adds nothing, and streamed and batch merges can share a ledger.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, _: merge_submissions(batch, ledger_path)
    )
    return _start(writer, available_now)


SUBMISSION_LEDGER_SQL = """
SELECT DISTINCT * FROM stop_submissions
"""

# ---------------------------------------------------------------- scoring


def start_prediction_stream(
    stream: DataFrame,
    cohorts: DataFrame,
    genders: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each distinct submission once against stored lookups; append predictions."""
    scored = prediction.predict_stop_outcomes(stream, cohorts, genders)
    writer = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", output_path)
        .outputMode("append")
    )
    return _start(writer, available_now)


# ---------------------------------------------------------------- late logs


def _stop_micros() -> F.Column:
    """Microseconds since the epoch of the stop: stop_date at stop_time (UTC), or midnight."""
    readable = F.col("stop_time").rlike(CLOCK_PATTERN)
    hours = F.regexp_extract("stop_time", CLOCK_PATTERN, 1).cast("long")
    minutes = F.regexp_extract("stop_time", CLOCK_PATTERN, 2).cast("long")
    seconds = F.coalesce(
        F.regexp_extract("stop_time", CLOCK_PATTERN, 4).try_cast("long"), F.lit(0).cast("long")
    )
    time_of_day = F.when(readable, (hours * 3600 + minutes * 60 + seconds)).otherwise(F.lit(0).cast("long"))
    return (F.unix_date("stop_date").cast("long") * 86400 + time_of_day) * 1_000_000


def late_logs(submissions: DataFrame, max_delay_hours: float = DEFAULT_MAX_DELAY_HOURS) -> DataFrame:
    """Distinct submissions logged more than ``max_delay_hours`` after the stop they record."""
    delay = (F.unix_micros("logged_at") - _stop_micros()) / 3_600_000_000.0
    return (
        submissions.select("request_id", "logged_at", "stop_date", "stop_time", delay.alias("delay_hours"))
        .filter(F.col("delay_hours") > max_delay_hours)
        .dropDuplicates(["request_id"])
    )


def start_late_log_stream(
    stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    max_delay_hours: float = DEFAULT_MAX_DELAY_HOURS,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        late_logs(stream, max_delay_hours)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", output_path)
        .outputMode("append")
    )
    return _start(writer, available_now)


LATE_LOGS_SQL = """
SELECT request_id, logged_at, stop_date, stop_time, delay_hours FROM (
  SELECT DISTINCT request_id, logged_at, stop_date, stop_time,
    (epoch_us(logged_at) - epoch_us(CAST(stop_date AS TIMESTAMP))
     - CASE WHEN regexp_full_match(stop_time, '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?')
            THEN (CAST(split_part(stop_time, ':', 1) AS BIGINT) * 3600
                  + CAST(split_part(stop_time, ':', 2) AS BIGINT) * 60
                  + coalesce(TRY_CAST(nullif(split_part(stop_time, ':', 3), '') AS BIGINT), 0)) * 1000000
            ELSE 0 END) / 3600000000.0 AS delay_hours
  FROM stop_submissions)
WHERE delay_hours > 24
"""

# ---------------------------------------------------------------- running totals


def _write_epoch(batch: DataFrame, epoch_id: int, output_path: str) -> None:
    """Write one micro-batch's result to a folder of its own, then record that it is whole.

    A crash in between leaves a folder that no reader looks at; the replayed
    batch writes another.
    """
    _prepare(batch.sparkSession, batch.schema, output_path)
    attempt = uuid.uuid4().hex
    batch.withColumns({"epoch": F.lit(epoch_id), "attempt": F.lit(attempt)}).write.mode("append").partitionBy(
        "epoch", "attempt"
    ).parquet(f"{output_path}/results")
    done = batch.sparkSession.createDataFrame([(epoch_id, attempt)], "epoch long, attempt string")
    done.coalesce(1).write.mode("append").parquet(f"{output_path}/commits")


def _prepare(spark: SparkSession, schema: StructType, output_path: str) -> None:
    """Make the tables that :func:`_write_epoch` adds to, so that a stream without rows can be read too."""
    versions = StructType([*schema, StructField("epoch", LongType()), StructField("attempt", StringType())])
    spark.createDataFrame([], versions).write.mode("ignore").parquet(f"{output_path}/schema")
    spark.createDataFrame([], versions).write.mode("ignore").partitionBy("epoch", "attempt").parquet(f"{output_path}/results")
    spark.createDataFrame([], "epoch long, attempt string").write.mode("ignore").parquet(f"{output_path}/commits")


def _committed(spark: SparkSession, output_path: str) -> DataFrame:
    """Rows of all whole results with their epoch; of an epoch written twice, one copy."""
    commits = spark.read.parquet(f"{output_path}/commits").groupBy("epoch").agg(F.max("attempt").alias("attempt"))
    schema = spark.read.parquet(f"{output_path}/schema").schema
    return spark.read.schema(schema).parquet(f"{output_path}/results").join(commits, ["epoch", "attempt"]).drop("attempt")


def read_latest_epoch(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest committed result of a complete-mode running-total stream."""
    epochs = _committed(spark, output_path)
    latest = epochs.agg(F.max("epoch")).first()[0]
    return epochs.filter(F.col("epoch") == latest).drop("epoch")


def read_latest_versions(spark: SparkSession, output_path: str, keys: list[str]) -> DataFrame:
    """The newest version of every keyed row of an update-mode running-total stream."""
    epochs = _committed(spark, output_path)
    columns = [c for c in epochs.columns if c != "epoch"]
    newest = epochs.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.max_by(F.struct(*columns), "epoch").alias("_newest")
    )
    return newest.select("_newest.*")


def _start_totals(
    result: DataFrame, mode: str, output_path: str, checkpoint_path: str, available_now: bool
) -> StreamingQuery:
    _prepare(result.sparkSession, result.schema, output_path)
    writer = (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, epoch_id: _write_epoch(batch, epoch_id, output_path))
    )
    return _start(writer, available_now)


def submission_counts(stream: DataFrame) -> DataFrame:
    """Distinct submissions, searches and drug-related ones per logging hour (UTC) and country."""
    return (
        stream.dropDuplicates(["request_id"])
        .groupBy(F.window("logged_at", "1 hour").alias("w"), "country_name")
        .agg(
            F.count("*").alias("submissions"),
            F.sum(exactly_one("search_conducted")).cast("bigint").alias("searched"),
            F.sum(exactly_one("drugs_related_stop")).cast("bigint").alias("drug_related"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "country_name",
            "submissions",
            "searched",
            "drug_related",
        )
    )


COUNT_KEYS = ["window_start", "country_name"]


def start_submission_counts(
    stream: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Hourly counts in update mode: each micro-batch writes only the windows it changed."""
    return _start_totals(submission_counts(stream), "update", output_path, checkpoint_path, available_now)


def read_submission_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return read_latest_versions(spark, output_path, COUNT_KEYS)


SUBMISSION_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(logged_at) / 3600) * 3600 + 3600) AS window_end,
       country_name, count(*) AS submissions,
       count(*) FILTER (WHERE search_conducted = '1') AS searched,
       count(*) FILTER (WHERE drugs_related_stop = '1') AS drug_related
FROM (SELECT DISTINCT * FROM stop_submissions)
GROUP BY 1, 2, 3
"""


def live_metrics(stream: DataFrame) -> DataFrame:
    """Running totals: distinct submissions, searched, drug-related, distinct vehicles.

    Each submission contributes one request fact and one vehicle fact; a single
    deduplication on (kind, value) removes both replayed submissions and
    repeated vehicles, and one global aggregation counts them.
    """
    facts = stream.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("request").alias("kind"),
                    F.col("request_id").cast("string").alias("value"),
                    (exactly_one("search_conducted") == 1).alias("searched"),
                    (exactly_one("drugs_related_stop") == 1).alias("drug_related"),
                ),
                F.struct(
                    F.lit("vehicle").alias("kind"),
                    vehicle_key("vehicle_number").alias("value"),
                    F.lit(False).alias("searched"),
                    F.lit(False).alias("drug_related"),
                ),
            )
        ).alias("fact")
    ).select("fact.*")
    distinct_facts = facts.filter(F.col("value").isNotNull()).dropDuplicates(["kind", "value"])
    is_request = F.col("kind") == "request"
    return distinct_facts.groupBy().agg(
        F.count_if(is_request).alias("submissions"),
        F.count_if(is_request & F.col("searched")).alias("searched"),
        F.count_if(is_request & F.col("drug_related")).alias("drug_related"),
        F.count_if(F.col("kind") == "vehicle").alias("vehicles"),
    )


def start_live_metrics(
    stream: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    return _start_totals(live_metrics(stream), "complete", output_path, checkpoint_path, available_now)


LIVE_METRICS_SQL = """
SELECT (SELECT count(DISTINCT request_id) FROM stop_submissions) AS submissions,
       (SELECT count(DISTINCT request_id) FROM stop_submissions WHERE search_conducted = '1') AS searched,
       (SELECT count(DISTINCT request_id) FROM stop_submissions WHERE drugs_related_stop = '1') AS drug_related,
       (SELECT count(DISTINCT nullif(upper(regexp_replace(vehicle_number, '\\s+', '', 'g')), ''))
        FROM stop_submissions) AS vehicles
"""

# ---------------------------------------------------------------- flagged vehicles


def start_flagged_vehicle_alerts(
    post_stops: DataFrame, flags: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append an alert for each streamed stop of a flagged vehicle; a restart goes on where the last run ended."""
    alerts = posts.flagged_vehicle_alerts(post_stops, flags)
    return _start(alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).option("path", output_path), available_now)




def start_repeat_stop_alerts(
    post_stops: DataFrame, output_path: str, checkpoint_path: str, hours: int = 6, min_stops: int = 4, available_now: bool = True
) -> StreamingQuery:
    """Write an alert as soon as a vehicle has ``min_stops`` within ``hours``.

    A stop that arrives late adds to the alerts after it, whose newest version counts.
    """
    return _start_totals(posts.repeat_stop_alerts(post_stops, hours, min_stops), "update", output_path, checkpoint_path, available_now)


def read_repeat_stop_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    return read_latest_versions(spark, output_path, ["stop_id"])


# ---------------------------------------------------------------- jobs over a folder of tables
#
# A job given an ``output_path`` that an earlier run used goes on from that run's checkpoint beside it.


def _table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # a pattern matches the table whether it is one file or a folder of part files
    return read_submission_stream(spark, f"{tables_dir.rstrip('/')}/{SUBMISSIONS_TABLE}.parque[t]")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def stream_new_stop_logs_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Stream the folder's submissions into a new submission ledger; return the ledger."""
    ledger = output_path or new_table_path(spark, "submission_ledger")
    _run(start_submission_ledger(_table_stream(spark, tables_dir), ledger, ledger + "_checkpoint"))
    return read_submission_ledger(spark, ledger)


def stream_predict_submissions_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Stream the folder's submissions through scoring against stored lookups; return predictions."""
    from checkpost.plans import jobs

    cohorts = jobs.cohort_modes(spark, tables_dir)
    genders = jobs.gender_modes(spark, tables_dir)
    out = output_path or new_table_path(spark, "streamed_predictions")
    _run(start_prediction_stream(_table_stream(spark, tables_dir), cohorts, genders, out, out + "_checkpoint"))
    return spark.read.parquet(out)


def stream_late_logs_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    out = output_path or new_table_path(spark, "late_logs")
    _run(start_late_log_stream(_table_stream(spark, tables_dir), out, out + "_checkpoint"))
    return spark.read.parquet(out)


def stream_submission_counts_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    out = output_path or new_table_path(spark, "submission_counts")
    _run(start_submission_counts(_table_stream(spark, tables_dir), out, out + "_checkpoint"))
    return read_submission_counts(spark, out)


def stream_live_metrics_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    out = output_path or new_table_path(spark, "live_metrics")
    _run(start_live_metrics(_table_stream(spark, tables_dir), out, out + "_checkpoint"))
    return read_latest_epoch(spark, out)


def _post_stop_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = scan_table(spark, tables_dir, POST_STOPS_TABLE).schema
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{POST_STOPS_TABLE}.parque[t]")


def stream_repeat_stop_alerts_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, hours: int = 6, min_stops: int = 4
) -> DataFrame:
    """Stream the folder's check-post stops; return alerts on vehicles stopped unusually often."""
    out = output_path or new_table_path(spark, "repeat_stop_alerts")
    _run(start_repeat_stop_alerts(_post_stop_stream(spark, tables_dir), out, out + "_checkpoint", hours, min_stops))
    return read_repeat_stop_alerts(spark, out)


def stream_flagged_vehicle_alerts_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Stream the folder's check-post stops past the flagged vehicles; return the alerts."""
    out = output_path or new_table_path(spark, "flagged_vehicle_alerts")
    stops = _post_stop_stream(spark, tables_dir)
    flags = scan_table(spark, tables_dir, FLAGS_TABLE)
    _run(start_flagged_vehicle_alerts(stops, flags, out, out + "_checkpoint"))
    return spark.read.schema(posts.flagged_vehicle_alerts(stops, flags).schema).parquet(out)
