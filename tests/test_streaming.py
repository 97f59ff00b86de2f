"""Streaming jobs survive stops and restarts, and replayed copies count once.

The submissions are split into files that arrive in two waves; the second wave
also repeats part of the first. Each stream runs until the first wave is done,
stops, and restarts from its checkpoint for the second wave. The final result
must equal the batch result over all distinct submissions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from checkpost.operators import posts, prediction
from checkpost.operators.ledger import merge_submissions, read_submission_ledger
from checkpost.plans import jobs
from checkpost.sources import read_ledger, read_submissions, scan_table
from checkpost.streaming import submissions as streams

from .conftest import assert_same_rows


def _deliver_and_run(spark, frames, source: str, start) -> None:
    """Deliver each wave as new files in one folder; after each, run the stream from its checkpoint."""
    schema = frames[0].schema
    for frame in frames:
        frame.write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        start(stream).awaitTermination()


def test_ledger_stream_exactly_once(spark, sf001, tmp_path):
    subs = read_submissions(spark, sf001)
    first = subs.filter(F.col("request_id") % 2 == 0)
    second = subs.filter(F.col("request_id") % 2 == 1).unionByName(first.limit(300))
    out, checkpoint = str(tmp_path / "ledger"), str(tmp_path / "ckpt")
    _deliver_and_run(
        spark, [first, second], str(tmp_path / "src"),
        lambda stream: streams.start_submission_ledger(stream, out, checkpoint),
    )
    got = read_submission_ledger(spark, out)
    assert got.count() == got.select("request_id").distinct().count()
    assert_same_rows(got.toPandas(), subs.dropDuplicates(["request_id"]).toPandas())


def test_counts_and_metrics_restart_without_double_counting(spark, sf001, tmp_path):
    subs = read_submissions(spark, sf001)
    first = subs.filter(F.col("request_id") % 2 == 0)
    second = subs.filter(F.col("request_id") % 2 == 1).unionByName(first.limit(200))
    counts_out, metrics_out = str(tmp_path / "counts"), str(tmp_path / "metrics")
    _deliver_and_run(
        spark, [first, second], str(tmp_path / "src1"),
        lambda stream: streams.start_submission_counts(stream, counts_out, str(tmp_path / "c1")),
    )
    _deliver_and_run(
        spark, [first, second], str(tmp_path / "src2"),
        lambda stream: streams.start_live_metrics(stream, metrics_out, str(tmp_path / "c2")),
    )
    distinct = subs.dropDuplicates(["request_id"])
    want_counts = streams.submission_counts(distinct).toPandas()
    got_counts = streams.read_submission_counts(spark, counts_out).toPandas()
    assert_same_rows(got_counts, want_counts)
    got = streams.read_latest_epoch(spark, metrics_out).first()
    want = streams.live_metrics(subs).first()
    assert tuple(got) == tuple(want)
    assert got.submissions == distinct.count()


def test_prediction_stream_equals_batch(spark, sf001, tmp_path):
    subs = read_submissions(spark, sf001)
    stops = read_ledger(spark, sf001)
    cohorts, genders = jobs.cohort_modes(spark, sf001), jobs.gender_modes(spark, sf001)
    out, checkpoint = str(tmp_path / "pred"), str(tmp_path / "ckpt")
    waves = [
        subs.filter(F.col("request_id") % 3 != 0),
        subs.filter(F.col("request_id") % 3 == 0).unionByName(subs.limit(100)),
    ]
    _deliver_and_run(
        spark, waves, str(tmp_path / "src"),
        lambda stream: streams.start_prediction_stream(stream, cohorts, genders, out, checkpoint),
    )
    got = spark.read.parquet(out).toPandas()
    want = prediction.predict_stop_outcomes(
        subs, prediction.cohort_modes(stops), prediction.gender_modes(stops)
    ).toPandas()
    assert_same_rows(got, want)


def test_late_log_stream_restarts_without_duplicates(spark, sf001, tmp_path):
    subs = read_submissions(spark, sf001)
    out, checkpoint = str(tmp_path / "late"), str(tmp_path / "ckpt")
    waves = [
        subs.filter(F.col("request_id") % 2 == 0),
        subs.filter(F.col("request_id") % 2 == 1).unionByName(subs.limit(500)),
    ]
    _deliver_and_run(
        spark, waves, str(tmp_path / "src"),
        lambda stream: streams.start_late_log_stream(stream, out, checkpoint),
    )
    got = spark.read.parquet(out).toPandas()
    assert_same_rows(got, streams.late_logs(subs).toPandas())


def test_late_logs_flag_only_late_submissions(spark, sf001, tmp_path):
    subs = read_submissions(spark, sf001)
    late = streams.late_logs(subs, max_delay_hours=24).toPandas()
    assert (late["delay_hours"] > 24).all()
    assert late["request_id"].is_unique


def test_table_of_part_files_and_shared_ledger(spark, sf001, tmp_path):
    """A stream reads every part file; a later batch merge into the same ledger keeps all rows."""
    subs = read_submissions(spark, sf001)
    subs.repartition(3).write.parquet(str(tmp_path / "stop_submissions.parquet"))
    want = subs.select("request_id").distinct().count()
    ledger = str(tmp_path / "ledger")
    streams.start_submission_ledger(
        streams._table_stream(spark, str(tmp_path)), ledger, str(tmp_path / "ckpt")).awaitTermination()
    assert read_submission_ledger(spark, ledger).count() == want
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert merge_submissions(subs, ledger).count() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_half_written_totals_are_not_read(spark, tmp_path):
    out = str(tmp_path / "totals")
    batch = spark.createDataFrame([(1, 5)], "k long, n long")
    batch.selectExpr("k", "99 n", "0 epoch", "'crashed' attempt").write.partitionBy("epoch", "attempt").parquet(f"{out}/results")
    streams._write_epoch(batch, 0, out)
    streams._write_epoch(batch, 0, out)
    assert [tuple(r) for r in streams.read_latest_versions(spark, out, ["k"]).collect()] == [(1, 5)]


def test_empty_first_delivery(spark, sf001, tmp_path):
    assert merge_submissions(read_submissions(spark, sf001).limit(0), str(tmp_path / "ledger")).count() == 0


def test_flag_alerts_go_on_after_a_restart(spark, tmp_path):
    """Two waves of files through one checkpoint: nothing is lost and nothing doubled."""
    source, out = str(tmp_path / "stops"), str(tmp_path / "alerts")
    schema = "stop_id long, post_id long, officer_id long, stopped_at timestamp, vehicle_number string"
    flags = spark.createDataFrame([(1, "AB 1", datetime.date(2012, 1, 1), None, "theft")], "flag_id long, vehicle_number string, flagged_on date, cleared_on date, reason string")
    when = datetime.datetime(2012, 5, 1, tzinfo=datetime.timezone.utc)
    for wave in (1, 2):
        spark.createDataFrame([(wave, 1, 1, when, "ab1"), (-wave, 1, 1, when, "CD 2")], schema).write.mode("append").parquet(source)
        for _ in range(2):
            stream = spark.readStream.schema(schema).parquet(source)
            streams.start_flagged_vehicle_alerts(stream, flags, out, out + "_checkpoint").awaitTermination()
        assert sorted(r.stop_id for r in spark.read.parquet(out).collect()) == list(range(1, wave + 1))


def test_repeat_stop_alerts_take_stops_in_any_order_and_restart(spark, sf001, tmp_path):
    stops = scan_table(spark, sf001, "post_stops")
    out, checkpoint = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    waves = [stops.filter("stop_id % 2 = 1"), stops.filter("stop_id % 2 = 0").unionByName(stops.limit(500))]
    _deliver_and_run(spark, waves, str(tmp_path / "src"), lambda stream: streams.start_repeat_stop_alerts(stream, out, checkpoint))
    want = posts.repeat_stop_alerts(stops).toPandas()
    assert len(want) > 0
    assert_same_rows(streams.read_repeat_stop_alerts(spark, out).toPandas(), want)


def test_repeat_stops_at_the_limits(spark):
    # Invented stops: the first is exactly six hours before the fourth, and two are at the same instant.
    at = lambda hours: datetime.datetime(2012, 3, 1) + datetime.timedelta(hours=hours)
    rows = [(1, 7, at(5), "ab 1"), (2, 7, at(6), "AB1"), (3, 8, at(10), "AB 1"), (4, 8, at(11), "AB 1"), (5, 9, at(11), " AB1"), (6, 9, at(11), None)]
    stops = spark.createDataFrame(rows, "stop_id long, post_id long, stopped_at timestamp, vehicle_number string")
    got = {r.stop_id: (r.recent_stops, r.recent_posts) for r in posts.repeat_stop_alerts(stops).collect()}
    assert got == {4: (4, 3), 5: (4, 3)}


def test_counts_of_a_stream_without_rows(spark, sf001, tmp_path):
    nothing = read_submissions(spark, sf001).filter("false")
    out = str(tmp_path / "counts")
    _deliver_and_run(spark, [nothing], str(tmp_path / "src"), lambda stream: streams.start_submission_counts(stream, out, str(tmp_path / "c")))
    assert streams.read_submission_counts(spark, out).count() == 0
