"""Queries whose output is not fixed by a single SQL statement, checked by rule or brute force."""

from __future__ import annotations

import datetime

import pandas as pd
from pyspark.sql import functions as F

from checkpost.operators import assessment, ledger, lookups, posts, vehicles
from checkpost.sources import read_ledger, read_submissions


def test_merging_batches_is_idempotent(spark, odd, tmp_path):
    subs = read_submissions(spark, odd)
    path = str(tmp_path / "submission_ledger")
    first = subs.filter(F.col("request_id") % 3 != 0)
    overlapping = subs.filter(F.col("request_id") % 2 == 0)
    ledger.merge_submissions(first, path)
    ledger.merge_submissions(overlapping, path)
    once = ledger.merge_submissions(subs, path).count()
    again = ledger.merge_submissions(subs, path)
    assert again.count() == once == subs.select("request_id").distinct().count()
    assert again.select("request_id").distinct().count() == once
    assert again.exceptAll(subs.dropDuplicates(["request_id"])).count() == 0


def test_plate_lookup_however_typed(spark, odd):
    stops = read_ledger(spark, odd)
    plate = stops.filter(F.col("vehicle_number").contains(" ")).first().vehicle_number
    typed = plate.replace(" ", "").lower()
    assert vehicles.stops_of_vehicle(stops, plate).count() == vehicles.stops_of_vehicle(stops, typed).count() > 0
    assert vehicles.stops_of_vehicle(stops, "   ").count() == 0


def test_plate_index_lookup_matches_scan_and_prunes(spark, odd, tmp_path):
    stops = read_ledger(spark, odd)
    index = vehicles.write_plate_index(stops, str(tmp_path / "plates"), partitions=8)
    for plate in ["TMP 00 XX 0000", stops.filter(F.col("vehicle_number").isNotNull()).first().vehicle_number, "nope"]:
        via_index = vehicles.stops_of_vehicle(index, plate)
        assert via_index.exceptAll(vehicles.stops_of_vehicle(stops, plate)).count() == 0
        assert vehicles.stops_of_vehicle(stops, plate).exceptAll(via_index).count() == 0
    plan = vehicles.stops_of_vehicle(index, "rc43qf2109")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(vehicle_key,RC43QF2109)" in plan


def test_ad_hoc_sql_sees_the_ledger(spark, odd):
    stops = read_ledger(spark, odd)
    got = lookups.run_sql(stops, "SELECT count(*) AS n FROM traffic_stops WHERE is_arrested").first().n
    assert got == stops.filter(F.col("is_arrested")).count()


def test_each_reason_to_suspect_a_vehicle(spark):
    day = lambda text: datetime.date.fromisoformat(text)
    now = day("2013-02-01")
    # Invented plates, each named for what is known of it.
    submitted = ["ordinary 1", "FLAGGED1", "cleared 1", "later 1", "drugs1", "old drugs", "arrested", "often 1", "TMP 00 XX 0000", "unknown", None, " "]
    submissions = [(i, None, "Norvania", now, plate, "0") for i, plate in enumerate(submitted)] * 2 + [(99, None, None, None, None, "1")]
    stop = lambda plate, when, arrested=False, drugs=None: (plate, day(when), arrested, drugs)
    stops = [stop("Ordinary1", "2012-12-01"), stop("ordinary 1", "2012-12-02"), stop("DRUGS 1", "2012-02-02", drugs=True), stop("old drugs", "2012-02-01", drugs=True),
             stop("arrested", "2013-02-01", True), stop("arrested", "2013-02-02", drugs=True), *[stop("often1", f"2012-06-0{i}") for i in (1, 2, 3)],
             *[stop("TMP 00 XX 0000", "2013-01-01", True, True)] * 5, stop(None, "2013-01-01", True, True)]
    flags = [("flagged 1", day("2013-02-01"), None), ("flagged1", day("2012-01-01"), None), ("cleared 1", day("2013-01-01"), now), ("later 1", day("2013-02-02"), None),
             ("unknown", day("2012-01-01"), None)]
    found = posts.suspect_vehicle_alerts(
        spark.createDataFrame(submissions, "request_id long, logged_at timestamp, country_name string, stop_date date, vehicle_number string, drugs_related_stop string"),
        spark.createDataFrame(stops, "vehicle_number string, stop_date date, is_arrested boolean, drugs_related_stop boolean"),
        spark.createDataFrame(flags, "vehicle_number string, flagged_on date, cleared_on date"), frequent_stops=3).collect()
    assert len(found) == 5
    assert {submitted[r.request_id] if r.request_id < 99 else "now": r.reasons for r in found} == {
        "FLAGGED1": "flagged", "drugs1": "recent_drug_stop", "arrested": "recent_arrest", "often 1": "frequent_stops", "now": "drug_related_submission"}


def test_check_post_figures_add_up(spark, odd):
    stops = read_ledger(spark, odd)
    figures = assessment.check_post_performance(stops).toPandas()
    assert figures["total_stops"].sum() == stops.count()
    assert figures["quick_stop_percent"].between(0, 100).all()
    with_days = figures[figures["active_days"] > 0]
    assert ((with_days["stops_per_day"] - with_days["total_stops"] / with_days["active_days"]).abs() <= 0.005).all()
    assert pd.Series(figures["country_name"]).is_unique
