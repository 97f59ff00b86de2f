"""Properties that hold whatever the data: totals add up, rates are bounded, layout does not matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from checkpost.operators import breakdowns, cleaning, metrics, prediction, quality, reports, vehicles
from checkpost.sources import read_ledger, read_stop_log, read_submissions, scan_csv


def test_group_counts_sum_to_rows(spark, odd):
    stops = read_ledger(spark, odd)
    total = stops.count()
    for frame, column in [
        (reports.arrest_rate_by_age(stops), "total_stops"),
        (reports.gender_by_country(stops), "driver_count"),
        (reports.demographics_by_country(stops), "total_count"),
        (breakdowns.outcome_counts_by_violation(stops), "stop_count"),
        (breakdowns.hourly_arrest_rate(stops), "total_stops"),
    ]:
        assert frame.agg(F.sum(column)).first()[0] == total
    by_country = metrics.country_headline_metrics(stops).agg(*[F.sum(c) for c in ["total_stops", "total_arrests", "total_warnings", "drug_related_stops"]]).first()
    assert tuple(by_country) == tuple(metrics.headline_metrics(stops).first())


def test_rates_are_percentages(spark, odd):
    stops = read_ledger(spark, odd)
    for frame, column in [
        (reports.arrest_rate_by_country_violation(stops), "percent_arrest_rate"),
        (breakdowns.violation_share_by_country(stops), "share_percent"),
        (breakdowns.search_rate_by_race_gender(stops), "search_rate_percent"),
    ]:
        low, high = frame.agg(F.min(column), F.max(column)).first()
        assert 0 <= low <= high <= 100


def test_flag_outcome_identity(spark, odd):
    for r in breakdowns.flag_outcome_consistency(read_ledger(spark, odd)).collect():
        assert r.flag_arrests - r.flag_only == r.outcome_arrests - r.outcome_only


def test_repartitioning_changes_nothing(spark, odd):
    stops = read_ledger(spark, odd)
    shuffled = stops.repartition(13, "vehicle_number")
    for report in [reports.violation_rate_ranks, reports.avg_duration_by_violation, prediction.cohort_modes]:
        assert sorted(map(tuple, report(stops).collect()), key=repr) == sorted(
            map(tuple, report(shuffled).collect()), key=repr
        )


def test_dedupe_is_idempotent_and_complete(spark, odd):
    stops = read_ledger(spark, odd)
    once = quality.dedupe_stop_ledger(stops)
    assert once.count() == quality.dedupe_stop_ledger(once).count() == stops.distinct().count()
    copies = quality.find_repeated_stops(stops).agg(F.sum(F.col("copies") - 1)).first()[0]
    assert stops.count() - once.count() == copies


def test_cleaning_is_idempotent_on_its_output(spark, odd):
    clean = cleaning.clean_stop_log(read_stop_log(spark, odd))
    as_text = clean.select([F.col(c).cast("string").alias(c) for c in clean.columns])
    again = cleaning.clean_stop_log(as_text)
    assert clean.exceptAll(again).count() == 0 and again.exceptAll(clean).count() == 0


def test_csv_round_trip_binds_columns_by_name(spark, sf001, tmp_path):
    raw = read_stop_log(spark, sf001)
    reordered = raw.select(*reversed(raw.columns))
    path = str(tmp_path / "log_csv")
    (
        reordered.write.option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    back = cleaning.clean_stop_log(scan_csv(spark, path))
    direct = cleaning.clean_stop_log(raw)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_one_prediction_per_request(spark, odd):
    stops, subs = read_ledger(spark, odd), read_submissions(spark, odd)
    scored = prediction.predict_stop_outcomes(subs, prediction.cohort_modes(stops), prediction.gender_modes(stops))
    assert scored.count() == scored.select("request_id").distinct().count() == subs.select("request_id").distinct().count()


def test_approximate_distinct_within_five_percent(spark, sf001):
    stops = read_ledger(spark, sf001)
    exact = reports.vehicle_cardinality(stops).first().unique_vehicles
    approx = vehicles.approx_unique_vehicles(stops).first().approx_unique_vehicles
    assert abs(approx - exact) <= 0.05 * exact
    exact_by = {r.country_name: r.n for r in stops.groupBy("country_name").agg(F.count_distinct("vehicle_number").alias("n")).collect()}
    for r in vehicles.approx_unique_vehicles_by_country(stops).collect():
        assert abs(r.approx_vehicles - exact_by[r.country_name]) <= max(0.05 * exact_by[r.country_name], 0)


def test_plans_stay_in_the_jvm_and_push_filters(spark, sf001):
    stops = read_ledger(spark, sf001)
    for frame in [reports.violation_rate_ranks(stops), prediction.cohort_modes(stops), cleaning.clean_stop_log(read_stop_log(spark, sf001))]:
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    from checkpost.operators import lookups

    plan = lookups.stops_in_country(stops, "Norvania")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country_name), EqualTo(country_name,Norvania)]" in plan


def test_parquet_round_trip_with_year_partitions(spark, odd, tmp_path):
    from checkpost.sources import read_stored_ledger, write_ledger

    stops = read_ledger(spark, odd)
    path = write_ledger(stops, str(tmp_path / "ledger"))
    back = read_stored_ledger(spark, path)
    assert back.schema == stops.schema
    assert back.exceptAll(stops).count() == 0 and stops.exceptAll(back).count() == 0
    one_year = spark.read.parquet(path).filter(F.col("stop_year") == 2010)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(stop_year" in plan
    assert one_year.count() == stops.filter(F.year("stop_date") == 2010).count()
