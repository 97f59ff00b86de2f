"""Hand-checked results on a dozen raw rows with the awkward cases the ledger must survive.

The rows below are made up for this test: fictional countries, plates and
people. Row 6 has blanks around its arrest flag, the ``notes`` column is empty
in every row, row 7 has an impossible date and row 10 a fractional age text.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from checkpost.operators import cleaning, metrics, prediction, reports
from checkpost.sources import scan_csv

RAW_CSV = """stop_date,stop_time,country_name,driver_gender,driver_age_raw,driver_age,driver_race,violation_raw,violation,search_conducted,search_type,stop_outcome,is_arrested,stop_duration,drugs_related_stop,vehicle_number,notes
2020-01-05,00:00:00,Northland,M,19,19,Group A,speed,Speeding,False,,Warning,False,0-15 Min,False,V1,
2020-01-05,17:59:59,Northland,M,19,19,Group A,belt,Seatbelt,False,None,Citation,0,16-30 Min,False,V2,
2020-02-29,18:00:00,Northland,F,20,20,Group B,dui,DUI,True,Vehicle Search,Arrest,True,30+ Min,True,V3,
2020-12-31,23:59:59,Southland,F,24,24,Group B,dui,DUI,True,Frisk,Arrest Driver,1,30+ Min,True,V3,
2021-01-01,9:05,Southland,M,25,25,Group A,speed,Speeding,True,VEHICLE SEARCH,Warning,False,0-15 Min,True,V1,
2021-3-15,09:30:00,Southland,M,29,29,Group B,speed,Speeding,False,NA,arrest, True ,6-15 Min,False,V4,
2021-02-30,14:30:00,Northland,F,49,49,Group A,signal,Signal,False,,Citation,False,,False,V5,
2021-06-01,,Southland,M,50,50,Group B,belt,Seatbelt,False,,,False,16-30 Min,False,,
2021-06-01,18:45:00,Northland,F,69,69,Group A,,,False,,Warning,False,0-15 Min,False,V6,
2021-07-04,12:00:00,,M,70,70.0,Group A,speed,Speeding,False,,Citation,,16-30 Min,False,V7,
2021-07-04,03:10:00,Northland,M,,,Group B,speed,Speeding,False,,Citation,False,0-15 Min,False,V8,
2021-08-09,20:20:00,Southland,,35,35,Group A,signal,Signal,False,,Warning,True,6-15 Min,False,V9,
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("raw") / "stops.csv"
    path.write_text(RAW_CSV)
    return scan_csv(spark, str(path))


@pytest.fixture(scope="module")
def stops(raw):
    return cleaning.clean_stop_log(raw).cache()


def test_empty_column_found_and_sparse_columns_kept(raw):
    kept = {r.column_name: r.kept for r in cleaning.drop_empty_columns(raw).collect()}
    assert [c for c, k in kept.items() if not k] == ["notes"]


def test_cleaning_types_and_values(stops):
    rows = stops.collect()
    assert len(rows) == 12
    assert stops.columns[:2] == ["stop_date", "stop_time"] and len(stops.columns) == 14
    assert sum(r.search_type == "None" for r in rows) == 9
    assert [i + 1 for i, r in enumerate(rows) if r.stop_date is None] == [7]
    assert rows[5].stop_date == datetime.date(2021, 3, 15)
    assert [i + 1 for i, r in enumerate(rows) if r.is_arrested] == [3, 4, 6, 12]
    assert all(r.is_arrested is not None for r in rows)
    assert rows[9].driver_age == 70 and rows[10].driver_age is None


def test_headline_counts(stops):
    row = metrics.headline_metrics(stops).first()
    assert (row.total_stops, row.total_arrests, row.total_warnings, row.drug_related_stops) == (12, 3, 4, 3)


def test_empty_ledger_gives_zeros(stops):
    row = metrics.headline_metrics(stops.limit(0)).first()
    assert tuple(row) == (0, 0, 0, 0)


def test_top_drug_vehicles_filters_before_grouping(stops):
    assert [tuple(r) for r in reports.top_drug_vehicles(stops).collect()] == [("V3", 2), ("V1", 1)]


def test_null_plate_is_not_a_vehicle(stops):
    assert tuple(reports.vehicle_cardinality(stops).first()) == (9, 12)


def test_age_bands_and_null_age(stops):
    got = {r.age_group: (r.total_arrests, r.total_stops, r.arrest_rate_percent) for r in reports.arrest_rate_by_age(stops).collect()}
    assert got["30-39"] == (1, 1, 100.0)
    assert got["20-29"] == (3, 4, 75.0)
    assert got["Under 20"] == (0, 2, 0.0)
    assert got["70 and above"] == (0, 2, 0.0)
    assert got["40-49"] == got["50-59"] == got["60-69"] == (0, 1, 0.0)
    order = [r.age_group for r in reports.arrest_rate_by_age(stops).collect()]
    assert order[:2] == ["30-39", "20-29"]


def test_top_search_rate_pair(stops):
    assert tuple(reports.top_search_rate_race_gender(stops).first()) == ("Group B", "F", 2, 2, 100.0)


def test_busiest_hour_tie_goes_to_smaller_hour(stops):
    assert tuple(reports.busiest_hour(stops).first()) == (9, 2)


def test_average_duration_rounds_half_up(stops):
    got = {r.violation: r.avg_stop_duration for r in reports.avg_duration_by_violation(stops).collect()}
    assert got == {"DUI": 35.0, "Seatbelt": 23.0, "Speeding": 11.38, None: 7.5, "Signal": None}


def test_day_and_night_edges(stops):
    got = {r.time_period: (r.total_arrests, r.total_stops, r.arrest_rate_percent) for r in reports.arrest_rate_by_time_period(stops).collect()}
    assert got == {"Night (18-24)": (3, 4, 75.0), "Morning (0-17)": (1, 7, 14.29), None: (0, 1, 0.0)}


def test_vehicle_search_or_arrest_outcome_ignores_case_only(stops):
    assert [tuple(r) for r in reports.search_or_arrest_counts(stops).collect()] == [("Speeding", 2), ("DUI", 1)]


def test_young_drivers(stops):
    got = [tuple(r) for r in reports.young_driver_violations(stops).collect()]
    assert got == [("DUI", 2), ("Seatbelt", 1), ("Speeding", 1)]


def test_search_or_arrest_rate_is_descending(stops):
    got = [(r.violation, r.percent_searched_or_arrested) for r in reports.search_or_arrest_rate(stops).collect()]
    assert got == [("DUI", 100.0), ("Signal", 50.0), ("Speeding", 40.0), (None, 0.0), ("Seatbelt", 0.0)]


def test_top_search_country_by_count(stops):
    assert tuple(reports.top_search_country(stops).first()) == ("Southland", 5, 2, 40.0)


def test_violations_by_race_age_counts_non_null_violations(stops):
    got = {(r.driver_race, r.age_group): r.total_violations for r in reports.violations_by_race_age(stops).collect()}
    assert got[("Group A", "50 and above")] == 1


def test_violation_rank_ties(stops):
    got = {r.violation: (r.search_rank, r.arrest_rank) for r in reports.violation_rate_ranks(stops).collect()}
    assert got == {"DUI": (1, 1), "Speeding": (2, 3), "Signal": (3, 2), "Seatbelt": (3, 4), None: (3, 4)}


def test_rate_rounding_is_exact(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 5), (5, 5)], "k long, n long")
    from checkpost.functions import rate_percent

    got = [r.p for r in df.select(rate_percent("k", "n").alias("p")).collect()]
    assert got == [14.38, 33.33, 66.67, 0.0, 100.0]


REQUESTS = [
    (1, "Male", 19, "0", "0"),
    (2, "Female", 20, "1", "1"),
    (3, "Male", 80, "0", "0"),
    (4, "Male", 50, "0", "0"),
]


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        (rid, datetime.datetime(2013, 1, 5, 15, 0), datetime.date(2013, 1, 5), "14:30:00", "Northland",
         gender, age, "Group A", search, "", drugs, "0-15 Min", f"V{rid}")
        for rid, gender, age, search, drugs in REQUESTS
    ]
    from checkpost.schema import SUBMISSION_SCHEMA

    df = spark.createDataFrame(rows, SUBMISSION_SCHEMA)
    return df.union(df.limit(2))


def test_prediction_tiers_and_ties(stops, requests):
    scored = prediction.predict_stop_outcomes(requests, prediction.cohort_modes(stops), prediction.gender_modes(stops))
    got = {r.request_id: (r.match_level, r.predicted_outcome, r.predicted_violation) for r in scored.collect()}
    assert got == {
        1: ("exact", "Citation", "Seatbelt"),
        2: ("exact", "Arrest", "DUI"),
        3: ("gender", "Citation", "Speeding"),
        4: ("exact", None, "Seatbelt"),
    }


def test_default_tier_uses_lower_case_constants(stops, requests):
    men_only = stops.filter(F.col("driver_gender") == "M")
    women = requests.filter(F.col("driver_gender") == "Female")
    scored = prediction.predict_stop_outcomes(women, prediction.cohort_modes(men_only), prediction.gender_modes(men_only))
    assert [tuple(r)[1:] for r in scored.collect()] == [("default", "warning", "speeding")]


def test_summary_sentence(stops, requests):
    text = prediction.describe_predictions(
        requests.filter(F.col("request_id") == 1), prediction.cohort_modes(stops), prediction.gender_modes(stops)
    ).first().summary
    assert text == (
        "Predicted Violation: Seatbelt. Predicted Stop Outcome: Citation. A 19-year-old M driver in "
        "Northland was stopped at 02:30 PM on 2013-01-05. No Search was Conducted, and the stop was not "
        "drug-related. Stop Duration: 0-15 Min. Vehicle Number: V1."
    )


def test_quarantine_names_failed_columns(spark):
    from checkpost.schema import RAW_LOG_SCHEMA

    def raw_row(**values):
        return tuple(values.get(f.name) for f in RAW_LOG_SCHEMA.fields)

    rows = [
        raw_row(stop_date="2010-13-01"),
        raw_row(stop_date="2010-01-05", driver_age="27 yrs", search_conducted="yes", is_arrested="N"),
        raw_row(stop_date="NA", driver_age=" 33 ", search_conducted=" TRUE ", is_arrested="1.0"),
        raw_row(stop_date="2010-1-5", driver_age="27.0", drugs_related_stop="0.0", is_arrested=""),
        raw_row(stop_date="2010-02-03", driver_age="99999999999"),
    ]
    raw = spark.createDataFrame(rows, RAW_LOG_SCHEMA)
    got = [(r.stop_date, r.failed_column) for r in cleaning.validate_stop_log(raw).collect()]
    assert sorted(got) == sorted(
        [("2010-13-01", "stop_date"), ("2010-01-05", "driver_age"), ("2010-01-05", "search_conducted"),
         ("2010-01-05", "is_arrested")]
    )


def test_single_cleaning_steps(spark):
    from checkpost.schema import RAW_LOG_SCHEMA

    raw = spark.createDataFrame(
        [tuple({"driver_gender": " m\t", "driver_age": "41.0", "search_conducted": "TRUE", "drugs_related_stop": "0",
                "driver_age_raw": "1970", "violation_raw": "x"}.get(f.name) for f in RAW_LOG_SCHEMA.fields)],
        RAW_LOG_SCHEMA,
    )
    assert "driver_age_raw" not in cleaning.drop_raw_columns(raw).columns
    typed = cleaning.clean_stop_log(raw)
    row = cleaning.cast_features(cleaning.normalize_gender(typed)).first()
    assert (row.driver_gender, row.driver_age, row.search_conducted, row.drugs_related_stop) == ("M", 41, 1, 0)
    assert typed.first().search_type == "None" and typed.first().is_arrested is False


def test_scoring_joins_are_broadcast(stops, requests):
    scored = prediction.predict_stop_outcomes(requests, prediction.cohort_modes(stops), prediction.gender_modes(stops))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2 or plan.count("BroadcastExchange") >= 2


def test_load_accepts_empty_log_and_missing_columns(spark, raw, tmp_path):
    empty = cleaning.load_stop_log(raw.limit(0), str(tmp_path / "empty"))
    assert empty.count() == 0 and len(empty.columns) == 14
    without_search_type = raw.drop("search_type", "stop_duration")
    loaded = cleaning.load_stop_log(without_search_type, str(tmp_path / "partial"))
    assert loaded.columns == cleaning.clean_stop_log(raw).columns
    assert loaded.filter(F.col("search_type") != "None").count() == 0
    assert loaded.filter(F.col("stop_duration").isNotNull()).count() == 0
    assert loaded.count() == 12


def test_place_without_dates_has_no_daily_rate(stops):
    from checkpost.operators.assessment import check_post_performance

    undated = stops.withColumn("stop_date", F.lit(None).cast("date"))
    assert {r.stops_per_day for r in check_post_performance(undated).collect()} == {None}
