"""Every query with a fixed result is compared with its DuckDB statement.

Both engines read the same tables: the regular sf0.01 tables and the small
tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from checkpost.operators import (
    activity,
    assessment,
    breakdowns,
    cleaning,
    labels,
    ledger,
    lookups,
    metrics,
    patterns,
    posts,
    prediction,
    quality,
    reports,
    vehicles,
)
from checkpost.plans import dashboard, jobs
from checkpost.streaming import submissions as streams

from .conftest import assert_same_rows, duck

CASES = {
    "update_dashboard": (dashboard.update_dashboard_job, dashboard.HEADLINE_AND_CHARTS_SQL),
    "unify_ledger_labels": (jobs.unify_ledger_labels, labels.UNIFIED_LEDGER_SQL),
    "stream_repeat_stop_alerts": (streams.stream_repeat_stop_alerts_job, posts.REPEAT_STOP_ALERTS_SQL),
    "top_drug_vehicles": (jobs.top_drug_vehicles, reports.TOP_DRUG_VEHICLES_SQL),
    "vehicle_cardinality": (jobs.vehicle_cardinality, reports.VEHICLE_CARDINALITY_SQL),
    "arrest_rate_by_age": (jobs.arrest_rate_by_age, reports.ARREST_RATE_BY_AGE_SQL),
    "gender_by_country": (jobs.gender_by_country, reports.GENDER_BY_COUNTRY_SQL),
    "top_search_rate_race_gender": (jobs.top_search_rate_race_gender, reports.TOP_SEARCH_RATE_RACE_GENDER_SQL),
    "busiest_hour": (jobs.busiest_hour, reports.BUSIEST_HOUR_SQL),
    "avg_duration_by_violation": (jobs.avg_duration_by_violation, reports.AVG_DURATION_BY_VIOLATION_SQL),
    "arrest_rate_by_time_period": (jobs.arrest_rate_by_time_period, reports.ARREST_RATE_BY_TIME_PERIOD_SQL),
    "search_or_arrest_counts": (jobs.search_or_arrest_counts, reports.SEARCH_OR_ARREST_COUNTS_SQL),
    "young_driver_violations": (jobs.young_driver_violations, reports.YOUNG_DRIVER_VIOLATIONS_SQL),
    "search_or_arrest_rate": (jobs.search_or_arrest_rate, reports.SEARCH_OR_ARREST_RATE_SQL),
    "drug_rate_by_country": (jobs.drug_rate_by_country, reports.DRUG_RATE_BY_COUNTRY_SQL),
    "arrest_rate_by_country_violation": (
        jobs.arrest_rate_by_country_violation,
        reports.ARREST_RATE_BY_COUNTRY_VIOLATION_SQL,
    ),
    "top_search_country": (jobs.top_search_country, reports.TOP_SEARCH_COUNTRY_SQL),
    "yearly_arrests_by_country": (jobs.yearly_arrests_by_country, reports.YEARLY_ARRESTS_BY_COUNTRY_SQL),
    "violations_by_race_age": (jobs.violations_by_race_age, reports.VIOLATIONS_BY_RACE_AGE_SQL),
    "stops_by_year_month_hour": (jobs.stops_by_year_month_hour, reports.STOPS_BY_YEAR_MONTH_HOUR_SQL),
    "violation_rate_ranks": (jobs.violation_rate_ranks, reports.VIOLATION_RATE_RANKS_SQL),
    "demographics_by_country": (jobs.demographics_by_country, reports.DEMOGRAPHICS_BY_COUNTRY_SQL),
    "top_arrest_rate_violations": (jobs.top_arrest_rate_violations, reports.TOP_ARREST_RATE_VIOLATIONS_SQL),
    "headline_metrics": (jobs.headline_metrics, metrics.HEADLINE_METRICS_SQL),
    "country_headline_metrics": (jobs.country_headline_metrics, metrics.COUNTRY_HEADLINE_METRICS_SQL),
    "violation_counts": (jobs.violation_counts, metrics.VIOLATION_COUNTS_SQL),
    "gender_counts": (jobs.gender_counts, metrics.GENDER_COUNTS_SQL),
    "distinct_countries": (jobs.distinct_countries, lookups.DISTINCT_COUNTRIES_SQL),
    "stops_in_country": (jobs.stops_in_country, lookups.STOPS_IN_COUNTRY_SQL),
    "country_stop_count": (jobs.country_stop_count, lookups.COUNTRY_STOP_COUNT_SQL),
    "distinct_durations": (jobs.distinct_durations, lookups.DISTINCT_DURATIONS_SQL),
    "profile_columns": (jobs.profile_columns, lookups.PROFILE_COLUMNS_SQL),
    "search_rate_by_race_gender": (jobs.search_rate_by_race_gender, breakdowns.SEARCH_RATE_BY_RACE_GENDER_SQL),
    "search_drug_rate_by_race": (jobs.search_drug_rate_by_race, breakdowns.SEARCH_DRUG_RATE_BY_RACE_SQL),
    "search_type_hit_rate": (jobs.search_type_hit_rate, breakdowns.SEARCH_TYPE_HIT_RATE_SQL),
    "flag_outcome_consistency": (jobs.flag_outcome_consistency, breakdowns.FLAG_OUTCOME_CONSISTENCY_SQL),
    "hourly_arrest_rate": (jobs.hourly_arrest_rate, breakdowns.HOURLY_ARREST_RATE_SQL),
    "monthly_stops_by_country": (jobs.monthly_stops_by_country, breakdowns.MONTHLY_STOPS_BY_COUNTRY_SQL),
    "rolling_weekly_stops": (jobs.rolling_weekly_stops, breakdowns.ROLLING_WEEKLY_STOPS_SQL),
    "stops_by_weekday_hour": (jobs.stops_by_weekday_hour, breakdowns.STOPS_BY_WEEKDAY_HOUR_SQL),
    "busiest_hour_by_country": (jobs.busiest_hour_by_country, breakdowns.BUSIEST_HOUR_BY_COUNTRY_SQL),
    "top_violations_per_country": (jobs.top_violations_per_country, breakdowns.TOP_VIOLATIONS_PER_COUNTRY_SQL),
    "violation_share_by_country": (jobs.violation_share_by_country, breakdowns.VIOLATION_SHARE_BY_COUNTRY_SQL),
    "yearly_violation_trends": (jobs.yearly_violation_trends, breakdowns.YEARLY_VIOLATION_TRENDS_SQL),
    "outcome_counts_by_violation": (jobs.outcome_counts_by_violation, breakdowns.OUTCOME_COUNTS_BY_VIOLATION_SQL),
    "violation_detection_rate": (jobs.violation_detection_rate, assessment.VIOLATION_DETECTION_RATE_SQL),
    "drop_empty_columns": (jobs.drop_empty_columns, cleaning.DROP_EMPTY_COLUMNS_SQL),
    "load_stop_log": (jobs.load_stop_log, cleaning.LOAD_STOP_LOG_SQL),
    "validate_stop_log": (jobs.validate_stop_log, cleaning.VALIDATE_STOP_LOG_SQL),
    "find_repeated_stops": (jobs.find_repeated_stops, quality.FIND_REPEATED_STOPS_SQL),
    "dedupe_stop_ledger": (jobs.dedupe_stop_ledger, quality.DEDUPE_STOP_LEDGER_SQL),
    "vehicle_stop_history": (jobs.vehicle_stop_history, vehicles.VEHICLE_STOP_HISTORY_SQL),
    "stops_of_vehicle": (jobs.stops_of_vehicle, vehicles.STOPS_OF_VEHICLE_SQL),
    "enrich_submissions_with_history": (
        jobs.enrich_submissions_with_history,
        vehicles.ENRICH_SUBMISSIONS_WITH_HISTORY_SQL,
    ),
    "cohort_modes": (jobs.cohort_modes, prediction.COHORT_MODES_SQL),
    "gender_modes": (jobs.gender_modes, prediction.GENDER_MODES_SQL),
    "predict_stop_outcomes": (jobs.predict_stop_outcomes, prediction.PREDICT_STOP_OUTCOMES_SQL),
    "describe_predictions": (jobs.describe_predictions, prediction.DESCRIBE_PREDICTIONS_SQL),
    "log_new_stops": (jobs.log_new_stops, streams.SUBMISSION_LEDGER_SQL),
    "stream_new_stop_logs": (streams.stream_new_stop_logs_job, streams.SUBMISSION_LEDGER_SQL),
    "stream_predict_submissions": (streams.stream_predict_submissions_job, prediction.PREDICT_STOP_OUTCOMES_SQL),
    "stream_submission_counts": (streams.stream_submission_counts_job, streams.SUBMISSION_COUNTS_SQL),
    "stream_live_metrics": (streams.stream_live_metrics_job, streams.LIVE_METRICS_SQL),
    "stream_late_logs": (streams.stream_late_logs_job, streams.LATE_LOGS_SQL),
    "stream_flagged_vehicle_alerts": (streams.stream_flagged_vehicle_alerts_job, posts.FLAGGED_VEHICLE_ALERTS_SQL),
    "vehicle_movements": (jobs.vehicle_movements, posts.VEHICLE_MOVEMENTS_SQL),
    "vehicles_travelling_together": (jobs.vehicles_travelling_together, posts.VEHICLES_TRAVELLING_TOGETHER_SQL),
    "crime_patterns": (jobs.crime_patterns, patterns.CRIME_PATTERNS_SQL),
    "backtest_predictions": (jobs.backtest_predictions, prediction.BACKTEST_SQL),
    "officer_shifts": (jobs.officer_shifts, activity.OFFICER_SHIFTS_SQL),
    "sudden_rises_at_posts": (jobs.sudden_rises_at_posts, activity.SUDDEN_RISES_SQL),
    "add_submissions_to_ledger": (jobs.add_submissions_to_ledger, ledger.CENTRAL_LEDGER_SQL),
}

ORDERED = {
    "gender_by_country",
    "yearly_arrests_by_country",
    "profile_columns",
    "drop_empty_columns",
    "violation_counts",
    "gender_counts",
    "distinct_countries",
    "distinct_durations",
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    got = job(spark, tables_dir).toPandas()
    want = duck(tables_dir).execute(sql).fetchdf()
    assert_same_rows(got, want, ordered=name in ORDERED)
