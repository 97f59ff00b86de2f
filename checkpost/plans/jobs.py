"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

A folder of tables holds ``traffic_stops.parquet`` (the ledger),
``stop_log_csv.parquet`` (the raw log as read from its text export) and
``stop_submissions.parquet`` (form submissions), and for the jobs on check posts
``post_stops.parquet`` and ``flagged_vehicles.parquet``. Jobs that must store a table
write it under the session's shared storage folder (``spark.checkpoint.dir``),
each run into a fresh folder, and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.operators import (
    activity,
    assessment,
    breakdowns,
    cleaning,
    history,
    labels,
    learning,
    ledger,
    lookups,
    metrics,
    patterns,
    plates,
    posts,
    prediction,
    quality,
    reports,
    routes,
    vehicles,
)
from checkpost.session import new_table_path
from checkpost.sources import FLAGS_TABLE, POST_STOPS_TABLE, read_ledger, read_stop_log, read_submissions, scan_table
from checkpost.sources.imports import import_stop_files as import_files

DEFAULT_COUNTRY = "Norvania"
DEFAULT_PLATE = "RC 43 QF 2109"
DEFAULT_AD_HOC_SQL = (
    "SELECT violation, count(*) AS stops FROM traffic_stops GROUP BY violation ORDER BY stops DESC"
)


def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, tables_dir)


# ---------------------------------------------------------------- the twenty reports


def top_drug_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_drug_vehicles(_stops(spark, tables_dir))


def vehicle_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vehicle_cardinality(_stops(spark, tables_dir))


def arrest_rate_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrest_rate_by_age(_stops(spark, tables_dir))


def gender_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.gender_by_country(_stops(spark, tables_dir))


def top_search_rate_race_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_search_rate_race_gender(_stops(spark, tables_dir))


def busiest_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_hour(_stops(spark, tables_dir))


def avg_duration_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_duration_by_violation(_stops(spark, tables_dir))


def arrest_rate_by_time_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrest_rate_by_time_period(_stops(spark, tables_dir))


def search_or_arrest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.search_or_arrest_counts(_stops(spark, tables_dir))


def young_driver_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.young_driver_violations(_stops(spark, tables_dir), under=25)


def search_or_arrest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.search_or_arrest_rate(_stops(spark, tables_dir))


def drug_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.drug_rate_by_country(_stops(spark, tables_dir))


def arrest_rate_by_country_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrest_rate_by_country_violation(_stops(spark, tables_dir))


def top_search_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_search_country(_stops(spark, tables_dir))


def yearly_arrests_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_arrests_by_country(_stops(spark, tables_dir))


def violations_by_race_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.violations_by_race_age(_stops(spark, tables_dir))


def stops_by_year_month_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stops_by_year_month_hour(_stops(spark, tables_dir))


def violation_rate_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.violation_rate_ranks(_stops(spark, tables_dir))


def demographics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demographics_by_country(_stops(spark, tables_dir))


def top_arrest_rate_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_arrest_rate_violations(_stops(spark, tables_dir))


# ---------------------------------------------------------------- metrics and lookups


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.headline_metrics(_stops(spark, tables_dir))


def country_headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.country_headline_metrics(_stops(spark, tables_dir))


def violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.violation_counts(_stops(spark, tables_dir))


def gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.gender_counts(_stops(spark, tables_dir))


def distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.distinct_countries(_stops(spark, tables_dir))


def stops_in_country(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return lookups.stops_in_country(_stops(spark, tables_dir), country)


def country_stop_count(
    spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    return lookups.country_stop_count(_stops(spark, tables_dir), country)


def distinct_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.distinct_durations(_stops(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.profile_columns(_stops(spark, tables_dir))


def run_ad_hoc_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_AD_HOC_SQL) -> DataFrame:
    return lookups.run_sql(_stops(spark, tables_dir), sql)


# ---------------------------------------------------------------- breakdowns


def search_rate_by_race_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.search_rate_by_race_gender(_stops(spark, tables_dir))


def search_drug_rate_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.search_drug_rate_by_race(_stops(spark, tables_dir))


def search_type_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.search_type_hit_rate(_stops(spark, tables_dir))


def flag_outcome_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.flag_outcome_consistency(_stops(spark, tables_dir))


def hourly_arrest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.hourly_arrest_rate(_stops(spark, tables_dir))


def monthly_stops_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.monthly_stops_by_country(_stops(spark, tables_dir))


def rolling_weekly_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.rolling_weekly_stops(_stops(spark, tables_dir))


def stops_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.stops_by_weekday_hour(_stops(spark, tables_dir))


def busiest_hour_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.busiest_hour_by_country(_stops(spark, tables_dir))


def top_violations_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.top_violations_per_country(_stops(spark, tables_dir))


def violation_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.violation_share_by_country(_stops(spark, tables_dir))


def yearly_violation_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.yearly_violation_trends(_stops(spark, tables_dir))


def outcome_counts_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.outcome_counts_by_violation(_stops(spark, tables_dir))


def check_post_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload and efficiency per check post and officer."""
    return assessment.post_performance(scan_table(spark, tables_dir, POST_STOPS_TABLE))


def violation_detection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assessment.violation_detection_rate(_stops(spark, tables_dir))


# ---------------------------------------------------------------- raw log


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_empty_columns(read_stop_log(spark, tables_dir))


def load_stop_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw log and store it as a new ledger table."""
    return cleaning.load_stop_log(read_stop_log(spark, tables_dir), new_table_path(spark, "ledger"))


def validate_stop_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write unreadable raw rows to a new quarantine table and return it."""
    return cleaning.quarantine_stop_log(
        read_stop_log(spark, tables_dir), new_table_path(spark, "quarantine")
    )


# ---------------------------------------------------------------- data accuracy


def find_repeated_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.find_repeated_stops(_stops(spark, tables_dir))


def dedupe_stop_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the deduplicated ledger as a new table and return it."""
    return quality.write_deduped_ledger(_stops(spark, tables_dir), new_table_path(spark, "deduped_ledger"))


def unify_ledger_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger with one spelling per label as a new table and return it."""
    return _stored(labels.unify_labels(_stops(spark, tables_dir)), "unified_ledger")


# ---------------------------------------------------------------- vehicles


def vehicle_stop_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the per-vehicle summary keyed by vehicle_key and return it."""
    return vehicles.write_vehicle_history(_stops(spark, tables_dir), new_table_path(spark, "vehicle_history"))


def stops_of_vehicle(spark: SparkSession, tables_dir: str, plate: str = DEFAULT_PLATE) -> DataFrame:
    return vehicles.stops_of_vehicle(_stops(spark, tables_dir), plate)


def approx_unique_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicles.approx_unique_vehicles(_stops(spark, tables_dir))


def approx_unique_vehicles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicles.approx_unique_vehicles_by_country(_stops(spark, tables_dir))


def _stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicles.write_vehicle_history(_stops(spark, tables_dir), new_table_path(spark, "vehicle_history"))


def enrich_submissions_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = _stored_history(spark, tables_dir)
    return vehicles.enrich_submissions_with_history(read_submissions(spark, tables_dir), history)


def suspect_vehicle_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags = scan_table(spark, tables_dir, FLAGS_TABLE)
    return posts.suspect_vehicle_alerts(read_submissions(spark, tables_dir), _stops(spark, tables_dir), flags)


# ---------------------------------------------------------------- prediction


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_table_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cohort_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cohort lookup as a table and return it."""
    return _stored(prediction.cohort_modes(_stops(spark, tables_dir)), "cohort_modes")


def gender_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the gender lookup as a table and return it."""
    return _stored(prediction.gender_modes(_stops(spark, tables_dir)), "gender_modes")


def _lookups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return cohort_modes(spark, tables_dir), gender_modes(spark, tables_dir)


def predict_stop_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohorts, genders = _lookups(spark, tables_dir)
    return prediction.predict_stop_outcomes(read_submissions(spark, tables_dir), cohorts, genders)


def describe_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohorts, genders = _lookups(spark, tables_dir)
    return prediction.describe_predictions(read_submissions(spark, tables_dir), cohorts, genders)


def learned_outcome_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.learned_predictions_job(
        _stops(spark, tables_dir), read_submissions(spark, tables_dir), "stop_outcome",
        new_table_path(spark, "outcome_model"),
    )


def learned_violation_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.learned_predictions_job(
        _stops(spark, tables_dir), read_submissions(spark, tables_dir), "violation",
        new_table_path(spark, "violation_model"),
    )


# ---------------------------------------------------------------- submission ledger


def log_new_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the folder's delivered submissions into a new submission ledger and return it."""
    return ledger.merge_submissions(read_submissions(spark, tables_dir), new_table_path(spark, "submission_ledger"))


def add_submissions_to_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the folder's stops and submissions as one new central ledger and return it."""
    path = new_table_path(spark, "central_ledger")
    ledger.start_central_ledger(_stops(spark, tables_dir), path)
    return ledger.add_submissions(read_submissions(spark, tables_dir), path)


# ---------------------------------------------------------------- check posts and patterns


def vehicle_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.vehicle_movements(scan_table(spark, tables_dir, POST_STOPS_TABLE))


def vehicles_travelling_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.vehicles_travelling_together(scan_table(spark, tables_dir, POST_STOPS_TABLE))


def crime_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.crime_patterns(_stops(spark, tables_dir))


def backtest_predictions(spark: SparkSession, tables_dir: str, split_date: str = "2012-01-01") -> DataFrame:
    """Accuracy, on stops since ``split_date``, of predictions learned from the stops before it."""
    stops, split = _stops(spark, tables_dir), F.lit(split_date).cast("date")
    history = stops.filter(F.col("stop_date") < split)
    cohorts = _stored(prediction.cohort_modes(history), "past_cohort_modes")
    genders = _stored(prediction.gender_modes(history), "past_gender_modes")
    return prediction.score_past_stops(stops.filter(F.col("stop_date") >= split), cohorts, genders)


def predict_stops_as_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.predict_stops_as_of_day(_stops(spark, tables_dir))


def mistyped_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.mistyped_plates(_stops(spark, tables_dir))


def cloned_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.cloned_plates(scan_table(spark, tables_dir, POST_STOPS_TABLE))


def officer_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.officer_shifts(scan_table(spark, tables_dir, POST_STOPS_TABLE))


def sudden_rises_at_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sudden_rises_at_posts(scan_table(spark, tables_dir, POST_STOPS_TABLE))


def time_between_stops(spark: SparkSession, tables_dir: str, first_month: str = "2012-01", last_month: str = "2012-12") -> DataFrame:
    return activity.time_between_stops_in(scan_table(spark, tables_dir, POST_STOPS_TABLE), first_month, last_month)


def import_stop_files(spark: SparkSession, path: str, ledger_path: str) -> DataFrame:
    """Import exported CSV files at ``path`` into the ledger at ``ledger_path``, each file once."""
    return import_files(spark, path, ledger_path)
