"""Compute and store every dashboard figure from the ledger in one pass, and keep the figures up to date.

The dashboard shows headline counts (overall and per country), two charts, the
filter lookups, the twenty reports, a few further breakdowns and the
prediction lookups. All grouped figures are made of the same
per-group counts (:mod:`checkpost.operators.measures`), so a refresh computes
them for every dimension set the figures need with one grouping-sets
aggregation: the ledger is scanned once, rows are expanded per set and
partially aggregated before a single shuffle. The result (the "count cube") is
stored partitioned by grouping id, and each figure is finished from its own
slice, which partition pruning reads alone. The two prediction lookups need
the most common value per cohort; they are finished from counts per
(cohort, value), which the same pass computes.

All counts are sums, so new stops are counted alone and added to what is stored: an update never reads
the ledger again. A dashboard folder holds

* ``counts``: a count cube per update, the first of which is the refresh;
* ``added``: the submissions that each later update counted;
* ``updates``: the updates that are whole. Counts of an update that broke off are in no figure;
* ``figures``: a set of tables for each state of the dashboard, and ``manifests``, which names them.

Updates of one dashboard must not run at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from checkpost.operators import breakdowns, lookups, metrics, prediction, reports
from checkpost.operators.ledger import CENTRAL_LEDGER_SQL, LEDGER_SCHEMA, as_stops, not_yet_in
from checkpost.operators.measures import add_up, cube_slice, grouping_sets
from checkpost.schema import LEDGER_SCHEMA as STOPS_SCHEMA
from checkpost.schema import SUBMISSION_COLUMNS
from checkpost.session import new_table_path
from checkpost.sources import read_ledger, read_submissions

# Figures finished from grouped counts: name -> (dimensions, finisher).
COUNT_FIGURES: dict[str, tuple[list[str], Callable[[DataFrame], DataFrame]]] = {
    "headline_metrics": ([], metrics.headline_metrics_of),
    "violation_counts": (["violation"], metrics.violation_counts_of),
    "gender_counts": (["driver_gender"], metrics.gender_counts_of),
    "distinct_countries": (["country_name"], lookups.distinct_countries_of),
    "distinct_durations": (["stop_duration"], lookups.distinct_durations_of),
    "top_drug_vehicles": (["vehicle_number"], reports.top_drug_vehicles_of),
    "vehicle_cardinality": (["vehicle_number"], reports.vehicle_cardinality_of),
    "arrest_rate_by_age": (["age_group_seven"], reports.arrest_rate_by_age_of),
    "gender_by_country": (["country_name", "driver_gender"], reports.gender_by_country_of),
    "top_search_rate_race_gender": (["driver_race", "driver_gender"], reports.top_search_rate_race_gender_of),
    "busiest_hour": (["hour_of_day"], reports.busiest_hour_of),
    "avg_duration_by_violation": (["violation"], reports.avg_duration_by_violation_of),
    "arrest_rate_by_time_period": (["time_period"], reports.arrest_rate_by_time_period_of),
    "search_or_arrest_counts": (["violation"], reports.search_or_arrest_counts_of),
    "young_driver_violations": (["violation"], reports.young_driver_violations_of),
    "search_or_arrest_rate": (["violation"], reports.search_or_arrest_rate_of),
    "drug_rate_by_country": (["country_name"], reports.drug_rate_by_country_of),
    "arrest_rate_by_country_violation": (["country_name", "violation"], reports.arrest_rate_by_country_violation_of),
    "top_search_country": (["country_name"], reports.top_search_country_of),
    "yearly_arrests_by_country": (["country_name", "stop_year"], reports.yearly_arrests_by_country_of),
    "violations_by_race_age": (["driver_race", "age_group_five"], reports.violations_by_race_age_of),
    "stops_by_year_month_hour": (
        ["stop_year", "month_name", "hour_of_day", "month_number"],
        reports.stops_by_year_month_hour_of,
    ),
    "violation_rate_ranks": (["violation"], reports.violation_rate_ranks_of),
    "demographics_by_country": (
        ["country_name", "driver_gender", "driver_race", "age_group_five"],
        reports.demographics_by_country_of,
    ),
    "top_arrest_rate_violations": (["violation"], reports.top_arrest_rate_violations_of),
    "country_headline_metrics": (["country_name"], metrics.country_headline_metrics_of),
    "hourly_arrest_rate": (["hour_of_day"], breakdowns.hourly_arrest_rate_of),
    "search_rate_by_race_gender": (["driver_race", "driver_gender"], breakdowns.search_rate_by_race_gender_of),
    "outcome_counts_by_violation": (["violation", "stop_outcome"], breakdowns.outcome_counts_by_violation_of),
}

# Lookups of most common values: name -> (count sets for outcome and violation, finisher).
_COHORT = ["gender_key", "driver_age", "search_flag", "drug_flag"]
MODE_FIGURES: dict[str, tuple[list[str], list[str], Callable[[DataFrame, DataFrame], DataFrame]]] = {
    "cohort_modes": ([*_COHORT, "stop_outcome"], [*_COHORT, "violation"], prediction.cohort_modes_of),
    "gender_modes": (["gender_key", "stop_outcome"], ["gender_key", "violation"], prediction.gender_modes_of),
}

_UPDATES = "update_id string"
_MANIFESTS = "updates int, figure string, path string, rows long"


def count_sets() -> list[list[str]]:
    """The distinct dimension sets the count figures need."""
    seen: dict[tuple[str, ...], list[str]] = {}
    for dims, _ in COUNT_FIGURES.values():
        seen.setdefault(tuple(dims), dims)
    for outcome_dims, violation_dims, _ in MODE_FIGURES.values():
        seen.setdefault(tuple(outcome_dims), outcome_dims)
        seen.setdefault(tuple(violation_dims), violation_dims)
    return list(seen.values())


def store_count_cube(stops: DataFrame, path: str) -> tuple[DataFrame, list[str]]:
    """Compute the counts of every set in one pass, store them by grouping id, read them back."""
    cube, all_dims = grouping_sets(stops, count_sets())
    cube.write.mode("errorifexists").partitionBy("grouping_id").parquet(path)
    return stops.sparkSession.read.schema(cube.schema).parquet(path), all_dims


def figures_from_cube(cube: DataFrame, all_dims: list[str], parts: int = 1) -> dict[str, DataFrame]:
    """Every figure, finished from its slices of a stored cube, or of ``parts`` cubes over different stops."""

    def counts(dims: list[str]) -> DataFrame:
        rows = cube_slice(cube, all_dims, dims)
        return add_up(rows, dims) if parts > 1 or not dims else rows  # without dimensions there is a row even for no stops

    figures = {name: finish(counts(dims)) for name, (dims, finish) in COUNT_FIGURES.items()}
    for name, (outcome_dims, violation_dims, finish) in MODE_FIGURES.items():
        figures[name] = finish(counts(outcome_dims), counts(violation_dims))
    return figures


def _append(rows: list[tuple], schema: str, spark: SparkSession, path: str) -> None:
    """Add rows to a small log in one file, so that they appear all at once."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _count(stops: DataFrame, path: str, update_id: str) -> None:
    """Count ``stops`` into the dashboard at ``path``."""
    store_count_cube(stops, f"{path}/counts/update_id={update_id}")
    _append([(update_id,)], _UPDATES, stops.sparkSession, f"{path}/updates")


def _whole_updates(spark: SparkSession, path: str) -> list[str]:
    return [row.update_id for row in spark.read.schema(_UPDATES).parquet(f"{path}/updates").collect()]


def _store_figures(spark: SparkSession, path: str, parallelism: int) -> None:
    """Finish every figure from the counts of all whole updates, unless that is done."""
    updates = _whole_updates(spark, path)
    manifests = spark.createDataFrame([], _MANIFESTS)
    manifests.write.mode("ignore").parquet(f"{path}/manifests")
    if not spark.read.schema(_MANIFESTS).parquet(f"{path}/manifests").filter(F.col("updates") == len(updates)).isEmpty():
        return
    cube, all_dims = grouping_sets(spark.createDataFrame([], STOPS_SCHEMA), count_sets())
    schema = T.StructType([*cube.schema, T.StructField("update_id", T.StringType())])
    stored = spark.read.schema(schema).parquet(f"{path}/counts").filter(F.col("update_id").isin(updates))
    folder = f"{path}/figures/{uuid.uuid4().hex}"

    def store(item: tuple[str, DataFrame]) -> tuple[int, str, str, int]:
        name, figure = item
        figure.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return len(updates), name, f"{folder}/{name}", spark.read.schema(figure.schema).parquet(f"{folder}/{name}").count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(store, figures_from_cube(stored, all_dims, len(updates)).items()))
    _append(rows, _MANIFESTS, spark, f"{path}/manifests")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The current tables of the dashboard at ``path``: figure, path and number of rows."""
    manifests = spark.read.schema(_MANIFESTS).parquet(f"{path}/manifests")
    newest = manifests.agg(F.max("updates")).first()[0]
    return manifests.filter(F.col("updates") == newest).select("figure", "path", "rows")


def refresh_dashboard(stops: DataFrame, path: str, parallelism: int = 8) -> DataFrame:
    """Compute and store every figure of ``stops`` in a new dashboard at ``path``; return the manifest.

    A folder that holds a dashboard, or one that was begun, is refused.
    """
    _count(stops, path, "refresh")
    _store_figures(stops.sparkSession, path, parallelism)
    return read_manifest(stops.sparkSession, path)


def update_dashboard(submissions: DataFrame, path: str, parallelism: int = 8) -> DataFrame:
    """Add newly logged stops to the dashboard at ``path`` and return the manifest.

    Every figure then equals a refresh over old and new stops together. A submission counts once, however
    often it is delivered; those without a request_id can't be told apart and are left out. After
    a failure, run the update again.
    """
    spark, update_id = submissions.sparkSession, uuid.uuid4().hex
    schema = T.StructType([*LEDGER_SCHEMA, T.StructField("update_id", T.StringType())])
    nothing = spark.createDataFrame([], schema)
    nothing.write.mode("ignore").partitionBy("update_id", "logged_date").parquet(f"{path}/added")
    added = spark.read.schema(schema).parquet(f"{path}/added").filter(F.col("update_id").isin(_whole_updates(spark, path)))
    fresh = not_yet_in(added, submissions.select(*SUBMISSION_COLUMNS).filter("request_id is not null"))
    # stored first, so that exactly these stops are counted even if more arrive meanwhile
    fresh.withColumn("update_id", F.lit(update_id)).write.mode("append").partitionBy("update_id", "logged_date").parquet(f"{path}/added")
    stored = spark.read.schema(schema).parquet(f"{path}/added").filter(F.col("update_id") == update_id)
    if not stored.isEmpty():
        _count(as_stops(stored), path, update_id)
    _store_figures(spark, path, parallelism)
    return read_manifest(spark, path)


def headline_and_charts(manifest: DataFrame) -> DataFrame:
    """The headline counts and both charts of stored figures, one row per figure and label."""
    spark = manifest.sparkSession
    paths = {row.figure: row.path for row in manifest.collect()}
    headline = spark.read.parquet(paths["headline_metrics"])
    rows = headline.unpivot([], headline.columns, "figure", "value").select("figure", F.lit(None).cast("string").alias("label"), "value")
    for table, column in [("violation_counts", "violation"), ("gender_counts", "driver_gender")]:
        label, count = (chart := spark.read.parquet(paths[table])).columns
        rows = rows.union(chart.select(F.lit(column), label, count))
    return rows


HEADLINE_AND_CHARTS_SQL = f"""
WITH stops AS (SELECT * FROM ({CENTRAL_LEDGER_SQL}))
SELECT 'total_stops' AS figure, NULL AS label, count(*) AS value FROM stops
UNION ALL SELECT 'total_arrests', NULL, count(*) FILTER (lower(stop_outcome) LIKE '%arrest%') FROM stops
UNION ALL SELECT 'total_warnings', NULL, count(*) FILTER (lower(stop_outcome) LIKE '%warning%') FROM stops
UNION ALL SELECT 'drug_related_stops', NULL, count(*) FILTER (drugs_related_stop) FROM stops
UNION ALL SELECT 'violation', violation, count(*) FROM stops WHERE violation IS NOT NULL GROUP BY violation
UNION ALL SELECT 'driver_gender', driver_gender, count(*) FROM stops WHERE driver_gender IS NOT NULL GROUP BY driver_gender
"""


def refresh_dashboard_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store every figure of the folder's ledger in a new dashboard, at ``path`` if given."""
    return refresh_dashboard(read_ledger(spark, tables_dir), path or new_table_path(spark, "dashboard"))


def update_dashboard_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Add the folder's submissions to the dashboard at ``path``, or to a new one of the folder's ledger."""
    if path is None:
        path = new_table_path(spark, "dashboard")
        refresh_dashboard(read_ledger(spark, tables_dir), path)
    return headline_and_charts(update_dashboard(read_submissions(spark, tables_dir), path))
