"""Lookups behind the dashboard's filters and forms, and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.schema import LEDGER_COLUMNS


def distinct_countries(stops: DataFrame) -> DataFrame:
    """Distinct countries as stored (case, blanks and accents count), NULL included."""
    return distinct_countries_of(stops.select("country_name").distinct())


def distinct_countries_of(groups: DataFrame) -> DataFrame:
    """From any frame with one row per country (such as grouped counts)."""
    return groups.select("country_name").orderBy(F.col("country_name").asc_nulls_first())


DISTINCT_COUNTRIES_SQL = """
SELECT DISTINCT country_name FROM traffic_stops ORDER BY country_name NULLS FIRST
"""


def stops_in_country(stops: DataFrame, country: str) -> DataFrame:
    """Every row of one country, matched exactly; plain equality reaches the Parquet scan."""
    return stops.filter(F.col("country_name") == F.lit(country)).select(*LEDGER_COLUMNS)


STOPS_IN_COUNTRY_SQL = """
SELECT * FROM traffic_stops WHERE country_name = 'Norvania'
"""


def country_stop_count(stops: DataFrame, country: str) -> DataFrame:
    """One row: the country and its number of rows (0 when absent)."""
    return (
        stops.filter(F.col("country_name") == F.lit(country))
        .agg(F.count("*").alias("total_stops"))
        .select(F.lit(country).alias("country_name"), "total_stops")
    )


COUNTRY_STOP_COUNT_SQL = """
SELECT 'Norvania' AS country_name, count(*) AS total_stops
FROM traffic_stops WHERE country_name = 'Norvania'
"""


def distinct_durations(stops: DataFrame) -> DataFrame:
    """Distinct non-NULL duration labels, as offered by the entry form."""
    return distinct_durations_of(stops.select("stop_duration").distinct())


def distinct_durations_of(groups: DataFrame) -> DataFrame:
    """From any frame with one row per duration label (such as grouped counts)."""
    return (
        groups.select("stop_duration")
        .filter(F.col("stop_duration").isNotNull())
        .orderBy("stop_duration")
    )


DISTINCT_DURATIONS_SQL = """
SELECT DISTINCT stop_duration FROM traffic_stops
WHERE stop_duration IS NOT NULL ORDER BY stop_duration
"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Name, short type name and non-NULL count of every column, in one scan."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(field.name).alias("non_null_count"),
        )
        for field in df.schema.fields
    ]
    return counts.select(F.inline(F.array(*entries)))


PROFILE_COLUMNS_SQL = """
SELECT column_name, data_type, non_null_count FROM (
  SELECT 1 AS pos, 'stop_date' AS column_name, 'date' AS data_type, count(stop_date) AS non_null_count FROM traffic_stops
  UNION ALL SELECT 2, 'stop_time', 'string', count(stop_time) FROM traffic_stops
  UNION ALL SELECT 3, 'country_name', 'string', count(country_name) FROM traffic_stops
  UNION ALL SELECT 4, 'driver_gender', 'string', count(driver_gender) FROM traffic_stops
  UNION ALL SELECT 5, 'driver_age', 'int', count(driver_age) FROM traffic_stops
  UNION ALL SELECT 6, 'driver_race', 'string', count(driver_race) FROM traffic_stops
  UNION ALL SELECT 7, 'violation', 'string', count(violation) FROM traffic_stops
  UNION ALL SELECT 8, 'search_conducted', 'boolean', count(search_conducted) FROM traffic_stops
  UNION ALL SELECT 9, 'search_type', 'string', count(search_type) FROM traffic_stops
  UNION ALL SELECT 10, 'stop_outcome', 'string', count(stop_outcome) FROM traffic_stops
  UNION ALL SELECT 11, 'is_arrested', 'boolean', count(is_arrested) FROM traffic_stops
  UNION ALL SELECT 12, 'stop_duration', 'string', count(stop_duration) FROM traffic_stops
  UNION ALL SELECT 13, 'drugs_related_stop', 'boolean', count(drugs_related_stop) FROM traffic_stops
  UNION ALL SELECT 14, 'vehicle_number', 'string', count(vehicle_number) FROM traffic_stops
) ORDER BY pos
"""


def run_sql(stops: DataFrame, sql: str, view_name: str = "traffic_stops") -> DataFrame:
    """Evaluate a caller's SQL (Spark dialect) against the ledger, seen as ``view_name``.

    The ledger is registered as a temporary view of the ledger's session,
    replacing any earlier view of that name, and the query is planned by
    Catalyst like any other: filters and column pruning reach the scan.
    """
    stops.createOrReplaceTempView(view_name)
    return stops.sparkSession.sql(sql)
