"""Headline counts and chart frequencies of the dashboard.

The four headline counts are computed in one aggregation so a caller pays for
a single scan. Here an arrest is an outcome *containing* ``arrest`` in any case
(``Arrest Driver`` counts), unlike the reports, which use the arrest flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkpost.functions import contains_ignoring_case
from checkpost.operators.measures import aggregate


def headline_columns() -> list[Column]:
    return [
        F.count("*").alias("total_stops"),
        F.count_if(contains_ignoring_case("stop_outcome", "arrest")).alias("total_arrests"),
        F.count_if(contains_ignoring_case("stop_outcome", "warning")).alias("total_warnings"),
        F.count_if(F.col("drugs_related_stop")).alias("drug_related_stops"),
    ]


def headline_metrics(stops: DataFrame) -> DataFrame:
    """One row: total stops, arrests, warnings and drug-related stops; zeros when empty."""
    return stops.agg(*headline_columns())


def headline_metrics_of(groups: DataFrame) -> DataFrame:
    """The headline row from the ungrouped counts (one row)."""
    return groups.select(
        F.col("stops").alias("total_stops"),
        F.col("outcome_arrests").alias("total_arrests"),
        F.col("outcome_warnings").alias("total_warnings"),
        F.col("drug_stops").alias("drug_related_stops"),
    )


HEADLINE_METRICS_SQL = """
SELECT count(*) AS total_stops,
       count(*) FILTER (WHERE lower(stop_outcome) LIKE '%arrest%') AS total_arrests,
       count(*) FILTER (WHERE lower(stop_outcome) LIKE '%warning%') AS total_warnings,
       count(*) FILTER (WHERE drugs_related_stop) AS drug_related_stops
FROM traffic_stops
"""


def country_headline_metrics(stops: DataFrame) -> DataFrame:
    """The four headline counts for every country; they sum to the headline row."""
    return country_headline_metrics_of(aggregate(stops, ["country_name"]))


def country_headline_metrics_of(groups: DataFrame) -> DataFrame:
    return groups.select(
        "country_name",
        F.col("stops").alias("total_stops"),
        F.col("outcome_arrests").alias("total_arrests"),
        F.col("outcome_warnings").alias("total_warnings"),
        F.col("drug_stops").alias("drug_related_stops"),
    ).orderBy(F.col("country_name").asc_nulls_first())


COUNTRY_HEADLINE_METRICS_SQL = """
SELECT country_name, count(*) AS total_stops,
       count(*) FILTER (WHERE lower(stop_outcome) LIKE '%arrest%') AS total_arrests,
       count(*) FILTER (WHERE lower(stop_outcome) LIKE '%warning%') AS total_warnings,
       count(*) FILTER (WHERE drugs_related_stop) AS drug_related_stops
FROM traffic_stops GROUP BY country_name
ORDER BY country_name NULLS FIRST
"""


def _frequencies_of(groups: DataFrame, column: str, name: str) -> DataFrame:
    return (
        groups.filter(F.col(column).isNotNull())
        .select(F.col(column).alias(name), F.col("stops").alias("count"))
        .orderBy(F.col("count").desc(), F.col(name).asc())
    )


def violation_counts(stops: DataFrame) -> DataFrame:
    """Stops per violation exactly as stored, NULL excluded, most frequent first."""
    return violation_counts_of(aggregate(stops, ["violation"]))


def violation_counts_of(groups: DataFrame) -> DataFrame:
    return _frequencies_of(groups, "violation", "violation")


VIOLATION_COUNTS_SQL = """
SELECT violation, count(*) AS count FROM traffic_stops
WHERE violation IS NOT NULL GROUP BY violation ORDER BY count DESC, violation
"""


def gender_counts(stops: DataFrame) -> DataFrame:
    """Stops per recorded gender exactly as stored (no trimming), NULL excluded."""
    return gender_counts_of(aggregate(stops, ["driver_gender"]))


def gender_counts_of(groups: DataFrame) -> DataFrame:
    return _frequencies_of(groups, "driver_gender", "gender")


GENDER_COUNTS_SQL = """
SELECT driver_gender AS gender, count(*) AS count FROM traffic_stops
WHERE driver_gender IS NOT NULL GROUP BY driver_gender ORDER BY count DESC, gender
"""
