"""Operational assessments: workload of check posts and officers, and the violation detection rate.

The stop ledger names neither post nor officer, so its workload is per place of stop. Stops recorded
at check posts name both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkpost.functions import (
    contains_ignoring_case,
    duration_tenths,
    equals_ignoring_case,
    mean_tenths_rounded,
    rate_percent,
)
from checkpost.operators.ledger import utc_date


def _per_day() -> Column:
    """``total_stops`` by ``active_days``, rounded half up to two places; NULL without days."""
    twice = F.nullif(F.col("active_days") * 2, F.lit(0))
    return F.call_function("div", F.col("total_stops") * 200 + F.col("active_days"), twice) / 100


def post_performance(post_stops: DataFrame, by: Sequence[str] = ("post_id", "officer_id")) -> DataFrame:
    """Stops handled and efficiency per check post and officer, or by other columns.

    Stops per day count only days (UTC) with a stop; quick stops take at most 15 minutes; the mean
    time is over known duration labels; an arrest is any outcome that mentions one. Stops without
    an officer are a row of their own.
    """
    tenths = duration_tenths("stop_duration")
    counts = post_stops.groupBy(*by).agg(
        F.count("*").alias("total_stops"),
        F.count_distinct(utc_date("stopped_at")).alias("active_days"),
        F.count_if(equals_ignoring_case("stop_duration", "0-15 Min")).alias("_quick"),
        F.sum(tenths).alias("_tenths"),
        F.count(tenths).alias("_timed"),
        F.count_if(contains_ignoring_case("stop_outcome", "arrest")).alias("_arrests"),
    )
    return counts.select(
        *by,
        "total_stops",
        "active_days",
        _per_day().alias("stops_per_day"),
        rate_percent("_quick", "total_stops").alias("quick_stop_percent"),
        mean_tenths_rounded("_tenths", "_timed").alias("avg_stop_minutes"),
        rate_percent("_arrests", "total_stops").alias("arrest_rate_percent"),
    )


def check_post_performance(stops: DataFrame) -> DataFrame:
    """Stops handled and efficiency per place of stop.

    * total_stops, active_days (distinct stop dates) and stops_per_day (rounded
      half up to two places; NULL for a place whose stops have no date);
    * quick_stop_percent: stops labelled 0-15 Min (any case) among all stops;
    * avg_stop_minutes: mean minutes of stops with a known duration label;
    * arrest_rate_percent and search_rate_percent from the two flags.
    """
    tenths = duration_tenths("stop_duration")
    per_place = stops.groupBy("country_name").agg(
        F.count("*").alias("total_stops"),
        F.count_distinct("stop_date").alias("active_days"),
        F.count_if(equals_ignoring_case("stop_duration", "0-15 Min")).alias("_quick"),
        F.sum(tenths).alias("_tenths"),
        F.count(tenths).alias("_timed"),
        F.count_if(F.col("is_arrested")).alias("_arrests"),
        F.count_if(F.col("search_conducted")).alias("_searches"),
    )
    return per_place.select(
        "country_name",
        "total_stops",
        "active_days",
        _per_day().alias("stops_per_day"),
        rate_percent("_quick", "total_stops").alias("quick_stop_percent"),
        mean_tenths_rounded("_tenths", "_timed").alias("avg_stop_minutes"),
        rate_percent("_arrests", "total_stops").alias("arrest_rate_percent"),
        rate_percent("_searches", "total_stops").alias("search_rate_percent"),
    ).orderBy(F.col("total_stops").desc(), F.col("country_name").asc_nulls_first())


ENFORCED_OUTCOME_WORDS = ["citation", "warning", "arrest"]


def violation_detection_rate(stops: DataFrame) -> DataFrame:
    """Per place, the share of stops in which a violation was detected and acted on.

    A stop counts as detected when it records a violation and its outcome is a
    citation, a warning or an arrest (any case, as a substring); outcomes such as
    ``No Action``, ``N/D`` or a missing outcome do not count.
    """
    acted = None
    for word in ENFORCED_OUTCOME_WORDS:
        hit = contains_ignoring_case("stop_outcome", word)
        acted = hit if acted is None else (acted | hit)
    detected = F.col("violation").isNotNull() & F.coalesce(acted, F.lit(False))
    return (
        stops.groupBy("country_name")
        .agg(
            F.count("*").alias("total_stops"),
            F.count_if(F.col("violation").isNotNull()).alias("stops_with_violation"),
            F.count_if(detected).alias("detected_stops"),
        )
        .withColumn("detection_rate_percent", rate_percent("detected_stops", "total_stops"))
        .orderBy(F.col("country_name").asc_nulls_first())
    )


VIOLATION_DETECTION_RATE_SQL = """
SELECT country_name, count(*) AS total_stops, count(violation) AS stops_with_violation,
       count(*) FILTER (WHERE violation IS NOT NULL AND (lower(stop_outcome) LIKE '%citation%'
                        OR lower(stop_outcome) LIKE '%warning%' OR lower(stop_outcome) LIKE '%arrest%'))
         AS detected_stops,
       CAST((20000 * count(*) FILTER (WHERE violation IS NOT NULL AND (lower(stop_outcome) LIKE '%citation%'
                        OR lower(stop_outcome) LIKE '%warning%' OR lower(stop_outcome) LIKE '%arrest%'))
             + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS detection_rate_percent
FROM traffic_stops GROUP BY country_name ORDER BY country_name NULLS FIRST
"""
