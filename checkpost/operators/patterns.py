"""Places, times and violations at which arrests and drug-related stops are unusually frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.functions import hour_of_day

PATTERN_COLUMNS = ["country_name", "violation", "day_of_week", "hour_of_day"]


def crime_patterns(stops: DataFrame, min_percent: float = 1) -> DataFrame:
    """Stops, arrests, drug stops and their lift for every pattern on ``min_percent`` of all rows.

    A pattern fixes some of country, violation, weekday and hour; the others are NULL. Lift is the
    pattern's rate over that of all rows. Rows are counted once per combination of the four values,
    and only those counts are expanded to patterns. Rows that lack a value count where it is open.
    """
    sums = [F.sum(c).alias(c) for c in ("stops", "arrests", "drug_stops")]
    counts = stops.groupBy("country_name", "violation", F.date_format("stop_date", "EEEE").alias("day_of_week"),
                           hour_of_day("stop_time").alias("hour_of_day")).agg(
        F.count("*").alias("stops"), F.count_if("is_arrested").alias("arrests"), F.count_if("drugs_related_stop").alias("drug_stops"))
    every = stops.agg(F.count("*"), F.count_if("is_arrested"), F.count_if("drugs_related_stop")).first()
    patterns = counts.cube(*PATTERN_COLUMNS).agg(*sums, *[F.grouping(c).alias(f"{c}_open") for c in PATTERN_COLUMNS])
    for column in PATTERN_COLUMNS:
        patterns = patterns.filter((F.col(f"{column}_open") == 1) | F.col(column).isNotNull())

    def lift(part: str, whole: int):
        return F.col(part) / F.col("stops") / F.lit(whole / every[0] if whole else None).cast("double")

    return patterns.filter(F.col("stops") * 100 >= F.lit(min_percent * every[0])).select(
        *PATTERN_COLUMNS, "stops", "arrests", "drug_stops",
        lift("arrests", every[1]).alias("arrest_lift"), lift("drug_stops", every[2]).alias("drug_lift"))


CRIME_PATTERNS_SQL = """
WITH s AS (
  SELECT country_name, violation, dayname(stop_date) AS day_of_week,
         CASE WHEN regexp_full_match(stop_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(split_part(stop_time, ':', 1) AS INTEGER) END AS hour_of_day,
         coalesce(is_arrested, false) AS arrested, coalesce(drugs_related_stop, false) AS drugs
  FROM traffic_stops),
t AS (SELECT count(*) AS n, avg(arrested::INT) AS a, avg(drugs::INT) AS d FROM s),
p AS (
  SELECT country_name, violation, day_of_week, hour_of_day, count(*) AS stops,
         count(*) FILTER (WHERE arrested) AS arrests, count(*) FILTER (WHERE drugs) AS drug_stops
  FROM s GROUP BY CUBE (country_name, violation, day_of_week, hour_of_day)
  HAVING (grouping(country_name) = 1 OR country_name IS NOT NULL) AND (grouping(violation) = 1 OR violation IS NOT NULL)
     AND (grouping(day_of_week) = 1 OR day_of_week IS NOT NULL) AND (grouping(hour_of_day) = 1 OR hour_of_day IS NOT NULL))
SELECT p.*, arrests / stops / nullif(a, 0) AS arrest_lift, drug_stops / stops / nullif(d, 0) AS drug_lift
FROM p, t WHERE stops * 100 >= n AND stops > 0
"""
