"""Further breakdowns of the ledger: rates by group, trends over time, shares and tops.

Windows run only over already aggregated rows (one row per group), so a
country holding a third of all stops still gives a window partition of at most
a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkpost.functions import contains_ignoring_case, hour_of_day, rate_percent, strip_whitespace
from checkpost.operators.measures import aggregate
from checkpost.operators.reports import HOUR_SQL, rate_sql


def _keys_asc(*keys: str):
    return [F.col(k).asc_nulls_first() for k in keys]


def search_rate_by_race_gender(stops: DataFrame) -> DataFrame:
    """Search rate (search flag) of every (race, gender) pair."""
    return search_rate_by_race_gender_of(aggregate(stops, ["driver_race", "driver_gender"]))


def search_rate_by_race_gender_of(groups: DataFrame) -> DataFrame:
    return (
        groups.select(
            "driver_race",
            "driver_gender",
            F.col("stops").alias("total_stops"),
            F.col("flag_searches").alias("total_searches"),
        )
        .withColumn("search_rate_percent", rate_percent("total_searches", "total_stops"))
        .orderBy(F.col("search_rate_percent").desc(), *_keys_asc("driver_race", "driver_gender"))
    )


SEARCH_RATE_BY_RACE_GENDER_SQL = f"""
SELECT driver_race, driver_gender, total_stops, total_searches,
       {rate_sql('total_searches', 'total_stops')} AS search_rate_percent
FROM (SELECT driver_race, driver_gender, count(*) AS total_stops,
             count(*) FILTER (WHERE search_conducted) AS total_searches
      FROM traffic_stops GROUP BY 1, 2)
ORDER BY search_rate_percent DESC, driver_race NULLS FIRST, driver_gender NULLS FIRST
"""


def search_drug_rate_by_race(stops: DataFrame) -> DataFrame:
    """Share of searched stops that were drug-related, per race (the search hit rate)."""
    return (
        stops.filter(F.col("search_conducted"))
        .groupBy("driver_race")
        .agg(
            F.count("*").alias("searches"),
            F.count_if(F.col("drugs_related_stop")).alias("drug_found"),
        )
        .withColumn("hit_rate_percent", rate_percent("drug_found", "searches"))
        .orderBy(F.col("hit_rate_percent").desc(), *_keys_asc("driver_race"))
    )


SEARCH_DRUG_RATE_BY_RACE_SQL = f"""
SELECT driver_race, searches, drug_found, {rate_sql('drug_found', 'searches')} AS hit_rate_percent
FROM (SELECT driver_race, count(*) AS searches, count(*) FILTER (WHERE drugs_related_stop) AS drug_found
      FROM traffic_stops WHERE search_conducted GROUP BY 1)
ORDER BY hit_rate_percent DESC, driver_race NULLS FIRST
"""


def flag_outcome_consistency(stops: DataFrame) -> DataFrame:
    """Per country, how often the arrest flag and an arrest outcome disagree."""
    flag = F.coalesce(F.col("is_arrested"), F.lit(False))
    outcome = F.coalesce(contains_ignoring_case("stop_outcome", "arrest"), F.lit(False))
    return (
        stops.groupBy("country_name")
        .agg(
            F.count("*").alias("total_stops"),
            F.count_if(flag).alias("flag_arrests"),
            F.count_if(outcome).alias("outcome_arrests"),
            F.count_if(flag & ~outcome).alias("flag_only"),
            F.count_if(outcome & ~flag).alias("outcome_only"),
        )
        .orderBy(*_keys_asc("country_name"))
    )


FLAG_OUTCOME_CONSISTENCY_SQL = """
SELECT country_name, count(*) AS total_stops,
       count(*) FILTER (WHERE f) AS flag_arrests,
       count(*) FILTER (WHERE o) AS outcome_arrests,
       count(*) FILTER (WHERE f AND NOT o) AS flag_only,
       count(*) FILTER (WHERE o AND NOT f) AS outcome_only
FROM (SELECT country_name, coalesce(is_arrested, false) AS f,
             coalesce(lower(stop_outcome) LIKE '%arrest%', false) AS o FROM traffic_stops)
GROUP BY country_name ORDER BY country_name NULLS FIRST
"""


def hourly_arrest_rate(stops: DataFrame) -> DataFrame:
    """Stops, arrests (flag) and arrest rate per hour of day; unreadable times form a NULL hour."""
    return hourly_arrest_rate_of(aggregate(stops, ["hour_of_day"]))


def hourly_arrest_rate_of(groups: DataFrame) -> DataFrame:
    return (
        groups.select(
            "hour_of_day",
            F.col("stops").alias("total_stops"),
            F.col("flag_arrests").alias("total_arrests"),
        )
        .withColumn("arrest_rate_percent", rate_percent("total_arrests", "total_stops"))
        .orderBy(*_keys_asc("hour_of_day"))
    )


HOURLY_ARREST_RATE_SQL = f"""
SELECT hour_of_day, total_stops, total_arrests,
       {rate_sql('total_arrests', 'total_stops')} AS arrest_rate_percent
FROM (SELECT {HOUR_SQL} AS hour_of_day, count(*) AS total_stops,
             count(*) FILTER (WHERE is_arrested) AS total_arrests
      FROM traffic_stops GROUP BY 1)
ORDER BY hour_of_day NULLS FIRST
"""


def monthly_stops_by_country(stops: DataFrame) -> DataFrame:
    """Stops, arrests (flag) and arrest rate per country and calendar month."""
    return (
        stops.groupBy("country_name", F.trunc("stop_date", "month").alias("stop_month"))
        .agg(F.count("*").alias("total_stops"), F.count_if(F.col("is_arrested")).alias("total_arrests"))
        .withColumn("arrest_rate_percent", rate_percent("total_arrests", "total_stops"))
        .orderBy(*_keys_asc("country_name", "stop_month"))
    )


MONTHLY_STOPS_BY_COUNTRY_SQL = f"""
SELECT country_name, stop_month, total_stops, total_arrests,
       {rate_sql('total_arrests', 'total_stops')} AS arrest_rate_percent
FROM (SELECT country_name, CAST(date_trunc('month', stop_date) AS DATE) AS stop_month,
             count(*) AS total_stops, count(*) FILTER (WHERE is_arrested) AS total_arrests
      FROM traffic_stops GROUP BY 1, 2)
ORDER BY country_name NULLS FIRST, stop_month NULLS FIRST
"""


def rolling_weekly_stops(stops: DataFrame) -> DataFrame:
    """Daily stops per country with the trailing seven-day total (days without stops count 0).

    Rows are first reduced to one per (country, day); the range window then
    runs over those daily rows only.
    """
    daily = (
        stops.filter(F.col("stop_date").isNotNull())
        .groupBy("country_name", "stop_date")
        .agg(F.count("*").alias("day_stops"))
    )
    week = (
        Window.partitionBy("country_name")
        .orderBy(F.unix_date("stop_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("stops_7d", F.sum("day_stops").over(week)).orderBy(
        *_keys_asc("country_name", "stop_date")
    )


ROLLING_WEEKLY_STOPS_SQL = """
SELECT country_name, stop_date, day_stops,
       CAST(sum(day_stops) OVER (PARTITION BY country_name ORDER BY stop_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS stops_7d
FROM (SELECT country_name, stop_date, count(*) AS day_stops
      FROM traffic_stops WHERE stop_date IS NOT NULL GROUP BY 1, 2)
ORDER BY country_name NULLS FIRST, stop_date
"""


def stops_by_weekday_hour(stops: DataFrame) -> DataFrame:
    """Stops per English weekday name and hour of day, NULLs included."""
    return (
        stops.groupBy(
            F.date_format("stop_date", "EEEE").alias("day_of_week"),
            hour_of_day("stop_time").alias("hour_of_day"),
            F.dayofweek("stop_date").alias("_day_number"),
        )
        .agg(F.count("*").alias("total_stops"))
        .orderBy(*_keys_asc("_day_number", "hour_of_day"))
        .drop("_day_number")
    )


STOPS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT dayname(stop_date) AS day_of_week, {HOUR_SQL} AS hour_of_day, count(*) AS total_stops
FROM traffic_stops GROUP BY 1, 2
ORDER BY min(dayofweek(stop_date)) NULLS FIRST, hour_of_day NULLS FIRST
"""


def busiest_hour_by_country(stops: DataFrame) -> DataFrame:
    """For each country, the hour with the most stops (smallest hour on ties)."""
    per_hour = (
        stops.select("country_name", hour_of_day("stop_time").alias("hour_of_day"))
        .filter(F.col("hour_of_day").isNotNull())
        .groupBy("country_name", "hour_of_day")
        .agg(F.count("*").alias("total_stops"))
    )
    best = F.min_by("hour_of_day", F.struct(-F.col("total_stops"), F.col("hour_of_day")))
    return (
        per_hour.groupBy("country_name")
        .agg(best.alias("hour_of_day"), F.max("total_stops").alias("total_stops"))
        .orderBy(*_keys_asc("country_name"))
    )


BUSIEST_HOUR_BY_COUNTRY_SQL = f"""
SELECT country_name, hour_of_day, total_stops FROM (
  SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY total_stops DESC, hour_of_day) AS rn
  FROM (SELECT country_name, h AS hour_of_day, count(*) AS total_stops
        FROM (SELECT country_name, {HOUR_SQL} AS h FROM traffic_stops) WHERE h IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1 ORDER BY country_name NULLS FIRST
"""


def top_violations_per_country(stops: DataFrame, top: int = 3) -> DataFrame:
    """The most frequent violations of each country; ties at the cut are all kept."""
    counts = (
        stops.filter(F.col("violation").isNotNull())
        .groupBy("country_name", "violation")
        .agg(F.count("*").alias("stop_count"))
    )
    by_count = Window.partitionBy("country_name").orderBy(F.col("stop_count").desc())
    return (
        counts.withColumn("violation_rank", F.rank().over(by_count))
        .filter(F.col("violation_rank") <= top)
        .orderBy(*_keys_asc("country_name"), "violation_rank", "violation")
    )


TOP_VIOLATIONS_PER_COUNTRY_SQL = """
SELECT country_name, violation, stop_count, violation_rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY country_name ORDER BY stop_count DESC) AS INTEGER) AS violation_rank
  FROM (SELECT country_name, violation, count(*) AS stop_count FROM traffic_stops
        WHERE violation IS NOT NULL GROUP BY 1, 2))
WHERE violation_rank <= 3
ORDER BY country_name NULLS FIRST, violation_rank, violation
"""


def violation_share_by_country(stops: DataFrame) -> DataFrame:
    """Each violation's share of its country's stops (NULL violations included)."""
    counts = stops.groupBy("country_name", "violation").agg(F.count("*").alias("stop_count"))
    country_total = F.sum("stop_count").over(Window.partitionBy("country_name"))
    return counts.withColumn("share_percent", rate_percent(F.col("stop_count"), country_total)).orderBy(
        *_keys_asc("country_name"), F.col("stop_count").desc(), *_keys_asc("violation")
    )


VIOLATION_SHARE_BY_COUNTRY_SQL = f"""
SELECT country_name, violation, stop_count, {rate_sql('stop_count', 'country_total')} AS share_percent
FROM (SELECT *, sum(stop_count) OVER (PARTITION BY country_name) AS country_total
      FROM (SELECT country_name, violation, count(*) AS stop_count FROM traffic_stops GROUP BY 1, 2))
ORDER BY country_name NULLS FIRST, stop_count DESC, violation NULLS FIRST
"""


def yearly_violation_trends(stops: DataFrame) -> DataFrame:
    """Violation counts per year and their share of that year's recorded violations."""
    counts = (
        stops.filter(F.col("violation").isNotNull())
        .groupBy(F.year("stop_date").alias("stop_year"), "violation")
        .agg(F.count("*").alias("stop_count"))
    )
    year_total = F.sum("stop_count").over(Window.partitionBy("stop_year"))
    return counts.withColumn("share_percent", rate_percent(F.col("stop_count"), year_total)).orderBy(
        *_keys_asc("stop_year"), F.col("stop_count").desc(), "violation"
    )


YEARLY_VIOLATION_TRENDS_SQL = f"""
SELECT stop_year, violation, stop_count, {rate_sql('stop_count', 'year_total')} AS share_percent
FROM (SELECT *, sum(stop_count) OVER (PARTITION BY stop_year) AS year_total
      FROM (SELECT CAST(year(stop_date) AS INTEGER) AS stop_year, violation, count(*) AS stop_count
            FROM traffic_stops WHERE violation IS NOT NULL GROUP BY 1, 2))
ORDER BY stop_year NULLS FIRST, stop_count DESC, violation
"""


def outcome_counts_by_violation(stops: DataFrame) -> DataFrame:
    """Stops per (violation, outcome) pair as stored, NULLs included."""
    return outcome_counts_by_violation_of(aggregate(stops, ["violation", "stop_outcome"]))


def outcome_counts_by_violation_of(groups: DataFrame) -> DataFrame:
    return groups.select("violation", "stop_outcome", F.col("stops").alias("stop_count")).orderBy(
        *_keys_asc("violation"), F.col("stop_count").desc(), *_keys_asc("stop_outcome")
    )


OUTCOME_COUNTS_BY_VIOLATION_SQL = """
SELECT violation, stop_outcome, count(*) AS stop_count FROM traffic_stops GROUP BY 1, 2
ORDER BY violation NULLS FIRST, stop_count DESC, stop_outcome NULLS FIRST
"""


def search_type_hit_rate(stops: DataFrame) -> DataFrame:
    """For searched stops, how often each kind of search was drug-related.

    The kind is the search type trimmed and lower-cased, so 'Vehicle Search '
    and 'VEHICLE SEARCH' are one kind; combined types such as
    'probable cause,vehicle search' stay a kind of their own.
    """
    return (
        stops.filter(F.col("search_conducted"))
        .groupBy(F.lower(strip_whitespace("search_type")).alias("search_kind"))
        .agg(
            F.count("*").alias("searches"),
            F.count_if(F.col("drugs_related_stop")).alias("drug_found"),
        )
        .withColumn("hit_rate_percent", rate_percent("drug_found", "searches"))
        .orderBy(F.col("searches").desc(), *_keys_asc("search_kind"))
    )


SEARCH_TYPE_HIT_RATE_SQL = f"""
SELECT search_kind, searches, drug_found, {rate_sql('drug_found', 'searches')} AS hit_rate_percent
FROM (SELECT lower(trim(search_type, ' \t\n\r\f\v')) AS search_kind, count(*) AS searches,
             count(*) FILTER (WHERE drugs_related_stop) AS drug_found
      FROM traffic_stops WHERE search_conducted GROUP BY 1)
ORDER BY searches DESC, search_kind NULLS FIRST
"""
