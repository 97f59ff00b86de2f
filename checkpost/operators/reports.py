"""The twenty dashboard reports over the stop ledger.

Each report is one grouped aggregation (partial aggregation before the
shuffle, so a hot key such as a dominant country costs one row per task),
optionally followed by a sort or a top-k. Rates are exact half-up roundings
(see :func:`checkpost.functions.rate_percent`). Group keys compare exactly and
NULL keys form their own group. Sorts end with the group keys so that results
are deterministic.

Three definitions of "arrest" and three of "search" are used on purpose and
must not be mixed: the ``is_arrested`` flag, an outcome equal to ``arrest``, and
an outcome containing ``arrest`` (headline metrics); the ``search_conducted``
flag, a search type equal to ``vehicle search``, and one of ``vehicle search``
or ``frisk``.

Each ``*_SQL`` constant states the same report for DuckDB over a view named
``traffic_stops``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkpost.functions import mean_tenths_rounded, rate_percent
from checkpost.operators.measures import YOUNG_AGE, aggregate
from checkpost.operators.ranking import rank_rates_descending

# Shared DuckDB fragments of the check SQL.
HOUR_SQL = (
    "CASE WHEN regexp_full_match(stop_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') "
    "THEN CAST(split_part(stop_time, ':', 1) AS INTEGER) END"
)
AGE_BAND_SEVEN_SQL = """CASE
    WHEN driver_age < 20 THEN 'Under 20'
    WHEN driver_age BETWEEN 20 AND 29 THEN '20-29'
    WHEN driver_age BETWEEN 30 AND 39 THEN '30-39'
    WHEN driver_age BETWEEN 40 AND 49 THEN '40-49'
    WHEN driver_age BETWEEN 50 AND 59 THEN '50-59'
    WHEN driver_age BETWEEN 60 AND 69 THEN '60-69'
    ELSE '70 and above' END"""
AGE_BAND_FIVE_SQL = """CASE
    WHEN driver_age < 20 THEN 'Below 20'
    WHEN driver_age BETWEEN 20 AND 29 THEN '20-29'
    WHEN driver_age BETWEEN 30 AND 39 THEN '30-39'
    WHEN driver_age BETWEEN 40 AND 49 THEN '40-49'
    ELSE '50 and above' END"""


def rate_sql(part: str, whole: str) -> str:
    """DuckDB form of the exact half-up percentage."""
    return f"CAST((20000 * {part} + {whole}) // (2 * {whole}) AS DOUBLE) / 100"


def _keys_asc(*keys: str) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


# ---------------------------------------------------------------- vehicles


def top_drug_vehicles(stops: DataFrame, limit: int = 10) -> DataFrame:
    """The vehicles with the most drug-related stops, plates as stored.

    Rows are filtered before grouping, so only vehicles with drug-related
    stops are shuffled.
    """
    drug_rows = stops.filter(F.col("drugs_related_stop"))
    return top_drug_vehicles_of(aggregate(drug_rows, ["vehicle_number"]), limit)


def top_drug_vehicles_of(groups: DataFrame, limit: int = 10) -> DataFrame:
    counts = groups.filter(F.col("drug_stops") > 0).select(
        "vehicle_number", F.col("drug_stops").alias("stop_count")
    )
    return counts.orderBy(F.col("stop_count").desc(), *_keys_asc("vehicle_number")).limit(limit)


TOP_DRUG_VEHICLES_SQL = """
SELECT vehicle_number, count(*) AS stop_count
FROM traffic_stops WHERE drugs_related_stop
GROUP BY vehicle_number
ORDER BY stop_count DESC, vehicle_number ASC NULLS FIRST
LIMIT 10
"""


def vehicle_cardinality(stops: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL plates and the total number of rows."""
    return vehicle_cardinality_of(aggregate(stops, ["vehicle_number"]))


def vehicle_cardinality_of(groups: DataFrame) -> DataFrame:
    return groups.agg(
        F.count("vehicle_number").alias("unique_vehicles"),
        F.coalesce(F.sum("stops"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


VEHICLE_CARDINALITY_SQL = """
SELECT count(DISTINCT vehicle_number) AS unique_vehicles, count(*) AS total_rows
FROM traffic_stops
"""

# ---------------------------------------------------------------- arrests


def arrest_rate_by_age(stops: DataFrame) -> DataFrame:
    """Arrest rate (arrest flag) in seven age bands; NULL ages join the oldest band."""
    return arrest_rate_by_age_of(aggregate(stops, ["age_group_seven"]))


def arrest_rate_by_age_of(groups: DataFrame) -> DataFrame:
    out = groups.select(
        F.col("age_group_seven").alias("age_group"),
        F.col("stops").alias("total_stops"),
        F.col("flag_arrests").alias("total_arrests"),
    ).withColumn("arrest_rate_percent", rate_percent("total_arrests", "total_stops"))
    return out.orderBy(F.col("arrest_rate_percent").desc(), *_keys_asc("age_group"))


ARREST_RATE_BY_AGE_SQL = f"""
SELECT age_group, total_stops, total_arrests, {rate_sql('total_arrests', 'total_stops')} AS arrest_rate_percent
FROM (SELECT {AGE_BAND_SEVEN_SQL} AS age_group, count(*) AS total_stops,
             count(*) FILTER (WHERE is_arrested) AS total_arrests
      FROM traffic_stops GROUP BY 1)
ORDER BY arrest_rate_percent DESC, age_group
"""


def arrest_rate_by_time_period(stops: DataFrame) -> DataFrame:
    """Arrest rate of stops by day (hours 0-17) and night (18-23); unreadable times form a NULL period."""
    return arrest_rate_by_time_period_of(aggregate(stops, ["time_period"]))


def arrest_rate_by_time_period_of(groups: DataFrame) -> DataFrame:
    out = groups.select(
        "time_period",
        F.col("stops").alias("total_stops"),
        F.col("flag_arrests").alias("total_arrests"),
    ).withColumn("arrest_rate_percent", rate_percent("total_arrests", "total_stops"))
    return out.orderBy(F.col("arrest_rate_percent").desc(), *_keys_asc("time_period"))


ARREST_RATE_BY_TIME_PERIOD_SQL = f"""
SELECT time_period, total_stops, total_arrests, {rate_sql('total_arrests', 'total_stops')} AS arrest_rate_percent
FROM (SELECT CASE WHEN h BETWEEN 0 AND 17 THEN 'Morning (0-17)'
                  WHEN h BETWEEN 18 AND 23 THEN 'Night (18-24)' END AS time_period,
             count(*) AS total_stops, count(*) FILTER (WHERE is_arrested) AS total_arrests
      FROM (SELECT *, {HOUR_SQL} AS h FROM traffic_stops) GROUP BY 1)
ORDER BY arrest_rate_percent DESC, time_period NULLS FIRST
"""


def arrest_rate_by_country_violation(stops: DataFrame) -> DataFrame:
    """Arrest rate for each (country, violation) pair present."""
    return arrest_rate_by_country_violation_of(aggregate(stops, ["country_name", "violation"]))


def arrest_rate_by_country_violation_of(groups: DataFrame) -> DataFrame:
    out = groups.select(
        "country_name",
        "violation",
        F.col("stops").alias("stop_count"),
        F.col("flag_arrests").alias("no_of_arrests"),
    ).withColumn("percent_arrest_rate", rate_percent("no_of_arrests", "stop_count"))
    return out.orderBy(
        F.col("percent_arrest_rate").desc(), *_keys_asc("country_name", "violation")
    )


ARREST_RATE_BY_COUNTRY_VIOLATION_SQL = f"""
SELECT country_name, violation, stop_count, no_of_arrests,
       {rate_sql('no_of_arrests', 'stop_count')} AS percent_arrest_rate
FROM (SELECT country_name, violation, count(*) AS stop_count,
             count(*) FILTER (WHERE is_arrested) AS no_of_arrests
      FROM traffic_stops GROUP BY 1, 2)
ORDER BY percent_arrest_rate DESC, country_name NULLS FIRST, violation NULLS FIRST
"""


def yearly_arrests_by_country(stops: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate per country and calendar year."""
    return yearly_arrests_by_country_of(aggregate(stops, ["country_name", "stop_year"]))


def yearly_arrests_by_country_of(groups: DataFrame) -> DataFrame:
    out = groups.select(
        "country_name",
        "stop_year",
        F.col("stops").alias("total_stops"),
        F.col("flag_arrests").alias("total_arrests"),
    ).withColumn("arrest_rate_percent", rate_percent("total_arrests", "total_stops"))
    return out.orderBy(*_keys_asc("country_name", "stop_year"))


YEARLY_ARRESTS_BY_COUNTRY_SQL = f"""
SELECT country_name, stop_year, total_stops, total_arrests,
       {rate_sql('total_arrests', 'total_stops')} AS arrest_rate_percent
FROM (SELECT country_name, CAST(year(stop_date) AS INTEGER) AS stop_year, count(*) AS total_stops,
             count(*) FILTER (WHERE is_arrested) AS total_arrests
      FROM traffic_stops GROUP BY 1, 2)
ORDER BY country_name NULLS FIRST, stop_year NULLS FIRST
"""


def top_arrest_rate_violations(stops: DataFrame, limit: int = 5) -> DataFrame:
    """The violations with the highest arrest rate, with no minimum group size."""
    return top_arrest_rate_violations_of(aggregate(stops, ["violation"]), limit)


def top_arrest_rate_violations_of(groups: DataFrame, limit: int = 5) -> DataFrame:
    out = groups.select(
        "violation",
        F.col("stops").alias("total_count"),
        F.col("flag_arrests").alias("total_arrest"),
    ).withColumn("arrest_percent", rate_percent("total_arrest", "total_count"))
    return out.orderBy(F.col("arrest_percent").desc(), *_keys_asc("violation")).limit(limit)


TOP_ARREST_RATE_VIOLATIONS_SQL = f"""
SELECT violation, total_count, total_arrest, {rate_sql('total_arrest', 'total_count')} AS arrest_percent
FROM (SELECT violation, count(*) AS total_count, count(*) FILTER (WHERE is_arrested) AS total_arrest
      FROM traffic_stops GROUP BY 1)
ORDER BY arrest_percent DESC, violation NULLS FIRST
LIMIT 5
"""

# ---------------------------------------------------------------- searches


def top_search_rate_race_gender(stops: DataFrame, limit: int = 1) -> DataFrame:
    """The (race, gender) pair with the highest search rate (search flag)."""
    return top_search_rate_race_gender_of(aggregate(stops, ["driver_race", "driver_gender"]), limit)


def top_search_rate_race_gender_of(groups: DataFrame, limit: int = 1) -> DataFrame:
    out = groups.select(
        "driver_race",
        "driver_gender",
        F.col("stops").alias("total_stops"),
        F.col("flag_searches").alias("total_searches"),
    ).withColumn("search_rate_percent", rate_percent("total_searches", "total_stops"))
    return out.orderBy(
        F.col("search_rate_percent").desc(), *_keys_asc("driver_race", "driver_gender")
    ).limit(limit)


TOP_SEARCH_RATE_RACE_GENDER_SQL = f"""
SELECT driver_race, driver_gender, total_stops, total_searches,
       {rate_sql('total_searches', 'total_stops')} AS search_rate_percent
FROM (SELECT driver_race, driver_gender, count(*) AS total_stops,
             count(*) FILTER (WHERE search_conducted) AS total_searches
      FROM traffic_stops GROUP BY 1, 2)
ORDER BY search_rate_percent DESC, driver_race NULLS FIRST, driver_gender NULLS FIRST
LIMIT 1
"""


def top_search_country(stops: DataFrame, limit: int = 1) -> DataFrame:
    """The country with the most searched stops (by count, not rate)."""
    return top_search_country_of(aggregate(stops, ["country_name"]), limit)


def top_search_country_of(groups: DataFrame, limit: int = 1) -> DataFrame:
    out = groups.select(
        "country_name",
        F.col("stops").alias("stop_count"),
        F.col("flag_searches").alias("count_of_search_conducted"),
    ).withColumn("percent_of_sc", rate_percent("count_of_search_conducted", "stop_count"))
    return out.orderBy(
        F.col("count_of_search_conducted").desc(), *_keys_asc("country_name")
    ).limit(limit)


TOP_SEARCH_COUNTRY_SQL = f"""
SELECT country_name, stop_count, count_of_search_conducted,
       {rate_sql('count_of_search_conducted', 'stop_count')} AS percent_of_sc
FROM (SELECT country_name, count(*) AS stop_count,
             count(*) FILTER (WHERE search_conducted) AS count_of_search_conducted
      FROM traffic_stops GROUP BY 1)
ORDER BY count_of_search_conducted DESC, country_name NULLS FIRST
LIMIT 1
"""


def search_or_arrest_counts(stops: DataFrame) -> DataFrame:
    """Stops per violation with a vehicle search or an outcome equal to arrest."""
    return search_or_arrest_counts_of(aggregate(stops, ["violation"]))


def search_or_arrest_counts_of(groups: DataFrame) -> DataFrame:
    out = groups.filter(F.col("search_or_arrest_outcome") > 0).select(
        "violation", F.col("search_or_arrest_outcome").alias("stop_count")
    )
    return out.orderBy(F.col("stop_count").desc(), *_keys_asc("violation"))


SEARCH_OR_ARREST_COUNTS_SQL = """
SELECT violation, count(*) AS stop_count
FROM traffic_stops
WHERE lower(search_type) = 'vehicle search' OR lower(stop_outcome) = 'arrest'
GROUP BY violation
ORDER BY stop_count DESC, violation NULLS FIRST
"""


def search_or_arrest_rate(stops: DataFrame, limit: int = 10) -> DataFrame:
    """The violations with the highest share of stops with a vehicle search or the arrest flag."""
    return search_or_arrest_rate_of(aggregate(stops, ["violation"]), limit)


def search_or_arrest_rate_of(groups: DataFrame, limit: int = 10) -> DataFrame:
    out = groups.select(
        "violation",
        F.col("stops").alias("total_stops"),
        F.col("search_or_arrest_flag").alias("stops_with_search_or_arrest"),
    ).withColumn(
        "percent_searched_or_arrested",
        rate_percent("stops_with_search_or_arrest", "total_stops"),
    )
    return out.orderBy(
        F.col("percent_searched_or_arrested").desc(), *_keys_asc("violation")
    ).limit(limit)


SEARCH_OR_ARREST_RATE_SQL = f"""
SELECT violation, total_stops, stops_with_search_or_arrest,
       {rate_sql('stops_with_search_or_arrest', 'total_stops')} AS percent_searched_or_arrested
FROM (SELECT violation, count(*) AS total_stops,
             count(*) FILTER (WHERE lower(search_type) = 'vehicle search' OR is_arrested)
               AS stops_with_search_or_arrest
      FROM traffic_stops GROUP BY 1)
ORDER BY percent_searched_or_arrested DESC, violation NULLS FIRST
LIMIT 10
"""


def violation_rate_ranks(stops: DataFrame) -> DataFrame:
    """Violations ranked by search rate (vehicle search or frisk) and, separately, by arrest rate.

    ``total_arrested`` sums the flag, so a violation whose flags are all NULL has
    a NULL count and rate, ranked after all others. Ranks are competition ranks
    (ties share a rank, gaps follow), computed over the bounded set of distinct
    rounded rates rather than by sorting every violation in one task.
    """
    return violation_rate_ranks_of(aggregate(stops, ["violation"]))


def violation_rate_ranks_of(groups: DataFrame) -> DataFrame:
    per_violation = groups.select(
        "violation",
        F.col("vehicle_or_frisk").alias("total_searched"),
        F.col("arrested_sum").alias("total_arrested"),
        F.col("stops").alias("total_stops"),
    ).withColumns(
        {
            "search_rate": rate_percent("total_searched", "total_stops"),
            "arrest_rate": rate_percent("total_arrested", "total_stops"),
        }
    )
    ranked = rank_rates_descending(
        per_violation, {"search_rate": "search_rank", "arrest_rate": "arrest_rank"}
    )
    return ranked.select(
        "violation",
        "total_searched",
        "total_arrested",
        "total_stops",
        "search_rate",
        "arrest_rate",
        "search_rank",
        "arrest_rank",
    ).orderBy(
        F.col("search_rate").desc(), F.col("arrest_rate").desc(), *_keys_asc("violation")
    )


VIOLATION_RATE_RANKS_SQL = f"""
SELECT violation, total_searched, total_arrested, total_stops, search_rate, arrest_rate,
       CAST(rank() OVER (ORDER BY search_rate DESC NULLS LAST) AS INTEGER) AS search_rank,
       CAST(rank() OVER (ORDER BY arrest_rate DESC NULLS LAST) AS INTEGER) AS arrest_rank
FROM (SELECT *, {rate_sql('total_searched', 'total_stops')} AS search_rate,
             {rate_sql('total_arrested', 'total_stops')} AS arrest_rate
      FROM (SELECT violation,
                   count(*) FILTER (WHERE lower(search_type) IN ('vehicle search', 'frisk')) AS total_searched,
                   CAST(sum(CAST(is_arrested AS INTEGER)) AS BIGINT) AS total_arrested,
                   count(*) AS total_stops
            FROM traffic_stops GROUP BY 1))
ORDER BY search_rate DESC, arrest_rate DESC, violation NULLS FIRST
"""

# ---------------------------------------------------------------- demographics


def gender_by_country(stops: DataFrame) -> DataFrame:
    """Stops per country and recorded gender."""
    return gender_by_country_of(aggregate(stops, ["country_name", "driver_gender"]))


def gender_by_country_of(groups: DataFrame) -> DataFrame:
    out = groups.select("country_name", "driver_gender", F.col("stops").alias("driver_count"))
    return out.orderBy(*_keys_asc("country_name", "driver_gender"))


GENDER_BY_COUNTRY_SQL = """
SELECT country_name, driver_gender, count(*) AS driver_count
FROM traffic_stops GROUP BY 1, 2
ORDER BY country_name NULLS FIRST, driver_gender NULLS FIRST
"""


def violations_by_race_age(stops: DataFrame) -> DataFrame:
    """Recorded (non-NULL) violations per race and five age bands; NULL ages join the oldest band."""
    return violations_by_race_age_of(aggregate(stops, ["driver_race", "age_group_five"]))


def violations_by_race_age_of(groups: DataFrame) -> DataFrame:
    out = groups.select(
        "driver_race",
        F.col("age_group_five").alias("age_group"),
        F.col("recorded_violations").alias("total_violations"),
    )
    return out.orderBy(F.col("total_violations").desc(), *_keys_asc("driver_race", "age_group"))


VIOLATIONS_BY_RACE_AGE_SQL = f"""
SELECT driver_race, {AGE_BAND_FIVE_SQL} AS age_group, count(violation) AS total_violations
FROM traffic_stops GROUP BY 1, 2
ORDER BY total_violations DESC, driver_race NULLS FIRST, age_group
"""


def demographics_by_country(stops: DataFrame) -> DataFrame:
    """Stops per country, gender, race and five age bands."""
    dims = ["country_name", "driver_gender", "driver_race", "age_group_five"]
    return demographics_by_country_of(aggregate(stops, dims))


def demographics_by_country_of(groups: DataFrame) -> DataFrame:
    out = groups.select(
        "country_name",
        "driver_gender",
        "driver_race",
        F.col("age_group_five").alias("age_group"),
        F.col("stops").alias("total_count"),
    )
    return out.orderBy(
        F.col("total_count").desc(),
        *_keys_asc("country_name", "driver_gender", "driver_race", "age_group"),
    )


DEMOGRAPHICS_BY_COUNTRY_SQL = f"""
SELECT country_name, driver_gender, driver_race, {AGE_BAND_FIVE_SQL} AS age_group, count(*) AS total_count
FROM traffic_stops GROUP BY 1, 2, 3, 4
ORDER BY total_count DESC, country_name NULLS FIRST, driver_gender NULLS FIRST,
         driver_race NULLS FIRST, age_group
"""


def young_driver_violations(stops: DataFrame, under: int = YOUNG_AGE) -> DataFrame:
    """Violations of drivers younger than ``under``; NULL ages are left out."""
    young = stops.filter(F.col("driver_age") < under)
    return young_driver_violations_of(aggregate(young, ["violation"]))


def young_driver_violations_of(groups: DataFrame) -> DataFrame:
    """From groups whose ``young_stops`` counts drivers below the standard age."""
    out = groups.filter(F.col("young_stops") > 0).select(
        "violation", F.col("young_stops").alias("num_stops")
    )
    return out.orderBy(F.col("num_stops").desc(), *_keys_asc("violation"))


YOUNG_DRIVER_VIOLATIONS_SQL = """
SELECT violation, count(*) AS num_stops
FROM traffic_stops WHERE driver_age < 25
GROUP BY violation
ORDER BY num_stops DESC, violation NULLS FIRST
"""

# ---------------------------------------------------------------- rates by place


def drug_rate_by_country(stops: DataFrame) -> DataFrame:
    """Drug-related stop rate of every country."""
    return drug_rate_by_country_of(aggregate(stops, ["country_name"]))


def drug_rate_by_country_of(groups: DataFrame) -> DataFrame:
    out = groups.select(
        "country_name",
        F.col("stops").alias("total_stops"),
        F.col("drug_stops").alias("drug_related_stops"),
    ).withColumn("rate_of_percent", rate_percent("drug_related_stops", "total_stops"))
    return out.orderBy(F.col("rate_of_percent").desc(), *_keys_asc("country_name"))


DRUG_RATE_BY_COUNTRY_SQL = f"""
SELECT country_name, total_stops, drug_related_stops,
       {rate_sql('drug_related_stops', 'total_stops')} AS rate_of_percent
FROM (SELECT country_name, count(*) AS total_stops,
             count(*) FILTER (WHERE drugs_related_stop) AS drug_related_stops
      FROM traffic_stops GROUP BY 1)
ORDER BY rate_of_percent DESC, country_name NULLS FIRST
"""

# ---------------------------------------------------------------- time of day


def busiest_hour(stops: DataFrame, limit: int = 1) -> DataFrame:
    """The hour of day with the most stops; unreadable times form a NULL hour."""
    return busiest_hour_of(aggregate(stops, ["hour_of_day"]), limit)


def busiest_hour_of(groups: DataFrame, limit: int = 1) -> DataFrame:
    out = groups.select("hour_of_day", F.col("stops").alias("total_stops"))
    return out.orderBy(F.col("total_stops").desc(), *_keys_asc("hour_of_day")).limit(limit)


BUSIEST_HOUR_SQL = f"""
SELECT {HOUR_SQL} AS hour_of_day, count(*) AS total_stops
FROM traffic_stops GROUP BY 1
ORDER BY total_stops DESC, hour_of_day NULLS FIRST
LIMIT 1
"""


def stops_by_year_month_hour(stops: DataFrame) -> DataFrame:
    """Stops per calendar year, English month name and hour of day."""
    dims = ["stop_year", "month_name", "hour_of_day", "month_number"]
    return stops_by_year_month_hour_of(aggregate(stops, dims))


def stops_by_year_month_hour_of(groups: DataFrame) -> DataFrame:
    out = groups.select(
        "stop_year",
        F.col("month_name").alias("stop_month"),
        F.col("hour_of_day").alias("stop_hour"),
        F.col("stops").alias("total_count"),
        "month_number",
    )
    return out.orderBy(*_keys_asc("stop_year", "month_number", "stop_hour")).drop("month_number")


STOPS_BY_YEAR_MONTH_HOUR_SQL = f"""
SELECT CAST(year(stop_date) AS INTEGER) AS stop_year, monthname(stop_date) AS stop_month,
       {HOUR_SQL} AS stop_hour, count(*) AS total_count
FROM traffic_stops GROUP BY 1, 2, 3
ORDER BY stop_year NULLS FIRST, min(month(stop_date)) NULLS FIRST, stop_hour NULLS FIRST
"""

# ---------------------------------------------------------------- durations


def avg_duration_by_violation(stops: DataFrame) -> DataFrame:
    """Mean stop minutes per violation from the duration labels (case-insensitive).

    0-15 Min counts 7.5, 16-30 Min 23 and 30+ Min 35 minutes; other labels are
    skipped. The mean is kept exact by summing tenths of minutes.
    """
    return avg_duration_by_violation_of(aggregate(stops, ["violation"]))


def avg_duration_by_violation_of(groups: DataFrame) -> DataFrame:
    out = groups.select(
        "violation",
        mean_tenths_rounded("duration_tenths", "timed_stops").alias("avg_stop_duration"),
    )
    return out.orderBy(F.col("avg_stop_duration").desc_nulls_last(), *_keys_asc("violation"))


AVG_DURATION_BY_VIOLATION_SQL = """
SELECT violation,
       CASE WHEN count(t) > 0 THEN CAST((20 * sum(t) + count(t)) // (2 * count(t)) AS DOUBLE) / 100 END
         AS avg_stop_duration
FROM (SELECT violation,
             CASE lower(stop_duration) WHEN '0-15 min' THEN 75 WHEN '16-30 min' THEN 230
                                       WHEN '30+ min' THEN 350 END AS t
      FROM traffic_stops)
GROUP BY violation
ORDER BY avg_stop_duration DESC NULLS LAST, violation NULLS FIRST
"""
