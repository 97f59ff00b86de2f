"""Scoring new stop submissions from the most common values among similar past stops.

The history is aggregated once into two small lookups: the most common outcome
and violation per cohort (gender, exact age, search flag, drug flag) and per
gender alone. Submissions are then joined to the lookups; a submission whose
cohort has history gets ``exact``, else one whose gender has history gets
``gender``, else the constants ``warning`` and ``speeding`` (``default``).

Modes count repeated rows each time, ignore NULL values, and break ties toward
the smallest value in binary order; outcome and violation are chosen
independently. They are computed from plain counts: one grouping-sets pass
counts rows per (cohort, outcome) and per (cohort, violation) with partial
hash aggregation, so a cohort holding a third of the history never meets in one
task as raw rows, and ``min_by`` over (-count, value) then picks each mode from
those small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.functions import (
    exactly_one,
    history_gender_key,
    rate_percent,
    request_gender_key,
    twelve_hour_clock,
)
from checkpost.operators.joins import join_lookup
from checkpost.operators.measures import cube_slice, grouping_sets

COHORT_KEYS = ["driver_gender", "driver_age", "search_flag", "drug_flag"]
# The same keys as named among the grouping dimensions of the shared counts.
COUNT_KEYS = ["gender_key", "driver_age", "search_flag", "drug_flag"]
DEFAULT_OUTCOME = "warning"
DEFAULT_VIOLATION = "speeding"


def _modes(stops: DataFrame, keys: list[str]) -> DataFrame:
    outcome_dims, violation_dims = [*keys, "stop_outcome"], [*keys, "violation"]
    counts, all_dims = grouping_sets(stops, [outcome_dims, violation_dims])
    return modes_from_counts(
        cube_slice(counts, all_dims, outcome_dims), cube_slice(counts, all_dims, violation_dims), keys
    )


def cohort_modes(stops: DataFrame) -> DataFrame:
    """Most common outcome and violation per (gender, age, search flag, drug flag); NULL keys left out."""
    return _modes(stops, COUNT_KEYS)


def gender_modes(stops: DataFrame) -> DataFrame:
    """Most common outcome and violation per gender; NULL genders left out."""
    return _modes(stops, ["gender_key"])


_HISTORY_SQL = """
WITH h AS (
  SELECT upper(trim(driver_gender, ' \t\n\r\f\v')) AS driver_gender, driver_age,
         CAST(search_conducted AS INTEGER) AS search_flag, CAST(drugs_related_stop AS INTEGER) AS drug_flag,
         stop_outcome, violation
  FROM traffic_stops)"""

COHORT_MODES_SQL = (
    _HISTORY_SQL
    + """,
c AS (SELECT * FROM h WHERE driver_gender IS NOT NULL AND driver_age IS NOT NULL
                        AND search_flag IS NOT NULL AND drug_flag IS NOT NULL),
k AS (SELECT driver_gender, driver_age, search_flag, drug_flag, count(*) AS stop_count
      FROM c GROUP BY driver_gender, driver_age, search_flag, drug_flag),
o AS (SELECT driver_gender, driver_age, search_flag, drug_flag, stop_outcome,
             row_number() OVER (PARTITION BY driver_gender, driver_age, search_flag, drug_flag
                                ORDER BY count(*) DESC, stop_outcome) AS rn
      FROM c WHERE stop_outcome IS NOT NULL GROUP BY driver_gender, driver_age, search_flag, drug_flag, stop_outcome),
v AS (SELECT driver_gender, driver_age, search_flag, drug_flag, violation,
             row_number() OVER (PARTITION BY driver_gender, driver_age, search_flag, drug_flag
                                ORDER BY count(*) DESC, violation) AS rn
      FROM c WHERE violation IS NOT NULL GROUP BY driver_gender, driver_age, search_flag, drug_flag, violation)
SELECT k.driver_gender, k.driver_age, k.search_flag, k.drug_flag, k.stop_count,
       o.stop_outcome AS predicted_outcome, v.violation AS predicted_violation
FROM k
LEFT JOIN o ON o.rn = 1 AND o.driver_gender = k.driver_gender AND o.driver_age = k.driver_age
           AND o.search_flag = k.search_flag AND o.drug_flag = k.drug_flag
LEFT JOIN v ON v.rn = 1 AND v.driver_gender = k.driver_gender AND v.driver_age = k.driver_age
           AND v.search_flag = k.search_flag AND v.drug_flag = k.drug_flag
"""
)

GENDER_MODES_SQL = (
    _HISTORY_SQL
    + """,
c AS (SELECT * FROM h WHERE driver_gender IS NOT NULL),
k AS (SELECT driver_gender, count(*) AS stop_count FROM c GROUP BY driver_gender),
o AS (SELECT driver_gender, stop_outcome,
             row_number() OVER (PARTITION BY driver_gender ORDER BY count(*) DESC, stop_outcome) AS rn
      FROM c WHERE stop_outcome IS NOT NULL GROUP BY driver_gender, stop_outcome),
v AS (SELECT driver_gender, violation,
             row_number() OVER (PARTITION BY driver_gender ORDER BY count(*) DESC, violation) AS rn
      FROM c WHERE violation IS NOT NULL GROUP BY driver_gender, violation)
SELECT k.driver_gender, k.stop_count, o.stop_outcome AS predicted_outcome, v.violation AS predicted_violation
FROM k LEFT JOIN o ON o.rn = 1 AND o.driver_gender = k.driver_gender
       LEFT JOIN v ON v.rn = 1 AND v.driver_gender = k.driver_gender
"""
)


def _mode_from_counts(groups: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per key, the non-NULL value with the most rows (ties to the smallest) and the key's rows."""
    order = F.when(F.col(value).isNotNull(), F.struct(-F.col("stops"), F.col(value)))
    return groups.dropna(subset=keys).groupBy(*keys).agg(
        F.sum("stops").alias("stop_count"), F.min_by(value, order).alias(name)
    )


def modes_from_counts(outcome_counts: DataFrame, violation_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Mode lookup from row counts per (keys, outcome) and per (keys, violation).

    :func:`cohort_modes` and :func:`gender_modes` feed it from their own
    two-set counting pass; the dashboard refresh feeds it slices of its single
    pass over the ledger.
    """
    outcomes = _mode_from_counts(outcome_counts, keys, "stop_outcome", "predicted_outcome")
    violations = _mode_from_counts(violation_counts, keys, "violation", "predicted_violation").drop(
        "stop_count"
    )
    named = {"gender_key": "driver_gender"}
    joined = outcomes.join(violations, keys, "inner")
    return joined.select(
        *[F.col(k).alias(named.get(k, k)) for k in keys],
        "stop_count",
        "predicted_outcome",
        "predicted_violation",
    )


def cohort_modes_of(outcome_counts: DataFrame, violation_counts: DataFrame) -> DataFrame:
    return modes_from_counts(outcome_counts, violation_counts, COUNT_KEYS)


def gender_modes_of(outcome_counts: DataFrame, violation_counts: DataFrame) -> DataFrame:
    return modes_from_counts(outcome_counts, violation_counts, ["gender_key"])


def normalize_requests(submissions: DataFrame) -> DataFrame:
    """One row per request_id with its cohort keys and the fields the summary quotes.

    Gender is M when the text starts with m in any case (not trimmed), else F;
    a flag is 1 only when it is exactly the text 1; age is taken as given.
    """
    requests = submissions.dropDuplicates(["request_id"])
    return requests.select(
        "request_id",
        request_gender_key("driver_gender").alias("driver_gender"),
        F.col("driver_age"),
        exactly_one("search_conducted").alias("search_flag"),
        exactly_one("drugs_related_stop").alias("drug_flag"),
        "country_name",
        "stop_date",
        "stop_time",
        "stop_duration",
        "vehicle_number",
    )


def score_requests(requests: DataFrame, cohorts: DataFrame, genders: DataFrame) -> DataFrame:
    """Join keyed requests to the two lookups and choose the tier; keeps the request columns."""
    cohort = cohorts.select(
        *COHORT_KEYS,
        F.col("stop_count").alias("_cohort_rows"),
        F.col("predicted_outcome").alias("_cohort_outcome"),
        F.col("predicted_violation").alias("_cohort_violation"),
    )
    gender = genders.select(
        "driver_gender",
        F.col("stop_count").alias("_gender_rows"),
        F.col("predicted_outcome").alias("_gender_outcome"),
        F.col("predicted_violation").alias("_gender_violation"),
    )
    joined = join_lookup(requests, cohort, COHORT_KEYS, "left")
    joined = join_lookup(joined, gender, "driver_gender", "left")
    exact = F.col("_cohort_rows").isNotNull()
    by_gender = F.col("_gender_rows").isNotNull()
    return joined.select(
        *requests.columns,
        F.when(exact, "exact").when(by_gender, "gender").otherwise("default").alias("match_level"),
        F.when(exact, F.col("_cohort_outcome"))
        .when(by_gender, F.col("_gender_outcome"))
        .otherwise(F.lit(DEFAULT_OUTCOME))
        .alias("predicted_outcome"),
        F.when(exact, F.col("_cohort_violation"))
        .when(by_gender, F.col("_gender_violation"))
        .otherwise(F.lit(DEFAULT_VIOLATION))
        .alias("predicted_violation"),
    )


def predict_stop_outcomes(
    submissions: DataFrame, cohorts: DataFrame, genders: DataFrame
) -> DataFrame:
    """One prediction per request_id: match_level, predicted_outcome, predicted_violation."""
    scored = score_requests(normalize_requests(submissions), cohorts, genders)
    return scored.select("request_id", "match_level", "predicted_outcome", "predicted_violation")


def score_past_stops(stops: DataFrame, cohorts: DataFrame, genders: DataFrame) -> DataFrame:
    """How often the lookups' predictions are right on ``stops``, per match level.

    The lookups should come from earlier stops. A prediction is right when it equals the recorded
    value in any case; accuracy is in percent of the stops whose value is known.
    """
    requests = stops.select(
        history_gender_key("driver_gender").alias("driver_gender"),
        "driver_age",
        F.col("search_conducted").cast("int").alias("search_flag"),
        F.col("drugs_related_stop").cast("int").alias("drug_flag"),
        "stop_outcome",
        "violation",
    )
    hit = lambda value, predicted: F.count_if(F.lower(value) == F.lower(predicted))
    levels = score_requests(requests, cohorts, genders).groupBy("match_level").agg(
        F.count("*").alias("stops"),
        F.count("stop_outcome").alias("outcome_known"),
        hit("stop_outcome", "predicted_outcome").alias("outcome_hits"),
        F.count("violation").alias("violation_known"),
        hit("violation", "predicted_violation").alias("violation_hits"),
    )
    return levels.select(
        "match_level", "stops",
        "outcome_known", "outcome_hits", rate_percent("outcome_hits", "outcome_known").alias("outcome_accuracy"),
        "violation_known", "violation_hits", rate_percent("violation_hits", "violation_known").alias("violation_accuracy"),
    )


_SCORED_SQL = f"""
WITH cm AS ({COHORT_MODES_SQL}),
gm AS ({GENDER_MODES_SQL}),
r AS (SELECT DISTINCT request_id,
             CASE WHEN lower(driver_gender) LIKE 'm%' THEN 'M' ELSE 'F' END AS driver_gender,
             driver_age,
             CASE WHEN search_conducted = '1' THEN 1 ELSE 0 END AS search_flag,
             CASE WHEN drugs_related_stop = '1' THEN 1 ELSE 0 END AS drug_flag,
             country_name, stop_date, stop_time, stop_duration, vehicle_number
      FROM stop_submissions),
scored AS (
  SELECT r.*,
         CASE WHEN cm.stop_count IS NOT NULL THEN 'exact'
              WHEN gm.stop_count IS NOT NULL THEN 'gender' ELSE 'default' END AS match_level,
         CASE WHEN cm.stop_count IS NOT NULL THEN cm.predicted_outcome
              WHEN gm.stop_count IS NOT NULL THEN gm.predicted_outcome ELSE 'warning' END AS predicted_outcome,
         CASE WHEN cm.stop_count IS NOT NULL THEN cm.predicted_violation
              WHEN gm.stop_count IS NOT NULL THEN gm.predicted_violation ELSE 'speeding' END AS predicted_violation
  FROM r
  LEFT JOIN cm ON cm.driver_gender = r.driver_gender AND cm.driver_age = r.driver_age
              AND cm.search_flag = r.search_flag AND cm.drug_flag = r.drug_flag
  LEFT JOIN gm ON gm.driver_gender = r.driver_gender)"""

_EARLIER = "FROM traffic_stops WHERE stop_date < DATE '2012-01-01')"
BACKTEST_SQL = f"""
WITH cm AS ({COHORT_MODES_SQL.replace("FROM traffic_stops)", _EARLIER)}),
gm AS ({GENDER_MODES_SQL.replace("FROM traffic_stops)", _EARLIER)}),
r AS (SELECT upper(trim(driver_gender, ' \t\n\r\f\v')) AS g, driver_age AS a, CAST(search_conducted AS INTEGER) AS s,
             CAST(drugs_related_stop AS INTEGER) AS d, lower(stop_outcome) AS o, lower(violation) AS v
      FROM traffic_stops WHERE stop_date >= DATE '2012-01-01'),
p AS (SELECT o, v, CASE WHEN cm.stop_count > 0 THEN 'exact' WHEN gm.stop_count > 0 THEN 'gender' ELSE 'default' END AS match_level,
             CASE WHEN cm.stop_count > 0 THEN cm.predicted_outcome WHEN gm.stop_count > 0 THEN gm.predicted_outcome
                  ELSE 'warning' END AS po,
             CASE WHEN cm.stop_count > 0 THEN cm.predicted_violation WHEN gm.stop_count > 0 THEN gm.predicted_violation
                  ELSE 'speeding' END AS pv
      FROM r LEFT JOIN cm ON g = cm.driver_gender AND a = cm.driver_age AND s = cm.search_flag AND d = cm.drug_flag
             LEFT JOIN gm ON g = gm.driver_gender),
c AS (SELECT match_level, count(*) AS stops, count(o) AS ok, count(*) FILTER (WHERE o = lower(po)) AS oh,
             count(v) AS vk, count(*) FILTER (WHERE v = lower(pv)) AS vh FROM p GROUP BY match_level)
SELECT match_level, stops, ok AS outcome_known, oh AS outcome_hits, (oh * 20000 + ok) // (2 * nullif(ok, 0)) / 100 AS outcome_accuracy,
       vk AS violation_known, vh AS violation_hits, (vh * 20000 + vk) // (2 * nullif(vk, 0)) / 100 AS violation_accuracy
FROM c
"""

PREDICT_STOP_OUTCOMES_SQL = (
    _SCORED_SQL
    + """
SELECT request_id, match_level, predicted_outcome, predicted_violation FROM scored
"""
)

_CLOCK_SQL = """CASE WHEN regexp_full_match(stop_time, '([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?') THEN
  lpad(CAST((CAST(split_part(stop_time, ':', 1) AS INTEGER) + 11) % 12 + 1 AS VARCHAR), 2, '0') || ':'
  || split_part(stop_time, ':', 2)
  || CASE WHEN CAST(split_part(stop_time, ':', 1) AS INTEGER) < 12 THEN ' AM' ELSE ' PM' END END"""

DESCRIBE_PREDICTIONS_SQL = (
    _SCORED_SQL
    + f"""
SELECT request_id,
  'Predicted Violation: ' || coalesce(predicted_violation, '')
  || '. Predicted Stop Outcome: ' || coalesce(predicted_outcome, '')
  || '. A ' || coalesce(CAST(driver_age AS VARCHAR), '') || '-year-old ' || driver_gender
  || ' driver in ' || coalesce(country_name, '')
  || ' was stopped at ' || coalesce({_CLOCK_SQL}, '')
  || ' on ' || coalesce(strftime(stop_date, '%Y-%m-%d'), '')
  || '. ' || CASE WHEN search_flag = 1 THEN 'A Search Was Conducted' ELSE 'No Search was Conducted' END
  || ', and the stop ' || CASE WHEN drug_flag = 1 THEN 'was drug related' ELSE 'was not drug-related' END
  || '. Stop Duration: ' || coalesce(stop_duration, '')
  || '. Vehicle Number: ' || coalesce(vehicle_number, '') || '.' AS summary
FROM scored
"""
)


def _text(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def summary_sentence(scored: DataFrame) -> F.Column:
    """The entry form's summary sentence; NULL or unreadable fields print as empty text."""
    search = F.when(F.col("search_flag") == 1, F.lit("A Search Was Conducted")).otherwise(
        F.lit("No Search was Conducted")
    )
    drug = F.when(F.col("drug_flag") == 1, F.lit("was drug related")).otherwise(
        F.lit("was not drug-related")
    )
    return F.concat(
        F.lit("Predicted Violation: "), _text(F.col("predicted_violation")),
        F.lit(". Predicted Stop Outcome: "), _text(F.col("predicted_outcome")),
        F.lit(". A "), _text(F.col("driver_age")),
        F.lit("-year-old "), _text(F.col("driver_gender")),
        F.lit(" driver in "), _text(F.col("country_name")),
        F.lit(" was stopped at "), _text(twelve_hour_clock("stop_time")),
        F.lit(" on "), _text(F.date_format("stop_date", "yyyy-MM-dd")),
        F.lit(". "), search,
        F.lit(", and the stop "), drug,
        F.lit(". Stop Duration: "), _text(F.col("stop_duration")),
        F.lit(". Vehicle Number: "), _text(F.col("vehicle_number")),
        F.lit("."),
    )


def describe_predictions(submissions: DataFrame, cohorts: DataFrame, genders: DataFrame) -> DataFrame:
    """One summary sentence per request_id, as the entry form shows it."""
    scored = score_requests(normalize_requests(submissions), cohorts, genders)
    return scored.select("request_id", summary_sentence(scored).alias("summary"))
