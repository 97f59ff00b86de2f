"""The prediction that each past stop would have had on its own day, from earlier stops only.

Counts only grow, so the most common value of a cohort on a day is the one with the highest running
count reached before it. Stops are counted per cohort, day and value first; running sums and a
running minimum over those counts then give every day's prediction at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from checkpost.functions import history_gender_key
from checkpost.operators.joins import join_lookup
from checkpost.operators.prediction import DEFAULT_OUTCOME, DEFAULT_VIOLATION
from checkpost.schema import LEDGER_COLUMNS
from checkpost.session import new_table_path

_COHORT = ["_gender", "driver_age", "search_conducted", "drugs_related_stop"]


def _modes_by_day(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per ``keys`` and day with stops: whether there are earlier ones, and their most common ``value``."""
    daily = counts.dropna(subset=keys).groupBy(*keys, "_day", value).agg(F.sum("stops").alias("stops"))
    reached = F.sum("stops").over(W.partitionBy(*keys, value).orderBy("_day"))
    best = F.when(F.col(value).isNotNull(), F.struct((-F.col("reached")).alias("order"), F.col(value).alias("value")))
    earlier = W.partitionBy(*keys).orderBy("_day").rangeBetween(W.unboundedPreceding, -1)
    found = daily.withColumn("reached", reached).select(
        *keys, "_day", F.count("*").over(earlier).alias("earlier"), F.min(best).over(earlier)["value"].alias("mode"))
    return found.groupBy(*keys, "_day").agg((F.max("earlier") > 0).alias("known"), F.first("mode").alias(value))


def predict_stops_as_of_day(stops: DataFrame) -> DataFrame:
    """Every dated stop with ``match_level``, ``predicted_outcome`` and ``predicted_violation`` as of its day.

    The history of a stop is all stops with an earlier date. Where some agree in gender (trimmed, any
    case), age, search and drug flag, they predict (``exact``), else those of the same gender
    (``gender``), else constants (``default``). Ties go to the smallest value; missing keys match
    nothing. Later stops never change an earlier row.
    """
    spark = stops.sparkSession
    dated = stops.select(*LEDGER_COLUMNS, history_gender_key("driver_gender").alias("_gender"), F.unix_date("stop_date").alias("_day")).filter("_day is not null")
    path = new_table_path(spark, "daily_cohorts")
    dated.groupBy(*_COHORT, "_day", "stop_outcome", "violation").agg(F.count("*").alias("stops")).write.parquet(path)
    counts = spark.read.schema("_gender string, driver_age int, search_conducted boolean, drugs_related_stop boolean, _day int, "
                               "stop_outcome string, violation string, stops long").parquet(path)
    joined = dated
    for level, keys in (("exact", _COHORT), ("gender", ["_gender"])):
        outcome, violation = _modes_by_day(counts, keys, "stop_outcome"), _modes_by_day(counts, keys, "violation")
        both = outcome.join(violation.drop("known"), [*keys, "_day"]).select(*keys, "_day", F.struct("known", "stop_outcome", "violation").alias(f"_{level}_modes"))
        path = new_table_path(spark, f"{level}_modes_by_day")
        both.write.parquet(path)
        joined = join_lookup(joined, spark.read.schema(both.schema).parquet(path), [*keys, "_day"])
    exact, gender = F.coalesce("_exact_modes.known", F.lit(False)), F.coalesce("_gender_modes.known", F.lit(False))
    choose = lambda name, default: F.when(exact, F.col(f"_exact_modes.{name}")).when(gender, F.col(f"_gender_modes.{name}")).otherwise(F.lit(default))
    return joined.select(
        *LEDGER_COLUMNS, F.when(exact, "exact").when(gender, "gender").otherwise("default").alias("match_level"),
        choose("stop_outcome", DEFAULT_OUTCOME).alias("predicted_outcome"), choose("violation", DEFAULT_VIOLATION).alias("predicted_violation"))
