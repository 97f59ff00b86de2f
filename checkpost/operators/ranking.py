"""Ranking helpers that never sort a whole table in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_rates_descending(df: DataFrame, ranks: dict[str, str]) -> DataFrame:
    """Add, for each rate column, its competition rank in descending order, NULLs last.

    ``ranks`` maps a rate column to the name of its rank column. The rank of a
    row is 1 plus the number of rows with a strictly larger rate, so ties share
    a rank and leave a gap. Ranks come from one histogram of the distinct
    values of all the rates: rates rounded to two places between 0 and 100 have
    at most 10,001 distinct values (plus NULL) each, so the histogram is small
    by construction, its running sums fit one task per rate and it is broadcast
    back to the rows.
    """
    values = [
        df.select(F.lit(rate).alias("_rate_of"), F.col(rate).cast("double").alias("_rate"))
        for rate in ranks
    ]
    histogram = reduce(DataFrame.unionByName, values).groupBy("_rate_of", "_rate").agg(
        F.count("*").alias("_rows")
    )
    higher = (
        Window.partitionBy("_rate_of")
        .orderBy(F.col("_rate").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    table = histogram.select(
        "_rate_of",
        "_rate",
        (F.coalesce(F.sum("_rows").over(higher), F.lit(0)) + 1).cast("int").alias("_rank"),
    )
    ranked = df
    for rate, rank_name in ranks.items():
        lookup = table.filter(F.col("_rate_of") == rate).select(
            F.col("_rate").alias("_value"), F.col("_rank").alias(rank_name)
        )
        ranked = ranked.join(
            F.broadcast(lookup), ranked[rate].cast("double").eqNullSafe(lookup["_value"]), "left"
        ).drop("_value")
    return ranked
