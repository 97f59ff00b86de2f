"""Plates that differ by one character, found through an index of plates with one character left out.

Two plates of equal length differ in one place exactly if they agree once that place is left out of
both. A plate with a character too many equals the other once it is left out. Both are joins on
hashes, and the plates that share one are at most as many as there are characters, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.operators.vehicles import with_vehicle_key
from checkpost.session import new_table_path


def mistyped_plates(stops: DataFrame) -> DataFrame:
    """Pairs of plate keys in ``stops`` that one inserted, deleted or replaced character turns into each other.

    ``vehicle_a`` is the smaller key; ``stops_a`` and ``stops_b`` count their stops. Blanks and letter
    case do not matter, and plates that are missing or blank take no part.
    """
    spark = stops.sparkSession
    path = new_table_path(spark, "plates")
    with_vehicle_key(stops).filter("vehicle_key is not null and vehicle_key != ''").groupBy("vehicle_key").agg(F.count("*").alias("stops")).write.parquet(path)
    plates = spark.read.schema("vehicle_key string, stops long").parquet(path)
    without = lambda key, at: F.concat(F.substring(key, F.lit(1), at - 1), F.substring(key, at + 1, F.length(key)))
    places = F.sequence(F.lit(1), F.length("vehicle_key"))
    shorter = plates.select(F.struct("vehicle_key", "stops").alias("plate"), F.explode(places).alias("at"), "vehicle_key")
    shorter = shorter.select("plate", "at", F.xxhash64(without(F.col("vehicle_key"), F.col("at"))).alias("rest"))

    left, right = F.col("a.vehicle_key"), F.col("b.vehicle_key")
    one, other = shorter.withColumnRenamed("plate", "a"), shorter.withColumnRenamed("plate", "b")
    replaced = one.join(other, ["at", "rest"]).filter((left < right) & (without(left, F.col("at")) == without(right, F.col("at")))).select("a", "b")
    # a run of equal characters gives one plate several times, whichever is left out
    longer = shorter.dropDuplicates(["plate", "rest"]).withColumnRenamed("plate", "a")
    whole = plates.select(F.struct("vehicle_key", "stops").alias("b"), F.xxhash64("vehicle_key").alias("rest"))
    deleted = longer.join(whole, "rest").filter(without(left, F.col("at")) == right).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return replaced.union(deleted).select(left.alias("vehicle_a"), right.alias("vehicle_b"), F.col("a.stops").alias("stops_a"), F.col("b.stops").alias("stops_b"))
