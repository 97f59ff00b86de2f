"""Travel times between check posts, and plates that were at two posts sooner than any route allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from checkpost.operators.joins import salted_join
from checkpost.operators.posts import vehicle_movements
from checkpost.session import new_table_path

_ROUTES = "from_post_id long, to_post_id long, micros long, fresh boolean, road boolean"

# Routes are lengthened by the quickest known routes from their last post to this many others.
NEAREST_POSTS = 32


def travel_times(moves: DataFrame, min_vehicles: int = 3) -> DataFrame:
    """Minutes between two posts that ``min_vehicles`` vehicles needed at most, both ways.

    A single plate that is on two vehicles can so make no road look short.
    """
    posts = [F.least("from_post_id", "to_post_id").alias("a"), F.greatest("from_post_id", "to_post_id").alias("b")]
    fastest = moves.groupBy(*posts, "vehicle_key").agg(F.min("minutes").alias("minutes"))
    place = F.row_number().over(W.partitionBy("a", "b").orderBy("minutes", "vehicle_key"))
    # the upper limit lets each task drop slower vehicles before rows are exchanged
    times = fastest.withColumn("place", place).filter(F.col("place") <= min_vehicles).filter(F.col("place") == min_vehicles)
    return times.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way"), "minutes").select(
        F.col("way.a").alias("from_post_id"), F.col("way.b").alias("to_post_id"), "minutes")


def route_times(roads: DataFrame) -> DataFrame:
    """Minutes of the quickest route between every two posts that ``roads`` connect, over any number of posts.

    Each step lengthens only the routes that the step before found or improved, by the quickest known
    routes from their last post. A quickest route takes no road that another route beats, so the few roads
    that still stand after the first steps are all that must be tried besides. The table has at most a row
    per pair of posts, however many stops there are; it is joined by exchange, never sent to every task.
    """
    spark = roads.sparkSession

    def stored(routes: DataFrame) -> DataFrame:
        path = new_table_path(spark, "routes")
        routes.write.parquet(path)
        return spark.read.schema(_ROUTES).parquet(path)

    def lengthened(routes: DataFrame, by_roads: bool) -> DataFrame:
        place = F.row_number().over(W.partitionBy("from_post_id").orderBy("micros", "to_post_id"))
        wanted = (F.col("place") <= NEAREST_POSTS) | (F.col("road") & F.lit(by_roads))
        last = routes.withColumn("place", place).filter(wanted).select(
            F.col("from_post_id").alias("to_post_id"), F.col("to_post_id").alias("next"), F.col("micros").alias("more"))
        longer = routes.filter("fresh").join(last.hint("shuffle_hash"), "to_post_id").filter("from_post_id != next").select(
            "from_post_id", F.col("next").alias("to_post_id"), F.col("micros") + F.col("more"), "fresh", F.lit(False))
        best = F.min(F.struct("micros", "fresh", "road")).alias("best")  # of equal times the known one stays
        known = routes.withColumn("fresh", F.lit(False))
        return stored(known.union(longer).groupBy("from_post_id", "to_post_id").agg(best).select("from_post_id", "to_post_id", "best.*"))

    micros = F.round(F.col("minutes") * 60_000_000).cast("long").alias("micros")  # whole numbers: sums don't depend on their order
    routes = stored(roads.select("from_post_id", "to_post_id", micros, F.lit(True).alias("fresh"), F.lit(True).alias("road")))
    for _ in range(3):
        routes = lengthened(routes, by_roads=False)
    routes = routes.withColumn("fresh", F.lit(True))
    while not routes.filter("fresh").isEmpty():
        routes = lengthened(routes, by_roads=True)
    return routes.select("from_post_id", "to_post_id", (F.col("micros") / 60_000_000).alias("minutes"))


def cloned_plates(post_stops: DataFrame, min_vehicles: int = 3, share: float = 0.5) -> DataFrame:
    """Moves of a plate in less than ``share`` of the time that the quickest route takes other vehicles.

    Two vehicles then probably carry the plate. Posts without a known route between them give nothing,
    nor do placeholder plates and stops without a plate.
    """
    spark, path = post_stops.sparkSession, new_table_path(post_stops.sparkSession, "movements")
    found = vehicle_movements(post_stops)
    found.write.parquet(path)
    moves = spark.read.schema(found.schema).parquet(path)
    routes = route_times(travel_times(moves, min_vehicles)).withColumnRenamed("minutes", "route_minutes")
    return salted_join(moves, routes, ["from_post_id", "to_post_id"], "inner").filter(F.col("minutes") < share * F.col("route_minutes")).select(
        *moves.columns, "route_minutes")
