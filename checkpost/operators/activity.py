"""How officers and check posts work over time: shifts, sudden rises, and the time between stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from checkpost.session import new_table_path

SPAN_DAYS = 28

# Sketches of this size are off by well under one percent of the rank, also after merging.
SKETCH_SIZE = 800
_SUMMARY = "post_id long, month string, gaps long, sketch binary"


def officer_shifts(post_stops: DataFrame, max_gap_hours: int = 8) -> DataFrame:
    """Shifts of each officer: stops that follow each other within ``max_gap_hours``, the limit included.

    Neither midnight nor another post ends a shift. Stops without an officer are left out.
    """
    shift = F.session_window("stopped_at", f"{max_gap_hours} hours")
    return post_stops.filter("officer_id is not null").groupBy("officer_id", shift).agg(
        F.min("stopped_at").alias("shift_start"), F.max("stopped_at").alias("shift_end"), F.count("*").alias("stops"),
        F.size(F.collect_set("post_id")).cast("long").alias("posts")).drop("session_window")


OFFICER_SHIFTS_SQL = """
WITH s AS (SELECT *, stopped_at - lag(stopped_at) OVER (PARTITION BY officer_id ORDER BY stopped_at) > INTERVAL 8 HOUR AS starts
           FROM post_stops WHERE officer_id IS NOT NULL),
n AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY officer_id ORDER BY stopped_at) AS shift FROM s)
SELECT officer_id, min(stopped_at) AS shift_start, max(stopped_at) AS shift_end, count(*) AS stops, count(DISTINCT post_id) AS posts
FROM n GROUP BY officer_id, shift
"""


def sudden_rises_at_posts(post_stops: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Days from which a post had far more stops in the following 28 days than in the 28 before.

    The score is the difference over the square root of the sum, about how many standard deviations a
    steady post would be off. Of days less than 28 apart only the one with the highest score counts,
    of equal ones the first. Both spans must lie within the table's dates.
    """
    day = F.unix_date(F.to_date("stopped_at"))
    daily = post_stops.groupBy("post_id", day.alias("day")).agg(F.count("*").alias("stops"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        first, last = 0, 0
    days = F.sequence(F.lit(first), F.lit(last))
    every = daily.select("post_id").distinct().select("post_id", F.explode(days).alias("day"))
    post = W.partitionBy("post_id").orderBy("day")
    over = lambda start, end: F.coalesce(F.sum("stops").over(post.rowsBetween(start, end)), F.lit(0))
    both = every.join(daily, ["post_id", "day"], "left").select(
        "post_id", "day", over(-SPAN_DAYS, -1).alias("stops_before"), over(0, SPAN_DAYS - 1).alias("stops_after"))
    total = F.col("stops_after") + F.col("stops_before")
    score = F.when(total > 0, F.round((F.col("stops_after") - F.col("stops_before")) / F.sqrt(total), 4))
    scored = both.filter(F.col("day").between(first + SPAN_DAYS, last - SPAN_DAYS + 1)).withColumn("score", score)
    highest = lambda start, end: F.coalesce(F.max("score").over(post.rowsBetween(start, end)), F.lit(float("-inf")))
    marked = scored.withColumns({"before": highest(1 - SPAN_DAYS, -1), "after": highest(1, SPAN_DAYS - 1)})
    found = marked.filter((F.col("score") >= min_score) & (F.col("before") < F.col("score")) & (F.col("after") <= F.col("score")))
    return found.select("post_id", F.date_from_unix_date("day").alias("rise_on"), "stops_before", "stops_after", "score")


SUDDEN_RISES_SQL = """
WITH d AS (SELECT post_id, CAST(stopped_at AS DATE) AS day, count(*) AS stops FROM post_stops GROUP BY ALL),
r AS (SELECT min(day) AS first, max(day) AS last FROM d),
g AS (SELECT post_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT DISTINCT post_id FROM d), r),
s AS (SELECT g.post_id, g.day,
             coalesce(sum(stops) OVER (PARTITION BY g.post_id ORDER BY g.day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS stops_before,
             coalesce(sum(stops) OVER (PARTITION BY g.post_id ORDER BY g.day ROWS BETWEEN CURRENT ROW AND 27 FOLLOWING), 0)::BIGINT AS stops_after
      FROM g LEFT JOIN d ON d.post_id = g.post_id AND d.day = g.day),
c AS (SELECT s.*, round((stops_after - stops_before) / sqrt(stops_after + stops_before), 4) AS score
      FROM s, r WHERE stops_after + stops_before > 0 AND day - 28 >= first AND day + 27 <= last)
SELECT post_id, day AS rise_on, stops_before, stops_after, score FROM c
WHERE score >= 4 AND NOT EXISTS (
  SELECT 1 FROM c AS o WHERE o.post_id = c.post_id AND o.day <> c.day AND abs(o.day - c.day) <= 27
                         AND (o.score > c.score OR o.score = c.score AND o.day < c.day))
"""


def summarise_gaps(post_stops: DataFrame, path: str) -> DataFrame:
    """Store, per post and UTC month, the number of gaps between stops and a sketch of their minutes.

    A gap belongs to the month of its later stop. Stops are put in order month by month; the first of
    a month looks back to the last of the months before, so no task holds all stops of a post.
    """
    month = F.date_format("stopped_at", "yyyy-MM")
    stops = post_stops.select("post_id", "stopped_at", month.alias("month"))
    last = stops.groupBy("post_id", "month").agg(F.max("stopped_at").alias("last"))
    last = last.withColumn("before", F.lag("last").over(W.partitionBy("post_id").orderBy("month"))).drop("last")
    own = F.lag("stopped_at").over(W.partitionBy("post_id", "month").orderBy("stopped_at"))
    earlier = stops.withColumn("own", own).join(last, ["post_id", "month"]).withColumn("earlier", F.coalesce("own", "before"))
    minutes = (F.unix_micros("stopped_at") - F.unix_micros("earlier")) / 60e6
    gaps = earlier.filter("earlier is not null").select("post_id", "month", minutes.alias("minutes"))
    gaps.groupBy("post_id", "month").agg(F.count("*").alias("gaps"), F.kll_sketch_agg_double("minutes", SKETCH_SIZE).alias("sketch")).write.parquet(path)
    return post_stops.sparkSession.read.schema(_SUMMARY).parquet(path)


def time_between_stops(summaries: DataFrame, first_month: str = "2012-01", last_month: str = "2012-12") -> DataFrame:
    """Gaps per post in a span of months, with their median and 90 % quantile in minutes, from stored summaries."""
    months = summaries.filter(F.col("month").between(first_month, last_month))
    merged = months.groupBy("post_id").agg(F.sum("gaps").alias("gaps"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("post_id", "gaps", quantile(0.5).alias("median_minutes"), quantile(0.9).alias("p90_minutes"))


def time_between_stops_in(post_stops: DataFrame, first_month: str = "2012-01", last_month: str = "2012-12") -> DataFrame:
    """Summarise ``post_stops`` into a new table and answer one span of months from it."""
    return time_between_stops(summarise_gaps(post_stops, new_table_path(post_stops.sparkSession, "stop_gaps")), first_month, last_month)
