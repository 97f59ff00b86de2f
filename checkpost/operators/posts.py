"""Vehicles at check posts: movements, vehicles that travel together, and flagged vehicles.

Vehicles are matched on their plate without white space, upper-cased. Placeholder plates stand
for many vehicles and are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkpost.functions import vehicle_key
from checkpost.operators.ledger import utc_date

PLACEHOLDER_PLATES = ("TMP 00 XX 0000", "unknown")


def identified_stops(stops: DataFrame, ignored_plates: Sequence[str] = PLACEHOLDER_PLATES) -> DataFrame:
    """The stops of known vehicles, with their ``vehicle_key``."""
    keyed = stops.withColumn("vehicle_key", vehicle_key("vehicle_number")).filter("vehicle_key is not null")
    ignored = [vehicle_key(F.lit(plate)) for plate in ignored_plates]
    return keyed.filter(~F.coalesce(F.col("vehicle_key").isin(*ignored), F.lit(False))) if ignored else keyed


def vehicle_movements(stops: DataFrame, ignored_plates: Sequence[str] = PLACEHOLDER_PLATES) -> DataFrame:
    """Each pair of consecutive stops of a vehicle that were at different posts.

    Stops are ordered within each vehicle and day, and the last stop of a day is then followed by the
    first of the vehicle's next one. A plate on a large part of all rows is so split by day.
    """
    stop = F.struct("stopped_at", "stop_id", "post_id")
    days = identified_stops(stops, ignored_plates).select("vehicle_key", utc_date("stopped_at").alias("day"), stop.alias("stop"))
    within = days.select(
        "vehicle_key", F.col("stop").alias("from"), F.lead("stop").over(Window.partitionBy("vehicle_key", "day").orderBy("stop")).alias("to"))
    edges = days.groupBy("vehicle_key", "day").agg(F.min("stop").alias("first"), F.max("stop").alias("last"))
    between = edges.select(
        "vehicle_key", F.col("last").alias("from"), F.lead("first").over(Window.partitionBy("vehicle_key").orderBy("day")).alias("to"))
    # a vehicle's last stop has no next one, so its NULL post drops out here
    moves = within.union(between).filter(F.col("from.post_id") != F.col("to.post_id"))
    return moves.select(
        "vehicle_key",
        F.col("from.stop_id").alias("from_stop_id"), F.col("to.stop_id").alias("to_stop_id"),
        F.col("from.post_id").alias("from_post_id"), F.col("to.post_id").alias("to_post_id"),
        F.col("from.stopped_at").alias("from_time"), F.col("to.stopped_at").alias("to_time"),
        ((F.unix_micros("to.stopped_at") - F.unix_micros("from.stopped_at")) / 60_000_000).alias("minutes"),
    )


VEHICLE_MOVEMENTS_SQL = r"""
WITH keyed AS (
  SELECT *, nullif(upper(regexp_replace(vehicle_number, '\s+', '', 'g')), '') AS vehicle_key FROM post_stops),
ordered AS (
  SELECT vehicle_key, lag(stop_id) OVER w AS from_stop_id, stop_id AS to_stop_id, lag(post_id) OVER w AS from_post_id,
         post_id AS to_post_id, lag(stopped_at) OVER w AS from_time, stopped_at AS to_time
  FROM keyed WHERE vehicle_key NOT IN ('TMP00XX0000', 'UNKNOWN')
  WINDOW w AS (PARTITION BY vehicle_key ORDER BY stopped_at, stop_id))
SELECT *, (epoch_us(to_time) - epoch_us(from_time)) / 60000000 AS minutes
FROM ordered WHERE from_post_id <> to_post_id
"""


def vehicles_travelling_together(
    stops: DataFrame, max_minutes: int = 10, min_posts: int = 3, ignored_plates: Sequence[str] = PLACEHOLDER_PLATES
) -> DataFrame:
    """Pairs of vehicles that were within ``max_minutes`` of each other at ``min_posts`` or more posts.

    Only vehicles that passed that many posts at all can be in a pair. Their stops meet in the slots
    of ``max_minutes`` of each post, each with those of its own and the next slot, so a busy post is
    spread over its slots.
    """
    keyed = identified_stops(stops, ignored_plates).select(
        "vehicle_key", "post_id", "stop_id", "stopped_at", F.unix_micros("stopped_at").alias("at"))
    span = max_minutes * 60_000_000
    slot = F.floor(F.col("at") / F.lit(max(span, 1)))
    travelled = keyed.groupBy("vehicle_key").agg(F.count_distinct("post_id").alias("n")).filter(F.col("n") >= min_posts)
    keyed = keyed.join(travelled.select("vehicle_key"), "vehicle_key", "left_semi")
    first = keyed.select("post_id", slot.alias("slot"), F.struct("at", "stop_id", "vehicle_key", "stopped_at").alias("x"))
    later = keyed.select("post_id", F.explode(F.array(slot, slot - 1)).alias("slot"), F.struct("at", "stop_id", "vehicle_key", "stopped_at").alias("y"))
    near = (F.col("x") < F.col("y")) & (F.col("y.at") - F.col("x.at") <= span) & (F.col("x.vehicle_key") != F.col("y.vehicle_key"))
    meetings = first.join(later, ["post_id", "slot"]).filter(near)
    return (
        meetings.groupBy(F.least("x.vehicle_key", "y.vehicle_key").alias("vehicle_a"), F.greatest("x.vehicle_key", "y.vehicle_key").alias("vehicle_b"))
        .agg(F.count("*").alias("meetings"), F.count_distinct("post_id").alias("posts"),
             F.min("x.stopped_at").alias("first_met"), F.max("y.stopped_at").alias("last_met"))
        .filter(F.col("posts") >= min_posts)
    )


VEHICLES_TRAVELLING_TOGETHER_SQL = r"""
WITH keyed AS (
  SELECT *, nullif(upper(regexp_replace(vehicle_number, '\s+', '', 'g')), '') AS vehicle_key FROM post_stops),
known AS (SELECT * FROM keyed WHERE vehicle_key NOT IN ('TMP00XX0000', 'UNKNOWN'))
SELECT a.vehicle_key AS vehicle_a, b.vehicle_key AS vehicle_b, count(*) AS meetings, count(DISTINCT a.post_id) AS posts,
       min(least(a.stopped_at, b.stopped_at)) AS first_met, max(greatest(a.stopped_at, b.stopped_at)) AS last_met
FROM known a JOIN known b ON a.post_id = b.post_id AND a.vehicle_key < b.vehicle_key
  AND abs(epoch_us(a.stopped_at) - epoch_us(b.stopped_at)) <= 600000000
GROUP BY 1, 2 HAVING count(DISTINCT a.post_id) >= 3
"""


def in_force(day: Column) -> Column:
    """Whether a flag with ``flagged_on`` and ``cleared_on`` is in force on ``day``."""
    return (F.col("flagged_on") <= day) & (F.col("cleared_on").isNull() | (F.col("cleared_on") > day))


def flagged_vehicle_alerts(stops: DataFrame, flags: DataFrame, ignored_plates: Sequence[str] = PLACEHOLDER_PLATES) -> DataFrame:
    """One row per stop and flag in force on its UTC date; ``stops`` may be a stream."""
    flagged = identified_stops(flags, ignored_plates).select("vehicle_key", "flag_id", "flagged_on", "cleared_on", "reason")
    met = identified_stops(stops, ignored_plates).join(flagged, "vehicle_key").filter(in_force(utc_date("stopped_at")))
    return met.select("stop_id", "flag_id", "post_id", "officer_id", "stopped_at", "vehicle_key", "reason")


FLAGGED_VEHICLE_ALERTS_SQL = r"""
WITH s AS (SELECT *, upper(regexp_replace(vehicle_number, '\s+', '', 'g')) AS vehicle_key FROM post_stops),
f AS (SELECT *, upper(regexp_replace(vehicle_number, '\s+', '', 'g')) AS vehicle_key FROM flagged_vehicles)
SELECT stop_id, flag_id, post_id, officer_id, stopped_at, s.vehicle_key, reason
FROM s JOIN f ON s.vehicle_key = f.vehicle_key AND s.vehicle_key NOT IN ('', 'TMP00XX0000', 'UNKNOWN')
  AND flagged_on <= CAST(stopped_at AS DATE) AND (cleared_on IS NULL OR cleared_on > CAST(stopped_at AS DATE))
"""

# Reasons to look at a submitted vehicle.
ALERT_FLAGGED = "flagged"
ALERT_RECENT_DRUG_STOP = "recent_drug_stop"
ALERT_RECENT_ARREST = "recent_arrest"
ALERT_FREQUENT_STOPS = "frequent_stops"
ALERT_DRUG_STOP_NOW = "drug_related_submission"


def suspect_vehicle_alerts(
    submissions: DataFrame,
    stops: DataFrame,
    flags: DataFrame,
    recent_days: int = 365,
    frequent_stops: int = 6,
    ignored_plates: Sequence[str] = PLACEHOLDER_PLATES,
) -> DataFrame:
    """Submissions whose vehicle needs a closer look, with the reasons.

    A vehicle is suspect when a flag on it is in force on the day of the stop, or when ``stops`` of the
    ``recent_days`` up to that day include a drug-related stop, an arrest, or at least
    ``frequent_stops`` stops of any kind; older ones do not count. So is a submission that is itself
    marked drug-related. Placeholder plates and missing ones have no history and no flags. A row per
    submission, however often it was delivered.
    """
    requests = submissions.dropDuplicates(["request_id"]).select(
        "request_id", "logged_at", "country_name", "stop_date", "vehicle_number", F.coalesce(F.col("drugs_related_stop") == "1", F.lit(False)).alias("drugs_now"))
    known = identified_stops(requests, ignored_plates).select("request_id", "vehicle_key", F.col("stop_date").alias("day"))
    daily = identified_stops(stops, ignored_plates).groupBy("vehicle_key", "stop_date").agg(
        F.count("*").alias("stops"), F.count_if("is_arrested").alias("arrests"), F.count_if("drugs_related_stop").alias("drug_stops"))
    recent = known.join(daily, "vehicle_key").filter(F.col("stop_date").between(F.date_sub("day", recent_days), F.col("day")))
    counts = ["stops", "arrests", "drug_stops"]
    recent = recent.groupBy("request_id").agg(*[F.sum(c).alias(f"recent_{c}") for c in counts])
    flagged = identified_stops(flags, ignored_plates).select("vehicle_key", "flagged_on", "cleared_on")
    flagged = known.join(flagged, "vehicle_key").filter(in_force(F.col("day"))).groupBy("request_id").agg(F.count("*").alias("flags"))
    joined = requests.join(recent, "request_id", "left").join(flagged, "request_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0))
    reasons = F.array_compact(F.array(
        F.when(count("flags") > 0, F.lit(ALERT_FLAGGED)), F.when(count("recent_drug_stops") > 0, F.lit(ALERT_RECENT_DRUG_STOP)),
        F.when(count("recent_arrests") > 0, F.lit(ALERT_RECENT_ARREST)), F.when(count("recent_stops") >= frequent_stops, F.lit(ALERT_FREQUENT_STOPS)),
        F.when(F.col("drugs_now"), F.lit(ALERT_DRUG_STOP_NOW))))
    return joined.withColumn("reasons", reasons).filter(F.size("reasons") > 0).select(
        "request_id", "logged_at", "country_name", vehicle_key("vehicle_number").alias("vehicle_key"),
        *[count(f"recent_{c}").alias(f"recent_{c}") for c in counts], F.array_join("reasons", ",").alias("reasons"))


def repeat_stop_alerts(
    stops: DataFrame, hours: int = 6, min_stops: int = 4, ignored_plates: Sequence[str] = PLACEHOLDER_PLATES
) -> DataFrame:
    """Stops of vehicles that had at least ``min_stops`` within less than ``hours``, up to and with that stop.

    ``stops`` may be a stream, in any order. Each stop is kept with its vehicle's others of the same and
    the next slot of ``hours``, so what is kept for one plate is split by time.
    """
    span = hours * 3_600_000_000
    slot = lambda at: F.floor(at / F.lit(span))
    stop = F.struct(F.unix_micros("stopped_at").alias("at"), "stop_id", "post_id", "stopped_at")
    keyed = identified_stops(stops, ignored_plates).select("vehicle_key", stop.alias("stop"))
    slots = F.explode(F.array(slot(F.col("stop.at")), slot(F.col("stop.at")) + 1))
    near = keyed.select("vehicle_key", slots.alias("slot"), "stop").groupBy("vehicle_key", "slot").agg(F.collect_set("stop").alias("near"))
    near = near.filter(F.size("near") >= min_stops)
    own = near.select("vehicle_key", "near", F.explode(F.filter("near", lambda s: slot(s["at"]) == F.col("slot"))).alias("stop"))
    recent = F.filter("near", lambda s: (s["at"] <= F.col("stop.at")) & (s["at"] > F.col("stop.at") - span))
    return own.withColumn("recent", recent).select(
        "stop.stop_id", "stop.post_id", "stop.stopped_at", "vehicle_key", F.size("recent").cast("long").alias("recent_stops"),
        F.size(F.array_distinct("recent.post_id")).cast("long").alias("recent_posts")).filter(F.col("recent_stops") >= min_stops)


REPEAT_STOP_ALERTS_SQL = r"""
WITH s AS (SELECT *, upper(regexp_replace(vehicle_number, '\s+', '', 'g')) AS vehicle_key FROM post_stops)
SELECT a.stop_id, a.post_id, a.stopped_at, a.vehicle_key, count(*) AS recent_stops, count(DISTINCT b.post_id) AS recent_posts
FROM s AS a JOIN s AS b ON a.vehicle_key = b.vehicle_key AND b.stopped_at <= a.stopped_at AND b.stopped_at > a.stopped_at - INTERVAL 6 HOUR
WHERE a.vehicle_key NOT IN ('', 'TMP00XX0000', 'UNKNOWN') GROUP BY ALL HAVING count(*) >= 4
"""
