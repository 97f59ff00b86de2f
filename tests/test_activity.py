"""Shifts, sudden rises and time between stops on invented check-post stops."""

import datetime
import random
from collections import defaultdict

from checkpost.operators import activity

SCHEMA = "stop_id long, post_id long, officer_id long, stopped_at timestamp"


def at(text):
    return datetime.datetime.fromisoformat(text + "+00:00")


def test_shifts_end_only_after_a_long_gap(spark):
    times = ["2012-01-01 20:00", "2012-01-02 04:00", "2012-01-02 04:00", "2012-01-02 12:00:00.000001", "2012-01-05 01:00"]
    rows = [(i, i % 2, 7, at(t)) for i, t in enumerate(times)] + [(9, 1, None, at(times[0])), (10, 1, 8, at(times[0]))]
    found = activity.officer_shifts(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "officer_id", "date_format(shift_start, 'dd HH:mm')", "date_format(shift_end, 'dd HH:mm')", "stops", "posts").collect()
    assert sorted(map(tuple, found)) == [
        (7, "01 20:00", "02 04:00", 3, 2), (7, "02 12:00", "02 12:00", 1, 1), (7, "05 01:00", "05 01:00", 1, 1), (8, "01 20:00", "01 20:00", 1, 1)]


def test_a_planted_rise_is_found_and_a_steady_post_gives_none(spark):
    day = lambda i: at("2012-01-01 12:00") + datetime.timedelta(days=i)
    rows = [(0, 1, 7, day(i)) for i in range(150) for _ in range(3)] + [(0, 2, 7, day(i)) for i in range(150) for _ in range(8 if i >= 70 else 2)]
    found = activity.sudden_rises_at_posts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.post_id, r.rise_on, r.stops_before, r.stops_after) for r in found] == [(2, day(70).date(), 56, 224)]
    assert activity.sudden_rises_at_posts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quantiles_of_gaps_stay_within_one_percent(spark, tmp_path):
    pick = random.Random(9)
    rows = [(i, i % 3, 7, at("2011-12-20 00:00") + datetime.timedelta(seconds=pick.randrange(100 * 86400))) for i in range(30_000)]
    summaries = activity.summarise_gaps(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "gaps"))
    of_post = defaultdict(list)
    for _, post, _, when in sorted(rows, key=lambda row: row[3]):
        of_post[post].append(when)
    for first, last in (("2012-01", "2012-12"), ("2012-02", "2012-02")):
        found = activity.time_between_stops(summaries, first, last).collect()
        assert len(found) == 3
        for row in found:
            times = of_post[row.post_id]
            gaps = [(b - a).total_seconds() / 60 for a, b in zip(times, times[1:]) if first <= b.strftime("%Y-%m") <= last]
            assert row.gaps == len(gaps)
            for quantile, value in ((0.5, row.median_minutes), (0.9, row.p90_minutes)):
                assert sum(g < value - 1e-9 for g in gaps) <= (quantile + 0.01) * len(gaps)
                assert sum(g <= value + 1e-9 for g in gaps) >= (quantile - 0.01) * len(gaps)
