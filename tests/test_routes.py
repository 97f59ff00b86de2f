"""Routes over several posts, and plates that can't have taken one."""

import datetime
from itertools import permutations

from checkpost.operators import routes

START = datetime.datetime(2012, 5, 1)
STOPS = "stop_id long, post_id long, stopped_at timestamp, vehicle_number string"


def stops_of(spark, trips):
    """Stops of invented vehicles, each a list of (post, minutes since the start)."""
    rows = [(post, START + datetime.timedelta(minutes=at), plate) for plate, trip in trips.items() for post, at in trip]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], STOPS)


def test_quickest_routes_equal_brute_force(spark):
    roads = {(1, 2): 10.0, (2, 3): 10.0, (3, 4): 10.0, (1, 4): 50.0, (4, 5): 1.0, (1, 3): 20.0, (8, 9): 7.0}
    both = roads | {(b, a): minutes for (a, b), minutes in roads.items()}
    want = {}
    for size in range(2, 6):
        for way in permutations([1, 2, 3, 4, 5, 8, 9], size):
            if all(leg in both for leg in zip(way, way[1:])):
                ends = way[0], way[-1]
                want[ends] = min(want.get(ends, 1e9), sum(both[leg] for leg in zip(way, way[1:])))
    table = spark.createDataFrame([(a, b, m) for (a, b), m in both.items()], "from_post_id long, to_post_id long, minutes double")
    assert {(r.from_post_id, r.to_post_id): r.minutes for r in routes.route_times(table).collect()} == want


def test_clone_is_found_over_several_posts(spark):
    trips = {f"CAR {i}": [(1, 0), (2, 60 + i), (3, 120 + 2 * i)] for i in range(4)}
    trips |= {
        "TWIN 1": [(1, 500), (3, 540)],  # the route over post 2 takes the third fastest 124 minutes
        "FAST 1": [(1, 500), (3, 570)],
        "LONE 1": [(1, 500), (9, 501)],  # nobody else ever drove there
        "TMP 00 XX 0000": [(1, 500), (3, 501)],
    }
    found = routes.cloned_plates(stops_of(spark, trips)).collect()
    assert [(r.vehicle_key, r.from_post_id, r.to_post_id, r.minutes, r.route_minutes) for r in found] == [("TWIN1", 1, 3, 40.0, 124.0)]
    assert routes.cloned_plates(stops_of(spark, trips).filter("false")).count() == 0


def test_routes_are_not_sent_to_every_task(spark):
    """There is a route per pair of posts, so their table grows with the stops."""
    found = routes.cloned_plates(stops_of(spark, {f"CAR {i}": [(1, 0), (2, 60 + i)] for i in range(4)}))
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()
