"""Predictions as of each stop's day and pairs of mistyped plates, against brute force."""

import datetime
import random
from collections import Counter

from checkpost.operators.history import predict_stops_as_of_day
from checkpost.operators.plates import mistyped_plates
from checkpost.schema import LEDGER_COLUMNS, LEDGER_SCHEMA


def invented_stops(pick, n):
    """Few distinct values, so that counts tie and days repeat; some of everything is missing."""
    some = lambda *values: pick.choice([*values, None])
    day = lambda: pick.choice([None, *(datetime.date(2010, 1, 1) + datetime.timedelta(days=i) for i in range(12))])
    for _ in range(n):
        row = dict.fromkeys(LEDGER_COLUMNS)
        row |= {"stop_date": day(), "driver_gender": some("M", " m", "F"), "driver_age": some(20, 30), "search_conducted": some(True, False),
                "drugs_related_stop": some(True), "stop_outcome": some("b", "a", "C"), "violation": some("speeding", "DUI", " x")}
        yield tuple(row[c] for c in LEDGER_COLUMNS)


def expected(rows):
    rows = [dict(zip(LEDGER_COLUMNS, row, strict=True)) for row in rows]
    gender = lambda r: r["driver_gender"] and r["driver_gender"].strip().upper()
    cohort = lambda r: (gender(r), r["driver_age"], r["search_conducted"], r["drugs_related_stop"])
    for row in rows:
        if row["stop_date"] is None:
            continue
        history = [r for r in rows if r["stop_date"] and r["stop_date"] < row["stop_date"]]
        exact = [r for r in history if None not in cohort(row) and cohort(r) == cohort(row)]
        same = [r for r in history if gender(row) and gender(r) == gender(row)]
        level, past = ("exact", exact) if exact else ("gender", same) if same else ("default", None)
        mode = lambda c, past=past: min(((-n, v) for v, n in Counter(r[c] for r in past if r[c] is not None).items()), default=(0, None))[1]
        yield (*row.values(), level, *((mode("stop_outcome"), mode("violation")) if past else ("warning", "speeding")))


def test_each_day_knows_only_earlier_ones(spark):
    rows = list(invented_stops(random.Random(4), 400))
    rows += rows[:20]
    found = predict_stops_as_of_day(spark.createDataFrame(rows, LEDGER_SCHEMA))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(rows)))
    assert predict_stops_as_of_day(spark.createDataFrame([], LEDGER_SCHEMA)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_mistyped_plates_are_exactly_the_pairs_one_character_apart(spark):
    pick = random.Random(5)
    plates = ["".join(pick.choice("AaB1é") for _ in range(pick.randrange(1, 6))) for _ in range(400)]
    plates += [None, "", "  ", "A A", "a\ta ", "X" * 300, "X" * 299, "X" * 299 + "Y", "𝒳1", "𝒳2"]
    keys = Counter("".join(p.split()).upper() for p in plates if p and p.strip())
    pairs = {(a, b, keys[a], keys[b]) for a in keys for b in keys if a < b and near(a, b)}
    found = mistyped_plates(spark.createDataFrame([(p,) for p in plates], "vehicle_number string")).collect()
    assert len(found) == len(pairs) and set(map(tuple, found)) == pairs
