import numpy as np
import pytest
from pyspark.sql import functions as F

from checkpost.llm import source_mix as mix


def targets(spark, sizes, weights, share):
    rows = spark.createDataFrame(sizes, "name string, size long")
    found = mix.source_targets(rows, lambda place: F.get(F.array(*map(F.lit, weights)), place.cast("int")), share).collect()
    return {row.name: row.target for row in found}


def test_targets_reshare_what_small_sources_cannot_take(spark):
    found = targets(spark, [("a", 100), ("b", 100), (None, 100)], [3.0, 1.0, 2.0], 1.5)
    assert found == pytest.approx({"a": 200, "b": 250 / 3, None: 500 / 3})
    assert targets(spark, [("a", 0), ("b", 10), ("c", 990)], [5.0, 5.0, 1.0], 0.9) == {"a": 0, "b": 20, "c": 880}


def test_places_follow_code_points_over_many_ranges(spark):
    names = [None, "", "Z", "a", "é", *(f"host{i}" for i in range(500))]
    found = mix.source_targets(spark.createDataFrame([(n, 1500) for n in names], "name string, size long"), mix.three_one_two).collect()
    places = {row.name: row.place for row in found}
    assert [n for n in sorted(places, key=places.get)] == [*sorted(n for n in names if n is not None), None]
    assert sorted(places.values()) == list(range(len(names)))
    before = 0
    for row in sorted(found, key=lambda row: row.place):
        assert row.before == before
        before += row.blocks


def test_every_stretch_of_the_schedule_is_near_the_weights():
    blocks = [600, 300, 99, 1]
    before = np.cumsum([0, *blocks])
    slots = [mix.slot_of(block, int(before[s]), own, 1000) for s, own in enumerate(blocks) for block in range(own)]
    assert len(set(slots)) == 1000 and max(slots) < 1100
    of = np.full(1100, -1)
    of[slots] = np.repeat(range(4), blocks)
    for start in range(0, 900, 50):
        assert abs((of[start : start + 100] == 0).sum() - 60) <= 4


def test_slots_equal_a_walk_along_the_sequence():
    point = lambda n: int(f"{n:020b}"[::-1], 2) / 2**20
    for before, own, total in ((0, 5, 7), (5, 2, 7), (3, 1, 40), (0, 1, 1)):
        walked = [n for n in range(4000) if before / total <= point(n) < (before + own) / total]
        assert [mix.slot_of(block, before, own, total) for block in range(50)] == walked[:50]


def test_takes_the_targets_and_repeats_no_document_too_often(spark, monkeypatch):
    monkeypatch.setattr(mix, "BLOCK_WORDS", 7)
    monkeypatch.setattr(mix, "BUCKET_ROWS", 20)
    rows = [(i % 90, " ".join(f"w{i}x{j}" for j in range(i % 23)), [None, "a", "b", "c"][i % 4 if i % 3 else 1], "x") for i in range(200)]
    docs = spark.createDataFrame([*rows, (5, None, "b", "x")], "doc_id long, text string, source string, mix string")
    mixed = mix.mix_sources(docs, mix.three_one_two)
    found = mixed.collect()
    assert len(found) == 201
    taken, target = {}, {}
    for r in found:
        n = sum(p["n"] for p in r.mix.parts)
        assert n <= 2 * r.mix["size"] == 2 * len((r.text or "").split())
        taken[r.source], target[r.source] = taken.get(r.source, 0) + n, r.mix.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    texts = mix.mixed_texts(mixed)
    assert texts.columns == ["doc_id", "text", "source", "slot"]
    words = texts.select("slot", F.size(F.split("text", " ")).alias("n")).groupBy("slot").agg(F.sum("n").alias("n")).collect()
    assert sum(r.n for r in words) == sum(taken.values()) and sum(r.n != 7 for r in words) <= 4
    assert mix.mix_sources(docs.filter("false"), mix.three_one_two).count() == 0
