"""Copies in the ledger are counted in tasks of bounded size, however many copies a row has."""

from pyspark.sql import functions as F

from checkpost.operators import quality
from checkpost.schema import LEDGER_SCHEMA


def test_copies_are_counted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 50)
    # Made-up stops: 1,000 different ages, one of them 301 times and one twice, all else missing.
    ages = [*range(1000), *[7] * 300, 8]
    stops = spark.createDataFrame([tuple(age if f.name == "driver_age" else None for f in LEDGER_SCHEMA) for age in ages], LEDGER_SCHEMA)
    assert {(r.driver_age, r.copies) for r in quality.find_repeated_stops(stops).collect()} == {(7, 301), (8, 2)}
    kept = quality.dedupe_stop_ledger(stops)
    assert sorted(r.driver_age for r in kept.collect()) == list(range(1000))
    assert max(r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()) <= 100
    assert quality.dedupe_stop_ledger(stops.filter("false")).count() == 0
