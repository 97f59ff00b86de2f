"""Size-checked and salted lookup joins give the same rows as a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from checkpost.operators import joins, vehicles
from checkpost.sources import read_ledger, read_submissions

from .conftest import assert_same_rows


def test_salted_join_equals_plain_join(spark, odd):
    history = vehicles.vehicle_stop_history(read_ledger(spark, odd))
    requests = vehicles.with_vehicle_key(read_submissions(spark, odd)).select("request_id", "vehicle_key")
    plain = requests.join(history, "vehicle_key", "left")
    salted = joins.salted_join(requests, history, "vehicle_key", "left", hot_key_rows=20, salt_buckets=7)
    hot = requests.groupBy("vehicle_key").count().filter(F.col("count") >= 20).count()
    assert hot >= 1
    columns = plain.columns
    assert_same_rows(salted.select(*columns).toPandas(), plain.toPandas())


def test_large_lookup_takes_the_salted_path(spark, odd):
    history = vehicles.vehicle_stop_history(read_ledger(spark, odd))
    requests = vehicles.with_vehicle_key(read_submissions(spark, odd)).select("request_id", "vehicle_key")
    got = joins.join_lookup(requests, history, "vehicle_key", "inner", max_broadcast_rows=10, hot_key_rows=20)
    want = requests.join(history, "vehicle_key", "inner")
    assert_same_rows(got.select(*want.columns).toPandas(), want.toPandas())


def test_more_hot_keys_than_are_salted(spark, odd):
    history = vehicles.vehicle_stop_history(read_ledger(spark, odd))
    requests = vehicles.with_vehicle_key(read_submissions(spark, odd)).select("request_id", "vehicle_key")
    got = joins.salted_join(requests, history, "vehicle_key", hot_key_rows=1, max_hot_keys=3)
    want = requests.join(history, "vehicle_key", "left")
    assert_same_rows(got.select(*want.columns).toPandas(), want.toPandas())


def test_null_keys_are_spread(spark):
    left = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, F.col("id") % 5).alias("k"))
    lookup = spark.createDataFrame([(i, f"v{i}") for i in range(4)], "k long, v string")
    got = joins.salted_join(left, lookup, "k", "left", hot_key_rows=300, salt_buckets=8)
    assert got.count() == 4000
    assert got.filter("v is not null").count() == 1600
    salted = joins.salted_join(left.filter("k is null"), lookup.hint("merge"), "k", "left", salt_buckets=8)
    assert salted.count() == 2000


def test_stream_joins_a_large_lookup(spark, tmp_path):
    spark.range(50).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "in"))
    joined = joins.join_lookup(stream, spark.range(30).withColumn("v", F.lit(1)), "id", "left", max_broadcast_rows=3)
    query = joined.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).option(
        "path", str(tmp_path / "out")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).filter("v = 1").count() == 30
