"""Joining large tables to keyed lookups without unbounded broadcasts or hot reducers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task; larger ones are
# joined by shuffling both sides on the key.
DEFAULT_BROADCAST_ROWS = 500_000

# In a shuffle join, a key with at least this many rows on the large side is
# hot: its rows are spread over SALT_BUCKETS reducers instead of one. Only the
# MAX_HOT_KEYS most frequent ones are: any other key holds less than a
# thousandth of all rows.
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 1_000
SALT_BUCKETS = 64


def _keys(on: list[str] | str) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def salted_join(
    left: DataFrame,
    lookup: DataFrame,
    on: list[str] | str,
    how: str = "left",
    hot_key_rows: int = HOT_KEY_ROWS,
    salt_buckets: int = SALT_BUCKETS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Shuffle join in which keys that are hot on the left are split over ``salt_buckets`` tasks.

    Hot keys are found by counting the left side per key (partially aggregated
    before the shuffle). Rows of a hot key get a salt from a hash of the whole
    row, deterministic so a retried task sends every row to the same place; the
    lookup's row for that key is copied once per salt. Rows with a NULL key
    match nothing and are salted too. Other keys keep salt 0 and join as usual.
    Nothing is dropped or sampled.
    """
    keys = _keys(on)
    hot = (
        left.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") >= hot_key_rows)
        .orderBy(F.col("_rows").desc(), *keys)
        .limit(max_hot_keys)
        .select(*keys, F.lit(True).alias("_hot"))
    )
    hot = F.broadcast(hot)
    spread = F.col("_hot")
    for key in keys:
        spread = spread | F.col(key).isNull()
    salted_left = left.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(spread, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt_buckets)))
        .otherwise(F.lit(0).cast("long")),
    ).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long")))
    salted_lookup = (
        lookup.join(hot, keys, "left")
        .withColumn("_salt", F.explode(F.coalesce(copies, F.array(F.lit(0).cast("long")))))
        .drop("_hot")
    )
    # without the hint a lookup whose stored files are small would still be sent to every task
    return salted_left.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    left: DataFrame,
    lookup: DataFrame,
    on: list[str] | str,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``left`` to a lookup keyed by ``on`` (at most one lookup row per key).

    The lookup should be a stored table (or otherwise cheap to count): its row
    count is measured first, and only a lookup within ``max_broadcast_rows`` is
    broadcast. A larger lookup is joined with :func:`salted_join`, which splits
    keys that are hot on the left side. A stream can't be counted, and its
    batches are small: it is joined as it is.
    """
    if left.isStreaming:
        return left.join(lookup, _keys(on), how)
    if lookup.count() <= max_broadcast_rows:
        return left.join(F.broadcast(lookup), _keys(on), how)
    return salted_join(left, lookup, on, how, hot_key_rows=hot_key_rows)
