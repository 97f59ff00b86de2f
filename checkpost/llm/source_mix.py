"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by a hash and form one stream of words, read again from the
start when its target exceeds it. Streams are cut into blocks of equal length. The points of the van
der Corput sequence, mapped through the cumulative numbers of blocks, say which source comes next;
the n-th slot of a source takes its n-th block. Any stretch of the mix is thus close to the target
weights. A block's slot is computed from the block's number alone, so no list of slots exists anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from checkpost.llm.quality_rules import BLANKS
from checkpost.llm.text import release_memory
from checkpost.operators.joins import join_lookup
from checkpost.session import new_table_path
from checkpost.sources import scan_table

BLOCK_WORDS = 1000

# Documents of a source are put in order in buckets of about this many.
BUCKET_ROWS = 500

# Sources are numbered in so many ranges of names.
NAME_RANGES = 64

POINT_BITS = 48
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def points_below(n: int, limit: int) -> int:
    """How many of the first ``n`` van der Corput points lie below ``limit`` / 2**POINT_BITS.

    Each binary digit of the limit adds an interval, whose points recur at one remainder of their number.
    """
    below = remainder = 0
    for digit in range(1, POINT_BITS + 1):
        if limit >> (POINT_BITS - digit) & 1:
            below += (n - remainder + (1 << digit) - 1) >> digit
            remainder |= 1 << (digit - 1)
    return below + (n - remainder if limit >> POINT_BITS else 0)


@lru_cache(maxsize=4096)
def slot_of(block: int, before: int, own: int, total: int) -> int:
    """Slot of a source's ``block``, counted from 0.

    The source has ``own`` of ``total`` blocks, and the sources ahead of it have ``before``. No two
    blocks share a slot; the last few slots may be spread a little beyond ``total``.
    """
    low, high = (before << POINT_BITS) // total, ((before + own) << POINT_BITS) // total
    first, last = 0, max(1, (block + 1) * total // own)
    while points_below(last, high) - points_below(last, low) <= block:
        first, last = last, 2 * last
    while last - first > 1:
        middle = (first + last) // 2
        if points_below(middle, high) - points_below(middle, low) <= block:
            first = middle
        else:
            last = middle
    return last - 1


def _sum_before(rows: DataFrame, order: str, value: str) -> Column:
    """Sum of ``value`` over all rows ahead of a row; ``rows`` are dealt to columns ``range`` in this order."""
    sums = {row["range"]: row["sum"] for row in rows.groupBy("range").agg(F.sum(value).alias("sum")).collect()}  # NAME_RANGES rows
    ahead = F.array(*[F.lit(sum(n for other, n in sums.items() if other < i)).cast("long") for i in range(NAME_RANGES)])
    own = F.sum(value).over(W.partitionBy("range").orderBy(order).rowsBetween(W.unboundedPreceding, 0)) - F.col(value)
    return F.get(ahead, F.col("range")) + own


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column], share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Sources (``name``, ``size`` in words) with their ``place``, ``target``, ``taken`` words and ``blocks`` ``before``.

    ``weight`` is the weight of a source by its place in the order of names, NULL last. The targets are
    ``share`` times all words by weight, at most ``max_repeats`` times a source's size; what a full
    source can't take goes to the others by their weights, until none is above its limit.
    """
    spark = sizes.sparkSession
    path, stored = new_table_path(spark, "source_sizes"), f"{', '.join(f'`{c}` {t}' for c, t in sizes.dtypes)}, last boolean, range int"
    ordered = sizes.withColumn("last", F.col("name").isNull()).repartitionByRange(NAME_RANGES, "last", "name")
    ordered.withColumn("range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.schema(stored).parquet(path).withColumns({"one": F.lit(1).cast("long"), "order": F.struct("last", "name")})
    rows = rows.withColumn("place", _sum_before(rows, "order", "one")).withColumn("weight", weight(F.col("place")).cast("double"))
    most = max_repeats * F.col("size")
    words = rows.agg(F.sum("size")).first()[0] or 0
    # Words per weight rise as full sources drop out, until no further source is full.
    level, full = 0.0, -1
    while True:
        is_full = most <= level * F.col("weight")
        found = rows.agg(F.count_if(is_full), F.sum(F.when(is_full, most).otherwise(0.0)), F.sum(F.when(~is_full, F.col("weight")).otherwise(0.0))).first()
        if found[0] == full or not found[2]:
            break
        full, level = found[0], (share * words - found[1]) / found[2]
    target = F.least(most, level * F.col("weight"))
    rows = rows.withColumn("target", target).withColumn("taken", F.round("target").cast("long"))
    rows = rows.withColumn("blocks", F.ceil(F.col("taken") / BLOCK_WORDS))
    return rows.withColumn("before", _sum_before(rows, "order", "blocks")).drop("one", "order", "last", "range", "weight")


def mix_sources(
    documents: DataFrame,
    weight: Callable[[Column], Column],
    share: float = 1.5,
    text: str = "text",
    source: str = "source",
    max_repeats: int = 2,
    keep: list[str] | None = None,
) -> DataFrame:
    """``documents``, or their columns ``keep``, with ``mix``: what the mix takes from each.

    ``weight`` gives the weight of a source by its place in the order of names, NULL last; the mix has
    ``share`` times the words of all documents. ``mix`` holds size (words of the text; NULL has none),
    source_size, target (of the source) and parts: slot in the schedule, first word and number of words.
    Texts without words have no parts. Repeated rows are documents of their own and follow each other
    in the stream. An input column named ``mix`` is replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("mix")
    columns = documents.columns
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), BLANKS), "")).cast("long")
    name = F.col(f"`{source}`").cast("string")
    key = F.coalesce(F.concat(F.lit("="), "name"), F.lit(""))  # NULL is a source too
    shut = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep or columns]).alias("d"), name.alias("name"), words.alias("size"),
                            F.xxhash64(*[F.col(f"`{c}`") for c in columns]).alias("h"))
    path = new_table_path(spark, "source_targets")
    targets = source_targets(shut.groupBy("name").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), weight, share, max_repeats)
    targets.select(key.alias("key"), F.struct("place", "size", "rows", "target", "taken", "blocks", "before").alias("source")).write.parquet(path)
    targets = spark.read.schema("key string, source struct<place:long,size:long,rows:long,target:double,taken:long,blocks:long,before:long>").parquet(path)
    total = targets.agg(F.sum("source.blocks")).first()[0] or 1

    # Place of each document in its source's stream: sums of whole buckets, then within a bucket.
    placed = join_lookup(shut.select("d", key.alias("key"), "size", "h"), targets, "key").drop("key")
    placed = placed.withColumns({"place": F.col("source.place"), "bucket": F.pmod("h", F.floor(F.col("source.rows") / BUCKET_ROWS) + 1)})
    sums = placed.groupBy("place", "bucket").agg(F.sum("size").alias("all"))
    ahead = F.sum("all").over(W.partitionBy("place").orderBy("bucket")) - F.col("all")
    sums = sums.select("place", "bucket", ahead.alias("ahead"))
    within = F.sum("size").over(W.partitionBy("place", "bucket").orderBy("h").rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    placed = placed.withColumn("within", within).join(sums, ["place", "bucket"])

    block = BLOCK_WORDS

    @F.arrow_udf("array<struct<slot:long,first:long,n:long>>")
    def parts(source: pa.Array, start: pa.Array, size: pa.Array) -> pa.Array:
        out = []
        for s, begin, n in zip(source.to_pylist(), start.to_pylist(), size.to_pylist(), strict=True):
            found = []
            for once in range(begin, s["taken"], max(s["size"], 1)) if n else ():
                at, end = once, min(once + n, s["taken"])
                while at < end:
                    upto = min(end, (at // block + 1) * block)
                    found.append({"slot": slot_of(at // block, s["before"], s["blocks"], total), "first": at - once, "n": upto - at})
                    at = upto
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("slot", pa.int64()), ("first", pa.int64()), ("n", pa.int64())])))

    found = parts("source", F.col("ahead") + F.col("within"), "size")
    return placed.select("d.*", F.struct("size", F.col("source.size").alias("source_size"), "source.target", found.alias("parts")).alias("mix"))


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: a row per part with its ``slot`` and only its words as text; sort by slot to train."""

    @F.arrow_udf("string")
    def part(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *numbers in batches:
            out = []
            for content, start, count, all_words in zip(texts, *(x.to_pylist() for x in numbers), strict=True):
                content = content.as_py()  # one by one: repeated texts would fill the memory
                if count < all_words:
                    words = _WORD.finditer(content)
                    begin = next(islice(words, start, None))
                    end = next(islice(words, count - 2, None)) if count > 1 else begin
                    content = content[begin.start() : end.end()]
                out.append(content)
            yield pa.array(out, pa.string())
        release_memory()

    columns = [c for c in mixed.columns if c not in ("mix", "slot")]
    rows = mixed.select(*[F.col(f"`{c}`") for c in columns], F.col("mix.size").alias("_size"), F.explode_outer("mix.parts").alias("_part"))
    # explode() would also filter by the number of parts, and compute them twice for that
    rows = rows.filter("_part is not null")
    return rows.withColumn(text, part(F.col(f"`{text}`"), "_part.first", "_part.n", "_size")).select(
        *[F.col(f"`{c}`") for c in columns], F.col("_part.slot").alias("slot"))


def three_one_two(place: Column) -> Column:
    """Weights 3, 1 and 2 in turn."""
    return F.get(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), (place % 3).cast("int"))


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents, of one and a half times their size, takes from each."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(documents, three_one_two, keep=["doc_id"])
    taken = F.aggregate("mix.parts", F.lit(0).cast("long"), lambda n, part: n + part["n"])
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"), F.size("mix.parts").alias("n_parts"))
