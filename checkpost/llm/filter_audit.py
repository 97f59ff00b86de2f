"""How text filters interact: what each would remove at every place of every order.

A document fails some of five filters, which is one of 32 masks. Each mask maps to one wide integer
with a 64-bit field for every step of every order (120 orders of 5 steps), holding 1 where that step
removes the document. The integers of a part are summed at once and then taken apart; no field can
overflow into the next, as no count reaches 2**64.

    A  fewer than 200 words              B  under half of the words are distinct
    C  over 3 % capital letters (A-Z)    D  holds one of # $ % & * |
    E  equals the text of a smaller id
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.llm.text import utf8_rows
from checkpost.operators.joins import join_lookup
from checkpost.session import new_table_path
from checkpost.sources import scan_table

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SIGNS = b"#$%&*|"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that begin no code point

# The filters that read a text alone, in the order of their letters; the last one compares texts.
TEXT_FILTERS: list[Callable[[bytes, list[bytes]], bool]] = [
    lambda text, words: len(words) < 200,
    lambda text, words: 100 * len(set(words)) < 50 * len(words),
    lambda text, words: 100 * _count(text, _CAPITALS) > 3 * (len(text) - _count(text, _CONTINUED)),
    lambda text, words: _count(text, _SIGNS) > 0,
]
LETTERS = "ABCDE"
COPY = 1 << LETTERS.index("E")
ORDERS = ["".join(order) for order in permutations(LETTERS)]
FIELD_BITS = 64

SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def _count(text: bytes, of: bytes) -> int:
    return len(text) - len(text.translate(None, of))


def failed_text_filters(text: bytes) -> int:
    """Bits of the filters that a text fails, the first filter's lowest."""
    words = text.split()
    return sum(fails(text, words) << bit for bit, fails in enumerate(TEXT_FILTERS))


def packed_outcomes(mask: int) -> int:
    """The wide integer of a mask: 1 in the field of each order's step that removes such a document."""
    if not mask:
        return 0
    steps = [next(step for step, letter in enumerate(order) if mask >> LETTERS.index(letter) & 1) for order in ORDERS]
    return sum(1 << FIELD_BITS * (len(LETTERS) * i + step) for i, step in enumerate(steps))


def unpack(total: int) -> np.ndarray:
    """The fields of a sum of wide integers, as orders by steps."""
    fields = len(ORDERS) * len(LETTERS)
    return np.frombuffer(total.to_bytes(fields * FIELD_BITS // 8, "little"), "<u8").astype(np.int64).reshape(-1, len(LETTERS))


def _outcomes(masks: pa.Table) -> pa.Table:
    """All steps of one part, from its documents per mask (32 rows at most)."""
    rows = masks.to_pylist()
    wide = [packed_outcomes(row["failed"]) for row in rows]
    removed, good, toxic = (unpack(sum(row[count] * packed for row, packed in zip(rows, wide, strict=True))) for count in ("n", "good", "toxic"))
    letters = np.array([[LETTERS.index(letter) for letter in order] for order in ORDERS])
    fails = np.array([sum(row["n"] for row in rows if row["failed"] >> bit & 1) for bit in range(len(LETTERS))])
    alone = np.array([sum(row["n"] for row in rows if row["failed"] == 1 << bit) for bit in range(len(LETTERS))])
    over_orders = np.array([removed[letters == bit].sum() for bit in range(len(LETTERS))])
    kept = sum(row["n"] for row in rows) - removed.cumsum(axis=1)
    counts = [kept, removed, fails[letters] - removed, alone[letters], good, toxic, over_orders[letters]]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.Table.from_arrays(
        [pa.array([rows[0]["part"]] * letters.size, pa.string()), pa.array(np.repeat(ORDERS, len(LETTERS)), pa.string()),
         pa.array(np.tile(np.arange(1, len(LETTERS) + 1), len(ORDERS)), pa.int32()), *[pa.array(c.ravel(), pa.int64()) for c in counts]], names)


def audit_filters(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """For each value of ``part``, order of the filters and step: documents kept so far and removed there.

    ``redundant`` fail the step's filter but went earlier, ``unique_fails`` fail no other filter,
    ``good_lost`` and ``toxic_lost`` are those removed there that ``labels`` (doc_id, quality, toxic)
    marks with 1, and ``shapley`` is what the filter removes in all orders together.

    A NULL text counts as an empty one, a NULL part as the part with an empty name. Rows without an id
    have no labels and are no copies of others; of rows that share an id and a text none is a copy of
    the other. Where an id has several labels, one mark is enough. An empty table has no parts.
    """
    spark = documents.sparkSession

    @F.arrow_udf("struct<failed:int,digest:binary>")
    def examine(texts: pa.Array) -> pa.Array:
        found = [(failed_text_filters(row), hashlib.blake2b(row, digest_size=16).digest()) for row in utf8_rows(texts)]
        return pa.StructArray.from_arrays([pa.array([f for f, _ in found], pa.int32()), pa.array([d for _, d in found], pa.binary())], ["failed", "digest"])

    examined = new_table_path(spark, "examined_texts")
    documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                     examine(F.col(f"`{text}`")).alias("t")).select("id", "part", "t.failed", "t.digest").write.parquet(examined)
    texts = spark.read.schema("id long, part string, failed int, digest binary").parquet(examined)

    repeated, marked = new_table_path(spark, "repeated_texts"), new_table_path(spark, "marked_documents")
    texts.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n").write.parquet(repeated)
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        *[F.max(F.coalesce(F.col(of) == 1, F.lit(False))).alias(name) for name, of in (("good", "quality"), ("toxic", "toxic"))])
    marks.filter("id is not null and (good or toxic)").write.parquet(marked)

    joined = join_lookup(texts, spark.read.schema("digest binary, first long").parquet(repeated), "digest")
    joined = join_lookup(joined.drop("digest"), spark.read.schema("id long, good boolean, toxic boolean").parquet(marked), "id")
    failed = F.when(F.col("id") > F.col("first"), F.col("failed") + COPY).otherwise(F.col("failed"))
    masks = joined.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return masks.groupBy("part").applyInArrow(_outcomes, SCHEMA)


def filter_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order of the five filters over all documents, by language."""
    return audit_filters(scan_table(spark, tables_dir, "documents"), scan_table(spark, tables_dir, "labels"))
