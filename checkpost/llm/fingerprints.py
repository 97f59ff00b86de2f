"""Fingerprints of documents that tell how close two texts are in edit distance (order MinHash).

A text's runs of five words are numbered by occurrence, so that the second "a b c d e" differs from
the first, and hashed. The hash deals them to bins; each bin keeps its smallest two, puts them back
into text order and hashes the pair. Two texts agree in a bin when they share both runs in the same
order, which edits, moved passages and lost repetitions all disturb.

All steps are Spark SQL functions on one row, so nothing is exchanged to make a fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from checkpost.sources import scan_table

WORDS = 5
KEEP = 2
BIN_BITS = 6

# Scripts without spaces between words: each of their characters is a word.
_UNSPACED = r"([\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF])"
_BLANKS = r"[ \t-\r]+"

# A run is one long: its hash with the place in the text as the lowest bits, which sorts fast. Places
# start again at 0 after 16 million runs.
_PLACE = (1 << 24) - 1

# Documents are put in order in ranges of about this many, each sorted by one task.
RANGE_ROWS = 50_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _places(size: Column) -> Column:
    """0 to ``size`` - 1; none for 0."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))


def _hashes(words: Column) -> Column:
    """Hash of each run of words in text order; a shorter text is one run."""
    many = F.when(F.size(words) > 0, F.greatest(F.size(words) - WORDS + 1, F.lit(1))).otherwise(0)
    return F.transform(_places(many), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]))


def _runs(hashes: Column) -> Column:
    return F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.bitwiseAND(F.lit(_PLACE)))))


def _hash(run: Column) -> Column:
    return F.shiftright(run, 24)


def _numbered(runs: Column) -> Column:
    """Sorted runs with those hashed anew that repeat an earlier one, by their number among equal ones."""

    def by_first(firsts: Column) -> Column:
        """``firsts``: where each group of equal runs begins."""
        group = lambda first, i: F.sequence(F.lit(0), F.coalesce(F.get(firsts, i + 1), F.size(runs)) - first - 1)
        again = lambda run, n: F.xxhash64(_hash(run), n).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(run.bitwiseAND(F.lit(_PLACE)))
        return _let(F.flatten(F.transform(firsts, group)), lambda numbers: F.transform(
            runs, lambda run, i: F.when(F.get(numbers, i) > 0, again(run, F.get(numbers, i))).otherwise(run)))

    first = lambda i: (i == 0) | (_hash(F.get(runs, i)) != _hash(F.get(runs, i - 1)))
    return F.sort_array(_let(F.filter(_places(F.size(runs)), first), by_first))


def _bin(run: Column) -> Column:
    return F.shiftrightunsigned(run, 64 - BIN_BITS)


def _signature(runs: Column) -> Column:
    """Per bin with runs: its number and 26 bits of the hash of its smallest runs in text order."""

    def entries(kept: Column) -> Column:
        def entry(i: Column) -> Column:
            own = F.filter(F.slice(kept, i + 1, KEEP), lambda run: _bin(run) == _bin(F.get(kept, i)))
            ordered = F.sort_array(F.transform(own, lambda run: F.struct(run.bitwiseAND(F.lit(_PLACE)).alias("at"), _hash(run).alias("h"))))
            return F.shiftleft(_bin(F.get(kept, i)), 26).bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.transform(ordered, lambda run: run["h"])), 38))

        first = lambda i: (i == 0) | (_bin(F.get(kept, i)) != _bin(F.get(kept, i - 1)))
        return F.transform(F.filter(_places(F.size(kept)), first), entry)

    smallest = F.filter(runs, lambda run, i: (i < KEEP) | (_bin(run) != _bin(F.get(runs, i - KEEP))))
    return _let(smallest, entries)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as array<long>, an entry per bin that has runs.

    NULL and texts without words have an empty one. Texts with equal words have equal fingerprints.
    """
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(text)
    words = F.array_remove(F.split(F.coalesce(spaced, F.lit("")), _BLANKS), "")
    runs = lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), _runs(hashes)).otherwise(_let(_runs(hashes), _numbered))
    return _let(words, lambda w: _let(_hashes(w), lambda hashes: _let(runs(hashes), _signature)))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bins among those that either fingerprint has; 1 for two empty ones."""
    bins = lambda entries: F.transform(entries, lambda entry: F.shiftright(entry, 26))
    either = F.size(F.array_union(bins(one), bins(other)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / either)


def as_text(entries: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits per bin."""
    return F.array_join(F.transform(entries, lambda entry: F.lpad(F.lower(F.hex(entry)), 8, "0")), "")


def with_next(rows: DataFrame, order_by: str, columns: list[str], ties: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``rows`` with ``next``: the ``columns`` of the row that follows by ``order_by`` (long); the first follows the last.

    Rows of equal order follow each other by a hash of the column ``ties``. Rows without an order
    have no next. The rows are exchanged once: each goes to its range of the order, and the first row of a
    range also to the end of the range before.
    """
    spark = rows.sparkSession
    place = F.col(f"`{order_by}`").cast("decimal(20,0)") * F.lit(10**18).cast("decimal(19,0)") + F.pmod(F.xxhash64(f"`{ties}`"), F.lit(10**18))
    placed = rows.withColumn("_place", place.cast("decimal(38,0)"))
    ranges = max(4 * spark.sparkContext.defaultParallelism, rows.count() // range_rows)
    cut = placed.select("_place").dropna().repartitionByRange(ranges, "_place").groupBy(F.spark_partition_id()).agg(F.min("_place").alias("first"))
    firsts = sorted(row["first"] for row in cut.collect()) or [0]  # a number per range
    firsts_column = F.split(F.lit(",".join(map(str, firsts))), ",").cast("array<decimal(38,0)>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(firsts).bit_length()))])
    own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(firsts_column, at + step) <= F.col("_place"), at + step).otherwise(at))
    here = lambda at, guest: F.struct(at.cast("long").alias("at"), F.lit(guest).alias("guest"))
    lonely = F.array(here(-1 - F.pmod(F.xxhash64(f"`{ties}`"), F.lit(ranges)), False))
    both = _let(own, lambda at: F.when(F.col("_place").isNull(), lonely).when(
        F.get(firsts_column, at) == F.col("_place"), F.array(here(at, False), here(F.pmod(at - 1, F.lit(len(firsts))), True))).otherwise(F.array(here(at, False))))
    dealt = placed.select("*", F.explode(both).alias("_range"))
    following = F.lead(F.struct(*[F.col(f"`{c}`") for c in columns])).over(W.partitionBy("_range.at").orderBy("_range.guest", "_place"))
    found = dealt.withColumn("next", F.when(F.col("_place").isNotNull(), following)).filter("not _range.guest")
    return found.drop("_place", "_range")


def compare_with_edited(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of each document and of an edited text, and how near both and the next document are.

    The edited text has the last quarter of the characters replaced by as many from the beginning of
    the next document by id, or all that it has. A row per row of ``documents``: id, ``n_chars``,
    ``edited``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. NULL texts
    count as empty. For rows without an id the next document is an empty text. Repeated ids
    follow each other in a fixed order. Other columns are ignored.
    """
    texts = documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    followed = with_next(texts.withColumn("own", fingerprint(F.col("text"))), "id", ["text", "own"], ties="text")
    n, none = F.length("text"), F.array().cast("array<long>")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), quarter))
    made = followed.select("id", n.cast("long").alias("n_chars"), "own", F.coalesce("next.own", none).alias("next"), edited.alias("edited"))
    made = made.withColumn("new", fingerprint(F.col("edited")))
    return made.select(F.col("id").alias(doc_id), "n_chars", "edited", F.col("own").alias("fingerprint"), F.col("new").alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("new")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def fingerprints_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, tried on a text with a foreign last quarter and on the next document."""
    found = compare_with_edited(scan_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("fingerprint")).alias("fingerprint"),
                        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")
