"""Scores of texts under a language model learned from the corpus itself.

The model is context-tree weighting over bytes. Each byte is eight binary decisions; for every
decision the Krichevsky-Trofimov estimates of all context lengths, from none to ``DEPTH`` bytes, are
mixed with the weights that the counts of the whole corpus imply. Every context that occurs counts,
so the tree grows with the corpus. It is never in one place: tasks hold the contexts that share their
nearest ``NEAR`` bytes, only the few shorter ones are gathered, and the chance of each byte after its
context is stored in a table.

A word-frequency baseline is scored beside it. Counts of frequent words and chances of frequent bytes
in context (more than one in ``RARE`` of all, so of bounded number) travel to the tasks; those of all
others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.llm.text import chunks, index_words, utf8_rows, values_of
from checkpost.session import new_table_path
from checkpost.sources import scan_table

DEPTH = 4
NEAR = 2
RARE = 1 << 21
END = b"\n"  # no word contains it

_8, _255 = np.uint64(8), np.uint64(255)


def words_and_end(text: bytes) -> list[bytes]:
    """Runs of non-blank characters with A-Z in lower case, then the end mark."""
    words = text.lower().split()
    words.append(END)
    return words


def word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def byte_grams(texts: list[bytes], depth: int) -> np.ndarray:
    """For each byte of each text and a final zero byte: the bytes before it, nearest first, then itself."""
    blank = bytes(depth)
    stream = np.frombuffer(blank + b"".join(text + blank for text in texts), np.uint8)
    size = len(stream) - depth
    grams = np.zeros(size, np.uint64)
    for back in range(1, depth + 1):
        grams = (grams << _8) | stream[depth - back : depth - back + size]
    grams = (grams << _8) | stream[depth:]
    # between texts lie depth zero bytes, of which only the first counts
    lengths = np.array([len(text) for text in texts])
    starts = np.cumsum(lengths + depth) - lengths - depth
    return grams[np.arange((lengths + 1).sum()) + np.repeat(starts - (np.cumsum(lengths + 1) - lengths - 1), lengths + 1)]


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""

    def log_gamma(x):
        y = x + 4
        shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3)
        return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class ContextTree:
    """Weights and estimates per context length and bit, from sorted tables of grams and counts."""

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]], below: list[tuple] | None = None):
        """``tables[d]`` holds the grams of ``d`` context bytes and one more, sorted, and their counts.

        A tree may lack its shortest contexts (empty tables) or its longest; ``below`` then holds per bit
        the ``tops`` of the trees with the contexts that are one byte longer than the last table's.
        """
        self.depth = len(tables) - 1
        self.nodes: list[list] = [[None] * 8 for _ in tables]
        self.tops: list[tuple | None] = []  # per bit: keys, log weighted probabilities, zeros and ones of the shortest contexts
        for bit in range(8):
            longer = below[bit] if below else None
            for depth in range(self.depth, -1, -1):
                grams, counts = tables[depth]
                if not len(grams):
                    self.nodes[depth][bit] = (grams, np.zeros(0, np.float32), np.zeros(0, np.float32))
                    continue
                keys = grams >> np.uint64(8 - bit)
                first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                ones = np.add.reduceat(counts * ((grams >> np.uint64(7 - bit)) & np.uint64(1)), first)
                zeros = np.add.reduceat(counts, first) - ones
                keys = keys[first]
                own = _log_kt(zeros, ones)
                weighted, weight = own, np.ones(len(keys))
                if longer:
                    # drop the farthest context byte, which stands just above the bits of the symbol
                    above, low = longer[0] >> np.uint64(8 + bit), longer[0] & np.uint64((1 << bit) - 1)
                    parent = np.searchsorted(keys, (above << np.uint64(bit)) | low)
                    total = lambda values: np.bincount(parent, values, len(keys))
                    split = total(longer[1]) + _log_kt(zeros - total(longer[2]), ones - total(longer[3]))
                    weighted = np.logaddexp(own, split) - math.log(2)
                    weight = np.exp(own - math.log(2) - weighted)
                self.nodes[depth][bit] = (keys, weight.astype(np.float32), ((ones + 0.5) / (zeros + ones + 1)).astype(np.float32))
                longer = keys, weighted, zeros, ones
            self.tops.append(longer)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the others; ``grams`` sorted and distinct."""
        result = np.zeros(len(grams))
        for bit in range(8):
            chance, seen = np.full(len(grams), 0.5), np.zeros(len(grams), bool)
            for depth in range(self.depth, -1, -1):
                keys, weight, one = self.nodes[depth][bit]
                if not len(keys):
                    continue
                context = grams >> np.uint64(8 * (self.depth - depth) + 8)
                wanted = (context << np.uint64(bit)) | ((grams & _255) >> np.uint64(8 - bit))
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = keys[at] == wanted
                mixed = np.where(seen, weight[at] * one[at] + (1 - weight[at]) * chance, one[at])
                chance = np.where(found, mixed, chance)
                seen |= found
            is_one = (grams >> np.uint64(7 - bit)) & np.uint64(1)
            result += np.log10(np.where(is_one == 1, chance, 1 - chance))
        return result


def _merge(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.r_[len(grams) > 0, grams[1:] != grams[:-1]])
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def corpus_counts(documents: DataFrame, text: str, depth: int = DEPTH) -> DataFrame:
    """Counts of all words (kind 0, key: hash of the word) and byte grams (kind 1, key: the gram)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chunks(t for batch in batches for t in utf8_rows(batch.column(0))):
            words: Counter = Counter()
            for content in texts:
                words.update(words_and_end(content))
            yield rows(0, np.fromiter(map(word_key, words), np.int64, len(words)), np.fromiter(words.values(), np.int64, len(words)))
            grams, counts = np.unique(byte_grams(texts, depth), return_counts=True)
            yield rows(1, grams.view(np.int64), counts)

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"])

    parts = documents.select(text).mapInArrow(count, "kind int, key long, n long")
    return parts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _tables(grams: np.ndarray, counts: np.ndarray, depth: int, lengths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Tables of a ContextTree from whole grams; those of other ``lengths`` are empty."""
    tables = []
    for length in range(lengths.stop):
        # nearest bytes come first: cut the far end of the context, keep the symbol
        short = (grams >> np.uint64(8 * (depth - length + 1)) << _8) | (grams & _255)
        tables.append(_merge(short, counts) if length in lengths else (grams[:0], counts[:0]))
    return tables


def byte_chances(grams: DataFrame, depth: int = DEPTH, near: int = NEAR) -> DataFrame:
    """log10 probability (``chance``) of each gram's last byte after the others.

    ``grams`` has ``key`` and ``n``, the count to learn from; grams with a count of 0 get a chance too.
    """
    near = min(near, depth)
    # contexts with equal nearest bytes, and all longer ones, depend on no others
    parts = grams.select("key", "n").repartition(F.shiftrightunsigned("key", 8 * (depth - near + 1)))

    def part(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, ContextTree]:
        table = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("n", pa.int64())]))
        keys, counts = _merge(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy().astype(np.float64))
        seen = counts > 0
        return keys, counts, ContextTree(_tables(keys[seen], counts[seen], depth, range(near, depth + 1)))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bit, top in enumerate(part(batches)[2].tops):
            if top:
                keys, *values = top
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), bit)), pa.array(keys.view(np.int64)), *map(pa.array, values)],
                                                 ["bit", "key", "weighted", "zeros", "ones"])

    # at most 256 ** near contexts with 255 decisions each
    tops = parts.mapInArrow(summarise, "bit long, key long, weighted double, zeros double, ones double").toArrow()
    bits, keys, *values = (column.to_numpy() for column in tops.columns)
    below = []
    for bit in range(8):
        own = np.flatnonzero(bits == bit)
        own = own[np.argsort(keys[own])]
        below.append((keys[own].view(np.uint64), *(x[own] for x in values)))
    # the last bit's decisions hold each symbol's count
    keys, _, zeros, ones = below[7]
    whole = (keys >> np.uint64(7) << _8) | ((keys & np.uint64(127)) << np.uint64(1))
    whole, counts = np.r_[whole, whole | np.uint64(1)], np.r_[zeros, ones]
    whole, counts = whole[counts > 0], counts[counts > 0]
    top = grams.sparkSession.sparkContext.broadcast(ContextTree(_tables(whole, counts, near, range(near)), below).nodes)

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, tree = part(batches)
        tree.nodes[:near] = top.value
        for at in range(0, len(keys), 1 << 18):
            some = slice(at, at + (1 << 18))
            yield pa.RecordBatch.from_arrays([pa.array(keys[some].view(np.int64)), pa.array(counts[some].astype(np.int64)),
                                              pa.array(tree.log10(keys[some]))], ["key", "n", "chance"])

    return parts.mapInArrow(chances, "key long, n long, chance double")


def score_texts(
    documents: DataFrame, learn_from: Column, key: list[str], text: str = "text", depth: int = DEPTH
) -> DataFrame:
    """Per document the ``key`` columns, its log10 probability and that of the word baseline.

    The model and the word counts come from rows where ``learn_from`` is true; every row is scored.
    A NULL text counts as empty: it consists of the end mark alone. Columns: ``n_tokens`` with the end
    mark, ``n_known`` tokens that the learned texts hold, ``train_tokens``, ``base_score``, ``score``
    and ``bits_per_byte``. Repeated rows are scored each. Nothing to learn from leaves uniform chances.
    """
    spark = documents.sparkSession
    path, chance_path = new_table_path(spark, "corpus_counts"), new_table_path(spark, "byte_chances")
    learn = F.coalesce(learn_from, F.lit(False))
    # what only the other texts hold counts as never seen, but needs a chance
    others = corpus_counts(documents.filter(~learn), text, depth).filter("kind = 1").withColumn("n", F.lit(0).cast("long"))
    corpus_counts(documents.filter(learn), text, depth).union(others).write.partitionBy("kind").parquet(path)
    counts = spark.read.schema("key long, n long, kind int").parquet(path)
    words = counts.filter("kind = 0").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = words.filter(F.col("n") * RARE >= total).toArrow()
    frequent = _merge(often.column("key").to_numpy(), often.column("n").to_numpy())
    grams = counts.filter("kind = 1").groupBy("key").agg(F.sum("n").alias("n"))
    byte_chances(grams, depth).write.parquet(chance_path)
    chances = spark.read.schema("key long, n long, chance double").parquet(chance_path)
    n_bytes = chances.agg(F.sum("n")).first()[0] or 0
    often = chances.filter((F.col("n") > 0) & (F.col("n") * RARE >= n_bytes)).select("key", "chance").orderBy("key").toArrow()
    likely = often.column("key").to_numpy().view(np.uint64), often.column("chance").to_numpy()
    model = spark.sparkContext.broadcast((likely, frequent))
    log_rest = math.log10(total + 0.1 * (distinct + 1))
    known = words.select(F.lit(0).alias("kind"), "key", F.col("n").cast("double").alias("value")).union(
        chances.select(F.lit(1), "key", "chance"))

    kind = "struct<totals:struct<n_tokens:long,n_known:long,base:double,score:double,n_bytes:long>,joined:array<long>>"

    @F.arrow_udf(kind)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        likely, frequent = model.value
        for batch in batches:
            parts = [_score_chunk(chunk, depth, *likely, *frequent, log_rest) for chunk in chunks(utf8_rows(batch))]
            yield pa.concat_arrays(parts) if parts else pa.array([], _SCORED)

    each = documents.select(*key, F.col(f"`{text}`").alias("_text"), F.monotonically_increasing_id().alias("_row"))
    each = each.withColumn("_s", score("_text"))
    # A text gives a row for each word and byte in context that must be joined, and before those one for its totals.
    each = each.select(*key, "_row", "_s.totals", F.posexplode("_s.joined").alias("n", "wanted"))
    is_gram = F.col("n") > F.col("totals.n_tokens") - F.col("totals.n_known")
    each = each.select("_row", "wanted", F.when(F.col("n") == 0, F.struct("totals", *key)).alias("of"), is_gram.cast("int").alias("part"),
                       (F.col("n") > 0).alias("counts"))
    joined = each.join(known, (each["wanted"] == known["key"]) & (each["part"] == known["kind"]), "left")
    have, word = F.coalesce("value", F.lit(0.0)), F.col("counts") & (F.col("part") == 0)
    joined = joined.select("_row", "of", F.when(word & (have > 0), 1).otherwise(0).alias("known"),
                           F.when(word, F.log10(have + 0.1)).otherwise(0.0).alias("base"),
                           F.when(F.col("part") == 1, have).otherwise(0.0).alias("score"))
    result = joined.groupBy("_row").agg(F.max("of").alias("of"), *[F.sum(c).alias(c) for c in ("known", "base", "score")])
    score = F.col("of.totals.score") + F.col("score")
    return result.select(
        *[F.col(f"of.{c}").alias(c) for c in key],
        F.col("of.totals.n_tokens").alias("n_tokens"),
        (F.col("of.totals.n_known") + F.col("known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("of.totals.base") + F.col("base")).alias("base_score"),
        score.alias("score"),
        (-score / math.log10(2) / F.col("of.totals.n_bytes")).alias("bits_per_byte"),
    )


_SCORED = pa.struct([
    ("totals", pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
                          ("score", pa.float64()), ("n_bytes", pa.int64())])),
    ("joined", pa.list_(pa.int64()))])


def _score_chunk(
    texts: list[bytes], depth: int, likely: np.ndarray, chances: np.ndarray, keys: np.ndarray, numbers: np.ndarray, log_rest: float
) -> pa.Array:
    """Totals of each text over what the frequent words and grams tell, and the keys of its other words, then grams.

    The first key of each text stands for the totals: it spreads them over the join's tasks.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(sizes) - sizes
    grams = byte_grams(texts, depth)
    distinct = np.unique(grams)
    place = np.minimum(np.searchsorted(likely, distinct), max(len(likely) - 1, 0))
    chance = np.where(likely[place] == distinct, chances[place], np.nan) if len(likely) else np.full(len(distinct), np.nan)
    chance = values_of(grams, distinct, chance)
    unlikely = np.isnan(chance)
    n_unlikely = np.add.reduceat(unlikely.astype(np.int64), starts)
    chance = np.add.reduceat(np.where(unlikely, 0.0, chance), starts)
    grams = grams[unlikely].view(np.int64)

    vocabulary, at, n_words = index_words(texts, words_and_end)
    hashed = np.fromiter(map(word_key, vocabulary), np.int64, len(vocabulary))
    place = np.minimum(np.searchsorted(keys, hashed), max(len(keys) - 1, 0))
    count = np.where(keys[place] == hashed, numbers[place], 0) if len(keys) else np.zeros(len(hashed), np.int64)
    logs = np.where(count > 0, np.log10(count + 0.1), 0.0)
    starts = np.cumsum(n_words) - n_words
    rare = count[at] == 0
    n_rare = np.add.reduceat(rare.astype(np.int64), starts)
    firsts = np.fromiter(map(word_key, texts), np.int64, len(texts))
    # per text: the first key, its rare words, its unlikely grams
    owners = np.r_[np.arange(len(texts)), np.repeat(np.arange(len(texts)), n_rare), np.repeat(np.arange(len(texts)), n_unlikely)]
    joined = np.r_[firsts, hashed[at[rare]], grams][np.argsort(owners, kind="stable")]
    totals = [n_words, n_words - n_rare, np.add.reduceat(logs[at], starts) - n_words * log_rest, chance, sizes]
    return pa.StructArray.from_arrays([
        pa.StructArray.from_arrays([pa.array(x) for x in totals], fields=list(_SCORED.field("totals").type)),
        pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_rare + n_unlikely + 1)].astype(np.int32)), pa.array(joined)),
    ], fields=list(_SCORED))


def lm_scores_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a tenth, chosen by a checksum of the id, is held out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(documents, ~F.col("held_out"), ["doc_id", "held_out"])
