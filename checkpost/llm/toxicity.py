"""Toxicity of documents, learned from labels of whole documents, and the sentences that cause it.

Multiple-instance learning: every sentence gets a logistic score from its words; a document is
toxic when at least one sentence is, so the scores combine by noisy-or. The weights maximise the
likelihood of the document labels; no sentence is ever labelled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.llm.text import chunks, index_words, utf8_rows
from checkpost.sources import scan_table

# Weights are fitted on at most this many labelled documents per label; every document is scored.
SAMPLE_PER_LABEL = 3000
SLOTS = 1 << 18
PREFIXES = (4, 5, 6)
STEPS = 80
SIGNIFICANT = 4.5
CLEAN_WEIGHT = 6.0  # clean documents outnumber toxic ones, unlike in the sample

_ENDS = (b".", b"!", b"?")


def sentence_words(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case; a line's end ends a sentence like a full stop."""
    return text.lower().replace(b"\n", b" . ").split()


def word_slots(word: bytes) -> list[int]:
    """Feature numbers of a word: itself and its beginnings, which inflected forms share."""
    word = word.strip(b".,;:!?\"'()")
    return [zlib.crc32(b"%d:%b" % (size, word[:size])) % SLOTS for size in (*PREFIXES, len(word) + 99)] if word else []


def _sentences(vocabulary: list[bytes], at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each sentence among all words, and of each text with words among the sentences."""
    ends = np.fromiter((word.endswith(_ENDS) for word in vocabulary), bool, len(vocabulary))[at]
    starts = np.cumsum(sizes) - sizes
    begins = np.r_[True, ends[:-1]] if len(ends) else ends
    begins[starts[sizes > 0]] = True
    first = np.flatnonzero(begins)
    return first, np.searchsorted(first, starts[sizes > 0])


def _noisy_or(logits: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each sentence, and log of the chance that no sentence of a text is toxic."""
    return np.exp(-np.logaddexp(0, -logits)), np.add.reduceat(-np.logaddexp(0, logits), texts)


class ToxicityModel:
    """Weights per feature slot and one for every sentence."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Chance that each text is toxic (0 without words), and its sentences with a chance of half or more."""
        vocabulary, at, sizes = index_words(texts, sentence_words)
        chance, where = np.zeros(len(texts)), [np.zeros(0, np.int64)] * len(texts)
        if len(at):
            value = np.fromiter((self.weights[word_slots(w)].sum() for w in vocabulary), float, len(vocabulary))
            first, starts = _sentences(vocabulary, at, sizes)
            each, none = _noisy_or(np.add.reduceat(value[at], first) + self.bias, starts)
            full = np.flatnonzero(sizes)
            chance[full] = -np.expm1(none)
            for sentence in np.flatnonzero(each >= 0.5):
                text = np.searchsorted(starts, sentence, "right") - 1
                where[full[text]] = np.append(where[full[text]], sentence - starts[text])
        return chance, where


def _telling_slots(text: np.ndarray, at: np.ndarray, owner: np.ndarray, slots: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Features whose share of documents differs between the labels by SIGNIFICANT standard errors.

    All others keep a weight of zero: with more features than documents, fitting them learns names.
    """
    pairs = np.unique(text * (int(at.max()) + 1) + at)  # each word once per text
    text, word = np.divmod(pairs, int(at.max()) + 1)
    begin = np.searchsorted(owner, np.arange(int(at.max()) + 2))
    many = np.diff(begin)[word]
    slot = slots[np.repeat(begin[word] - np.cumsum(many) + many, many) + np.arange(many.sum())]
    in_text = np.unique(np.repeat(text, many) * SLOTS + slot)
    toxic = labels[in_text // SLOTS] == 1
    n, total = [np.bincount(in_text[hit] % SLOTS, minlength=SLOTS) for hit in (toxic, ~toxic)], np.bincount(labels, minlength=2)[::-1]
    share = (n[0] + n[1] + 1) / (total.sum() + 2)
    error = np.sqrt(share * (1 - share) * (1 / total[0] + 1 / total[1]))
    return np.abs(n[0] / total[0] - n[1] / total[1]) > SIGNIFICANT * error


def fit(texts: list[bytes], labels: np.ndarray, steps: int = STEPS) -> ToxicityModel:
    """Maximise the noisy-or likelihood of the labels, with clean documents weighing CLEAN_WEIGHT times as much as toxic ones."""
    vocabulary, at, sizes = index_words(texts, sentence_words)
    labels = labels[sizes > 0]
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(np.zeros(SLOTS), 20.0 if len(labels) and labels[0] else -20.0)
    first, starts = _sentences(vocabulary, at, sizes)
    sentence = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(at)]))
    text = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(first)]))
    slots = [word_slots(word) for word in vocabulary]
    owner = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    slots = np.array([x for s in slots for x in s], np.int64)
    active = _telling_slots(text[sentence], at, owner, slots, labels)[slots]
    owner, slots = owner[active], slots[active]
    balance = np.where(labels == 1, 0.5 / labels.mean(), CLEAN_WEIGHT * 0.5 / (1 - labels.mean()))
    weights, bias = np.zeros(SLOTS), -4.0
    squares, bias_square = np.full(SLOTS, 1e-8), 1e-8
    for _ in range(steps):
        value = np.bincount(owner, weights[slots], len(vocabulary))
        each, none = _noisy_or(np.bincount(sentence, value[at], len(first)) + bias, starts)
        # slope of the log likelihood: -p for a clean text's sentence, p * none / (1 - none) for a toxic one's
        clean = np.exp(none)
        pull = balance * np.where(labels == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        slope = each * pull[text] / len(labels)
        per_word = np.bincount(at, slope[sentence], len(vocabulary))
        gradient = np.bincount(slots, per_word[owner], SLOTS) - 1e-6 * weights
        squares += gradient**2
        bias_square += slope.sum() ** 2
        weights += 0.3 * gradient / np.sqrt(squares)
        bias += 1.0 * slope.sum() / np.sqrt(bias_square)
    return ToxicityModel(weights, bias)


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents per label, chosen by a hash of their id.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic. Rows without an id or label teach
    nothing; an id labelled both ways counts as toxic.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known = [], []
        for batch in batches:
            texts += utf8_rows(batch.column("text"))
            known += batch.column("toxic").to_pylist()
        model = fit(texts, np.array(known, np.int64))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [float(model.bias)]})

    # The sample is fitted in one task, in a fixed order, so that reruns give the same weights.
    sample_rows = rows.select("doc_id", "text", "toxic").repartition(1).sortWithinPartitions("doc_id", "text")
    learned = sample_rows.mapInArrow(learn, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(learned.weights), learned.bias) if learned else fit([], np.zeros(0, np.int64))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``: the chance that a text is toxic and its offending sentences.

    Sentences count from 0 and end at full stops, exclamation and question marks and line ends. NULL
    and empty texts score 0. An input column named ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<score:double,sentences:array<long>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [shared.value.score(chunk) for chunk in chunks(utf8_rows(batch))]
            rows = [{"score": s, "sentences": w} for chance, where in parts for s, w in zip(chance, where, strict=True)]
            yield pa.array(rows, kind)

    return documents.withColumn("toxicity", score(F.col(f"`{text}`")))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth, chosen by a checksum of the id, is held out of learning."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = scan_table(spark, tables_dir, "labels").filter(~_held_out())
    found = score_toxicity(documents, learn_toxicity(documents, labels))
    score = F.col("toxicity.score")
    return found.select(
        "doc_id", _held_out().alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"), F.col("toxicity.sentences").alias("toxic_sentences"),
    )
