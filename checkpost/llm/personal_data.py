"""Personal data in texts: patterns, and a skip-chain model that labels what they leave out.

Patterns find e-mail and IP addresses, card and phone numbers. The words that hold a digit or an @
then form a skip-chain conditional random field per document: neighbouring words share potentials,
as do all mentions of a word with one node that stands for the word, and loopy message passing
spreads what is known. A pattern match settles the word's node, so a number written once in full also
marks its later mentions that no pattern accepts, however many there are. The potentials come from
how the patterns label words of each shape in the whole corpus.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.sources import scan_table

KINDS = ["email", "ip", "card", "phone"]
# Email and IP patterns take a whole run of characters at once, with or without what must follow it, so
# that a word of any length is read once; a match is one in which group 1 took part.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")

SLOTS = 1 << 14
ROUNDS = 8
SAME_WORD = 8.0  # log potential for equal labels of a repeated word and its mentions
FLOOR = -4.0  # a word's shape alone never rules a label out
SURE = 0.9


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all pattern matches, sorted; positions count code points."""
    spans = []
    if "@" in text:
        spans += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    for m in _IP.finditer(text):
        if m[1] and all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(spans)


def _shape(word: str) -> int:
    """Slot of a word's shape: digits as 0 with their number kept, runs of letters as a."""
    return zlib.crc32(re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "0", word)).encode()) % SLOTS


def labelled_words(text: str) -> tuple[list[tuple[int, int, str]], list[int], list[tuple[int, int, int]]]:
    """Words with a digit or @ as (start, end, word), their labels by the patterns (0: none), and the spans."""
    spans = pattern_spans(text)
    words = [(m.start(), m.end(), m[0]) for m in _TOKEN.finditer(text)]
    labels, at = [], 0
    for start, end, _ in words:
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        labels.append(spans[at][1] + 1 if at < len(spans) and spans[at][0] < end else 0)
    return words, labels, spans


def learn_shapes(documents: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Log potentials of labels per word shape, and of labels of neighbouring words, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for content in batch.column(0).to_pylist():
                words, labels, _ = labelled_words(content or "")
                seen.update((_shape(word), label) for (_, _, word), label in zip(words, labels, strict=True))
                seen.update((-1 - a, b) for (_, end, _), (start, _, _), a, b in zip(words, words[1:], labels, labels[1:]) if start == end + 1)
        rows = np.array([(*key, n) for key, n in seen.items()], np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["slot", "label", "n"])

    found = documents.select(text).mapInArrow(count, "slot long, label long, n long").groupBy("slot", "label").agg(F.sum("n").alias("n"))
    shapes, pairs = np.full((SLOTS, 5), 0.02), np.full((5, 5), 0.5)
    shapes[:, 0] = 1.0  # an unseen shape is most likely nothing
    for row in found.collect():  # at most SLOTS shapes and 5 neighbours, with 5 labels each
        (shapes if row.slot >= 0 else pairs)[row.slot if row.slot >= 0 else -1 - row.slot, row.label] += row.n
    pairs /= pairs.sum()
    return np.maximum(np.log(shapes / shapes.sum(1, keepdims=True)), FLOOR), np.log(pairs / np.outer(pairs.sum(1), pairs.sum(0)))


def propagate(nodes: np.ndarray, edges: np.ndarray, potentials: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Label chances of each node by loopy sum-product messages; ``potentials`` holds a matrix per edge."""
    source, target = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
    tables = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
    back = np.r_[len(edges) : 2 * len(edges), 0 : len(edges)]
    messages, belief = np.zeros((len(source), nodes.shape[1])), nodes.copy()
    for _ in range(rounds if len(edges) else 0):
        fresh = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + tables, axis=1)
        messages = 0.5 * messages + 0.5 * (fresh - np.logaddexp.reduce(fresh, axis=1, keepdims=True))
        belief = nodes.copy()
        np.add.at(belief, target, messages)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def _more_spans(texts: list[tuple], shapes: np.ndarray, pairs: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Per text the spans of words that only the model labels; all texts of a batch form one graph."""
    nodes, edges, kinds, owners = [], [], [], []
    only = lambda label: np.where(np.arange(5) == label, 0.0, -np.inf)
    for text, (words, labels, _) in enumerate(texts):
        mentions: defaultdict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, ((start, _, word), label) in enumerate(zip(words, labels, strict=True)):
            node, bare = len(nodes), re.sub(r"[\W_]+", "", word)
            nodes.append(only(label) if label else shapes[_shape(word)])
            owners.append((text, i))
            if i and words[i - 1][1] + 1 == start:
                edges.append((node - 1, node))
                kinds.append(0)
            if len(bare) > 3:
                mentions[bare].append((node, label))
        for same in mentions.values():
            known, unknown = [label for _, label in same if label], [node for node, label in same if not label]
            if unknown and len(same) > 1:
                edges += [(node, len(nodes)) for node in unknown]
                kinds += [1] * len(unknown)
                nodes.append(only(mode(known)) if known else np.zeros(5))
                owners.append(None)
    added: list[list] = [[] for _ in texts]
    if nodes:
        tables = np.stack([pairs, SAME_WORD * np.eye(5)])[np.array(kinds, np.int64)]
        chances = propagate(np.array(nodes), np.array(edges, np.int64).reshape(-1, 2), tables)
        for node in np.flatnonzero(chances[:, 1:].max(axis=1) > SURE):
            if owners[node] is None:
                continue
            text, i = owners[node]
            words, labels, _ = texts[text]
            if not labels[i]:
                start, _, word = words[i]
                left = len(word) - len(word.lstrip(".,;:!?()\"'"))
                added[text].append((start + left, int(chances[node, 1:].argmax()), start + len(word.rstrip(".,;:!?()\"'"))))
    return added


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``personal_data``: spans by pattern and spans that the model adds.

    Each span has kind, start and end (exclusive) in code points, sorted by start and kind. NULL and
    empty texts have none. An input column named ``personal_data`` is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(learn_shapes(documents, text))
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    kind = pa.struct([("patterns", span), ("model", span)])
    named = lambda spans: [{"start": start, "kind": KINDS[of], "end": end} for start, of, end in spans]

    @F.arrow_udf("struct<patterns:array<struct<start:long,kind:string,end:long>>,model:array<struct<start:long,kind:string,end:long>>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [labelled_words(content or "") for content in batch.to_pylist()]
            more = _more_spans(texts, *model.value)
            yield pa.array([{"patterns": named(t[2]), "model": named(m)} for t, m in zip(texts, more, strict=True)], kind)

    return documents.withColumn("personal_data", find(F.col(f"`{text}`")))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of pattern matches, their digest, and all spans as text."""
    found = find_personal_data(scan_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.col("personal_data.patterns")
    order = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    sortable = lambda s: F.struct(s["start"].alias("start"), order(s).alias("o"), s["kind"].alias("kind"), s["end"].alias("end"))
    both = F.transform(F.concat(base, "personal_data.model"), sortable)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter(base, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.array_sort(both)).alias("spans"))
