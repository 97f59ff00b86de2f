"""Benchmark decontamination: find and cut passages of test items in training documents.

The items' normalised words form one suffix automaton. A document's words stream through it while
the length of the longest match that ends at each word is tracked, so every copied window is found
in one pass whatever its position in item or document. Each task holds one automaton of a bounded
block of items and never more than a batch of documents; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.llm.text import release_memory
from checkpost.sources import scan_table

WINDOW = 10

# Items are split into blocks of about this many characters, so that an automaton needs at most
# a few hundred MB in a task. Every document is matched with every block.
BLOCK_CHARS = 1_000_000

# Normal form: A-Z in lower case; digits, letters and all characters beyond ASCII make words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

LEAKS = "struct<n_words:long,longest:long,items:array<string>,spans:array<struct<first:long,last:long,start:long,end:long>>>"


def normal_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in normal form; NULL has none."""
    return text.translate(_NORMAL).split() if text else []


class ItemAutomaton:
    """Suffix automaton over the words of several items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # per state: (window length, item) of the windows that are among the state's word sequences
        self.windows: dict[int, set[tuple[int, str | None]]] = {}
        for item, words in items:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= size:
                    owner = state
                    while self.length[self.link[owner]] >= size:
                        owner = self.link[owner]
                    self.windows.setdefault(owner, set()).add((size, item))
        # per state: itself or the nearest shorter suffix that holds a window, else 0
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _state(self, length: int, link: int, follow: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly ``state``'s longest sequence followed by ``word``."""
        target, length = self.next[state][word], self.length[state] + 1
        if self.length[target] == length:
            return target
        part = self._state(length, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def match(self, words: list[bytes]) -> tuple[int, set[str | None], list[list[int]]]:
        """Longest match in words, items with a window in ``words``, and the merged spans they cover."""
        follow, link, length, nearest = self.next, self.link, self.length, self.nearest
        state = run = longest = 0
        items: set[str | None] = set()
        spans: list[list[int]] = []
        for at, word in enumerate(words):
            target = follow[state].get(word)
            if target is None:
                while state and target is None:
                    state = link[state]
                    target = follow[state].get(word)
                if target is None:
                    run = 0
                    continue
                run = length[state]
            state = target
            run += 1
            if run > longest:
                longest = run
            owner = nearest[state]
            while owner:
                for size, item in self.windows[owner]:
                    if size <= run:
                        items.add(item)
                        _cover(spans, at + 1 - size, at)
                owner = nearest[link[owner]]
        return longest, items, spans


def _cover(spans: list[list[int]], first: int, last: int) -> None:
    """Add a span that ends at or after all others, merging those it touches."""
    while spans and spans[-1][1] >= first - 1:
        first = min(first, spans.pop()[0])
    spans.append([first, last])


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[list]:
    """Items with their words, in blocks that the driver and a task can hold."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    items = items.filter("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, -(-chars // block_chars))
    for block in range(count):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).collect()
        yield [(row.item, normal_words(row.text.encode())) for row in rows]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``documents`` with a column ``leaks`` of what they share with benchmark items.

    A window is ``window`` consecutive words of an item, or a shorter item as a whole. ``leaks``
    holds the document's number of words, the longest match in words, the ids of items with a window
    in it (sorted as text; an item without an id marks words but is not named) and the spans of words
    inside such windows, first to last, counted from 0, with their start and end in code points. Texts that are NULL or empty have no words,
    and an empty benchmark leaks nowhere. An input column named ``leaks`` is replaced.
    """
    spark = documents.sparkSession
    found = documents.withColumn("leaks", F.lit(None).cast(LEAKS))
    for block in _blocks(benchmark, item_id, item_text, block_chars):
        shared = spark.sparkContext.broadcast(ItemAutomaton(block, window))

        @F.arrow_udf(LEAKS)
        def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            automaton = shared.value
            for texts, before in batches:
                rows = []
                for content, known in zip(texts.cast(pa.binary()).to_pylist(), before.to_pylist(), strict=True):
                    words = normal_words(content)
                    longest, items, spans = automaton.match(words)
                    items.discard(None)
                    if known:
                        longest = max(longest, known["longest"])
                        items |= set(known["items"])
                        every, spans = sorted([*spans, *([s["first"], s["last"]] for s in known["spans"])]), []
                        for first, last in every:
                            _cover(spans, first, max(last, spans[-1][1] if spans and spans[-1][1] >= first else last))
                    at = [m.span() for m in _WORD.finditer(content.decode())] if spans else []
                    rows.append({"n_words": len(words), "longest": longest, "items": sorted(items), "spans": [
                        {"first": first, "last": last, "start": at[first][0], "end": at[last][1]} for first, last in spans]})
                yield pa.array(rows, before.type)
            release_memory()

        found = found.withColumn("leaks", match(F.col(f"`{text}`"), F.col("leaks")))
    return found


def leaked_words() -> Column:
    """Words inside the spans of ``leaks``."""
    return F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def cut_leaks(found: DataFrame, text: str = "text", max_share: float = 0.5) -> DataFrame:
    """Documents without leaked passages, from the result of :func:`find_leaks`.

    A document of which more than ``max_share`` leaked is left out; from others the leaked spans are
    cut, with the characters between their words. Clean documents stay as they are.
    """

    spans = F.col("leaks.spans")
    end = lambda i: F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)).cast("int")
    between = F.transform(spans, lambda s, i: F.substring(F.col(f"`{text}`"), end(i) + 1, s["start"].cast("int") - end(i)))
    rest = F.substring(F.col(f"`{text}`"), end(F.size(spans)) + 1, F.length(F.col(f"`{text}`")))
    cut = F.when(F.size(spans) > 0, F.concat(F.array_join(between, ""), rest)).otherwise(F.col(f"`{text}`"))
    few = leaked_words() <= max_share * F.col("leaks.n_words")
    return found.filter(few).withColumn(text, cut).drop("leaks")


def benchmark_leaks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words copied from benchmark items, and which items."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(documents, scan_table(spark, tables_dir, "benchmark"))
    hit = leaked_words()
    return found.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), F.col("leaks.longest").alias("longest_match"),
    )
