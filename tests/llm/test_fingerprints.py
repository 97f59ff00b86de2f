import re
import struct
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from checkpost.llm import fingerprints

WORDS = " ".join(f"word{i}" for i in range(120))
# Invented texts: plain, moved, repeated and unspaced passages, blanks of every kind, and odd rows.
TEXTS = [
    None, "", " \t\n", "one", "one two three four", "one two three four five six", WORDS, WORDS, "x " * 500, "a b c d e " * 40 + "f", "é ü 漢字かな \U0001f600 z",
    " ".join(WORDS.split()[60:] + WORDS.split()[:60]), WORDS + " " + WORDS, "w" * 5000, " ".join(f"w{i % 997}" for i in range(30_000)),
]


def _xxhash(*values):
    """Spark's hash of several values: each one's hash seeds the next."""
    seed = 42
    for value in values:
        packed = value.encode() if isinstance(value, str) else struct.pack("<q" if abs(value) > 1 << 31 else "<i", value)
        seed = xxhash.xxh64_intdigest(packed, seed=seed)
    return seed


def _signed(value):
    return value - (1 << 64) if value >> 63 else value


def expected(text):
    """The definition word for word: number the runs, take the smallest two per bin, hash them in text order."""
    words = re.findall(r"[฀-໿぀-ヿ㐀-鿿豈-﫿]|[^฀-໿぀-ヿ㐀-鿿豈-﫿\x20\x09-\x0D]+", text or "")
    seen, bins = defaultdict(int), defaultdict(list)
    for at in range(max(len(words) - 4, min(len(words), 1))):
        run = _xxhash(*words[at : at + 5]) >> 24
        number = seen[run]
        seen[run] += 1
        if number:
            signed = run - (1 << 40) if run >> 39 else run
            seed = xxhash.xxh64_intdigest(struct.pack("<q", signed), seed=42)
            run = xxhash.xxh64_intdigest(struct.pack("<i", number), seed=seed) >> 24
        bins[run >> 34].append((run, at))
    entries = set()
    for place, runs in bins.items():
        seed = 42
        for _, run in sorted((at, run) for run, at in sorted(runs)[:2]):
            seed = xxhash.xxh64_intdigest(struct.pack("<q", run - (1 << 40) if run >> 39 else run), seed=seed)
        entries.add(place << 26 | seed >> 38)
    return entries


def test_fingerprints_equal_their_definition(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("f", fingerprints.fingerprint(F.col("text"))).collect()
    for row in rows:
        assert len(row.f) == len(set(row.f))
        assert set(row.f) == expected(row.text), row.id


def test_order_and_repetition_count(spark):
    pairs = [(WORDS, WORDS), (WORDS, WORDS + " end"), (WORDS, " ".join(reversed(WORDS.split()))), ("a b c d e " * 40, "a b c d e " * 4), (None, ""), ("", "one")]
    found = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("near")).collect()
    near = [row.near for row in found]
    assert near[0] == near[4] == 1 and near[2] == near[5] == 0
    assert 0.9 < near[1] < 1 and near[3] < 0.7


def test_edited_texts_take_from_the_next_document(spark):
    rows = [(30, "abcdefgh"), (10, "12"), (-5, "é" * 9), (20, ""), (21, None), (40, WORDS), (41, WORDS), (None, "lonely text")]
    documents = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, next string")
    found = {row.doc_id: row for row in fingerprints.compare_with_edited(documents).collect()}
    texts = [(i, t or "") for i, t in sorted(rows[:-1])]
    for (doc_id, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        quarter = len(text) // 4
        assert found[doc_id].edited == text[: len(text) - quarter] + after[:quarter]
        assert found[doc_id].n_chars == len(text)
    assert found[None].edited == "lonely te"
    assert found[40].near_next == 1 and found[41].near_next == 0 and 0.2 < found[40].near_edited < 0.9
    assert fingerprints.compare_with_edited(documents.filter("false")).count() == 0
    assert fingerprints.compare_with_edited(documents.filter("doc_id = 30")).first().edited == "abcdefab"


def test_next_rows_over_many_ranges(spark):
    numbers = spark.range(0, 5000).selectExpr("id * id % 10007 * 1000000007 as id", "cast(id as string) as name")
    followed = fingerprints.with_next(numbers, "id", ["name"], "name", range_rows=50).collect()
    assert len({row.next.name for row in followed}) == len(followed) == 5000
    ids = sorted({row.id for row in followed})
    after = dict(zip(ids, ids[1:] + ids[:1], strict=True))
    by_name = {row.name: row.id for row in followed}
    assert all(by_name[row.next.name] in (row.id, after[row.id]) for row in followed)  # ids repeat
