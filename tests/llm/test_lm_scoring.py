import math
import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from checkpost.llm import lm_scoring as lm
from checkpost.llm.text import values_of


def test_tree_equals_sequential_context_tree_weighting():
    """The batch weights give the ratio of weighted probabilities that the recursive definition gives."""
    text, depth = b"abracadabra abracadabra", 2
    grams, counts = np.unique(lm.byte_grams([text], depth), return_counts=True)
    tables = []
    for length in range(depth + 1):
        short = (grams >> np.uint64(8 * (depth - length + 1)) << np.uint64(8)) | (grams & np.uint64(255))
        tables.append(lm._merge(short, counts.astype(float)))
    tree = lm.ContextTree(tables)

    def kt(a, b):
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    stream = bytes(depth) + text + b"\0"
    past = [(stream[i - depth : i], stream[i]) for i in range(depth, len(stream))]

    def weighted(context, prefix, bit, extra=None):
        """Log weighted probability of one bit's decisions in a context and all longer ones."""
        def count(of, one):
            n = sum(c.endswith(of) and f"{s:08b}"[:bit] == prefix and f"{s:08b}"[bit] == one for c, s in past)
            return n + bool(extra and extra[0].endswith(of) and extra[1] == one)
        own = kt(count(context, "0"), count(context, "1"))
        if len(context) == depth:
            return own
        more = sum(weighted(bytes([c]) + context, prefix, bit, extra) for c in set(stream) | {0})
        return np.logaddexp(own, more) - math.log(2)

    for context, symbol in [(b"ab", ord("r")), (b"ra", ord("c")), (b"a ", ord("a")), (b"da", ord("b"))]:
        chance = 0.0
        for bit in range(8):
            s = f"{symbol:08b}"
            chance += weighted(b"", s[:bit], bit, (context, s[bit])) - weighted(b"", s[:bit], bit)
        gram = np.array([(context[1] << 16) | (context[0] << 8) | symbol], np.uint64)
        assert abs(tree.log10(gram)[0] - chance / math.log(10)) < 1e-4


def test_next_byte_chances_sum_to_one():
    grams, counts = np.unique(lm.byte_grams([b"the cat sat on the mat", b"", b"the end"], 1), return_counts=True)
    tree = lm.ContextTree([lm._merge(grams & np.uint64(255), counts.astype(float)), (grams, counts.astype(float))])
    for context, _ in product([ord("t"), ord("h"), 200], [0]):
        assert abs((10 ** tree.log10(np.arange(256, dtype=np.uint64) | np.uint64(context << 8))).sum() - 1) < 1e-5


def test_baseline_equals_plain_counts_and_odd_rows_are_scored(spark, monkeypatch):
    monkeypatch.setattr(lm, "RARE", 8)  # so that both frequent and joined words occur
    texts = ["The cat sat.", "the CAT ran\x0boff", None, "", "É é \n the", "the " * 50, "new words only here", "The cat sat."]
    rows = [(i % 5 if i else None, t, i != 6, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string")
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    count = Counter(w for _, t, learn, _ in rows if learn for w in tokens(t))
    n, v = sum(count.values()), len(count)
    want = sorted((i or -1, len(tokens(t)), sum(count[w] > 0 for w in tokens(t)), n,
                   round(sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t)), 6)) for i, t, _, _ in rows)
    found = lm.score_texts(docs, F.col("learn"), ["doc_id"]).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)
    assert lm.score_texts(docs.filter("false"), F.col("learn"), ["doc_id"]).count() == 0
    assert lm.score_texts(docs, F.lit(False), ["doc_id"]).count() == len(rows)


def test_hashed_lookup_finds_every_value():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000).astype(np.uint64))
    wanted = np.random.default_rng(2).choice(keys, 20000)
    assert (values_of(wanted, keys, keys * np.uint64(3)) == wanted * np.uint64(3)).all()
    assert len(values_of(wanted[:0], keys[:0], keys[:0])) == 0


def test_every_context_counts_however_large_the_corpus(spark, monkeypatch):
    """Scores equal those of one tree over all contexts, be they joined or sent to the tasks."""
    # Invented: the rare text's contexts are fewer than one in 65,536 bytes.
    texts = ["the cat sat on the mat " * 9000, "quixotic jazz vexes", "quixotic jazz vexes", "", None]
    held_out = ["quixotic cats", "\u00e9"]
    grams, counts = np.unique(lm.byte_grams([(t or "").encode() for t in texts], lm.DEPTH), return_counts=True)
    tree = lm.ContextTree(lm._tables(grams, counts.astype(float), lm.DEPTH, range(lm.DEPTH + 1)))
    want = []
    for text in texts + held_out:
        own, n = np.unique(lm.byte_grams([(text or "").encode()], lm.DEPTH), return_counts=True)
        want.append((tree.log10(own) * n).sum())
    docs = spark.createDataFrame([(i, t, i < len(texts)) for i, t in enumerate(texts + held_out)], "doc_id long, text string, learn boolean")
    for rare in (8, 1 << 21):
        monkeypatch.setattr(lm, "RARE", rare)
        found = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("learn"), ["doc_id"]).collect()}
        assert np.allclose([found[i] for i in range(len(want))], want, rtol=1e-5)
