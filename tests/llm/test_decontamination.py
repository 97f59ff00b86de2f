import random
import re

from pyspark.sql import functions as F

from checkpost.llm import decontamination as leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window):
    doc, hit, named = words(text), set(), set()
    for item, content in items:
        seq = words(content)
        size = min(window, len(seq))
        parts = {tuple(seq[i : i + size]) for i in range(len(seq) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if size and tuple(doc[i : i + size]) in parts:
                hit.update(range(i, i + size))
                named.add(item)
    return len(doc), hit, sorted(str(i) for i in named if i is not None)


def test_matches_equal_brute_force_also_in_blocks(spark):
    # Few distinct words, so that short and long matches overlap in every way.
    pick = random.Random(3)
    text = lambda n: " ".join(pick.choice(["A", "b", "É", "c-d", "7"]) for _ in range(n))
    items = [(i, text(pick.randrange(0, 14))) for i in range(12)] + [(3, "b b b b b"), (None, "7 7 7 7"), (99, None), (5, "")]
    docs = [(i, text(pick.randrange(0, 60)), "x") for i in range(150)] + [(None, None, "x"), (1, "", "x"), (1, "...", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, leaks string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (10**6, 60):
        found = leaks.find_leaks(frame, bench, window=4, block_chars=block_chars).collect()
        got = sorted((r.text or "", r.leaks.n_words, sorted(i for s in r.leaks.spans for i in range(s["first"], s["last"] + 1)),
                      r.leaks["items"]) for r in found)
        want = sorted((t or "", n, sorted(hit), named) for _, t, _ in docs for n, hit, named in [brute(t, items, 4)])
        assert got == want


def test_cutting_leaves_clean_text_alone(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    clean = "Nothing, here, was copied from anywhere at all! "
    docs = spark.createDataFrame(
        [(1, clean), (2, clean * 3 + item.upper() + ". The end."), (3, item + " more"), (4, None), (5, "")],
        "doc_id long, text string")
    found = leaks.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in leaks.cut_leaks(found).collect()} == {1: clean, 2: clean * 3 + ". The end.", 4: None, 5: ""}
    passages = "é, " + item + "; 漢 between " + item.upper() + " " + "and the rest of it " * 9
    found = leaks.find_leaks(docs.limit(1).withColumn("text", F.lit(passages)), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert leaks.cut_leaks(found).first().text == "é, ; 漢 between  " + "and the rest of it " * 9
    none = leaks.find_leaks(docs, spark.createDataFrame([], "item_id long, text string"))
    assert leaks.cut_leaks(none).count() == 5
