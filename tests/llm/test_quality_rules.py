import re

from pyspark.sql import functions as F

from checkpost.llm import quality_rules as quality

# Invented texts: repeated phrases, repeated lines, symbols, blanks of every kind, and odd rows.
TEXTS = [
    None, "", " \t\n\x0b", "one", "a b c d e", "a b c d e a b c d e", "x x x x x x x", "x " * 40,
    "a b c d e f g a b c d e z a b c d e f", "same line\nsame line\n\n \nother\nsame line", "# $ | a*b\n# $ | a*b",
    "é ü 漢字 \U0001f600 z", "no break here", "w" * 5000, " ".join(f"w{i % 97}" for i in range(3000)),
    "The cat sat on the mat and looked at the dog for a while.", "a\r\nb\r\na\r\n",
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = {}
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(spark):
    rows = [(i, text, "mine") for i, text in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = quality.rule_ledger(docs).collect()
    assert {r.doc_id: tuple(r[m] for m in quality.MEASURES) for r in found} == {i: expected(t) for i, t, _ in rows}


def test_policy_and_ablation_read_the_bits(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (4,), (4,)], "failures long")
    assert ledger.filter(quality.passes("length-and-repetition")).count() == 3
    found = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality.ablation(ledger, "prose").collect()}
    assert found["too_few_words"] == (2, 1)
    assert found["repeated_phrases"] == (1, 0)
    assert found["many_symbols"] == (2, 2)


def test_kept_documents_have_their_own_columns(spark):
    good = "A plain sentence with enough different words to pass every one of these rules."
    docs = spark.createDataFrame([(1, good, "mine"), (2, "x " * 40, "b"), (3, None, "c"), (None, good, None)],
                                 "doc_id long, text string, failures string")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, None}
    assert quality.keep_good_documents(docs.filter(F.lit(False))).count() == 0


def test_a_policy_keeps_whole_documents_and_measures_each_text_once(spark):
    good = " ".join(f"word{i}" for i in range(20_000))
    rows = [(1, good, "a"), (2, "too short", "b"), (3, None, "c"), (4, "again and again we say " * 9, "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    kept = quality.keep_good_documents(documents)
    assert [tuple(row) for row in kept.collect()] == [rows[0]]
    assert kept.columns == documents.columns
