import re
from collections import defaultdict
from itertools import permutations

from checkpost.llm import filter_audit as audit

PROSE = " ".join(f"word{i}" for i in range(220))
# Invented texts: short and long, repetitive, in capitals, with signs, copies of each other, and odd rows.
DOCUMENTS = [
    (1, PROSE, "en"), (2, PROSE, "en"), (3, PROSE, "de"), (4, PROSE + " #", "en"), (5, "TOO SHORT", "en"), (6, "again " * 300, "en"),
    (7, "AGAIN & " * 300, "de"), (8, None, None), (9, "", ""), (10, "", "en"), (11, "é" * 97 + "AAA", "de"), (12, "é" * 96 + "AAAA", "de"),
    (13, "TOO SHORT", "de"), (14, PROSE.replace("w", "W"), "en"), (None, PROSE, "en"), (15, "x|y " * 400, None), (15, "x|y " * 400, "en"),
    (-3, "a\x0bb\x1cc d", "en"), (16, "long " * 200_000, "en"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (5, 0, 1), (5, 1, None), (6, 1, 0), (7, None, 1), (13, 0, 1), (99, 1, 1), (None, 1, 1)]


def expected(documents, labels):
    """Every order applied one filter after another."""
    good, toxic = ({i for i, *marks in labels if i is not None and marks[at] == 1} for at in (0, 1))
    parts = defaultdict(list)
    for doc_id, text, lang in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {letter for letter, hit in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": doc_id is not None and any(other is not None and other < doc_id and (t or "") == text for other, t, _ in documents),
        }.items() if hit}
        parts[lang or ""].append((doc_id, fails))
    rows, removed_by = {}, defaultdict(int)
    for part, own in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                removed_by[part, letter] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum(f == {letter} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
    return {(part, order, step): (*row, removed_by[part, order[step - 1]]) for (part, order, step), row in rows.items()}


def test_every_order_equals_filters_applied_in_turn(spark):
    documents = spark.createDataFrame([(*row, "mine") for row in DOCUMENTS], "doc_id long, text string, lang string, failed string")
    found = audit.audit_filters(documents, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == expected(DOCUMENTS, LABELS)
    assert len(found) == 600 * 3


def test_an_empty_table_has_no_parts(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit.audit_filters(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_fields_do_not_overflow_into_each_other():
    large = 2**62
    for mask in (1, 0b10110, 0b11111):
        fields = audit.unpack(large * audit.packed_outcomes(mask))
        assert set(fields.sum(axis=1).tolist()) == {large}
        assert all(mask >> "ABCDE".index(order[row.argmax()]) & 1 for order, row in zip(audit.ORDERS, fields, strict=True))
