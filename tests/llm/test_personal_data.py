import re
import time
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from checkpost.llm import personal_data as pii


def found(text):
    return [(pii.KINDS[kind], text[start:end]) for start, kind, end in pii.pattern_spans(text)]


def test_patterns():
    # Invented addresses and numbers.
    assert found("é a.b@x.example.com, 10.0.0.255 1.2.3.256 +1 (586) 555-8430.") == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.255"), ("phone", "+1 (586) 555-8430")]
    assert found("4111 1111 1111 1111 and 4111111111111112 and @ + " + "1" * 5000 + ".1.1.1") == [("card", "4111 1111 1111 1111")]
    assert found("") == []


@settings(max_examples=500, deadline=None)
@given(st.text("a1.@-_+ 9é(\n", max_size=40))
def test_matches_and_words_are_those_of_the_plain_patterns(text):
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    ip = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    spans = pii.pattern_spans(text)
    assert [s for s in spans if s[1] == 0] == [(m.start(), 0, m.end()) for m in re.finditer(email, text)]
    assert [s for s in spans if s[1] == 1] == [
        (m.start(), 1, m.end()) for m in re.finditer(ip, text) if all(int(part) <= 255 for part in m[0].split("."))]
    words = [(m.start(), m.end(), m[0]) for m in re.finditer(r"[^\x20\x09-\x0D]+", text) if re.search("[0-9@]", m[0])]
    assert pii.labelled_words(text)[0] == words


def test_a_million_characters_without_a_blank_take_seconds():
    start = time.monotonic()
    for part in ["a", "1", "文", "1.", "a@", "a1", "+1", "a."]:
        pii.labelled_words("@ + " + part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 30


def test_messages_are_exact_on_a_tree():
    pick = np.random.default_rng(4)
    nodes, edges, tables = pick.normal(size=(4, 3)), np.array([[0, 1], [1, 2], [1, 3]]), pick.normal(size=(3, 3, 3))
    want = np.zeros((4, 3))
    for labels in product(range(3), repeat=4):
        weight = np.exp(sum(nodes[i, x] for i, x in enumerate(labels)) + sum(t[labels[a], labels[b]] for (a, b), t in zip(edges, tables)))
        for i, x in enumerate(labels):
            want[i, x] += weight
    assert np.allclose(pii.propagate(nodes, edges, tables, rounds=60), want / want.sum(1, keepdims=True), atol=1e-6)


def test_repeated_number_is_marked_where_no_pattern_accepts_it(spark):
    # Made up: the second mention lacks the plus sign, so that only the repetition tells what it is.
    text = "Call +4930123456789 now. Or dial 4930123456789 later; room 12 is free."
    docs = spark.createDataFrame([(i, text, "x") for i in range(5)] + [(7, None, "x"), (7, "", "x"), (None, "no data 5 " * 3000, "x")],
                                 "doc_id long, text string, personal_data string")
    rows = pii.find_personal_data(docs).collect()
    assert len(rows) == 8
    for row in rows:
        spans = [(row.text[s.start : s.end], s.kind) for s in row.personal_data.model]
        assert spans == ([("4930123456789", "phone")] if row.text == text else [])
    assert pii.find_personal_data(docs.filter("false")).count() == 0


def test_every_later_mention_is_marked(spark):
    # Made up: numbers that are written once in full, then without the plus sign 2 and 20 times.
    texts = {n: "Call +4930123456789 now." + " Or dial 4930123456789 later." * n for n in (2, 20)}
    # The shape alone must speak against a number, as it does where patterns rarely accept it.
    rows = [*texts.items(), (0, "order 1234567890123 came " * 200)]
    found = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for n, text in texts.items():
        assert [(text[s.start : s.end], s.kind) for s in found[n].personal_data.model] == [("4930123456789", "phone")] * n
    assert found[0].personal_data.model == []
