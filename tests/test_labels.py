"""Different spellings of a label become its most frequent one."""

from checkpost.operators.labels import unify_labels
from checkpost.schema import LEDGER_SCHEMA


def test_most_frequent_spelling_wins(spark):
    # Made-up spellings: accents, letter case and blanks vary.
    violations = ["Speeding", "Speeding", " speeding", "SPEED\tING", "Speedings", "", "  ", None, "b", "B"]
    countries = ["Norv\u00e1nia", "Norva\u0301nia", "Norvania", "norvania", "norvania", "Norv\u00f8nia", None, None, None, None]
    blank = dict.fromkeys(LEDGER_SCHEMA.names)
    rows = [tuple({**blank, "violation": v, "country_name": c, "driver_age": i}.values()) for i, (v, c) in enumerate(zip(violations, countries))]
    stops = spark.createDataFrame(rows, LEDGER_SCHEMA)
    unified = unify_labels(stops)
    assert unified.columns == stops.columns
    got = sorted(unified.collect(), key=lambda r: r.driver_age)
    assert [r.violation for r in got] == ["Speeding"] * 4 + ["Speedings", "", "", None, "B", "B"]
    assert [r.country_name for r in got] == ["norvania"] * 5 + ["Norv\u00f8nia"] + [None] * 4
    assert sorted(unify_labels(unified).collect(), key=lambda r: r.driver_age) == got
    assert unify_labels(stops.filter("false")).count() == 0
