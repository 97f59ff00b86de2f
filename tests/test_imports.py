"""Importing CSV exports: header binding, odd characters, reruns and broken imports."""

import csv
import datetime

import pytest

from checkpost.schema import LEDGER_COLUMNS
from checkpost.sources import imports, scan_csv

# Invented values with every character that CSV has to quote.
ODD = 'one, "two"\nthree \\ four\r\n five '


def export(path, columns, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(columns)
        writer.writerows([[row.get(c, "") for c in columns] for row in rows])


def test_columns_are_bound_per_file_and_files_imported_once(spark, tmp_path):
    folder, ledger = tmp_path / "log", str(tmp_path / "ledger")
    (folder / "later").mkdir(parents=True)
    stop = {"stop_date": "2010-02-03", "stop_time": "9:05", "violation": ODD, "vehicle_number": " AB 1 ", "driver_age": "31.0", "is_arrested": "True"}
    export(folder / "a.csv", [*LEDGER_COLUMNS, "county_name"], [stop, stop, {"stop_date": "unknown", "violation": "stop_date"}])
    export(folder / "b c.csv", ["county_name", *reversed(LEDGER_COLUMNS[:7])], [{**stop, "driver_gender": "F"}])
    first = imports.import_stop_files(spark, str(folder), ledger)
    assert first.columns == [*LEDGER_COLUMNS, "stop_year"]
    rows = first.collect()
    assert len(rows) == 4
    assert sorted(((r.violation, r.vehicle_number, r.driver_gender, r.stop_year) for r in rows if r.stop_date), key=str) == sorted(
        [(ODD, " AB 1 ", None, 2010), (ODD, " AB 1 ", None, 2010), (ODD, None, "F", 2010)], key=str)
    assert {r.stop_date for r in rows} == {datetime.date(2010, 2, 3), None}

    export(folder / "later" / "c.csv", LEDGER_COLUMNS, [stop])
    export(folder / "later" / "empty.csv", LEDGER_COLUMNS, [])
    assert imports.import_stop_files(spark, str(folder), ledger).count() == 5
    assert imports.import_stop_files(spark, str(folder), ledger).count() == 5
    assert imports.import_stop_files(spark, str(folder / "a.csv"), ledger).count() == 5


def test_files_with_carriage_returns(spark, tmp_path):
    export(tmp_path / "a.csv", ["stop_date", "violation"], [{"stop_date": "2010-02-03", "violation": "plain"}, {"violation": ODD}], end="\r\n")
    found = imports.import_stop_files(spark, str(tmp_path / "a.csv"), str(tmp_path / "ledger"))
    assert {r.violation for r in found.collect()} == {"plain", ODD.replace("\r\n", "\n")}


def test_columns_behind_hundreds_of_others(spark, tmp_path):
    export(tmp_path / "a.csv", [*(f"extra {i}" for i in range(300)), "violation", "stop_date"], [{"stop_date": "2010-02-03", "violation": ODD}])
    found = imports.import_stop_files(spark, str(tmp_path / "a.csv"), str(tmp_path / "ledger"))
    assert [(r.violation, r.stop_year) for r in found.collect()] == [(ODD, 2010)]


def test_an_import_that_broke_off_is_taken_again(spark, tmp_path, monkeypatch):
    ledger = str(tmp_path / "ledger")
    export(tmp_path / "a.csv", LEDGER_COLUMNS, [{"stop_date": "2010-02-03"}] * 3)
    make = spark.createDataFrame

    def breaks(data, schema):
        if data:
            raise RuntimeError("lost before the log was written")
        return make(data, schema)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", lambda self, data, schema: breaks(data, schema))
        with pytest.raises(RuntimeError):
            imports.import_stop_files(spark, str(tmp_path / "a.csv"), ledger)
        assert imports.read_imported_ledger(spark, ledger).count() == 0
    assert imports.import_stop_files(spark, str(tmp_path / "a.csv"), ledger).count() == 3


def test_a_file_without_a_header_is_an_error(spark, tmp_path):
    export(tmp_path / "a.csv", ["2010-02-03", "9:05"], [{}])
    with pytest.raises(Exception, match="no header line"):
        imports.import_stop_files(spark, str(tmp_path / "a.csv"), str(tmp_path / "ledger"))


def test_scan_csv_reads_quoted_line_breaks(spark, tmp_path):
    value = 'one, "two"\nthree \\ four\n five '
    export(tmp_path / "a.csv", ["violation", "stop_date"], [{"violation": value, "stop_date": "x"}])
    assert [tuple(r) for r in scan_csv(spark, str(tmp_path / "a.csv")).collect()] == [(value, "x")]
