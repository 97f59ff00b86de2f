"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os

import pytest

from checkpost.__main__ import available_jobs, main


def test_every_job_is_available():
    names = set(available_jobs())
    assert {"headline_metrics", "load_stop_log", "stream_live_metrics", "refresh_dashboard"} <= names


def test_runs_a_job_into_parquet(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "headline")
    main(["headline_metrics", tables, "--output", out], spark=spark)
    assert spark.read.parquet(out).count() == 1


def test_jobs_take_their_parameters(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = main(["run_ad_hoc_sql", tables, "--option", "sql=SELECT count(*) AS n FROM traffic_stops WHERE driver_age = 20"], spark=spark)
    assert found.columns == ["n"]
    (tmp_path / "log.csv").write_text("vehicle_number,stop_date\nAB 1,2010-01-01\n")
    ledger = main(["import_stop_files", str(tmp_path / "log.csv"), "--option", f"ledger_path={tmp_path}/ledger"], spark=spark)
    assert [(r.vehicle_number, r.stop_year) for r in ledger.collect()] == [("AB 1", 2010)]
    with pytest.raises(SystemExit):
        main(["headline_metrics", tables, "--option", "country=Norvania"], spark=spark)
