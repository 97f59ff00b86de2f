"""Figures finished from the one-pass count cube equal the standalone reports."""

from __future__ import annotations

import pytest
from pyspark.sql.utils import AnalysisException

from checkpost.operators import breakdowns, lookups, metrics, prediction, reports
from checkpost.operators.ledger import as_stops
from checkpost.plans import dashboard
from checkpost.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from checkpost.sources import read_ledger, read_submissions

from .conftest import assert_same_rows, duck

STANDALONE = {
    "headline_metrics": metrics.headline_metrics,
    "violation_counts": metrics.violation_counts,
    "gender_counts": metrics.gender_counts,
    "distinct_countries": lookups.distinct_countries,
    "distinct_durations": lookups.distinct_durations,
    **{name: getattr(reports, name) for name in dashboard.COUNT_FIGURES if hasattr(reports, name)},
    "cohort_modes": prediction.cohort_modes,
    "gender_modes": prediction.gender_modes,
    "country_headline_metrics": metrics.country_headline_metrics,
    "hourly_arrest_rate": breakdowns.hourly_arrest_rate,
    "search_rate_by_race_gender": breakdowns.search_rate_by_race_gender,
    "outcome_counts_by_violation": breakdowns.outcome_counts_by_violation,
}
UNORDERED = {"cohort_modes", "gender_modes"}


@pytest.fixture(scope="module")
def cube_figures(spark, odd, tmp_path_factory):
    stops = read_ledger(spark, odd)
    cube, dims = dashboard.store_count_cube(stops, str(tmp_path_factory.mktemp("cube") / "counts"))
    return stops, dashboard.figures_from_cube(cube, dims)


@pytest.mark.parametrize("name", sorted(STANDALONE))
def test_cube_figure_equals_report(cube_figures, name):
    stops, figures = cube_figures
    got, want = figures[name].toPandas(), STANDALONE[name](stops).toPandas()
    assert_same_rows(got, want, ordered=name not in UNORDERED)


def test_refresh_writes_every_figure(spark, odd, tmp_path):
    manifest = dashboard.refresh_dashboard(read_ledger(spark, odd), str(tmp_path / "run"))
    names = {r.figure for r in manifest.collect()}
    assert names == set(dashboard.COUNT_FIGURES) | set(dashboard.MODE_FIGURES)


def tables(spark, manifest):
    return {row.figure: spark.read.parquet(row.path).toPandas() for row in manifest.collect()}


def test_updates_equal_a_refresh_over_all_stops(spark, odd, tmp_path, monkeypatch):
    stops, new = read_ledger(spark, odd), read_submissions(spark, odd)
    path = str(tmp_path / "updated")
    dashboard.refresh_dashboard(stops, path)
    dashboard.update_dashboard(new.filter("request_id % 3 = 0"), path)

    # a run that fails once its stops are counted, but not yet in the log, leaves nothing that counts
    with monkeypatch.context() as broken:
        broken.setattr(dashboard, "_append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            dashboard.update_dashboard(new, path)
    manifest = dashboard.update_dashboard(new, path)
    again = dashboard.update_dashboard(new.filter("request_id % 2 = 0"), path)
    assert sorted(manifest.collect()) == sorted(again.collect())

    both = stops.union(as_stops(new.dropDuplicates(["request_id"])).select(*LEDGER_COLUMNS))
    want = tables(spark, dashboard.refresh_dashboard(both, str(tmp_path / "whole")))
    got = tables(spark, manifest)
    assert got.keys() == want.keys()
    for name in want:
        assert_same_rows(got[name], want[name])
    assert_same_rows(dashboard.headline_and_charts(manifest).toPandas(), duck(odd).sql(dashboard.HEADLINE_AND_CHARTS_SQL).df())


def test_empty_ledger(spark, odd, tmp_path):
    nothing = spark.createDataFrame([], LEDGER_SCHEMA)
    manifest = dashboard.refresh_dashboard(nothing, str(tmp_path / "empty"))
    assert len(manifest.collect()) == len(STANDALONE)
    with pytest.raises(AnalysisException):  # counting into it again would double its stops
        dashboard.refresh_dashboard(nothing, str(tmp_path / "empty"))
    assert [tuple(r) for r in dashboard.headline_and_charts(manifest).select("value").collect()] == [(0,)] * 4
    assert dashboard.update_dashboard(read_submissions(spark, odd).filter("false"), str(tmp_path / "empty")).count() == len(STANDALONE)
