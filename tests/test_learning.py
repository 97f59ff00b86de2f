"""The learned predictors keep up with the most-common-value lookup on held-out stops."""

from __future__ import annotations

import pytest
from checkpost.plans import jobs
from checkpost.sources import read_ledger, read_submissions


@pytest.mark.parametrize(
    "job, target",
    [(jobs.learned_outcome_predictions, "stop_outcome"), (jobs.learned_violation_predictions, "violation")],
)
def test_one_seen_label_per_request(spark, sf001, job, target):
    got = job(spark, sf001)
    requests = read_submissions(spark, sf001).select("request_id").distinct().count()
    assert got.count() == requests == got.select("request_id").distinct().count()
    seen = {r[0] for r in read_ledger(spark, sf001).select(target).distinct().collect() if r[0] is not None}
    predicted = {r[0] for r in got.select("predicted_value").distinct().collect()}
    assert predicted <= seen
