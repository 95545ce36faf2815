"""Monitoring by cycles equals monitoring over all data, whether the days come
in one run or in several, and a run repeated changes nothing."""

from __future__ import annotations

import datetime

import pytest

from conftest import assert_same, duck_for, sf_dir
from rarelens.plans import arrivals
from rarelens.plans.monitoring import baseline_metrics
from rarelens.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cycles_in_one_run_equal_a_full_scan(spark, scale):
    folder = sf_dir(scale)
    found = arrivals.monitor_new_arrivals(spark, folder)
    assert_same(found, duck_for(folder), arrivals.MONITOR_NEW_ARRIVALS_SQL)


def test_cycles_in_several_runs(spark, tmp_path):
    folder = sf_dir("sf0.001")
    card, scores = tables.card_txns(spark, folder), tables.model_scores(spark, folder)
    ledger = arrivals.Ledger(spark, str(tmp_path / "ledger"))
    assert arrivals.reports(ledger).count() == 0
    for upto in (datetime.date(2025, 9, 17), datetime.date(2025, 9, 18), datetime.date(2025, 9, 25), None):
        arrivals.add_cycles(ledger, card, scores, baseline_metrics(spark, folder), upto)
    assert_same(arrivals.reports(ledger), duck_for(folder), arrivals.MONITOR_NEW_ARRIVALS_SQL)
    # Nothing new arrived, so nothing is read or written.
    arrivals.add_cycles(ledger, card.where("txn_id is null"), scores, baseline_metrics(spark, folder))
    assert_same(arrivals.reports(ledger), duck_for(folder), arrivals.MONITOR_NEW_ARRIVALS_SQL)
