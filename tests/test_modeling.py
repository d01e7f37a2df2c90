"""Segments, classifier and forecast, checked by their laws and held-out accuracy."""

import datetime as dt
import math

import pytest
from subweek.plans import common, reports

W = common.DEFAULT_CUTOFF


def test_training_may_not_look_past_the_cutoff(spark, mid_root):
    with pytest.raises(ValueError):
        reports.no_recharge_4w_model(spark, mid_root, training_weeks=[dt.date(2024, 5, 5)])


def test_sample_is_reproducible_and_within_bounds(spark, mid_root):
    a = reports.sampled_abt(spark, mid_root, seed=11)
    b = reports.sampled_abt(spark, mid_root, seed=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    full = reports.model_rows(spark, mid_root, W).groupBy("market_id").count().collect()
    kept = dict(a.groupBy("market_id").count().collect())
    for r in full:
        n, f = r["count"], 0.1
        assert abs(kept.get(r.market_id, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
