"""Approximate aggregates stay within their error bounds on the given tables."""

import math

from pyspark.sql import functions as F

from subweek.operators import sketches, staging
from subweek.plans import common
from subweek.sources.tables import read_table


def _kept(spark, root):
    return staging.kept_topups(read_table(spark, root, "topup_events"), read_table(spark, root, "markets"))


def test_distinct_rechargers_within_five_percent(spark, mid_root):
    daily = common.staged_recharges(spark, mid_root)
    est = sketches.weekly_distinct_rechargers(daily)
    exact = daily.groupBy("market_id", "week_end").agg(F.countDistinct("msisdn").alias("n"))
    rows = est.join(exact, ["market_id", "week_end"], "full_outer").collect()
    assert rows and all(r.n is not None and abs(r.rechargers_est - r.n) <= 0.05 * r.n for r in rows)


def test_quantiles_are_data_values_within_rank_error(spark, mid_root):
    kept = _kept(spark, mid_root)
    got = {r.market_id: r for r in sketches.amount_quantiles(kept).collect()}
    amounts = {}
    for r in kept.select("market_id", "amount").collect():
        amounts.setdefault(r.market_id, []).append(float(r.amount))
    assert set(got) == set(amounts)
    for m, values in amounts.items():
        n = len(values)
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            assert v in values
            at_most = sum(1 for x in values if x <= v) / n
            below = sum(1 for x in values if x < v) / n
            assert at_most >= q - 0.01 and below <= q + 0.01, (m, q)


def test_heavy_hitters_bounds(spark, mid_root):
    kept = _kept(spark, mid_root)
    got = {(r.market_id, r.msisdn): r.est_events for r in sketches.heavy_lines(kept).collect()}
    counts = kept.groupBy("market_id", "msisdn").count().collect()
    totals = {}
    for r in counts:
        totals[r.market_id] = totals.get(r.market_id, 0) + r["count"]
    for r in counts:
        share = r["count"] / totals[r.market_id]
        key = (r.market_id, r.msisdn)
        if share >= 0.01:
            assert key in got and math.isclose(got[key], r["count"], abs_tol=0.005 * totals[r.market_id])
        if share < 0.005:
            assert key not in got
    assert got
