"""Approximate and mergeable aggregates over the whole history.

Each aggregate runs as partial sketches per task, merged after the shuffle,
so a market or line holding a large share of the rows never reaches one
task with its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subweek.operators.staging import MAX_MARKETS
from subweek.sources.storage import broadcast_if_bounded, checkpointed

# Relative standard deviation of the HyperLogLog++ distinct counts: a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def weekly_distinct_rechargers(recharges: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct recharging msisdn per market and week (HyperLogLog++); rows may be events or days."""
    return recharges.groupBy("market_id", "week_end").agg(
        F.approx_count_distinct("msisdn", rsd).cast("double").alias("rechargers_est")
    )


def amount_quantiles(
    kept_topups: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of single top-up amounts per market.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``1 / accuracy``.
    """
    q = F.percentile_approx("amount", list(probabilities), accuracy)
    out = kept_topups.groupBy("market_id").agg(q.alias("q"))
    names = [f"p{round(p * 100):d}" for p in probabilities]
    return out.select("market_id", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_lines(kept_topups: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Lines carrying at least ``min_share`` of their market's top-ups.

    Counts per line are a hash aggregate whose partial step folds a hot
    line's rows in each task before the shuffle.  They are stored once, and
    the market totals are added up from them, so the top-ups are read a
    single time.  The counts are exact, which is within any error bound of
    an estimate.
    """
    per_line = checkpointed(kept_topups.groupBy("market_id", "msisdn").agg(F.count(F.lit(1)).alias("events")))
    totals = per_line.groupBy("market_id").agg(F.sum("events").alias("n"))
    joined = per_line.join(broadcast_if_bounded(totals, MAX_MARKETS), "market_id")
    share = F.col("events") / F.col("n")
    return joined.where(share >= F.lit(min_share)).select(
        "market_id",
        "msisdn",
        F.col("events").cast("double").alias("est_events"),
        share.cast("double").alias("est_share"),
    )
