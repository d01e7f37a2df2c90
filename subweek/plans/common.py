"""Defaults and small helpers shared by the runnable jobs."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subweek.operators import staging
from subweek.sources.tables import read_table

# Default cutoff Sunday of the single-week jobs.
DEFAULT_CUTOFF = dt.date(2024, 5, 26)
# Default market of the single-market jobs.
DEFAULT_MARKET = 1
# Lag in days between a cutoff and the build that uses it.
BUILD_LAG_DAYS = 2
# First and last Sunday of the event period.
FIRST_WEEK = dt.date(2024, 1, 7)
LAST_WEEK = dt.date(2024, 6, 30)
# Recharge backfills start once a full twelve-week lookback is covered.
RECHARGE_BACKFILL_FIRST = dt.date(2024, 3, 31)
# First Sunday whose twelve-week lookback lies in the event period.
FIRST_MODEL_WEEK = dt.date(2024, 3, 24)
# Last Sunday with four complete weeks after it.
LAST_LABEL_WEEK = dt.date(2024, 6, 2)
# First Sunday whose week is fully covered by the snapshot retention.
SNAPSHOT_FIRST_WEEK = dt.date(2024, 4, 14)


def _delivered_by(events: DataFrame, day: dt.date | None) -> DataFrame:
    return events if day is None else events.where(F.col("delivery_date") <= F.lit(day))


def staged_recharges(spark: SparkSession, root: str, delivered_by: dt.date | None = None) -> DataFrame:
    """The daily recharge table computed from a folder's raw top-ups.

    With ``delivered_by`` it is the table as that day's deliveries left it.
    """
    topups = _delivered_by(read_table(spark, root, "topup_events"), delivered_by)
    return staging.stage_recharges(topups, read_table(spark, root, "markets"))


def staged_packs(spark: SparkSession, root: str, delivered_by: dt.date | None = None) -> DataFrame:
    """The daily pack table computed from a folder's raw pack purchases; ``delivered_by`` as above."""
    purchases = _delivered_by(read_table(spark, root, "pack_purchases"), delivered_by)
    return staging.stage_packs(purchases, read_table(spark, root, "markets"))


def single_market(daily: DataFrame, market_id: int) -> DataFrame:
    """One market's rows with ``market_id`` dropped (keyed by msisdn alone)."""
    return daily.where(F.col("market_id") == F.lit(market_id)).drop("market_id")


def run_together(*steps) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raise the first error.

    Spark schedules jobs submitted from several driver threads side by
    side, so small writes share the cluster instead of queueing.  Every
    step is waited for before an error is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
