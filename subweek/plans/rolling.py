"""The weekly run on stored tables: new deliveries in, every figure rolled forward.

A run for cutoff ``W`` reads the deliveries since the last run and touches
only the weeks that their events fall in:

================== =========================================================
recharge_ids       ids of all top-ups taken in, bucketed (see ``SeenEvents``)
recharge_new       daily totals of each run's new top-ups, by run and week
recharge_daily     staged daily recharges: the sum of all runs' new totals
pack_ids and so on the same three for packs
subscriber_weeks   one row per subscriber and week, which longer figures add up
figures            the 4-week and 12-week figures of each cutoff
runs               the last delivery day of each run
================== =========================================================

Every write replaces whole slices and depends only on what the run reads and
on earlier runs, so a run that broke off, or ran already, can be repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subweek import schemas
from subweek.functions import dates
from subweek.operators import rolling, staging
from subweek.plans import common
from subweek.plans.common import run_together
from subweek.sources import storage
from subweek.sources.seen import SeenEvents
from subweek.sources.tables import read_tables

#: Last delivery day of the tables stored before the first run, and the cutoffs of the runs.
STORED_BY = dt.date(2024, 4, 30)
FIRST_CUTOFF = dt.date(2024, 5, 5)
#: A day before any delivery.
BEFORE_ALL = dt.date(1900, 1, 1)


@dataclass(frozen=True)
class Feed:
    """How one feed is staged: the rows that count, their daily totals, and the keys of these."""

    name: str
    kept: Callable[..., DataFrame]
    daily: Callable[[DataFrame], DataFrame]
    schema: T.StructType

    @property
    def keys(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in ("qty", "amount")]


RECHARGES = Feed("recharge", staging.kept_topups, staging.daily_recharges, schemas.RECHARGE_DAILY)
PACKS = Feed("pack", staging.kept_packs, staging.daily_packs, schemas.PACK_DAILY)


def _runs(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Daily totals of every run's new events, with ``run``."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in feed.schema.fields if f.name != 'week_end')}, run date, week_end date"
    return storage.read_or_empty(spark, path, schema)


def take_in(feed: Feed, deliveries: DataFrame, markets: DataFrame, root: str, done: list[dt.date], through: dt.date) -> list[dt.date]:
    """Stage the events that the deliveries since the last run of ``done`` bring; return the weeks they touch.

    Only those weeks' slices of the daily table are rewritten, from the
    stored totals of ``done`` and this run.  What a run left that broke off
    is not among them.  An empty delivery touches no week.
    """
    after = max(done, default=BEFORE_ALL)
    spark = deliveries.sparkSession
    seen = SeenEvents(spark, f"{root}/{feed.name}_ids")
    arrived = deliveries.where((F.col("delivery_date") > F.lit(after)) & (F.col("delivery_date") <= F.lit(through)))
    new = storage.checkpointed(seen.new_events(arrived, after + dt.timedelta(days=1)))
    totals = f"{root}/{feed.name}_new"
    daily = feed.daily(feed.kept(new, markets, unique_events=True))
    daily.hint("rebalance", "week_end").write.mode("overwrite").partitionBy("week_end").parquet(storage.partition_path(totals, "run", through))
    runs = _runs(spark, totals, feed)
    weeks = sorted(r[0] for r in runs.where(F.col("run") == F.lit(through)).select("week_end").distinct().collect())
    if weeks:
        whole = runs.where(F.col("week_end").isin(weeks) & F.col("run").isin([*done, through])).groupBy(*feed.keys).agg(
            F.sum("qty").alias("qty"), F.sum("amount").cast(schemas.MONEY).alias("amount")
        )
        storage.write_partitions(whole.select(*feed.schema.names), f"{root}/{feed.name}_daily", "week_end")
    seen.add(new)
    return weeks


def staged(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """The stored daily table of a feed."""
    return storage.read_partitioned(spark, f"{root}/{feed.name}_daily", feed.schema, "week_end")


def advance(spark: SparkSession, root: str, topups: DataFrame, packs: DataFrame, markets: DataFrame, through: dt.date) -> None:
    """Bring the stored tables up to the deliveries of ``through``.

    Repeating the latest run changes nothing; an older one is refused, as
    later deliveries are already in.
    """
    done = sorted(r[0] for r in storage.read_or_empty(spark, f"{root}/runs", "through date").distinct().collect())
    if done and through < done[-1]:
        raise ValueError(f"deliveries up to {done[-1]} are in already, {through} lies before")
    before = [d for d in done if d < through]
    touched: set[dt.date] = set()
    run_together(
        lambda: touched.update(take_in(RECHARGES, topups, markets, root, before, through)),
        lambda: touched.update(take_in(PACKS, packs, markets, root, before, through)),
    )
    if touched:
        sides = [staged(spark, root, feed).where(F.col("week_end").isin(sorted(touched))) for feed in (RECHARGES, PACKS)]
        storage.write_partitions(rolling.subscriber_weeks(*sides), f"{root}/subscriber_weeks", "week_end")
    if through not in done:
        storage.append_rows(spark.createDataFrame([(through,)], "through date"), f"{root}/runs")


def roll(spark: SparkSession, root: str, cutoff) -> DataFrame:
    """Write the figures of one cutoff from the stored weeks; return them as stored."""
    week = dates.require_sunday(cutoff)
    weeks = storage.read_or_empty(spark, f"{root}/subscriber_weeks", rolling.PARTS)
    return storage.store_slice(rolling.rolled_figures(weeks, week), f"{root}/figures", "week_end", week)


def rolling_weekly_run(
    spark: SparkSession, root: str, first=FIRST_CUTOFF, last=common.LAST_WEEK, lag_days: int = common.BUILD_LAG_DAYS
) -> DataFrame:
    """The weekly runs of [first, last] in order, each on what the one before stored.

    The run for a cutoff knows the events delivered up to ``lag_days`` after it.
    """
    topups, packs, markets = read_tables(spark, root, "topup_events", "pack_purchases", "markets")
    store = storage.fresh_dir(spark, "rolling")
    advance(spark, store, topups, packs, markets, STORED_BY)
    for week in dates.sundays(first, last):
        advance(spark, store, topups, packs, markets, week + dt.timedelta(days=lag_days))
        figures = roll(spark, store, week)
    return storage.read_partitioned(spark, f"{store}/figures", figures.schema, "week_end")
