"""History jobs: recharge lapses, status spells, notice answers and stored trends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subweek.operators import control, histories, staging
from subweek.plans import common
from subweek.sources import storage
from subweek.sources.tables import read_table, read_tables

#: Weeks that each stored trend looks back.
TRENDS = {"12w": 12, "4w": 4}


def recharge_lapses(spark: SparkSession, root: str, through=common.LAST_WEEK) -> DataFrame:
    """Spells of four weeks or more in which a subscriber stopped recharging."""
    return histories.recharge_lapses(common.staged_recharges(spark, root), through)


def subscriber_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's status spells over the current and the archived snapshots."""
    current, archived = read_tables(spark, root, "subscriber_snapshots", "snapshot_archive")
    return histories.status_spells(current.unionByName(archived))


def low_balance_response(spark: SparkSession, root: str) -> DataFrame:
    """How many low-balance notices a top-up follows within a day."""
    notices, topups, markets = read_tables(spark, root, "low_balance_events", "topup_events", "markets")
    return histories.notice_answers(notices, staging.kept_topups(topups, markets), markets)


def trend_history(spark: SparkSession, root: str) -> DataFrame:
    """Both trend tables for every finished weekly build, stored by ``week_end``."""
    key = F.trim("process_key")
    built = F.when(key.rlike("^[0-9]{8}$"), F.try_to_timestamp(key, F.lit("yyyyMMdd")).cast("date"))
    tokens = read_table(spark, root, "process_tokens").where(F.col("token") == control.WEEKLY)
    cutoffs = [r[0] for r in tokens.select(built.alias("day")).where(F.dayofweek("day") == 1).distinct().collect()]
    work = storage.fresh_dir(spark, "trends")
    recharges = storage.store_partitions(common.staged_recharges(spark, root), f"{work}/recharge_daily", "week_end")
    packs = storage.store_partitions(common.staged_packs(spark, root), f"{work}/pack_daily", "week_end")
    stored = [
        storage.store_partitions(histories.trend_weeks(recharges, packs, cutoffs, weeks), f"{work}/trend_{name}", "week_end")
        .select(F.lit(name).alias("trend"), "*")
        for name, weeks in TRENDS.items()
    ]
    return reduce(DataFrame.unionByName, stored)
