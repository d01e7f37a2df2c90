"""Backfills, restarts, loads with a bad file, exact money and k-means on hard input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from subweek.operators import recharge
from subweek.plans import common, reports, weekly
from subweek.sources import storage


def rows(df):
    return sorted(map(str, df.collect()))


def test_large_amounts_add_exactly(spark):
    df = spark.sql("select cast(x as decimal(18,2)) x from values ('99999999999999.99'), ('-0.01'), ('12.34') t(x)")
    total = df.select(recharge.money_from_cents(F.sum(recharge.cents(F.col("x"))))).first()[0]
    assert str(total) == "100000000000012.32"


def test_restarted_backfill_leaves_finished_weeks_alone(spark, small_root):
    inputs = weekly.Inputs.from_folder(spark, small_root)
    weeks = [dt.date(2024, 5, 5) + dt.timedelta(days=7 * k) for k in range(3)]
    store = weekly.WeekStore(storage.fresh_dir(spark, "restart"))
    weekly.backfill_weeks(spark, store, inputs, weeks[:2])

    def files():
        path = store.root.removeprefix("file:")
        return {
            os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns
            for d, _, names in os.walk(path) for n in names if n.startswith("part-")
        }

    before = files()
    after = weekly.backfill_weeks(spark, store, inputs, weeks)
    assert before and before.items() <= files().items()
    whole = weekly.WeekStore(storage.fresh_dir(spark, "whole"))
    assert after == weekly.backfill_weeks(spark, whole, inputs, weeks)
    assert spark.read.parquet(store.ledger).count() == 3


def test_history_weeks_equal_single_weeks(spark, small_root):
    w = common.DEFAULT_CUTOFF
    one = reports.no_recharge_4w_label(spark, small_root)
    assert rows(reports.no_recharge_4w_label_backfill(spark, small_root).where(F.col("week_end") == w)) == rows(one)
    history = reports.model_abt_backfill(spark, small_root).where(F.col("week_end") == w)
    assert rows(history) == rows(reports.model_abt(spark, small_root).select(history.columns))
    with pytest.raises(ValueError):
        reports.no_recharge_4w_label(spark, small_root, dt.date(2024, 6, 30))


def test_adjustment_totals_keep_every_event_once(spark, small_root):
    events = spark.read.parquet(f"{small_root}/adjustment_events.parquet").dropDuplicates(["event_id"])
    kept = events.where("market_id between 1 and 6 and trim(msisdn) <> '' and event_ts is not null and amount is not null")
    want = kept.agg(F.count("*"), F.sum("amount")).first()
    assert tuple(reports.adjustment_week_totals(spark, small_root).agg(F.sum("adjustments"), F.sum("amount")).first()) == tuple(want)


def test_single_market_launch_stores_that_markets_trend(spark, small_root):
    store = weekly.WeekStore(storage.fresh_dir(spark, "launch"), 1)
    result = weekly.launch(spark, store, weekly.Inputs.from_folder(spark, small_root), dt.date(2024, 5, 28))
    assert [r[2] for r in result] == ["OK"] * 3
    whole = reports.trend_12w(spark, small_root).where("market_id = 1").drop("market_id")
    stored = spark.read.parquet(store.table("trend_12w")).select(whole.columns)
    assert rows(stored) == rows(whole)
