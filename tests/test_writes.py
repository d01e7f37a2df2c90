"""Slice replacement, repeatable weekly builds, tokens and resumable backfills."""

import datetime as dt
import os
import tempfile

import pytest

from subweek.plans import common, ledger, weekly
from subweek.sources import storage

D = dt.date


def _fresh(name):
    return tempfile.mkdtemp(prefix=f"run-{name}-")


def test_replace_slice_keeps_other_weeks_and_empties(spark):
    table = _fresh("slices") + "/t"
    df = spark.createDataFrame(
        [(D(2024, 5, 5), 1), (D(2024, 5, 12), 2), (D(2024, 5, 12), 3), (D(2024, 5, 19), 4)],
        "week_end date, v int",
    )
    storage.write_partitions(df, table, "week_end")
    storage.replace_slice(df.limit(0), table, "week_end", D(2024, 5, 12))
    new = spark.createDataFrame([(D(2024, 5, 19), 9)], "week_end date, v int")
    storage.replace_slice(new, table, "week_end", D(2024, 5, 19))
    back = storage.read_partitioned(spark, table, df.schema, "week_end")
    assert sorted((r.week_end, r.v) for r in back.collect()) == [(D(2024, 5, 5), 1), (D(2024, 5, 19), 9)]


def test_dynamic_overwrite_is_repeatable(spark):
    table = _fresh("dyn") + "/t"
    df = spark.createDataFrame([(D(2024, 5, 5), 1), (D(2024, 5, 12), 2)], "week_end date, v int")
    storage.write_partitions(df, table, "week_end")
    storage.write_partitions(df, table, "week_end")
    assert storage.read_partitioned(spark, table, df.schema, "week_end").count() == 2


def test_weekly_build_twice_same_rows_one_token(spark, small_root):
    store = weekly.WeekStore(_fresh("store"))
    inputs = weekly.Inputs.from_folder(spark, small_root)
    first = weekly.build_week(spark, store, inputs, common.DEFAULT_CUTOFF)
    snapshot = {
        name: sorted(map(tuple, spark.read.parquet(store.table(name)).collect())) for name in weekly.TABLES
    }
    second = weekly.build_week(spark, store, inputs, common.DEFAULT_CUTOFF)
    assert first == second
    for name in weekly.TABLES:
        assert sorted(map(tuple, spark.read.parquet(store.table(name)).collect())) == snapshot[name]
    tokens = ledger.read_ledger(spark, store.ledger).collect()
    assert [tuple(t) for t in tokens] == [("ABTSEM", "20240526")]
