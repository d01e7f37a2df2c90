"""The weekly run on stored tables against its SQL, and how it treats late, repeated and broken-off deliveries."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from subweek import schemas
from subweek.plans import rolling
from subweek.sources.seen import SeenEvents

D = dt.date
MARKETS = [(1,), (2,)]


def topup(k, day, delivered, amount="5.00"):
    return (k, 1, "5550000001", dt.datetime(2024, 5, day, 9), Decimal(amount), None, D(2024, 5, delivered))


@pytest.fixture
def feeds(spark):
    """Made-up top-ups: event 1 is sent again on the 17th, event 3 comes a week late."""
    rows = [topup(1, 2, 3), topup(2, 8, 9), topup(1, 2, 17), topup(3, 3, 16), topup(3, 3, 16), topup(4, 14, 15, "7.50"), topup(5, 15, 22)]
    packs = [(1, 1, "5550000002", dt.datetime(2024, 5, 8, 9), " data", None, None, 2, Decimal("3.00"), D(2024, 5, 9))]
    return (
        spark.createDataFrame(rows, schemas.TOPUP_EVENTS), spark.createDataFrame(packs, schemas.PACK_PURCHASES),
        spark.createDataFrame(MARKETS, "market_id int"),
    )


def figures(spark, store, week):
    return {r.msisdn[-1]: (r.rech_qty_12w, r.rech_amount_12w, r.rech_weeks_12w, r.pack_qty_4w) for r in rolling.roll(spark, store, week).collect()}


def test_late_events_change_later_runs_only(spark, feeds, tmp_path):
    store = str(tmp_path)
    rolling.advance(spark, store, *feeds, D(2024, 5, 14))
    assert figures(spark, store, D(2024, 5, 12)) == {"1": (2, Decimal("10.00"), 2, None), "2": (None, None, 0, 2)}
    untouched = {p: p.stat().st_mtime_ns for p in Path(store, "recharge_daily/week_end=2024-05-12").iterdir()}
    for _ in range(2):
        rolling.advance(spark, store, *feeds, D(2024, 5, 21))
        assert figures(spark, store, D(2024, 5, 19)) == {"1": (4, Decimal("22.50"), 3, None), "2": (None, None, 0, 2)}
    assert {p: p.stat().st_mtime_ns for p in Path(store, "recharge_daily/week_end=2024-05-12").iterdir()} == untouched
    earlier = spark.read.parquet(f"{store}/figures").where("week_end = '2024-05-12' AND rech_qty_12w = 2")
    assert earlier.count() == 1
    with pytest.raises(ValueError, match="in already"):
        rolling.advance(spark, store, *feeds, D(2024, 5, 14))


@pytest.mark.parametrize("day, figure", [(21, (4, Decimal("22.50"), 3, None)), (22, (5, Decimal("27.50"), 3, None))])
def test_a_run_that_broke_off_can_be_repeated(spark, feeds, tmp_path, monkeypatch, day, figure):
    """The next run may be of the same day or of a later one."""
    store = str(tmp_path)
    rolling.advance(spark, store, *feeds, D(2024, 5, 14))

    def broken(*args):
        raise OSError("the disk is full")  # simulated failure for the test

    with monkeypatch.context() as patch:
        patch.setattr(rolling.rolling, "subscriber_weeks", broken)
        with pytest.raises(OSError):
            rolling.advance(spark, store, *feeds, D(2024, 5, 21))
    rolling.advance(spark, store, *feeds, D(2024, 5, day))
    assert figures(spark, store, D(2024, 5, 19))["1"] == figure


def test_seen_ids_are_read_in_place(spark, tmp_path):
    """Only the new deliveries are shuffled; a new session finds the ids again."""
    seen = SeenEvents(spark, f"{tmp_path}/ids", buckets=4)
    stored = spark.range(1000).selectExpr("id AS event_id", "DATE'2024-05-01' AS delivery_date")
    seen.add(stored)
    fresh = spark.range(40).selectExpr("990 + id % 20 AS event_id", "1 AS v", "DATE'2024-05-02' AS delivery_date")
    new = seen.new_events(fresh, D(2024, 5, 2))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("Range") < plan.index("seen_events"), plan
    assert sorted(r.event_id for r in new.collect()) == list(range(1000, 1010))
    spark.sql(f"DROP TABLE {seen.name}")
    assert SeenEvents(spark, f"{tmp_path}/ids", buckets=4).new_events(fresh, D(2024, 5, 2)).count() == 10
