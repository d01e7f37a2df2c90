"""Staging on hand-built feeds with repeats, stray spaces and bad rows."""

import datetime as dt
from decimal import Decimal

import pytest

from subweek import schemas
from subweek.operators import staging

D = dt.date
TS = dt.datetime


@pytest.fixture(scope="module")
def markets(spark):
    rows = [(m, f"M{m}", f"Market {m}", "CUR", 0, f"99{m}", Decimal("1.00"), D(2000, 1, 1)) for m in (1, 2)]
    return spark.createDataFrame(rows, schemas.MARKETS)


# Made-up top-up deliveries: event_id, market, msisdn, time, amount, channel, delivery.
TOPUPS = [
    (1, 1, "9910000001", TS(2024, 3, 18, 9), "10.00", "USSD", D(2024, 3, 19)),
    (1, 1, "9910000001", TS(2024, 3, 18, 9), "10.00", "USSD", D(2024, 3, 19)),  # repeat in a file
    (1, 1, "9910000001", TS(2024, 3, 18, 9), "10.00", "USSD", D(2024, 3, 20)),  # stale re-send
    (2, 1, " 9910000001 ", TS(2024, 3, 18, 23, 59), "5.50", None, D(2024, 3, 19)),  # padded number
    (3, 2, "9910000001", TS(2024, 3, 18, 10), "7.00", "ONLINE", D(2024, 3, 19)),  # other market
    (4, 99, "9910000002", TS(2024, 3, 18, 10), "7.00", "ONLINE", D(2024, 3, 19)),  # unknown market
    (5, None, "9910000002", TS(2024, 3, 18, 10), "7.00", "ONLINE", D(2024, 3, 19)),  # NULL market
    (6, 1, "  ", TS(2024, 3, 18, 10), "7.00", "ONLINE", D(2024, 3, 19)),  # blank number
    (7, 1, "9910000003", None, "7.00", "ONLINE", D(2024, 3, 19)),  # NULL time
    (8, 1, "9910000003", TS(2024, 3, 19, 1), "0.00", "ONLINE", D(2024, 3, 20)),  # zero amount
    (9, 1, "9910000003", TS(2024, 3, 19, 1), "-3.00", "ONLINE", D(2024, 3, 20)),  # reversal
    (10, 1, "9910000003", TS(2024, 3, 19, 1), None, "ONLINE", D(2024, 3, 20)),  # NULL amount
    (11, 1, "9910000003", TS(2024, 3, 24, 23), "2.00", "VOUCHER", D(2024, 4, 20)),  # very late
    (12, 1, "9910000004", TS(2024, 3, 20, 8), "4.00", "VOUCHER", D(2024, 3, 28)),  # earliest copy
    (12, 1, "9910000004", TS(2024, 3, 20, 8), "9.00", "VOUCHER", D(2024, 3, 29)),  # later copy differs
]


def _topups(spark):
    rows = [r[:4] + (Decimal(r[4]) if r[4] else None,) + r[5:] for r in TOPUPS]
    return spark.createDataFrame(rows, schemas.TOPUP_EVENTS)


def test_stage_recharges(spark, markets):
    got = {
        (r.market_id, r.msisdn, r.activity_date): (r.week_end, r.weekday, r.qty, r.amount)
        for r in staging.stage_recharges(_topups(spark), markets).collect()
    }
    assert got == {
        (1, "9910000001", D(2024, 3, 18)): (D(2024, 3, 24), 1, 2, Decimal("15.50")),
        (2, "9910000001", D(2024, 3, 18)): (D(2024, 3, 24), 1, 1, Decimal("7.00")),
        (1, "9910000003", D(2024, 3, 24)): (D(2024, 3, 24), 7, 1, Decimal("2.00")),
        (1, "9910000004", D(2024, 3, 20)): (D(2024, 3, 24), 3, 1, Decimal("4.00")),
    }


def test_sums_equal_kept_events(spark, markets):
    kept = staging.kept_topups(_topups(spark), markets)
    daily = staging.stage_recharges(_topups(spark), markets)
    assert kept.count() == daily.agg({"qty": "sum"}).first()[0]
    assert kept.agg({"amount": "sum"}).first()[0] == daily.agg({"amount": "sum"}).first()[0]


# Made-up pack purchases.
PACKS = [
    (1, 1, "9910000001", TS(2024, 3, 18, 9), "data", "Pack A", 7, 1, "5.00", D(2024, 3, 19)),
    (2, 1, "9910000001", TS(2024, 3, 18, 10), " DATA", "Pack A", 7, 2, "7.00", D(2024, 3, 19)),
    (3, 1, "9910000001", TS(2024, 3, 18, 11), "VoiceData", None, 7, 1, "3.00", D(2024, 3, 19)),
    (4, 1, "9910000001", TS(2024, 3, 18, 12), None, None, 7, 1, "0.00", D(2024, 3, 19)),  # free pack
    (5, 1, "9910000001", TS(2024, 3, 18, 12), "", None, 7, 1, "1.00", D(2024, 3, 19)),  # empty type
    (6, 1, "9910000001", TS(2024, 3, 18, 12), "DATA", None, 7, 0, "1.00", D(2024, 3, 19)),  # zero qty
    (7, 1, "9910000001", TS(2024, 3, 18, 12), "DATA", None, 7, None, "1.00", D(2024, 3, 19)),  # NULL qty
    (8, 1, "9910000001", TS(2024, 3, 18, 12), "DATA", None, 7, 1, "-1.00", D(2024, 3, 19)),  # negative
]


def test_stage_packs(spark, markets):
    rows = [r[:8] + (Decimal(r[8]),) + r[9:] for r in PACKS]
    df = spark.createDataFrame(rows, schemas.PACK_PURCHASES)
    got = {(r.pack_type, r.qty, r.amount) for r in staging.stage_packs(df, markets).collect()}
    assert got == {("DATA", 3, Decimal("12.00")), ("VOICEDATA", 1, Decimal("3.00")), (None, 2, Decimal("1.00"))}


# Made-up snapshot rows: day, market, msisdn, status, balance, plan, activation.
SNAPSHOTS = [
    (D(2024, 3, 18), 1, "9910000001", "ACTIVE", "1.00", "P", None),
    (D(2024, 3, 20), 1, "9910000001", "inactive ", "1.00", "P", None),  # latest day decides
    (D(2024, 3, 18), 1, "9910000002", "INACTIVE", "1.00", "P", None),
    (D(2024, 3, 22), 1, " 9910000002", " active", "1.00", "P", None),  # padded, any case
    (D(2024, 3, 22), 1, "9910000003", "SUSPENDED", "1.00", "P", None),
    (D(2024, 3, 22), 1, "9910000003", "ACTIVE", "2.00", "P", None),  # conflicting rows that day
    (D(2024, 3, 22), 1, "9910000004", None, "1.00", "P", None),  # NULL status
    (D(2024, 3, 25), 1, "9910000005", "ACTIVE", "1.00", "P", None),  # next week
    (D(2024, 3, 22), None, "9910000006", "ACTIVE", "1.00", "P", None),  # NULL market
    (D(2024, 3, 22), 1, "", "ACTIVE", "1.00", "P", None),  # empty number
]


def test_active_population(spark):
    rows = [r[:4] + (Decimal(r[4]),) + r[5:] for r in SNAPSHOTS]
    df = spark.createDataFrame(rows, schemas.SUBSCRIBER_SNAPSHOTS)
    got = sorted(r.msisdn for r in staging.active_population(df, D(2024, 3, 24)).collect())
    assert got == ["9910000002", "9910000003"]
    both = staging.active_population(df, [D(2024, 3, 24), D(2024, 3, 31)]).collect()
    assert sorted((r.week_end, r.msisdn) for r in both) == [
        (D(2024, 3, 24), "9910000002"),
        (D(2024, 3, 24), "9910000003"),
        (D(2024, 3, 31), "9910000005"),
    ]
