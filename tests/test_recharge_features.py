"""Golden recharge cases, written from the feature definitions by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from subweek import schemas
from subweek.operators import recharge

D = dt.date
W = D(2024, 3, 24)

# market, msisdn, week_end, weekday, activity_date, qty, amount -- made-up rows
DAILY = [
    (1, "5550001", D(2024, 3, 24), 1, D(2024, 3, 18), 2, "10.00"),  # current Monday
    (1, "5550001", D(2024, 3, 24), 7, D(2024, 3, 24), 1, "20.00"),  # cutoff day
    (1, "5550001", D(2024, 3, 3), 3, D(2024, 2, 28), 4, "12.00"),  # oldest X1 week
    (1, "5550001", D(2024, 2, 25), 5, D(2024, 2, 23), 1, "8.00"),  # newest X2 week
    (1, "5550001", D(2024, 2, 4), 2, D(2024, 1, 30), 3, "6.00"),  # oldest X2 week
    (1, "5550001", D(2024, 1, 28), 6, D(2024, 1, 27), 2, "30.00"),  # newest X3 week
    (1, "5550001", D(2024, 1, 7), 4, D(2024, 1, 4), 1, "5.00"),  # oldest X3 week
    (1, "5550001", D(2023, 12, 31), 7, D(2023, 12, 31), 9, "99.00"),  # too old
    (1, "5550001", D(2024, 3, 31), 1, D(2024, 3, 25), 9, "99.00"),  # after the cutoff
    (1, "5550002", D(2024, 2, 11), 1, D(2024, 2, 5), 1, "7.00"),  # idle this week
    (1, "5550003", D(2024, 3, 24), 2, D(2024, 3, 19), 1, None),  # NULL amount
    (1, "5550004", D(2023, 12, 31), 5, D(2023, 12, 29), 1, "3.00"),  # no output row
    (1, "5550005", D(2024, 3, 17), 4, D(2024, 3, 14), 0, "4.00"),  # zero divisor
    (2, "5550001", D(2024, 3, 24), 3, D(2024, 3, 20), 1, "50.00"),  # same number, other market
]

Z = Decimal("0.00")
EXPECTED = {
    (1, "5550001"): dict(
        rech_qty=3, rech_amount=Decimal("30.00"), rech_avg_qty=1.5, rech_avg_amount=15.0,
        qty=[2, 0, 0, 0, 0, 0, 1], amount=[Decimal("10.00"), Z, Z, Z, Z, Z, Decimal("20.00")],
        rech_last_date=D(2024, 3, 24),
        x=[(7 / 3, 14.0, 28 / 3), (2.0, 7.0, 5.0), (1.5, 17.5, 10.0)],
    ),
    (1, "5550002"): dict(
        rech_qty=None, rech_amount=None, rech_avg_qty=None, rech_avg_amount=None,
        qty=[0] * 7, amount=[Z] * 7, rech_last_date=D(2024, 2, 5),
        x=[(None, None, None), (1.0, 7.0, 7.0), (None, None, None)],
    ),
    (1, "5550003"): dict(
        rech_qty=1, rech_amount=None, rech_avg_qty=1.0, rech_avg_amount=None,
        qty=[0, 1, 0, 0, 0, 0, 0], amount=[Z, None, Z, Z, Z, Z, Z], rech_last_date=D(2024, 3, 19),
        x=[(1.0, None, None), (None, None, None), (None, None, None)],
    ),
    (1, "5550005"): dict(
        rech_qty=None, rech_amount=None, rech_avg_qty=None, rech_avg_amount=None,
        qty=[0] * 7, amount=[Z] * 7, rech_last_date=D(2024, 3, 14),
        x=[(0.0, 4.0, None), (None, None, None), (None, None, None)],
    ),
    (2, "5550001"): dict(
        rech_qty=1, rech_amount=Decimal("50.00"), rech_avg_qty=1.0, rech_avg_amount=50.0,
        qty=[0, 0, 1, 0, 0, 0, 0], amount=[Z, Z, Decimal("50.00"), Z, Z, Z, Z],
        rech_last_date=D(2024, 3, 20),
        x=[(1.0, 50.0, 50.0), (None, None, None), (None, None, None)],
    ),
}


@pytest.fixture(scope="module")
def daily(spark):
    rows = [r[:6] + (Decimal(r[6]) if r[6] else None,) for r in DAILY]
    return spark.createDataFrame(rows, schemas.RECHARGE_DAILY)


def _close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) < 1e-9


def test_golden_recharge_features(daily):
    out = recharge.recharge_features(daily, W).collect()
    assert len(out) == 5
    assert out[0].__fields__[:3] == ["market_id", "week_end", "msisdn"]
    for r in out:
        e = EXPECTED[(r.market_id, r.msisdn)]
        assert r.week_end == W
        assert (r.rech_qty, r.rech_amount, r.rech_last_date) == (e["rech_qty"], e["rech_amount"], e["rech_last_date"])
        assert _close(r.rech_avg_qty, e["rech_avg_qty"]) and _close(r.rech_avg_amount, e["rech_avg_amount"])
        assert [r[f"rech_qty_{d}"] for d in schemas.WEEKDAYS] == e["qty"]
        assert [r[f"rech_amount_{d}"] for d in schemas.WEEKDAYS] == e["amount"]
        for i, (q, a, t) in enumerate(e["x"], start=1):
            assert _close(r[f"rech_avg_qty_x{i}"], q), (r.msisdn, i)
            assert _close(r[f"rech_avg_amount_x{i}"], a), (r.msisdn, i)
            assert _close(r[f"rech_ticket_x{i}"], t), (r.msisdn, i)


def test_ticket_is_mean_of_ratios_not_ratio_of_sums(daily):
    r = [x for x in recharge.recharge_features(daily, W).collect() if x.msisdn == "5550001" and x.market_id == 1][0]
    assert _close(r.rech_ticket_x1, 28 / 3)
    assert not _close(r.rech_ticket_x1, 42 / 7)


def test_columns_and_types_match_the_feature_table(daily):
    out = recharge.recharge_features(daily, W)
    assert out.columns == ["market_id", "week_end", "msisdn", *schemas.RECHARGE_FEATURES]
    types = dict(out.dtypes)
    assert types["rech_qty"] == "bigint" and types["rech_amount"] == "decimal(18,2)"
    assert types["rech_qty_mon"] == "bigint" and types["rech_amount_sun"] == "decimal(18,2)"
    assert types["rech_avg_qty"] == "double" and types["rech_ticket_x3"] == "double"


def test_single_market_keys(daily):
    single = daily.where("market_id = 1").drop("market_id")
    out = recharge.recharge_features(single, W, keys=("msisdn",))
    assert out.columns[:2] == ["week_end", "msisdn"]
    assert sorted(r.msisdn for r in out.collect()) == ["5550001", "5550002", "5550003", "5550005"]


def test_lookback_bands(daily):
    facts = recharge.lookback_facts(daily, W).collect()
    bands = {(r.msisdn, r.week_end): r.band for r in facts if r.market_id == 1}
    assert bands[("5550001", D(2024, 3, 3))] == "X1"
    assert bands[("5550001", D(2024, 2, 25))] == "X2"
    assert bands[("5550001", D(2024, 2, 4))] == "X2"
    assert bands[("5550001", D(2024, 1, 28))] == "X3"
    assert bands[("5550001", D(2024, 1, 7))] == "X3"
    assert ("5550001", D(2023, 12, 31)) not in bands and ("5550001", D(2024, 3, 31)) not in bands


def test_many_cutoffs_equal_single_runs(daily):
    weeks = [D(2024, 3, 17), D(2024, 3, 24), D(2024, 3, 31)]
    many = recharge.recharge_features(daily, weeks)
    singles = None
    for w in weeks:
        one = recharge.recharge_features(daily, w)
        singles = one if singles is None else singles.unionByName(one)
    assert many.exceptAll(singles).count() == 0 and singles.exceptAll(many).count() == 0


def test_rejects_a_cutoff_that_is_not_a_sunday(daily):
    with pytest.raises(ValueError):
        recharge.recharge_features(daily, D(2024, 3, 23))


def test_strict_mode_fails_on_a_zero_count(daily):
    with pytest.raises(Exception, match="zero count"):
        recharge.recharge_features(daily, W, strict=True).collect()
    ok = daily.where("msisdn <> '5550005'")
    assert recharge.recharge_features(ok, W, strict=True).count() == 4
