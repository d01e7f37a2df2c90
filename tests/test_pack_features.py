"""Golden pack cases: two-level totals, means across types and type cells."""

import datetime as dt
from decimal import Decimal

from subweek import schemas
from subweek.operators import packs

D = dt.date
W = D(2024, 3, 24)

# market, msisdn, week_end, activity_date, pack_type, qty, amount -- made-up rows
DAILY = [
    (1, "5550001", W, D(2024, 3, 18), "DATA", 1, "5.00"),
    (1, "5550001", W, D(2024, 3, 20), "DATA", 2, "7.00"),
    (1, "5550001", W, D(2024, 3, 19), "VOICE", 1, "3.00"),
    (1, "5550001", W, D(2024, 3, 22), "SMS", 2, "6.00"),  # unlisted type
    (1, "5550001", D(2024, 3, 17), D(2024, 3, 15), "DATA", 9, "99.00"),  # earlier week
    (1, "5550002", D(2024, 3, 17), D(2024, 3, 11), "VOICE", 1, "2.00"),  # no row this week
    (2, "5550001", W, D(2024, 3, 21), "VOICEDATA", 1, "10.00"),
    (2, "5550001", W, D(2024, 3, 23), "VOICESMSDATA", 1, "20.00"),
    (2, "5550001", W, D(2024, 3, 24), None, 4, "3.00"),  # NULL type is its own group
]


def _daily(spark):
    return spark.createDataFrame([r[:6] + (Decimal(r[6]),) for r in DAILY], schemas.PACK_DAILY)


def test_golden_pack_features(spark):
    out = {(r.market_id, r.msisdn): r for r in packs.pack_features(_daily(spark), W).collect()}
    assert set(out) == {(1, "5550001"), (2, "5550001")}
    a, b = out[(1, "5550001")], out[(2, "5550001")]
    assert (a.pack_qty, a.pack_amount, a.pack_avg_qty, a.pack_avg_amount) == (6, Decimal("21.00"), 2.0, 7.0)
    assert (b.pack_qty, b.pack_amount, b.pack_avg_qty, b.pack_avg_amount) == (6, Decimal("33.00"), 2.0, 11.0)
    cells = lambda r: [r[f"pack_{m}_{t.lower()}"] for m in ("qty",) for t in schemas.LISTED_PACK_TYPES]
    money = lambda r: [r[f"pack_amount_{t.lower()}"] for t in schemas.LISTED_PACK_TYPES]
    assert cells(a) == [3, 1, None, None] and money(a) == [Decimal("12.00"), Decimal("3.00"), None, None]
    assert cells(b) == [None, None, 1, 1] and money(b) == [None, None, Decimal("10.00"), Decimal("20.00")]
    assert a.pack_last_date == D(2024, 3, 22) and b.pack_last_date == D(2024, 3, 24)


def test_columns(spark):
    out = packs.pack_features(_daily(spark), W)
    assert out.columns == ["market_id", "week_end", "msisdn", *schemas.PACK_FEATURES]


def test_type_totals_keep_null_type(spark):
    tt = packs.pack_type_totals(packs.current_week_packs(_daily(spark), W)).collect()
    types = sorted((r.market_id, r.pack_type or "") for r in tt)
    assert types == [(1, "DATA"), (1, "SMS"), (1, "VOICE"), (2, ""), (2, "VOICEDATA"), (2, "VOICESMSDATA")]


def test_profile_row_of_only_unlisted_types(spark):
    rows = [(3, "5559999", W, D(2024, 3, 19), "SMS", 1, Decimal("1.00"))]  # made-up row
    df = spark.createDataFrame(rows, schemas.PACK_DAILY)
    prof = packs.pack_type_profile(packs.pack_type_totals(packs.current_week_packs(df, W))).collect()
    assert len(prof) == 1 and all(prof[0][c] is None for c in prof[0].__fields__[3:])
