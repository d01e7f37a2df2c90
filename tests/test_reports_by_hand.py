"""Hand-worked cases of delivery quality, late rebuilds, replays and the launcher's failure path."""

import datetime as dt
from decimal import Decimal

from subweek import schemas
from subweek.operators import quality, reports, staging
from subweek.plans import ledger

D = dt.date


def topups(spark, *rows):
    """Made-up top-ups: id, market, msisdn, day in May 2024 (or None), amount, delivery day in May."""
    full = [(k, m, who, day and dt.datetime(2024, 5, day, 9), Decimal(a), None, D(2024, 5, sent)) for k, m, who, day, a, sent in rows]
    return spark.createDataFrame(full, schemas.TOPUP_EVENTS)


def test_delivery_quality(spark):
    events = topups(
        spark, (1, 1, "a", 9, "5", 10), (1, 1, "a", 9, "5", 12), (1, 1, "a", 9, "5", 12), (2, None, "a", 9, "5", 10),
        (3, 99, "b", 9, "-1", 10), (4, 1, " ", 2, "5", 10), (5, 1, "c", None, "0", 12),
    )
    markets = spark.createDataFrame([(1,)], "market_id int")
    found = {r.delivery_date.day: tuple(r)[2:] for r in quality.delivery_quality(events, markets, "topup").collect()}
    # rows, repeats, without a key, unknown market, late, bad amount
    assert found == {10: (4, 0, 2, 1, 1, 1), 12: (3, 2, 1, 0, 2, 1)}
    replays = {(r.event_id, r.delivery_date.day, r.copies, r.dropped) for r in quality.replayed_rows(events).collect()}
    assert replays == {(1, 12, 2, 2)}


def test_late_events_change_only_the_weeks_that_missed_them(spark):
    markets = spark.createDataFrame([(1,)], "market_id int")
    # Builds run two days after Sunday the 12th and the 19th; a and b each have a top-up that arrives on the 20th.
    events = topups(spark, (1, 1, "a", 8, "5", 9), (2, 1, "a", 9, "5", 20), (3, 1, "b", 8, "5", 20), (4, 1, "c", 8, "5", 14), (5, 1, "c", 15, "5", 21))
    both = reports.features_both_ways(staging.kept_topups(events, markets), [D(2024, 5, 12), D(2024, 5, 19)], 2)
    found = {(r.week_end.day, r.msisdn, r.change) for r in reports.rebuild_changes(both).collect()}
    assert found == {(12, "a", "CHANGED"), (12, "b", "NEW")}
