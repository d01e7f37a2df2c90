"""Reference SQL (DuckDB dialect) for the recharge jobs.

Each constant states, as plain SQL over the input tables registered as
views under their own names, what the matching job in
:mod:`subweek.plans.recharge` returns for its default parameters.  The tests
run both and compare.  Cutoff parameters are baked in as literals by the
builder functions.
"""

from __future__ import annotations

import datetime as dt

from subweek.plans.common import DEFAULT_CUTOFF, LAST_WEEK, RECHARGE_BACKFILL_FIRST

WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Top-ups kept by staging: first copy of each event_id, clean keys, positive amount.
KEPT_TOPUPS_SQL = """
SELECT event_id, market_id, msisdn, event_ts, amount, delivery_date,
       CAST(event_ts AS DATE) AS activity_date
FROM (
    SELECT event_id, market_id, NULLIF(trim(msisdn), '') AS msisdn, event_ts, amount,
           delivery_date
    FROM topup_events
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_date) = 1
) f
WHERE market_id IN (SELECT market_id FROM markets)
  AND msisdn IS NOT NULL AND event_ts IS NOT NULL
  AND amount IS NOT NULL AND amount > 0
"""


def daily_from_kept(kept_sql: str) -> str:
    """Daily recharge rows from a query of kept top-ups."""
    return f"""
SELECT market_id, msisdn,
       CAST(activity_date + CAST(7 - isodow(activity_date) AS INTEGER) AS DATE) AS week_end,
       CAST(isodow(activity_date) AS INTEGER) AS weekday,
       activity_date,
       CAST(count(*) AS BIGINT) AS qty,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM ({kept_sql}) k
GROUP BY market_id, msisdn, activity_date
"""


STAGE_RECHARGES_SQL = daily_from_kept(KEPT_TOPUPS_SQL)


def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def lookback_sql(cutoff: dt.date = DEFAULT_CUTOFF, daily_sql: str = STAGE_RECHARGES_SQL) -> str:
    """Daily rows of the cutoff's twelve weeks with ``cutoff`` and ``band``."""
    w = _d(cutoff)
    return f"""
SELECT market_id, msisdn, week_end, weekday, activity_date, qty, amount,
       {w} AS cutoff,
       CASE WHEN week_end >= {w} - 21 THEN 'X1'
            WHEN week_end >= {w} - 49 THEN 'X2'
            ELSE 'X3' END AS band
FROM ({daily_sql}) d
WHERE week_end BETWEEN {w} - 77 AND {w}
"""


def _week_totals() -> list[str]:
    cur = "wb = 0"
    return [
        f"CAST(sum(CASE WHEN {cur} THEN qty END) AS BIGINT) AS rech_qty",
        f"CAST(sum(CASE WHEN {cur} THEN amount END) AS DECIMAL(18,2)) AS rech_amount",
        f"avg(CASE WHEN {cur} THEN qty END) AS rech_avg_qty",
        f"CAST(sum(CASE WHEN {cur} THEN amount END) AS DOUBLE)"
        f" / NULLIF(count(CASE WHEN {cur} THEN amount END), 0) AS rech_avg_amount",
    ]


def _weekdays() -> list[str]:
    qty = [
        f"CAST(sum(CASE WHEN wb = 0 AND weekday = {i} THEN qty ELSE 0 END) AS BIGINT) AS rech_qty_{n}"
        for i, n in enumerate(WEEKDAY_NAMES, start=1)
    ]
    amount = [
        f"CAST(sum(CASE WHEN wb = 0 AND weekday = {i} THEN amount ELSE 0 END) AS DECIMAL(18,2))"
        f" AS rech_amount_{n}"
        for i, n in enumerate(WEEKDAY_NAMES, start=1)
    ]
    return qty + amount


def _bands(averages: bool = True, tickets: bool = True) -> list[str]:
    out = []
    for i, (lo, hi) in enumerate(((0, 3), (4, 7), (8, 11)), start=1):
        cond = f"wb BETWEEN {lo} AND {hi}"
        if averages:
            out.append(f"avg(CASE WHEN {cond} THEN qty END) AS rech_avg_qty_x{i}")
            out.append(
                f"CAST(sum(CASE WHEN {cond} THEN amount END) AS DOUBLE)"
                f" / NULLIF(count(CASE WHEN {cond} THEN amount END), 0) AS rech_avg_amount_x{i}"
            )
        if tickets:
            out.append(
                f"avg(CASE WHEN {cond} THEN CAST(amount AS DOUBLE) / NULLIF(qty, 0) END)"
                f" AS rech_ticket_x{i}"
            )
    return out


def _features(columns: list[str], cutoff: dt.date, daily_sql: str, keys=("market_id", "msisdn")) -> str:
    w = _d(cutoff)
    head = [k for k in keys if k != "msisdn"] + [f"{w} AS week_end", "msisdn"]
    cols = ",\n       ".join(head + columns)
    return f"""
SELECT {cols}
FROM (
    SELECT *, CAST(date_diff('day', week_end, {w}) / 7 AS INTEGER) AS wb
    FROM ({daily_sql}) d
    WHERE week_end BETWEEN {w} - 77 AND {w}
) lb
GROUP BY {", ".join(keys)}
"""


ALL_FEATURES = _week_totals() + _weekdays() + ["max(activity_date) AS rech_last_date"] + _bands()


def recharge_features_sql(cutoff: dt.date = DEFAULT_CUTOFF, daily_sql: str = STAGE_RECHARGES_SQL) -> str:
    """The 28 recharge features of one cutoff."""
    return _features(ALL_FEATURES, cutoff, daily_sql)


def recharge_features_single_sql(cutoff: dt.date = DEFAULT_CUTOFF, market_id: int = 1) -> str:
    """The 28 features of one market, keyed by msisdn alone."""
    daily = f"SELECT * FROM ({STAGE_RECHARGES_SQL}) s WHERE market_id = {market_id}"
    return _features(ALL_FEATURES, cutoff, daily, keys=("msisdn",))


def recharge_backfill_sql(first: dt.date = RECHARGE_BACKFILL_FIRST, last: dt.date = LAST_WEEK) -> str:
    """The features of every Sunday in [first, last], one block per cutoff."""
    parts = []
    day = first
    while day <= last:
        parts.append(recharge_features_sql(day))
        day += dt.timedelta(days=7)
    return "\nUNION ALL\n".join(parts)


def as_built_sql(cutoff: dt.date = DEFAULT_CUTOFF, lag_days: int = 2) -> str:
    """Features from the top-ups first delivered by cutoff + lag only."""
    limit = _d(cutoff + dt.timedelta(days=lag_days))
    kept = f"SELECT * FROM ({KEPT_TOPUPS_SQL}) k WHERE delivery_date <= {limit}"
    return recharge_features_sql(cutoff, daily_from_kept(kept))


LOOKBACK_FACTS_SQL = lookback_sql()
RECHARGE_FEATURES_SQL = recharge_features_sql()
RECHARGE_WEEK_TOTALS_SQL = _features(_week_totals(), DEFAULT_CUTOFF, STAGE_RECHARGES_SQL)
RECHARGE_WEEKDAY_PROFILE_SQL = _features(_weekdays(), DEFAULT_CUTOFF, STAGE_RECHARGES_SQL)
RECHARGE_LAST_DATE_SQL = _features(
    ["max(activity_date) AS rech_last_date"], DEFAULT_CUTOFF, STAGE_RECHARGES_SQL
)
RECHARGE_BAND_AVERAGES_SQL = _features(_bands(tickets=False), DEFAULT_CUTOFF, STAGE_RECHARGES_SQL)
RECHARGE_BAND_TICKET_SQL = _features(_bands(averages=False), DEFAULT_CUTOFF, STAGE_RECHARGES_SQL)
RECHARGE_FEATURES_SINGLE_SQL = recharge_features_single_sql()
RECHARGE_BACKFILL_SQL = recharge_backfill_sql()
RECHARGE_FEATURES_AS_BUILT_SQL = as_built_sql()
