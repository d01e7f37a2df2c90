"""Reference SQL (DuckDB dialect) for :mod:`subweek.plans.weekly`.

A build's result is the row count of each table it writes; each count is
stated through the SQL of the query that defines that table.
"""

from __future__ import annotations

import datetime as dt

from subweek.plans import packs_sql, population_sql, recharge_sql
from subweek.plans.common import DEFAULT_CUTOFF, LAST_WEEK, SNAPSHOT_FIRST_WEEK


def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def _population(w: dt.date, market_id: int | None) -> str:
    where = f" AND market_id = {market_id}" if market_id is not None else ""
    return f"SELECT * FROM ({population_sql.ACTIVE_BY_WEEK_SQL}) a WHERE week_end = {_d(w)}{where}"


def _counts(w: dt.date, market_id: int | None = None) -> str:
    m = f" AND market_id = {market_id}" if market_id is not None else ""
    rf = (
        recharge_sql.recharge_features_sql(w)
        if market_id is None
        else recharge_sql.recharge_features_single_sql(w, market_id)
    )
    pf = (
        packs_sql.by_subscriber_sql(
            packs_sql.totals_columns() + packs_sql.cell_columns() + packs_sql.LAST_DATE, [w]
        )
        if market_id is None
        else packs_sql.by_subscriber_sql(
            packs_sql.totals_columns() + packs_sql.cell_columns() + packs_sql.LAST_DATE,
            [w],
            keys=("msisdn",),
            where=f"WHERE market_id = {market_id}",
        )
    )
    parts = [
        ("calendar", "SELECT 1"),
        ("population", _population(w, market_id)),
        (
            "recharge_daily",
            f"SELECT * FROM ({recharge_sql.STAGE_RECHARGES_SQL}) s "
            f"WHERE week_end BETWEEN {_d(w)} - 77 AND {_d(w)}{m}",
        ),
        ("recharge_features", rf),
        ("pack_daily", f"SELECT * FROM ({packs_sql.STAGE_PACKS_SQL}) s WHERE week_end = {_d(w)}{m}"),
        ("pack_features", pf),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, {_d(w)} AS week_end, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) t"
        for name, sql in parts
    )


WEEKLY_BUILD_MULTI_SQL = _counts(DEFAULT_CUTOFF)
WEEKLY_BUILD_SINGLE_SQL = _counts(DEFAULT_CUTOFF, market_id=1)


def _backfill(first: dt.date, last: dt.date) -> str:
    parts, day = [], first
    while day <= last:
        parts.append(_counts(day))
        day += dt.timedelta(days=7)
    return "\nUNION ALL\n".join(parts)


WEEKLY_BACKFILL_SQL = _backfill(SNAPSHOT_FIRST_WEEK, LAST_WEEK)

# Four weeks of features; 2024-05-12 emptied, 2024-05-26 reduced to market 1.
REPLACE_WEEK_SLICE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT * FROM ({recharge_sql.recharge_features_sql(dt.date(2024, 5, 5))}) a",
        f"SELECT * FROM ({recharge_sql.recharge_features_sql(dt.date(2024, 5, 19))}) b",
        f"SELECT * FROM ({recharge_sql.recharge_features_sql(dt.date(2024, 5, 26))}) c WHERE market_id = 1",
    ]
)

WEEKLY_LAUNCHER_SQL = f"""
SELECT 'build' AS stage, {_d(DEFAULT_CUTOFF)} AS week_end, 'OK' AS status,
       CAST(count(*) AS BIGINT) AS rows FROM ({recharge_sql.RECHARGE_FEATURES_SQL}) a
UNION ALL
SELECT 'trend_12w', {_d(DEFAULT_CUTOFF)}, 'OK', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT market_id, msisdn FROM (
        SELECT market_id, msisdn FROM ({recharge_sql.STAGE_RECHARGES_SQL}) r
        WHERE week_end BETWEEN {_d(DEFAULT_CUTOFF)} - 77 AND {_d(DEFAULT_CUTOFF)}
        UNION ALL
        SELECT market_id, msisdn FROM ({packs_sql.STAGE_PACKS_SQL}) p
        WHERE week_end BETWEEN {_d(DEFAULT_CUTOFF)} - 77 AND {_d(DEFAULT_CUTOFF)}) u) b
UNION ALL
SELECT 'trend_4w', {_d(DEFAULT_CUTOFF)}, 'OK', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT market_id, msisdn FROM (
        SELECT market_id, msisdn FROM ({recharge_sql.STAGE_RECHARGES_SQL}) r
        WHERE week_end BETWEEN {_d(DEFAULT_CUTOFF)} - 21 AND {_d(DEFAULT_CUTOFF)}
        UNION ALL
        SELECT market_id, msisdn FROM ({packs_sql.STAGE_PACKS_SQL}) p
        WHERE week_end BETWEEN {_d(DEFAULT_CUTOFF)} - 21 AND {_d(DEFAULT_CUTOFF)}) u) c
"""
