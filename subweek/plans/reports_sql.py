"""Reference SQL (DuckDB dialect) for :mod:`subweek.plans.reports`."""

from __future__ import annotations

import datetime as dt

from subweek.plans import packs_sql, population_sql, recharge_sql
from subweek.plans.common import DEFAULT_CUTOFF, FIRST_WEEK, LAST_WEEK, RECHARGE_BACKFILL_FIRST
from subweek.schemas import PACK_FEATURES, RECHARGE_FEATURES


def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def _weeks(first: dt.date, last: dt.date) -> str:
    return (
        f"SELECT CAST(d AS DATE) AS week_end FROM generate_series({_d(first)}, {_d(last)}, "
        "INTERVAL 7 DAY) t(d)"
    )


STAGED_R = recharge_sql.STAGE_RECHARGES_SQL
STAGED_P = packs_sql.STAGE_PACKS_SQL

MARKET_WEEK_KPIS_SQL = f"""
WITH r AS (
    SELECT market_id, week_end, count(DISTINCT msisdn) AS rechargers,
           sum(qty) AS recharge_events, sum(amount) AS recharge_amount
    FROM ({STAGED_R}) s GROUP BY market_id, week_end),
p AS (
    SELECT market_id, week_end, count(DISTINCT msisdn) AS pack_buyers, sum(amount) AS pack_amount
    FROM ({STAGED_P}) s GROUP BY market_id, week_end),
grid AS (SELECT m.market_id, w.week_end FROM markets m, ({_weeks(FIRST_WEEK, LAST_WEEK)}) w)
SELECT g.market_id, g.week_end,
       CAST(coalesce(r.rechargers, 0) AS BIGINT) AS rechargers,
       CAST(coalesce(r.recharge_events, 0) AS BIGINT) AS recharge_events,
       CAST(coalesce(r.recharge_amount, 0) AS DECIMAL(18,2)) AS recharge_amount,
       CAST(coalesce(p.pack_buyers, 0) AS BIGINT) AS pack_buyers,
       CAST(coalesce(p.pack_amount, 0) AS DECIMAL(18,2)) AS pack_amount
FROM grid g
LEFT JOIN r ON r.market_id = g.market_id AND r.week_end = g.week_end
LEFT JOIN p ON p.market_id = g.market_id AND p.week_end = g.week_end
"""

HEAVY_RECHARGER_TOPK_SQL = f"""
SELECT market_id, {_d(DEFAULT_CUTOFF)} AS week_end, CAST(rnk AS INTEGER) AS rank, msisdn, amount, qty
FROM (
    SELECT market_id, msisdn,
           CAST(sum(amount) AS DECIMAL(18,2)) AS amount, CAST(sum(qty) AS BIGINT) AS qty,
           row_number() OVER (PARTITION BY market_id
                              ORDER BY sum(amount) DESC, sum(qty) DESC, msisdn ASC) AS rnk
    FROM ({STAGED_R}) s
    WHERE week_end = {_d(DEFAULT_CUTOFF)}
    GROUP BY market_id, msisdn
) t
WHERE rnk <= 10
"""

LATE_ARRIVAL_WEEKS_SQL = f"""
WITH k AS (
    SELECT *, CAST(activity_date + CAST(7 - isodow(activity_date) AS INTEGER) AS DATE) AS week_end
    FROM ({recharge_sql.KEPT_TOPUPS_SQL}) k),
w AS (
    SELECT week_end, count(*) AS events,
           sum(CASE WHEN delivery_date > week_end + 2 THEN 1 ELSE 0 END) AS late_events,
           count(DISTINCT CASE WHEN delivery_date > week_end + 2
                               THEN CAST(market_id AS VARCHAR) || '|' || msisdn END) AS late_subscribers,
           max(delivery_date) AS last_delivery_date
    FROM k GROUP BY week_end)
SELECT g.week_end,
       CAST(coalesce(w.events, 0) AS BIGINT) AS events,
       CAST(coalesce(w.late_events, 0) AS BIGINT) AS late_events,
       CAST(coalesce(w.late_subscribers, 0) AS BIGINT) AS late_subscribers,
       CASE WHEN coalesce(w.events, 0) > 0 THEN CAST(w.late_events AS DOUBLE) / w.events END AS late_share,
       w.last_delivery_date
FROM ({_weeks(FIRST_WEEK, LAST_WEEK)}) g LEFT JOIN w USING (week_end)
"""


def _rebuild_week(w: dt.date) -> str:
    limit = _d(w + dt.timedelta(days=2))
    kept = f"SELECT * FROM ({recharge_sql.KEPT_TOPUPS_SQL}) k WHERE delivery_date <= {limit}"
    on_time = recharge_sql.recharge_features_sql(w, recharge_sql.daily_from_kept(kept))
    rebuilt = recharge_sql.recharge_features_sql(w)
    differs = " OR ".join(
        f"(r.{c} IS DISTINCT FROM o.{c} AND NOT (r.{c} IS NOT NULL AND o.{c} IS NOT NULL"
        f" AND abs(CAST(r.{c} AS DOUBLE) - CAST(o.{c} AS DOUBLE))"
        f" <= 1e-9 * greatest(1, abs(CAST(r.{c} AS DOUBLE)))))"
        if c.startswith(("rech_avg", "rech_ticket"))
        else f"r.{c} IS DISTINCT FROM o.{c}"
        for c in RECHARGE_FEATURES
    )
    return f"""
SELECT r.week_end, r.market_id, r.msisdn,
       CASE WHEN o.msisdn IS NULL THEN 'NEW' ELSE 'CHANGED' END AS change
FROM ({rebuilt}) r
LEFT JOIN ({on_time}) o ON o.market_id = r.market_id AND o.msisdn = r.msisdn
WHERE o.msisdn IS NULL OR {differs}
"""


def late_data_rebuild_sql(first: dt.date = RECHARGE_BACKFILL_FIRST, last: dt.date = LAST_WEEK) -> str:
    parts, day = [], first
    while day <= last:
        parts.append(_rebuild_week(day))
        day += dt.timedelta(days=7)
    return "\nUNION ALL\n".join(parts)


LATE_DATA_REBUILD_SQL = late_data_rebuild_sql()


def trend_sql(after: dt.date, through: dt.date, suffix: str) -> str:
    def weekly(staged: str) -> str:
        return (
            f"SELECT market_id, msisdn, week_end, sum(qty) AS qty, sum(amount) AS amount "
            f"FROM ({staged}) s WHERE week_end > {_d(after)} AND week_end <= {_d(through)} "
            "GROUP BY market_id, msisdn, week_end"
        )

    def measures(kind: str) -> str:
        return (
            f"CAST(sum(CASE WHEN kind = '{kind}' THEN qty END) AS BIGINT) AS {kind}_qty_{suffix}, "
            f"CAST(sum(CASE WHEN kind = '{kind}' THEN amount END) AS DECIMAL(18,2)) AS {kind}_amount_{suffix}, "
            f"CAST(count(CASE WHEN kind = '{kind}' THEN 1 END) AS INTEGER) AS {kind}_weeks_{suffix}"
        )

    return f"""
SELECT market_id, {_d(through)} AS week_end, msisdn, {measures('rech')}, {measures('pack')}
FROM (SELECT *, 'rech' AS kind FROM ({weekly(STAGED_R)}) r
      UNION ALL
      SELECT *, 'pack' AS kind FROM ({weekly(STAGED_P)}) p) u
GROUP BY market_id, msisdn
"""


TREND_12W_SQL = trend_sql(DEFAULT_CUTOFF - dt.timedelta(days=84), DEFAULT_CUTOFF, "12w")
TREND_4W_SQL = trend_sql(DEFAULT_CUTOFF - dt.timedelta(days=28), DEFAULT_CUTOFF, "4w")

_FEATURE_COLS = ", ".join(
    [f"r.{c}" for c in RECHARGE_FEATURES] + [f"p.{c}" for c in PACK_FEATURES]
)

MODEL_ABT_SQL = f"""
SELECT a.market_id, a.week_end, a.msisdn, {_FEATURE_COLS}
FROM ({population_sql.ACTIVE_POPULATION_SQL}) a
LEFT JOIN ({recharge_sql.RECHARGE_FEATURES_SQL}) r ON r.market_id = a.market_id AND r.msisdn = a.msisdn
LEFT JOIN ({packs_sql.PACK_FEATURES_SQL}) p ON p.market_id = a.market_id AND p.msisdn = a.msisdn
"""

NO_RECHARGE_4W_LABEL_SQL = f"""
SELECT a.market_id, a.msisdn, a.week_end,
       CAST(CASE WHEN r.msisdn IS NULL THEN 1 ELSE 0 END AS INTEGER) AS no_recharge_4w
FROM ({population_sql.ACTIVE_POPULATION_SQL}) a
LEFT JOIN (
    SELECT DISTINCT market_id, msisdn FROM ({STAGED_R}) s
    WHERE activity_date BETWEEN {_d(DEFAULT_CUTOFF)} + 1 AND {_d(DEFAULT_CUTOFF)} + 28
) r ON r.market_id = a.market_id AND r.msisdn = a.msisdn
"""
