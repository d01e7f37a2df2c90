"""Reference SQL (DuckDB dialect) for :mod:`subweek.plans.quality`."""

from __future__ import annotations


def _replays(table: str) -> str:
    return f"""
SELECT event_id, delivery_date, first_delivery_date, copies,
       CAST(CASE WHEN delivery_date > first_delivery_date THEN copies ELSE copies - 1 END AS BIGINT)
           AS dropped
FROM (
    SELECT event_id, delivery_date, CAST(count(*) AS BIGINT) AS copies,
           min(delivery_date) OVER (PARTITION BY event_id) AS first_delivery_date
    FROM {table} WHERE event_id IS NOT NULL
    GROUP BY event_id, delivery_date
) t
WHERE delivery_date > first_delivery_date OR copies > 1
"""


DROP_REPLAYED_EVENTS_SQL = _replays("topup_events")

# Feed name -> (table, condition of a bad measure).
_FEEDS = {
    "topup": ("topup_events", "amount IS NULL OR amount <= 0"),
    "pack": ("pack_purchases", "amount IS NULL OR amount < 0"),
    "adjustment": ("adjustment_events", "amount IS NULL"),
    "low_balance": ("low_balance_events", "balance IS NULL"),
}


def _quality(feed: str) -> str:
    table, bad = _FEEDS[feed]
    return f"""
SELECT '{feed}' AS feed, c.delivery_date, c.rows,
       CAST(coalesce(r.repeat_rows, 0) AS BIGINT) AS repeat_rows,
       c.null_key_rows, c.unknown_market_rows, c.late_rows, c.bad_amount_rows
FROM (
    SELECT delivery_date, CAST(count(*) AS BIGINT) AS rows,
           CAST(sum(CASE WHEN market_id IS NULL OR NULLIF(trim(msisdn), '') IS NULL
                          OR event_ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_key_rows,
           CAST(sum(CASE WHEN market_id IS NOT NULL
                          AND market_id NOT IN (SELECT market_id FROM markets)
                         THEN 1 ELSE 0 END) AS BIGINT) AS unknown_market_rows,
           CAST(sum(CASE WHEN event_ts IS NOT NULL
                          AND delivery_date > CAST(event_ts AS DATE) + 1
                         THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
           CAST(sum(CASE WHEN {bad} THEN 1 ELSE 0 END) AS BIGINT) AS bad_amount_rows
    FROM {table} GROUP BY delivery_date
) c
LEFT JOIN (
    SELECT delivery_date, sum(dropped) AS repeat_rows FROM ({_replays(table)}) x GROUP BY delivery_date
) r USING (delivery_date)
"""


FEED_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality(f) for f in _FEEDS)

_TOPUP_REASON = """
CASE WHEN market_id IS NULL THEN 'NULL_MARKET'
     WHEN market_id NOT IN (SELECT market_id FROM markets) THEN 'UNKNOWN_MARKET'
     WHEN NULLIF(trim(msisdn), '') IS NULL THEN 'NULL_MSISDN'
     WHEN event_ts IS NULL THEN 'NULL_TS'
     WHEN amount IS NULL THEN 'NULL_AMOUNT'
     WHEN amount <= 0 THEN 'NON_POSITIVE_AMOUNT' END
"""

_PACK_REASON = """
CASE WHEN market_id IS NULL THEN 'NULL_MARKET'
     WHEN market_id NOT IN (SELECT market_id FROM markets) THEN 'UNKNOWN_MARKET'
     WHEN NULLIF(trim(msisdn), '') IS NULL THEN 'NULL_MSISDN'
     WHEN event_ts IS NULL THEN 'NULL_TS'
     WHEN qty IS NULL THEN 'NULL_QTY'
     WHEN qty < 1 THEN 'NON_POSITIVE_QTY'
     WHEN amount IS NULL THEN 'NULL_AMOUNT'
     WHEN amount < 0 THEN 'NEGATIVE_AMOUNT' END
"""


def _rejects(feed: str, table: str, reason: str) -> str:
    return f"""
SELECT '{feed}' AS feed, event_id, delivery_date, reason FROM (
    SELECT event_id, delivery_date, {reason} AS reason
    FROM {table}
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_date) = 1
) t WHERE reason IS NOT NULL
"""


FEED_REJECTS_SQL = (
    _rejects("topup", "topup_events", _TOPUP_REASON)
    + "\nUNION ALL\n"
    + _rejects("pack", "pack_purchases", _PACK_REASON)
)

SNAPSHOT_REJECTS_SQL = """
WITH s AS (
    SELECT snapshot_date, market_id, NULLIF(trim(msisdn), '') AS msisdn,
           upper(trim(status)) AS status, balance, plan_code, activation_date
    FROM subscriber_snapshots),
g AS (
    SELECT snapshot_date, market_id, msisdn, CAST(count(*) AS BIGINT) AS rows,
           count(DISTINCT coalesce(status, '<null>') || '|' || coalesce(CAST(balance AS VARCHAR), '<null>')
                 || '|' || coalesce(plan_code, '<null>') || '|'
                 || coalesce(CAST(activation_date AS VARCHAR), '<null>')) AS variants,
           bool_or(status IS NULL OR status NOT IN ('ACTIVE', 'SUSPENDED', 'INACTIVE', 'TERMINATED'))
               AS bad_status
    FROM s GROUP BY snapshot_date, market_id, msisdn)
SELECT snapshot_date, market_id, msisdn, reason, rows FROM (
    SELECT *, CASE WHEN market_id IS NULL OR msisdn IS NULL THEN 'NULL_KEY'
                   WHEN market_id NOT IN (SELECT market_id FROM markets) THEN 'UNKNOWN_MARKET'
                   WHEN variants > 1 THEN 'CONFLICT'
                   WHEN bad_status THEN 'BAD_STATUS' END AS reason
    FROM g) t
WHERE reason IS NOT NULL
"""
