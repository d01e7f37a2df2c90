"""Reference SQL (DuckDB dialect) for the history jobs."""

from __future__ import annotations

from subweek.plans.recharge_sql import KEPT_TOPUPS_SQL
from subweek.plans.reports_sql import STAGED_P, STAGED_R

RECHARGE_LAPSES_SQL = f"""
SELECT a.market_id, a.msisdn, a.activity_date AS last_date, min(b.activity_date) AS return_date,
       CAST(coalesce(min(b.activity_date) - 1, DATE '2024-06-30') - a.activity_date AS INTEGER) AS idle_days
FROM ({STAGED_R}) a
LEFT JOIN ({STAGED_R}) b ON b.market_id = a.market_id AND b.msisdn = a.msisdn
     AND b.activity_date > a.activity_date AND b.activity_date <= DATE '2024-06-30'
WHERE a.activity_date + 28 <= DATE '2024-06-30'
GROUP BY a.market_id, a.msisdn, a.activity_date
HAVING min(b.activity_date) IS NULL OR min(b.activity_date) > a.activity_date + 28
"""

SUBSCRIBER_STATUS_HISTORY_SQL = """
WITH s AS (SELECT * FROM subscriber_snapshots UNION ALL BY NAME SELECT * FROM snapshot_archive),
d AS (
    SELECT market_id, trim(msisdn) AS msisdn, snapshot_date, max(upper(trim(status))) AS status
    FROM s WHERE market_id IS NOT NULL AND trim(msisdn) <> '' AND trim(status) <> ''
    GROUP BY ALL HAVING count(DISTINCT upper(trim(status))) = 1),
g AS (
    SELECT *, row_number() OVER (PARTITION BY market_id, msisdn ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY market_id, msisdn, status ORDER BY snapshot_date) AS island
    FROM d),
p AS (SELECT market_id, msisdn, status, island, min(snapshot_date) AS valid_from FROM g GROUP BY ALL)
SELECT market_id, msisdn, status, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY market_id, msisdn ORDER BY valid_from) - 1 AS DATE) AS valid_to
FROM p
"""

LOW_BALANCE_RESPONSE_SQL = f"""
WITH f AS (
    SELECT * FROM low_balance_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_date) = 1),
n AS (
    SELECT event_id, market_id, trim(msisdn) AS msisdn, event_ts, nullif(upper(trim(notify_channel)), '') AS notify_channel
    FROM f WHERE market_id IN (SELECT market_id FROM markets) AND trim(msisdn) <> '' AND event_ts IS NOT NULL),
a AS (
    SELECT n.event_id, min(k.event_ts) AS answer
    FROM n JOIN ({KEPT_TOPUPS_SQL}) k ON k.market_id = n.market_id AND k.msisdn = n.msisdn
         AND k.event_ts >= n.event_ts AND k.event_ts <= n.event_ts + INTERVAL 24 HOUR
    GROUP BY n.event_id)
SELECT market_id, CAST(CAST(event_ts AS DATE) + CAST(7 - isodow(event_ts) AS INTEGER) AS DATE) AS week_end, notify_channel,
       count(*) AS notices, count(answer) AS answered, avg(date_diff('microsecond', event_ts, answer) / 3.6e9) AS avg_hours
FROM n LEFT JOIN a USING (event_id)
GROUP BY ALL
"""


def _trend(name: str, weeks: int) -> str:
    def side(daily: str) -> str:
        return f"""
SELECT c.week_end, d.market_id, d.msisdn, CAST(sum(qty) AS BIGINT) AS qty,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount, count(DISTINCT d.week_end) AS weeks
FROM cutoffs c JOIN ({daily}) d ON d.week_end <= c.week_end AND d.week_end > c.week_end - {7 * weeks}
GROUP BY ALL"""

    return f"""
SELECT '{name}' AS trend, market_id, msisdn, week_end, r.qty AS rech_qty, r.amount AS rech_amount,
       CAST(coalesce(r.weeks, 0) AS INTEGER) AS rech_weeks, p.qty AS pack_qty, p.amount AS pack_amount,
       CAST(coalesce(p.weeks, 0) AS INTEGER) AS pack_weeks
FROM ({side(STAGED_R)}) r FULL JOIN ({side(STAGED_P)}) p USING (week_end, market_id, msisdn)"""


TREND_HISTORY_SQL = f"""
WITH cutoffs AS (
    SELECT DISTINCT CAST(try_strptime(trim(process_key), '%Y%m%d') AS DATE) AS week_end
    FROM process_tokens
    WHERE token = 'ABTSEM' AND regexp_full_match(trim(process_key), '[0-9]{{8}}')
      AND isodow(try_strptime(trim(process_key), '%Y%m%d')) = 7)
{_trend('12w', 12)} UNION ALL {_trend('4w', 4)}
"""
