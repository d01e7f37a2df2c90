"""Reference SQL (DuckDB dialect) for the jobs about single lines and late arrivals."""

from __future__ import annotations

from subweek.plans.histories_sql import SUBSCRIBER_STATUS_HISTORY_SQL
from subweek.plans.recharge_sql import KEPT_TOPUPS_SQL
from subweek.plans.reports_sql import STAGED_P, STAGED_R

_SNAPSHOTS = "(SELECT * FROM subscriber_snapshots UNION ALL BY NAME SELECT * FROM snapshot_archive)"

RECHARGE_RETURN_CURVE_SQL = f"""
WITH p AS (
    SELECT market_id, activity_date, lead(activity_date) OVER (PARTITION BY market_id, msisdn ORDER BY activity_date) AS back
    FROM ({STAGED_R}) r WHERE activity_date <= DATE '2024-06-30'),
l AS (SELECT market_id, coalesce(back, DATE '2024-06-30') - activity_date AS days, back IS NOT NULL AS closed FROM p),
n AS (SELECT market_id, CAST(unnest(range(1, max(days) + 1)) AS INTEGER) AS idle_days FROM l GROUP BY market_id),
c AS (
    SELECT n.market_id, idle_days, count(*) AS at_risk, count(*) FILTER (closed AND days = idle_days) AS returns
    FROM n JOIN l ON l.market_id = n.market_id AND l.days >= n.idle_days GROUP BY ALL),
s AS (
    SELECT a.market_id, a.idle_days, a.at_risk, a.returns, product(1 - b.returns / b.at_risk) AS still_idle
    FROM c a JOIN c b ON b.market_id = a.market_id AND b.idle_days <= a.idle_days GROUP BY ALL)
SELECT a.*, 1 - b.still_idle / a.still_idle AS return_28d
FROM s a LEFT JOIN s b ON b.market_id = a.market_id AND b.idle_days = a.idle_days + 28
"""

TOPUP_LINE_STATUS_SQL = f"""
SELECT event_id, k.market_id, k.msisdn, event_ts, amount, arg_max(status, valid_from) AS status, max(valid_from) AS status_since
FROM ({KEPT_TOPUPS_SQL}) k LEFT JOIN ({SUBSCRIBER_STATUS_HISTORY_SQL}) h
     ON h.market_id = k.market_id AND h.msisdn = k.msisdn AND h.valid_from < k.activity_date
GROUP BY event_id, k.market_id, k.msisdn, event_ts, amount
"""


def _money(table: str) -> str:
    return f"""
SELECT market_id, trim(msisdn) AS msisdn, CAST(event_ts AS DATE) AS day, amount FROM {table}
WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_date) = 1"""


def _credited(name: str) -> str:
    return f"""
CAST(coalesce((SELECT sum(amount) FROM {name} e WHERE e.market_id = s.market_id AND e.msisdn = s.msisdn
      AND e.day > s.from_date AND e.day <= s.to_date), 0) AS DECIMAL(18,2)) AS {name}"""


BALANCE_RECONCILIATION_SQL = f"""
WITH topups AS ({_money('topup_events')}), adjustments AS ({_money('adjustment_events')}),
c AS (
    SELECT market_id, trim(msisdn) AS msisdn, snapshot_date, min(balance) AS balance FROM {_SNAPSHOTS} x
    WHERE market_id IS NOT NULL AND trim(msisdn) <> '' GROUP BY ALL HAVING count(DISTINCT balance) = 1),
s AS (
    SELECT market_id, msisdn, snapshot_date AS from_date, lead(snapshot_date) OVER o AS to_date,
           balance AS opening, lead(balance) OVER o AS closing
    FROM c WINDOW o AS (PARTITION BY market_id, msisdn ORDER BY snapshot_date)),
t AS (SELECT *, {_credited('topups')}, {_credited('adjustments')} FROM s WHERE to_date IS NOT NULL)
SELECT market_id, msisdn, from_date, to_date, opening, topups, adjustments, closing,
       CAST(opening + topups + adjustments - closing AS DECIMAL(18,2)) AS spent
FROM t
"""

ACTIVATION_RETENTION_SQL = f"""
WITH a AS (
    SELECT market_id, trim(msisdn) AS msisdn, min(activation_date) AS day FROM {_SNAPSHOTS} x
    WHERE market_id IN (SELECT market_id FROM markets) AND trim(msisdn) <> '' GROUP BY ALL),
l AS (
    SELECT market_id, msisdn, CAST(day + CAST(7 - isodow(day) AS INTEGER) AS DATE) AS cohort_week
    FROM a WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
g AS (
    SELECT *, CAST(unnest(range(0, (DATE '2024-06-30' - cohort_week) // 7 + 1)) AS INTEGER) AS weeks_since
    FROM (SELECT market_id, cohort_week, count(*) AS subscribers FROM l GROUP BY ALL) c),
r AS (
    SELECT l.market_id, cohort_week, (week_end - cohort_week) // 7 AS weeks_since, count(DISTINCT l.msisdn) AS rechargers, sum(amount) AS amount
    FROM l JOIN ({STAGED_R}) s ON s.market_id = l.market_id AND s.msisdn = l.msisdn AND week_end >= cohort_week GROUP BY ALL)
SELECT market_id, cohort_week, weeks_since, subscribers, coalesce(rechargers, 0) AS rechargers,
       coalesce(rechargers, 0) / subscribers AS share, CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS amount
FROM g LEFT JOIN r USING (market_id, cohort_week, weeks_since)
"""

LATE_TOPUP_ESTIMATE_SQL = f"""
WITH e AS (
    SELECT market_id, amount, delivery_date, CAST(activity_date + CAST(7 - isodow(activity_date) AS INTEGER) AS DATE) AS week_end
    FROM ({KEPT_TOPUPS_SQL}) k WHERE delivery_date <= DATE '2024-05-28'),
w AS (
    SELECT market_id, CAST(unnest(range(DATE '2024-01-07', DATE '2024-05-27', INTERVAL 7 DAY)) AS DATE) AS week_end FROM markets),
k AS (SELECT *, unnest(range(0, (DATE '2024-05-26' - week_end) // 7 + 1)) AS age FROM w),
known AS (
    SELECT k.market_id, k.week_end, age, count(e.market_id) AS n, coalesce(sum(amount), 0) AS a
    FROM k LEFT JOIN e ON e.market_id = k.market_id AND e.week_end = k.week_end AND delivery_date <= k.week_end + 2 + 7 * CAST(age AS INTEGER)
    GROUP BY ALL),
growth AS (
    SELECT x.market_id, x.age, CASE WHEN sum(x.n) > 0 THEN sum(y.n) / sum(x.n) ELSE 1 END AS gn,
           CASE WHEN sum(x.a) > 0 THEN CAST(sum(y.a) AS DOUBLE) / CAST(sum(x.a) AS DOUBLE) ELSE 1 END AS ga
    FROM known x JOIN known y ON y.market_id = x.market_id AND y.week_end = x.week_end AND y.age = x.age + 1 GROUP BY ALL)
SELECT k.market_id, k.week_end, n AS known_events, CAST(a AS DECIMAL(18,2)) AS known_amount,
       n * coalesce(product(gn), 1) AS expected_events, CAST(a AS DOUBLE) * coalesce(product(ga), 1) AS expected_amount
FROM known k LEFT JOIN growth g ON g.market_id = k.market_id AND g.age >= k.age
WHERE k.age = (DATE '2024-05-26' - k.week_end) // 7
GROUP BY k.market_id, k.week_end, n, a
"""

PACKS_BOUGHT_TOGETHER_SQL = f"""
WITH RECURSIVE i AS (
    SELECT DISTINCT market_id, msisdn, week_end, pack_type FROM ({STAGED_P}) p WHERE pack_type IS NOT NULL),
total AS (SELECT market_id, count(DISTINCT (msisdn, week_end)) AS n FROM i GROUP BY market_id),
single AS (SELECT market_id, pack_type, count(*) / any_value(n) AS support FROM i JOIN total USING (market_id) GROUP BY ALL),
s AS (
    SELECT market_id, msisdn, week_end, [pack_type] AS pack_types FROM i
    UNION ALL
    SELECT s.market_id, s.msisdn, s.week_end, list_append(pack_types, pack_type)
    FROM s JOIN i ON i.market_id = s.market_id AND i.msisdn = s.msisdn AND i.week_end = s.week_end AND pack_type > pack_types[-1]),
c AS (
    SELECT market_id, pack_types, count(*) AS baskets, any_value(n) AS n FROM s JOIN total USING (market_id)
    WHERE len(pack_types) > 1 GROUP BY market_id, pack_types HAVING 1000 * count(*) >= any_value(n)),
t AS (SELECT *, unnest(pack_types) AS pack_type FROM c)
SELECT market_id, pack_types, baskets, baskets / n AS support, baskets / n / product(support) AS lift
FROM t JOIN single USING (market_id, pack_type) GROUP BY market_id, pack_types, baskets, n
"""
