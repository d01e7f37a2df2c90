"""Reference SQL (DuckDB dialect) for :mod:`subweek.plans.ledger`."""

from __future__ import annotations

from subweek.plans.common import DEFAULT_CUTOFF, FIRST_WEEK, LAST_WEEK

# Ledger rows whose trimmed key is eight digits of a real yyyyMMdd date.
VALID_TOKENS_SQL = """
SELECT token, try_strptime(trim(process_key), '%Y%m%d')::DATE AS process_date
FROM process_tokens
WHERE regexp_full_match(trim(process_key), '[0-9]{8}')
  AND try_strptime(trim(process_key), '%Y%m%d') IS NOT NULL
"""

WEEK_CALENDAR_SQL = f"""
SELECT DATE '{DEFAULT_CUTOFF.isoformat()}' - 6 AS week_start,
       DATE '{DEFAULT_CUTOFF.isoformat()}' AS week_end,
       max(process_date) AS last_monthly_date,
       'VA' AS status
FROM ({VALID_TOKENS_SQL}) v
WHERE token = 'ABTMEN'
"""

CALENDAR_BACKFILL_SQL = f"""
SELECT CAST(w.week_end - 6 AS DATE) AS week_start, CAST(w.week_end AS DATE) AS week_end,
       max(m.process_date) AS last_monthly_date, 'VA' AS status
FROM (SELECT CAST(d AS DATE) AS week_end
      FROM generate_series(DATE '{FIRST_WEEK.isoformat()}', DATE '{LAST_WEEK.isoformat()}',
                           INTERVAL 7 DAY) t(d)) w
LEFT JOIN (SELECT * FROM ({VALID_TOKENS_SQL}) v WHERE token = 'ABTMEN') m
  ON m.process_date <= w.week_end
GROUP BY w.week_end
"""

LATEST_MONTHLY_TOKEN_SQL = f"""
WITH v AS ({VALID_TOKENS_SQL}),
     weeks AS (SELECT DISTINCT process_date AS week_end FROM v WHERE token = 'ABTSEM'),
     monthly AS (SELECT process_date FROM v WHERE token = 'ABTMEN')
SELECT w.week_end,
       (SELECT max(process_date) FROM monthly) AS latest_monthly,
       max(m.process_date) AS latest_monthly_as_of
FROM weeks w LEFT JOIN monthly m ON m.process_date <= w.week_end
GROUP BY w.week_end
"""

TOKEN_LEDGER_CHECK_SQL = f"""
WITH v AS (SELECT process_date FROM ({VALID_TOKENS_SQL}) t WHERE token = 'ABTSEM'),
     counts AS (SELECT process_date AS week_end, count(*) AS tokens FROM v GROUP BY 1),
     sundays AS (
        SELECT CAST(d AS DATE) AS week_end
        FROM generate_series(
            (SELECT CAST(min(process_date) + CAST(7 - isodow(min(process_date)) AS INTEGER) AS DATE) FROM v),
            (SELECT max(process_date) FROM v), INTERVAL 7 DAY) t(d)),
     allw AS (SELECT week_end FROM sundays UNION SELECT week_end FROM counts)
SELECT a.week_end, CAST(coalesce(c.tokens, 0) AS BIGINT) AS tokens,
       CASE WHEN isodow(a.week_end) <> 7 THEN 'NOT_SUNDAY'
            WHEN coalesce(c.tokens, 0) = 0 THEN 'MISSING'
            WHEN c.tokens = 1 THEN 'OK'
            ELSE 'REPEATED' END AS state
FROM allw a LEFT JOIN counts c USING (week_end)
"""


def _mark_clause(day: str) -> str:
    return f"""
SELECT 'ABTSEM', strftime(DATE '{day}', '%Y%m%d')
WHERE NOT EXISTS (SELECT 1 FROM ({VALID_TOKENS_SQL}) v
                  WHERE token = 'ABTSEM' AND process_date = DATE '{day}')
"""


# The ledger after marking 2024-06-02, 2024-03-17 and 2024-06-02 again:
# each distinct cutoff adds one row unless the ledger already holds it.
MARK_WEEK_COMPLETE_SQL = (
    "SELECT token, process_key FROM process_tokens\nUNION ALL"
    + "\nUNION ALL".join(_mark_clause(d) for d in ("2024-06-02", "2024-03-17"))
)


DATE_KEYS_SQL = """
SELECT day,
       CAST(day - CAST(isodow(day) AS INTEGER) AS DATE) AS last_sunday,
       CAST(day + CAST(7 - isodow(day) AS INTEGER) AS DATE) AS week_end,
       CAST(isodow(day) AS INTEGER) AS iso_weekday,
       strftime(day, '%Y%m%d') AS day_key,
       strftime(day, '%Y%m') AS month_key,
       strftime(day - INTERVAL 1 MONTH, '%Y%m') AS previous_month_key,
       strftime(day - 2, '%Y%m%d') AS lagged_day_key
FROM (SELECT DISTINCT CAST(event_ts AS DATE) AS day FROM topup_events WHERE event_ts IS NOT NULL) d
"""
