"""Reference SQL (DuckDB dialect) for :mod:`subweek.plans.population`."""

from __future__ import annotations

from subweek.plans.common import DEFAULT_CUTOFF, LAST_WEEK, SNAPSHOT_FIRST_WEEK

_ROWS = """
SELECT market_id, NULLIF(trim(msisdn), '') AS msisdn, snapshot_date,
       upper(trim(status)) = 'ACTIVE' AS active,
       CAST(snapshot_date + CAST(7 - isodow(snapshot_date) AS INTEGER) AS DATE) AS week_end
FROM subscriber_snapshots
"""

# Active subscribers of every week in the range: the latest snapshot day of
# the week has an ACTIVE row.
ACTIVE_BY_WEEK_SQL = f"""
SELECT market_id, msisdn, week_end
FROM ({_ROWS}) r
WHERE market_id IS NOT NULL AND msisdn IS NOT NULL
GROUP BY market_id, msisdn, week_end
HAVING max(CASE WHEN active THEN snapshot_date END) = max(snapshot_date)
"""

ACTIVE_POPULATION_SQL = (
    f"SELECT * FROM ({ACTIVE_BY_WEEK_SQL}) a WHERE week_end = DATE '{DEFAULT_CUTOFF.isoformat()}'"
)

POPULATION_BACKFILL_SQL = (
    f"SELECT * FROM ({ACTIVE_BY_WEEK_SQL}) a WHERE week_end BETWEEN "
    f"DATE '{SNAPSHOT_FIRST_WEEK.isoformat()}' AND DATE '{LAST_WEEK.isoformat()}'"
)
