"""Reference SQL (DuckDB dialect) for the pack jobs in :mod:`subweek.plans.packs`."""

from __future__ import annotations

import datetime as dt

from subweek.plans.common import DEFAULT_CUTOFF, FIRST_WEEK, LAST_WEEK

# Pack purchases kept by staging: first copy per event_id, type normalised.
KEPT_PACKS_SQL = """
SELECT event_id, market_id, msisdn, event_ts, pack_type, qty, amount, delivery_date,
       CAST(event_ts AS DATE) AS activity_date
FROM (
    SELECT event_id, market_id, NULLIF(trim(msisdn), '') AS msisdn, event_ts,
           NULLIF(upper(trim(pack_type)), '') AS pack_type, qty, amount, delivery_date
    FROM pack_purchases
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_date) = 1
) f
WHERE market_id IN (SELECT market_id FROM markets)
  AND msisdn IS NOT NULL AND event_ts IS NOT NULL
  AND qty IS NOT NULL AND qty >= 1
  AND amount IS NOT NULL AND amount >= 0
"""

STAGE_PACKS_SQL = f"""
SELECT market_id, msisdn,
       CAST(activity_date + CAST(7 - isodow(activity_date) AS INTEGER) AS DATE) AS week_end,
       activity_date, pack_type,
       CAST(sum(qty) AS BIGINT) AS qty,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM ({KEPT_PACKS_SQL}) k
GROUP BY market_id, msisdn, activity_date, pack_type
"""

LISTED = ("DATA", "VOICE", "VOICEDATA", "VOICESMSDATA")


def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def _week_filter(weeks: list[dt.date]) -> str:
    return "week_end IN (" + ", ".join(_d(w) for w in weeks) + ")"


def current_week_sql(cutoff: dt.date = DEFAULT_CUTOFF) -> str:
    return f"SELECT *, week_end AS cutoff FROM ({STAGE_PACKS_SQL}) s WHERE week_end = {_d(cutoff)}"


def type_totals_sql(weeks: list[dt.date], keys=("market_id", "msisdn")) -> str:
    head = [k for k in keys if k != "msisdn"] + ["week_end", "msisdn"]
    return f"""
SELECT {", ".join(head)}, pack_type,
       CAST(sum(qty) AS BIGINT) AS pack_qty,
       CAST(sum(amount) AS DECIMAL(18,2)) AS pack_amount,
       max(activity_date) AS pack_last_date
FROM ({STAGE_PACKS_SQL}) s
WHERE {_week_filter(weeks)}
GROUP BY {", ".join(head)}, pack_type
"""


def totals_columns() -> list[str]:
    return [
        "CAST(sum(pack_qty) AS BIGINT) AS pack_qty",
        "CAST(sum(pack_amount) AS DECIMAL(18,2)) AS pack_amount",
        "avg(pack_qty) AS pack_avg_qty",
        "CAST(sum(pack_amount) AS DOUBLE) / NULLIF(count(pack_amount), 0) AS pack_avg_amount",
    ]


def cell_columns() -> list[str]:
    out = []
    for t in LISTED:
        out.append(f"CAST(sum(CASE WHEN pack_type = '{t}' THEN pack_qty END) AS BIGINT) AS pack_qty_{t.lower()}")
        out.append(
            f"CAST(sum(CASE WHEN pack_type = '{t}' THEN pack_amount END) AS DECIMAL(18,2))"
            f" AS pack_amount_{t.lower()}"
        )
    return out


def by_subscriber_sql(columns: list[str], weeks: list[dt.date], keys=("market_id", "msisdn"), where="") -> str:
    head = [k for k in keys if k != "msisdn"] + ["week_end", "msisdn"]
    source = f"SELECT * FROM ({STAGE_PACKS_SQL}) s {where}"
    tt = type_totals_sql(weeks, keys).replace(f"FROM ({STAGE_PACKS_SQL}) s", f"FROM ({source}) s")
    return f"""
SELECT {", ".join(head + columns)}
FROM ({tt}) tt
GROUP BY {", ".join(head)}
"""


LAST_DATE = ["max(pack_last_date) AS pack_last_date"]

CURRENT_WEEK_PACKS_SQL = current_week_sql()
PACK_TYPE_TOTALS_SQL = type_totals_sql([DEFAULT_CUTOFF])
PACK_TOTALS_SQL = by_subscriber_sql(totals_columns() + LAST_DATE, [DEFAULT_CUTOFF])
PACK_TYPE_PROFILE_SQL = by_subscriber_sql(cell_columns(), [DEFAULT_CUTOFF])
PACK_FEATURES_SQL = by_subscriber_sql(totals_columns() + cell_columns() + LAST_DATE, [DEFAULT_CUTOFF])
PACK_FEATURES_SINGLE_SQL = by_subscriber_sql(
    totals_columns() + cell_columns() + LAST_DATE, [DEFAULT_CUTOFF], keys=("msisdn",), where="WHERE market_id = 1"
)


def _sundays(first: dt.date, last: dt.date) -> list[dt.date]:
    out, day = [], first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=7)
    return out


PACK_BACKFILL_SQL = by_subscriber_sql(totals_columns() + cell_columns() + LAST_DATE, _sundays(FIRST_WEEK, LAST_WEEK))
