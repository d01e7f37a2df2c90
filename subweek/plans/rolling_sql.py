"""Reference SQL (DuckDB dialect) for the weekly run on stored tables."""

from __future__ import annotations

from subweek.plans.packs_sql import KEPT_PACKS_SQL
from subweek.plans.recharge_sql import KEPT_TOPUPS_SQL

_WEEK = "CAST(activity_date + CAST(7 - isodow(activity_date) AS INTEGER) AS DATE)"


def _known(kept: str, qty: str) -> str:
    """Daily totals that each run knows, within its twelve weeks."""
    return f"""
SELECT w, market_id, msisdn, {_WEEK} AS week_end, activity_date, {qty} AS qty, sum(amount) AS amount
FROM runs JOIN ({kept}) k ON delivery_date <= w + 2 AND {_WEEK} BETWEEN w - 77 AND w
GROUP BY ALL"""


def _bands() -> str:
    out = []
    for k, (far, near) in enumerate(((21, 0), (49, 28), (77, 56)), start=1):
        inside = f"FILTER (week_end BETWEEN w - {far} AND w - {near})"
        out += [f"avg(qty) {inside} AS rech_avg_qty_x{k}", f"avg(CAST(amount AS DOUBLE)) {inside} AS rech_avg_amount_x{k}"]
        out.append(f"avg(CAST(amount AS DOUBLE) / qty) {inside} AS rech_ticket_x{k}")
    return ", ".join(out)


def _totals(kind: str, span: int) -> str:
    inside = f"FILTER (week_end > w - {7 * span})"
    return (
        f"CAST(sum(qty) {inside} AS BIGINT) AS {kind}_qty_{span}w, CAST(sum(amount) {inside} AS DECIMAL(18,2)) AS {kind}_amount_{span}w, "
        f"CAST(count(DISTINCT week_end) {inside} AS INTEGER) AS {kind}_weeks_{span}w"
    )


ROLLING_WEEKLY_RUN_SQL = f"""
WITH runs AS (SELECT CAST(unnest(range(DATE '2024-05-05', DATE '2024-07-01', INTERVAL 7 DAY)) AS DATE) AS w),
r AS (SELECT w, market_id, msisdn, {_bands()}, {_totals('rech', 12)}, {_totals('rech', 4)} FROM ({_known(KEPT_TOPUPS_SQL, 'count(*)')}) d GROUP BY ALL),
p AS (SELECT w, market_id, msisdn, {_totals('pack', 12)}, {_totals('pack', 4)} FROM ({_known(KEPT_PACKS_SQL, 'sum(qty)')}) d GROUP BY ALL)
SELECT market_id, w AS week_end, msisdn, {', '.join(f'rech_{m}_x{k}' for k in (1, 2, 3) for m in ('avg_qty', 'avg_amount', 'ticket'))},
{', '.join(
    f'coalesce({kind}_weeks_{span}w, 0) AS {kind}_weeks_{span}w' if m == 'weeks' else f'{kind}_{m}_{span}w'
    for span in (12, 4) for kind in ('rech', 'pack') for m in ('qty', 'amount', 'weeks'))}
FROM r FULL JOIN p USING (w, market_id, msisdn)
"""
