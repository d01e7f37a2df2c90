"""Twelve-week figures from weekly parts that add up.

A subscriber's week is folded to counts and sums once.  Averages over any
number of weeks follow from those, so a new cutoff reads twelve small rows a
subscriber instead of its daily rows or events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subweek.operators import recharge

SUBSCRIBER = ("market_id", "msisdn")
PARTS = (
    "market_id int, msisdn string, week_end date, rech_days long, rech_qty long, rech_cents long, rech_tickets double, "
    "pack_rows long, pack_qty long, pack_cents long"
)


def subscriber_weeks(recharge_daily: DataFrame, pack_daily: DataFrame) -> DataFrame:
    """One row per subscriber and week with the sums that longer figures are made of."""
    cents = recharge.cents(F.col("amount"))
    none = F.lit(None).cast("long")
    recharges = recharge_daily.select(
        *SUBSCRIBER, "week_end", F.col("qty").alias("rech_qty"), cents.alias("rech_cents"),
        recharge.ticket(F.col("amount"), F.col("qty")).alias("rech_tickets"), none.alias("pack_qty"), none.alias("pack_cents"),
    )
    packs = pack_daily.select(
        *SUBSCRIBER, "week_end", none.alias("rech_qty"), none.alias("rech_cents"),
        F.lit(None).cast("double").alias("rech_tickets"), F.col("qty").alias("pack_qty"), cents.alias("pack_cents"),
    )
    return recharges.union(packs).groupBy(*SUBSCRIBER, "week_end").agg(
        F.count("rech_qty").alias("rech_days"), *[F.sum(c).alias(c) for c in ("rech_qty", "rech_cents", "rech_tickets")],
        F.count("pack_qty").alias("pack_rows"), *[F.sum(c).alias(c) for c in ("pack_qty", "pack_cents")],
    )


def rolled_figures(weeks: DataFrame, cutoff: dt.date) -> DataFrame:
    """The 4-week and 12-week figures of one cutoff, from the twelve weeks up to it."""
    back = recharge.weeks_between(F.lit(cutoff))
    rows = weeks.where(F.col("week_end").between(F.lit(cutoff - dt.timedelta(days=recharge.LOOKBACK_DAYS)), F.lit(cutoff)))
    columns: list[Column] = []
    for k, (first, last) in enumerate(recharge.BANDS.values(), start=1):
        inside = back.between(first, last)

        def total(name: str) -> Column:
            return F.sum(F.when(inside, F.col(name)))

        days = total("rech_days").cast("double")
        columns += [
            F.try_divide(total("rech_qty"), days).alias(f"rech_avg_qty_x{k}"),
            F.try_divide(total("rech_cents") / 100.0, days).alias(f"rech_avg_amount_x{k}"),
            F.try_divide(total("rech_tickets"), days).alias(f"rech_ticket_x{k}"),
        ]
    for span in (recharge.LOOKBACK_WEEKS, 4):
        for kind, held in (("rech", "rech_days"), ("pack", "pack_rows")):
            inside = back < span
            columns += [
                F.sum(F.when(inside, F.col(f"{kind}_qty"))).alias(f"{kind}_qty_{span}w"),
                recharge.money_from_cents(F.sum(F.when(inside, F.col(f"{kind}_cents")))).alias(f"{kind}_amount_{span}w"),
                F.count(F.when(inside & (F.col(held) > 0), 1)).cast("int").alias(f"{kind}_weeks_{span}w"),
            ]
    found = rows.groupBy(*SUBSCRIBER).agg(*columns)
    return found.select("market_id", F.lit(cutoff).alias("week_end"), "msisdn", *found.columns[2:])
