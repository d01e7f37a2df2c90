"""Delivery quality: replays, per-delivery quality counts, rejects.

These reports are grouped by delivery day or by event; every count is a
hash aggregate whose partial step runs before the shuffle, so a skewed
line never reaches one task with its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from subweek.functions import cleaning
from subweek.operators import staging


def copies_per_delivery(events: DataFrame) -> DataFrame:
    """Per event and delivery: ``copies`` and the event's ``first_delivery_date``.

    The rows are hash-partitioned by ``event_id`` once; the count per
    delivery and the window over the event's deliveries both reuse that
    partitioning, so this is a single shuffle.
    """
    per = (
        staging.dealt(events.select("event_id", "delivery_date").where(F.col("event_id").isNotNull()), "event_id")
        .groupBy("event_id", "delivery_date")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    first = F.min("delivery_date").over(Window.partitionBy("event_id"))
    return per.withColumn("first_delivery_date", first)


def _repeats() -> Column:
    """Copies that are not an event's first: all of a later delivery, all but one of the first."""
    later = F.col("delivery_date") > F.col("first_delivery_date")
    return F.when(later, F.col("copies")).otherwise(F.col("copies") - 1).cast("bigint")


def replayed_rows(events: DataFrame) -> DataFrame:
    """Deliveries that repeat an event, with the number of rows ``dropped`` as repeats."""
    per = copies_per_delivery(events).withColumn("dropped", _repeats())
    return per.where("dropped > 0").select("event_id", "delivery_date", "first_delivery_date", "copies", "dropped")


def _bad_measure(feed: str) -> Column:
    if feed == "topup":
        return F.col("amount").isNull() | (F.col("amount") <= 0)
    if feed == "pack":
        return F.col("amount").isNull() | (F.col("amount") < 0)
    if feed == "low_balance":
        return F.col("balance").isNull()
    return F.col("amount").isNull()


def delivery_quality(events: DataFrame, markets: DataFrame, feed: str) -> DataFrame:
    """One feed's counts per delivery day.

    rows, repeat_rows (rows that are not the first copy of their event),
    null_key_rows, unknown_market_rows, late_rows (more than a day after
    the event date), bad_amount_rows.  A row may count in several columns.
    Rows and flags are added up per day before any shuffle.  Only an event's
    id and delivery date travel, to find the day that counts its first copy.
    """
    events = events.where(F.col("event_id").isNotNull())
    flagged = staging.with_market_flag(events, markets)
    msisdn = cleaning.clean_msisdn("msisdn")
    null_key = F.col("market_id").isNull() | msisdn.isNull() | F.col("event_ts").isNull()
    unknown = F.col("market_id").isNotNull() & ~F.col("market_known")
    late = F.col("event_ts").isNotNull() & (
        F.col("delivery_date") > F.date_add(F.to_date("event_ts"), 1)
    )

    flags = {
        "null_key_rows": null_key,
        "unknown_market_rows": unknown,
        "late_rows": late,
        "bad_amount_rows": _bad_measure(feed),
    }
    days = flagged.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(cond).alias(name) for name, cond in flags.items()]
    )
    ids = staging.dealt(events.select("event_id", "delivery_date"), "event_id")
    first = ids.groupBy("event_id").agg(F.min("delivery_date").alias("delivery_date"))
    # Both sides have one row per delivery day from here on.
    firsts = first.groupBy("delivery_date").agg(F.count(F.lit(1)).alias("events"))
    return days.join(firsts, "delivery_date", "left").select(
        F.lit(feed).alias("feed"),
        "delivery_date",
        "rows",
        (F.col("rows") - F.coalesce("events", F.lit(0))).alias("repeat_rows"),
        *flags,
    )


def rejected_events(events: DataFrame, markets: DataFrame, feed: str) -> DataFrame:
    """Events staging drops, first copy of each, with the first rule broken.

    Keeps every column of the event plus ``reason``.
    """
    first = staging.first_delivery(events)
    flagged = staging.with_market_flag(first, markets)
    known = F.col("market_known")
    reason = (
        staging.topup_reject_reason(known) if feed == "topup" else staging.pack_reject_reason(known)
    )
    cols = [c for c in events.columns]
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), *cols, "reason"
    )


def snapshot_problems(snapshots: DataFrame, markets: DataFrame) -> DataFrame:
    """Snapshot groups (day, market, msisdn) that cannot give one subscriber-day.

    Reasons, first that applies: NULL_KEY, UNKNOWN_MARKET, CONFLICT (rows
    differ in status, balance, plan or activation date, NULLs equal),
    BAD_STATUS.  Exact repeats are not a problem.
    """
    rows = staging.with_market_flag(
        snapshots.select(
            "snapshot_date",
            "market_id",
            cleaning.clean_msisdn("msisdn").alias("msisdn"),
            cleaning.clean_status("status").alias("status"),
            "balance",
            "plan_code",
            "activation_date",
        ),
        markets,
    )
    fields = ["status", "balance", "plan_code", "activation_date"]
    aggs = [F.count(F.lit(1)).alias("rows"), F.max(F.col("market_known").cast("int")).alias("known")]
    for f in fields:
        aggs += [
            F.min(f).alias(f"min_{f}"),
            F.max(f).alias(f"max_{f}"),
            F.count(f).alias(f"n_{f}"),
        ]
    bad_status = F.col("status").isNull() | ~F.col("status").isin(*cleaning.KNOWN_STATUSES)
    aggs.append(F.max(bad_status.cast("int")).alias("bad_status"))
    groups = rows.groupBy("snapshot_date", "market_id", "msisdn").agg(*aggs)

    conflict = F.lit(False)
    for f in fields:
        differs = F.col(f"min_{f}") != F.col(f"max_{f}")
        mixed_null = (F.col(f"n_{f}") > 0) & (F.col(f"n_{f}") < F.col("rows"))
        conflict = conflict | F.coalesce(differs, F.lit(False)) | mixed_null
    reason = (
        F.when(F.col("market_id").isNull() | F.col("msisdn").isNull(), "NULL_KEY")
        .when(F.col("known") == 0, "UNKNOWN_MARKET")
        .when(conflict, "CONFLICT")
        .when(F.col("bad_status") == 1, "BAD_STATUS")
    )
    return (
        groups.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("snapshot_date", "market_id", "msisdn", "reason", F.col("rows").cast("bigint"))
    )
