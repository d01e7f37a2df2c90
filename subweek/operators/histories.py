"""Subscriber histories: lapses, status spells, answers to notices and stored trends.

All work per subscriber on rows already folded to one per day or week, so a
line with very many events brings no more rows than any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subweek import schemas
from subweek.functions import cleaning, dates
from subweek.operators.staging import first_delivery, known_markets

SUBSCRIBER = ("market_id", "msisdn")


def recharge_lapses(recharge_daily: DataFrame, through: dt.date, idle_days: int = 28) -> DataFrame:
    """Spells of at least ``idle_days`` days without a top-up, up to ``through``.

    A spell follows a top-up day and ends with the next one (``return_date``,
    NULL while it lasts).  The time before a first top-up is none.
    """
    days = recharge_daily.where(F.col("activity_date") <= F.lit(through))
    following = F.lead("activity_date").over(Window.partitionBy(*SUBSCRIBER).orderBy("activity_date"))
    idle = F.coalesce(F.datediff("return_date", "last_date") - 1, F.datediff(F.lit(through), "last_date"))
    return (
        days.select(*SUBSCRIBER, F.col("activity_date").alias("last_date"), following.alias("return_date"))
        .withColumn("idle_days", idle.cast("int"))
        .where(F.col("idle_days") >= idle_days)
    )


def status_spells(snapshots: DataFrame) -> DataFrame:
    """Unbroken spells of one status per subscriber, from daily snapshots.

    Days on which a subscriber's rows name no status, or several, are
    skipped.  A spell lasts until the day before the next one starts.
    """
    status = cleaning.clean_status("status")
    daily = (
        snapshots.select("market_id", cleaning.clean_msisdn("msisdn").alias("msisdn"), "snapshot_date", status.alias("status"))
        .where(F.col("market_id").isNotNull() & F.col("msisdn").isNotNull() & (F.col("status") != ""))
        .groupBy(*SUBSCRIBER, "snapshot_date")
        .agg(F.min("status").alias("status"), F.max("status").alias("other"))
        .where(F.col("status") == F.col("other"))
    )
    order = Window.partitionBy(*SUBSCRIBER).orderBy("snapshot_date")
    starts = daily.withColumn("before", F.lag("status").over(order)).where(~F.col("status").eqNullSafe(F.col("before")))
    return starts.select(
        *SUBSCRIBER, "status", F.col("snapshot_date").alias("valid_from"),
        F.date_sub(F.lead("snapshot_date").over(order), 1).alias("valid_to"),
    )


def notice_answers(notices: DataFrame, kept_topups: DataFrame, markets: DataFrame) -> DataFrame:
    """Per market, week and channel: notices, and those with a top-up within 24 hours.

    A notice meets the single top-ups of its own hour, and of every later hour
    only the first one.  So the most rows that one task must order are a
    line's top-ups of one hour, or its hours of one day.
    """
    channel = F.upper(F.trim("notify_channel"))
    none = F.lit(None).cast("timestamp_ntz")
    own = (
        first_delivery(notices, ["market_id", "msisdn", "event_ts", "notify_channel"])
        .join(known_markets(markets), "market_id", "left_semi")
        .withColumns({"msisdn": cleaning.clean_msisdn("msisdn"), "hour": _hour("event_ts")})
        .where(F.col("msisdn").isNotNull() & F.col("event_ts").isNotNull())
        .select(*SUBSCRIBER, "hour", "event_ts", F.when(channel != "", channel).alias("notify_channel"), none.alias("topup_ts"))
        .withColumn("is_notice", F.lit(True))
    )
    times = kept_topups.select(*SUBSCRIBER, _hour("event_ts").alias("hour"), "event_ts").distinct()
    other = [F.lit(None).cast("string").alias("notify_channel"), F.col("event_ts").alias("topup_ts"), F.lit(False).alias("is_notice")]
    # From the latest time back, RANGE frames include a top-up at the very time of the notice.
    later = Window.partitionBy(*SUBSCRIBER, "hour").orderBy(F.desc("event_ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = own.union(times.select("*", *other)).withColumn("soon", F.min("topup_ts").over(later)).where("is_notice")

    # An answer in a later hour falls on the notice's day or the next.
    firsts = times.groupBy(*SUBSCRIBER, "hour").agg(F.min("event_ts").alias("event_ts")).select("*", *other, none.alias("soon"))
    day = F.to_date("hour")
    both = asked.withColumn("day", day).unionByName(firsts.withColumn("day", F.explode(F.array(day, F.date_sub(day, 1)))))
    # Within an hour notices come first, so the rows before them are of later hours only.
    hours = Window.partitionBy(*SUBSCRIBER, "day").orderBy(F.desc("hour"), F.desc("is_notice")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answer = F.coalesce("soon", F.min("topup_ts").over(hours))
    waited = F.expr("CAST(CAST(answer_ts - event_ts AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double") / 3600
    answered = (
        both.withColumn("answer_ts", answer)
        .where("is_notice")
        .withColumn("hours", waited)
        .withColumn("hours", F.when(F.col("hours") <= 24, F.col("hours")))
    )
    return answered.groupBy("market_id", dates.week_end("day").alias("week_end"), "notify_channel").agg(
        F.count(F.lit(1)).alias("notices"), F.count("hours").alias("answered"), F.avg("hours").alias("avg_hours")
    )


def _hour(ts: str) -> Column:
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def trend_weeks(recharge_daily: DataFrame, pack_daily: DataFrame, cutoffs: Sequence[dt.date], weeks: int) -> DataFrame:
    """Totals and active weeks of the ``weeks`` weeks up to each cutoff, in one pass."""

    def weekly(daily: DataFrame, kind: str) -> DataFrame:
        sums = daily.groupBy(*SUBSCRIBER, "week_end").agg(F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
        return sums.withColumn("kind", F.lit(kind))

    measures = []
    for kind in ("rech", "pack"):
        mine = F.col("kind") == kind
        measures += [
            F.sum(F.when(mine, F.col("qty"))).cast("bigint").alias(f"{kind}_qty"),
            F.sum(F.when(mine, F.col("amount"))).cast(schemas.MONEY).alias(f"{kind}_amount"),
            F.count(F.when(mine, 1)).cast("int").alias(f"{kind}_weeks"),
        ]
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead")
    return (
        weekly(recharge_daily, "rech").unionByName(weekly(pack_daily, "pack"))
        .select("*", ahead)
        .withColumn("week_end", F.date_add("week_end", F.col("ahead") * 7))
        .where(F.col("week_end").isin(list(cutoffs)))
        .groupBy(*SUBSCRIBER, "week_end")
        .agg(*measures)
    )
