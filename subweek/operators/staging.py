"""Staging: from delivered feeds and snapshots to clean daily tables.

Every feed repeats events (late re-sent files, repeats inside one file), so
staging first keeps one copy per ``event_id`` -- the one of its earliest
delivery -- and only then applies the cleaning rules.  The daily tables are
keyed by subscriber and day, which also removes skew: a distributor line
with millions of top-ups becomes one row per day, and the map-side partial
aggregate collapses its rows before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subweek import schemas
from subweek.functions import cleaning, dates

MAX_MARKETS = 10_000  # size bound checked before broadcasting the market list
ID_MARKS = 1 << 26  # marks of repeated event ids, 64 to a row: at most a million short rows are broadcast


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into all of the session's shuffle partitions.

    Adaptive execution merges partitions by their compressed size, but short
    rows take many times that in a sort or a hash table.  A given number of
    partitions is not merged, so each task keeps a small share.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def first_delivery(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``: its copy in the earliest delivery.

    Copies inside one delivery are equal, so the minimum of the struct led
    by ``delivery_date`` is that copy.  One shuffle on ``event_id`` (a
    well-spread key) comes first, so rows are sorted once and in small
    shares, not also file by file.  Only ``columns`` (default: all) travel.
    """
    cols = [c for c in (columns or events.columns) if c not in ("event_id", "delivery_date")]
    first = F.min(F.struct("delivery_date", *cols)).alias("first")
    copies = events.where(F.col("event_id").isNotNull()).select("event_id", "delivery_date", *cols)
    return (
        dealt(copies, "event_id")
        .groupBy("event_id")
        .agg(first)
        .select("event_id", *[F.col(f"first.{c}").alias(c) for c in cols],
                F.col("first.delivery_date").alias("delivery_date"))
    )


def mark_repeated(events: DataFrame, known: DataFrame) -> DataFrame:
    """``events`` with a column ``repeated``, false only where the event id occurs nowhere else.

    Other rows of ``events`` and the ids in ``known`` count.  Only ids are
    shuffled: each repeated one sets a mark in a table of bounded size, which
    is broadcast, so the events stay where they are.  A few single events
    share a mark with a repeated one and are ``repeated`` too, so callers
    still have to compare the ids of those rows.
    """
    mark = F.pmod(F.xxhash64("event_id"), F.lit(ID_MARKS))
    row, bit = F.shiftright(mark, 6), mark.bitwiseAND(F.lit(63)).cast("int")
    ids = dealt(events.select("event_id").unionAll(known.select("event_id")), "event_id")
    marks = (
        ids.groupBy("event_id")
        .count()
        .where("count > 1")
        .groupBy(row.alias("mark_row"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("marks"))
    )
    marked = events.withColumn("mark_row", row).join(F.broadcast(marks), "mark_row", "left")
    repeated = F.getbit(F.coalesce("marks", F.lit(0).cast("bigint")), bit) == 1
    return marked.select(*events.columns, repeated.alias("repeated"))


def known_markets(markets: DataFrame) -> DataFrame:
    """Market ids, broadcast once their count is checked to be small."""
    from subweek.sources.storage import broadcast_if_bounded

    ids = markets.select("market_id").where(F.col("market_id").isNotNull()).distinct()
    return broadcast_if_bounded(ids, MAX_MARKETS)


def topup_reject_reason(markets_known: Column) -> Column:
    """First staging rule a top-up breaks, or NULL when it is kept.

    ``markets_known`` is true when the event's market is in the market list.
    """
    msisdn = cleaning.clean_msisdn("msisdn")
    return (
        F.when(F.col("market_id").isNull(), "NULL_MARKET")
        .when(~markets_known, "UNKNOWN_MARKET")
        .when(msisdn.isNull(), "NULL_MSISDN")
        .when(F.col("event_ts").isNull(), "NULL_TS")
        .when(F.col("amount").isNull(), "NULL_AMOUNT")
        .when(F.col("amount") <= 0, "NON_POSITIVE_AMOUNT")
    )


def pack_reject_reason(markets_known: Column) -> Column:
    """First staging rule a pack purchase breaks, or NULL when it is kept."""
    msisdn = cleaning.clean_msisdn("msisdn")
    return (
        F.when(F.col("market_id").isNull(), "NULL_MARKET")
        .when(~markets_known, "UNKNOWN_MARKET")
        .when(msisdn.isNull(), "NULL_MSISDN")
        .when(F.col("event_ts").isNull(), "NULL_TS")
        .when(F.col("qty").isNull(), "NULL_QTY")
        .when(F.col("qty") < 1, "NON_POSITIVE_QTY")
        .when(F.col("amount").isNull(), "NULL_AMOUNT")
        .when(F.col("amount") < 0, "NEGATIVE_AMOUNT")
    )


def with_market_flag(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``market_known``: the event's market is in the market list."""
    ids = known_markets(markets).withColumn("market_known", F.lit(True))
    return events.join(ids, "market_id", "left").withColumn(
        "market_known", F.coalesce(F.col("market_known"), F.lit(False))
    )


def _events(events: DataFrame, columns: list[str], unique_events: bool, days) -> DataFrame:
    """One copy per event, optionally limited to activity dates ``days`` = (first, last).

    With ``unique_events`` (a loaded feed table, each event once) there is
    nothing to de-duplicate and the date window becomes a literal range on
    ``event_ts`` that reaches the Parquet reader.  On raw deliveries the
    window is applied after de-duplication, so the earliest copy still wins.
    """
    if unique_events:
        out = events.select("event_id", *columns, "delivery_date")
        if days is not None:
            lo = dt.datetime.combine(dates.as_date(days[0]), dt.time())
            hi = dt.datetime.combine(dates.as_date(days[1]) + dt.timedelta(days=1), dt.time())
            ts = F.col("event_ts")
            out = out.where((ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz")))
        return out
    out = first_delivery(events, columns)
    if days is not None:
        day = cleaning.activity_date("event_ts")
        out = out.where(day.between(F.lit(dates.as_date(days[0])), F.lit(dates.as_date(days[1]))))
    return out


def kept_topups(
    topups: DataFrame, markets: DataFrame, unique_events: bool = False, days=None
) -> DataFrame:
    """Top-up events staging keeps, one per ``event_id``, keys cleaned.

    Columns: event_id, market_id, msisdn, event_ts, amount, delivery_date
    (the earliest delivery), activity_date.  ``unique_events`` and ``days``
    as in :func:`_events`.
    """
    first = _events(topups, ["market_id", "msisdn", "event_ts", "amount"], unique_events, days)
    ids = known_markets(markets)
    return (
        first.join(ids, "market_id", "left_semi")
        .withColumn("msisdn", cleaning.clean_msisdn("msisdn"))
        .where(
            F.col("msisdn").isNotNull()
            & F.col("event_ts").isNotNull()
            & F.col("amount").isNotNull()
            & (F.col("amount") > 0)
        )
        .withColumn("activity_date", cleaning.activity_date("event_ts"))
    )


def kept_packs(
    packs: DataFrame, markets: DataFrame, unique_events: bool = False, days=None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Pack purchases staging keeps, one per ``event_id``, type normalised; ``extra`` names further columns to keep."""
    cols = ["market_id", "msisdn", "event_ts", "pack_type", "qty", "amount", *extra]
    first = _events(packs, cols, unique_events, days)
    ids = known_markets(markets)
    return (
        first.join(ids, "market_id", "left_semi")
        .withColumn("msisdn", cleaning.clean_msisdn("msisdn"))
        .withColumn("pack_type", cleaning.clean_pack_type("pack_type"))
        .where(
            F.col("msisdn").isNotNull()
            & F.col("event_ts").isNotNull()
            & F.col("qty").isNotNull()
            & (F.col("qty") >= 1)
            & F.col("amount").isNotNull()
            & (F.col("amount") >= 0)
        )
        .withColumn("activity_date", cleaning.activity_date("event_ts"))
    )


def daily_recharges(kept: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Total kept top-ups per subscriber and day, labelled with week and weekday.

    ``extra_keys`` adds grouping columns (such as the day an event became
    visible) for jobs that need the daily table at several points in time.
    """
    keys = ["market_id", "msisdn", "activity_date"] + list(extra_keys or [])
    daily = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("qty"),
        F.sum("amount").cast(schemas.MONEY).alias("amount"),
    )
    return daily.select(
        "market_id",
        "msisdn",
        dates.week_end("activity_date").alias("week_end"),
        dates.iso_weekday("activity_date").alias("weekday"),
        "activity_date",
        *(extra_keys or []),
        "qty",
        "amount",
    )


def stage_recharges(
    topups: DataFrame, markets: DataFrame, unique_events: bool = False, days=None
) -> DataFrame:
    """Daily recharge table: one row per market, msisdn and day with kept top-ups.

    ``qty`` counts the kept events, ``amount`` is their exact sum.  Pass
    ``unique_events=True`` when staging from a loaded top-up table, and
    ``days`` to restage only a window of activity dates.
    """
    return daily_recharges(kept_topups(topups, markets, unique_events, days))


def stage_packs(packs: DataFrame, markets: DataFrame, unique_events: bool = False, days=None) -> DataFrame:
    """Daily pack table: one row per market, msisdn, day and pack type.

    A NULL pack type forms its own group; unlisted types are kept.
    ``unique_events`` and ``days`` as in :func:`stage_recharges`.
    """
    return daily_packs(kept_packs(packs, markets, unique_events, days))


def daily_packs(kept: DataFrame) -> DataFrame:
    """Total kept pack purchases per subscriber, day and pack type."""
    daily = kept.groupBy("market_id", "msisdn", "activity_date", "pack_type").agg(
        F.sum("qty").alias("qty"),
        F.sum("amount").cast(schemas.MONEY).alias("amount"),
    )
    return daily.select(
        "market_id",
        "msisdn",
        dates.week_end("activity_date").alias("week_end"),
        "activity_date",
        "pack_type",
        "qty",
        "amount",
    )


def active_population(
    snapshots: DataFrame, cutoffs: list[dt.date] | dt.date
) -> DataFrame:
    """Active subscribers of each cutoff week, from the daily snapshots.

    For every (market_id, msisdn) seen in a week, the latest snapshot day of
    that week decides: active when any of its rows that day is ``ACTIVE``.
    Each snapshot day belongs to exactly one Monday-to-Sunday week, so many
    cutoffs are one grouped pass with no replication.  Both aggregates are
    plain date maxima, which keeps the aggregation hash-based.
    """
    weeks = [cutoffs] if isinstance(cutoffs, dt.date) else list(cutoffs)
    weeks = [dates.require_sunday(w) for w in weeks]
    lo = min(weeks) - dt.timedelta(days=6)
    hi = max(weeks)
    rows = (
        snapshots.where(F.col("snapshot_date").between(F.lit(lo), F.lit(hi)))
        .select(
            "market_id",
            cleaning.clean_msisdn("msisdn").alias("msisdn"),
            "snapshot_date",
            (cleaning.clean_status("status") == "ACTIVE").alias("active"),
            dates.week_end("snapshot_date").alias("week_end"),
        )
        .where(F.col("market_id").isNotNull() & F.col("msisdn").isNotNull())
    )
    aggs = [
        F.max("snapshot_date").alias("last_day"),
        F.max(F.when(F.col("active"), F.col("snapshot_date"))).alias("last_active_day"),
    ]
    if len(weeks) > 1:
        rows = rows.where(F.col("week_end").isin(weeks))
        latest = rows.groupBy("market_id", "msisdn", "week_end").agg(*aggs)
    else:
        # One week: group by the subscriber alone so the result stays
        # partitioned by it for joins with that week's features.
        latest = rows.groupBy("market_id", "msisdn").agg(*aggs).withColumn("week_end", F.lit(weeks[0]))
    return latest.where(F.col("last_active_day") == F.col("last_day")).select(
        "market_id", "msisdn", "week_end"
    )
