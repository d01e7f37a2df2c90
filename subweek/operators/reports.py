"""Reports and model tables built on the staged daily tables.

KPIs, top-k, late-arrival counts, rebuild diffs, 4- and 12-week trends, the
model-ready table and its training label.  Each is a few grouped
aggregates and key joins; after staging no key is hot (a subscriber has at
most one row per day), so grouping by subscriber spreads evenly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from subweek import schemas
from subweek.functions import dates
from subweek.operators import recharge, staging

KEYS = ("market_id", "msisdn")


def week_grid(markets: DataFrame, first, last) -> DataFrame:
    """Every market paired with every Sunday in [first, last] (a generator, no join)."""
    seq = F.sequence(F.lit(dates.require_sunday(first)), F.lit(dates.as_date(last)), F.expr("INTERVAL 7 DAYS"))
    return markets.select("market_id", F.explode(seq).alias("week_end"))


def market_week_kpis(recharge_daily: DataFrame, pack_daily: DataFrame, markets: DataFrame, first, last) -> DataFrame:
    """Weekly dashboard per market; zeros (not NULLs) for weeks without activity.

    Distinct subscribers are counted by first folding rows to one per
    subscriber and week, then counting -- two hash aggregates instead of a
    distinct aggregate.
    """
    lo, hi = dates.require_sunday(first), dates.as_date(last)

    def per_week(daily: DataFrame, measures: list[str]) -> DataFrame:
        rows = daily.where(F.col("week_end").between(F.lit(lo), F.lit(hi)))
        subs = rows.groupBy("market_id", "week_end", "msisdn").agg(*[F.sum(m).alias(m) for m in measures])
        return subs.groupBy("market_id", "week_end").agg(
            F.count(F.lit(1)).alias("subscribers"), *[F.sum(m).alias(m) for m in measures]
        )

    rech = per_week(recharge_daily, ["qty", "amount"]).select(
        "market_id", "week_end",
        F.col("subscribers").alias("rechargers"),
        F.col("qty").alias("recharge_events"),
        F.col("amount").alias("recharge_amount"),
    )
    pack = per_week(pack_daily, ["amount"]).select(
        "market_id", "week_end",
        F.col("subscribers").alias("pack_buyers"),
        F.col("amount").alias("pack_amount"),
    )
    grid = week_grid(markets.select("market_id").distinct(), lo, hi)
    out = grid.join(rech, ["market_id", "week_end"], "left").join(pack, ["market_id", "week_end"], "left")
    zero = F.lit(0).cast(schemas.MONEY)
    return out.select(
        "market_id",
        "week_end",
        F.coalesce("rechargers", F.lit(0)).cast("bigint").alias("rechargers"),
        F.coalesce("recharge_events", F.lit(0)).cast("bigint").alias("recharge_events"),
        F.coalesce("recharge_amount", zero).cast(schemas.MONEY).alias("recharge_amount"),
        F.coalesce("pack_buyers", F.lit(0)).cast("bigint").alias("pack_buyers"),
        F.coalesce("pack_amount", zero).cast(schemas.MONEY).alias("pack_amount"),
    )


def top_rechargers(recharge_daily: DataFrame, cutoff, k: int = 10) -> DataFrame:
    """The ``k`` largest rechargers per market in the cutoff week.

    Order: amount desc, qty desc, msisdn asc.  ``row_number`` with a
    ``<= k`` filter lets Spark keep only the top ``k`` per market in each
    task before the shuffle (a window group limit), so the exchange moves at
    most ``k`` rows per market and task.
    """
    w = dates.require_sunday(cutoff)
    sums = (
        recharge_daily.where(F.col("week_end") == F.lit(w))
        .groupBy("market_id", "msisdn")
        .agg(F.sum("amount").cast(schemas.MONEY).alias("amount"), F.sum("qty").alias("qty"))
    )
    order = Window.partitionBy("market_id").orderBy(F.desc("amount"), F.desc("qty"), F.asc("msisdn"))
    ranked = sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("market_id", F.lit(w).alias("week_end"), "rank", "msisdn", "amount", "qty")


def late_arrivals(kept_topups: DataFrame, first, last, lag_days: int = 2) -> DataFrame:
    """Per week: kept events, those first delivered after week_end + lag, and more."""
    lo, hi = dates.require_sunday(first), dates.as_date(last)
    ev = kept_topups.withColumn("week_end", dates.week_end("activity_date")).where(
        F.col("week_end").between(F.lit(lo), F.lit(hi))
    )
    late = F.col("delivery_date") > F.date_add(F.col("week_end"), lag_days)
    per_sub = ev.groupBy("week_end", "market_id", "msisdn").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(late.cast("int")).alias("late_events"),
        F.max("delivery_date").alias("last_delivery_date"),
    )
    per_week = per_sub.groupBy("week_end").agg(
        F.sum("events").alias("events"),
        F.sum("late_events").alias("late_events"),
        F.sum((F.col("late_events") > 0).cast("int")).alias("late_subscribers"),
        F.max("last_delivery_date").alias("last_delivery_date"),
    )
    weeks = per_week.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    )
    out = weeks.join(per_week, "week_end", "left")
    events = F.coalesce("events", F.lit(0)).cast("bigint")
    late_events = F.coalesce("late_events", F.lit(0)).cast("bigint")
    return out.select(
        "week_end",
        events.alias("events"),
        late_events.alias("late_events"),
        F.coalesce("late_subscribers", F.lit(0)).cast("bigint").alias("late_subscribers"),
        F.when(events > 0, late_events.cast("double") / events).alias("late_share"),
        "last_delivery_date",
    )


def _differs(c: str, prefix: str) -> Column:
    """Column ``c`` differs from ``prefix + c``; NULL equals NULL, means within 1e-9."""
    new, prev = F.col(c), F.col(f"{prefix}{c}")
    equal = new.eqNullSafe(prev)
    if c.startswith(("rech_avg", "rech_ticket")):
        # Means of the same rows may differ in the last bits when summed in
        # another order; that is not a change.
        close = F.abs(new - prev) <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(new))
        equal = equal | F.coalesce(close, F.lit(False))
    return ~equal


def features_both_ways(kept_topups: DataFrame, cutoffs, lag_days: int) -> DataFrame:
    """Recharge features per cutoff from all kept top-ups and, as ``ontime_*``,
    from only those a build ``lag_days`` after the cutoff could see.

    Events are grouped per subscriber, day and first visible cutoff
    (``visible_from``: the first Sunday ``W`` with ``W + lag`` on or after
    the event's earliest delivery).  Each subscriber-day keeps its full
    totals and the short list of its visibility groups; after the day is
    attached to its cutoffs, the on-time totals are the sum of the groups
    visible by then.  Both feature sets then come out of one aggregation.

    Only subscribers and cutoffs that a late event touches get a row.  The
    days of a subscriber meet in one task before they are paired with
    cutoffs: each learns there which cutoffs are touched and is copied to
    those only, and no later step shuffles again.
    """
    money = T.DecimalType(38, 2)
    visible_from = dates.week_end(F.date_sub(F.col("delivery_date"), lag_days))
    groups = kept_topups.withColumn("v", visible_from).groupBy(*KEYS, "activity_date", "v").agg(
        F.count(F.lit(1)).alias("q"), F.sum("amount").cast(money).alias("a")
    )
    week = dates.week_end("activity_date")
    days = staging.dealt(groups, *KEYS).groupBy(*KEYS, "activity_date").agg(
        F.sum("q").alias("qty"),
        F.sum("a").cast(schemas.MONEY).alias("amount"),
        F.collect_list(F.struct("v", "q", "a")).alias("vis"),
        F.max("v").alias("complete_from"),
    ).withColumns({"week_end": week, "weekday": dates.iso_weekday("activity_date")})
    # A day with late events touches the cutoffs from its week until all are visible.
    last = F.least(F.date_sub("complete_from", 7), F.date_add("week_end", recharge.LOOKBACK_DAYS))
    late = F.when(F.col("complete_from") > F.col("week_end"), F.sequence("week_end", last, F.expr("INTERVAL 7 DAYS")))
    touched = F.array_distinct(F.flatten(F.collect_set(late).over(Window.partitionBy(*KEYS))))
    days = days.withColumn("touched", touched).where(F.size("touched") > 0)
    facts = recharge.attach_cutoffs(days, cutoffs).where(F.array_contains("touched", F.col("cutoff"))).drop("touched")
    seen = F.filter("vis", lambda g: g["v"] <= F.col("cutoff"))
    some = F.size(seen) > 0
    facts = facts.select(
        "*",
        F.when(some, F.aggregate(seen, F.lit(0).cast("bigint"), lambda acc, g: acc + g["q"])).alias("qty_ontime"),
        F.when(
            some, F.aggregate(seen, F.lit(0).cast(money), lambda acc, g: (acc + g["a"]).cast(money))
        ).cast(schemas.MONEY).alias("amount_ontime"),
    ).drop("vis")
    cols = (
        recharge.feature_columns()
        + recharge.feature_columns("qty_ontime", "amount_ontime", prefix="ontime_")
        + [F.max(F.col("qty_ontime").isNotNull()).alias("ontime_exists")]
    )
    return recharge.aggregate_by_cutoff(facts, cols)


def rebuild_changes(both: DataFrame) -> DataFrame:
    """NEW when the on-time build had no row, CHANGED when any feature differs."""
    changed = F.lit(False)
    for c in schemas.RECHARGE_FEATURES:
        changed = changed | _differs(c, "ontime_")
    change = F.when(~F.col("ontime_exists"), "NEW").when(changed, "CHANGED")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "week_end", *KEYS, "change"
    )


def trend(
    recharge_daily: DataFrame,
    pack_daily: DataFrame,
    after: dt.date,
    through: dt.date,
    suffix: str,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Per subscriber: recharge and pack totals and active weeks in (after, through].

    Both feeds are folded to one row per subscriber and week, unioned, and
    grouped once -- no join between the two sides.
    """

    def weekly(daily: DataFrame, kind: str) -> DataFrame:
        rows = daily.where((F.col("week_end") > F.lit(after)) & (F.col("week_end") <= F.lit(through)))
        return rows.groupBy(*keys, "week_end").agg(
            F.sum("qty").alias("qty"), F.sum("amount").alias("amount")
        ).withColumn("kind", F.lit(kind))

    both = weekly(recharge_daily, "rech").unionByName(weekly(pack_daily, "pack"))

    def measures(kind: str) -> list[Column]:
        mine = F.col("kind") == kind
        return [
            F.sum(F.when(mine, F.col("qty"))).cast("bigint").alias(f"{kind}_qty_{suffix}"),
            F.sum(F.when(mine, F.col("amount"))).cast(schemas.MONEY).alias(f"{kind}_amount_{suffix}"),
            F.count(F.when(mine, F.lit(1))).cast("int").alias(f"{kind}_weeks_{suffix}"),
        ]

    out = both.groupBy(*keys).agg(*measures("rech"), *measures("pack"))
    names = [c for c in out.columns if c not in keys]
    return out.select(*[k for k in keys if k != "msisdn"], F.lit(through).alias("week_end"), "msisdn", *names)


def model_table(
    population: DataFrame, recharge_features: DataFrame, pack_features: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Active subscribers of a week with their recharge and pack features.

    Left joins on the subscriber key; features of inactive subscribers are
    left out, and a subscriber without features gets NULLs (weekday cells
    included).
    """
    rf = recharge_features.drop("week_end")
    pf = pack_features.drop("week_end")
    out = population.join(rf, list(keys), "left").join(pf, list(keys), "left")
    return out.select(
        *[k for k in keys if k != "msisdn"], "week_end", "msisdn",
        *schemas.RECHARGE_FEATURES, *schemas.PACK_FEATURES,
    )


def no_recharge_label(population: DataFrame, recharge_daily: DataFrame, cutoff, weeks: int = 4) -> DataFrame:
    """1 when an active subscriber has no top-up day in (cutoff, cutoff + 7 * weeks]."""
    w = dates.require_sunday(cutoff)
    start, end = w + dt.timedelta(days=1), w + dt.timedelta(days=7 * weeks)
    recent = (
        recharge_daily.where(F.col("activity_date").between(F.lit(start), F.lit(end)))
        .select(*KEYS)
        .distinct()
        .withColumn("recharged", F.lit(1))
    )
    out = population.join(recent, list(KEYS), "left")
    label = F.when(F.col("recharged").isNull(), 1).otherwise(0).cast("int")
    return out.select("market_id", "msisdn", "week_end", label.alias("no_recharge_4w"))


def keyed_sample(df: DataFrame, fraction: float, seed: int, keys: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The draw is a hash of the row's key and the seed, so it does not depend
    on partitioning or row order: the same seed and input give the same
    sample on any cluster layout.
    """
    draw = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    u = F.pmod(draw, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)
    return df.where(u < F.lit(fraction))


def model_table_weeks(population: DataFrame, recharge_features: DataFrame, pack_features: DataFrame) -> DataFrame:
    """The model table of several weeks at once, matched on subscriber and week.

    The features are wide, so they are dealt out in small shares to be sorted.
    """
    keys = ["market_id", "msisdn", "week_end"]
    out = population.join(staging.dealt(recharge_features, *keys), keys, "left").join(pack_features, keys, "left")
    return out.select("market_id", "week_end", "msisdn", *schemas.RECHARGE_FEATURES, *schemas.PACK_FEATURES)


def no_recharge_labels(population: DataFrame, recharge_daily: DataFrame, cutoffs, weeks: int = 4) -> DataFrame:
    """The no-recharge label of several cutoff weeks in one pass.

    Each top-up day is attached to the cutoffs whose window (cutoff, cutoff +
    7 * weeks] holds it -- at most ``weeks`` of them -- and then matched to
    the population on subscriber and cutoff.
    """
    cut = sorted({dates.require_sunday(c) for c in cutoffs})
    days = recharge_daily.select("market_id", "msisdn", "activity_date", "week_end")
    back = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k")
    seen = (
        days.select("*", back)
        .withColumn("cutoff", F.date_sub("week_end", F.col("k") * 7))
        .where(F.col("cutoff").isin(cut))
        .select("market_id", "msisdn", F.col("cutoff").alias("week_end"))
        .distinct()
        .withColumn("recharged", F.lit(1))
    )
    out = population.join(seen, ["market_id", "msisdn", "week_end"], "left")
    label = F.when(F.col("recharged").isNull(), 1).otherwise(0).cast("int")
    return out.select("market_id", "msisdn", "week_end", label.alias("no_recharge_4w"))
