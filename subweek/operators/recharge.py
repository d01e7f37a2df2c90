"""The 28 weekly recharge features, for one cutoff Sunday or many.

Facts are the staged daily recharges (one row per subscriber and day).  A
cutoff ``W`` looks back twelve weeks: facts whose ``week_end`` lies in
[W-77, W].  The weeks split into three four-week bands, X1 = [W-21, W],
X2 = [W-49, W-28] and X3 = [W-77, W-56].

Plan shape: the lookback is a literal range on ``week_end`` (partition
pruning on a stored daily table), each fact is attached to the cutoffs it
feeds (one for a weekly build, up to twelve for a backfill, by ``explode``
instead of a range join), and all features come out of one grouped
aggregation keyed by subscriber and cutoff -- one shuffle.  For a backfill
the shuffle comes before the pairing: it moves each day once, and a task
holds the cutoffs of its own subscribers only.  No pivot, no join per
feature, no Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subweek import schemas
from subweek.functions import dates
from subweek.operators.staging import dealt

LOOKBACK_WEEKS = 12
LOOKBACK_DAYS = 7 * (LOOKBACK_WEEKS - 1)  # 77: oldest week_end is W-77
# Band name -> (first, last) weeks before the cutoff, inclusive.
BANDS = {"X1": (0, 3), "X2": (4, 7), "X3": (8, 11)}

DEFAULT_KEYS = ("market_id", "msisdn")


def _cutoff_list(cutoffs) -> list[dt.date]:
    weeks = [cutoffs] if isinstance(cutoffs, (dt.date, str)) else list(cutoffs)
    weeks = sorted({dates.require_sunday(w) for w in weeks})
    if not weeks:
        raise ValueError("at least one cutoff Sunday is needed")
    return weeks


def weeks_between(cutoff="cutoff", week="week_end") -> Column:
    """Whole weeks between a fact's week and the cutoff (0 = cutoff week)."""
    c = F.col(cutoff) if isinstance(cutoff, str) else cutoff
    return (F.datediff(c, F.col(week)) / 7).cast("int")


def weeks_back() -> Column:
    """The ``weeks_back`` column that :func:`attach_cutoffs` adds to each fact."""
    return F.col("weeks_back")


def band_of(weeks: Column) -> Column:
    """Band label X1, X2 or X3 of a fact ``weeks`` weeks before its cutoff."""
    expr = None
    for name, (first, last) in BANDS.items():
        cond = weeks.between(first, last)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def attach_cutoffs(daily: DataFrame, cutoffs, span_weeks: int = LOOKBACK_WEEKS) -> DataFrame:
    """Pair each fact with every listed cutoff whose lookback holds its week.

    Adds ``cutoff`` and ``weeks_back`` (0 for the cutoff week), computed
    once per fact so the many conditional aggregates only compare it.  With
    one cutoff this is a filter on literal bounds; with several it
    replicates a fact once per cutoff it feeds (at most ``span_weeks``) --
    an equi-style expansion that avoids a nested-loop range join against a
    calendar.
    """
    weeks = _cutoff_list(cutoffs)
    lo = weeks[0] - dt.timedelta(days=7 * (span_weeks - 1))
    hi = weeks[-1]
    facts = daily.where(F.col("week_end").between(F.lit(lo), F.lit(hi)))
    if len(weeks) == 1:
        return facts.withColumn("cutoff", F.lit(weeks[0])).withColumn("weeks_back", weeks_between())
    ahead = F.explode(F.sequence(F.lit(0), F.lit(span_weeks - 1))).alias("weeks_back")
    return (
        facts.select("*", ahead)
        .withColumn("cutoff", F.date_add(F.col("week_end"), F.col("weeks_back") * 7))
        .where(F.col("cutoff").isin(weeks))
    )


def lookback_facts(daily: DataFrame, cutoffs) -> DataFrame:
    """Staged daily recharges of each cutoff's twelve weeks, with their band."""
    facts = attach_cutoffs(daily, cutoffs)
    return facts.withColumn("band", band_of(weeks_back())).drop("weeks_back")


def cents(amount: Column) -> Column:
    """Money as whole cents in a ``bigint``.

    Sums of ``decimal(18,2)`` widen to ``decimal(28,2)``, which Spark adds
    with arbitrary-precision arithmetic row by row; whole cents add as
    plain longs.  The conversion goes through a double where that is exact,
    below 10^13, and through decimals for larger amounts.
    """
    small = F.round(amount.cast("double") * F.lit(100.0)).cast("bigint")
    return F.when(F.abs(amount) >= F.lit(10**13), (amount * F.lit(100)).cast("bigint")).otherwise(small)


def money_from_cents(total: Column) -> Column:
    """A sum of cents back as ``decimal(18,2)``, exactly."""
    return (total.cast("decimal(20,0)") / F.lit(100)).cast(schemas.MONEY)


def _mean_money(cond: Column, money: Column) -> Column:
    """Exact sum over the rows where ``cond`` holds, divided by their count.

    ``money`` is in cents; the double of the exact total divided by 100 is
    the same value as the exact decimal sum turned into a double.
    """
    picked = F.when(cond, money)
    return F.try_divide(F.sum(picked).cast("double") / F.lit(100.0), F.count(picked))


def week_total_columns(cur: Column, qty: str = "qty", amount: str = "amount", prefix: str = "") -> list[Column]:
    """Current-week count, amount and their means per subscriber-day."""
    q, c = F.col(qty), cents(F.col(amount))
    return [
        F.sum(F.when(cur, q)).alias(f"{prefix}rech_qty"),
        money_from_cents(F.sum(F.when(cur, c))).alias(f"{prefix}rech_amount"),
        F.avg(F.when(cur, q)).alias(f"{prefix}rech_avg_qty"),
        _mean_money(cur, c).alias(f"{prefix}rech_avg_amount"),
    ]


def weekday_columns(cur: Column, qty: str = "qty", amount: str = "amount", prefix: str = "") -> list[Column]:
    """Current-week count and amount per weekday, 0 (not NULL) without rows."""
    q, c = F.col(qty), cents(F.col(amount))
    day = F.col("weekday")
    out = []
    for i, name in enumerate(schemas.WEEKDAYS, start=1):
        out.append(F.sum(F.when(cur & (day == i), q).otherwise(F.lit(0))).alias(f"{prefix}rech_qty_{name}"))
    for i, name in enumerate(schemas.WEEKDAYS, start=1):
        cell = F.sum(F.when(cur & (day == i), c).otherwise(F.lit(0).cast("bigint")))
        out.append(money_from_cents(cell).alias(f"{prefix}rech_amount_{name}"))
    return out


def last_date_column(present: Column | None = None, prefix: str = "") -> Column:
    """Latest top-up day over the whole lookback (of rows where ``present`` holds)."""
    day = F.col("activity_date") if present is None else F.when(present, F.col("activity_date"))
    return F.max(day).alias(f"{prefix}rech_last_date")


def ticket(amount: Column, qty: Column, strict: bool = False) -> Column:
    """``amount / qty`` of one row.

    A zero ``qty`` gives NULL (skipped by the band mean); with ``strict`` it
    fails the job instead, for feeds where a zero count is a data error.
    """
    ratio = F.try_divide(cents(amount).cast("double") / F.lit(100.0), qty)
    if strict:
        return F.when(qty == 0, F.raise_error(F.lit("recharge row with zero count"))).otherwise(ratio)
    return ratio


def band_columns(
    weeks: Column,
    averages: bool = True,
    tickets: bool = True,
    qty: str = "qty",
    amount: str = "amount",
    prefix: str = "",
    strict: bool = False,
) -> list[Column]:
    """Per band: mean count and amount per row, and mean of per-row tickets.

    The ticket is the mean of ``amount / qty`` over rows, not the ratio of
    the sums (see :func:`ticket` for zero counts).
    """
    q, a = F.col(qty), F.col(amount)
    c = cents(a)
    out = []
    for i, (first, last) in enumerate(BANDS.values(), start=1):
        cond = weeks.between(first, last)
        if averages:
            out.append(F.avg(F.when(cond, q)).alias(f"{prefix}rech_avg_qty_x{i}"))
            out.append(_mean_money(cond, c).alias(f"{prefix}rech_avg_amount_x{i}"))
        if tickets:
            ratio = ticket(a, q, strict)
            out.append(F.avg(F.when(cond, ratio)).alias(f"{prefix}rech_ticket_x{i}"))
    return out


def feature_columns(
    qty: str = "qty", amount: str = "amount", prefix: str = "", strict: bool = False
) -> list[Column]:
    """All 28 recharge features, in output order, over facts with ``cutoff``.

    ``qty`` and ``amount`` name the measure columns; rows where they are
    NULL count as absent.  ``prefix`` is put before every output name.
    """
    weeks = weeks_back()
    cur = weeks == 0
    present = None if qty == "qty" else F.col(qty).isNotNull()
    return (
        week_total_columns(cur, qty, amount, prefix)
        + weekday_columns(cur, qty, amount, prefix)
        + [last_date_column(present, prefix)]
        + band_columns(weeks, qty=qty, amount=amount, prefix=prefix, strict=strict)
    )


def output_keys(keys: Sequence[str]) -> list[str]:
    """Key columns in output order: market first (if any), week_end, msisdn."""
    return [k for k in keys if k != "msisdn"] + ["week_end", "msisdn"]


def aggregate_by_cutoff(
    facts: DataFrame, columns: list[Column], keys: Sequence[str] = DEFAULT_KEYS, single: dt.date | None = None
) -> DataFrame:
    """Group facts by subscriber and cutoff; name the cutoff ``week_end``.

    With ``single`` (every fact has that one cutoff) the grouping is by the
    subscriber key alone and ``week_end`` is added as a literal, so the
    result stays hash-partitioned by the subscriber key and later joins on
    it need no further shuffle.
    """
    if single is not None:
        out = facts.groupBy(*keys).agg(*columns).withColumn("week_end", F.lit(single))
    else:
        out = facts.groupBy(*keys, "cutoff").agg(*columns).withColumnRenamed("cutoff", "week_end")
    names = [c for c in out.columns if c not in keys and c != "week_end"]
    return out.select(*output_keys(keys), *names)


def single_cutoff(cutoffs) -> dt.date | None:
    """The cutoff when exactly one is given, else None."""
    weeks = _cutoff_list(cutoffs)
    return weeks[0] if len(weeks) == 1 else None


def recharge_features(
    daily: DataFrame, cutoffs, keys: Sequence[str] = DEFAULT_KEYS, strict: bool = False
) -> DataFrame:
    """The 28 recharge features per subscriber and cutoff.

    A subscriber gets a row for a cutoff when it has any fact in that
    cutoff's twelve weeks; current-week totals and band means are NULL
    without rows, weekday cells are 0.
    """
    cols, single = feature_columns(strict=strict), single_cutoff(cutoffs)
    days = daily if single is not None else dealt(daily, *keys)
    return aggregate_by_cutoff(attach_cutoffs(days, cutoffs), cols, keys, single)


def recharge_features_from_facts(facts: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The 28 features from facts already paired with their ``cutoff``."""
    return aggregate_by_cutoff(facts, feature_columns(), keys)
