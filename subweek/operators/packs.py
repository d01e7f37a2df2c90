"""The 13 weekly pack-purchase features.

Only the cutoff week counts: a subscriber has a row when it bought a pack
in that week.  Totals come in two levels -- first per pack type, then per
subscriber -- because the means are across pack types (one term per type
present, a NULL type being a type of its own).  Both levels are hash
aggregations; the first folds the daily rows before its shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subweek import schemas
from subweek.functions import dates
from subweek.operators.recharge import DEFAULT_KEYS, output_keys


def current_week_packs(daily: DataFrame, cutoffs) -> DataFrame:
    """Staged pack rows of each cutoff week, with ``cutoff`` added.

    Each row feeds exactly one week (its own), so a list of cutoffs is a
    filter, never a replication.
    """
    weeks = [cutoffs] if isinstance(cutoffs, (dt.date, str)) else list(cutoffs)
    weeks = sorted({dates.as_date(w) for w in weeks})
    week = F.col("week_end")
    cond = week == F.lit(weeks[0]) if len(weeks) == 1 else week.isin(weeks)
    return daily.where(cond).withColumn("cutoff", F.col("week_end"))


def pack_type_totals(facts: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, single: dt.date | None = None) -> DataFrame:
    """First level: count, amount and last day per subscriber, cutoff and type.

    With ``single`` (one cutoff for all facts) the cutoff is not a grouping
    key but a literal ``week_end``.
    """
    aggs = [
        F.sum("qty").alias("pack_qty"),
        F.sum("amount").cast(schemas.MONEY).alias("pack_amount"),
        F.max("activity_date").alias("pack_last_date"),
    ]
    if single is not None:
        out = facts.groupBy(*keys, "pack_type").agg(*aggs).withColumn("week_end", F.lit(single))
    else:
        out = facts.groupBy(*keys, "cutoff", "pack_type").agg(*aggs).withColumnRenamed("cutoff", "week_end")
    return out.select(*output_keys(keys), "pack_type", "pack_qty", "pack_amount", "pack_last_date")


def total_columns() -> list[Column]:
    """Second level: totals over all types and means across the types present."""
    qty, amount = F.col("pack_qty"), F.col("pack_amount")
    return [
        F.sum(qty).alias("pack_qty"),
        F.sum(amount).cast(schemas.MONEY).alias("pack_amount"),
        F.avg(qty).alias("pack_avg_qty"),
        F.try_divide(F.sum(amount).cast("double"), F.count(amount)).alias("pack_avg_amount"),
    ]


def profile_columns(types: Sequence[str] = schemas.LISTED_PACK_TYPES) -> list[Column]:
    """Count and amount of each listed type; NULL when the type is absent."""
    out = []
    for t in types:
        is_t = F.col("pack_type") == t
        out.append(F.sum(F.when(is_t, F.col("pack_qty"))).alias(f"pack_qty_{t.lower()}"))
        cell = F.sum(F.when(is_t, F.col("pack_amount"))).cast(schemas.MONEY)
        out.append(cell.alias(f"pack_amount_{t.lower()}"))
    return out


def _by_subscriber(
    type_totals: DataFrame, columns: list[Column], keys: Sequence[str], single: dt.date | None = None
) -> DataFrame:
    if single is not None:
        out = type_totals.groupBy(*keys).agg(*columns).withColumn("week_end", F.lit(single))
    else:
        out = type_totals.groupBy(*keys, "week_end").agg(*columns)
    names = [c for c in out.columns if c not in keys and c != "week_end"]
    return out.select(*output_keys(keys), *names)


def pack_totals(
    type_totals: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, single: dt.date | None = None
) -> DataFrame:
    """Overall count and amount, means across types and last pack day."""
    cols = total_columns() + [F.max("pack_last_date").alias("pack_last_date")]
    return _by_subscriber(type_totals, cols, keys, single)


def pack_type_profile(
    type_totals: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, single: dt.date | None = None
) -> DataFrame:
    """The eight per-type cells only."""
    return _by_subscriber(type_totals, profile_columns(), keys, single)


def pack_features_from_type_totals(
    type_totals: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, single: dt.date | None = None
) -> DataFrame:
    """All 13 pack features from the first-level totals."""
    cols = total_columns() + profile_columns() + [F.max("pack_last_date").alias("pack_last_date")]
    return _by_subscriber(type_totals, cols, keys, single)


def single_week(cutoffs) -> dt.date | None:
    """The cutoff when exactly one is given, else None."""
    weeks = [cutoffs] if isinstance(cutoffs, (dt.date, str)) else list(cutoffs)
    weeks = sorted({dates.as_date(w) for w in weeks})
    return weeks[0] if len(weeks) == 1 else None


def pack_features(daily: DataFrame, cutoffs, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The 13 pack features per subscriber with a pack in the cutoff week(s)."""
    one = single_week(cutoffs)
    facts = current_week_packs(daily, cutoffs)
    return pack_features_from_type_totals(pack_type_totals(facts, keys, one), keys, one)
