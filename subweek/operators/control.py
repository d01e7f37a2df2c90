"""The run ledger and the weekly calendar.

The ledger holds one ``(token, process_key)`` row per finished build:
``ABTMEN`` for a monthly build (key = month end), ``ABTSEM`` for a weekly
build (key = cutoff Sunday).  It is hand-maintained and dirty: reruns
repeat rows, some keys are typed as ``yyyy-MM-dd`` or carry spaces.  Only
keys that are eight digits of a real date count.

The ledger grows by one row per run, so it is small by construction; joins
against it broadcast it after checking its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subweek.functions import dates
from subweek.sources.storage import broadcast_if_bounded

MONTHLY = "ABTMEN"
WEEKLY = "ABTSEM"
VALID_STATUS = "VA"
MAX_LEDGER_ROWS = 1_000_000  # size bound checked before broadcasting ledger rows


def valid_tokens(tokens: DataFrame, kind: str | None = None) -> DataFrame:
    """Ledger rows with a valid key, as ``token`` and ``process_date``."""
    out = tokens.select("token", dates.parse_day_key("process_key").alias("process_date"))
    out = out.where(F.col("process_date").isNotNull())
    if kind is not None:
        out = out.where(F.col("token") == F.lit(kind))
    return out


def latest_date(tokens: DataFrame, kind: str, as_of: dt.date | None = None) -> DataFrame:
    """One row, one column ``latest``: the latest valid date of ``kind``.

    With ``as_of`` only dates not after it count.  NULL when there is none.
    """
    rows = valid_tokens(tokens, kind)
    if as_of is not None:
        rows = rows.where(F.col("process_date") <= F.lit(as_of))
    return rows.agg(F.max("process_date").alias("latest"))


def week_calendar(tokens: DataFrame, cutoff, as_of: bool = False) -> DataFrame:
    """The calendar row of a cutoff week; always exactly one row.

    ``last_monthly_date`` is the latest monthly build in the whole ledger,
    even when later than the cutoff; ``as_of=True`` ignores later ones, which
    keeps backfilled weeks from seeing the future.
    """
    w = dates.require_sunday(cutoff)
    latest = latest_date(tokens, MONTHLY, w if as_of else None)
    return latest.select(
        F.lit(w - dt.timedelta(days=6)).alias("week_start"),
        F.lit(w).alias("week_end"),
        F.col("latest").alias("last_monthly_date"),
        F.lit(VALID_STATUS).alias("status"),
    )


def week_frame(spark: SparkSession, first, last) -> DataFrame:
    """One row per Sunday from ``first`` to ``last``, column ``week_end``."""
    first = dates.require_sunday(first)
    last = dates.as_date(last)
    seq = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    return spark.range(1).select(F.explode(seq).alias("week_end"))


def latest_as_of(weeks: DataFrame, tokens: DataFrame, kind: str, column: str) -> DataFrame:
    """Add ``column``: the latest valid ``kind`` date not after each ``week_end``."""
    known = broadcast_if_bounded(
        valid_tokens(tokens, kind).select(F.col("process_date").alias("known")).distinct(),
        MAX_LEDGER_ROWS,
    )
    joined = weeks.join(known, F.col("known") <= F.col("week_end"), "left")
    return joined.groupBy(*weeks.columns).agg(F.max("known").alias(column))


def calendar_rows(tokens: DataFrame, weeks: DataFrame) -> DataFrame:
    """Calendar rows for many weeks, each with the monthly build known by then."""
    out = latest_as_of(weeks, tokens, MONTHLY, "last_monthly_date")
    return out.select(
        F.date_sub("week_end", 6).alias("week_start"),
        "week_end",
        "last_monthly_date",
        F.lit(VALID_STATUS).alias("status"),
    )


def monthly_by_weekly_token(tokens: DataFrame) -> DataFrame:
    """Per weekly cutoff in the ledger: latest monthly date overall and as of it."""
    weeks = valid_tokens(tokens, WEEKLY).select(F.col("process_date").alias("week_end")).distinct()
    overall = latest_date(tokens, MONTHLY).scalar()
    as_of = latest_as_of(weeks, tokens, MONTHLY, "latest_monthly_as_of")
    return as_of.select("week_end", overall.alias("latest_monthly"), "latest_monthly_as_of")


def ledger_check(tokens: DataFrame) -> DataFrame:
    """Weekly token count per Sunday in the ledger's range, and odd dates.

    One row per Sunday from the earliest to the latest weekly date, plus one
    per weekly date that is not a Sunday.  ``state`` is MISSING, OK,
    REPEATED or NOT_SUNDAY.
    """
    weekly = valid_tokens(tokens, WEEKLY)
    counts = weekly.groupBy(F.col("process_date").alias("week_end")).agg(
        F.count(F.lit(1)).alias("tokens")
    )
    bounds = weekly.agg(F.min("process_date").alias("lo"), F.max("process_date").alias("hi"))
    first_sunday = dates.week_end("lo")
    sundays = bounds.select(
        F.explode(
            F.when(
                first_sunday <= F.col("hi"),
                F.sequence(first_sunday, F.col("hi"), F.expr("INTERVAL 7 DAYS")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("week_end")
    )
    both = sundays.join(counts, "week_end", "full_outer")
    n = F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint")
    state = (
        F.when(dates.iso_weekday("week_end") != 7, "NOT_SUNDAY")
        .when(n == 0, "MISSING")
        .when(n == 1, "OK")
        .otherwise("REPEATED")
    )
    return both.select("week_end", n.alias("tokens"), state.alias("state"))


def weekly_token_row(spark: SparkSession, cutoff) -> DataFrame:
    """The ledger row that marks a weekly build of ``cutoff`` as finished."""
    w = dates.require_sunday(cutoff)
    return spark.createDataFrame([(WEEKLY, w.strftime("%Y%m%d"))], "token string, process_key string")


def has_token(tokens: DataFrame, kind: str, day) -> bool:
    """Whether the ledger holds a valid ``kind`` row for ``day``."""
    d = dates.as_date(day)
    rows = valid_tokens(tokens, kind).where(F.col("process_date") == F.lit(d))
    return rows.limit(1).count() > 0


def date_labels(days: DataFrame, lag_days: int = 2) -> DataFrame:
    """Calendar labels of each date in column ``day``."""
    d = F.col("day")
    return days.select(
        d.alias("day"),
        dates.last_sunday(d).alias("last_sunday"),
        dates.week_end(d).alias("week_end"),
        dates.iso_weekday(d).alias("iso_weekday"),
        dates.day_key(d).alias("day_key"),
        dates.month_key(d).alias("month_key"),
        dates.previous_month_key(d).alias("previous_month_key"),
        dates.lagged_day_key(d, lag_days).alias("lagged_day_key"),
    )
