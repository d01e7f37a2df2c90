"""Ledger and calendar jobs: calendar rows, monthly-token lookups, ledger checks.

The ledger table is an unpartitioned Parquet folder of ``(token,
process_key)`` rows that only ever grows by appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subweek import schemas
from subweek.functions import dates
from subweek.operators import control
from subweek.plans import common
from subweek.sources import storage
from subweek.sources.tables import read_table

# Cutoffs the ledger job marks, in this order: a new week, a week already
# in the ledger, and the new week again.
MARK_CUTOFFS = ("2024-06-02", "2024-03-17", "2024-06-02")


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The ledger table, empty when it does not exist yet."""
    return storage.read_or_empty(spark, table, schemas.TOKENS)


def mark_complete(spark: SparkSession, table: str, cutoff) -> bool:
    """Append the weekly token of ``cutoff`` unless the ledger already has it.

    Returns whether a row was added.  Earlier rows are never rewritten.
    """
    if control.has_token(read_ledger(spark, table), control.WEEKLY, cutoff):
        return False
    storage.append_rows(control.weekly_token_row(spark, cutoff), table)
    return True


def week_calendar(spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF) -> DataFrame:
    """The cutoff week's calendar row, stored as that week's calendar slice."""
    w = dates.require_sunday(cutoff)
    row = control.week_calendar(read_table(spark, root, "process_tokens"), w)
    return storage.store_slice(row, storage.fresh_dir(spark, "calendar"), "week_end", w)


def calendar_backfill(
    spark: SparkSession, root: str, first=common.FIRST_WEEK, last=common.LAST_WEEK
) -> DataFrame:
    """Calendar rows of every week, each with the monthly build known by then."""
    weeks = control.week_frame(spark, first, last)
    return control.calendar_rows(read_table(spark, root, "process_tokens"), weeks)


def latest_monthly_token(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly cutoff in the ledger: latest monthly build overall and as of it."""
    return control.monthly_by_weekly_token(read_table(spark, root, "process_tokens"))


def token_ledger_check(spark: SparkSession, root: str) -> DataFrame:
    """Token count and state of each weekly cutoff in the ledger's range."""
    return control.ledger_check(read_table(spark, root, "process_tokens"))


def mark_week_complete(spark: SparkSession, root: str, cutoffs=MARK_CUTOFFS) -> DataFrame:
    """Seed a ledger table from ``process_tokens``, mark ``cutoffs`` in order, read it back."""
    table = storage.fresh_dir(spark, "ledger")
    storage.append_rows(read_table(spark, root, "process_tokens"), table)
    for cutoff in cutoffs:
        mark_complete(spark, table, cutoff)
    return read_ledger(spark, table)


def date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Calendar labels of every day that has a top-up event."""
    events = read_table(spark, root, "topup_events")
    days = (
        events.where(F.col("event_ts").isNotNull())
        .select(F.to_date("event_ts").alias("day"))
        .distinct()
    )
    return control.date_labels(days)
