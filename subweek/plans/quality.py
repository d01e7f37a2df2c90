"""Delivery-quality jobs: replays, per-delivery counts, rejects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from subweek.operators import quality
from subweek.sources import storage
from subweek.sources.tables import read_table

# Feed name -> input table, for the feeds the quality report covers.
FEED_TABLES = {
    "topup": "topup_events",
    "pack": "pack_purchases",
    "adjustment": "adjustment_events",
    "low_balance": "low_balance_events",
}


def drop_replayed_events(spark: SparkSession, root: str) -> DataFrame:
    """Top-up rows that repeat an already delivered event, per event and delivery."""
    return quality.replayed_rows(read_table(spark, root, "topup_events"))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and delivery day: rows, repeats, missing keys, unknown markets, late, bad amounts."""
    markets = read_table(spark, root, "markets")
    parts = [
        quality.delivery_quality(read_table(spark, root, table), markets, feed)
        for feed, table in FEED_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Top-up and pack events staging drops, with the first rule each breaks.

    The rejected events, with all their columns, go to a quarantine table
    per feed; the result lists feed, event, delivery and reason.
    """
    markets = read_table(spark, root, "markets")
    quarantine = storage.fresh_dir(spark, "quarantine")
    out = []
    for feed, table in (("topup", "topup_events"), ("pack", "pack_purchases")):
        rejected = quality.rejected_events(read_table(spark, root, table), markets, feed)
        stored = storage.store_partitions(rejected, f"{quarantine}/{feed}", "delivery_date")
        out.append(stored.select("feed", "event_id", "delivery_date", "reason"))
    return out[0].unionByName(out[1])


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot groups that cannot give one subscriber-day, with the reason."""
    return quality.snapshot_problems(
        read_table(spark, root, "subscriber_snapshots"), read_table(spark, root, "markets")
    )


