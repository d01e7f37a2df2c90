"""Structured Streaming: continuous feed ingest and running weekly totals.

Two stages, each restartable from its checkpoint:

1. **Ingest** (:func:`start_ingest`): delivered CSV files are read as a file
   stream.  Each micro-batch keeps one copy per event (its earliest
   delivery in the batch), drops events already in the event table (the
   table itself is the de-duplication state, so repeats are never added
   however late they come) and appends the rest, partitioned by
   ``delivery_date``.  A replayed batch finds its events already present
   and appends nothing, so a restart neither loses nor doubles events.

2. **Totals** (:func:`start_week_totals`): the event table is read as a
   stream (each event exactly once), cleaned like staging, and summed per
   subscriber and week by a stateful aggregation without a watermark -- an
   event forty days late still updates its week.  Each micro-batch's
   updated totals are upserted into the week partitions they touch.  The
   totals are absolute values from the checkpointed state, so replaying a
   batch writes the same rows again.

Files must arrive in delivery order, as daily deliveries do.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subweek import schemas
from subweek.functions import cleaning, dates
from subweek.operators.staging import first_delivery, known_markets
from subweek.sources import storage
from subweek.sources.feeds import CSV_READ, feed_table_schema

log = logging.getLogger(__name__)

TOPUP_TOTAL_KEYS = ("market_id", "msisdn", "week_end")
PACK_TOTAL_KEYS = ("market_id", "msisdn", "week_end", "pack_type")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def ingest_batch(batch: DataFrame, table: str, schema) -> None:
    """Append the batch's events that the table does not hold yet.

    The micro-batch is used by two actions, so it is persisted for the
    call (and recomputed from its files if an executor is lost).
    """
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = batch.agg(F.min("event_id"), F.max("event_id")).first()
        if bounds[0] is None:
            return
        loaded = storage.read_partitioned(spark, table, schema, "delivery_date")
        known = loaded.where(F.col("event_id").between(bounds[0], bounds[1])).select("event_id")
        new = first_delivery(batch).join(known, "event_id", "left_anti").select(*schema.names)
        new.hint("rebalance", "delivery_date").write.mode("append").partitionBy("delivery_date").parquet(table)
    finally:
        batch.unpersist()


def start_ingest(
    spark: SparkSession,
    feed: str,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Stream delivered files of ``feed`` from ``source`` into ``table``."""
    schema = feed_table_schema(feed)
    stream = (
        spark.readStream.schema(schema)
        .options(**CSV_READ)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(source)
    )
    writer = (
        stream.writeStream.foreachBatch(lambda df, _id: ingest_batch(df, table, schema))
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest_{feed}_{abs(hash(table)) % 10_000}")
    )
    return _trigger(writer, available_now, interval).start()


def _clean_topups(events: DataFrame, market_ids: DataFrame) -> DataFrame:
    return (
        events.join(market_ids, "market_id", "left_semi")
        .withColumn("msisdn", cleaning.clean_msisdn("msisdn"))
        .where(
            F.col("msisdn").isNotNull()
            & F.col("event_ts").isNotNull()
            & F.col("amount").isNotNull()
            & (F.col("amount") > 0)
        )
        .withColumn("activity_date", cleaning.activity_date("event_ts"))
        .withColumn("week_end", dates.week_end("activity_date"))
    )


def _clean_packs(events: DataFrame, market_ids: DataFrame) -> DataFrame:
    return (
        events.join(market_ids, "market_id", "left_semi")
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
        .withColumn("week_end", dates.week_end("activity_date"))
    )


def upsert_totals(batch: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Replace the batch's keys in the week partitions they touch.

    Untouched rows of those weeks are kept; the merged weeks are written
    to a scratch folder first, because a table cannot be overwritten while
    it is being read.  The micro-batch is persisted for the call, since
    it is used by several actions.
    """
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weeks = [r[0] for r in batch.select("week_end").distinct().collect()]
        if not weeks:
            return
        old = storage.read_partitioned(spark, table, batch.schema, "week_end").where(F.col("week_end").isin(weeks))
        cond = None
        for k in keys:
            c = old[k].eqNullSafe(batch[k])
            cond = c if cond is None else cond & c
        kept = old.join(batch, cond, "left_anti")
        merged = kept.unionByName(batch)
        with storage.scratch_dir(spark, "merge") as step:
            merged.write.parquet(step)
            storage.write_partitions(spark.read.schema(merged.schema).parquet(step), table, "week_end")
    finally:
        batch.unpersist()


def start_week_totals(
    spark: SparkSession,
    kind: str,
    events_table: str,
    markets: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running weekly totals per subscriber (``kind`` 'topup') or per type ('pack')."""
    feed = "topup" if kind == "topup" else "pack"
    schema = feed_table_schema(feed)
    events = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(events_table)
    )
    market_ids = known_markets(markets)
    if kind == "topup":
        keys = TOPUP_TOTAL_KEYS
        totals = _clean_topups(events, market_ids).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("amount").cast(schemas.MONEY).alias("amount"),
            F.max("activity_date").alias("last_activity_date"),
        )
    else:
        keys = PACK_TOTAL_KEYS
        totals = _clean_packs(events, market_ids).groupBy(*keys).agg(
            F.sum("qty").alias("qty"),
            F.sum("amount").cast(schemas.MONEY).alias("amount"),
        )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, _: upsert_totals(df, table, keys))
        .option("checkpointLocation", checkpoint)
        .queryName(f"totals_{kind}_{abs(hash(table)) % 10_000}")
    )
    return _trigger(writer, available_now, interval).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
