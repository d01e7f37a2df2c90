"""The event ids already taken in, stored so that a replay check never moves them.

The ids lie in a table bucketed by ``event_id``.  New deliveries are dealt to
the same buckets and meet the stored ids there, so the cost of a check
follows the new files; the history is read in place, as one narrow column.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subweek.sources import storage


class SeenEvents:
    """Ids of one feed's events, each with the delivery day that first brought it.

    ``path`` is the table's folder.  The session's catalog gets an entry for
    it when it has none, so a new session finds the ids that earlier ones
    stored there.  A new table has ``buckets`` buckets (default: the session's
    shuffle partitions) and keeps them for good.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        held = storage.read_or_empty(spark, f"{path}/buckets", "buckets int").first()
        if held is None:
            held = (buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),)
            storage.append_rows(spark.createDataFrame([held], "buckets int").coalesce(1), f"{path}/buckets")
        self.spark, self.buckets = spark, held[0]
        self.name = f"seen_events_{hashlib.md5(path.encode()).hexdigest()[:16]}"
        location = f"{path}/ids".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (event_id BIGINT, first_day DATE) USING parquet "
            f"CLUSTERED BY (event_id) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        spark.catalog.refreshTable(self.name)

    def new_events(self, deliveries: DataFrame, first_day: dt.date) -> DataFrame:
        """The events of ``deliveries`` not seen before ``first_day``, each in its earliest copy.

        Ids stored on or after ``first_day`` don't count, so that a repeated
        run finds the same new events as the first one.
        """
        before = self.spark.table(self.name).where(F.col("first_day") < F.lit(first_day)).select("event_id")
        new = deliveries.where(F.col("event_id").isNotNull()).join(before.hint("merge"), "event_id", "left_anti")
        rest = [c for c in deliveries.columns if c not in ("event_id", "delivery_date")]
        first = new.groupBy("event_id").agg(F.min(F.struct("delivery_date", *rest)).alias("first"))
        return first.select("event_id", *[F.col("first")[c].alias(c) for c in [*rest, "delivery_date"]])

    def add(self, events: DataFrame) -> None:
        """Store the ids of new events, one file a bucket."""
        ids = events.select("event_id", F.col("delivery_date").alias("first_day"))
        ids.repartition(self.buckets, "event_id").write.insertInto(self.name)
