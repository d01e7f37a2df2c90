"""Finds re-sent partitions whose content changed, whatever order their rows come in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGEST = ["rows", "sum_a", "sum_b"]


def partition_digests(rows: DataFrame, column: str) -> DataFrame:
    """Row count and two sums of row hashes for each value of ``column``.

    Sums don't depend on order and count copies.  The hash of a row covers
    which of its values are NULL, as Spark's hash alone passes over them.
    """
    cells = [c for c in rows.columns if c != column]
    whole = [*cells, *[F.col(c).isNull() for c in cells]]
    sums = [F.sum(F.xxhash64(*whole, F.lit(seed)).cast("decimal(38,0)")).alias(name) for seed, name in enumerate(DIGEST[1:])]
    return rows.groupBy(column).agg(F.count("*").alias("rows"), *sums)


def changed_partitions(stored: DataFrame, sent: DataFrame, column: str) -> list:
    """Values of ``column`` for which ``sent`` holds other rows than ``stored``; values absent from ``sent`` are none.

    Only digests are compared, so rows stay where they are.
    """
    new, old = partition_digests(sent, column), partition_digests(stored, column)
    both = new.select(column, F.struct(*DIGEST).alias("new")).join(old.select(column, F.struct(*DIGEST).alias("old")), column, "left")
    return sorted(r[0] for r in both.where(~F.col("new").eqNullSafe(F.col("old"))).select(column).collect())


def row_differences(stored: DataFrame, sent: DataFrame, column: str) -> DataFrame:
    """Per value of ``column``: rows stored and sent, and how many are gone or new, copies counted."""
    rows = stored.withColumn("side", F.lit(0)).unionByName(sent.withColumn("side", F.lit(1)))
    counts = [F.count_if(F.col("side") == k).alias(name) for k, name in enumerate(("old", "new"))]
    each = rows.groupBy(*stored.columns).agg(*counts)
    more = F.greatest(F.col("new") - F.col("old"), F.lit(0)), F.greatest(F.col("old") - F.col("new"), F.lit(0))
    return each.groupBy(column).agg(
        F.sum("old").alias("rows_loaded"), F.sum("new").alias("rows_sent"), F.sum(more[1]).alias("rows_gone"), F.sum(more[0]).alias("rows_new")
    )
