"""Where jobs write, and how a week of a week-partitioned table is replaced.

Output tables are Parquet folders partitioned by a date column (``week_end``
for features, ``delivery_date`` for feeds, ``snapshot_date`` for snapshots).
The unit of replacement is one partition, so a rebuilt week never touches
its neighbours and a rerun gives the same table.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; a
    missing setting is an error there.  A local-mode session without it (a
    test, a laptop) gets a fresh folder of its own, which is then also set
    as the session's checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared work folder, which outlives lost executors."""
    folder, context = shared_dir(df.sparkSession), df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str):
    """A fresh folder for intermediate rows, removed with them at the end."""
    folder = fresh_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def partition_path(table: str, column: str, value) -> str:
    """Folder of one partition, ``table/column=value``."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()
    return f"{table.rstrip('/')}/{column}={value}"


def replace_slice(df: DataFrame, table: str, column: str, value) -> None:
    """Replace the ``column = value`` partition of ``table`` with ``df``.

    Rows of ``df`` must all carry that value (they are checked by the
    filter below, which drops nothing when the caller is right).  The
    partition folder is overwritten, so an empty ``df`` empties the week
    while every other partition stays as it was.
    """
    lit = F.lit(value)
    rows = df.where(F.col(column) == lit).drop(column)
    rows.write.mode("overwrite").parquet(partition_path(table, column, value))


def write_partitions(df: DataFrame, table: str, column: str, grouped: bool = False) -> None:
    """Replace every ``column`` partition present in ``df``, leaving the others.

    Uses dynamic partition overwrite: one job writes all the slices, and a
    slice absent from ``df`` is untouched.  The ``rebalance`` hint groups
    rows by slice so each slice lands in few files, while adaptive
    execution splits a large slice over several writers and merges small
    ones -- no slice funnels through a single task, and no task writes a
    sliver of every slice.  Rows that lie together by slice already, as read
    from files of one slice each, are written without it (``grouped``), which
    saves a shuffle.  Files are compressed with Zstandard.
    """
    (
        (df if grouped else df.hint("rebalance", column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(column)
        .parquet(table)
    )


def read_partitioned(
    spark: SparkSession, table: str, schema: T.StructType, column: str
) -> DataFrame:
    """Read a partitioned table back with its declared schema.

    The partition column is last on disk; the result puts columns in the
    declared order.  A table that does not exist yet reads as empty.
    """
    names = [f.name for f in schema.fields]
    on_disk = T.StructType(
        [f for f in schema.fields if f.name != column]
        + [f for f in schema.fields if f.name == column]
    )
    try:
        df = (
            spark.read.schema(on_disk)
            .option("basePath", table)
            .parquet(table)
        )
    except Exception as err:  # a table folder not yet created
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], on_disk)
    return df.select(*names)


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to an unpartitioned table without rewriting earlier files."""
    df.write.mode("append").parquet(table)


def read_or_empty(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read an unpartitioned table, or an empty frame when it is absent."""
    try:
        return spark.read.schema(schema).parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    frame is returned as is and the planner picks a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def store_partitions(df: DataFrame, table: str, column: str) -> DataFrame:
    """Write ``df`` as partitions of ``table`` and return the stored rows."""
    write_partitions(df, table, column)
    return read_partitioned(df.sparkSession, table, df.schema, column)


def store_slice(df: DataFrame, table: str, column: str, value) -> DataFrame:
    """Replace one partition with ``df`` and return that partition as stored."""
    replace_slice(df, table, column, value)
    stored = read_partitioned(df.sparkSession, table, df.schema, column)
    return stored.where(F.col(column) == F.lit(value))
