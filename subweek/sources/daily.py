"""The daily load of one run date: that day's event files and an earlier day's snapshot.

Only the files of the dates asked for are opened, each once: rows are counted
while they are copied, not in a pass of their own.  An event file's rows meet
the ids taken in before (:class:`~subweek.sources.seen.SeenEvents`), so a file
that upstream sent again adds nothing, and the stored events stay unread.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from subweek import schemas
from subweek.functions.dates import as_date
from subweek.sources import feeds, storage
from subweek.sources.seen import SeenEvents

log = logging.getLogger(__name__)

LOADED = "feed string, file_date date, status string, rows_read long, rows_added long"


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err)


def _counted(frame: DataFrame, **counts) -> tuple[DataFrame, Observation]:
    seen = Observation()
    return frame.observe(seen, *[c.alias(name) for name, c in counts.items()]), seen


def _held(spark: SparkSession, folder: str) -> int:
    """Rows of a stored partition, from its files' footers."""
    try:
        return spark.read.parquet(folder).count()
    except Exception as err:
        if _missing(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return 0
        raise


def load_event_file(spark: SparkSession, feed: str, root: str, table: str, ids: str, day: dt.date) -> tuple[int, int]:
    """Load the file delivered on ``day``: rows read, and rows that ``table`` gained.

    The day's partition gets every event that no earlier day brought, once and
    as delivered, and replaces what an earlier attempt left there.
    """
    rows = feeds.read_deliveries(spark, feed, root, [day])
    seen, held = SeenEvents(spark, ids), _held(spark, storage.partition_path(table, "delivery_date", day))
    with storage.scratch_dir(spark, f"landing-{feed}") as landing:
        rows, read = _counted(rows, rows=F.count("*"))
        rows.write.parquet(landing)
        new = seen.new_events(spark.read.schema(rows.schema).parquet(landing), day)
        new, written = _counted(new, rows=F.count("*"))
        storage.replace_slice(new, table, "delivery_date", day)
    stored = spark.read.parquet(storage.partition_path(table, "delivery_date", day))
    seen.add(stored.select("event_id", F.lit(day).alias("delivery_date")))
    return read.get["rows"], written.get["rows"] - held


def load_snapshot_files(
    spark: SparkSession, root: str, table: str, day: dt.date, home_market: int = 1
) -> dict[str, tuple[int, int] | None]:
    """Load both snapshot files of ``day``, home market and others, into its partition, replacing it.

    Returns rows read and added per file; None stands for a file that isn't there.
    """
    parts = {}
    for part, feed in feeds.SNAPSHOT_PARTS.items():
        try:
            reader = spark.read.schema(schemas.SNAPSHOT_COLUMNS).options(**feeds.CSV_READ)
            parts[feed] = reader.csv(feeds.snapshot_folder(root, day, part)).withColumn("feed", F.lit(feed))
        except Exception as err:
            if not _missing(err):
                raise
    result = dict.fromkeys(feeds.SNAPSHOT_PARTS.values())
    if parts:
        folder = storage.partition_path(table, "snapshot_date", day)
        home = F.col("market_id").eqNullSafe(F.lit(home_market))
        held = dict.fromkeys(result, 0)
        if _held(spark, folder):
            held = dict(zip(result, spark.read.parquet(folder).agg(F.count_if(home), F.count_if(~home)).first()))
        both, read = _counted(reduce(DataFrame.unionByName, parts.values()), **{f: F.count_if(F.col("feed") == f) for f in parts})
        both.drop("feed").write.mode("overwrite").parquet(folder)
        result |= {feed: (read.get[feed], read.get[feed] - held[feed]) for feed in parts}
    return result


def load_day(
    spark: SparkSession,
    run_date,
    event_roots: dict[str, str],
    tables: str,
    snapshot_root: str,
    audit: str,
    lag_days: int = 2,
    home_market: int = 1,
) -> DataFrame:
    """The daily load: the event files delivered on ``run_date`` and the snapshot of ``lag_days`` before.

    ``tables`` is the folder of the stored tables: ``snapshots``, and for each
    feed its events and their ids.  One audit record is appended per file.
    Returns per file its date, status (LOADED, MISSING or FAILED), the rows
    read and the rows that its table gained.  A file that cannot be read is
    logged and leaves its table as it was; the others are loaded.
    """
    run_id, run_ts = feeds.new_run()
    day = as_date(run_date)
    snapshot_day = day - dt.timedelta(days=lag_days)
    found: list[tuple] = []

    def attempt(names: list[str], date: dt.date, load) -> None:
        try:
            for feed, rows in load().items():
                found.append((feed, date, *(("LOADED", *rows) if rows else ("MISSING", 0, 0))))
        except Exception as err:
            if not _missing(err):
                log.exception("daily load of %s: %s failed", day, ", ".join(names))
            found.extend((feed, date, "MISSING" if _missing(err) else "FAILED", 0, 0) for feed in names)

    snapshots = f"{tables}/snapshots"
    attempt(list(feeds.SNAPSHOT_PARTS.values()), snapshot_day, lambda: load_snapshot_files(spark, snapshot_root, snapshots, snapshot_day, home_market))
    for feed, root in event_roots.items():
        table, ids = event_table(tables, feed), f"{tables}/{feed}_ids"
        attempt([feed], day, lambda: {feed: load_event_file(spark, feed, root, table, ids, day)})
    storage.append_rows(feeds.audit_rows(spark, [row[:4] for row in found], run_id, run_ts), audit)
    return spark.createDataFrame(found, LOADED)


def event_table(tables: str, feed: str) -> str:
    """Where :func:`load_day` keeps the events of a feed."""
    return f"{tables}/{feed}_events"
