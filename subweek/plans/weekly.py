"""The weekly build, its backfill and the scheduled launcher.

A build for cutoff Sunday ``W`` writes six tables, each as its ``week_end``
slice, then appends the week's completion token to the ledger:

============== ===========================================================
calendar       one row: W-6, W, latest monthly build date, ``VA``
population     subscribers active in the week
recharge_daily staged daily recharges of the twelve weeks W-77 .. W
recharge_features the 28 recharge features
pack_daily     staged daily packs of week W
pack_features  the 13 pack features
============== ===========================================================

Every write replaces whole partitions, so a rerun gives the same tables,
an empty result empties its week, and other weeks stay as they were.  The
token comes last: a failure in any step leaves the week without it, and a
rerun adds no second token.  Feature tables are computed from the staged
tables as stored, which cuts the lineage back to the raw feeds.

A finished week is never written over.  Its rebuild writes all six tables to
a folder of its own and then publishes them with one row in the store's list
of releases.  Readers (:func:`read_week`) follow that list, so they find the
old week until that row exists and the whole new one afterwards.  A rebuild
that fails leaves the list, the old tables and their token as they were.

Multi-market and single-market builds use separate stores, so neither
overwrites the other's weeks.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subweek import schemas
from subweek.functions import dates
from subweek.operators import control, packs, recharge, reports, staging
from subweek.plans import common, ledger, rolling
from subweek.plans.common import run_together
from subweek.sources import storage
from subweek.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

TABLES = (
    "calendar",
    "population",
    "recharge_daily",
    "recharge_features",
    "pack_daily",
    "pack_features",
)

RELEASE = "week_end date, release int, folder string"

LAUNCH_RUN_DATE = dt.date(2024, 5, 28)
REPLACE_WEEKS = (dt.date(2024, 5, 5), dt.date(2024, 5, 12), dt.date(2024, 5, 19), dt.date(2024, 5, 26))
BUILD_COUNTS = "table_name string, week_end date, rows bigint"


@dataclass(frozen=True)
class WeekStore:
    """Folder of one build variant's tables and ledger.

    ``market_id`` set means the single-market variant: rows of that market
    only, keyed by msisdn alone.
    """

    root: str
    market_id: int | None = None

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def releases(self) -> str:
        return f"{self.root}/releases"

    @property
    def keys(self) -> tuple[str, ...]:
        return ("msisdn",) if self.market_id is not None else ("market_id", "msisdn")

    def scoped(self, df: DataFrame) -> DataFrame:
        """The rows this store keeps: one market without its column, or all."""
        return common.single_market(df, self.market_id) if self.market_id is not None else df


@dataclass
class Inputs:
    """Raw inputs of a build: staged daily tables, snapshots and monthly tokens."""

    recharge_daily: DataFrame
    pack_daily: DataFrame
    snapshots: DataFrame
    monthly_tokens: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, delivered_by: dt.date | None = None) -> "Inputs":
        """Inputs staged from raw deliveries: all of them, or those up to ``delivered_by``."""
        return cls(
            recharge_daily=common.staged_recharges(spark, root, delivered_by),
            pack_daily=common.staged_packs(spark, root, delivered_by),
            snapshots=read_table(spark, root, "subscriber_snapshots"),
            monthly_tokens=read_table(spark, root, "process_tokens"),
        )

    @classmethod
    def from_loaded(
        cls, spark: SparkSession, root: str, topup_table: str, pack_table: str, weeks: list[dt.date]
    ) -> "Inputs":
        """Inputs staged from loaded feed tables (each event once) for ``weeks``.

        Only the activity dates the weeks need are read: the lookback of the
        earliest week through the latest week, as a range that reaches the
        Parquet reader.  Snapshots, markets and tokens come from ``root``.
        """
        weeks = sorted(weeks)
        days = (weeks[0] - dt.timedelta(days=recharge.LOOKBACK_DAYS + 6), weeks[-1])
        markets = read_table(spark, root, "markets")
        topups = storage.read_partitioned(spark, topup_table, schemas.TOPUP_EVENTS, "delivery_date")
        packs_ = storage.read_partitioned(spark, pack_table, schemas.PACK_PURCHASES, "delivery_date")
        return cls(
            recharge_daily=staging.stage_recharges(topups, markets, unique_events=True, days=days),
            pack_daily=staging.stage_packs(packs_, markets, unique_events=True, days=days),
            snapshots=read_table(spark, root, "subscriber_snapshots"),
            monthly_tokens=read_table(spark, root, "process_tokens"),
        )


    @classmethod
    def from_staged(cls, spark: SparkSession, root: str, staged: str) -> "Inputs":
        """Inputs whose daily tables :func:`subweek.plans.rolling.advance` keeps up to date in ``staged``.

        A build then reads the stored days of its weeks, and no events at all.
        """
        return cls(
            recharge_daily=rolling.staged(spark, staged, rolling.RECHARGES),
            pack_daily=rolling.staged(spark, staged, rolling.PACKS),
            snapshots=read_table(spark, root, "subscriber_snapshots"),
            monthly_tokens=read_table(spark, root, "process_tokens"),
        )


def _schema(store: WeekStore, full: T.StructType) -> T.StructType:
    if store.market_id is None:
        return full
    return T.StructType([f for f in full.fields if f.name != "market_id"])


def _read(spark: SparkSession, store: WeekStore, name: str, schema) -> DataFrame:
    return storage.read_partitioned(spark, store.table(name), _schema(store, schema), "week_end")


def holders(spark: SparkSession, store: WeekStore, weeks: list[dt.date]) -> dict[dt.date, WeekStore]:
    """Where each week's tables stand: in the store, or in the folder of its latest rebuild."""
    releases = storage.read_or_empty(spark, store.releases, T.StructType.fromDDL(RELEASE))
    latest = releases.groupBy("week_end").agg(F.max(F.struct("release", "folder"))["folder"].alias("folder"))
    moved = {r["week_end"]: WeekStore(f"{store.root}/{r['folder']}", store.market_id) for r in latest.collect()}
    return {w: moved.get(w, store) for w in weeks}


def slices(name: str, week: dt.date) -> list[dt.date]:
    """The ``week_end`` slices of a table that belong to one week's build."""
    return lookback_weeks(week) if name == "recharge_daily" else [week]


def read_week(spark: SparkSession, store: WeekStore, name: str, cutoff) -> DataFrame:
    """One table of a finished week, as its latest complete build left it.

    ``recharge_daily`` has the twelve weeks that the build's features look back on.
    """
    week = dates.require_sunday(cutoff)
    table = holders(spark, store, [week])[week].table(name)
    return spark.read.option("basePath", table).parquet(table).where(F.col("week_end").isin(slices(name, week)))


def replace_weeks(df: DataFrame, table: str, weeks: list[dt.date]) -> None:
    """Replace the listed week slices with ``df``'s rows; absent weeks become empty.

    One week is a static overwrite of its partition.  For several, the rows
    are persisted once (recomputed from lineage if an executor is lost),
    their weeks listed, and one dynamic-overwrite job writes the weeks that
    have rows; weeks of the list without rows are then overwritten as empty
    slices.
    """
    if len(weeks) == 1:
        storage.replace_slice(df, table, "week_end", weeks[0])
        return
    rows = df.where(F.col("week_end").isin(weeks)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = {r[0] for r in rows.select("week_end").distinct().collect()}
        if present:
            storage.write_partitions(rows, table, "week_end")
        for week in weeks:
            if week not in present:
                storage.replace_slice(rows.limit(0), table, "week_end", week)
    finally:
        rows.unpersist()


def stage_weeks(spark: SparkSession, store: WeekStore, inputs: Inputs, recharge_weeks, pack_weeks) -> None:
    """Write the staged daily tables of the given weeks into the store."""
    run_together(
        lambda: replace_weeks(store.scoped(inputs.recharge_daily), store.table("recharge_daily"), list(recharge_weeks)),
        lambda: replace_weeks(store.scoped(inputs.pack_daily), store.table("pack_daily"), list(pack_weeks)),
    )


def lookback_weeks(cutoff: dt.date) -> list[dt.date]:
    """The twelve week ends W-77 .. W of a cutoff's lookback."""
    return [cutoff - dt.timedelta(days=7 * i) for i in range(recharge.LOOKBACK_WEEKS - 1, -1, -1)]


def calendar_weeks(spark: SparkSession, tokens: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """Calendar rows of several weeks; the monthly date is the ledger's latest."""
    latest = control.latest_date(tokens, control.MONTHLY).scalar()
    frame = spark.createDataFrame([(w,) for w in weeks], "week_end date")
    return frame.select(
        F.date_sub("week_end", 6).alias("week_start"),
        "week_end",
        latest.alias("last_monthly_date"),
        F.lit(control.VALID_STATUS).alias("status"),
    )


def write_calendar_and_population(spark: SparkSession, store: WeekStore, inputs: Inputs, weeks: list[dt.date]) -> None:
    """Calendar and population slices of the weeks (they do not need staging)."""
    calendar = calendar_weeks(spark, inputs.monthly_tokens, weeks)
    population = store.scoped(staging.active_population(inputs.snapshots, weeks))
    run_together(
        lambda: replace_weeks(calendar, store.table("calendar"), weeks),
        lambda: replace_weeks(population, store.table("population"), weeks),
    )


def write_features(spark: SparkSession, store: WeekStore, weeks: list[dt.date]) -> None:
    """Recharge and pack feature slices of the weeks, from the stored staging.

    Each table is one job for all the weeks: features of many cutoffs come
    out of one grouped aggregation.
    """
    rdaily = _read(spark, store, "recharge_daily", schemas.RECHARGE_DAILY)
    pdaily = _read(spark, store, "pack_daily", schemas.PACK_DAILY)
    rf = recharge.recharge_features(rdaily, weeks, keys=store.keys)
    pf = packs.pack_features(pdaily, weeks, keys=store.keys)
    run_together(
        lambda: replace_weeks(rf, store.table("recharge_features"), weeks),
        lambda: replace_weeks(pf, store.table("pack_features"), weeks),
    )


def week_counts(spark: SparkSession, store: WeekStore, weeks: list[dt.date]) -> list[tuple]:
    """Rows stored per week in each of the six tables, as (table, week, rows).

    ``recharge_daily`` counts each week's twelve-week lookback, the others
    the week's own slice.  One grouped count per table, run concurrently;
    the per-week totals (one row per week) are combined on the driver.
    """
    per_table: dict[tuple[str, WeekStore], dict] = {}

    held = holders(spark, store, weeks)

    def count(name: str, holder: WeekStore) -> None:
        df = spark.read.option("basePath", holder.table(name)).parquet(holder.table(name))
        per_table[name, holder] = {r[0]: r[1] for r in df.groupBy("week_end").count().collect()}

    run_together(*[(lambda n=name, h=holder: count(n, h)) for holder in set(held.values()) for name in TABLES])
    return [(name, w, sum(per_table[name, held[w]].get(x, 0) for x in slices(name, w))) for name in TABLES for w in weeks]


def mark_weeks(spark: SparkSession, store: WeekStore, weeks: list[dt.date]) -> None:
    """Append one weekly token per week that has none yet, in one write."""
    held = {
        r[0]
        for r in control.valid_tokens(ledger.read_ledger(spark, store.ledger), control.WEEKLY)
        .select("process_date")
        .distinct()
        .collect()
    }
    rows = [(control.WEEKLY, w.strftime("%Y%m%d")) for w in weeks if w not in held]
    if rows:
        storage.append_rows(spark.createDataFrame(rows, "token string, process_key string"), store.ledger)


def build_weeks(spark: SparkSession, store: WeekStore, inputs: Inputs, weeks, stage: bool = True) -> None:
    """Build weeks into ``store``, then mark them complete.

    Tokens are appended only after every table of every week is written,
    so a failure leaves the weeks without tokens and a rerun rebuilds them.
    With ``stage=False`` the staged daily tables are already in the store.
    """
    weeks = sorted({dates.require_sunday(w) for w in weeks})
    log.info("building weeks %s .. %s into %s", weeks[0], weeks[-1], store.root)
    steps = [lambda: write_calendar_and_population(spark, store, inputs, weeks)]
    if stage:
        needed = dates.sundays(weeks[0] - dt.timedelta(days=recharge.LOOKBACK_DAYS), weeks[-1])
        steps.append(lambda: stage_weeks(spark, store, inputs, needed, weeks))
    run_together(*steps)
    write_features(spark, store, weeks)
    mark_weeks(spark, store, weeks)
    log.info("weeks %s .. %s complete", weeks[0], weeks[-1])


def rebuild_week(spark: SparkSession, store: WeekStore, inputs: Inputs, cutoff) -> None:
    """Build a finished week anew beside the old one, then publish all its tables together.

    Appending the release is a single new file, which exists whole or not at
    all.  Releases that newer ones replace stay on storage for readers that
    still use them.
    """
    week = dates.require_sunday(cutoff)
    folder = f"rebuilt/{week.isoformat()}-{uuid.uuid4().hex[:12]}"
    build_weeks(spark, WeekStore(f"{store.root}/{folder}", store.market_id), inputs, [week])
    releases = storage.read_or_empty(spark, store.releases, T.StructType.fromDDL(RELEASE))
    last = releases.where(F.col("week_end") == F.lit(week)).agg(F.max("release")).first()[0]
    storage.append_rows(spark.createDataFrame([(week, (last or 0) + 1, folder)], RELEASE).coalesce(1), store.releases)
    log.info("week %s rebuilt in %s", week, folder)


def build_week(spark: SparkSession, store: WeekStore, inputs: Inputs, cutoff) -> list[tuple]:
    """Build one week into ``store`` and mark it complete; return its row counts.

    A week that has its token is rebuilt beside the old one (see :func:`rebuild_week`).
    """
    w = dates.require_sunday(cutoff)
    if control.has_token(ledger.read_ledger(spark, store.ledger), control.WEEKLY, w):
        rebuild_week(spark, store, inputs, w)
    else:
        build_weeks(spark, store, inputs, [w])
    return week_counts(spark, store, [w])


def counts_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BUILD_COUNTS)


def weekly_build_multi(spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF) -> DataFrame:
    """Build one week of the multi-market tables; one count row per table."""
    store = WeekStore(storage.fresh_dir(spark, "weekly_multi"))
    return counts_frame(spark, build_week(spark, store, Inputs.from_folder(spark, root), cutoff))


def weekly_build_single(
    spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF, market_id: int = common.DEFAULT_MARKET
) -> DataFrame:
    """Build one week of one market's tables, keyed by msisdn, in its own store."""
    store = WeekStore(storage.fresh_dir(spark, f"weekly_market{market_id}"), market_id)
    return counts_frame(spark, build_week(spark, store, Inputs.from_folder(spark, root), cutoff))


def backfill_weeks(spark: SparkSession, store: WeekStore, inputs: Inputs, weeks: list[dt.date]) -> list[tuple]:
    """Build weeks in order, skipping those whose token is already in the ledger.

    The daily tables are staged once, for the weeks that no finished build
    has stored.  Then each week without a token is built and marked before
    the next one starts, so a restart after a stop resumes at the first week
    without a token and rewrites nothing of a finished one.
    """
    held = {
        r[0]
        for r in control.valid_tokens(ledger.read_ledger(spark, store.ledger), control.WEEKLY)
        .select("process_date")
        .collect()
    }
    todo = sorted(w for w in weeks if w not in held)
    if todo:
        settled = {day for w in held for day in lookback_weeks(w)}
        needed = dates.sundays(todo[0] - dt.timedelta(days=recharge.LOOKBACK_DAYS), todo[-1])
        stage_weeks(spark, store, inputs, [w for w in needed if w not in settled], todo)
    for week in todo:
        build_weeks(spark, store, inputs, [week], stage=False)
    skipped = [w for w in weeks if w in held]
    if skipped:
        log.info("weeks already built, skipped: %s", ", ".join(str(w) for w in skipped))
    return week_counts(spark, store, weeks)


def weekly_backfill(
    spark: SparkSession, root: str, first=common.SNAPSHOT_FIRST_WEEK, last=common.LAST_WEEK
) -> DataFrame:
    """Build every week of [first, last] in order into a store with its own ledger."""
    store = WeekStore(storage.fresh_dir(spark, "weekly_backfill"))
    inputs = Inputs.from_folder(spark, root)
    return counts_frame(spark, backfill_weeks(spark, store, inputs, dates.sundays(first, last)))


def replace_week_slice(spark: SparkSession, root: str) -> DataFrame:
    """Replace single weeks of a stored recharge feature table and read it back.

    The table first holds four weeks of features; then one week is replaced
    by an empty result and the last by market 1's rows only.
    """
    daily = common.staged_recharges(spark, root)
    table = storage.fresh_dir(spark, "recharge_features")
    storage.write_partitions(recharge.recharge_features(daily, list(REPLACE_WEEKS)), table, "week_end")
    features = recharge.recharge_features(daily, REPLACE_WEEKS[3])
    storage.replace_slice(features.limit(0), table, "week_end", REPLACE_WEEKS[1])
    storage.replace_slice(features.where(F.col("market_id") == 1), table, "week_end", REPLACE_WEEKS[3])
    return storage.read_partitioned(spark, table, features.schema, "week_end")


def _trend_from(store: WeekStore, inputs: Inputs, week: dt.date, after: dt.date, suffix: str, spark) -> DataFrame:
    if not control.has_token(ledger.read_ledger(spark, store.ledger), control.WEEKLY, week):
        raise RuntimeError(f"no weekly token for {week.isoformat()}")
    # The build has stored the recharges of the whole lookback, but packs of its own week only.
    recharges = read_week(spark, store, "recharge_daily", week)
    trend = reports.trend(recharges, store.scoped(inputs.pack_daily), after, week, suffix, store.keys)
    return storage.store_slice(trend, store.table(f"trend_{suffix}"), "week_end", week)


def launch(spark: SparkSession, store: WeekStore, inputs: Inputs, run_date) -> list[tuple]:
    """Scheduled run: cutoff = last Sunday before ``run_date``, build, then trends.

    Returns (stage, week_end, status, rows) per stage.  A failed stage stops
    the run; later stages are SKIPPED.
    """
    w = dates.last_sunday_before(run_date)
    stages = [
        ("build", lambda: dict((t, n) for t, _, n in build_week(spark, store, inputs, w))["recharge_features"]),
        ("trend_12w", lambda: _trend_from(store, inputs, w, w - dt.timedelta(days=84), "12w", spark).count()),
        ("trend_4w", lambda: _trend_from(store, inputs, w, w - dt.timedelta(days=28), "4w", spark).count()),
    ]
    out, failed = [], False
    for name, run in stages:
        if failed:
            out.append((name, w, "SKIPPED", 0))
            log.info("stage %s skipped", name)
            continue
        try:
            rows = int(run())
            out.append((name, w, "OK", rows))
            log.info("stage %s ok, %d rows", name, rows)
        except Exception:
            log.exception("stage %s failed", name)
            out.append((name, w, "FAILED", 0))
            failed = True
    return out


def launch_staged(spark: SparkSession, store: WeekStore, root: str, staged: str, run_date) -> list[tuple]:
    """Take the deliveries since the last run into ``staged``, then :func:`launch` on its tables."""
    topups, purchases, markets = read_tables(spark, root, "topup_events", "pack_purchases", "markets")
    delivered = topups.select("delivery_date").union(purchases.select("delivery_date")).agg(F.max("delivery_date")).first()[0]
    if delivered is not None:
        rolling.advance(spark, staged, topups, purchases, markets, delivered)
    return launch(spark, store, Inputs.from_staged(spark, root, staged), run_date)


def weekly_launcher(spark: SparkSession, root: str, run_date=LAUNCH_RUN_DATE) -> DataFrame:
    """The scheduled weekly run for ``run_date``, one status row per stage."""
    store = WeekStore(storage.fresh_dir(spark, "weekly_launch"))
    rows = launch_staged(spark, store, root, f"{store.root}/staged", run_date)
    return spark.createDataFrame(rows, "stage string, week_end date, status string, rows bigint")


def main(argv: list[str] | None = None) -> int:
    """Command-line weekly run: ``python -m subweek.plans.weekly --tables DIR --store DIR``.

    Takes in the deliveries since the last run, builds the week of the last
    Sunday before ``--run-date`` (default today) into ``--store`` and runs the trend jobs; prints one line per stage and
    exits with status 1 when a stage failed.
    """
    import argparse

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--tables", required=True, help="folder of input tables")
    parser.add_argument("--store", required=True, help="folder of the weekly tables and ledger")
    parser.add_argument("--staged", help="folder of the daily tables kept between runs (default: staged, in the store)")
    parser.add_argument("--run-date", default=dt.date.today().isoformat())
    parser.add_argument("--market", type=int, default=None, help="build one market, keyed by msisdn")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("subweek-weekly").getOrCreate()
    store = WeekStore(args.store.rstrip("/"), args.market)
    rows = launch_staged(spark, store, args.tables, args.staged or f"{store.root}/staged", args.run_date)
    for stage, week, status, n in rows:
        print(f"{stage}\t{week}\t{status}\t{n}")
    return 1 if any(status == "FAILED" for _, _, status, _ in rows) else 0


if __name__ == "__main__":
    raise SystemExit(main())
