"""Report jobs: KPIs, top-k, late data, trends, the model table and its label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subweek import schemas
from subweek.functions import cleaning, dates
from subweek.operators import control, modeling, packs, recharge, reports, sketches, staging
from subweek.plans import common
from subweek.sources import storage
from subweek.sources.tables import read_table

TOP_K = 10
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240526


def market_week_kpis(
    spark: SparkSession, root: str, first=common.FIRST_WEEK, last=common.LAST_WEEK
) -> DataFrame:
    """Weekly dashboard per market: rechargers, recharges, pack buyers, pack amount."""
    return reports.market_week_kpis(
        common.staged_recharges(spark, root),
        common.staged_packs(spark, root),
        read_table(spark, root, "markets"),
        first,
        last,
    )


def heavy_recharger_topk(
    spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF, k: int = TOP_K
) -> DataFrame:
    """The ``k`` subscribers with the largest recharge amount per market in the week."""
    return reports.top_rechargers(common.staged_recharges(spark, root), cutoff, k)


def _kept_topups(spark: SparkSession, root: str) -> DataFrame:
    return staging.kept_topups(read_table(spark, root, "topup_events"), read_table(spark, root, "markets"))


def late_arrival_weeks(
    spark: SparkSession, root: str, first=common.FIRST_WEEK, last=common.LAST_WEEK
) -> DataFrame:
    """Per week, how many kept top-ups arrived after that week's build would run."""
    return reports.late_arrivals(_kept_topups(spark, root), first, last, common.BUILD_LAG_DAYS)


def late_data_rebuild(
    spark: SparkSession, root: str, first=common.RECHARGE_BACKFILL_FIRST, last=common.LAST_WEEK
) -> DataFrame:
    """Feature rows that a rebuild with late top-ups adds or changes, per cutoff.

    Rebuilt and on-time features (events first delivered by cutoff + 2
    days) come out of one aggregation, stored once; the changes are read
    from it, and the rebuilt slices of the weeks that changed are written
    to a recharge feature table.
    """
    cutoffs = dates.sundays(first, last)
    work = storage.fresh_dir(spark, "late_rebuild")
    both_rows = reports.features_both_ways(_kept_topups(spark, root), cutoffs, common.BUILD_LAG_DAYS)
    both = storage.store_partitions(both_rows, f"{work}/both", "week_end")
    changes = reports.rebuild_changes(both)
    weeks = [r[0] for r in changes.select("week_end").distinct().collect()]
    if weeks:
        rebuilt = both.where(F.col("week_end").isin(weeks)).select(
            "market_id", "week_end", "msisdn", *schemas.RECHARGE_FEATURES
        )
        storage.write_partitions(rebuilt, f"{work}/recharge_features", "week_end")
    return changes


def _require_token(spark: SparkSession, root: str, week: dt.date) -> None:
    tokens = read_table(spark, root, "process_tokens")
    if not control.has_token(tokens, control.WEEKLY, week):
        raise RuntimeError(f"no weekly build token for {week.isoformat()}; trend not run")


def trend_12w(spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF) -> DataFrame:
    """Recharge and pack totals and active weeks over the twelve weeks up to a built cutoff."""
    w = dates.require_sunday(cutoff)
    _require_token(spark, root, w)
    return reports.trend(
        common.staged_recharges(spark, root),
        common.staged_packs(spark, root),
        w - dt.timedelta(days=7 * 12),
        w,
        "12w",
    )


def trend_4w(spark: SparkSession, root: str, start=None) -> DataFrame:
    """Totals and active weeks over the four weeks after ``start`` (default: cutoff - 28)."""
    start = dates.as_date(start) if start else common.DEFAULT_CUTOFF - dt.timedelta(days=28)
    end = start + dt.timedelta(days=28)
    _require_token(spark, root, end)
    return reports.trend(
        common.staged_recharges(spark, root), common.staged_packs(spark, root), start, end, "4w"
    )


def model_rows(spark: SparkSession, root: str, cutoff) -> DataFrame:
    """The model table of one cutoff, computed from the raw tables."""
    w = dates.require_sunday(cutoff)
    population = staging.active_population(read_table(spark, root, "subscriber_snapshots"), w)
    rf = recharge.recharge_features(common.staged_recharges(spark, root), w)
    pf = packs.pack_features(common.staged_packs(spark, root), w)
    return reports.model_table(population, rf, pf)


def model_abt(spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF) -> DataFrame:
    """Active subscribers with their 41 features, stored as the week's slice."""
    w = dates.require_sunday(cutoff)
    out = model_rows(spark, root, w)
    return storage.store_slice(out, storage.fresh_dir(spark, "model_abt"), "week_end", w)


def no_recharge_4w_label(spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF) -> DataFrame:
    """Whether each active subscriber makes no top-up in the next four weeks."""
    w = dates.require_sunday(cutoff)
    if w > common.LAST_LABEL_WEEK:
        raise ValueError(f"the four weeks after {w} are not complete; the last cutoff is {common.LAST_LABEL_WEEK}")
    population = staging.active_population(read_table(spark, root, "subscriber_snapshots"), w)
    return reports.no_recharge_label(population, common.staged_recharges(spark, root), w)


def _all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The daily snapshots of the whole period, archived ones included."""
    return read_table(spark, root, "subscriber_snapshots").unionByName(read_table(spark, root, "snapshot_archive"))


def no_recharge_4w_label_backfill(
    spark: SparkSession, root: str, first=common.FIRST_WEEK, last=common.LAST_LABEL_WEEK
) -> DataFrame:
    """The no-recharge label of every cutoff whose four following weeks are complete."""
    weeks = dates.sundays(first, last)
    population = staging.active_population(_all_snapshots(spark, root), weeks)
    return reports.no_recharge_labels(population, common.staged_recharges(spark, root), weeks)


def model_abt_backfill(
    spark: SparkSession, root: str, first=common.FIRST_MODEL_WEEK, last=common.LAST_WEEK
) -> DataFrame:
    """The model table of every cutoff with a full lookback, one stored slice per week."""
    weeks = dates.sundays(first, last)
    population = staging.active_population(_all_snapshots(spark, root), weeks)
    rf = recharge.recharge_features(common.staged_recharges(spark, root), weeks)
    pf = packs.pack_features(common.staged_packs(spark, root), weeks)
    out = reports.model_table_weeks(population, rf, pf)
    return storage.store_partitions(out, storage.fresh_dir(spark, "model_abt_backfill"), "week_end")


def adjustment_week_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count and signed amount of balance adjustments per subscriber, week and reason."""
    events, markets = (read_table(spark, root, t) for t in ("adjustment_events", "markets"))
    kept = (
        staging.first_delivery(events)
        .withColumns({"msisdn": cleaning.clean_msisdn("msisdn"), "week_end": dates.week_end(cleaning.activity_date())})
        .withColumn("reason_code", F.upper(F.trim("reason_code")))
        .withColumn("reason_code", F.when(F.col("reason_code") != "", F.col("reason_code")))
        .where("msisdn is not null and week_end is not null and amount is not null")
        .join(markets.select("market_id"), "market_id", "left_semi")
    )
    out = kept.groupBy("market_id", "msisdn", "week_end", "reason_code").agg(
        F.count("*").alias("adjustments"), F.sum("amount").cast("decimal(18,2)").alias("amount")
    )
    return storage.store_partitions(out, storage.fresh_dir(spark, "adjustment_week_totals"), "week_end")


def sampled_abt(
    spark: SparkSession,
    root: str,
    cutoff=common.DEFAULT_CUTOFF,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """A reproducible Bernoulli sample of the model table, drawn row by row."""
    return reports.keyed_sample(model_rows(spark, root, cutoff), fraction, seed, ["market_id", "msisdn", "week_end"])


def approx_weekly_rechargers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct recharging subscribers per market and week."""
    kept = _kept_topups(spark, root)
    return sketches.weekly_distinct_rechargers(kept.withColumn("week_end", dates.week_end("activity_date")))


def approx_topup_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of single top-up amounts per market."""
    return sketches.amount_quantiles(_kept_topups(spark, root))


def approx_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Lines holding at least one percent of their market's top-ups."""
    return sketches.heavy_lines(_kept_topups(spark, root))


SEGMENT_CUTOFF = dt.date(2024, 5, 26)
CLASSIFIER_TRAINING_WEEKS = (dt.date(2024, 4, 14), dt.date(2024, 4, 21), dt.date(2024, 4, 28))
FORECAST_TRAINING_WEEKS = 8


def subscriber_segments(spark: SparkSession, root: str, cutoff=SEGMENT_CUTOFF, k: int = 5) -> DataFrame:
    """Five behaviour segments per market by k-means on the six band averages."""
    w = dates.require_sunday(cutoff)
    features = recharge.recharge_features(common.staged_recharges(spark, root), w)
    # Stored, as standardising and the final join each read them again.
    stored = storage.store_slice(features, storage.fresh_dir(spark, "segment_features"), "week_end", w)
    return modeling.segments(stored, k)


def model_feature_drift(
    spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF, training_weeks=CLASSIFIER_TRAINING_WEEKS
) -> DataFrame:
    """Whether the no-recharge model still fits its input: each feature's shift since training."""
    w = dates.require_sunday(cutoff)
    weeks = [dates.require_sunday(t) for t in training_weeks] + [w]
    rows = reports.model_table_weeks(
        staging.active_population(read_table(spark, root, "subscriber_snapshots"), weeks),
        recharge.recharge_features(common.staged_recharges(spark, root), weeks),
        packs.pack_features(common.staged_packs(spark, root), weeks),
    )
    table = storage.store_partitions(rows, storage.fresh_dir(spark, "drift_rows"), "week_end")
    return modeling.feature_drift(table.where(F.col("week_end").isin(weeks[:-1])), table.where(F.col("week_end") == w))


def no_recharge_4w_model(
    spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF, training_weeks=CLASSIFIER_TRAINING_WEEKS
) -> DataFrame:
    """Train the no-recharge classifier on past weeks and score the cutoff week.

    Training rows are the model tables of ``training_weeks`` with their
    labels, whose four-week windows must end by the cutoff so nothing after
    it feeds training.  The model and its training weeks are saved, and the
    scores written as the cutoff's slice.
    """
    w = dates.require_sunday(cutoff)
    weeks = [dates.require_sunday(t) for t in training_weeks]
    if max(weeks) + dt.timedelta(days=28) > w:
        raise ValueError("training labels would look past the cutoff")
    snapshots = read_table(spark, root, "subscriber_snapshots")
    rdaily = common.staged_recharges(spark, root)
    pdaily = common.staged_packs(spark, root)
    population = staging.active_population(snapshots, weeks + [w])
    rf = recharge.recharge_features(rdaily, weeks + [w])
    pf = packs.pack_features(pdaily, weeks + [w])
    labels = reports.no_recharge_labels(population.where(F.col("week_end").isin(weeks)), rdaily, weeks)
    folder = storage.fresh_dir(spark, "no_recharge_model")
    # The learner passes over its input several times; it reads a stored
    # training table instead of recomputing staging and features each pass.
    abt = storage.store_partitions(reports.model_table_weeks(population, rf, pf), f"{folder}/abt", "week_end")
    abt.where(F.col("week_end").isin(weeks)).join(labels, ["market_id", "msisdn", "week_end"]).write.parquet(
        f"{folder}/training"
    )
    model = modeling.train_no_recharge(spark.read.parquet(f"{folder}/training"))
    model.write().save(f"{folder}/model")
    spark.createDataFrame([(t,) for t in weeks], "training_week date").write.parquet(f"{folder}/training_weeks")
    scores = modeling.score_no_recharge(model, abt.where(F.col("week_end") == F.lit(w)))
    return storage.store_slice(scores, f"{folder}/scores", "week_end", w)


def recharge_amount_forecast(
    spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF, training_weeks: int = FORECAST_TRAINING_WEEKS
) -> DataFrame:
    """Next week's recharge amount per subscriber of the cutoff's lookback.

    A regressor learns the next week's amount from twelve weeks of weekly
    amounts at the ``training_weeks`` cutoffs before ``cutoff`` (whose next
    week is known by then), then forecasts the week after ``cutoff``.
    """
    w = dates.require_sunday(cutoff)
    folder = storage.fresh_dir(spark, "recharge_forecast")
    weekly = modeling.weekly_amounts(common.staged_recharges(spark, root))
    weekly.where(F.col("week_end") <= F.lit(w)).write.parquet(f"{folder}/weekly")
    weekly = spark.read.parquet(f"{folder}/weekly")
    train_at = modeling.training_cutoffs(w, training_weeks)
    # Stored so the learner's passes read a table, not the staging lineage.
    modeling.forecast_training(weekly, train_at).write.parquet(f"{folder}/training")
    model = modeling.train_forecast(spark.read.parquet(f"{folder}/training"))
    return modeling.forecast(model, modeling.forecast_inputs(weekly, [w]))
