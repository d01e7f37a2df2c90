"""Plan shape: pruning reaches the scans, one shuffle for the features, no Python."""

import contextlib
import datetime as dt
import io
import re
import tempfile

import pytest

from subweek import schemas
from subweek.operators import packs, recharge
from subweek.plans import common
from subweek.sources import storage

W = common.DEFAULT_CUTOFF


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored_daily(spark, small_root):
    table = tempfile.mkdtemp(prefix="run-plan-") + "/recharge_daily"
    storage.write_partitions(common.staged_recharges(spark, small_root), table, "week_end")
    return storage.read_partitioned(spark, table, schemas.RECHARGE_DAILY, "week_end")


def test_lookback_prunes_partitions_and_shuffles_once(stored_daily):
    out = recharge.recharge_features(stored_daily, W)
    plan = plan_text(out)
    assert "PartitionFilters: [isnotnull(week_end" in plan and "2024-03-10" in plan
    assert plan.count("Arguments: hashpartitioning") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_backfill_is_one_aggregation(stored_daily):
    out = recharge.recharge_features(stored_daily, [W - dt.timedelta(days=7), W])
    plan = plan_text(out)
    assert plan.count("Arguments: hashpartitioning") == 1
    assert "Generate" in plan and "NestedLoopJoin" not in plan


def test_pack_week_is_an_equality_partition_filter(spark, small_root):
    table = tempfile.mkdtemp(prefix="run-plan-") + "/pack_daily"
    storage.write_partitions(common.staged_packs(spark, small_root), table, "week_end")
    daily = storage.read_partitioned(spark, table, schemas.PACK_DAILY, "week_end")
    plan = plan_text(packs.pack_features(daily, W))
    assert "PartitionFilters: [isnotnull(week_end" in plan and "= 2024-05-26)" in plan


def test_raw_scans_read_only_needed_columns(spark, small_root):
    plan = plan_text(recharge.recharge_features(common.staged_recharges(spark, small_root), W))
    assert "ReadSchema: struct<event_id:bigint,market_id:int,msisdn:string,event_ts:timestamp_ntz,amount:decimal(18,2),delivery_date:date>" in plan
    assert "channel" not in plan


def test_loaded_table_staging_pushes_the_date_window(spark, small_root):
    from subweek.operators import staging
    from subweek.sources.tables import read_table

    # The raw table stands in for a loaded one here; only the plan is checked.
    daily = staging.stage_recharges(
        read_table(spark, small_root, "topup_events"),
        read_table(spark, small_root, "markets"),
        unique_events=True,
        days=(W - dt.timedelta(days=83), W),
    )
    plan = plan_text(daily)
    assert "GreaterThanOrEqual(event_ts,2024-03-04T00:00)" in plan and "LessThan(event_ts,2024-05-27T00:00)" in plan
    assert "SortAggregate" not in plan


def test_top_k_limits_each_task_before_the_shuffle(spark, small_root):
    from subweek.operators import reports

    plan = plan_text(reports.top_rechargers(common.staged_recharges(spark, small_root), W, 10))
    assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan


def test_backfill_gathers_a_subscriber_before_pairing_its_days_with_cutoffs(stored_daily):
    plan = plan_text(recharge.recharge_features(stored_daily, [W - dt.timedelta(days=7), W]))
    # Operators are listed from the scan up; the pairing is the Generate.
    tree = plan.split("\n\n")[0]
    assert tree.index("Generate") < tree.index("Exchange")
    assert "REPARTITION_BY_NUM" in plan


def test_first_copies_are_sorted_after_the_shuffle_only(spark, small_root):
    from subweek.operators import staging
    from subweek.sources.tables import read_table

    plan = plan_text(staging.first_delivery(read_table(spark, small_root, "topup_events")))
    tree = plan.split("\n\n")[0]
    assert tree.count("Sort (") == 1 and tree.index("Sort (") < tree.index("Exchange")


def test_delivery_quality_shuffles_only_ids_and_dates(spark, small_root):
    from subweek.operators import quality
    from subweek.sources.tables import read_table

    markets = read_table(spark, small_root, "markets")
    plan = plan_text(quality.delivery_quality(read_table(spark, small_root, "topup_events"), markets, "topup"))
    assert "Window" not in plan and "REPARTITION_BY_NUM" in plan


def test_rebuild_features_shuffle_days_not_their_copies_per_cutoff(spark, small_root):
    from subweek.operators import reports, staging
    from subweek.sources.tables import read_tables

    kept = staging.kept_topups(*read_tables(spark, small_root, "topup_events", "markets"))
    tree = plan_text(reports.features_both_ways(kept, [W - dt.timedelta(days=7), W], 2)).split("\n\n")[0]
    above = tree[: tree.index("Generate")]
    assert "Exchange" not in above and "Join" not in above


def test_model_table_sorts_wide_features_in_small_shares(spark, small_root):
    from subweek.operators import reports, staging
    from subweek.sources.tables import read_table

    weeks = [W - dt.timedelta(days=7), W]
    people = staging.active_population(read_table(spark, small_root, "subscriber_snapshots"), weeks)
    features = recharge.recharge_features(common.staged_recharges(spark, small_root), weeks)
    bought = packs.pack_features(common.staged_packs(spark, small_root), weeks)
    plan = plan_text(reports.model_table_weeks(people, features, bought))
    assert any("REPARTITION_BY_NUM" in x and "week_end" in x.split("Arguments")[1] for x in plan.split("\n\n") if "Arguments" in x)


def test_events_that_occur_once_are_found_by_shuffling_ids_only(spark, small_root):
    from subweek.operators import staging
    from subweek.sources.tables import read_table

    topups = read_table(spark, small_root, "topup_events")
    plan = plan_text(staging.mark_repeated(topups, topups.limit(0).select("event_id")))
    shuffled = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    assert shuffled and all(int(n) <= 2 for n in shuffled)
