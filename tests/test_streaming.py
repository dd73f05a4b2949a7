"""Streams equal their batch answers, also when files arrive in stages and the query restarts."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from astrorank.operators.changes import apply_changes, latest_changes
from astrorank.operators.decay import FIXED_MOMENT
from astrorank.plans import routing, statistics
from astrorank.plans.maintenance import publish_stats, refresh_stats_snapshot
from astrorank.sources import tables as t
from astrorank.streaming import bookings as streamed_bookings
from astrorank.streaming import leads as streamed_leads
from astrorank.streaming import statistics as streamed_statistics
from tests.frames import assert_same_rows


def deliver(df, landing: str, name: str, parts: list[int], order_by: str) -> list[str]:
    """Write ``df`` in arrival order as numbered files, kept aside; returns the file paths."""
    staged = f"{landing}/_staged_{name}"
    n = sum(parts)
    df.repartitionByRange(n, order_by).sortWithinPartitions(order_by).write.mode("overwrite").parquet(staged)
    return sorted(f"{staged}/{f}" for f in os.listdir(staged) if f.endswith(".parquet"))


def release(files: list[str], landing: str, name: str) -> None:
    target = f"{landing}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, f"{target}/{os.path.basename(f)}")


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_dedupe_stream_with_restart(spark, small, scratch_dir):
    leads = t.read_leads(spark, small)
    files = deliver(leads, scratch_dir, "leads", [4], "ReceivedAt")
    out, ck = f"{scratch_dir}/sink", f"{scratch_dir}/ck"
    release(files[:2], scratch_dir, "leads")
    streamed_leads.dedupe_lead_stream_to(spark, scratch_dir, out, ck, max_files_per_trigger=1)
    release(files[2:], scratch_dir, "leads")
    result = streamed_leads.dedupe_lead_stream_to(spark, scratch_dir, out, ck, max_files_per_trigger=1)
    assert result.count() == leads.select("LeadID").distinct().count()
    assert same(result, leads.distinct())


def test_route_stream_with_restart_equals_batch_top_three(spark, small, scratch_dir):
    stats_root = f"{scratch_dir}/stats"
    publish_stats(spark, t.History.read(spark, small), stats_root)
    leads = t.read_leads(spark, small)
    files = deliver(leads, scratch_dir, "leads", [5], "ReceivedAt")
    out, ck = f"{scratch_dir}/routes", f"{scratch_dir}/ck"
    release(files[:3], scratch_dir, "leads")
    streamed_leads.route_leads_stream_to(spark, small, stats_root, out, ck, max_files_per_trigger=2,
                                        landing=scratch_dir)
    release(files[3:], scratch_dir, "leads")
    routes = streamed_leads.route_leads_stream_to(spark, small, stats_root, out, ck, max_files_per_trigger=2,
                                                 landing=scratch_dir)
    batch = routing.top_k_agents_per_lead(spark, small).select("LeadID", "AgentRank", "AgentID", "FinalScore")
    assert routes.count() == batch.count()
    assert same(routes, batch)


def test_booking_change_stream_with_late_changes(spark, small, scratch_dir):
    changes = t.read_status_changes(spark, small)
    # Deliver in ChangeID order shuffled by a hash, so newer changes often arrive first.
    shuffled = changes.withColumn("_o", F.xxhash64("ChangeID")).orderBy("_o").drop("_o")
    files = deliver(shuffled.withColumn("_o", F.xxhash64("ChangeID")), scratch_dir, "booking_status_changes",
                    [4], "_o")
    root, ck = f"{scratch_dir}/store", f"{scratch_dir}/ck"
    release(files[:2], scratch_dir, "booking_status_changes")
    streamed_bookings.stream_apply_booking_changes_to(spark, small, root, ck, 1, landing=scratch_dir)
    release(files[2:] + files[:1], scratch_dir, "booking_status_changes")
    stored = streamed_bookings.stream_apply_booking_changes_to(spark, small, root, ck, 1, landing=scratch_dir)
    expected = apply_changes(t.read_bookings(spark, small), latest_changes(changes))
    assert same(stored, expected)


def test_incremental_stats_with_bookings_before_assignments(spark, small, scratch_dir):
    assignments, bookings = t.read_assignments(spark, small), t.read_bookings(spark, small)
    a_files = deliver(assignments, scratch_dir, "assignment_history", [4], "AssignmentID")
    b_files = deliver(bookings, scratch_dir, "bookings", [3], "AssignmentID")
    root, ck = f"{scratch_dir}/store", f"{scratch_dir}/ck"
    release(b_files, scratch_dir, "bookings")
    release(a_files[:2], scratch_dir, "assignment_history")
    streamed_statistics.incremental_overall_stats_to(spark, small, root, ck, 1, landing=scratch_dir)
    release(a_files[2:], scratch_dir, "assignment_history")
    result = streamed_statistics.incremental_overall_stats_to(spark, small, root, ck, 1, landing=scratch_dir)
    assert same(result, statistics.overall_stats(spark, small))


def test_all_statistics_follow_three_streams_in_any_order(spark, small, scratch_dir):
    # Changes come before their bookings and bookings before their assignments.
    tables = {"booking_status_changes": "ChangeID", "bookings": "AssignmentID", "assignment_history": "AssignmentID"}
    root, ck, later = f"{scratch_dir}/store", f"{scratch_dir}/ck", []
    for name, key in tables.items():
        files = deliver(t.read_table(spark, small, name), scratch_dir, name, [3], key)
        release(files[:2] if name != "assignment_history" else files[2:], scratch_dir, name)
        later.append((name, files[2:] if name != "assignment_history" else files[:2]))
    streamed_statistics.stream_scoring_stats_to(spark, small, root, ck, 1, landing=scratch_dir)
    for name, files in later:
        release(files, scratch_dir, name)
    result = streamed_statistics.stream_scoring_stats_to(spark, small, root, ck, 2, landing=scratch_dir)
    expected = refresh_stats_snapshot(spark, small, f"{scratch_dir}/batch")
    assert same(result.select(expected.columns), expected)
    top = result.groupBy("StatsName", "DimensionValue").agg(F.max("ConversionRate").alias("top"), F.count_distinct("MaxConversionRate").alias("n"), F.max("MaxConversionRate").alias("shown"))
    assert top.where("n > 1 or not (top <=> shown)").count() == 0


def test_recent_history_weighs_more_also_when_it_arrives_in_stages(spark, small, scratch_dir):
    early, late = datetime(2081, 7, 1, tzinfo=timezone.utc), datetime(2081, 12, 1, tzinfo=timezone.utc)
    a_files = deliver(t.read_assignments(spark, small), scratch_dir, "assignment_history", [3], "AssignmentID")
    b_files = deliver(t.read_bookings(spark, small), scratch_dir, "bookings", [3], "AssignmentID")
    root, ck = f"{scratch_dir}/store", f"{scratch_dir}/ck"
    # Some assignments come after the first moment, some bookings before or after their assignments.
    release(a_files[1:], scratch_dir, "assignment_history")
    release(b_files[:2], scratch_dir, "bookings")
    streamed_statistics.recency_weighted_stats_to(spark, small, root, ck, early, 30, 2, landing=scratch_dir)
    release(a_files[:1], scratch_dir, "assignment_history")
    release(b_files[2:], scratch_dir, "bookings")
    staged = streamed_statistics.recency_weighted_stats_to(spark, small, root, ck, late, 30, 2, landing=scratch_dir).toPandas()
    at_once = streamed_statistics.recency_weighted_stats(spark, small, late, 30).toPandas()
    assert_same_rows(staged, at_once)
    with pytest.raises(ValueError, match="another half-life or a later moment"):
        streamed_statistics.recency_weighted_stats_to(spark, small, root, ck, early, 30, landing=scratch_dir)


def test_time_alone_fades_all_weights_alike(spark, small, scratch_dir):
    run = f"{scratch_dir}/run"
    now, later = [streamed_statistics.recency_weighted_stats(spark, small, FIXED_MOMENT + timedelta(days=d), 90, run).toPandas() for d in (0, 90)]
    sums = ["WeightedAttempts", "WeightedConfirmed"]
    now[sums] /= 2
    assert_same_rows(later, now)


def test_jobs_resume_from_their_run_folder(spark, small, scratch_dir):
    run = f"{scratch_dir}/run"
    first = streamed_bookings.stream_apply_booking_changes(spark, small, run).collect()
    stored = set(os.listdir(f"{run}/store"))
    again = streamed_bookings.stream_apply_booking_changes(spark, small, run).collect()
    assert len(stored) > 1 and set(os.listdir(f"{run}/store")) == stored   # nothing is read a second time
    assert sorted(map(str, again)) == sorted(map(str, first))


def test_failed_replacement_keeps_the_old_table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    t.replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        t.replace_table(spark.range(5).where(F.raise_error(F.lit("made to fail")).isNull()), path)
    assert spark.read.parquet(path).count() == 3
    t.replace_table(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 2
