"""The whole assignment run, monthly backtests and tables of several sources."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from astrorank.plans import assignment, loading, maintenance, quality, routing
from astrorank.sources import tables as t
from astrorank.sources.runs import finished_tables


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_stopped_run_resumes_and_equals_ranking_from_updated_bookings(spark, data_dir, monkeypatch):
    base = f"{data_dir}/sf0.001"
    with monkeypatch.context() as patch:
        patch.setattr(assignment, "top_routes", lambda *a: (_ for _ in ()).throw(RuntimeError("made to stop")))
        with pytest.raises(RuntimeError, match="made to stop"):
            assignment.lead_assignment_run(spark, base, "one")
    with pytest.raises(FileNotFoundError):
        finished_tables(spark, assignment.runs_root(spark, base))
    with monkeypatch.context() as patch:    # the finished steps aren't repeated
        for name in ("applied_bookings", "publish_stats", "lead_verdicts"):
            patch.setattr(assignment, name, None)
        got = assignment.lead_assignment_run(spark, base, "one")
    history = t.History.read(spark, base).with_bookings(maintenance.applied_bookings(spark, base))
    leads = quality.lead_intake(spark, base).where("IsValid")
    expected = routing.top_routes(routing.score_book_from(spark, history), leads, 1).select(got.columns)
    assert rows(got) == rows(expected) == rows(assignment.lead_assignment_run(spark, base))
    stored = finished_tables(spark, assignment.runs_root(spark, base))
    assert set(stored) == {"bookings", "statistics", "leads", "quarantine", "assignments"}
    assert stored["leads"].count() == got.count() and stored["quarantine"].where("Problem is null").count() == 0


def test_each_month_equals_a_backtest_of_its_own(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    summary = maintenance.routing_backtest_summary(spark, base)
    got = {(r.Month.month, r.AgentID): (r.RankedFirst, r.Confirmed, r.ConfirmedByAgent) for r in summary.collect()}
    for month in (1, 6, 12):
        start, end = datetime(2081, month, 1, tzinfo=timezone.utc), datetime(2081 + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc)
        in_month = t.read_assignments(spark, base).where(F.col("AssignedDateTime") < F.lit(end)).select("AssignmentID")
        own = maintenance.routing_backtest(spark, base, start).join(in_month, "AssignmentID").groupBy("TopAgentID").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("IsConfirmed").alias("c"), F.count_if(F.col("IsConfirmed") & (F.col("AgentID") == F.col("TopAgentID"))).alias("h"))
        assert {(month, r.TopAgentID): (r.n, r.c, r.h) for r in own.collect()} == {k: v for k, v in got.items() if k[0] == month}


def test_tables_of_two_sources_lie_side_by_side_and_views_show_the_latest_statistics(spark, data_dir, scratch_dir):
    base, other = f"{data_dir}/sf0.001", f"{scratch_dir}/other"
    os.makedirs(other)
    t.read_agents(spark, base).limit(3).write.parquet(f"{other}/space_travel_agents.parquet")
    first, second = loading.load_agent_profiles(spark, base), loading.load_agent_profiles(spark, other)
    assert first.count() == t.read_agents(spark, base).count() and second.count() == 3
    maintenance.stats_snapshot_diff(spark, base)
    latest = maintenance.show_stats(spark, routing.stats_root(spark, base)).where("StatsName = 'overall'")
    assert rows(latest.select("AgentID", "TotalAttempts")) == rows(spark.table("agent_overall_stats").selectExpr("AgentID", "TotalAssignments AS TotalAttempts"))
