"""The whole assignment run: from the source tables to one agent for each lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from astrorank.operators.audits import lead_verdicts
from astrorank.operators.materialize import intermediate_tables
from astrorank.plans.maintenance import applied_bookings, publish_stats, show_stats
from astrorank.plans.routing import published_score_book, stats_root, top_routes
from astrorank.session import new_run_id, stored_table_path
from astrorank.sources import snapshots
from astrorank.sources.runs import StoredRun
from astrorank.sources.tables import History, read_leads


def runs_root(spark: SparkSession, base: str) -> str:
    """Where the assignment runs of a folder of tables lie; ``finished_tables`` reads the latest one."""
    return stored_table_path(spark, base, "assignment_runs")


def lead_assignment_run(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Take in leads, bring bookings up to date, publish the statistics and give each valid lead its best agent.

    Four steps store their tables: ``bookings``; the published statistics' id; ``leads`` and
    ``quarantine`` (invalid leads with their problem); and ``assignments``.  A call with the name of a stopped ``run``
    resumes at its first unfinished step.  Agents are ranked from the published statistics, so
    history is read once.
    """
    steps = StoredRun(spark, runs_root(spark, base), run or new_run_id())
    published = stats_root(spark, base)
    with intermediate_tables(spark):
        bookings = steps.step("bookings", lambda: {"bookings": applied_bookings(spark, base)})["bookings"]

        def publish() -> dict[str, DataFrame]:
            publish_stats(spark, History.read(spark, base).with_bookings(bookings), published)
            return {"statistics": spark.createDataFrame([(snapshots.latest_snapshot_id(spark, published),)], "snapshot string")}

        snapshot = steps.step("statistics", publish)["statistics"].first().snapshot
        show_stats(spark, published)

        def take_in() -> dict[str, DataFrame]:
            verdicts = lead_verdicts(read_leads(spark, base))
            return {"leads": verdicts.where("IsValid").drop("IsValid", "Problem"), "quarantine": verdicts.where("NOT IsValid").drop("IsValid")}

        leads = steps.step("leads", take_in)["leads"]
        assigned = steps.step("assignments", lambda: {"assignments": top_routes(
            published_score_book(spark, base, snapshot_id=snapshot), leads, 1).select("LeadID", "CustomerName", "AgentID", "AgentName", "FinalScore")})
    steps.finish(["bookings", "statistics", "leads", "assignments"])
    return assigned["assignments"]
