"""Streaming jobs over incoming leads: de-duplication and continuous routing.

Leads can be re-delivered (an identical row with the same LeadID up to six
hours later) and can arrive late (ReceivedAt up to two days behind newer
leads).  De-duplication keeps one state entry per LeadID in the checkpoint and
bounds that state by event time: an entry is dropped once the watermark passes
its ReceivedAt plus the delay.  The delay is chosen above the lateness bound,
so no lead is ever dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.operators.materialize import intermediate_tables, materialize
from astrorank.operators.ranking import ScoreBook
from astrorank.plans.maintenance import publish_stats
from astrorank.plans.routing import top_routes
from astrorank.session import new_run_id, warehouse_path
from astrorank.sources import snapshots
from astrorank.sources.schemas import LEADS
from astrorank.sources.tables import History, read_agents
from astrorank.streaming.sources import read_stream, run_until_drained

# Event-time bound of the de-duplication state; must exceed the lateness of
# leads (two days) so late leads are kept, and the re-delivery gap (six hours).
DEDUP_DELAY = "3 days"


def unique_leads(leads: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """The lead stream with re-deliveries dropped, state bounded by event time."""
    return leads.withWatermark("ReceivedAt", delay).dropDuplicatesWithinWatermark(["LeadID"])


def dedupe_lead_stream_to(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the de-duplicating stream over the leads that arrived in ``landing`` into a Parquet sink.

    The file sink and the checkpoint together make the output exactly once: a
    restart resumes after the last committed batch.
    """
    stream = unique_leads(read_stream(spark, landing, "leads", max_files_per_trigger))
    query = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
    )
    run_until_drained(query)
    return spark.read.schema(LEADS).parquet(out)


def dedupe_lead_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Each incoming lead once, streamed into a sink; a call with an earlier ``run`` folder resumes it."""
    run = run or warehouse_path(spark, "streams", "unique_leads", new_run_id())
    return dedupe_lead_stream_to(spark, base, f"{run}/sink", f"{run}/checkpoint")


class _LatestBook:
    """Score book of the newest committed statistics snapshot, rebuilt only when a newer one appears."""

    def __init__(self, spark: SparkSession, agents: DataFrame, stats_root: str):
        self.spark, self.agents, self.stats_root = spark, agents, stats_root
        self.snapshot_id: str | None = None
        self.book: ScoreBook | None = None

    def get(self) -> ScoreBook:
        latest = snapshots.latest_snapshot_id(self.spark, self.stats_root)
        if latest is None:
            raise FileNotFoundError(f"no published statistics below {self.stats_root}")
        if latest != self.snapshot_id:
            tables = snapshots.read_snapshot(self.spark, self.stats_root, latest)
            dims = {name: df for name, df in tables.items() if name != "overall"}
            self.book = ScoreBook.from_stats(self.agents, tables["overall"], dims)
            self.snapshot_id = latest
        return self.book


ROUTE_COLUMNS = ["LeadID", "AgentRank", "AgentID", "FinalScore"]


def route_leads_stream_to(spark: SparkSession, base: str, stats_root: str, out: str, checkpoint: str,
                          k: int = 3, max_files_per_trigger: int | None = None,
                          landing: str | None = None) -> DataFrame:
    """Route every new lead to its best k agents, scored with the latest published statistics.

    The roster is read from ``base``; leads arrive in ``landing`` (default ``base``).

    Each micro-batch writes its routes to ``out/batch=<id>`` with overwrite, so
    a replayed batch replaces its own output and the sink holds every lead
    exactly once after a restart from the checkpoint.
    """
    latest = _LatestBook(spark, read_agents(spark, base), stats_root)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        book = latest.get()
        book.vectors()   # stored once for all batches, so before the block that deletes what a batch stored
        with intermediate_tables(spark):
            # Routing reads the leads several times; stored once, they pass the stateful de-duplication once.
            routes = top_routes(book, materialize(batch), k).select(*ROUTE_COLUMNS)
            routes.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id:012d}")

    stream = unique_leads(read_stream(spark, landing or base, "leads", max_files_per_trigger))
    query = (
        stream.writeStream.foreachBatch(route_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_until_drained(query)
    return read_routes(spark, out)


def read_routes(spark: SparkSession, out: str) -> DataFrame:
    """The routes written by the routing stream so far."""
    schema = "LeadID bigint, AgentRank bigint, AgentID bigint, FinalScore double"
    return spark.read.schema(schema).parquet(out).select(*ROUTE_COLUMNS)


def route_leads_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Publish statistics from the history, then route the lead stream to each lead's best three agents.

    A call with an earlier ``run`` folder routes only the leads that are new since.
    """
    run = run or warehouse_path(spark, "streams", "routes", new_run_id())
    publish_stats(spark, History.read(spark, base), f"{run}/stats")
    return route_leads_stream_to(spark, base, f"{run}/stats", f"{run}/sink", f"{run}/checkpoint")
