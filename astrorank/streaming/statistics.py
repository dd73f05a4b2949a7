"""Agent statistics kept current while assignments, bookings and status changes arrive.

Every arrival belongs to one assignment.  A micro-batch looks up what is stored
about its assignments, works out their counters without and with the new rows, and adds the
difference to the stored counters.  So a booking may come before its assignment, a change
before its booking, and a booking that stops being confirmed lowers the figures.  The
statistics and their maxima are small roll-ups of the counters and are taken anew each time, so a
maximum falls when the leading agent does.

Arrivals lie in one folder for each micro-batch, counters and statistics in one snapshot for each.  A
replayed batch replaces its folder and is skipped once its snapshot is committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrorank.model import DIMENSIONS
from astrorank.operators import decay
from astrorank.operators.broadcast import broadcast_if_small
from astrorank.operators.changes import apply_changes, latest_changes
from astrorank.operators.materialize import intermediate_tables, materialize
from astrorank.operators.stats import Counters, history_counters, overall_stats_from_counters, stacked_stats
from astrorank.session import new_run_id, warehouse_path
from astrorank.sources import snapshots
from astrorank.sources.schemas import TABLES
from astrorank.sources.tables import read_agents
from astrorank.streaming.sources import batch_version, read_stream, run_until_drained

ASSIGNMENTS, BOOKINGS, CHANGES = "assignment_history", "bookings", "booking_status_changes"
COUNTED = ["Rows", "Confirmed", "Cancelled", "RevenueSum", "RevenueRows"]
GROUPS = ["AgentID", "Booked", *[d.column for d in DIMENSIONS]]


def _arrivals(spark: SparkSession, source: str, names: list[str], max_files_per_trigger: int | None) -> DataFrame:
    """The tables as one stream: each row has its table's columns in a struct of that name."""
    parts = []
    for name in names:
        rows = read_stream(spark, source, name, max_files_per_trigger)
        parts.append(rows.select(*[
            (F.struct(*rows.columns) if other == name else F.lit(None)).cast(TABLES[other][0]).alias(other) for other in names]))
    return reduce(DataFrame.unionByName, parts)


def _history_counts(assignments: DataFrame, bookings: DataFrame) -> DataFrame:
    found = history_counters(assignments, bookings)
    return found.withColumn("RevenueSum", F.coalesce("RevenueSum", F.lit(0)).cast("decimal(38,2)"))


def current_stats(agents: DataFrame, counters: DataFrame) -> DataFrame:
    """The five statistics stacked, each row with the maxima of its statistic and dimension value."""
    c = Counters(agents, counters)
    stats = stacked_stats(c.overall(), {d.name: c.dimension(d) for d in DIMENSIONS})
    # One value has at most a row for each agent.
    same_value = Window.partitionBy("StatsName", "DimensionValue")
    return stats.select("*", *[F.max(c).over(same_value).alias(f"Max{c}") for c in ("ConversionRate", "ConfirmedCount", "AvgRevenue")])


@dataclass(frozen=True)
class Tally:
    """What is counted: additive counters of a history, their keys and sums, and the statistics they give.

    ``renewed`` brings stored counters up to the moment of the run.
    """

    count: Callable[[DataFrame, DataFrame], DataFrame] = _history_counts
    groups: tuple[str, ...] = tuple(GROUPS)
    sums: tuple[str, ...] = tuple(COUNTED)
    stats: Callable[[DataFrame, DataFrame], DataFrame] = current_stats
    renewed: Callable[[DataFrame], DataFrame] = lambda counters: counters

    def of(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Counters of some assignments with their bookings and, if there, status changes."""
        bookings = tables[BOOKINGS]
        if CHANGES in tables:
            bookings = apply_changes(bookings, latest_changes(tables[CHANGES]))
        return self.count(tables[ASSIGNMENTS], bookings)

    def added(self, parts: list[DataFrame]) -> DataFrame:
        """Counters summed by group; a group left without rows vanishes."""
        every = reduce(DataFrame.unionByName, parts)
        return every.groupBy(*self.groups).agg(
            *[F.sum(c).cast(every.schema[c].dataType).alias(c) for c in self.sums]).where("Rows <> 0")

    def stored(self, spark: SparkSession, root: str) -> DataFrame:
        """The newest committed counters, empty before the first arrival."""
        if snapshots.latest_snapshot_id(spark, root) is None:
            return self.of({name: spark.createDataFrame([], TABLES[name][0]) for name in (ASSIGNMENTS, BOOKINGS)})
        return self.renewed(snapshots.read_snapshot(spark, root)["counters"])


PLAIN = Tally()


def keep_stats_current(spark: SparkSession, base: str, root: str, checkpoint: str, names: list[str],
                       max_files_per_trigger: int | None = None, landing: str | None = None, tally: Tally = PLAIN) -> None:
    """Take in what has arrived of the tables ``names`` and publish counters and statistics after each micro-batch.

    The roster is read from ``base``; the tables arrive in ``landing`` (default ``base``).
    """
    agents = read_agents(spark, base)
    for name in names:    # readers find a table even before its first row
        spark.createDataFrame([], TABLES[name][0]).write.mode("ignore").parquet(f"{root}/arrived/{name}/batch=start")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        committed = snapshots.latest_snapshot_id(spark, root)
        if committed is not None and committed >= version:
            return
        with intermediate_tables(spark):
            batch = materialize(batch)
            new = {name: batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in names}
            ids = materialize(reduce(DataFrame.union, [rows.select("AssignmentID") for rows in new.values()]).distinct())
            low, high = ids.agg(F.min("AssignmentID"), F.max("AssignmentID")).first()
            ids = broadcast_if_small(ids)
            known, versions = {}, _counted_batches(spark, root)
            for name in names:
                stored = spark.read.schema(TABLES[name][0]).parquet(*[f"{root}/arrived/{name}/batch={v}" for v in versions])
                # Ids mostly rise with time, so the bounds skip most of the earlier files.
                known[name] = stored.where(F.col("AssignmentID").between(low, high)).join(ids, "AssignmentID", "left_semi")
            known = {name: materialize(rows) for name, rows in known.items()}
            before = tally.of(known)
            after = tally.of({name: rows.unionByName(new[name]) for name, rows in known.items()})
            parts = [after, before.withColumns({c: -F.col(c) for c in tally.sums})]
            if committed is not None:
                parts.append(tally.stored(spark, root))
            counters = materialize(tally.added(parts))
            for name, rows in new.items():
                rows.write.mode("overwrite").parquet(f"{root}/arrived/{name}/batch={version}")
            snapshots.publish_snapshot(spark, root, {"counters": counters, "stats": tally.stats(agents, counters)}, version)

    run_until_drained(_arrivals(spark, landing or base, names, max_files_per_trigger)
                      .writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
                      .trigger(availableNow=True).start())


def _counted_batches(spark: SparkSession, root: str) -> list[str]:
    """The micro-batches whose arrivals count: those with a committed snapshot."""
    if snapshots.latest_snapshot_id(spark, root) is None:
        return ["start"]
    return ["start", *[r.snapshot for r in spark.read.parquet(f"{root}/committed").select("snapshot").collect()]]


def stream_scoring_stats_to(spark: SparkSession, base: str, root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, landing: str | None = None) -> DataFrame:
    """All five statistics and their maxima once everything that has arrived is taken in."""
    keep_stats_current(spark, base, root, checkpoint, [ASSIGNMENTS, BOOKINGS, CHANGES], max_files_per_trigger, landing)
    return current_stats(read_agents(spark, base), PLAIN.stored(spark, root))


def stream_scoring_stats(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The five statistics and their maxima kept from the three streams; an earlier ``run`` folder resumes."""
    run = run or warehouse_path(spark, "streams", "scoring_stats", new_run_id())
    return stream_scoring_stats_to(spark, base, f"{run}/store", f"{run}/checkpoint")


def incremental_overall_stats_to(spark: SparkSession, base: str, root: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None, landing: str | None = None) -> DataFrame:
    """Overall statistics per roster agent once all assignments and bookings that have arrived are taken in."""
    keep_stats_current(spark, base, root, checkpoint, [ASSIGNMENTS, BOOKINGS], max_files_per_trigger, landing)
    return overall_stats_from_counters(read_agents(spark, base), PLAIN.stored(spark, root))


def incremental_overall_stats(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Overall agent statistics kept from the assignment and booking streams; an earlier ``run`` folder resumes."""
    run = run or warehouse_path(spark, "streams", "overall_stats", new_run_id())
    return incremental_overall_stats_to(spark, base, f"{run}/store", f"{run}/checkpoint")


def recency_weighted_stats_to(spark: SparkSession, base: str, root: str, checkpoint: str, as_of: datetime,
                              half_life: float, max_files_per_trigger: int | None = None,
                              landing: str | None = None) -> DataFrame:
    """The five statistics at ``as_of`` with weights that halve every ``half_life`` days, once all arrivals are taken in.

    A store keeps one half-life, and its moment never goes back: assignments counted once can't be told apart later.
    """
    weights = decay.Decay(as_of, half_life)
    settings = spark.createDataFrame([(as_of, float(half_life))], "AsOf timestamp, HalfLife double")
    if snapshots.latest_snapshot_id(spark, f"{root}/settings") is not None:
        before = snapshots.read_snapshot(spark, f"{root}/settings")["settings"]
        if before.where((F.col("HalfLife") != float(half_life)) | (F.col("AsOf") > F.lit(as_of))).count():
            raise ValueError(f"{root} holds weights of another half-life or a later moment; use a new folder")
    snapshots.publish_snapshot(spark, f"{root}/settings", {"settings": settings})
    tally = Tally(weights.counters, tuple(decay.GROUPS), tuple(decay.SUMS), weights.stats, weights.renewed)
    keep_stats_current(spark, base, root, checkpoint, [ASSIGNMENTS, BOOKINGS], max_files_per_trigger, landing, tally)
    return weights.stats(read_agents(spark, base), tally.stored(spark, root))


def recency_weighted_stats(spark: SparkSession, base: str, as_of: datetime = decay.FIXED_MOMENT, half_life: float = 90,
                           run: str | None = None) -> DataFrame:
    """The five statistics with recent assignments counting more; an earlier ``run`` folder adds only what is new."""
    run = run or warehouse_path(spark, "streams", "recency_weighted_stats", new_run_id())
    return recency_weighted_stats_to(spark, base, f"{run}/store", f"{run}/checkpoint", as_of, half_life)
