"""Jobs that keep routing inputs current: booking changes, statistics snapshots, as-of and backtests.

Stored tables are versioned snapshots (see ``astrorank.sources.snapshots``):
a job writes a complete new version beside the earlier ones and commits it
with a marker, so readers never see a partial table and a rerun is harmless.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.functions.columns import half_up_percent, json_key, mean_from_sum, round_half_up
from astrorank.model import DIMENSIONS
from astrorank.operators.broadcast import broadcast_if_small
from astrorank.operators.changes import apply_changes, latest_changes
from astrorank.operators.history import booked_outcomes
from astrorank.operators.materialize import leaves_only_result, materialize
from astrorank.operators.ranking import ScoreBook, best_agents, lead_context_requests, ranks_of
from astrorank.operators.stats import Counters, history_counters, stacked_stats
from astrorank.plans.routing import DEFAULT_LEAD, score_book_from, stats_root
from astrorank.session import source_key, warehouse_path, work_root
from astrorank.sources import snapshots
from astrorank.sources.schemas import CONTEXT_COLUMNS
from astrorank.sources.tables import History, read_leads, read_status_changes

# Name under which a session sees a published statistics table.
STATS_VIEW = "agent_{}_stats"
# Moment of the as-of statistics and the split of the routing backtest.
STATS_AS_OF = datetime(2081, 7, 1, tzinfo=timezone.utc)
BACKTEST_CUTOFF = datetime(2081, 12, 1, tzinfo=timezone.utc)


def latest_booking_status(spark: SparkSession, base: str) -> DataFrame:
    """Current status and value of every booking that has changes, with the number of changes."""
    return latest_changes(read_status_changes(spark, base))


def applied_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Bookings with the change feed applied (not stored)."""
    history = History.read(spark, base)
    return apply_changes(history.bookings, latest_changes(read_status_changes(spark, base)))


def apply_booking_status_changes(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Apply all booking changes known so far to the source bookings, and return the new stored version.

    Each version holds the bookings and the current change of every assignment.
    A run adds the feed to the stored changes, keeps the latest by ``ChangedAt``
    and applies them to the bookings as the source has them now.  So new
    bookings appear, a change that arrives late never replaces a newer one, and
    the same feed again changes nothing.  By default the versions are kept per
    source folder, so tables built from other sources never mix in.
    """
    root = root or warehouse_path(spark, "tables", "changed_bookings", source_key(base))
    changes = read_status_changes(spark, base)
    stored = snapshots.latest_snapshot_id(spark, root)
    if stored is not None:
        known = snapshots.read_snapshot(spark, root, stored)["changes"]
        changes = changes.unionByName(known.select(*changes.columns))
    current = materialize(latest_changes(changes).select(*changes.columns))
    updated = apply_changes(History.read(spark, base).bookings, current)
    snapshot_id = snapshots.publish_snapshot(spark, root, {"bookings": updated, "changes": current})
    return snapshots.read_snapshot(spark, root, snapshot_id)["bookings"]


def _five_tables(counters: Counters) -> dict[str, DataFrame]:
    tables = {"overall": counters.overall()}
    for d in DIMENSIONS:
        tables[d.name] = counters.dimension(d)
    return tables


def publish_stats(spark: SparkSession, history: History, root: str) -> DataFrame:
    """Compute the five statistics from one materialised snapshot of history and publish them together.

    The session's views ``agent_overall_stats``, ``agent_destination_stats`` and so
    on then show the new tables.  Earlier ones stay for readers still using them.
    """
    work_root(spark)
    counters = Counters.from_history(history.agents, history.assignments, history.bookings).materialize()
    tables = _five_tables(counters)
    snapshots.publish_snapshot(spark, root, tables)
    return show_stats(spark, root)


def show_stats(spark: SparkSession, root: str) -> DataFrame:
    """Let this session's views show the latest statistics published below ``root``; returns them stacked."""
    stored = snapshots.read_snapshot(spark, root)
    for name, table in stored.items():
        table.createOrReplaceTempView(STATS_VIEW.format(name))
    return stacked_stats(stored["overall"], stored)


def publish_scoring_views(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The five statistics tables stored as one snapshot, returned stacked in one long table."""
    return publish_stats(spark, History.read(spark, base), root or stats_root(spark, base))


def refresh_stats_snapshot(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The five statistics recomputed over bookings with the change feed applied, published as a new snapshot."""
    history = History.read(spark, base).with_bookings(applied_bookings(spark, base))
    return publish_stats(spark, history, root or stats_root(spark, base))


def stats_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two stacked statistics tables that are new, gone or changed, side by side.

    Mean revenues count as equal within the rounding of floating-point numbers.
    """
    keys, figures = ["StatsName", "AgentID", "DimensionValue"], ["TotalAttempts", "ConfirmedCount", "ConversionRate", "AvgRevenue"]
    b = before.select(json_key(*keys).alias("_key"), F.struct(*keys, *figures).alias("b"))
    a = after.select(json_key(*keys).alias("_key"), F.struct(*keys, *figures).alias("a"))
    same_mean = F.coalesce(
        F.abs(F.col("b.AvgRevenue") - F.col("a.AvgRevenue")) <= 1e-13 * F.abs(F.col("b.AvgRevenue")),
        F.col("b.AvgRevenue").eqNullSafe(F.col("a.AvgRevenue")))
    same = same_mean & F.col("a").isNotNull() & F.col("b").isNotNull()
    for c in figures[:-1]:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    return b.join(a, "_key", "full").where(~same).select(
        *[F.when(F.col("b").isNotNull(), F.col(f"b.{k}")).otherwise(F.col(f"a.{k}")).alias(k) for k in keys],
        *[F.col(f"{side}.{c}").alias(f"{name}{c}") for c in figures for side, name in (("b", "Before"), ("a", "After"))])


def stats_snapshot_diff(spark: SparkSession, base: str, root: str | None = None, before_id: str | None = None,
                        after_id: str | None = None) -> DataFrame:
    """What differs between two published snapshots, or what applying the booking changes alters in the statistics.

    With ``before_id`` and ``after_id``, these two snapshots are compared and nothing is published.

    The comparison is stored before the refreshed statistics become the latest,
    so a refresh that moves many agents can be seen before routing uses it.
    """
    root = root or stats_root(spark, base)
    if before_id and after_id:
        before, after = (snapshots.read_snapshot(spark, root, i) for i in (before_id, after_id))
        return stats_changes(stacked_stats(before["overall"], before), stacked_stats(after["overall"], after))
    before = publish_scoring_views(spark, base, root)
    history = History.read(spark, base).with_bookings(applied_bookings(spark, base))
    counters = Counters.from_history(history.agents, history.assignments, history.bookings).materialize()
    tables = {name: materialize(table) for name, table in _five_tables(counters).items()}
    changes = materialize(stats_changes(before, stacked_stats(tables["overall"], tables)))
    snapshots.publish_snapshot(spark, root, tables)
    show_stats(spark, root)
    return changes


def stats_as_of(spark: SparkSession, base: str, cutoff: datetime = STATS_AS_OF) -> DataFrame:
    """Overall statistics counting only assignments made strictly before ``cutoff``."""
    h = History.read(spark, base)
    before = h.assignments.where(F.col("AssignedDateTime") < F.lit(cutoff))
    return Counters.from_history(h.agents, before, h.bookings, dimensions=()).overall()


def _best_per_context(book: ScoreBook, contexts: DataFrame, prefix: str) -> DataFrame:
    best = best_agents(contexts, CONTEXT_COLUMNS, book)
    return best.select(
        json_key(*CONTEXT_COLUMNS).alias("ContextKey"), *CONTEXT_COLUMNS,
        F.col("AgentID").alias(f"{prefix}AgentID"), F.col("FinalScore").alias(f"{prefix}FinalScore"),
    )


def rank_change_after_updates(spark: SparkSession, base: str) -> DataFrame:
    """Lead contexts whose best agent changes once the booking status changes are applied."""
    history = History.read(spark, base)
    contexts = lead_context_requests(read_leads(spark, base))
    before = _best_per_context(score_book_from(spark, history), contexts, "Before")
    after = _best_per_context(
        score_book_from(spark, history.with_bookings(applied_bookings(spark, base))), contexts, "After")
    joined = before.join(after.drop(*CONTEXT_COLUMNS), "ContextKey")
    return joined.where(~F.col("BeforeAgentID").eqNullSafe(F.col("AfterAgentID"))).select(
        *CONTEXT_COLUMNS, "BeforeAgentID", "BeforeFinalScore", "AfterAgentID", "AfterFinalScore",
    )


def _test_cases(history: History, assignments: DataFrame) -> DataFrame:
    """Assignments of roster agents with exactly one booking row, with that row's outcome and context."""
    single = history.bookings.groupBy("AssignmentID").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("BookingStatus").alias("BookingStatus"),
        F.first("Destination").alias("Destination"), F.first("LaunchLocation").alias("LaunchLocation"),
    ).where(F.col("_rows") == 1).drop("_rows")
    return assignments.join(history.agents.select("AgentID"), "AgentID", "left_semi").join(single, "AssignmentID")


def routing_backtest(spark: SparkSession, base: str, cutoff: datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Rank of each recent assignment's actual agent under a model trained on older history only.

    Training: assignments before ``cutoff`` and their booking rows.  Test:
    later assignments of roster agents with exactly one booking row, ranked for
    their own context (method and source of the assignment, destination and
    location of the booking).

    Only the tested agents' ranks are worked out, not a sorted roster for each context.
    """
    history = History.read(spark, base)
    ts = F.col("AssignedDateTime")
    train = history.assignments.where(ts < F.lit(cutoff))
    book = score_book_from(spark, History(history.agents, train, history.bookings))
    tests = _test_cases(history, history.assignments.where(ts >= F.lit(cutoff))).withColumn("ContextKey", json_key(*CONTEXT_COLUMNS))
    tests = materialize(tests.join(book.numbered_agents().select("AgentID", "AgentIndex"), "AgentID"))
    contexts = materialize(tests.select("ContextKey", *CONTEXT_COLUMNS).distinct().withColumn("ContextId", F.monotonically_increasing_id()))
    asked = materialize(tests.join(broadcast_if_small(contexts.select("ContextKey", "ContextId")), "ContextKey").select(
        "ContextId", "AgentIndex", "AssignmentID", "AgentID",
        F.coalesce(F.col("BookingStatus") == F.lit("Confirmed"), F.lit(False)).alias("IsConfirmed")))
    best = best_agents(contexts, ["ContextId"], book).select("ContextId", F.col("AgentID").alias("TopAgentID"))
    ranks = ranks_of(asked, contexts, "ContextId", book)
    return asked.join(ranks, ["ContextId", "AgentIndex"]).join(broadcast_if_small(materialize(best)), "ContextId").select(
        "AssignmentID", "AgentID", F.col("Rank").alias("ActualRank"), "TopAgentID", "IsConfirmed")


@leaves_only_result
def routing_backtest_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per month and agent ranked first for its assignments, how many were confirmed, and how many by that agent.

    Each month is ranked by what was known when it began.  History is read once, into
    counters by month; a month's statistics and maxima are roll-ups of the months before it.
    """
    history = History.read(spark, base)
    dated = history.assignments.where(F.col("AssignedDateTime").isNotNull()).withColumn(
        "Month", F.trunc("AssignedDateTime", "month"))
    counters = materialize(history_counters(dated, history.bookings, also=["Month"]))
    tests = materialize(_test_cases(history, dated).select(
        "Month", "AgentID", *CONTEXT_COLUMNS, json_key(*CONTEXT_COLUMNS).alias("ContextKey"),
        F.coalesce(F.col("BookingStatus") == F.lit("Confirmed"), F.lit(False)).alias("IsConfirmed")))
    first = spark.createDataFrame([], "Month date, ContextKey string, TopAgentID bigint")
    for month in sorted(r.Month for r in tests.select("Month").distinct().collect()):
        book = ScoreBook.build(Counters(history.agents, counters.where(F.col("Month") < F.lit(month))))
        best = best_agents(lead_context_requests(tests.where(F.col("Month") == F.lit(month))), CONTEXT_COLUMNS, book)
        first = first.unionByName(best.select(F.lit(month).alias("Month"), json_key(*CONTEXT_COLUMNS).alias("ContextKey"),
                                              F.col("AgentID").alias("TopAgentID")))
    return tests.join(first, ["Month", "ContextKey"]).groupBy("Month", F.col("TopAgentID").alias("AgentID")).agg(
        F.count(F.lit(1)).alias("RankedFirst"), F.count_if("IsConfirmed").alias("Confirmed"),
        F.count_if(F.col("IsConfirmed") & (tests["AgentID"] == F.col("TopAgentID"))).alias("ConfirmedByAgent"),
    ).withColumn("HitRate", F.col("ConfirmedByAgent") / F.col("RankedFirst"))


def conversion_by_model_rank(spark: SparkSession, base: str, cutoff: datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Conversion and mean revenue of past assignments by the tenth of the roster their agent ranked in."""
    history = History.read(spark, base)
    agents = history.agents.select(F.count(F.lit(1))).scalar()
    tenth = (F.floor(10 * (F.col("ActualRank") - 1) / agents) + 1).cast("long")
    revenue = history.bookings.select("AssignmentID", "TotalRevenue")   # tested assignments have one booking row
    paid = F.when(F.col("IsConfirmed"), F.col("TotalRevenue"))
    return routing_backtest(spark, base, cutoff).join(revenue, "AssignmentID").groupBy(tenth.alias("RankTenth")).agg(
        F.count(F.lit(1)).alias("Assignments"), F.count_if("IsConfirmed").alias("Confirmed"),
        F.sum(paid).alias("_sum"), F.count(paid).alias("_n"),
    ).select("RankTenth", "Assignments", "Confirmed", half_up_percent("Confirmed", "Assignments").alias("ConversionRate"),
             mean_from_sum("_sum", "_n").alias("AvgRevenue"))


def explain_lead_ranking(spark: SparkSession, base: str, customer: str | None = DEFAULT_LEAD[0],
                         method: str | None = DEFAULT_LEAD[1], source: str | None = DEFAULT_LEAD[2],
                         destination: str | None = DEFAULT_LEAD[3], location: str | None = DEFAULT_LEAD[4]) -> DataFrame:
    """For one lead, per roster agent and dimension: the figures, maxima, weight and contribution behind the rank."""
    book = score_book_from(spark, History.read(spark, base))
    model = book.model
    values = dict(zip(CONTEXT_COLUMNS, [method, source, destination, location]))
    roster = book.agents.select("AgentID")
    parts = []
    for d in DIMENSIONS:
        value = values[d.column]
        stats = book.dimension_stats[d.name].where(F.col(d.column) == F.lit(value))
        maxima = book.dimension_maxima[d.name].where(F.col(d.column) == F.lit(value))
        scores = book.dimension_scores[d.name].where(F.col(d.column) == F.lit(value))
        row = (
            roster.join(stats.drop(d.column).withColumn("_has", F.lit(True)), "AgentID", "left")
            .join(scores.select("AgentID", "RawScore"), "AgentID", "left")
        )
        raw = F.coalesce(F.col("RawScore"), F.lit(model.default_score))

        def scalar_max(name: str | None, cast: str):
            # The maxima of one value form at most one row; no row (unseen value) gives null.
            return maxima.select(F.col(name).cast(cast)).scalar() if name else F.lit(None).cast(cast)

        parts.append(row.select(
            "AgentID", F.lit(d.column).alias("Dimension"), F.lit(value).cast("string").alias("Value"),
            F.coalesce(F.col("_has"), F.lit(False)).alias("HasHistory"),
            F.col(d.rate).cast("double").alias("ConversionRate"),
            F.col("ConfirmedCount").cast("long").alias("ConfirmedCount"),
            (F.col(d.revenue) if d.revenue else F.lit(None)).cast("double").alias("AvgRevenue"),
            scalar_max(d.max_rate, "double").alias("MaxConversionRate"),
            scalar_max(d.max_count, "long").alias("MaxConfirmedCount"),
            scalar_max(d.max_revenue, "double").alias("MaxAvgRevenue"),
            round_half_up(raw).alias("SubScore"), F.lit(d.weight).alias("Weight"),
            (F.lit(d.weight) * raw).alias("Contribution"),
        ))
    overall = book.overall
    maxima = overall.agg(F.max("ConversionRate").alias("m_rate"), F.max("AvgRevenuePerBooking").alias("m_rev"))
    base_rows = overall.join(book.baseline, "AgentID").select(
        "AgentID", F.lit("Baseline").alias("Dimension"), F.lit(None).cast("string").alias("Value"),
        (F.col("TotalAssignments") > 0).alias("HasHistory"),
        F.col("ConversionRate").cast("double").alias("ConversionRate"),
        F.col("ConfirmedBookings").cast("long").alias("ConfirmedCount"),
        F.col("AvgRevenuePerBooking").cast("double").alias("AvgRevenue"),
        F.greatest(maxima.select("m_rate").scalar(), F.lit(1.0)).alias("MaxConversionRate"),
        F.lit(None).cast("long").alias("MaxConfirmedCount"),
        F.greatest(maxima.select("m_rev").scalar(), F.lit(1.0)).alias("MaxAvgRevenue"),
        F.col("BaselineQualityScore").alias("SubScore"), F.lit(model.baseline_weight).alias("Weight"),
        (F.lit(model.baseline_weight) * F.col("RawScore")).alias("Contribution"),
    )
    result = parts[0]
    for part in parts[1:] + [base_rows]:
        result = result.unionByName(part)
    return result
