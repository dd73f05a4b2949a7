"""Ranking jobs: one lead, every lead context, every lead, top-k and best agent.

A job first materialises the history counters and the score book from one
snapshot of the tables (both stored as Parquet in the shared work folder, so a
lost executor recomputes from those tables rather than from the history),
then scores requests against the broadcast book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrorank.functions.columns import agent_name, json_key
from astrorank.model import DEFAULT_MODEL, DIMENSIONS, RANKING_COLUMNS, ScoringModel
from astrorank.operators.capacity import assign_within_capacity
from astrorank.operators.history import booked_outcomes
from astrorank.operators.materialize import materialize
from astrorank.operators.ranking import (
    ScoreBook, lead_context_requests, rank_one_lead_by_joins, rank_requests, rank_tied_best,
)
from astrorank.operators.stats import Counters
from astrorank.session import source_key, stored_table_path, warehouse_path, work_root
from astrorank.sources import snapshots
from astrorank.sources.schemas import CONTEXT_COLUMNS
from astrorank.sources.tables import History, read_agents, read_leads, replace_table

# The lead ranked when no other is given.
DEFAULT_LEAD = ("Jane Doe", "Phone Call", "Organic", "Mars", "Cinder Flats Launch Complex")
# A lead whose destination and launch location never occur in history.
UNSEEN_LEAD = ("Jane Doe", "Text", "Bought", "Pluto Outpost", "Saltmere Launch Field")
# Largest number of (context, rank) rows joined to the leads by broadcast.
MAX_BROADCAST_ROUTES = 2_000_000


def score_book_from(spark: SparkSession, history: History, model: ScoringModel = DEFAULT_MODEL) -> ScoreBook:
    """Counters and score book from one snapshot of history, materialised in the shared work folder."""
    work_root(spark)
    counters = Counters.from_history(history.agents, history.assignments, history.bookings).materialize()
    return ScoreBook.build(counters, model)


def score_book(spark: SparkSession, base: str, model: ScoringModel = DEFAULT_MODEL,
               defaults: DataFrame | None = None) -> ScoreBook:
    """Score book of a folder of tables; ``defaults`` (see ``learned_default_scores``) replace the fixed default."""
    return score_book_from(spark, History.read(spark, base), model).with_defaults(defaults)


def stats_root(spark: SparkSession, base: str) -> str:
    """Where the statistics published from a folder of tables lie."""
    return warehouse_path(spark, "snapshots", "stats", source_key(base))


def published_score_book(spark: SparkSession, base: str, model: ScoringModel = DEFAULT_MODEL,
                         snapshot_id: str | None = None) -> ScoreBook:
    """Score book from published statistics, the latest by default; reads the roster but no history."""
    tables = snapshots.read_snapshot(spark, stats_root(spark, base), snapshot_id)
    return ScoreBook.from_stats(read_agents(spark, base), tables.pop("overall"), tables, model)


def rank_lead(spark: SparkSession, book: ScoreBook, customer: str | None, method: str | None,
              source: str | None, destination: str | None, location: str | None) -> DataFrame:
    """Every roster agent ranked for one lead, with the five sub-scores and the final score.

    One lead needs one score row per dimension, so each score table is
    filtered to the lead's value and joined to the roster on AgentID; the
    dense per-value vectors that batch ranking builds would cost more here.
    """
    values = dict(zip(CONTEXT_COLUMNS, [method, source, destination, location]))
    return rank_one_lead_by_joins(book, values, customer).select(*RANKING_COLUMNS)


def rank_agents_for_lead(spark: SparkSession, base: str, customer: str | None = DEFAULT_LEAD[0],
                         method: str | None = DEFAULT_LEAD[1], source: str | None = DEFAULT_LEAD[2],
                         destination: str | None = DEFAULT_LEAD[3],
                         location: str | None = DEFAULT_LEAD[4], published: bool = False,
                         defaults: DataFrame | None = None) -> DataFrame:
    """Rank every roster agent for one lead given by its five values.

    With ``published``, scores come from the statistics that
    ``publish_scoring_views`` stored last, and the history is not read.
    ``defaults`` replace the fixed default score of agents without history.
    """
    book = published_score_book(spark, base) if published else score_book(spark, base)
    return rank_lead(spark, book.with_defaults(defaults), customer, method, source, destination, location)


def rank_agents_unseen_context(spark: SparkSession, base: str) -> DataFrame:
    """Rank every roster agent for a lead whose destination and launch location have no history."""
    return rank_agents_for_lead(spark, base, *UNSEEN_LEAD)


# Collation under which the collated ranking compares strings: trailing spaces
# dropped, case and accents ignored (Unicode primary strength).
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI_RTRIM"


def rank_agents_collated(spark: SparkSession, base: str, customer: str | None = DEFAULT_LEAD[0],
                         method: str | None = DEFAULT_LEAD[1], source: str | None = DEFAULT_LEAD[2],
                         destination: str | None = DEFAULT_LEAD[3], location: str | None = DEFAULT_LEAD[4],
                         collation: str = CASE_ACCENT_INSENSITIVE) -> DataFrame:
    """Rank every roster agent for one lead with all string comparisons under a collation.

    Status tests, grouping of dimension values, maxima per value and the match
    of the request values all follow ``collation``, so 'mars', 'MARS' and
    'Mars ' are one destination while ' Confirmed' still is not confirmed.
    """
    work_root(spark)
    history = History.read(spark, base)
    counters = Counters.from_history(history.agents, history.assignments, history.bookings, collation).materialize()
    book = ScoreBook.build(counters, with_maps=False)
    values = dict(zip(CONTEXT_COLUMNS, [method, source, destination, location]))
    return rank_one_lead_by_joins(book, values, customer).select(*RANKING_COLUMNS)


def rank_contexts(spark: SparkSession, base: str, defaults: DataFrame | None = None) -> DataFrame:
    """Every roster agent ranked once for each distinct lead context."""
    book = score_book(spark, base, defaults=defaults)
    contexts = lead_context_requests(read_leads(spark, base))
    return rank_requests(contexts, CONTEXT_COLUMNS, book).select(
        *CONTEXT_COLUMNS, "AgentID", *[d.score for d in DIMENSIONS], "BaselineQualityScore", "FinalScore",
        "AgentRank",
    )


def best_agent_per_context_with_ties(spark: SparkSession, base: str) -> DataFrame:
    """For every lead context, all agents that share the best rounded final score.

    Contexts with more than one row are those where only the tie-break decides.
    """
    tied = rank_tied_best(lead_context_requests(read_leads(spark, base)), CONTEXT_COLUMNS, score_book(spark, base))
    return tied.select(*CONTEXT_COLUMNS, "AgentID", "AgentRank", "FinalScore", "AverageCustomerServiceRating",
                       "YearsOfService", "TiedAgents")


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per LeadID; re-delivered copies are identical rows."""
    return leads.dropDuplicates(["LeadID"])


# Target number of (lead, agent) rows one join task emits for one context.
ROWS_PER_SPLIT = 2_000_000


def lead_parts(leads: DataFrame, roster_size: int, rows_per_split: int = ROWS_PER_SPLIT) -> tuple[DataFrame, DataFrame]:
    """``leads`` with a ``_part`` within their ``ContextKey``, and the number ``_parts`` of each context that has several.

    A context shared by n leads emits n x roster rows; it is split into
    ceil(n / (rows_per_split / roster)) parts by a hash of LeadID.  So even a
    context holding a third of all leads spreads over many tasks, while ordinary
    contexts keep one part.  Only split contexts are broadcast: there are at
    most leads / (rows_per_split / roster) of them.
    """
    per_split = max(1, rows_per_split // max(roster_size, 1))
    splits = leads.groupBy("ContextKey").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(per_split)).cast("int").alias("_parts"))
    splits = F.broadcast(materialize(splits.where(F.col("_parts") > 1)))
    part = F.pmod(F.xxhash64("LeadID"), F.coalesce(F.col("_parts"), F.lit(1))).cast("int")
    return leads.join(splits, "ContextKey", "left").withColumn("_part", part).drop("_parts"), splits


def expand_to_leads(leads: DataFrame, ranked: DataFrame, roster_size: int,
                    rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Join per-context rankings to the leads of each context, splitting hot contexts.

    Both inputs carry ``ContextKey``.  The ranking of a split context is repeated once
    per part (see ``lead_parts``), and the join runs on (ContextKey, part).
    """
    salted_leads, splits = lead_parts(leads, roster_size, rows_per_split)
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    salted_ranks = ranked.join(splits, "ContextKey", "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), parts - F.lit(1))))
    # The leads side is the smaller one per (context, part): hash it and stream the rankings past it,
    # instead of sorting both sides for a merge.
    return (
        salted_leads.hint("shuffle_hash")
        .join(salted_ranks.drop("_parts"), ["ContextKey", "_part"]).drop("_part")
    )


def rank_leads_full(spark: SparkSession, base: str, defaults: DataFrame | None = None) -> DataFrame:
    """For every lead, every roster agent ranked with the full score breakdown.

    Equal contexts rank identically, so agents are ranked once per distinct
    context, or once per part of a context with many leads.  The leads go to
    the task that ranks their context, so no row of a ranking is ever shuffled.
    """
    book = score_book(spark, base, defaults=defaults)
    leads = materialize(distinct_leads(read_leads(spark, base)).select(
        "LeadID", "CustomerName", json_key(*CONTEXT_COLUMNS).alias("ContextKey"), *CONTEXT_COLUMNS))
    parted, _ = lead_parts(leads, book.vectors().size)
    groups = materialize(parted.groupBy("ContextKey", "_part", *CONTEXT_COLUMNS).agg(
        F.collect_list(F.struct("LeadID", "CustomerName")).alias("Leads")).withColumn("GroupId", F.monotonically_increasing_id()))
    ranked = rank_requests(groups.select("GroupId", *CONTEXT_COLUMNS), ["GroupId"], book)
    members = groups.select("GroupId", F.inline("Leads")).hint("shuffle_hash")
    return ranked.join(members, "GroupId").select("LeadID", *RANKING_COLUMNS)


def top_routes(book: ScoreBook, leads: DataFrame, k: int, max_broadcast: int = MAX_BROADCAST_ROUTES) -> DataFrame:
    """Best k agents of every lead; re-delivered copies of a lead count once.

    Agents are ranked once per distinct context and cut to k inside the window;
    the small (context, rank) table then joins the leads on a null-safe context
    key.  It has at most k rows per distinct context, so it is broadcast when
    the counted contexts times k is within bound; counting the routes
    themselves would run the ranking twice.  Beyond the bound, contexts with many
    leads are split.  Either way, a hot context never lands in one task.
    """
    contexts = lead_context_requests(leads)
    ranked = rank_requests(contexts, CONTEXT_COLUMNS, book, top_k=k)
    routes = ranked.select(
        json_key(*CONTEXT_COLUMNS).alias("ContextKey"), "AgentRank", "AgentID", "AgentName", "FinalScore",
    )
    keyed = distinct_leads(leads).select("LeadID", "CustomerName", json_key(*CONTEXT_COLUMNS).alias("ContextKey"))
    if contexts.count() * k <= max_broadcast:
        return keyed.join(F.broadcast(routes), "ContextKey").drop("ContextKey")
    return expand_to_leads(materialize(keyed), routes, k).drop("ContextKey")


def top_k_agents_per_lead(spark: SparkSession, base: str, k: int = 3, defaults: DataFrame | None = None) -> DataFrame:
    """The best k agents (default 3) of every lead, in rank order."""
    book = score_book(spark, base, defaults=defaults)
    return top_routes(book, read_leads(spark, base), k).select("LeadID", "AgentRank", "AgentID", "AgentName", "FinalScore")


def best_agent_per_lead(spark: SparkSession, base: str, defaults: DataFrame | None = None) -> DataFrame:
    """Every lead routed to its single best agent."""
    book = score_book(spark, base, defaults=defaults)
    return top_routes(book, read_leads(spark, base), 1).select("LeadID", "CustomerName", "AgentID", "AgentName", "FinalScore")


def assign_leads_within_capacity(spark: SparkSession, base: str, capacity: int | None = None) -> DataFrame:
    """Every lead with the best agent who has taken fewer than ``capacity`` leads that day.

    So leads don't all go to the same few agents.  By default an agent takes up to
    twice an even share of the day's leads.
    """
    leads = materialize(distinct_leads(read_leads(spark, base)).select("LeadID", "ReceivedAt", *CONTEXT_COLUMNS))
    return assign_within_capacity(leads, score_book(spark, base), capacity)


def routing_load_by_agent(spark: SparkSession, base: str) -> DataFrame:
    """How many leads each agent receives when every lead goes to its best agent, and the share."""
    loads = materialize(best_agent_per_lead(spark, base).groupBy("AgentID").agg(F.count(F.lit(1)).alias("LeadsRouted")))
    total = loads.select(F.sum("LeadsRouted")).scalar()
    return loads.select(
        "AgentID", F.col("LeadsRouted").cast("long").alias("LeadsRouted"),
        (F.col("LeadsRouted").cast("double") / total.cast("double")).alias("Share"),
    )


def routing_table_for_history_contexts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Best agent for every complete context in booked history, stored as a lookup table."""
    history = History.read(spark, base)
    book = score_book_from(spark, history)
    contexts = materialize(
        booked_outcomes(history.assignments, history.bookings)
        .select(*CONTEXT_COLUMNS)
        .where(F.greatest(*[F.col(c).isNull() for c in CONTEXT_COLUMNS]) == F.lit(False))
        .distinct()
    )
    table = rank_requests(contexts, CONTEXT_COLUMNS, book, top_k=1).select(*CONTEXT_COLUMNS, "AgentID", "FinalScore")
    out = out or stored_table_path(spark, base, "routing_table")
    replace_table(table, out)
    return spark.read.parquet(out)


def agent_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One explainable line per roster agent: overall results, baseline score and rank by baseline.

    The rank numbers the roster, a bounded dimension, in one window.
    """
    book = score_book(spark, base)
    card = book.overall.join(book.baseline, "AgentID", "left")
    order = Window.orderBy(
        F.col("BaselineQualityScore").desc_nulls_last(),
        F.col("AverageCustomerServiceRating").desc_nulls_last(),
        F.col("YearsOfService").desc_nulls_last(),
        F.col("AgentID").asc(),
    )
    return card.select(
        "AgentID", agent_name().alias("AgentName"), "TotalAssignments", "ConfirmedBookings", "CancelledBookings",
        "ConversionRate", "AvgRevenuePerBooking", "BaselineQualityScore",
        F.row_number().over(order).cast("long").alias("BaselineRank"),
    )


def agent_top_destination(spark: SparkSession, base: str) -> DataFrame:
    """Per roster agent, the destination with its highest destination score (ties to the smallest name)."""
    from astrorank.plans.statistics import destination_score

    scores = destination_score(spark, base)
    effective = F.coalesce(F.col("RawScore"), F.lit(DEFAULT_MODEL.default_score))
    order = Window.partitionBy("AgentID").orderBy(effective.desc(), F.col("Destination").asc())
    return (
        scores.withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") == 1)
        .select("AgentID", "Destination", "DestinationScore")
    )
