"""Ranking agents for leads.

``ScoreBook`` holds everything a ranking needs, computed once from one snapshot
of history: per roster agent its profile, baseline score and, per dimension, a
map from each value it has history for to its unrounded sub-score.  The book
has one row per roster agent, a bounded dimension, and is broadcast after its
size is measured.

A ranking scores every roster agent for every request (a distinct lead context
or a lead): the result has one row per request and agent by definition.  The
book is turned into dense score vectors, one per dimension value over the
roster; a request joins the four vectors of its values on the value (an
equi-join with a small, measured table), and exploding the combined vector
emits its one row per agent.  Requests are spread over partitions sized by the
rows they expand to, the per-request window reuses that partitioning, and a
top-k cut plans as a window group limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from astrorank.functions.columns import MIDPOINT_TOLERANCE, agent_name, half_up_units, json_key, round_half_up
from astrorank.model import DEFAULT_MODEL, DIMENSIONS, ScoringModel
from astrorank.operators.history import roster_ids
from astrorank.operators.materialize import materialize
from astrorank.operators.scores import baseline_scores, dimension_maxima, dimension_scores
from astrorank.operators.stats import Counters

# Largest book broadcast to the requests; the roster is bounded well below it.
MAX_BOOK_ROWS = 200_000
# Scored (request, agent) rows one task produces; sizes the request partitioning.
ROWS_PER_TASK = 1_000_000


def _map_column(dimension) -> str:
    return f"{dimension.name}_scores"


@dataclass(frozen=True)
class ScoreBook:
    """Per-agent scoring inputs derived from one snapshot of history."""

    agents: DataFrame                       # one row per roster agent: profile and baseline
    dimension_scores: dict[str, DataFrame]  # per dimension: AgentID, value, RawScore, displayed score
    baseline: DataFrame                     # AgentID, RawScore, BaselineQualityScore
    overall: DataFrame
    dimension_stats: dict[str, DataFrame]
    dimension_maxima: dict[str, DataFrame]
    model: ScoringModel = DEFAULT_MODEL
    defaults: DataFrame | None = None       # Dimension, Value, DefaultScore where learned ones replace the fixed default

    def with_defaults(self, defaults: DataFrame | None) -> "ScoreBook":
        """The book with a default sub-score for each dimension value; values without one keep the fixed default."""
        return replace(self, defaults=defaults)

    def default_for(self, dimension, value: str | None) -> Column:
        """Sub-score of an agent without a score for ``value``."""
        fixed = F.lit(self.model.default_score)
        if self.defaults is None:
            return fixed
        own = (F.col("Dimension") == F.lit(dimension.column)) & (F.col("Value") == F.lit(value))
        return F.coalesce(self.defaults.where(own).select("DefaultScore").scalar(), fixed)

    @classmethod
    def build(cls, counters: Counters, model: ScoringModel = DEFAULT_MODEL, checkpoint: bool = True,
              with_maps: bool = False) -> "ScoreBook":
        """Derive scores from (ideally materialised) counters; store the small book table once.

        ``with_maps=True`` adds per agent a map from each value to its
        unrounded sub-score, for features looked up by AgentID; rankings use
        the dense vectors instead (``vectors``).
        """
        stats = {d.name: counters.dimension(d) for d in model.dimensions}
        return cls.from_stats(counters.agents, counters.overall(), stats, model, checkpoint, with_maps)

    @classmethod
    def from_stats(cls, agents: DataFrame, overall: DataFrame, dimension_stats: dict[str, DataFrame],
                   model: ScoringModel = DEFAULT_MODEL, checkpoint: bool = True,
                   with_maps: bool = False) -> "ScoreBook":
        """Derive the book from published statistics tables (one snapshot)."""
        baseline = baseline_scores(overall, model=model)
        stats, maxima, scores = dict(dimension_stats), {}, {}
        roster = roster_ids(agents)
        book = agents.select(
            "AgentID", agent_name().alias("AgentName"), "AverageCustomerServiceRating", "YearsOfService",
        ).join(
            baseline.select("AgentID", F.col("RawScore").alias("BaselineRaw"), "BaselineQualityScore"),
            "AgentID", "left",
        )
        for dimension in model.dimensions:
            maxima[dimension.name] = dimension_maxima(stats[dimension.name], dimension)
            scores[dimension.name] = dimension_scores(
                agents, stats[dimension.name], maxima[dimension.name], dimension, model, roster=roster)
            if not with_maps:
                continue
            per_agent = scores[dimension.name].groupBy("AgentID").agg(
                F.map_from_entries(F.collect_list(F.struct(F.col(dimension.column), F.col("RawScore"))))
                .alias(_map_column(dimension))
            )
            book = book.join(per_agent, "AgentID", "left")
        if checkpoint:
            book = materialize(book)
        return cls(book, scores, baseline, overall, stats, maxima, model)

    def numbered_agents(self) -> DataFrame:
        """The roster with ``AgentIndex`` 0..R-1 in the order that breaks ties (stored once per book)."""
        cached = getattr(self, "_numbered", None)
        if cached is None:
            cached = materialize(self.agents.select(
                (F.row_number().over(Window.orderBy(*tie_order())) - F.lit(1)).cast("int").alias("AgentIndex"),
                "AgentID", "AgentName", "AverageCustomerServiceRating", "YearsOfService", "BaselineRaw",
                "BaselineQualityScore",
            ))
            object.__setattr__(self, "_numbered", cached)
        return cached

    def known_scores(self) -> DataFrame:
        """``(Dimension, Value, AgentIndex, RawScore)`` where a roster agent has history (stored once per book)."""
        cached = getattr(self, "_known", None)
        if cached is None:
            parts = [self.dimension_scores[d.name].select(
                F.lit(d.column).alias("Dimension"), F.col(d.column).alias("Value"), "AgentID", "RawScore") for d in self.model.dimensions]
            ids = F.broadcast(self.numbered_agents().select("AgentID", "AgentIndex"))
            cached = materialize(reduce(DataFrame.unionByName, parts).join(ids, "AgentID").drop("AgentID"))
            object.__setattr__(self, "_known", cached)
        return cached

    def vectors(self) -> "ScoreVectors":
        """Dense per-value score vectors over the roster (built once per book)."""
        cached = getattr(self, "_vectors", None)
        if cached is None:
            cached = ScoreVectors.build(self)
            object.__setattr__(self, "_vectors", cached)
        return cached


# Largest number of (value, agent) entries in one dimension's score vectors that is broadcast.
MAX_VECTOR_ENTRIES = 10_000_000


@dataclass(frozen=True)
class ScoreVectors:
    """The book as vectors: one dense score vector over the roster per dimension value.

    Agents get a dense index 0..R-1 in the order that breaks ties (one window over the
    bounded roster).  For every value a dimension has roster history for, its
    vector holds each agent's unrounded sub-score, the default where the agent
    has no history or the score is null.  A request picks its four vectors by
    equi-joins on its values (unseen and null values take the all-default
    vector), adds them element-wise with the baseline vector and explodes one
    row per agent, so a ranking needs no join of requests with agents.
    """

    agents: DataFrame                  # AgentIndex, AgentID, AgentName, rating, tenure, BaselineQualityScore
    by_value: dict[str, DataFrame]     # dimension -> (value, vector)
    profile: Column                    # scalar subquery: per agent (index, baseline, rating, tenure, id, name) in index order
    size: int                          # roster size R
    values: dict[str, int]             # dimension -> number of values with a vector

    @classmethod
    def build(cls, book: "ScoreBook") -> "ScoreVectors":
        model = book.model
        indexed = book.numbered_agents()
        size = indexed.count()
        sparse = book.known_scores()
        values, score = sparse.select("Dimension", "Value"), F.coalesce("RawScore", F.lit(model.default_score))
        if book.defaults is not None:   # also of values that no roster agent has history for
            values = values.union(book.defaults.select("Dimension", "Value"))
            score = F.coalesce("RawScore", "DefaultScore", F.lit(model.default_score))
        grid = values.distinct().select(
            "Dimension", "Value", F.explode(F.sequence(F.lit(0), F.lit(max(size - 1, 0)))).alias("AgentIndex"))
        dense = grid.join(sparse, ["Dimension", "Value", "AgentIndex"], "left")
        if book.defaults is not None:
            dense = dense.join(book.defaults.select("Dimension", "Value", "DefaultScore"), ["Dimension", "Value"], "left")
        dense = dense.select("Dimension", "Value", "AgentIndex", score.alias("Score"))
        stacked = materialize(dense.groupBy("Dimension", "Value").agg(
            F.array_sort(F.collect_list(F.struct("AgentIndex", "Score"))).alias("_entries")
        ).select("Dimension", "Value", F.transform("_entries", lambda e: e["Score"]).alias("Vector")))
        counts = {r["Dimension"]: r["n"] for r in stacked.groupBy("Dimension").agg(F.count(F.lit(1)).alias("n")).collect()}
        by_value = {d.name: stacked.where(F.col("Dimension") == F.lit(d.column)).select("Value", "Vector")
                    for d in model.dimensions}
        profile = indexed.agg(
            F.array_sort(F.collect_list(F.struct(
                "AgentIndex", "BaselineRaw", "BaselineQualityScore", "AverageCustomerServiceRating", "YearsOfService",
                "AgentID", "AgentName",
            ))).alias("v")
        ).scalar()
        sizes = {d.name: counts.get(d.column, 0) for d in model.dimensions}
        return cls(indexed.drop("BaselineRaw"), by_value, profile, size, sizes)

    def checked(self, dimension) -> DataFrame:
        """A dimension's vectors, broadcast when their measured entry count is within bound."""
        vectors = self.by_value[dimension.name]
        if self.values[dimension.name] * self.size <= MAX_VECTOR_ENTRIES:
            return F.broadcast(vectors)
        return vectors


def tie_order() -> list[Column]:
    """Rating, tenure (descending, nulls last), then AgentID as the total tie-break."""
    return [
        F.col("AverageCustomerServiceRating").desc_nulls_last(),
        F.col("YearsOfService").desc_nulls_last(),
        F.col("AgentID").asc(),
    ]


def ranking_order() -> list[Column]:
    """Final score (descending, nulls last), then ``tie_order``."""
    return [F.col("FinalScore").desc_nulls_last(), *tie_order()]


# ``_standing`` holds the ranking order in one number: the final score's hundredths, times this, less the agent's index.
STANDING_UNIT = 1 << 32
NO_SCORE = -(1 << 30)   # stands for the hundredths of a null final score


def score_requests(requests: DataFrame, book: ScoreBook) -> DataFrame:
    """Every request paired with every roster agent, with the five sub-scores and the final score.

    ``requests`` must carry the four context columns; the customer name plays
    no part.  Each request joins the score vector of each of its four values
    (unseen and null values take the all-default vector), the vectors are
    zipped with the roster profile and exploded to one row per agent, so no
    join of requests with agents is needed.  The final score sums the weighted
    unrounded sub-scores and is rounded once; the displayed sub-scores are
    rounded separately.  ``_standing`` is highest for the agent ranked first.
    """
    model = book.model
    vectors = book.vectors()
    # Sized from the roster profile at run time, so the plan holds no roster-length literal.
    default = F.array_repeat(F.lit(model.default_score), F.size(vectors.profile))
    picked = requests
    for d in model.dimensions:
        table = vectors.checked(d).select(F.col("Value").alias(f"_value_{d.name}"),
                                          F.col("Vector").alias(f"_vector_{d.name}"))
        picked = picked.join(table, picked[d.column] == table[f"_value_{d.name}"], "left")
    zipped = F.arrays_zip(
        *[F.coalesce(F.col(f"_vector_{d.name}"), default).alias(d.name) for d in model.dimensions],
        vectors.profile.alias("agent"),
    )
    exploded = picked.select(*requests.columns, F.explode(zipped).alias("_s"))
    final = None
    for d in model.dimensions:
        term = F.lit(model.weight_of(d)) * F.col(f"_s.{d.name}")
        final = term if final is None else final + term
    final = final + F.lit(model.baseline_weight) * F.col("_s.agent.BaselineRaw")
    standing = F.coalesce(half_up_units(final), F.lit(NO_SCORE)) * F.lit(STANDING_UNIT) - F.col("_s.agent.AgentIndex")
    return exploded.select(
        *requests.columns,
        *[F.col(f"_s.agent.{c}").alias(c) for c in ("AgentID", "AgentName", "AverageCustomerServiceRating", "YearsOfService")],
        *[round_half_up(F.col(f"_s.{d.name}")).alias(d.score) for d in model.dimensions],
        F.col("_s.agent.BaselineQualityScore").alias("BaselineQualityScore"),
        round_half_up(final).alias("FinalScore"), standing.alias("_standing"),
    )


def request_id(requests: DataFrame, key: list[str]) -> tuple[DataFrame, str]:
    """Requests with a compact partition key: a 64-bit hash of the exact key when it has no collision.

    Partitioning and sorting on one long is much cheaper than on several
    strings.  The hash is checked on the (small) request table: if two
    distinct keys share a hash, the exact null-safe string key is used instead.
    """
    if len(key) == 1 and dict(requests.dtypes)[key[0]] in ("bigint", "int"):
        return requests, key[0]
    exact = json_key(*key)
    keyed = requests.withColumn("_request_key", exact).withColumn("_request_id", F.xxhash64("_request_key"))
    counts = keyed.agg(F.count_distinct("_request_key").alias("k"), F.count_distinct("_request_id").alias("h")).first()
    if counts["k"] == counts["h"]:
        return keyed.drop("_request_key"), "_request_id"
    return keyed.drop("_request_id"), "_request_key"


def rank_requests(requests: DataFrame, key: list[str], book: ScoreBook, top_k: int | None = None) -> DataFrame:
    """Score every roster agent for every request and number them from 1 per request key.

    Requests are spread over partitions sized by the rows they expand to and
    keyed compactly; the ranking window reuses that partitioning, and with
    ``top_k`` the cut to the best k agents happens inside the window operator.
    """
    if book.vectors().size == 0:
        model = book.model
        return requests.select(*requests.columns, *[F.lit(None).cast(t).alias(n) for n, t in [
            ("AgentID", "bigint"), ("AgentName", "string"), ("AverageCustomerServiceRating", "double"),
            ("YearsOfService", "int")]], *[F.lit(None).cast("double").alias(d.score) for d in model.dimensions],
            F.lit(None).cast("double").alias("BaselineQualityScore"), F.lit(None).cast("double").alias("FinalScore"),
            F.lit(None).cast("bigint").alias("AgentRank"),
        ).where(F.lit(False))
    scored, partition_key = _scored_by_key(requests, key, book)
    rank = F.row_number().over(Window.partitionBy(partition_key).orderBy(F.desc("_standing"))).cast("long")
    ranked = scored.withColumn("AgentRank", rank)
    if top_k is not None:
        ranked = ranked.where(F.col("AgentRank") <= top_k)
    return ranked.select(*requests.columns, *[c for c in ranked.columns if c not in (*requests.columns, partition_key, "_standing")])


# Agents whose scores one task compares together.
AGENTS_PER_BLOCK = 10_000
# Agents whose ranks for one request are counted together.
ASKED_PER_ROW = 100_000
BASELINE = "Baseline"


def _standings(model: ScoringModel, scores: pd.DataFrame, requests: pd.DataFrame) -> Iterator[np.ndarray]:
    """For each request, the ``_standing`` of every agent of a block, in index order."""
    agents = scores[scores["Dimension"] == BASELINE]
    start, baseline = int(agents["AgentIndex"].min()), np.empty(len(agents))
    baseline[agents["AgentIndex"].astype(int) - start] = model.baseline_weight * agents["RawScore"].fillna(-np.inf)
    picked = []
    for d in model.dimensions:
        codes, values = pd.factorize(requests[d.column])      # a null value has code -1, so the last row
        own = scores[(scores["Dimension"] == d.column) & scores["RawScore"].notna()]
        row = pd.Index(values).get_indexer(own["Value"])
        table = np.full((len(values) + 1, len(agents)), model.default_score)
        for every in (True, False):                           # a value's own default first, then the agents' scores
            use = (row >= 0) & (own["AgentIndex"].isna() == every)
            place = slice(None) if every else (own["AgentIndex"][use] - start).astype(int)
            table[row[use], place] = own["RawScore"][use].to_numpy()[:, None] if every else own["RawScore"][use]
        picked.append((codes, model.weight_of(d) * table))
    index = start + np.arange(len(agents))
    for i in range(len(requests)):
        units = score_units(reduce(np.add, [table[codes[i]] for codes, table in picked]) + baseline)
        yield units * STANDING_UNIT - index


def score_units(final: np.ndarray) -> np.ndarray:
    """Final scores as whole hundredths, rounded half up; ``NO_SCORE`` for those of minus infinity, which stands for null."""
    return np.maximum(np.floor(final * 100.0 + (0.5 + MIDPOINT_TOLERANCE)), NO_SCORE).astype(np.int64)


def _by_block(book: ScoreBook, requests: DataFrame, found: Callable[[pd.DataFrame, Iterator[np.ndarray]], pd.DataFrame],
              schema: str) -> DataFrame:
    """``found(requests, standings)`` for each block of agents and the ``requests`` of that ``Block``."""
    agents, model = book.numbered_agents(), book.model
    scores = book.known_scores().unionByName(agents.select(
        F.lit(BASELINE).alias("Dimension"), F.lit(None).cast("string").alias("Value"), "AgentIndex", F.col("BaselineRaw").alias("RawScore")))
    scores = scores.withColumn("Block", _block())
    if book.defaults is not None:
        scores = scores.unionByName(book.defaults.select(
            "Dimension", "Value", F.lit(None).cast("int").alias("AgentIndex"), F.col("DefaultScore").alias("RawScore"), _all_blocks(agents.count())))

    def run(scores: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
        return found(requests, _standings(model, scores, requests) if len(requests) else iter(()))

    return scores.groupBy("Block").cogroup(requests.groupBy("Block")).applyInPandas(run, schema)


def _block() -> Column:
    return F.floor(F.col("AgentIndex") / AGENTS_PER_BLOCK).cast("int")


def _all_blocks(size: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit((size - 1) // AGENTS_PER_BLOCK))).alias("Block")


def best_agents(requests: DataFrame, key: list[str], book: ScoreBook) -> DataFrame:
    """The requests with the ``AgentID`` and ``FinalScore`` of the agent that ``rank_requests`` ranks first.

    The roster is cut into blocks.  A task adds up the scores of a block as arrays and keeps
    only the best agent for each request, so no row is made for each request and agent.
    """
    agents = book.numbered_agents()
    size = agents.count()
    if size == 0:
        return rank_requests(requests, key, book).select(*requests.columns, "AgentID", "FinalScore")
    keyed, partition_key = request_id(requests, key)

    def best(requests: pd.DataFrame, standings: Iterator[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({partition_key: requests[partition_key], "_standing": np.array([s.max() for s in standings], np.int64)})

    asked = keyed.select(partition_key, *[d.column for d in book.model.dimensions], _all_blocks(size))
    standings = _by_block(book, asked, best, f"{partition_key} {dict(keyed.dtypes)[partition_key]}, _standing long")
    index = F.pmod(-F.col("_standing"), F.lit(STANDING_UNIT))
    hundredths = (F.col("_standing") + F.col("AgentIndex")) / F.lit(STANDING_UNIT)
    best = (standings.groupBy(partition_key).agg(F.max("_standing").alias("_standing")).withColumn("AgentIndex", index)
            .join(agents.select(F.col("AgentIndex").cast("long"), "AgentID"), "AgentIndex")
            .select(partition_key, "AgentID", F.when(hundredths != NO_SCORE, hundredths / F.lit(100.0)).alias("FinalScore")))
    return keyed.join(best, partition_key).select(*requests.columns, "AgentID", "FinalScore")


def ranks_of(asked: DataFrame, requests: DataFrame, key: str, book: ScoreBook) -> DataFrame:
    """``(key, AgentIndex, Rank)`` for each distinct ``(key, AgentIndex)`` of ``asked``: the rank that ``rank_requests`` gives.

    ``key`` is a whole number that names a request.  An agent's rank is one more than the
    number of agents who stand higher.  Each block of the roster counts its own, so neither
    a row for each request and agent nor a sort of them is needed.
    """
    columns = [key, *[d.column for d in book.model.dimensions]]

    def own(requests: pd.DataFrame, standings: Iterator[np.ndarray]) -> pd.DataFrame:
        found = [s[a % AGENTS_PER_BLOCK] for s, a in zip(standings, requests["Agents"])]
        return pd.DataFrame({key: requests[key], "Standings": found})

    def above(requests: pd.DataFrame, standings: Iterator[np.ndarray]) -> pd.DataFrame:
        found = [len(s) - np.searchsorted(np.sort(s), a, side="right") for s, a in zip(standings, requests["Standings"])]
        return pd.DataFrame({"RowId": requests["RowId"], "Above": found})

    members = asked.select(key, "AgentIndex").distinct().groupBy(key, _block().alias("Block")).agg(F.collect_list("AgentIndex").alias("Agents"))
    standing = _by_block(book, members.join(requests.select(*columns), key), own, f"{key} long, Standings array<long>")
    # A row holds the asked agents of several blocks, but never more than ``ASKED_PER_ROW``.
    standing = standing.select(key, F.explode("Standings").alias("s"))
    index = F.pmod(-F.col("s"), F.lit(STANDING_UNIT))
    rows = materialize(standing.groupBy(key, F.floor(index / ASKED_PER_ROW).alias("Part")).agg(F.collect_list("s").alias("Standings"))
                       .withColumn("RowId", F.monotonically_increasing_id()))
    each = rows.join(requests.select(*columns), key).select("*", _all_blocks(book.numbered_agents().count()))
    counts = _by_block(book, each, above, "RowId long, Above array<int>").groupBy("RowId").agg(F.collect_list("Above").alias("Above"))
    total = F.aggregate("Above", F.transform("Standings", lambda s: F.lit(1)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    return rows.join(counts, "RowId").select(key, F.inline(F.arrays_zip("Standings", total.alias("Rank")))).select(
        key, F.pmod(-F.col("Standings"), F.lit(STANDING_UNIT)).alias("AgentIndex"), F.col("Rank").cast("long").alias("Rank"))


def _scored_by_key(requests: DataFrame, key: list[str], book: ScoreBook) -> tuple[DataFrame, str]:
    """Scored (request, agent) rows, already partitioned by the returned compact key."""
    keyed, partition_key = request_id(requests, key)
    return score_requests(spread_requests(keyed, [partition_key], book), book), partition_key


def rank_tied_best(requests: DataFrame, key: list[str], book: ScoreBook) -> DataFrame:
    """For every request, the agents tied at the top on the rounded final score, with their ranks and number.

    The cut to the best score is a window group limit, so only tied agents are
    numbered.  Where no agent has a final score, every roster agent is tied.
    """
    if book.vectors().size == 0:
        return rank_requests(requests, key, book).withColumn("TiedAgents", F.lit(None).cast("bigint"))
    scored, partition_key = _scored_by_key(requests, key, book)
    by_request = Window.partitionBy(partition_key)
    best = scored.withColumn("_place", F.rank().over(by_request.orderBy(F.col("FinalScore").desc_nulls_last())))
    return best.where(F.col("_place") == 1).withColumns({
        "AgentRank": F.row_number().over(by_request.orderBy(F.desc("_standing"))).cast("long"),
        "TiedAgents": F.count(F.lit(1)).over(by_request),
    }).drop("_place", "_standing", *({partition_key} - set(requests.columns)))


def spread_requests(requests: DataFrame, key: list[str], book: ScoreBook,
                    rows_per_task: int = ROWS_PER_TASK, rows_per_request: int | None = None) -> DataFrame:
    """Hash-partition requests on ``key`` into enough partitions for the scored rows they expand to.

    Requests are few and small, so adaptive execution would coalesce them into
    one or two partitions, yet each expands to one row per roster agent.  The
    partition count is sized from the measured request and roster counts; an
    explicit count is kept as is by adaptive execution.
    """
    spark = requests.sparkSession
    n_requests = requests.count()
    per_request = rows_per_request if rows_per_request is not None else book.vectors().size
    wanted = -(-n_requests * max(per_request, 1) // rows_per_task)
    partitions = max(spark.sparkContext.defaultParallelism, wanted, 1)
    return requests.repartition(partitions, *key)


def lead_context_requests(leads: DataFrame) -> DataFrame:
    """Distinct contexts of the leads, stored once; exact spellings, null a value of its own."""
    return materialize(leads.select(*[d.column for d in DIMENSIONS]).distinct())


def rank_one_lead_by_joins(book: ScoreBook, values: dict[str, str | None], customer: str | None) -> DataFrame:
    """Every roster agent ranked for one lead by joining each score table filtered to the lead's value.

    Used where values compare under a collation: the filter ``value = request``
    then follows the column's collation.  The roster is a bounded dimension, so
    the single ranking window over it is small.
    """
    model = book.model
    rows = book.agents
    for d in model.dimensions:
        value = values[d.column]
        picked = book.dimension_scores[d.name].where(F.col(d.column) == F.lit(value)).select(
            "AgentID", F.col("RawScore").alias(f"_raw_{d.name}"), F.lit(True).alias(f"_has_{d.name}"))
        rows = rows.join(picked, "AgentID", "left")
    raws = {d.name: F.coalesce(F.col(f"_raw_{d.name}"), book.default_for(d, values[d.column])) for d in model.dimensions}
    final = None
    for d in model.dimensions:
        term = F.lit(model.weight_of(d)) * raws[d.name]
        final = term if final is None else final + term
    final = final + F.lit(model.baseline_weight) * F.col("BaselineRaw")
    scored = rows.select(
        F.lit(customer).cast("string").alias("CustomerName"), "AgentID", "AgentName",
        "AverageCustomerServiceRating", "YearsOfService",
        *[round_half_up(raws[d.name]).alias(d.score) for d in model.dimensions],
        "BaselineQualityScore", round_half_up(final).alias("FinalScore"),
    )
    return scored.withColumn("AgentRank", F.row_number().over(Window.orderBy(*ranking_order())).cast("long"))
