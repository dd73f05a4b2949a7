"""Gives each lead the best agent who still has room that day.

Leads of a day are served in order, so each choice depends on the ones before it; days
don't depend on each other.  The days are dealt out to tasks, and a day's leads pass
through their task as a sorted stream.

No ranking is stored or sent.  Each task gets the scores of all agents for each dimension
value, which the roster and the values bound, and adds up those of a lead's context when it
needs them.  It then notes the context's best free agents.  An agent once full stays full
that day, so the context is added up again only when all of these are full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.model import ScoringModel
from astrorank.operators.ranking import BASELINE, NO_SCORE, ScoreBook, score_units

# Free agents noted for a context at first, and at most; each time they run out, twice as many are noted.
FIRST_NOTED, MOST_NOTED = 64, 8192


class Day:
    """One day's state: the room left with each agent and the best free agents of each context."""

    def __init__(self, model: ScoringModel, vectors: dict[tuple[str, str | None], np.ndarray], capacity: int) -> None:
        self.model, self.vectors, self.capacity = model, vectors, capacity
        self.baseline = vectors[BASELINE, None]
        self.taken = np.zeros(len(self.baseline), np.int64)
        self.full = np.zeros(len(self.baseline), bool)
        # Per context: agents, their ranks and scores in hundredths, the place reached and how many to note next.
        self.noted: dict[tuple, tuple[np.ndarray, np.ndarray, np.ndarray, int, int]] = {}

    def _note(self, context: tuple, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``wanted`` free agents of a context, with their ranks among all agents."""
        terms = [self.model.weight_of(d) * self.vectors.get((d.column, value), self.model.default_score)
                 for d, value in zip(self.model.dimensions, context)]
        units = score_units(reduce(np.add, terms) + self.baseline)
        free = units[~self.full]
        if len(free) > wanted:
            units_needed = np.partition(free, len(free) - wanted)[len(free) - wanted]
            agents = np.flatnonzero(units >= units_needed)
        else:
            agents = np.arange(len(units))
        agents = agents[np.argsort(-units[agents], kind="stable")]      # equal ones by index, which breaks ties
        places = np.flatnonzero(~self.full[agents])[:wanted]
        agents = agents[places]
        return agents.astype(np.int32), (places + 1).astype(np.int32), units[agents].astype(np.int32)

    def serve(self, context: tuple) -> tuple[int | None, int | None, int | None]:
        """Index, rank and score in hundredths of the best agent with room, who takes the lead; nulls if all are full."""
        agents, ranks, units, at, wanted = self.noted.get(context, ((), (), (), 0, FIRST_NOTED))
        while at < len(agents) and self.full[agents[at]]:
            at += 1
        if at == len(agents):
            agents, ranks, units = self._note(context, wanted)
            at, wanted = 0, min(2 * wanted, MOST_NOTED)
        self.noted[context] = agents, ranks, units, at, wanted
        if not len(agents):
            return None, None, None
        agent = agents[at]
        self.taken[agent] += 1
        self.full[agent] = self.taken[agent] >= self.capacity
        return int(agent), int(ranks[at]), int(units[at])


def assign_within_capacity(leads: DataFrame, book: ScoreBook, capacity: int | None = None) -> DataFrame:
    """``(LeadID, LeadDate, AgentID, AgentRank, FinalScore)`` for each lead.

    ``leads`` has ``LeadID``, ``ReceivedAt`` and the four context columns, each lead once.
    Leads of a UTC day are served by ``ReceivedAt``, then ``LeadID``.  An agent takes
    at most ``capacity`` leads a day, by default twice the day's leads over the roster size, rounded up.  If
    every agent is full, a lead's agent is null.
    """
    vectors, model = book.vectors(), book.model
    context = [d.column for d in model.dimensions]
    parts = leads.sparkSession.sparkContext.defaultParallelism

    def served(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The score vectors come first, then the leads, day by day and in order."""
        scores, date, day = {}, None, None
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.Scores is not None:
                    scores[row.Dimension, row.Value] = (
                        model.baseline_weight * np.nan_to_num(row.Scores, nan=-np.inf) if row.Dimension == BASELINE else row.Scores)
                    continue
                if row.LeadDate != date:
                    date, day = row.LeadDate, Day(model, scores, row.Capacity)
                found.append((int(row.LeadID), date, *day.serve(tuple(getattr(row, c) for c in context))))
            yield pd.DataFrame(found, columns=["LeadID", "LeadDate", "AgentIndex", "AgentRank", "Units"]).astype(
                {"AgentIndex": "Int32", "AgentRank": "Int64", "Units": "Int64"})

    dated = leads.withColumn("LeadDate", F.to_date("ReceivedAt"))
    room = F.lit(capacity) if capacity else F.ceil(2 * F.count(F.lit(1)) / max(vectors.size, 1))
    days = dated.groupBy("LeadDate").agg(F.greatest(room, F.lit(1)).cast("long").alias("Capacity"))
    # Days in a row go to different tasks.
    part = F.pmod(F.unix_date("LeadDate"), F.lit(parts)).alias("Part")
    waiting = dated.join(F.broadcast(days), "LeadDate").select(part, "LeadDate", "Capacity", "ReceivedAt", "LeadID", *context)
    known = [vectors.by_value[d.name].select(F.lit(d.column).alias("Dimension"), "Value", F.col("Vector").alias("Scores"))
             for d in model.dimensions]
    in_order = F.array_sort(F.collect_list(F.struct("AgentIndex", "BaselineRaw")))
    known.append(book.numbered_agents().agg(in_order.alias("a")).select(
        F.lit(BASELINE).alias("Dimension"), F.lit(None).cast("string").alias("Value"), F.col("a.BaselineRaw").alias("Scores")))
    sent = reduce(DataFrame.unionByName, known).select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("Part"))
    stream = (sent.unionByName(waiting, allowMissingColumns=True).repartitionById(parts, F.col("Part").cast("int"))
              .sortWithinPartitions(F.col("Scores").isNull(), "LeadDate", "ReceivedAt", "LeadID"))
    chosen = stream.select("Dimension", "Value", "Scores", "LeadID", "LeadDate", "Capacity", *context).mapInPandas(
        served, "LeadID long, LeadDate date, AgentIndex int, AgentRank long, Units long")
    score = F.when(F.col("Units") != NO_SCORE, F.col("Units") / F.lit(100.0))
    return chosen.join(book.numbered_agents().select("AgentIndex", "AgentID"), "AgentIndex", "left").select(
        "LeadID", "LeadDate", "AgentID", "AgentRank", score.alias("FinalScore"))
