"""How past leads would have fared, had each gone to another agent than it did.

Outcomes are known only for the agents who were chosen.  Two models fill the gap: one of
the chance that an agent converts a lead, and one of the chance that the agent was chosen.
The estimate takes the first model's expectation for every lead and corrects it by its error
where the agent in question was in fact chosen, divided by how likely that was.  It is right
if either model is ("doubly robust").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.functions.columns import ratio

# Assignments' worth of trust in an agent's overall share when telling its share within one context.
SHARE_STRENGTH = 20.0


def choice_chances(log: DataFrame, asked: DataFrame, roster_size: int, strength: float = SHARE_STRENGTH) -> DataFrame:
    """``asked`` (ContextKey, AgentID, ...) with the ``Chance`` that a lead of the context went to the agent.

    Taken from the assignments in ``log``: the agent's share within the context, drawn towards its
    overall share where the context is rare.  The chances of the whole roster sum to 1, and none is 0.
    ``log`` must not hold the leads to be judged: each would make its own agent look likely.
    """
    pairs = log.groupBy("ContextKey", "AgentID").agg(F.count(F.lit(1)).alias("_pair"))
    contexts = pairs.groupBy("ContextKey").agg(F.sum("_pair").alias("_context"))
    every = F.coalesce(pairs.agg(F.sum("_pair")).scalar(), F.lit(0)) + F.lit(roster_size)
    agents = pairs.groupBy("AgentID").agg(F.sum("_pair").alias("_agent"))
    found = asked.join(pairs, ["ContextKey", "AgentID"], "left").join(contexts, "ContextKey", "left").join(agents, "AgentID", "left")
    known = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return found.withColumn("Chance", (known("_pair") + strength * (known("_agent") + 1) / every) / (known("_context") + strength)).drop(
        "_pair", "_context", "_agent")


def policy_value(leads: DataFrame) -> DataFrame:
    """One row comparing what happened with what the other choice of agents would have given.

    Each lead has ``Label`` (1 if converted), ``Expected`` (the modelled chance for the agent it had),
    ``ExpectedOther`` (for the agent it would have had), ``Same`` (they are one) and ``Chance`` (that
    this agent was chosen).  The model's error is averaged with weights 1 / ``Chance``, so a few unlikely
    choices can't carry the estimate out of bounds.  ``Balance`` is the sum of these weights for each lead; far
    from 1, the chances are wrong or too few leads tell.  Where no lead had that agent, there is no estimate.
    Without leads, counts are 0 and rates null.
    """
    weight = F.when(F.col("Same"), 1 / F.col("Chance")).otherwise(F.lit(0.0))
    error, rows = F.col("Label") - F.col("Expected"), F.count(F.lit(1))
    sums = leads.agg(
        rows.alias("Assignments"), F.count_if("Same").alias("SameAgent"),
        F.coalesce(F.sum("Label"), F.lit(0.0)).cast("long").alias("Confirmed"),
        F.avg("Label").alias("ActualRate"), F.avg("ExpectedOther").alias("ModelledRate"),
        F.avg(weight).alias("Balance"), F.var_pop("ExpectedOther").alias("_spread"), F.sum(weight).alias("_w"),
        F.sum(weight * error).alias("_we"), F.sum(weight * weight).alias("_ww"),
        F.sum(weight * weight * error).alias("_wwe"), F.sum(weight * weight * error * error).alias("_wwee"))
    mean = F.col("_mean")
    off = F.greatest(F.col("_wwee") - 2 * mean * F.col("_wwe") + mean * mean * F.col("_ww"), F.lit(0.0))
    estimate = F.col("ModelledRate") + mean
    return sums.withColumn("_mean", ratio("_we", "_w")).select(
        "Assignments", "SameAgent", "Confirmed", "ActualRate", "ModelledRate", estimate.alias("EstimatedRate"),
        F.sqrt(ratio("_spread", "Assignments") + ratio(off, F.col("_w") * F.col("_w"))).alias("StandardError"), "Balance",
        (estimate * F.col("Assignments")).alias("EstimatedConfirmed"))
