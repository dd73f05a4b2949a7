"""Jobs that judge agents more fairly than plain rates do: open assignments, luck with destinations, changes of form.

Each job takes the session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.functions.columns import ratio
from astrorank.model import DESTINATION
from astrorank.operators.history import roster_ids
from astrorank.operators.materialize import leaves_only_result, materialize
from astrorank.operators.maturity import matured_rates
from astrorank.operators.priors import learned_defaults
from astrorank.operators.shifts import conversion_segments
from astrorank.operators.stats import Counters
from astrorank.plans.statistics import counters_of
from astrorank.sources.tables import History

# The end of the recorded history.
AS_OF = datetime(2082, 1, 1, tzinfo=timezone.utc)


def matured_conversion_rates(spark: SparkSession, base: str, as_of: datetime = AS_OF, horizon: int = 30) -> DataFrame:
    """Each agent's conversion rate within ``horizon`` days, corrected for assignments still undecided at ``as_of``."""
    h = History.read(spark, base)
    return matured_rates(h.agents, h.assignments, h.bookings, as_of, horizon)


@leaves_only_result
def learned_default_scores(spark: SparkSession, base: str) -> DataFrame:
    """For each value of the four dimensions, the sub-score to expect of an agent without history there.

    Ranking jobs take the result as ``defaults`` and use it in place of the fixed default.
    """
    h = History.read(spark, base)
    return learned_defaults(Counters.from_history(h.agents, h.assignments, h.bookings).materialize())


def agent_upsell_index(spark: SparkSession, base: str) -> DataFrame:
    """How each agent's confirmed revenue compares with what their destinations earn on average."""
    counted = counters_of(spark, base, DESTINATION)
    sales = materialize(counted.counters.where(F.col("RevenueRows") > 0).select("AgentID", "Destination", "RevenueSum", "RevenueRows"))
    usual = sales.groupBy("Destination").agg(
        (F.sum("RevenueSum").cast("double") / F.sum("RevenueRows")).alias("Mean")).withColumnRenamed("Destination", "To")
    expected = sales.join(roster_ids(counted.agents), "AgentID", "left_semi").join(usual, F.col("Destination").eqNullSafe(F.col("To")))
    return expected.groupBy("AgentID").agg(
        F.sum("RevenueRows").alias("Bookings"), F.sum("RevenueSum").cast("decimal(28,2)").alias("ActualRevenue"),
        F.sum(F.col("Mean") * F.col("RevenueRows")).alias("ExpectedRevenue"),
    ).withColumn("UpsellIndex", ratio("ActualRevenue", "ExpectedRevenue"))


@leaves_only_result
def agent_conversion_changes(spark: SparkSession, base: str, strictness: float = 1.5, least: int = 10) -> DataFrame:
    """The stretches of time over which each agent converted at a steady rate."""
    h = History.read(spark, base)
    return conversion_segments(h.agents, h.assignments, h.bookings, strictness, least)
