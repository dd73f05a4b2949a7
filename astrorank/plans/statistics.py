"""Jobs that compute the agent statistics, maxima and sub-scores from the stored tables.

Each job takes the session and the folder holding the tables and returns a
DataFrame.  Each groups the history only by the keys of the table it needs.  A
job that takes maxima from a statistics table and then scales by them stores that
small table first, so the history is read and joined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.model import COMMUNICATION, DESTINATION, LEAD_SOURCE, LOCATION, Dimension
from astrorank.operators import history as hist
from astrorank.operators.materialize import materialize
from astrorank.operators.scores import baseline_maxima, baseline_scores, dimension_maxima, dimension_scores
from astrorank.operators.stats import Counters
from astrorank.sources.tables import History


def counters_of(spark: SparkSession, base: str, *dimensions: Dimension) -> Counters:
    """Counters by agent and the given dimensions; overall statistics need none."""
    h = History.read(spark, base)
    return Counters.from_history(h.agents, h.assignments, h.bookings, dimensions=dimensions)


def agent_history_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Every roster agent with its assignments and booking rows, idle agents and unbooked assignments kept."""
    h = History.read(spark, base)
    return hist.history_outcomes(h.agents, h.assignments, h.bookings)


def booked_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each assignment paired with each of its booking rows, classified as confirmed or cancelled."""
    h = History.read(spark, base)
    return hist.booked_outcomes(h.assignments, h.bookings)


def overall_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per roster agent: assignments, confirmed and cancelled bookings, conversion rate, mean revenue."""
    return counters_of(spark, base).overall()


def _dimension_stats(spark: SparkSession, base: str, dimension: Dimension) -> DataFrame:
    return counters_of(spark, base, dimension).dimension(dimension)


def destination_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per agent and destination: booked attempts, confirmed, conversion rate, mean confirmed revenue."""
    return _dimension_stats(spark, base, DESTINATION)


def communication_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per agent and communication method: booked attempts, confirmed, conversion rate."""
    return _dimension_stats(spark, base, COMMUNICATION)


def lead_source_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per agent and lead source: booked attempts, confirmed, conversion rate, mean confirmed revenue."""
    return _dimension_stats(spark, base, LEAD_SOURCE)


def location_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per agent and launch location: booked attempts, confirmed, conversion rate."""
    return _dimension_stats(spark, base, LOCATION)


def baseline_maxima_job(spark: SparkSession, base: str) -> DataFrame:
    """The four global maxima that scale the baseline quality score."""
    return baseline_maxima(counters_of(spark, base).overall())


def _maxima(spark: SparkSession, base: str, dimension: Dimension) -> DataFrame:
    return dimension_maxima(_dimension_stats(spark, base, dimension), dimension)


def destination_maxima(spark: SparkSession, base: str) -> DataFrame:
    """Per destination: largest conversion rate, mean revenue and confirmed count over all history."""
    return _maxima(spark, base, DESTINATION)


def communication_maxima(spark: SparkSession, base: str) -> DataFrame:
    """Per communication method: largest conversion rate and confirmed count over all history."""
    return _maxima(spark, base, COMMUNICATION)


def lead_source_maxima(spark: SparkSession, base: str) -> DataFrame:
    """Per lead source: largest conversion rate and mean revenue over all history."""
    return _maxima(spark, base, LEAD_SOURCE)


def location_maxima(spark: SparkSession, base: str) -> DataFrame:
    """Per launch location: largest conversion rate and confirmed count over all history."""
    return _maxima(spark, base, LOCATION)


def _scores(spark: SparkSession, base: str, dimension: Dimension) -> DataFrame:
    counters = counters_of(spark, base, dimension)
    stats = materialize(counters.dimension(dimension))
    return dimension_scores(counters.agents, stats, dimension_maxima(stats, dimension), dimension)


def destination_score(spark: SparkSession, base: str) -> DataFrame:
    """Destination experience sub-score per roster agent and destination with history."""
    return _scores(spark, base, DESTINATION)


def communication_score(spark: SparkSession, base: str) -> DataFrame:
    """Communication fit sub-score per roster agent and method with history."""
    return _scores(spark, base, COMMUNICATION)


def lead_source_score(spark: SparkSession, base: str) -> DataFrame:
    """Lead source fit sub-score per roster agent and lead source with history."""
    return _scores(spark, base, LEAD_SOURCE)


def location_score(spark: SparkSession, base: str) -> DataFrame:
    """Launch location experience sub-score per roster agent and location with history."""
    return _scores(spark, base, LOCATION)


def baseline_score(spark: SparkSession, base: str) -> DataFrame:
    """Baseline quality sub-score per roster agent from rating, tenure, conversion and revenue."""
    return baseline_scores(materialize(counters_of(spark, base).overall()))


def cold_start_agents(spark: SparkSession, base: str) -> DataFrame:
    """Roster agents without any booked assignment, with their assignment counts."""
    h = History.read(spark, base)
    a = h.assignments.select("AssignmentID", "AgentID").where(F.col("AgentID").isNotNull())
    booked = a.join(h.bookings.select("AssignmentID"), "AssignmentID", "left_semi").select("AgentID").distinct()
    counts = a.groupBy("AgentID").agg(F.count(F.lit(1)).alias("TotalAssignments"))
    return (
        h.agents.select("AgentID").join(booked, "AgentID", "left_anti")
        .join(counts, "AgentID", "left")
        .select("AgentID", F.coalesce("TotalAssignments", F.lit(0)).cast("long").alias("TotalAssignments"))
    )
