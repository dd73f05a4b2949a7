"""Agent statistics: one pass over the history into additive counters, then five roll-ups.

``history_counters`` joins assignments to their booking rows once and groups by
agent, booked flag and the dimension values asked for into additive counters
(rows, confirmed, cancelled, confirmed revenue sum and count).  A job that needs
one statistics table groups by that table's keys alone, so partial aggregation
collapses the history map-side; a hot agent costs one partial row per task, not one row per
assignment.  The five statistics tables are small roll-ups of the counters, so
a job that needs several of them materialises the counters once
(``Counters.materialize``) instead of re-running the history join per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.functions.columns import (
    CANCELLED, CONFIRMED, half_up_percent, mean_from_sum, status_is,
)
from astrorank.model import DIMENSIONS, Dimension
from astrorank.operators.materialize import materialize

OVERALL_COLUMNS = [
    "AgentID", "FirstName", "LastName", "AverageCustomerServiceRating", "YearsOfService",
    "TotalAssignments", "ConfirmedBookings", "CancelledBookings", "ConversionRate", "AvgRevenuePerBooking",
]


def _collated(c: str, collation: str | None):
    return F.collate(F.col(c), collation).alias(c) if collation else F.col(c)


def history_counters(assignments: DataFrame, bookings: DataFrame, collation: str | None = None,
                     dimensions: Sequence[Dimension] = DIMENSIONS, also: Sequence[str] = ()) -> DataFrame:
    """Additive counters per (AgentID, Booked, value of each of ``dimensions``) and assignment columns ``also``.

    ``Booked`` is false for an assignment without any booking row.  With a
    ``collation`` (for example ``UNICODE_CI_AI_RTRIM``) the dimension values and
    the status tests compare under it, so spelling variants fall into one group.
    """
    columns = [*[d.column for d in dimensions], *also]
    a = assignments.select("AssignmentID", "AgentID", *[c for c in columns if c in assignments.columns])
    b = bookings.select(
        "AssignmentID", "BookingStatus", "TotalRevenue", F.lit(True).alias("Booked"),
        *[c for c in columns if c not in assignments.columns],
    )
    joined = a.join(b, "AssignmentID", "left")
    confirmed = status_is("BookingStatus", CONFIRMED, collation)
    cancelled = status_is("BookingStatus", CANCELLED, collation)
    return joined.groupBy(
        "AgentID",
        F.coalesce(F.col("Booked"), F.lit(False)).alias("Booked"),
        *[_collated(c, None if c in also else collation) for c in columns],
    ).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(confirmed).alias("Confirmed"),
        F.count_if(cancelled).alias("Cancelled"),
        F.sum(F.when(confirmed, F.col("TotalRevenue"))).alias("RevenueSum"),
        F.count(F.when(confirmed, F.col("TotalRevenue"))).alias("RevenueRows"),
    )


@dataclass(frozen=True)
class Counters:
    """History counters with the roster they are reported against."""

    agents: DataFrame
    counters: DataFrame

    @classmethod
    def from_history(cls, agents: DataFrame, assignments: DataFrame, bookings: DataFrame,
                     collation: str | None = None, dimensions: Sequence[Dimension] = DIMENSIONS) -> "Counters":
        return cls(agents, history_counters(assignments, bookings, collation, dimensions))

    def materialize(self) -> "Counters":
        """Store the counters once in the shared work folder, cutting the lineage to the history."""
        return Counters(self.agents, materialize(self.counters))

    def overall(self) -> DataFrame:
        return overall_stats_from_counters(self.agents, self.counters)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return dimension_stats_from_counters(self.counters, dimension)


def overall_stats_from_counters(agents: DataFrame, counters: DataFrame) -> DataFrame:
    """One row per roster agent: assignments, confirmed, cancelled, conversion rate, mean confirmed revenue.

    Every assignment row counts in the denominator, booked or not, and an
    assignment with k booking rows counts k times.  Idle agents get zeros.
    """
    per_agent = counters.where(F.col("AgentID").isNotNull()).groupBy("AgentID").agg(
        F.sum("Rows").alias("TotalAssignments"),
        F.sum("Confirmed").alias("ConfirmedBookings"),
        F.sum("Cancelled").alias("CancelledBookings"),
        F.sum("RevenueSum").alias("RevenueSum"),
        F.sum("RevenueRows").alias("RevenueRows"),
    )
    profile = agents.select("AgentID", "FirstName", "LastName", "AverageCustomerServiceRating", "YearsOfService")
    joined = profile.join(per_agent, "AgentID", "left")
    total = F.coalesce(F.col("TotalAssignments"), F.lit(0)).cast("long")
    confirmed = F.coalesce(F.col("ConfirmedBookings"), F.lit(0)).cast("long")
    return joined.select(
        "AgentID", "FirstName", "LastName", "AverageCustomerServiceRating", "YearsOfService",
        total.alias("TotalAssignments"),
        confirmed.alias("ConfirmedBookings"),
        F.coalesce(F.col("CancelledBookings"), F.lit(0)).cast("long").alias("CancelledBookings"),
        half_up_percent(confirmed, total).alias("ConversionRate"),
        mean_from_sum(F.col("RevenueSum"), F.coalesce(F.col("RevenueRows"), F.lit(0))).alias("AvgRevenuePerBooking"),
    )


def dimension_stats_from_counters(counters: DataFrame, dimension: Dimension) -> DataFrame:
    """Per (AgentID, value) over booked rows: attempts, confirmed, rate and, where defined, mean revenue.

    Values compare exactly (or under the counters' collation); null is a group
    of its own and null or unknown agents are kept, since they can set maxima.
    """
    grouped = counters.where(F.col("Booked")).groupBy("AgentID", dimension.column).agg(
        F.sum("Rows").cast("long").alias("TotalAttempts"),
        F.sum("Confirmed").cast("long").alias("ConfirmedCount"),
        F.sum("RevenueSum").alias("RevenueSum"),
        F.sum("RevenueRows").alias("RevenueRows"),
    )
    columns = [
        "AgentID", dimension.column, "TotalAttempts", "ConfirmedCount",
        half_up_percent("ConfirmedCount", "TotalAttempts").alias(dimension.rate),
    ]
    if dimension.revenue:
        columns.append(mean_from_sum("RevenueSum", "RevenueRows").alias(dimension.revenue))
    return grouped.select(*columns)


def stacked_stats(overall: DataFrame, dimension_stats: dict[str, DataFrame]) -> DataFrame:
    """The five statistics in one long table keyed by (StatsName, AgentID, DimensionValue)."""
    parts = [
        overall.select(
            F.lit("overall").alias("StatsName"), "AgentID",
            F.lit(None).cast("string").alias("DimensionValue"),
            F.col("TotalAssignments").alias("TotalAttempts"),
            F.col("ConfirmedBookings").alias("ConfirmedCount"),
            "ConversionRate",
            F.col("AvgRevenuePerBooking").alias("AvgRevenue"),
        )
    ]
    for dimension in DIMENSIONS:
        stats = dimension_stats[dimension.name]
        parts.append(stats.select(
            F.lit(dimension.name).alias("StatsName"), "AgentID",
            F.col(dimension.column).alias("DimensionValue"),
            "TotalAttempts", "ConfirmedCount",
            F.col(dimension.rate).alias("ConversionRate"),
            (F.col(dimension.revenue) if dimension.revenue else F.lit(None).cast("double")).alias("AvgRevenue"),
        ))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
