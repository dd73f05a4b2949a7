"""Conversion rates that allow for assignments still undecided.

A recent assignment often has no outcome yet, and counting it as a failure makes an
agent with many recent assignments look worse.  Here an undecided assignment says only
that it had no outcome up to its age.  For each day of age, the share that was confirmed
is taken among the assignments observed for that long, and weighted by the chance of
still being undecided then: the cumulative incidence of confirmation, with cancellation
as the competing outcome.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrorank.functions.columns import CANCELLED, CONFIRMED
from astrorank.operators.history import roster_ids

DAY_MICROS = 86_400_000_000


def first_decisions(bookings: DataFrame, as_of: datetime) -> DataFrame:
    """Per assignment with decisions: the earliest one booked before ``as_of``, and whether any has no time.

    Of decisions at the same moment, a confirmation comes first.
    """
    booked = F.col("BookedDateTime")
    decision = F.struct(booked.alias("At"), (F.col("BookingStatus") == CANCELLED).alias("Cancelled"))
    return bookings.where(F.col("BookingStatus").isin(CONFIRMED, CANCELLED)).groupBy("AssignmentID").agg(
        F.min(F.when(booked < F.lit(as_of), decision)).alias("Decision"),
        F.bool_or(booked.isNull()).alias("Untimed"),
    )


def _incidence(days: Column, total: Column) -> Column:
    """Chance of confirmation from an agent's days of age in ascending order."""
    start = F.struct(total.cast("double").alias("observed"), F.lit(1.0).alias("undecided"), F.lit(0.0).alias("confirmed"))

    def next_day(so_far: Column, day: Column) -> Column:
        return F.struct(
            (so_far.observed - day.Rows).alias("observed"),
            (so_far.undecided * (F.lit(1.0) - day.Decided / so_far.observed)).alias("undecided"),
            (so_far.confirmed + so_far.undecided * day.Confirmed / so_far.observed).alias("confirmed"))

    return F.aggregate(days, start, next_day, lambda end: end.confirmed)


def matured_rates(agents: DataFrame, assignments: DataFrame, bookings: DataFrame, as_of: datetime,
                  horizon: int) -> DataFrame:
    """Per roster agent with assignments before ``as_of``: counts and the rate confirmed within ``horizon`` days.

    Assignments group by agent and day of age first, so an agent has at most ``horizon + 2``
    rows, however many assignments.  Those with a decision of unknown time are left out.
    """
    made = assignments.where(F.col("AssignedDateTime") < F.lit(as_of)).select("AssignmentID", "AgentID", "AssignedDateTime")
    counted = made.join(roster_ids(agents), "AgentID", "left_semi").join(
        first_decisions(bookings, as_of), "AssignmentID", "left").where(~F.coalesce("Untimed", F.lit(False)))
    until = F.coalesce("Decision.At", F.lit(as_of))
    age = F.floor((F.unix_micros(until) - F.unix_micros("AssignedDateTime")) / F.lit(DAY_MICROS))
    decided, in_time = F.col("Decision").isNotNull(), F.col("Age") <= horizon
    by_age = counted.withColumn("Age", F.least(F.greatest(age, F.lit(0)), F.lit(horizon + 1))).groupBy("AgentID", "Age").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(decided & in_time).alias("Decided"),
        F.count_if(decided & in_time & ~F.col("Decision.Cancelled")).alias("Confirmed"),
        F.count_if(~decided & (F.col("Age") < horizon)).alias("Open"),
    )
    per_agent = by_age.groupBy("AgentID").agg(
        F.sum("Rows").alias("Assignments"), F.sum("Confirmed").alias("Confirmed"), F.sum("Open").alias("OpenAssignments"),
        F.array_sort(F.collect_list(F.struct("Age", "Rows", "Decided", "Confirmed"))).alias("Days"))
    return per_agent.select("AgentID", "Assignments", "Confirmed", "OpenAssignments",
                            (F.lit(100.0) * _incidence(F.col("Days"), F.col("Assignments"))).alias("MaturedRate"))
