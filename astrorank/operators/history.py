"""Joins of the roster, assignments and bookings.

The assignment-to-booking join is on ``AssignmentID``, which is unique in the
assignments and repeats at most a few times in the bookings, so it shuffles
evenly even when one agent holds a large share of the history.  Joins to the
roster broadcast the roster's keys (a bounded dimension) so the skewed
``AgentID`` column is never a shuffle key of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.functions.columns import CANCELLED, CONFIRMED, status_is
from astrorank.operators.broadcast import broadcast_if_small

OUTCOME_COLUMNS = [
    "AgentID", "AssignmentID", "CommunicationMethod", "LeadSource",
    "BookingStatus", "Destination", "LaunchLocation", "TotalRevenue",
]


def roster_ids(agents: DataFrame) -> DataFrame:
    """The roster's agent keys, broadcast when the measured count is within bound."""
    return broadcast_if_small(agents.select("AgentID").where(F.col("AgentID").isNotNull()))


def booked_outcomes(assignments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each assignment paired with each of its booking rows, classified as confirmed or cancelled.

    Inner join: unbooked assignments and bookings without an assignment drop
    out; repeated booking rows give repeated pairs.  Status matches are exact.
    """
    a = assignments.select("AssignmentID", "AgentID", "CommunicationMethod", "LeadSource")
    b = bookings.select("AssignmentID", "BookingStatus", "Destination", "LaunchLocation", "TotalRevenue")
    return a.join(b, "AssignmentID", "inner").select(
        "AssignmentID", "AgentID", "CommunicationMethod", "LeadSource", "BookingStatus",
        "Destination", "LaunchLocation", "TotalRevenue",
        status_is("BookingStatus", CONFIRMED).alias("IsConfirmed"),
        status_is("BookingStatus", CANCELLED).alias("IsCancelled"),
    )


def history_outcomes(agents: DataFrame, assignments: DataFrame, bookings: DataFrame,
                     extra_assignment_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every roster agent with its assignments and their booking rows.

    An unbooked assignment yields one row with null booking columns and an idle
    agent one row with only its ``AgentID``.  Built as a broadcast inner join of
    the history to the roster keys plus the idle agents, because a left join
    with the roster as the preserved side would have to shuffle the history on
    its skewed ``AgentID``.
    """
    ids = roster_ids(agents)
    a = assignments.select("AssignmentID", "AgentID", "CommunicationMethod", "LeadSource",
                           *extra_assignment_columns)
    b = bookings.select("AssignmentID", "BookingStatus", "Destination", "LaunchLocation", "TotalRevenue")
    worked = a.join(ids, "AgentID", "left_semi").join(b, "AssignmentID", "left")
    active = assignments.select("AgentID").where(F.col("AgentID").isNotNull()).distinct()
    idle = agents.select("AgentID").where(F.col("AgentID").isNotNull()).join(active, "AgentID", "left_anti")
    columns = OUTCOME_COLUMNS + list(extra_assignment_columns)
    return worked.select(*columns).unionByName(idle, allowMissingColumns=True).select(*columns)
