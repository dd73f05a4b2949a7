"""Booking status changes: pick the current change per booking and upsert it into the bookings.

A change feed may repeat a change (same ChangeID, identical row) and may
deliver an older change after a newer one.  The current change of an
assignment is the one with the latest ChangedAt, ties to the highest ChangeID,
whatever the arrival order; taking a maximum of (ChangedAt, ChangeID, ...) is
associative, so it aggregates map-side and re-applying a change is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.sources.schemas import BOOKING_COLUMNS


# Rows that one task sorts; sizes the partitioning of bookings and changes.
ROWS_PER_TASK = 500_000


def spread_by_assignment(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` partitioned by AssignmentID into at least ``tasks`` parts, so that a task's memory doesn't grow with the table."""
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), "AssignmentID")


def tasks_for(*tables: DataFrame) -> int:
    """Tasks among which the rows of all ``tables`` are shared out."""
    return -(-sum(t.count() for t in tables) // ROWS_PER_TASK)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per AssignmentID: the current change's ChangeID, status, revenue and time, and the number of changes."""
    changes = spread_by_assignment(changes, tasks_for(changes))
    newest = F.max(F.struct("ChangedAt", "ChangeID", "BookingStatus", "TotalRevenue")).alias("_c")
    return changes.groupBy("AssignmentID").agg(newest, F.count_distinct("ChangeID").alias("Changes")).select(
        "AssignmentID", F.col("_c.ChangeID").alias("ChangeID"), F.col("_c.BookingStatus").alias("BookingStatus"),
        F.col("_c.TotalRevenue").alias("TotalRevenue"), F.col("_c.ChangedAt").alias("ChangedAt"),
        F.col("Changes").cast("long").alias("Changes"),
    )


def apply_changes(bookings: DataFrame, current: DataFrame) -> DataFrame:
    """Bookings with each assignment's current change applied.

    Every booking row is kept (repeats too); where its AssignmentID has a
    current change, status and revenue take the change's values, nulls
    included.  An assignment with changes but no booking row gains one row with
    the change's status and revenue and null other columns.  Applying the same
    changes again yields the same table.
    """
    change = current.select(
        "AssignmentID", F.col("BookingStatus").alias("_status"), F.col("TotalRevenue").alias("_revenue"),
        F.lit(True).alias("_changed"),
    )
    tasks = tasks_for(bookings, current)
    both = spread_by_assignment(bookings.select(*BOOKING_COLUMNS), tasks).join(
        spread_by_assignment(change, tasks), "AssignmentID", "full")
    return both.select(
        "AssignmentID",
        F.when(F.col("_changed"), F.col("_status")).otherwise(F.col("BookingStatus")).alias("BookingStatus"),
        "Destination", "LaunchLocation",
        F.when(F.col("_changed"), F.col("_revenue")).otherwise(F.col("TotalRevenue")).alias("TotalRevenue"),
        "PackageName", "BookedDateTime",
    )
