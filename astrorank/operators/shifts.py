"""Find when an agent's conversion rose or fell.

An agent's decided assignments are put in order and cut where the two parts differ most in
their share of confirmations; each part is treated likewise, until no cut explains
enough.  How well a cut fits follows from counts up to its position alone.  So the counts are
worked out once, every position of every open stretch is judged independently, and
each round needs one maximum for a stretch.  A busy agent's assignments spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from astrorank.functions.columns import CONFIRMED, half_up_percent, status_is
from astrorank.operators.broadcast import broadcast_if_small
from astrorank.operators.history import roster_ids
from astrorank.operators.materialize import materialize
from astrorank.operators.numbering import numbered

BLOCK = 100_000     # assignments of one agent whose running count one task takes at a time
TIE = 1e-9          # gains this close are equal
STRETCH = ["AgentID", "First", "FirstConfirmed", "Last", "LastConfirmed"]


def _fit(confirmed: Column, size: Column) -> Column:
    """Log-likelihood of a stretch under its own rate."""
    def part(k: Column) -> Column:
        return F.when(k > 0, k * F.ln(k / size)).otherwise(F.lit(0.0))

    return part(confirmed) + part(size - confirmed)


def _counted(agents: DataFrame, assignments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per decided assignment of a roster agent: its ``Position`` from 1 and the confirmations up to it."""
    outcome = bookings.groupBy("AssignmentID").agg(F.max(status_is("BookingStatus", CONFIRMED).cast("int")).alias("Won"))
    rows = (assignments.select("AgentID", "AssignmentID", "AssignedDateTime").where(F.col("AssignedDateTime").isNotNull())
            .join(roster_ids(agents), "AgentID", "left_semi").join(outcome, "AssignmentID"))
    placed = materialize(numbered(rows, "AgentID", ["AssignedDateTime", "AssignmentID"], "Position")
                         .withColumns({"Position": F.col("Position") + 1, "Block": F.floor(F.col("Position") / BLOCK)}))
    earlier = Window.partitionBy("AgentID").orderBy("Block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("AgentID", "Block").agg(F.sum("Won").alias("Won")).select(
        "AgentID", "Block", F.coalesce(F.sum("Won").over(earlier), F.lit(0)).alias("Before"))
    inside = Window.partitionBy("AgentID", "Block").orderBy("Position").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("Won", F.sum("Won").over(inside))
    return materialize(running.join(broadcast_if_small(blocks), ["AgentID", "Block"]).select(
        "AgentID", "Position", "AssignedDateTime", (F.col("Won") + F.col("Before")).alias("Confirmed")))


def _best_cuts(points: DataFrame, stretches: DataFrame, strictness: float, least: int) -> DataFrame:
    """``stretches`` that have a cut worth making, with its position ``Cut`` and the confirmations up to it."""
    position, confirmed = F.col("Position"), F.col("Confirmed")
    size, won = F.col("Last") - F.col("First"), F.col("LastConfirmed") - F.col("FirstConfirmed")
    gain = (_fit(confirmed - F.col("FirstConfirmed"), position - F.col("First"))
            + _fit(F.col("LastConfirmed") - confirmed, F.col("Last") - position) - _fit(won, size))
    possible = points.join(broadcast_if_small(stretches), ["AgentID", "First"]).where(
        (position - F.col("First") >= least) & (F.col("Last") - position >= least)).withColumn("Gain", gain)
    highest = materialize(possible.groupBy("AgentID", "First").agg(F.max("Gain").alias("Highest"), F.first("Total").alias("n"))
                          .where(F.col("Highest") > strictness * F.ln("n")).drop("n"))
    cuts = possible.join(broadcast_if_small(highest), ["AgentID", "First"]).where(F.col("Gain") >= F.col("Highest") - TIE)
    return cuts.groupBy(*STRETCH, "Total").agg(F.min(F.struct("Position", "Confirmed")).alias("_cut")).select(
        *STRETCH, "Total", F.col("_cut.Position").alias("Cut"), F.col("_cut.Confirmed").alias("CutConfirmed"))


def conversion_segments(agents: DataFrame, assignments: DataFrame, bookings: DataFrame, strictness: float,
                        least: int) -> DataFrame:
    """One row per roster agent and stretch of steady conversion, numbered from 1 in order of time.

    A cut must gain more than ``strictness`` times the logarithm of the agent's assignments and
    leave ``least`` of them on each side.  Assignments without a time or a booking row don't count.
    """
    counted = _counted(agents, assignments, bookings)
    open_ones = materialize(counted.groupBy("AgentID").agg(F.max("Position").alias("Last"), F.max("Confirmed").alias("LastConfirmed")).select(
        "AgentID", F.lit(0).cast("long").alias("First"), F.lit(0).cast("long").alias("FirstConfirmed"),
        "Last", "LastConfirmed", F.col("Last").alias("Total")))
    points = counted.select("AgentID", "Position", "Confirmed", F.lit(0).cast("long").alias("First"))
    done = []
    while True:
        cuts = materialize(_best_cuts(points, open_ones, strictness, least))
        done.append(open_ones.join(cuts, ["AgentID", "First"], "left_anti").select(*STRETCH))
        if cuts.isEmpty():
            break
        left = cuts.select("AgentID", "First", "FirstConfirmed", F.col("Cut").alias("Last"), F.col("CutConfirmed").alias("LastConfirmed"), "Total")
        right = cuts.select("AgentID", F.col("Cut").alias("First"), F.col("CutConfirmed").alias("FirstConfirmed"), "Last", "LastConfirmed", "Total")
        open_ones = materialize(left.unionByName(right))
        # Only assignments of stretches just cut are looked at again.
        points = materialize(points.join(broadcast_if_small(cuts.select("AgentID", "First", "Cut")), ["AgentID", "First"]).select(
            "AgentID", "Position", "Confirmed", F.when(F.col("Position") > F.col("Cut"), F.col("Cut")).otherwise(F.col("First")).alias("First")))
    found = materialize(reduce(DataFrame.unionByName, done))
    times = counted.select("AgentID", "Position", "AssignedDateTime")
    begins = times.select("AgentID", (F.col("Position") - 1).alias("First"), F.col("AssignedDateTime").alias("FromTime"))
    ends = times.select("AgentID", F.col("Position").alias("Last"), F.col("AssignedDateTime").alias("ToTime"))
    size, won = F.col("Last") - F.col("First"), F.col("LastConfirmed") - F.col("FirstConfirmed")
    return found.join(begins, ["AgentID", "First"]).join(ends, ["AgentID", "Last"]).select(
        "AgentID", F.row_number().over(Window.partitionBy("AgentID").orderBy("First")).cast("long").alias("Segment"),
        "FromTime", "ToTime", size.alias("Assignments"), won.alias("Confirmed"), half_up_percent(won, size).alias("ConversionRate"))
