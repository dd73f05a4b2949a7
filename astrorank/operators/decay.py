"""Agent statistics in which recent assignments count more.

An assignment's weight halves with every half-life that passes.  Weights are kept as they
were at one fixed moment, so sums of old and new assignments can simply be added, and a
later view multiplies every sum by the same factor.  Old history is never gone through again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrorank.functions.columns import CONFIRMED, status_is
from astrorank.model import DIMENSIONS

# Weights are 1 at this moment.  Doubles hold those of assignments up to 1,000 half-lives away.
FIXED_MOMENT = datetime(2082, 1, 1, tzinfo=timezone.utc)
DAY_SECONDS = 86_400
SUMS = ["Rows", "Weight", "ConfirmedRows", "ConfirmedWeight", "RevenueRows", "RevenueWeight", "Revenue"]
GROUPS = ["AgentID", "Booked", *[d.column for d in DIMENSIONS], "Upcoming"]


@dataclass(frozen=True)
class Decay:
    """How weights fall, and the moment from which assignments don't count yet."""

    as_of: datetime
    half_life: float    # days

    def counters(self, assignments: DataFrame, bookings: DataFrame) -> DataFrame:
        """Additive sums per agent, booked flag and dimension values; assignments without a time are left out.

        Those at or after ``as_of`` keep their time as ``Upcoming``, so that a later view can take them in.
        """
        made = assignments.where(F.col("AssignedDateTime").isNotNull()).select(
            "AssignmentID", "AgentID", "CommunicationMethod", "LeadSource", "AssignedDateTime")
        rows = made.join(bookings.select("AssignmentID", "BookingStatus", "Destination", "LaunchLocation", "TotalRevenue",
                                         F.lit(True).alias("Booked")), "AssignmentID", "left")
        age = (F.unix_micros("AssignedDateTime") - F.unix_micros(F.lit(FIXED_MOMENT))) / F.lit(DAY_SECONDS * 1e6)
        weight, confirmed = F.pow(F.lit(2.0), age / F.lit(float(self.half_life))), status_is("BookingStatus", CONFIRMED)
        paid = confirmed & F.col("TotalRevenue").isNotNull()
        time = F.col("AssignedDateTime")
        return rows.withColumns({"Booked": F.coalesce("Booked", F.lit(False)), "w": weight,
                                 "Upcoming": F.when(time >= F.lit(self.as_of), time)}).groupBy(*GROUPS).agg(
            F.count(F.lit(1)).alias("Rows"), F.sum("w").alias("Weight"),
            F.count_if(confirmed).alias("ConfirmedRows"), _sum(F.when(confirmed, F.col("w"))).alias("ConfirmedWeight"),
            F.count_if(paid).alias("RevenueRows"), _sum(F.when(paid, F.col("w"))).alias("RevenueWeight"),
            _sum(F.when(paid, F.col("w") * F.col("TotalRevenue").cast("double"))).alias("Revenue"))

    def renewed(self, counters: DataFrame) -> DataFrame:
        """Stored counters of an earlier moment, with the assignments made since then no longer upcoming."""
        return counters.withColumn("Upcoming", F.when(F.col("Upcoming") >= F.lit(self.as_of), F.col("Upcoming")))

    def stats(self, agents: DataFrame, counters: DataFrame) -> DataFrame:
        """The five statistics stacked, from the assignments before ``as_of``; idle roster agents have zeros overall."""
        past = counters.where(F.col("Upcoming").isNull())
        known = past.where(F.col("AgentID").isNotNull()).groupBy("AgentID").agg(*[F.sum(c).alias(c) for c in SUMS])
        parts = [self._shown("overall", F.lit(None), agents.select("AgentID").join(known, "AgentID", "left"), True)]
        for d in DIMENSIONS:
            rows = past.where("Booked").groupBy("AgentID", d.column).agg(*[F.sum(c).alias(c) for c in SUMS])
            parts.append(self._shown(d.name, F.col(d.column), rows, d.revenue is not None))
        return reduce(DataFrame.unionByName, parts)

    def _shown(self, name: str, value: Column, rows: DataFrame, revenue: bool) -> DataFrame:
        fade = 2.0 ** ((FIXED_MOMENT - self.as_of).total_seconds() / DAY_SECONDS / self.half_life)

        def where_any(count: str, shown: Column) -> Column:
            # Sums that rows were taken from may keep a trace of them, counts don't.
            return F.when(F.col(count) > 0, shown).otherwise(F.lit(0.0))

        return rows.select(
            F.lit(name).alias("StatsName"), "AgentID", value.cast("string").alias("DimensionValue"),
            where_any("Rows", F.col("Weight") * F.lit(fade)).alias("WeightedAttempts"),
            where_any("ConfirmedRows", F.col("ConfirmedWeight") * F.lit(fade)).alias("WeightedConfirmed"),
            where_any("ConfirmedRows", F.lit(100.0) * F.col("ConfirmedWeight") / F.col("Weight")).alias("ConversionRate"),
            (where_any("RevenueRows", F.col("Revenue") / F.col("RevenueWeight")) if revenue else F.lit(None).cast("double")).alias("AvgRevenue"))


def _sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))
