"""Data-quality and coverage reports over the routing tables.

All of them are grouped aggregations with map-side partial aggregation, so a
key that holds a large share of the rows costs one partial row per task.
Joins against the roster use its broadcast keys; joins between the large tables
go on ``AssignmentID``, which is (nearly) unique on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.functions.columns import CONFIRMED, fold_spelling, half_up_percent, status_is, utc_month
from astrorank.operators.history import history_outcomes, roster_ids
from astrorank.sources.tables import key_problems


def key_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table, key values that are null or repeated, with their row counts."""
    parts = [
        key_problems(df.select(key), key).select(
            F.lit(name).alias("TableName"), F.col(key).cast("long").alias("KeyValue"),
            F.col("Rows").cast("long").alias("Rows"),
        )
        for name, (df, key) in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def agent_profile_checks(agents: DataFrame) -> DataFrame:
    """Roster agents whose missing rating, tenure or name part changes how they rank or display."""
    checks = agents.select(
        "AgentID",
        F.col("AverageCustomerServiceRating").isNull().alias("NullRating"),
        F.col("YearsOfService").isNull().alias("NullYears"),
        (F.col("FirstName").isNull() | F.col("LastName").isNull()).alias("NullName"),
    )
    return checks.where(F.col("NullRating") | F.col("NullYears") | F.col("NullName"))


def orphan_bookings(assignments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Booking rows whose assignment does not exist, repeats kept."""
    return bookings.join(assignments.select("AssignmentID"), "AssignmentID", "left_anti")


def multi_booking_assignments(bookings: DataFrame) -> DataFrame:
    """Assignments with two or more booking rows: all rows and distinct rows (nulls equal)."""
    per_row = bookings.groupBy(*bookings.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("AssignmentID")
        .agg(F.sum("n").cast("long").alias("BookingRows"), F.count(F.lit(1)).cast("long").alias("DistinctRows"))
        .where(F.col("BookingRows") >= 2)
    )


def _booking_counts(bookings: DataFrame) -> DataFrame:
    """Per AssignmentID: booking rows and confirmed rows."""
    return bookings.groupBy("AssignmentID").agg(
        F.count(F.lit(1)).alias("BookingRows"),
        F.count_if(status_is("BookingStatus", CONFIRMED)).alias("ConfirmedRows"),
    )


def unbooked_assignments(assignments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per AgentID (null included): all assignments and those without any booking row, when there are some."""
    booked = bookings.select("AssignmentID").distinct().withColumn("_booked", F.lit(1))
    marked = assignments.select("AssignmentID", "AgentID").join(booked, "AssignmentID", "left")
    return (
        marked.groupBy("AgentID")
        .agg(
            F.count(F.lit(1)).cast("long").alias("Assignments"),
            F.count_if(F.col("_booked").isNull()).cast("long").alias("UnbookedAssignments"),
        )
        .where(F.col("UnbookedAssignments") > 0)
    )


def unknown_agent_history(agents: DataFrame, assignments: DataFrame, bookings: DataFrame) -> DataFrame:
    """History of AgentIDs that are null or not on the roster: assignments, booked rows, confirmed rows."""
    foreign = assignments.select("AssignmentID", "AgentID").join(roster_ids(agents), "AgentID", "left_anti")
    joined = foreign.join(_booking_counts(bookings), "AssignmentID", "left")
    return joined.groupBy("AgentID").agg(
        F.count(F.lit(1)).cast("long").alias("Assignments"),
        F.coalesce(F.sum("BookingRows"), F.lit(0)).cast("long").alias("BookedRows"),
        F.coalesce(F.sum("ConfirmedRows"), F.lit(0)).cast("long").alias("ConfirmedRows"),
    )


def agent_workload(agents: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assignments per AgentID (null included), their share of all assignments and roster membership."""
    total = assignments.select(F.count(F.lit(1))).scalar()
    counts = assignments.groupBy("AgentID").agg(F.count(F.lit(1)).cast("long").alias("Assignments"))
    marked = counts.join(roster_ids(agents).withColumn("_roster", F.lit(True)), "AgentID", "left")
    return marked.select(
        "AgentID", "Assignments", (F.col("Assignments") / total.cast("double")).alias("Share"),
        F.coalesce(F.col("_roster"), F.lit(False)).alias("InRoster"),
    )


def booked_values(assignments: DataFrame, bookings: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of a booking column among bookings that belong to an assignment."""
    return (
        bookings.select("AssignmentID", column).where(F.col(column).isNotNull())
        .join(assignments.select("AssignmentID"), "AssignmentID", "left_semi")
        .select(column).distinct()
    )


def lead_context_profile(leads: DataFrame, assignments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct lead contexts, how many leads share each and whether their places occur in booked history."""
    contexts = leads.dropDuplicates(["LeadID"]).groupBy(
        "CommunicationMethod", "LeadSource", "Destination", "LaunchLocation"
    ).agg(F.count(F.lit(1)).cast("long").alias("Leads"))
    known_d = booked_values(assignments, bookings, "Destination").withColumn("KnownDestination", F.lit(True))
    known_l = booked_values(assignments, bookings, "LaunchLocation").withColumn("KnownLocation", F.lit(True))
    return (
        contexts.join(known_d, "Destination", "left").join(known_l, "LaunchLocation", "left")
        .select(
            "CommunicationMethod", "LeadSource", "Destination", "LaunchLocation", "Leads",
            F.coalesce("KnownDestination", F.lit(False)).alias("KnownDestination"),
            F.coalesce("KnownLocation", F.lit(False)).alias("KnownLocation"),
        )
    )


def revenue_by_destination(booked: DataFrame) -> DataFrame:
    """Per destination over booked outcomes: rows, confirmed, exact confirmed revenue and its mean."""
    confirmed = F.col("IsConfirmed")
    agg = booked.groupBy("Destination").agg(
        F.count(F.lit(1)).cast("long").alias("Bookings"),
        F.count_if(confirmed).cast("long").alias("Confirmed"),
        F.sum(F.when(confirmed, F.col("TotalRevenue"))).cast("decimal(28,2)").alias("ConfirmedRevenue"),
        F.count(F.when(confirmed, F.col("TotalRevenue"))).alias("_n"),
    )
    return agg.select(
        "Destination", "Bookings", "Confirmed", "ConfirmedRevenue",
        F.when(F.col("_n") > 0, F.col("ConfirmedRevenue").cast("double") / F.col("_n")).alias("AvgConfirmedRevenue"),
    )


def agent_monthly_conversion(agents: DataFrame, assignments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per roster agent and UTC calendar month: assignment rows, confirmed rows and conversion rate."""
    rows = history_outcomes(agents, assignments, bookings, extra_assignment_columns=("AssignedDateTime",))
    rows = rows.where(F.col("AssignmentID").isNotNull() & F.col("AssignedDateTime").isNotNull())
    monthly = rows.groupBy("AgentID", utc_month("AssignedDateTime").alias("Month")).agg(
        F.count(F.lit(1)).cast("long").alias("Assignments"),
        F.count_if(status_is("BookingStatus", CONFIRMED)).cast("long").alias("Confirmed"),
    )
    return monthly.select(
        "AgentID", "Month", "Assignments", "Confirmed",
        half_up_percent("Confirmed", "Assignments").alias("ConversionRate"),
    )


def approx_distinct_customers(assignments: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per AgentID (null included): HyperLogLog estimate of distinct non-null customer names.

    The sketch lists names one by one while they are few, so the state of a
    small agent stays small and its estimate near exact; beyond that,
    2**14 registers keep the standard error below 1 %.  The sketch skips empty
    strings, so every name is counted with a letter before it.
    """
    named = F.concat(F.lit("n"), F.col("CustomerName"))
    return assignments.groupBy("AgentID").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(named, log_registers)).cast("double").alias("EstimatedCustomers")
    )


def revenue_quantiles(bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per destination: confirmed rows with revenue and approximate 50th, 90th and 99th percentiles."""
    confirmed = bookings.where(
        status_is("BookingStatus", CONFIRMED) & F.col("TotalRevenue").isNotNull() & F.col("Destination").isNotNull()
    )
    q = F.percentile_approx(F.col("TotalRevenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = confirmed.groupBy("Destination").agg(F.count(F.lit(1)).cast("long").alias("Rows"), q.alias("_q"))
    return agg.select("Destination", "Rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["P50", "P90", "P99"])])


# Which dimensions each table carries, for the spelling audit.
AUDITED_DIMENSIONS = {
    "assignment_history": ["CommunicationMethod", "LeadSource"],
    "bookings": ["Destination", "LaunchLocation"],
    "leads": ["CommunicationMethod", "LeadSource", "Destination", "LaunchLocation"],
}


def dimension_value_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Each raw spelling of the routing dimensions, its row count and the spelling it would join with.

    Values are alike when equal after trimming, collapsing inner white space
    and full case folding; the canonical spelling of a group is its most
    frequent raw value, ties to the smallest by code point.  Rows are counted
    first, so the folding helper runs once per distinct value.
    """
    parts = []
    for table, columns in AUDITED_DIMENSIONS.items():
        df = tables[table]
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("Dimension"), F.col(c).alias("Value")) for c in columns
        ])).alias("d")).select(F.lit(table).alias("SourceTable"), "d.Dimension", "d.Value")
        parts.append(stacked)
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    counts = values.groupBy("SourceTable", "Dimension", "Value").agg(F.count(F.lit(1)).cast("long").alias("Rows"))
    keyed = counts.withColumn("_fold", fold_spelling(F.col("Value")))
    from pyspark.sql import Window

    group = Window.partitionBy("SourceTable", "Dimension", "_fold").orderBy(F.col("Rows").desc(), F.col("Value").asc())
    canonical = F.when(F.col("Value").isNotNull(), F.first("Value").over(group))
    return keyed.select(
        "SourceTable", "Dimension", "Value", "Rows", canonical.alias("Canonical"),
        F.when(F.col("Value").isNotNull(), F.col("Value") == canonical).alias("IsCanonical"),
    )


# Spellings a lead must use exactly to be routed.
VALID_METHODS = ("Phone Call", "Text")
VALID_SOURCES = ("Organic", "Bought")


def lead_verdicts(leads: DataFrame) -> DataFrame:
    """Each distinct lead with IsValid and the first Problem column (null when valid).

    Only the communication method and lead source must be valid spellings;
    places and names never reject a lead, since unknown places score the default.
    """
    distinct = leads.dropDuplicates(["LeadID"])
    method_ok = F.coalesce(F.col("CommunicationMethod").isin(*VALID_METHODS), F.lit(False))
    source_ok = F.coalesce(F.col("LeadSource").isin(*VALID_SOURCES), F.lit(False))
    return distinct.select(
        *distinct.columns,
        (method_ok & source_ok).alias("IsValid"),
        F.when(~method_ok, F.lit("CommunicationMethod")).when(~source_ok, F.lit("LeadSource")).alias("Problem"),
    )
