"""Jobs that audit the tables: key checks, profile gaps, orphan and repeated bookings, coverage, spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from astrorank.operators import audits
from astrorank.operators.history import booked_outcomes
from astrorank.operators.materialize import materialize
from astrorank.session import stored_table_path
from astrorank.sources import tables as t


def key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Null or repeated key values in the roster, the assignments, the bookings and the leads."""
    return audits.key_violations({
        "space_travel_agents": (t.read_agents(spark, base), "AgentID"),
        "assignment_history": (t.read_assignments(spark, base), "AssignmentID"),
        "bookings": (t.read_bookings(spark, base), "AssignmentID"),
        "leads": (t.read_leads(spark, base), "LeadID"),
    })


def agent_profile_checks(spark: SparkSession, base: str) -> DataFrame:
    """Roster agents with no rating, no tenure or an incomplete name."""
    return audits.agent_profile_checks(t.read_agents(spark, base))


def orphan_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Booking rows whose assignment does not exist."""
    return audits.orphan_bookings(t.read_assignments(spark, base), t.read_bookings(spark, base))


def multi_booking_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Assignments with more than one booking row, split into repeats and conflicts."""
    return audits.multi_booking_assignments(t.read_bookings(spark, base))


def unbooked_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Per agent, assignments that never got a booking outcome."""
    return audits.unbooked_assignments(t.read_assignments(spark, base), t.read_bookings(spark, base))


def unknown_agent_history(spark: SparkSession, base: str) -> DataFrame:
    """History of agents that are not on the roster (or unknown)."""
    h = t.History.read(spark, base)
    return audits.unknown_agent_history(h.agents, h.assignments, h.bookings)


def agent_workload(spark: SparkSession, base: str) -> DataFrame:
    """How assignments spread over agents."""
    return audits.agent_workload(t.read_agents(spark, base), t.read_assignments(spark, base))


def lead_context_profile(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lead contexts with their lead counts and whether their places are known to history."""
    return audits.lead_context_profile(
        t.read_leads(spark, base), t.read_assignments(spark, base), t.read_bookings(spark, base))


def revenue_by_destination(spark: SparkSession, base: str) -> DataFrame:
    """Booked volume and confirmed revenue per destination."""
    return audits.revenue_by_destination(booked_outcomes(t.read_assignments(spark, base), t.read_bookings(spark, base)))


def agent_monthly_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Per roster agent and month: assignments, confirmed bookings and conversion rate."""
    h = t.History.read(spark, base)
    return audits.agent_monthly_conversion(h.agents, h.assignments, h.bookings)


def approx_distinct_customers_per_agent(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per agent over the whole history."""
    return audits.approx_distinct_customers(t.read_assignments(spark, base))


def revenue_quantiles_by_destination(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of confirmed revenue per destination."""
    return audits.revenue_quantiles(t.read_bookings(spark, base))


def dimension_value_audit(spark: SparkSession, base: str) -> DataFrame:
    """Raw spellings of the routing dimensions and the canonical spelling each would join with."""
    return audits.dimension_value_audit({
        "assignment_history": t.read_assignments(spark, base),
        "bookings": t.read_bookings(spark, base),
        "leads": t.read_leads(spark, base),
    })


def lead_intake(spark: SparkSession, base: str, valid_out: str | None = None,
                quarantine_out: str | None = None) -> DataFrame:
    """Each lead once, with a verdict; valid leads and the quarantine are stored as two tables."""
    verdicts = materialize(audits.lead_verdicts(t.read_leads(spark, base)))
    valid_out = valid_out or stored_table_path(spark, base, "leads_valid")
    quarantine_out = quarantine_out or stored_table_path(spark, base, "leads_quarantine")
    t.replace_table(verdicts.where("IsValid").drop("IsValid", "Problem"), valid_out)
    t.replace_table(verdicts.where("NOT IsValid"), quarantine_out)
    return verdicts
