"""Laws of the rankings and the shape of their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from astrorank.operators.audits import dimension_value_audit
from astrorank.plans import quality, routing
from astrorank.sources import tables as t


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_every_context_ranks_the_whole_roster(spark, folder):
    ranked = routing.rank_contexts(spark, folder)
    roster = t.read_agents(spark, folder).count()
    per_context = ranked.groupBy("CommunicationMethod", "LeadSource", "Destination", "LaunchLocation").agg(
        F.count(F.lit(1)).alias("n"), F.min("AgentRank").alias("lo"), F.max("AgentRank").alias("hi"),
        F.countDistinct("AgentRank").alias("ranks"))
    assert per_context.where((F.col("n") != roster) | (F.col("lo") != 1) | (F.col("hi") != roster)
                             | (F.col("ranks") != roster)).count() == 0


def test_scores_lie_between_0_and_100(spark, folder):
    ranked = routing.rank_contexts(spark, folder)
    cols = ["DestinationScore", "CommunicationScore", "LeadSourceScore", "LaunchLocationScore",
            "BaselineQualityScore", "FinalScore"]
    bad = ranked.where(F.greatest(*[F.col(c) > 100 for c in cols]) | F.greatest(*[F.col(c) < 0 for c in cols]))
    assert bad.count() == 0


def test_result_does_not_depend_on_partitioning(spark, folder):
    before = routing.rank_contexts(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = routing.rank_contexts(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    def key(r):
        return tuple(str(v) for v in r)

    assert sorted(before, key=key) == sorted(after, key=key)


def test_equal_contexts_get_equal_rankings(spark, folder):
    full = routing.rank_leads_full(spark, folder)
    leads = t.read_leads(spark, folder).dropDuplicates(["LeadID"])
    keyed = full.join(leads.select("LeadID", "CommunicationMethod", "LeadSource", "Destination", "LaunchLocation"),
                      "LeadID")
    spread = keyed.groupBy("CommunicationMethod", "LeadSource", "Destination", "LaunchLocation", "AgentID").agg(
        F.countDistinct("AgentRank").alias("r"), F.countDistinct("FinalScore").alias("s"))
    assert spread.where((F.col("r") > 1) | (F.col("s") > 1)).count() == 0


def test_collated_ranking_ignores_request_case(spark, folder):
    lead = routing.DEFAULT_LEAD
    upper = routing.rank_agents_collated(spark, folder, lead[0], *[v.upper() for v in lead[1:]]).collect()
    mixed = routing.rank_agents_collated(spark, folder, lead[0], *[v.lower() for v in lead[1:]]).collect()
    def key(r):
        return tuple(str(v) for v in r)

    assert sorted(upper, key=key) == sorted(mixed, key=key)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_plans_stay_in_the_jvm(spark, folder):
    for df in (routing.rank_leads_full(spark, folder), routing.top_k_agents_per_lead(spark, folder)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_full_rankings_join_their_leads_without_a_shuffle(spark, folder):
    plan = _plan(routing.rank_leads_full(spark, folder))
    assert "Exchange" not in plan[:plan.index("Window")]     # nothing between the join with the leads and the ranking


def test_history_scan_reads_only_needed_columns(spark, folder):
    from astrorank.plans import statistics

    plan = statistics.communication_stats(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "CustomerName" not in plan and "AssignedDateTime" not in plan


def test_spelling_audit_matches_python_folding(spark):
    # Made-up spellings: case, white space, a sharp s and a null.
    rows = [("Mars",), ("Mars",), ("mars",), (" MARS ",), ("Straße",), ("STRASSE",), ("strasse",),
            ("Venus  Orbit",), ("venus orbit",), (None,)]
    df = spark.createDataFrame(rows, "Destination string")
    frames = {
        "assignment_history": spark.createDataFrame([], "CommunicationMethod string, LeadSource string"),
        "bookings": df.withColumn("LaunchLocation", F.lit("Site")),
        "leads": spark.createDataFrame([], "CommunicationMethod string, LeadSource string, Destination string, "
                                           "LaunchLocation string"),
    }
    got = {(r.Value, r.Rows, r.Canonical) for r in dimension_value_audit(frames).where("Dimension = 'Destination'")
           .collect()}
    assert got == {("Mars", 2, "Mars"), ("mars", 1, "Mars"), (" MARS ", 1, "Mars"), ("Straße", 1, "STRASSE"),
                   ("STRASSE", 1, "STRASSE"), ("strasse", 1, "STRASSE"), ("Venus  Orbit", 1, "Venus  Orbit"),
                   ("venus orbit", 1, "Venus  Orbit"), (None, 1, None)}


def test_approximate_distinct_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = quality.approx_distinct_customers_per_agent(spark, folder)
    exact = t.read_assignments(spark, folder).groupBy("AgentID").agg(F.countDistinct("CustomerName").alias("n"))
    joined = approx.join(exact, approx.AgentID.eqNullSafe(exact.AgentID))
    assert joined.where(F.abs(F.col("EstimatedCustomers") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_quantiles_are_revenues_of_the_right_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    q = {r.Destination: r for r in quality.revenue_quantiles_by_destination(spark, folder).collect()}
    bookings = t.read_bookings(spark, folder).where("BookingStatus = 'Confirmed' AND TotalRevenue IS NOT NULL "
                                                    "AND Destination IS NOT NULL")
    values = {}
    for r in bookings.select("Destination", F.col("TotalRevenue").cast("double").alias("v")).collect():
        values.setdefault(r.Destination, []).append(r.v)
    for dest, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[dest].Rows == n
        for p, value in ((0.5, q[dest].P50), (0.9, q[dest].P90), (0.99, q[dest].P99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1)
