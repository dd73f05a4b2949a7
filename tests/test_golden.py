"""Exactly computed scores and ranks on the five-agent history, and one-change variations."""

from __future__ import annotations

from decimal import Decimal

import pytest

from astrorank.plans import routing, statistics
from tests import fixture


def ranked(spark, folder, lead, customer="Jane Doe"):
    rows = routing.rank_agents_for_lead(spark, folder, customer, *lead).orderBy("AgentRank").collect()
    return [(r.AgentRank, r.AgentID, r.DestinationScore, r.CommunicationScore, r.LeadSourceScore,
             r.LaunchLocationScore, r.BaselineQualityScore, r.FinalScore) for r in rows]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return fixture.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.mark.parametrize("lead", sorted(fixture.LEADS))
def test_golden_ranking(spark, golden, lead):
    assert ranked(spark, golden, fixture.LEADS[lead]) == fixture.EXPECTED[lead]


def test_golden_overall_stats(spark, golden):
    rows = statistics.overall_stats(spark, golden).collect()
    got = {r.AgentID: (r.TotalAssignments, r.ConfirmedBookings, r.CancelledBookings, r.ConversionRate,
                       r.AvgRevenuePerBooking) for r in rows}
    assert got == fixture.EXPECTED_OVERALL


def test_rank_leads_full_equals_one_lead_ranking(spark, golden):
    full = routing.rank_leads_full(spark, golden).collect()
    for key, lead_id in zip(sorted(fixture.LEADS), [1, 2, 3]):
        rows = sorted((r for r in full if r.LeadID == lead_id), key=lambda r: r.AgentRank)
        got = [(r.AgentRank, r.AgentID, r.DestinationScore, r.CommunicationScore, r.LeadSourceScore,
                r.LaunchLocationScore, r.BaselineQualityScore, r.FinalScore) for r in rows]
        assert got == fixture.EXPECTED[key]


def test_top_k_and_best_agent(spark, golden):
    top = routing.top_k_agents_per_lead(spark, golden).collect()
    assert sorted((r.LeadID, r.AgentRank, r.AgentID) for r in top) == [
        (1, 1, 2), (1, 2, 1), (1, 3, 4), (2, 1, 1), (2, 2, 2), (2, 3, 4), (3, 1, 2), (3, 2, 1), (3, 3, 4)]
    best = {r.LeadID: (r.AgentID, r.FinalScore, r.AgentName) for r in routing.best_agent_per_lead(spark, golden).collect()}
    assert best == {1: (2, 89.75, "Ben Ortiz"), 2: (1, 74.79, "Ada Stone"), 3: (2, 65.5, "Ben Ortiz")}


def test_null_rating_ranks_last_with_null_scores(spark, tmp_path):
    agents = fixture.agent_rows([a if a[0] != 5 else (5, "Ed", "Rao", None, 2) for a in fixture.AGENTS])
    folder = fixture.write_tables(spark, str(tmp_path), agents=agents)
    last = ranked(spark, folder, fixture.LEADS["A"])[-1]
    assert last[1] == 5 and last[6] is None and last[7] is None


def test_scaling_uses_rounded_rates_and_unrounded_subscores(spark, tmp_path):
    history = [h if h[0] != 3 else (3, 1, "Text", "Bought", ("Confirmed", "Europa", "South", "299.00"))
               for h in fixture.HISTORY]
    assignments, bookings = fixture.history_rows(history)
    folder = fixture.write_tables(spark, str(tmp_path), assignments=assignments, bookings=bookings)
    agent1 = [r for r in ranked(spark, folder, fixture.LEADS["A"]) if r[1] == 1][0]
    assert agent1[6] == 76.62 and agent1[7] == 54.66


def test_tie_on_rounded_score_breaks_on_rating(spark, tmp_path):
    agents = fixture.agent_rows([a if a[0] != 5 else (5, "Ed", "Rao", 4.376, 3) for a in fixture.AGENTS])
    folder = fixture.write_tables(spark, str(tmp_path), agents=agents)
    rows = ranked(spark, folder, fixture.LEADS["A"])
    assert [(r[1], r[7]) for r in rows[2:4]] == [(4, 29.63), (5, 29.63)]


def test_customer_name_never_changes_scores(spark, golden):
    assert ranked(spark, golden, fixture.LEADS["A"], "Someone Else") == fixture.EXPECTED["A"]


def test_repeated_booking_counts_twice(spark, tmp_path):
    assignments, bookings = fixture.history_rows()
    folder = fixture.write_tables(spark, str(tmp_path), assignments=assignments, bookings=bookings + [bookings[0]])
    row = [r for r in statistics.overall_stats(spark, folder).collect() if r.AgentID == 1][0]
    assert (row.TotalAssignments, row.ConfirmedBookings, row.ConversionRate) == (5, 3, 60.0)


def test_null_or_misspelt_destination_defaults(spark, golden):
    for destination in (None, "mars"):
        lead = ("Phone Call", "Organic", destination, "North")
        assert {r[2] for r in ranked(spark, golden, lead)} == {30.0}


def test_confirmed_booking_without_revenue(spark, tmp_path):
    assignments, bookings = fixture.history_rows()
    bookings = [b if b[0] != 1 else b[:4] + (None,) + b[5:] for b in bookings]
    folder = fixture.write_tables(spark, str(tmp_path), assignments=assignments, bookings=bookings)
    row = [r for r in statistics.overall_stats(spark, folder).collect() if r.AgentID == 1][0]
    assert (row.ConfirmedBookings, row.AvgRevenuePerBooking) == (2, 300.0)


def test_no_bookings_at_all(spark, tmp_path):
    assignments, _ = fixture.history_rows()
    folder = fixture.write_tables(spark, str(tmp_path), assignments=assignments, bookings=[])
    rows = ranked(spark, folder, fixture.LEADS["A"])
    assert {v for r in rows for v in r[2:6]} == {30.0}
    assert [r[6] for r in rows if r[1] == 1] == [37.5]


def test_unknown_agent_sets_maxima_but_is_not_ranked(spark, golden):
    ids = {r.AgentID for r in routing.rank_agents_for_lead(spark, golden, "x", *fixture.LEADS["A"]).collect()}
    assert ids == {1, 2, 3, 4, 5}
    maxima = {r.Destination: r.MaxDestRev for r in statistics.destination_maxima(spark, golden).collect()}
    assert maxima["Mars"] == 600.0
    assert Decimal("600.00") == Decimal(str(maxima["Mars"])).quantize(Decimal("0.01"))
