"""Leads shared out within the agents' daily capacity, against a plain loop."""

import numpy as np
import pytest

from astrorank.model import DEFAULT_MODEL
from astrorank.operators import capacity as sharing
from astrorank.plans import routing


@pytest.fixture(scope="module")
def ranked(spark, data_dir):
    found = {}
    for r in routing.rank_leads_full(spark, f"{data_dir}/sf0.001").select("LeadID", "AgentID", "AgentRank", "FinalScore").collect():
        found.setdefault(r.LeadID, {})[r.AgentRank] = (r.AgentID, r.FinalScore)
    return found


@pytest.mark.parametrize("capacity", [None, 1, 10 ** 6])
def test_each_lead_gets_the_best_agent_with_room(spark, data_dir, ranked, capacity):
    base = f"{data_dir}/sf0.001"
    leads = routing.read_leads(spark, base).selectExpr("LeadID", "ReceivedAt", "to_date(ReceivedAt) AS day").distinct().collect()
    expected, days = {}, {}
    for r in leads:
        days.setdefault(r.day, []).append((r.ReceivedAt, r.LeadID))
    for day, waiting in days.items():
        roster, taken = len(next(iter(ranked.values()))), {}
        room = capacity or -(-2 * len(waiting) // roster)
        for _, lead in sorted(waiting):
            free = (k for k in sorted(ranked[lead]) if taken.get(ranked[lead][k][0], 0) < room)
            rank = next(free, None)
            agent, score = ranked[lead].get(rank, (None, None))
            taken[agent] = taken.get(agent, 0) + 1
            expected[lead] = (day, agent, rank, score)
    got = {r.LeadID: (r.LeadDate, r.AgentID, r.AgentRank, r.FinalScore) for r in routing.assign_leads_within_capacity(spark, base, capacity).collect()}
    assert got == expected


def test_a_context_never_runs_out_while_agents_have_room(monkeypatch):
    monkeypatch.setattr(sharing, "FIRST_NOTED", 2)
    monkeypatch.setattr(sharing, "MOST_NOTED", 4)
    rng, size, dimensions = np.random.default_rng(3), 30, DEFAULT_MODEL.dimensions
    # Random scores with many ties; one agent has none.
    vectors = {(d.column, v): rng.integers(0, 4, size) * 10.0 for d in dimensions for v in "ab"}
    vectors[sharing.BASELINE, None] = np.where(np.arange(size) == 5, -np.inf, 1.0)
    day, taken = sharing.Day(DEFAULT_MODEL, vectors, 2), np.zeros(size, int)
    for _ in range(2 * size):
        context = tuple(rng.choice(["a", "b", "unseen"], len(dimensions)))
        final = sum(DEFAULT_MODEL.weight_of(d) * vectors.get((d.column, v), np.full(size, DEFAULT_MODEL.default_score))
                    for d, v in zip(dimensions, context)) + vectors[sharing.BASELINE, None]
        order = np.argsort(-sharing.score_units(final), kind="stable")
        rank = next(i for i, agent in enumerate(order) if taken[agent] < 2)
        taken[order[rank]] += 1
        assert day.serve(context)[:2] == (order[rank], rank + 1)
    assert day.serve(("a",) * len(dimensions)) == (None, None, None)
