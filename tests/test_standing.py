"""Learned default scores, steady stretches of conversion and matured rates, against plain calculations."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from astrorank.operators import shifts
from astrorank.operators.maturity import matured_rates
from astrorank.operators.priors import fit_beta_binomial
from astrorank.plans import routing, standing, statistics
from astrorank.sources.tables import History
from tests.frames import assert_same_rows

START = datetime(2081, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(data_dir, request):
    return f"{data_dir}/{request.param}"


def log_likelihood(rows, rate, strength):
    a, b = rate * strength, (1 - rate) * strength
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(n * (beta(a + k, b + m - k) - beta(a, b)) for k, m, n in rows)


def random_outcomes(rng, agents, rate, strength, most):
    sizes = [rng.randint(1, most) for _ in range(agents)]
    chances = [rng.betavariate(rate * strength, (1 - rate) * strength) for _ in sizes]
    return [(sum(rng.random() < p for _ in range(m)), m, 1) for p, m in zip(chances, sizes)]


CASES = [[(0, 1, 1)], [(1, 1, 3)], [(5, 5, 2), (0, 7, 1)], [(3, 6, 4)], [(200_000, 500_000, 1), (1, 2, 30)],
         *[random_outcomes(random.Random(i), 5 * 4**(i % 4), 0.1 + 0.2 * (i % 5), 0.3 * 5**(i % 5), 40) for i in range(12)]]


@pytest.mark.parametrize("rows", CASES)
def test_no_prior_on_a_grid_is_likelier_than_the_fitted_one(rows):
    rate, strength = fit_beta_binomial(*np.array(rows).T)
    assert 0.001 <= rate <= 0.999 and 0.0099 <= strength <= 10_001
    grid = [log_likelihood(rows, r, s) for r in np.linspace(0.001, 0.999, 80) for s in np.geomspace(0.01, 10_000, 80)]
    assert log_likelihood(rows, rate, strength) >= max(grid) - 0.01


def test_a_learned_prior_foretells_other_agents_better_than_the_fixed_default():
    rows = random_outcomes(random.Random(7), 400, 0.55, 6, 30)
    seen, held_out = rows[::2], rows[1::2]
    assert log_likelihood(held_out, *fit_beta_binomial(*np.array(seen).T)) > max(
        log_likelihood(held_out, 0.3, s) for s in np.geomspace(0.01, 10_000, 50))


def test_default_scores_cover_every_value_and_follow_from_its_statistics(spark, base):
    learned = standing.learned_default_scores(spark, base).toPandas()
    stats = statistics.destination_stats(spark, base).toPandas().dropna(subset=["Destination"])
    found = learned[learned.Dimension == "Destination"].set_index("Value")
    assert dict(found.Agents) == dict(stats.groupby("Destination").size())
    sales = statistics.booked_outcomes(spark, base).where("IsConfirmed").groupBy("Destination").agg(
        F.avg(F.col("TotalRevenue").cast("double"))).collect()
    revenue = {value: mean or 0.0 for value, mean in sales}
    for value, rows in stats.groupby("Destination"):
        top = rows[["DestConversionRate", "AvgDestRevenue", "ConfirmedCount"]].max()
        want = 30.0 if (top == 0).any() else (
            40 * 100 * found.PriorRate[value] / top.DestConversionRate + 30 * revenue[value] / top.AvgDestRevenue)
        assert found.DefaultScore[value] == pytest.approx(want)


def test_rankings_use_learned_defaults_for_agents_without_history(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    learned = standing.learned_default_scores(spark, base)
    lead = routing.read_leads(spark, base).where("Destination = 'Mars' AND LaunchLocation IS NOT NULL").first()
    context = [lead[c] for c in routing.CONTEXT_COLUMNS]
    default = learned.where((F.col("Dimension") == "Destination") & (F.col("Value") == "Mars")).first().DefaultScore
    one = routing.rank_agents_for_lead(spark, base, None, *context, defaults=learned).toPandas()
    known = {r.AgentID for r in statistics.destination_stats(spark, base).where("Destination = 'Mars'").collect()}
    new = one[~one.AgentID.isin(known)]
    assert len(new) and new.DestinationScore.tolist() == pytest.approx([default] * len(new), abs=0.0051)
    every = routing.rank_leads_full(spark, base, defaults=learned).where(F.col("LeadID") == lead.LeadID).toPandas()
    assert_same_rows(every, one, ["AgentID", "DestinationScore", "FinalScore", "AgentRank"])


def segments(won, strictness, least):
    """Positions of steady stretches, by trying every cut."""
    def fit(part):
        k, m = sum(part), len(part)
        return sum(x * math.log(x / m) for x in (k, m - k) if x)

    def split(first, last):
        whole = fit(won[first:last])
        gains = [(fit(won[first:c]) + fit(won[c:last]) - whole, c) for c in range(first + least, last - least + 1)]
        best = max(gains, default=(-1, 0))[0]
        if best <= strictness * math.log(len(won)):
            return [(first, last)]
        cut = next(c for gain, c in gains if gain >= best - 1e-9)
        return split(first, cut) + split(cut, last)

    return split(0, len(won))


@pytest.mark.parametrize("strictness, least, block", [(1.5, 10, 100_000), (0.5, 4, 7)])
def test_steady_stretches_equal_trying_every_cut(spark, base, monkeypatch, strictness, least, block):
    monkeypatch.setattr(shifts, "BLOCK", block)
    h = History.read(spark, base)
    won = h.bookings.groupBy("AssignmentID").agg(F.max(F.coalesce(F.expr("BookingStatus = 'Confirmed'"), F.lit(False))).alias("Won"))
    rows = h.assignments.where("AssignedDateTime IS NOT NULL").join(h.agents.select("AgentID"), "AgentID").join(won, "AssignmentID")
    history = {}
    for r in rows.orderBy("AssignedDateTime", "AssignmentID").collect():
        history.setdefault(r.AgentID, []).append((r.AssignedDateTime, int(r.Won)))
    want = set()
    for agent, made in history.items():
        outcomes = [w for _, w in made]
        for n, (a, b) in enumerate(segments(outcomes, strictness, least), 1):
            want.add((agent, n, made[a][0], made[b - 1][0], b - a, sum(outcomes[a:b])))
    got = standing.agent_conversion_changes(spark, base, strictness, least).collect()
    assert len(got) == len(want) and {tuple(r)[:6] for r in got} == want


def test_a_planted_change_is_found(spark):
    """Invented assignments of one agent: 60 mostly lost, then 60 mostly won."""
    won = [int(i % 10 == 0) for i in range(60)] + [int(i % 10 != 0) for i in range(60)]
    made = spark.createDataFrame([(i, 1, START + timedelta(days=i)) for i in range(120)], "AssignmentID long, AgentID long, AssignedDateTime timestamp")
    booked = spark.createDataFrame([(i, "Confirmed" if w else "Cancelled") for i, w in enumerate(won)], "AssignmentID long, BookingStatus string")
    got = shifts.conversion_segments(made.select("AgentID").distinct(), made, booked, 1.5, 10).orderBy("Segment").collect()
    assert [(r.Segment, r.Confirmed / r.Assignments > 0.5) for r in got] == [(1, False), (2, True)]
    assert abs(got[0].Assignments - 60) <= 1


def test_open_assignments_do_not_lower_the_matured_rate(spark):
    """Invented assignments: half are confirmed after ten days; the newest are still open."""
    made, booked = [], []
    for i in range(400):
        at = START + timedelta(days=i % 100)
        made.append((i, 1, at))
        if at + timedelta(days=10) < START + timedelta(days=100):
            booked.append((i, "Confirmed" if i // 100 % 2 else "Cancelled", at + timedelta(days=10)))
    made = spark.createDataFrame(made, "AssignmentID long, AgentID long, AssignedDateTime timestamp")
    booked = spark.createDataFrame(booked, "AssignmentID long, BookingStatus string, BookedDateTime timestamp")
    got = matured_rates(made.select("AgentID").distinct(), made, booked, START + timedelta(days=100), 30).first()
    assert got.OpenAssignments == 40 and got.MaturedRate == pytest.approx(50, abs=1)
    closed = matured_rates(made.select("AgentID").distinct(), made, booked, START + timedelta(days=500), 30).first()
    assert closed.OpenAssignments == 0 and closed.MaturedRate == pytest.approx(100 * closed.Confirmed / closed.Assignments)
