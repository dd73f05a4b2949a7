"""The value of another choice of agents, on generated leads where it is known."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from astrorank.operators.policy import choice_chances, policy_value
from astrorank.plans import learning

# Invented: two kinds of lead, how often each goes to agent 1, and how often agents 1 and 2 convert them.
CHOSEN = {"a": 0.2, "b": 0.7}
CONVERTS = {("a", 1): 0.8, ("a", 2): 0.3, ("b", 1): 0.5, ("b", 2): 0.4}


@pytest.fixture(scope="module")
def log(spark):
    rng, rows = random.Random(3), []
    for i in range(20_000):
        context = "ab"[i % 2]
        agent = 1 if rng.random() < CHOSEN[context] else 2
        rows.append((context, agent, float(rng.random() < CONVERTS[context, agent])))
    return spark.createDataFrame(rows, "ContextKey string, AgentID long, Label double").coalesce(2)


@pytest.mark.parametrize("wrong", ["neither", "conversion model", "choice model"])
def test_one_right_model_finds_what_agent_1_would_have_converted(log, wrong):
    def rate(first, second):
        return F.lit(0.1) if wrong == "conversion model" else F.when(F.col("ContextKey") == "a", first).otherwise(second)

    own = F.when(F.col("AgentID") == 1, rate(0.8, 0.5)).otherwise(rate(0.3, 0.4))
    chance = F.lit(0.5) if wrong == "choice model" else F.when(F.col("ContextKey") == "a", 0.2).otherwise(0.7)
    got = policy_value(log.select("Label", own.alias("Expected"), rate(0.8, 0.5).alias("ExpectedOther"),
                                  (F.col("AgentID") == 1).alias("Same"), chance.alias("Chance"))).first()
    assert abs(got.EstimatedRate - 0.65) < 4 * got.StandardError < 0.08
    assert got.ActualRate < 0.5 and got.Assignments == 20_000
    assert (abs(got.Balance - 1) < 0.05) == (wrong != "choice model")


def test_chances_follow_the_log_and_sum_to_one(spark, log):
    asked = spark.createDataFrame([(c, a) for c in ("a", "b", "never seen") for a in (1, 2, 3)], "ContextKey string, AgentID long")
    got = {(r.ContextKey, r.AgentID): r.Chance for r in choice_chances(log, asked, roster_size=3).collect()}
    assert got["a", 1] == pytest.approx(0.2, abs=0.02) and got["b", 1] == pytest.approx(0.7, abs=0.02) and 0 < got["a", 3] < 1e-5
    for context in ("a", "b", "never seen"):
        assert sum(got[context, a] for a in (1, 2, 3)) == pytest.approx(1)


def test_every_held_out_assignment_counts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = learning.ranking_policy_value(spark, base).first()
    held_out = learning.conversion_propensity_model(spark, base).toPandas()
    assert (got.Assignments, got.Confirmed) == (len(held_out), held_out.IsConfirmed.sum())
    assert 0 <= got.ModelledRate <= 1 and (got.StandardError is None) == (got.SameAgent == 0)
