"""Learning jobs: a conversion propensity model and score weights fitted to outcomes.

Time split: features come from history before 2081-09-01 for the training
window [2081-09-01, 2081-12-01) and from history before 2081-12-01 for the
held-out window (2081-12-01 on), so every prediction uses only older history.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.functions.columns import json_key
from astrorank.operators import learning
from astrorank.operators.broadcast import broadcast_if_small
from astrorank.operators.materialize import leaves_only_result, materialize
from astrorank.operators.policy import choice_chances, policy_value
from astrorank.operators.ranking import rank_requests
from astrorank.session import work_root
from astrorank.sources.schemas import CONTEXT_COLUMNS
from astrorank.sources.tables import History

FEATURE_CUTOFF = datetime(2081, 9, 1, tzinfo=timezone.utc)
HOLDOUT_CUTOFF = datetime(2081, 12, 1, tzinfo=timezone.utc)


def _windows(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    work_root(spark)
    h = History.read(spark, base)
    train_rows = learning.labelled_assignments(h.agents, h.assignments, h.bookings, FEATURE_CUTOFF, HOLDOUT_CUTOFF)
    test_rows = learning.labelled_assignments(h.agents, h.assignments, h.bookings, HOLDOUT_CUTOFF, None)
    train = learning.with_score_features(
        train_rows, learning.book_before(h.agents, h.assignments, h.bookings, FEATURE_CUTOFF))
    test = learning.with_score_features(
        test_rows, learning.book_before(h.agents, h.assignments, h.bookings, HOLDOUT_CUTOFF))
    return materialize(train), materialize(test)


def conversion_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    """Held-out assignments with the learned probability that their agent converts their context."""
    train, test = _windows(spark, base)
    return learning.propensity(train, test)


def learn_score_weights(spark: SparkSession, base: str) -> DataFrame:
    """The five sub-score weights and the default score fitted to outcomes, with held-out AUCs."""
    train, test = _windows(spark, base)
    rows = learning.fitted_weights(train, test)
    return spark.createDataFrame(rows, "Parameter string, Value double")


@leaves_only_result
def ranking_policy_value(spark: SparkSession, base: str) -> DataFrame:
    """How many held-out assignments would have been confirmed, had each gone to the agent ranked first.

    Ranking and models know only older outcomes.  Compare the difference between the rates with the standard
    error: where the first agent was rarely chosen, history says little.
    """
    h = History.read(spark, base)
    older = learning.labelled_assignments(h.agents, h.assignments, h.bookings, FEATURE_CUTOFF, HOLDOUT_CUTOFF)
    older = materialize(older.withColumn("ContextKey", json_key(*CONTEXT_COLUMNS)))
    train = learning.with_score_features(older, learning.book_before(h.agents, h.assignments, h.bookings, FEATURE_CUTOFF))
    convert = learning.conversion_model(materialize(train))
    book = learning.book_before(h.agents, h.assignments, h.bookings, HOLDOUT_CUTOFF)
    leads = materialize(learning.labelled_assignments(h.agents, h.assignments, h.bookings, HOLDOUT_CUTOFF, None)
                        .withColumn("ContextKey", json_key(*CONTEXT_COLUMNS)))
    contexts = materialize(leads.select("ContextKey", *CONTEXT_COLUMNS).distinct())
    first = rank_requests(contexts, ["ContextKey"], book, top_k=1).select("ContextKey", *CONTEXT_COLUMNS, "AgentID")
    # What the first agent is expected to do depends on the context alone.
    expected = convert(learning.with_score_features(materialize(first), book), "ExpectedOther")
    first = choice_chances(older, expected, h.agents.count())
    first = materialize(first.select("ContextKey", F.col("AgentID").alias("FirstAgent"), "ExpectedOther", "Chance"))
    rated = convert(learning.with_score_features(leads, book), "Expected").join(broadcast_if_small(first), "ContextKey")
    return policy_value(rated.withColumn("Same", F.col("AgentID") == F.col("FirstAgent")))
