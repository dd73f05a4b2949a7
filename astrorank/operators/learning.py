"""Learning from outcomes: conversion propensity and fitted score weights.

Rows are past booked assignments of roster agents, labelled 1 when one of their
booking rows is exactly 'Confirmed'.  Unbooked ones have no known destination, so
a missing place would give their label away; they are left out.  Features for a row come only from
history before the row's window starts (a time split), so no row's own outcome
leaks into its features.  Features are looked up from the score book, which is
one row per roster agent and joins on AgentID; models are Spark ML logistic
regressions, trained on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.functions.columns import CONFIRMED, status_is
from astrorank.model import DEFAULT_MODEL, DIMENSIONS, ScoringModel
from astrorank.operators.broadcast import broadcast_if_small
from astrorank.operators.ranking import MAX_BOOK_ROWS, ScoreBook, _map_column
from astrorank.operators.stats import Counters
from astrorank.sources.schemas import CONTEXT_COLUMNS


def labelled_assignments(agents: DataFrame, assignments: DataFrame, bookings: DataFrame,
                         start: datetime, end: datetime | None) -> DataFrame:
    """Roster agents' assignments made in [start, end) with their context and a conversion label.

    The context takes method and source from the assignment and destination
    and location from its first booking row, one without a time coming last.
    """
    ts = F.col("AssignedDateTime")
    window = ts >= F.lit(start)
    if end is not None:
        window = window & (ts < F.lit(end))
    rows = assignments.where(window).join(agents.select("AgentID"), "AgentID", "left_semi")
    outcome = bookings.groupBy("AssignmentID").agg(
        F.max(status_is("BookingStatus", CONFIRMED).cast("int")).alias("Label"),
        F.min_by(F.struct("Destination", "LaunchLocation"), F.struct(F.col("BookedDateTime").isNull(), "BookedDateTime")).alias("_place"),
    )
    return rows.join(outcome, "AssignmentID").select(
        "AssignmentID", "AgentID", "CommunicationMethod", "LeadSource",
        F.col("_place.Destination").alias("Destination"), F.col("_place.LaunchLocation").alias("LaunchLocation"),
        F.col("Label").cast("double").alias("Label"),
    )


def book_before(agents: DataFrame, assignments: DataFrame, bookings: DataFrame, cutoff: datetime,
                model: ScoringModel = DEFAULT_MODEL) -> ScoreBook:
    """Score book from the assignments made before ``cutoff`` and their booking rows."""
    older = assignments.where(F.col("AssignedDateTime") < F.lit(cutoff))
    return ScoreBook.build(Counters.from_history(agents, older, bookings).materialize(), model, with_maps=True)


def with_score_features(rows: DataFrame, book: ScoreBook) -> DataFrame:
    """Attach per-dimension unrounded sub-scores (null without history), history flags and the baseline.

    Agents without a rating or tenure stay: what they lack counts 0 and is flagged.
    """
    joined = rows.join(broadcast_if_small(book.agents, MAX_BOOK_ROWS), "AgentID", "inner")
    features = []
    for d in DIMENSIONS:
        raw = F.try_element_at(F.col(_map_column(d)), F.col(d.column))
        features += [raw.alias(f"raw_{d.name}"), raw.isNull().cast("double").alias(f"missing_{d.name}")]
    return joined.select(
        *rows.columns, *features, F.coalesce("BaselineRaw", F.lit(0.0)).alias("raw_baseline"),
        F.col("BaselineRaw").isNull().cast("double").alias("missing_baseline"),
        F.coalesce("AverageCustomerServiceRating", F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("YearsOfService").cast("double"), F.lit(0.0)).alias("years"),
    )


def scored_with_default(df: DataFrame, default: float) -> DataFrame:
    """Sub-score columns with the default filled in where the agent has no history for the value."""
    return df.select(*df.columns, *[
        F.coalesce(F.col(f"raw_{d.name}"), F.lit(default)).alias(f"score_{d.name}") for d in DIMENSIONS
    ])


# A lower bound that no coefficient reaches; an infinite one fails for features that never vary.
FREE = -1e9

PROPENSITY_FEATURES = (
    [f"score_{d.name}" for d in DIMENSIONS] + [f"missing_{d.name}" for d in DIMENSIONS]
    + ["raw_baseline", "missing_baseline", "rating", "years"]
)


def fit_logistic(train: DataFrame, features: list[str], reg: float = 0.0, not_negative: tuple[str, ...] = ()):
    """Assembler and fitted regression; the coefficients of ``not_negative`` features are 0 or more."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="Label", regParam=reg, maxIter=100,
                            standardization=True)
    if not_negative:
        lowest = [0.0 if f in not_negative else FREE for f in features]
        lr = lr.setLowerBoundsOnCoefficients(Matrices.dense(1, len(features), lowest))
    return assembler, lr.fit(assembler.transform(train))


def area_under_roc(predictions: DataFrame, score: str = "rawPrediction") -> float:
    evaluator = BinaryClassificationEvaluator(labelCol="Label", rawPredictionCol=score, metricName="areaUnderROC")
    return float(evaluator.evaluate(predictions))


def conversion_model(train: DataFrame, default: float = DEFAULT_MODEL.default_score) -> Callable[[DataFrame, str], DataFrame]:
    """A function that adds, under a given name, the chance that a row's agent converts its context."""
    assembler, model = fit_logistic(scored_with_default(train, default), PROPENSITY_FEATURES)

    def rated(rows: DataFrame, name: str) -> DataFrame:
        found = model.transform(assembler.transform(scored_with_default(rows, default)))
        return found.select(*rows.columns, _probability()[1].alias(name))

    return rated


def propensity(train: DataFrame, test: DataFrame, default: float = DEFAULT_MODEL.default_score) -> DataFrame:
    """Probability that the agent converts the assignment's context, fitted on ``train`` and applied to ``test``."""
    return conversion_model(train, default)(test, "Probability").select(
        "AssignmentID", "AgentID", *CONTEXT_COLUMNS, "Probability", (F.col("Label") > 0).alias("IsConfirmed"))


def _probability():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability"))


def fitted_weights(train: DataFrame, test: DataFrame, model: ScoringModel = DEFAULT_MODEL) -> list[tuple[str, float]]:
    """Fit the five sub-score weights and the default score to conversion outcomes.

    The fixed model's final score is linear in the five sub-scores with the
    default standing in for missing history.  A logistic regression on the
    sub-scores (default filled in) plus one missing-history flag per dimension
    gives a weight per sub-score and, per dimension, the score a missing value
    is worth: default + flag coefficient / weight.  No weight is negative, so a
    better sub-score never lowers an agent.  Weights are reported
    normalised to sum to 1 (as in the fixed model), the default as the
    weight-averaged implied default, with held-out AUC of both score functions.
    """
    scores = [f"score_{d.name}" for d in DIMENSIONS]
    features = scores + [f"missing_{d.name}" for d in DIMENSIONS] + ["raw_baseline", "missing_baseline"]
    train_s, test_s = scored_with_default(train, model.default_score), scored_with_default(test, model.default_score)
    assembler, fit = fit_logistic(train_s, features, not_negative=(*scores, "raw_baseline"))
    coef = [float(c) for c in fit.coefficients]
    weights = coef[:4] + [coef[8]]
    flags = coef[4:8]
    total = sum(weights)
    implied = [model.default_score + (f / w if w else 0.0) for f, w in zip(flags, weights[:4])]
    contextual = sum(weights[:4])
    default = sum(i * w for i, w in zip(implied, weights)) / contextual if contextual > 0 else model.default_score
    learned_auc = area_under_roc(fit.transform(assembler.transform(test_s)))
    fixed = sum((F.lit(d.weight) * F.col(f"score_{d.name}") for d in DIMENSIONS), F.lit(0.0)) \
        + F.lit(model.baseline_weight) * F.col("raw_baseline")
    fixed_auc = area_under_roc(test_s.select("Label", fixed.alias("fixed")), "fixed")
    names = [d.column for d in DIMENSIONS] + ["Baseline"]
    rows = [(f"Weight{n}", (w / total) if total else 0.0) for n, w in zip(names, weights)]
    rows += [("DefaultScore", float(default)), ("HeldOutAUC", learned_auc), ("FixedModelHeldOutAUC", fixed_auc),
             ("TrainRows", float(train_s.count())), ("TestRows", float(test_s.count()))]
    return [(name, float(value)) for name, value in rows]
