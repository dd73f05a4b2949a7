"""Default sub-scores learned from how agents do with each dimension value.

An agent without history for a value has an unknown chance of conversion there.  The
agents with history show how such chances spread: their confirmed counts are taken as
beta-binomial, and the mean of the fitted beta distribution is what to expect of a newcomer.
That rate and the value's mean revenue go through the sub-score formula with no
confirmed bookings, and the result stands in for the fixed default.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.functions.columns import mean_from_sum
from astrorank.model import DEFAULT_MODEL, ScoringModel
from astrorank.operators.materialize import materialize
from astrorank.operators.scores import dimension_maxima, dimension_raw_score
from astrorank.operators.stats import Counters

RATES = (0.001, 0.999)          # range of the prior's mean
STRENGTHS = (0.01, 10_000.0)    # range of the sum of its two parameters
SHIFT = 8                       # the series below are exact enough from this argument on


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + SHIFT
    below = np.log(np.prod([x + i for i in range(SHIFT)], axis=0))
    return (y - 0.5) * np.log(y) - y + np.log(2 * np.pi) / 2 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - below


def _digamma(x: np.ndarray) -> np.ndarray:
    y = x + SHIFT
    return np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6) - sum(1 / (x + i) for i in range(SHIFT))


def _gain(function, start: np.ndarray, steps: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each start, the weighted sum of ``function(start + step) - function(start)``."""
    size, weight = steps
    return function(start[:, None] + size) @ weight - function(start) * weight.sum()


def fit_beta_binomial(confirmed: np.ndarray, attempts: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Mean and strength of the beta prior with the highest likelihood; each outcome occurs ``rows`` times.

    For a given strength the likelihood is concave in the mean, so the best mean is found by
    halving; the strength is searched on ever finer grids.
    """
    def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, place = np.unique(values, return_inverse=True)
        return size.astype(float), np.bincount(place, rows)

    won, lost, tried = counted(confirmed), counted(attempts - confirmed), counted(attempts)
    grid = np.linspace(*np.log(STRENGTHS), 25)
    for _ in range(6):
        strength = np.exp(grid)
        low, high = np.full(len(grid), RATES[0]), np.full(len(grid), RATES[1])
        for _ in range(30):
            mean = (low + high) / 2
            rising = _gain(_digamma, strength * mean, won) > _gain(_digamma, strength * (1 - mean), lost)
            low, high = np.where(rising, mean, low), np.where(rising, high, mean)
        mean = (low + high) / 2
        likelihood = (_gain(_log_gamma, strength * mean, won) + _gain(_log_gamma, strength * (1 - mean), lost)
                      - _gain(_log_gamma, strength, tried))
        best = int(likelihood.argmax())
        found = float(mean[best]), float(strength[best])
        grid = np.linspace(grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)], 9)
    return found


def _priors(outcomes: DataFrame) -> DataFrame:
    """``(Dimension, Value, Agents, PriorRate, PriorStrength)`` from one row per agent and value.

    Equal outcomes are counted before a value's rows meet; an agent adds at most one.
    """
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        rate, strength = fit_beta_binomial(*(group[c].to_numpy() for c in ("ConfirmedCount", "TotalAttempts", "Rows")))
        return group[["Dimension", "Value"]].head(1).assign(Agents=group["Rows"].sum(), PriorRate=rate, PriorStrength=strength)

    counted = outcomes.groupBy("Dimension", "Value", "ConfirmedCount", "TotalAttempts").agg(F.count(F.lit(1)).alias("Rows"))
    return counted.groupBy("Dimension", "Value").applyInPandas(
        fit, "Dimension string, Value string, Agents long, PriorRate double, PriorStrength double")


def learned_defaults(counters: Counters, model: ScoringModel = DEFAULT_MODEL) -> DataFrame:
    """Per dimension and non-null value: the fitted prior and the sub-score of an agent without history there.

    ``counters`` are read several times and best stored.  Where a maximum is 0, the fixed default stays.
    """
    stats = {d: counters.dimension(d).where(F.col(d.column).isNotNull()) for d in model.dimensions}
    priors = materialize(_priors(reduce(DataFrame.unionByName, [
        rows.select(F.lit(d.column).alias("Dimension"), F.col(d.column).alias("Value"), "ConfirmedCount", "TotalAttempts")
        for d, rows in stats.items()])))
    scored = []
    for d, rows in stats.items():
        revenue = counters.counters.where("Booked").groupBy(d.column).agg(
            mean_from_sum(F.sum("RevenueSum"), F.sum("RevenueRows")).alias(d.revenue or "Revenue"))
        newcomer = priors.where(F.col("Dimension") == d.column).withColumns({
            d.column: F.col("Value"), d.rate: F.lit(100.0) * F.col("PriorRate"), "ConfirmedCount": F.lit(0)})
        scored.append(newcomer.join(dimension_maxima(rows, d), d.column).join(revenue, d.column).select(
            *priors.columns, F.coalesce(dimension_raw_score(d), F.lit(model.default_score)).alias("DefaultScore")))
    return reduce(DataFrame.unionByName, scored)
