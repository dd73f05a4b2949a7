"""Maxima and sub-scores.

A dimension sub-score scales an agent's figures for one value by the largest
figures any agent (roster or not) reached for that value.  Maxima are one row
per value, so they join on the value; the baseline maxima are one row in all
and enter as scalar subqueries.  All divisions that can meet a zero divisor
yield null, which selects the default score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.functions.columns import ratio, round_half_up
from astrorank.model import DEFAULT_MODEL, Dimension, ScoringModel
from astrorank.operators.history import roster_ids


def baseline_maxima(overall: DataFrame) -> DataFrame:
    """One row: largest rating and tenure over the roster, largest overall rate and mean revenue.

    ``overall`` holds roster agents only, so agents outside the roster never
    set these maxima.  Each maximum is taken independently.
    """
    return overall.agg(
        F.max("AverageCustomerServiceRating").cast("double").alias("MaxRating"),
        F.max("YearsOfService").cast("int").alias("MaxYears"),
        F.max("ConversionRate").cast("double").alias("MaxConvRate"),
        F.max("AvgRevenuePerBooking").cast("double").alias("MaxAvgRevenue"),
    )


def dimension_maxima(stats: DataFrame, dimension: Dimension) -> DataFrame:
    """Per non-null value: the largest rate, mean revenue and confirmed count, each on its own."""
    aggs = [F.max(dimension.rate).cast("double").alias(dimension.max_rate)]
    if dimension.max_revenue:
        aggs.append(F.max(dimension.revenue).cast("double").alias(dimension.max_revenue))
    if dimension.max_count:
        aggs.append(F.max("ConfirmedCount").cast("long").alias(dimension.max_count))
    return stats.where(F.col(dimension.column).isNotNull()).groupBy(dimension.column).agg(*aggs)


def dimension_raw_score(dimension: Dimension):
    """Unrounded sub-score from a statistics row joined to its maxima; null if a maximum is 0."""
    terms = [ratio(dimension.rate, dimension.max_rate) * F.lit(dimension.rate_points)]
    if dimension.max_revenue:
        terms.append(ratio(dimension.revenue, dimension.max_revenue) * F.lit(dimension.revenue_points))
    if dimension.max_count:
        terms.append(ratio("ConfirmedCount", dimension.max_count) * F.lit(dimension.count_points))
    raw = terms[0]
    for term in terms[1:]:
        raw = raw + term
    return raw


def dimension_scores(agents: DataFrame, stats: DataFrame, maxima: DataFrame, dimension: Dimension,
                     model: ScoringModel = DEFAULT_MODEL, roster: DataFrame | None = None) -> DataFrame:
    """Per roster agent and non-null value with history: RawScore and the displayed sub-score.

    The displayed score is RawScore rounded half up to 2 decimals, or the
    default when RawScore is null.  Pairs without history have no row.
    """
    roster = roster if roster is not None else roster_ids(agents)
    rows = stats.where(F.col(dimension.column).isNotNull()).join(roster, "AgentID", "left_semi")
    joined = rows.join(maxima, dimension.column, "inner")
    raw = dimension_raw_score(dimension)
    return joined.select(
        "AgentID", dimension.column, raw.alias("RawScore"),
        F.coalesce(round_half_up(raw), F.lit(model.default_score)).alias(dimension.score),
    )


def baseline_raw_score(model: ScoringModel = DEFAULT_MODEL, *, max_rating, max_years, max_conv, max_revenue):
    """Unrounded baseline score from an overall-statistics row and the four maxima."""
    w = model.baseline
    return (
        ratio("AverageCustomerServiceRating", max_rating) * F.lit(w.rating)
        + ratio(F.coalesce(F.col("ConversionRate"), F.lit(0.0)), F.greatest(max_conv, F.lit(1.0))) * F.lit(w.conversion)
        + ratio(F.coalesce(F.col("AvgRevenuePerBooking"), F.lit(0.0)), F.greatest(max_revenue, F.lit(1.0)))
        * F.lit(w.revenue)
        + ratio("YearsOfService", max_years) * F.lit(w.years)
    )


def baseline_scores(overall: DataFrame, maxima: DataFrame | None = None,
                    model: ScoringModel = DEFAULT_MODEL) -> DataFrame:
    """Per roster agent: RawScore and BaselineQualityScore; null when rating, tenure or a profile maximum is missing or 0.

    The one-row maxima enter as uncorrelated scalar subqueries, evaluated once.
    """
    maxima = maxima if maxima is not None else baseline_maxima(overall)
    raw = baseline_raw_score(
        model,
        max_rating=maxima.select("MaxRating").scalar(),
        max_years=maxima.select("MaxYears").scalar(),
        max_conv=maxima.select("MaxConvRate").scalar(),
        max_revenue=maxima.select("MaxAvgRevenue").scalar(),
    )
    return overall.select("AgentID", raw.alias("RawScore"), round_half_up(raw).alias("BaselineQualityScore"))
