"""The scoring model: dimensions, weights and the default score.

A lead has four context values.  For each, an agent's booked history with that
exact value gives a statistics row, the row is scaled by the largest figures
any agent reached for the value, and the weighted terms form a sub-score from 0
to 100.  An agent without a row for the value, or a value whose maxima include
a zero, gets the default score.  A fifth, context-free baseline sub-score comes
from the agent's profile and overall results.  The final score is a weighted
sum of the five unrounded sub-scores.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Dimension:
    """One context dimension with the column names of its statistics, maxima and score."""

    name: str                 # short name used for stored tables, e.g. "destination"
    column: str               # dimension column, e.g. "Destination"
    from_bookings: bool       # True when the value is taken from the booking row
    rate: str                 # conversion rate column of the statistics table
    revenue: str | None       # mean confirmed revenue column, if the statistics carry one
    max_rate: str
    max_revenue: str | None
    max_count: str | None
    rate_points: float        # points for rate / max rate
    revenue_points: float     # points for revenue / max revenue
    count_points: float       # points for confirmed count / max confirmed count
    score: str                # displayed sub-score column
    weight: float             # weight in the final score


# The four context dimensions with the reference weights: destination 40/30/30
# points (rate, revenue, volume) and 25% of the final score; communication 60/40
# (rate, volume) and 20%; lead source 50/50 (rate, revenue) and 15%; launch
# location 60/40 (rate, volume) and 15%.
DESTINATION = Dimension("destination", "Destination", True, "DestConversionRate", "AvgDestRevenue",
                        "MaxDestConv", "MaxDestRev", "MaxDestCount", 40.0, 30.0, 30.0, "DestinationScore", 0.25)
COMMUNICATION = Dimension("communication", "CommunicationMethod", False, "CommConversionRate", None,
                          "MaxCommConv", None, "MaxCommCount", 60.0, 0.0, 40.0, "CommunicationScore", 0.20)
LEAD_SOURCE = Dimension("lead_source", "LeadSource", False, "LeadConversionRate", "AvgLeadRevenue",
                        "MaxLeadConv", "MaxLeadRev", None, 50.0, 50.0, 0.0, "LeadSourceScore", 0.15)
LOCATION = Dimension("location", "LaunchLocation", True, "LocConversionRate", None,
                     "MaxLocConv", None, "MaxLocCount", 60.0, 0.0, 40.0, "LaunchLocationScore", 0.15)

DIMENSIONS = (DESTINATION, COMMUNICATION, LEAD_SOURCE, LOCATION)
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}
DIMENSION_BY_COLUMN = {d.column: d for d in DIMENSIONS}


@dataclass(frozen=True)
class BaselineWeights:
    """Points of the baseline sub-score: rating, overall conversion, mean revenue, tenure."""

    rating: float = 30.0
    conversion: float = 30.0
    revenue: float = 25.0
    years: float = 15.0


@dataclass(frozen=True)
class ScoringModel:
    """Weights and the default used to rank agents; the defaults are the production model."""

    dimensions: tuple[Dimension, ...] = DIMENSIONS
    baseline: BaselineWeights = field(default_factory=BaselineWeights)
    baseline_weight: float = 0.25
    default_score: float = 30.0

    def weight_of(self, dimension: Dimension) -> float:
        return dimension.weight


DEFAULT_MODEL = ScoringModel()

# Column order of a ranked agent list for one lead.
RANKING_COLUMNS = [
    "CustomerName", "AgentID", "AgentName", "AverageCustomerServiceRating", "YearsOfService",
    "DestinationScore", "CommunicationScore", "LeadSourceScore", "LaunchLocationScore",
    "BaselineQualityScore", "FinalScore", "AgentRank",
]
