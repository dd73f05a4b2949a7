"""Named jobs of the library, for the command line and the tests.

Every job is a function of (spark, folder holding the tables) returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from astrorank.plans import assignment, learning, loading, maintenance, quality, routing, standing, statistics
from astrorank.streaming import bookings as streamed_bookings
from astrorank.streaming import leads as streamed_leads
from astrorank.streaming import statistics as streamed_statistics

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "agent_history_outcomes": statistics.agent_history_outcomes,
    "booked_outcomes": statistics.booked_outcomes,
    "overall_stats": statistics.overall_stats,
    "destination_stats": statistics.destination_stats,
    "communication_stats": statistics.communication_stats,
    "lead_source_stats": statistics.lead_source_stats,
    "location_stats": statistics.location_stats,
    "baseline_maxima": statistics.baseline_maxima_job,
    "destination_maxima": statistics.destination_maxima,
    "communication_maxima": statistics.communication_maxima,
    "lead_source_maxima": statistics.lead_source_maxima,
    "location_maxima": statistics.location_maxima,
    "destination_score": statistics.destination_score,
    "communication_score": statistics.communication_score,
    "lead_source_score": statistics.lead_source_score,
    "location_score": statistics.location_score,
    "baseline_score": statistics.baseline_score,
    "cold_start_agents": statistics.cold_start_agents,
    "rank_agents_for_lead": routing.rank_agents_for_lead,
    "rank_agents_unseen_context": routing.rank_agents_unseen_context,
    "rank_agents_collated": routing.rank_agents_collated,
    "rank_contexts": routing.rank_contexts,
    "rank_leads_full": routing.rank_leads_full,
    "top_k_agents_per_lead": routing.top_k_agents_per_lead,
    "best_agent_per_lead": routing.best_agent_per_lead,
    "routing_load_by_agent": routing.routing_load_by_agent,
    "routing_table_for_history_contexts": routing.routing_table_for_history_contexts,
    "agent_scorecard": routing.agent_scorecard,
    "agent_top_destination": routing.agent_top_destination,
    "key_violations": quality.key_violations,
    "agent_profile_checks": quality.agent_profile_checks,
    "orphan_bookings": quality.orphan_bookings,
    "multi_booking_assignments": quality.multi_booking_assignments,
    "unbooked_assignments": quality.unbooked_assignments,
    "unknown_agent_history": quality.unknown_agent_history,
    "agent_workload": quality.agent_workload,
    "lead_context_profile": quality.lead_context_profile,
    "revenue_by_destination": quality.revenue_by_destination,
    "agent_monthly_conversion": quality.agent_monthly_conversion,
    "approx_distinct_customers_per_agent": quality.approx_distinct_customers_per_agent,
    "revenue_quantiles_by_destination": quality.revenue_quantiles_by_destination,
    "dimension_value_audit": quality.dimension_value_audit,
    "lead_intake": quality.lead_intake,
    "load_agent_profiles": loading.load_agent_profiles,
    "load_assignment_history": loading.load_assignment_history,
    "load_bookings": loading.load_bookings,
    "load_assignment_dump": loading.load_assignment_dump,
    "merge_dump_into_history": loading.merge_dump_into_history,
    "latest_booking_status": maintenance.latest_booking_status,
    "apply_booking_status_changes": maintenance.apply_booking_status_changes,
    "publish_scoring_views": maintenance.publish_scoring_views,
    "refresh_stats_snapshot": maintenance.refresh_stats_snapshot,
    "stats_as_of": maintenance.stats_as_of,
    "rank_change_after_updates": maintenance.rank_change_after_updates,
    "routing_backtest": maintenance.routing_backtest,
    "best_agent_per_context_with_ties": routing.best_agent_per_context_with_ties,
    "stats_snapshot_diff": maintenance.stats_snapshot_diff,
    "conversion_by_model_rank": maintenance.conversion_by_model_rank,
    "explain_lead_ranking": maintenance.explain_lead_ranking,
    "dedupe_lead_stream": streamed_leads.dedupe_lead_stream,
    "route_leads_stream": streamed_leads.route_leads_stream,
    "stream_apply_booking_changes": streamed_bookings.stream_apply_booking_changes,
    "stream_scoring_stats": streamed_statistics.stream_scoring_stats,
    "assign_leads_within_capacity": routing.assign_leads_within_capacity,
    "lead_assignment_run": assignment.lead_assignment_run,
    "routing_backtest_summary": maintenance.routing_backtest_summary,
    "incremental_overall_stats": streamed_statistics.incremental_overall_stats,
    "recency_weighted_stats": streamed_statistics.recency_weighted_stats,
    "conversion_propensity_model": learning.conversion_propensity_model,
    "learn_score_weights": learning.learn_score_weights,
    "ranking_policy_value": learning.ranking_policy_value,
    "matured_conversion_rates": standing.matured_conversion_rates,
    "learned_default_scores": standing.learned_default_scores,
    "agent_upsell_index": standing.agent_upsell_index,
    "agent_conversion_changes": standing.agent_conversion_changes,
}

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, when there is one."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None
