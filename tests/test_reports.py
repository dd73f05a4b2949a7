"""Reports on the model and its published statistics, learning jobs, and the plans of the statistics jobs."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from astrorank.model import RANKING_COLUMNS
from astrorank.operators.audits import approx_distinct_customers
from astrorank.operators import ranking
from astrorank.operators.ranking import lead_context_requests
from astrorank.plans import learning, maintenance, routing, statistics
from astrorank.session import warehouse_path
from astrorank.sources.schemas import CONTEXT_COLUMNS
from astrorank.sources.tables import read_leads
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_statistics_read_only_the_columns_of_their_keys(spark, base):
    plan = plan_of(statistics.communication_stats(spark, base))
    assert "Destination" not in plan and "LaunchLocation" not in plan


@pytest.mark.parametrize("job", [statistics.destination_score, statistics.baseline_score])
def test_scores_do_not_read_the_history_again_for_their_maxima(spark, base, job):
    assert "assignment_history" not in plan_of(job(spark, base))


def test_ties_are_all_agents_with_the_best_final_score(spark, base):
    tied = routing.best_agent_per_context_with_ties(spark, base).toPandas()
    ranked = routing.rank_contexts(spark, base).toPandas()
    key = lambda frame: frame[CONTEXT_COLUMNS].astype(object).where(frame[CONTEXT_COLUMNS].notna(), None).apply(tuple, axis=1)
    best = ranked[ranked.AgentRank == 1].set_index(key(ranked[ranked.AgentRank == 1])).FinalScore
    want = ranked[ranked.FinalScore.values == best.loc[list(key(ranked))].values]
    assert_same_rows(tied[[*CONTEXT_COLUMNS, "AgentID", "AgentRank", "FinalScore"]],
                     want[[*CONTEXT_COLUMNS, "AgentID", "AgentRank", "FinalScore"]])
    sizes = tied.groupby(key(tied)).agg(n=("AgentID", "size"), said=("TiedAgents", "max"), last=("AgentRank", "max"))
    assert (sizes.n == sizes.said).all() and (sizes.n == sizes["last"]).all()


def test_published_statistics_rank_like_the_history(spark, base):
    maintenance.publish_scoring_views(spark, base)
    ranked = routing.rank_agents_for_lead(spark, base, published=True)
    assert "assignment_history" not in plan_of(ranked)
    assert_same_rows(ranked.toPandas(), routing.rank_agents_for_lead(spark, base).toPandas(), RANKING_COLUMNS)
    assert spark.table("agent_destination_stats").count() == statistics.destination_stats(spark, base).count()


def test_statistics_changes_mirror_each_other(spark, base):
    changes = maintenance.stats_snapshot_diff(spark, base).toPandas()
    before = maintenance.publish_scoring_views(spark, base)
    after = maintenance.refresh_stats_snapshot(spark, base)
    assert maintenance.stats_changes(before, before).count() == 0
    back = maintenance.stats_changes(after, before).toPandas()
    swap = {c: c.replace("Before", "_").replace("After", "Before").replace("_", "After") for c in back.columns}
    assert len(changes) > 0
    assert_same_rows(back.rename(columns=swap)[list(changes.columns)], changes)


def test_every_backtested_assignment_falls_in_one_tenth(spark, base):
    tenths = maintenance.conversion_by_model_rank(spark, base).toPandas()
    tests = maintenance.routing_backtest(spark, base).toPandas()
    assert tenths.RankTenth.between(1, 10).all() and tenths.RankTenth.is_unique
    assert tenths.Assignments.sum() == len(tests) and tenths.Confirmed.sum() == tests.IsConfirmed.sum()


def test_a_hot_context_gives_the_same_routes_whether_split_or_broadcast(spark, base):
    book, leads = routing.score_book(spark, base), routing.distinct_leads(read_leads(spark, base))
    routes = routing.top_routes(book, leads, 2)
    split = routing.top_routes(book, leads, 2, max_broadcast=0)
    assert_same_rows(split.toPandas(), routes.toPandas(), routes.columns)
    ranked = lead_context_requests(leads).select(F.lit("k").alias("ContextKey"), F.monotonically_increasing_id().alias("r"))
    hot = leads.select("LeadID", F.lit("k").alias("ContextKey"))
    expanded = routing.expand_to_leads(hot, ranked, 1, rows_per_split=10)
    assert expanded.distinct().count() == expanded.count() == hot.count() * ranked.count()


def test_distinct_customers_count_an_empty_name(spark):
    rows = [(1, ""), (1, "a"), (1, "A"), (1, None), (2, None), (None, "a")]
    got = approx_distinct_customers(spark.createDataFrame(rows, "AgentID long, CustomerName string")).collect()
    assert {r.AgentID: r.EstimatedCustomers for r in got} == pytest.approx({1: 3, 2: 0, None: 1}, rel=0.01)


def test_learned_weights_are_usable(spark, base):
    weights = {r[0]: r[1] for r in learning.learn_score_weights(spark, base).collect()}
    shares = [v for k, v in weights.items() if k.startswith("Weight")]
    assert min(shares) >= 0 and sum(shares) == pytest.approx(1)


def test_each_held_out_assignment_has_one_probability(spark, base):
    rows = learning.conversion_propensity_model(spark, base).toPandas()
    assert len(rows) and rows.AssignmentID.is_unique and rows.Probability.between(0, 1).all()


def test_a_backtest_stores_no_row_for_each_context_and_agent(spark, base):
    def stored():
        folder = Path(warehouse_path(spark, "materialized").removeprefix("file:"))
        return set(folder.iterdir()) if folder.exists() else set()

    before = stored()
    tested = maintenance.routing_backtest(spark, base)
    assert not any("AgentRank" in spark.read.parquet(str(table)).columns for table in stored() - before)
    top = tested.where("ActualRank = 1")
    assert top.where("AgentID = TopAgentID").count() == top.count()


def test_best_agents_are_those_ranked_first_whatever_the_blocks(spark, base, monkeypatch):
    monkeypatch.setattr(ranking, "AGENTS_PER_BLOCK", 7, raising=False)
    # Made-up default for a value that some agents have no history with.
    learned = spark.createDataFrame([("Destination", "Mars", 90.0)], "Dimension string, Value string, DefaultScore double")
    contexts = lead_context_requests(read_leads(spark, base))
    for defaults in (None, learned):
        book = routing.score_book(spark, base, defaults=defaults)
        first = ranking.rank_requests(contexts, contexts.columns, book, top_k=1).select(*contexts.columns, "AgentID", "FinalScore")
        best = ranking.best_agents(contexts, contexts.columns, book)
        # No row for each context and agent.
        assert ["explode(arrays_zip" in plan_of(df) for df in (first, best)] == [True, False]
        assert_same_rows(best.toPandas(), first.toPandas())


def test_ranks_of_some_agents_are_those_of_the_whole_ranking(spark, base, monkeypatch):
    monkeypatch.setattr(ranking, "AGENTS_PER_BLOCK", 7)
    monkeypatch.setattr(ranking, "ASKED_PER_ROW", 10)
    book = routing.score_book(spark, base)
    contexts = lead_context_requests(read_leads(spark, base).limit(40)).withColumn("id", F.monotonically_increasing_id())
    ranked = ranking.rank_requests(contexts, ["id"], book).join(book.numbered_agents().select("AgentID", "AgentIndex"), "AgentID")
    asked = ranked.where("AgentIndex % 3 = 0").select("id", "AgentIndex", F.col("AgentRank").alias("Rank"))
    found = ranking.ranks_of(asked.union(asked), contexts, "id", book)
    assert "explode(arrays_zip" not in plan_of(found)       # no row for each context and agent
    assert_same_rows(found.toPandas(), asked.toPandas())
