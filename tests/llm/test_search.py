"""Vector searches against brute force."""

import numpy as np
import pytest

from astrorank.llm import ann, topk
from astrorank.llm.vectors import pack, score_blocks, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def frame(spark, x, extra=()):
    rows = [(i, [float(v) for v in row], 0) for i, row in enumerate(x)]
    return spark.createDataFrame(rows + list(extra), SCHEMA)


# Made up for the test: vectors that take no part in a search.
ODD = [(9001, None, 1), (9002, [], 1), (9003, [float("nan")] * 8, 1), (9004, [None] * 8, 1), (9005, [float("inf")] * 8, None)]


def test_copies_of_the_queries_are_never_broadcast(spark):
    blocks = pack(usable_vectors(frame(spark, np.eye(3))).selectExpr("0 AS cell", "vec_id", "vector"), 8)
    plan = score_blocks(blocks, blocks, None)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_queries_meet_all_blocks_of_a_lane(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    monkeypatch.setattr(topk, "LANES", 3)
    x = np.random.default_rng(5).integers(-5, 6, (200, 8))
    rows = usable_vectors(frame(spark, x)).repartition(13)
    got = topk.top_k_inner_product(rows.where("vec_id % 20 = 0"), rows, 5).collect()
    assert len(got) == 50
    for r in got:
        score = x @ x[r.query_id]
        assert r.vec_id == [i for i in np.lexsort((np.arange(200), -score)) if i != r.query_id][r["rank"] - 1]


def test_top_k_matches_brute_force_with_ties_and_negative_scores(spark):
    x = np.random.default_rng(3).integers(-5, 6, (400, 8))
    x[100:160] = x[7]
    rows = usable_vectors(frame(spark, x, ODD))
    got = topk.top_k_inner_product(rows.where("vec_id % 20 = 0"), rows, 5).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 400, 20))
    for q, ranks in found.items():
        score = x @ x[q]
        order = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        assert [ranks[r + 1] for r in range(5)] == [(i, score[i]) for i in order]


def test_searches_on_few_and_no_rows(spark):
    few = usable_vectors(frame(spark, np.eye(3)))
    assert topk.top_k_inner_product(few, few, 5).count() == 6
    nearest = ann.search(few, few, 10).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in nearest] == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
    assert nearest[0].score == pytest.approx(2 ** 0.5)
    none = few.limit(0)
    assert topk.top_k_inner_product(none, none, 5).count() == 0
    assert ann.search(none, none, 5).count() == 0


def test_learned_partitions_reach_the_recall_asked_for(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(20, 16))[rng.integers(0, 20, 1500)]
    x[1000:1100] = x[3]
    x = x.astype(np.float32).astype(float)
    rows = usable_vectors(frame(spark, x), allow_zero=False)
    hits = total = 0
    found = {}
    for r in ann.search(rows.where("vec_id % 30 = 0"), rows, 10).collect():
        found.setdefault(r.query_id, []).append(r)
    for q, got in found.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(len(x)), d)) if i != q][:10]
        hits += len({r.vec_id for r in got} & set(best))
        total += 10
        assert all(r.score == pytest.approx(d[r.vec_id]) for r in got)
    assert len(found) == 50 and hits / total >= 0.9


def test_outliers_and_vectors_of_other_lengths_find_all_they_can(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(806, 8)) + 40 * np.eye(8)[rng.integers(0, 8, 806)]
    x[800:] = 1000 + rng.normal(size=(6, 8))       # far from all others, and fewer than ten
    short = rng.normal(size=(5, 3))
    rows = usable_vectors(frame(spark, x, [(5000 + i, [float(v) for v in row], 0) for i, row in enumerate(short)]), allow_zero=False)
    got = {}
    for r in ann.search(rows, rows, 10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    assert all(len(got[i]) == 10 for i in range(806)) and all(sorted(r for r, _ in got[i]) == list(range(1, 11)) for i in range(806))
    for i in range(5):
        nearest = sorted((j for j in range(5) if j != i), key=lambda j: np.sqrt(((short[i] - short[j].astype(np.float32)) ** 2).sum()))
        assert [v for _, v in sorted(got[5000 + i])] == [5000 + j for j in nearest]


def test_parts_are_balanced():
    x = np.random.default_rng(1).normal(size=(900, 6))
    label = ann.balanced_parts(x, ann.neighbour_graph(x, 8), 6)
    assert np.bincount(label, minlength=6).max() <= np.ceil(ann.SLACK * 150)
