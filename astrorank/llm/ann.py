"""Approximate nearest neighbours over learned partitions.

A bounded sample of the vectors gives a neighbour graph.  The graph is cut into
parts of nearly equal size that keep neighbours together, and a small softmax
classifier learns to tell from a vector alone which part its neighbours are in.
Every stored vector is indexed under its most probable part.  A query visits its
most probable parts until enough probability is covered, and the vectors found
there are reranked by their exact distance.

How much probability is enough is measured, not guessed: on the sample's own
neighbour lists, the smallest number of parts that reaches ``TARGET_RECALL``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrorank.llm.vectors import BLOCK_ROWS, QUERY_ROWS, pack_by_cell, score_blocks, stacked, usable_vectors
from astrorank.operators.materialize import materialize
from astrorank.sources.tables import table_path

SAMPLE_ROWS = 6000      # vectors the graph and the classifier are fitted on, at most
PARTS = 16
NEIGHBOURS = 10
SLACK = 1.05            # a part may exceed the mean size by a twentieth
TARGET_RECALL = 0.97


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of each row's k nearest other rows."""
    square, out = (x * x).sum(1), []
    for at in range(0, len(x), 512):
        d = square[None, :] - 2 * x[at:at + 512] @ x.T
        d[np.arange(len(d)), np.arange(at, at + len(d))] = np.inf
        out.append(np.argpartition(d, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Label the graph's nodes so that neighbours share a part and no part outgrows the bound.

    Starts from equal cuts along the vectors' main direction; in each round the
    nodes with the most to gain move first to the part most of their neighbours
    are in, as long as that part has room.
    """
    n = len(x)
    room = math.ceil(SLACK * n / parts)
    axis = np.linalg.svd(x - x.mean(0), full_matrices=False)[2][0]
    label = np.empty(n, np.int64)
    label[np.argsort(x @ axis, kind="stable")] = np.arange(n) * parts // n
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), graph.shape[1]), label[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(label, graph.shape[1])), 1)
        gain = votes.max(1) - votes[np.arange(n), label]
        size, moved = np.bincount(label, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            to = int(votes[i].argmax())
            if size[to] < room:
                size[label[i]] -= 1
                size[to] += 1
                label[i] = to
                moved += 1
        if not moved:
            break
    return label


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass(frozen=True)
class Router:
    """A one-layer classifier from a vector to its probable parts, and how many of them a query visits."""

    mean: np.ndarray
    scale: float
    weights: np.ndarray
    probes: int

    @property
    def parts(self) -> int:
        return self.weights.shape[1]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) * self.scale
        return _softmax(np.hstack([z, np.ones((len(z), 1))]) @ self.weights)

    def likely(self, x: np.ndarray, count: int) -> np.ndarray:
        return np.argsort(-self.probabilities(x), axis=1, kind="stable")[:, :count]


def fit_router(x: np.ndarray, parts: int = PARTS, seed: int = 7) -> Router:
    """Cut the sample's neighbour graph, learn to predict the parts, and measure the probes needed."""
    parts = max(1, min(parts, len(x) // (4 * NEIGHBOURS)))
    k = min(NEIGHBOURS, len(x) - 1)
    mean, spread = x.mean(0), float(np.sqrt(((x - x.mean(0)) ** 2).mean()))
    scale = 1 / spread if spread > 0 else 1.0
    if parts == 1:
        return Router(mean, scale, np.zeros((x.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(x, k)
    label = balanced_parts(x, graph, parts)
    goal = np.eye(parts)[label] + np.eye(parts)[label[graph]].mean(1)  # own part and the neighbours' parts
    goal /= 2
    z, rng = np.hstack([(x - mean) * scale, np.ones((len(x), 1))]), np.random.default_rng(seed)
    w, speed = np.zeros((z.shape[1], parts)), 0.5
    for epoch in range(30):
        for rows in np.array_split(rng.permutation(len(z)), max(1, len(z) // 256)):
            w -= speed / (1 + epoch / 5) * z[rows].T @ (_softmax(z[rows] @ w) - goal[rows]) / len(rows)
    order = np.argsort(-_softmax(z @ w), axis=1, kind="stable")
    place = np.argsort(order, axis=1)                      # place[i, p]: when query i would visit part p
    needed = place[np.arange(len(x))[:, None], order[graph, 0]]
    reached = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return Router(mean, scale, w, int(np.searchsorted(reached, TARGET_RECALL) + 1))


def _routed(rows: DataFrame, router: Router, count: int) -> DataFrame:
    """Rows with their ``count`` most probable parts as ``cell``, one row for each."""
    model = rows.sparkSession.sparkContext.broadcast(router)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cells=list(model.value.likely(stacked(batch["vector"]), count)))

    return (rows.mapInPandas(route, "vec_id long, vector array<double>, cells array<long>")
            .select(F.explode("cells").alias("cell"), "vec_id", "vector"))


def _nearest(k: int):
    def scorer(q_ids, q, ids, c, _):
        rough = (q * q).sum(1)[:, None] + (c * c).sum(1)[None, :] - 2 * q @ c.T
        slack = 1e-9 * (1 + np.abs(q).max() ** 2 + np.abs(c).max() ** 2) * q.shape[1]
        take, parts = min(k + 1, len(ids)), []
        limit = np.partition(rough, take - 1, axis=1)[:, take - 1] + slack
        for i, qid in enumerate(q_ids):
            near = np.flatnonzero(rough[i] <= limit[i])
            near = near[ids[near] != qid]
            exact = np.sqrt(((c[near] - q[i]) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            parts.append((np.full(len(best), qid), ids[near][best], exact[best]))
        qs, vs, ds = (np.concatenate(p) for p in zip(*parts))
        return pd.DataFrame({"query_id": qs, "vec_id": vs, "score": ds})
    return scorer


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_alike(queries: DataFrame, candidates: DataFrame, total: int, k: int, sample_rows: int) -> DataFrame:
    """``search`` among the ``total`` candidates of one vector length."""
    sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()
    router = fit_router(stacked(sample["vector"]))
    index = materialize(pack_by_cell(_routed(candidates, router, 1), max(1, math.ceil(total / BLOCK_ROWS))))
    asked = queries.count()

    def visit(asking: DataFrame, parts: int) -> DataFrame:
        tasks = max(1, math.ceil(asked * parts / QUERY_ROWS / 8))
        return _ranked(score_blocks(pack_by_cell(_routed(asking, router, parts), tasks, QUERY_ROWS), index, _nearest(k)), k)

    found, parts = materialize(visit(queries, router.probes)), router.parts
    if router.probes == parts:
        return found
    # A query whose parts hold too few candidates goes on to all parts.
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = materialize(queries.join(served, "vec_id", "left_anti").select("vec_id", "vector"))
    if not short.take(1):
        return found
    return found.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(visit(short, parts))


def search(queries: DataFrame, candidates: DataFrame, k: int = 10, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each query's ``k`` nearest candidates found, by Euclidean distance: ``(query_id, rank, vec_id, score)``.

    Both inputs hold ``(vec_id, vector)`` with complete vectors.  Vectors are
    compared with those of their own length.  For each length with more than ``sample_rows``
    candidates, and for the most common one, a router is fitted on at most so many of them and all are
    indexed; the other lengths are searched exactly.  A query gets fewer than ``k`` rows only if there are
    fewer candidates of its length.  It never finds its own id, equal distances go to the smaller
    id, and repeated vectors are all found.  Empty inputs give an empty result.
    """
    length = F.size("vector")
    counts = {r.n: r["count"] for r in candidates.groupBy(length.alias("n")).count().orderBy(F.desc("count"), "n").collect()}
    if not counts:
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    routed = [n for i, (n, rows) in enumerate(counts.items()) if i == 0 or rows > sample_rows]
    found = [_search_alike(queries.where(length == n), candidates.where(length == n), counts[n], k, sample_rows) for n in routed]
    if rest := sum(rows for n, rows in counts.items() if n not in routed):
        tasks = max(1, math.ceil(rest / BLOCK_ROWS))
        few = [pack_by_cell(rows.where(~length.isin(routed)).select(F.lit(0).cast("long").alias("cell"), "vec_id", "vector"), tasks, size)
               for rows, size in ((queries, QUERY_ROWS), (candidates, BLOCK_ROWS))]
        found.append(_ranked(score_blocks(*few, _nearest(k)), k))
    return reduce(DataFrame.unionByName, found)


def nearest_embeddings(spark: SparkSession, base: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ten nearest stored embeddings of every 100th embedding."""
    rows = usable_vectors(spark.read.parquet(table_path(base, "embeddings")), allow_zero=False)
    return search(rows.where(F.col("vec_id") % every == 0), rows, k)
