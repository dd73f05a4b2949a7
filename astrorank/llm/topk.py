"""Exact top-k search by inner product, with a three-phase uniform threshold.

The components are cut into ``SLICES`` groups; a *node* is one slice of one
block of candidates and knows only partial scores.

1. Every node lists its best k partial scores for each query.  The whole scores
   of the listed vectors give each query a safe cutoff: its k-th best so far.
2. The cutoff goes back to all nodes.  A vector whose score reaches it must
   reach ``cutoff / SLICES`` in at least one slice, so each node collects just
   the entries that do.
3. The whole scores of the collected entries are worked out, and the best k stay.

No vector that belongs in the result can fall below both tests, so the result
is exact for any data, negative scores included.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrorank.llm.vectors import BLOCK_ROWS, QUERY_ROWS, pack, score_blocks, usable_vectors
from astrorank.operators.materialize import materialize
from astrorank.sources.tables import table_path

SLICES = 2
LANES = 32      # groups of candidate blocks; every query is sent once to each
EXACT_DOUBLE = 2.0 ** 53


def _product(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of integer-valued rows: by doubles where these are exact, else by 64-bit integers."""
    if q.size and c.size and np.abs(q).max() * np.abs(c).max() * q.shape[1] >= EXACT_DOUBLE:
        return q.astype(np.int64) @ c.astype(np.int64).T
    return q @ c.T


def _slices(dim: int) -> list[slice]:
    edges = np.linspace(0, dim, min(SLICES, dim) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _best(query_id: int, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple:
    """The k best of one query in this block: highest score, then smallest id."""
    order = np.lexsort((ids, -scores))[:k]
    return np.full(len(order), query_id), ids[order], scores[order]


def _rows(parts: list[tuple]) -> pd.DataFrame:
    if not parts:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    q, v, s = (np.concatenate(x) for x in zip(*parts))
    return pd.DataFrame({"query_id": q, "vec_id": v, "score": s.astype(np.float64)})


def _local_lists(k: int):
    """Phase 1: whole scores of the vectors that lead some slice of this block."""
    def scorer(q_ids, q, ids, c, _):
        partial = [_product(q[:, s], c[:, s]) for s in _slices(q.shape[1])]
        total, parts, take = sum(partial), [], min(k + 1, len(ids))
        leaders = np.concatenate([np.argpartition(-p, take - 1, axis=1)[:, :take] for p in partial], axis=1)
        for i, qid in enumerate(q_ids):
            lead = np.unique(leaders[i])
            lead = lead[ids[lead] != qid]
            parts.append(_best(qid, ids[lead], total[i, lead], k))
        return _rows(parts)
    return scorer


def _above_cutoff(k: int):
    """Phases 2 and 3: entries at or above the uniform threshold in some slice, scored whole."""
    def scorer(q_ids, q, ids, c, cutoffs):
        cuts = _slices(q.shape[1])
        partial = [_product(q[:, s], c[:, s]) for s in cuts]
        enough = np.logical_or.reduce([p >= cutoffs[:, None] / len(cuts) for p in partial])
        total, parts = sum(partial), []
        for i, qid in enumerate(q_ids):
            hit = np.flatnonzero(enough[i])
            hit = hit[(total[i, hit] >= cutoffs[i]) & (ids[hit] != qid)]
            parts.append(_best(qid, ids[hit], total[i, hit], k))
        return _rows(parts)
    return scorer


def _with_cutoffs(queries: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Query rows with their cutoff appended to the vector, to be split off again after packing."""
    joined = queries.join(cutoffs, queries["vec_id"] == cutoffs["query_id"], "left")
    value = F.coalesce(F.col("cutoff"), F.lit(float("-inf")))
    return joined.select("cell", "vec_id", F.concat("vector", F.array(value)).alias("vector"))


def _split_cutoffs(blocks: DataFrame) -> DataFrame:
    def split(batches):
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                m = np.frombuffer(r.data, np.float64).reshape(-1, r.dim)
                rows.append((r.cell, r.dim - 1, r.ids, m[:, :-1].tobytes(), m[:, -1].tobytes()))
            yield pd.DataFrame(rows, columns=["cell", "dim", "ids", "data", "cutoffs"])
    return blocks.mapInPandas(split, "cell long, dim int, ids binary, data binary, cutoffs binary")


def top_k_inner_product(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` candidates of highest inner product: ``(query_id, rank, vec_id, score)``.

    Both inputs hold ``(vec_id, vector)`` with integer-valued components whose
    products fit a long.  A query never finds its own id.  Equal scores go to
    the smaller id; a query with fewer candidates gets all of them.  Only
    vectors of equal length are compared; empty inputs give an empty result.
    """
    spark = candidates.sparkSession
    blocks = materialize(pack(candidates.withColumn("cell", F.lit(0)).coalesce(
        max(1, math.ceil(candidates.count() / BLOCK_ROWS))), BLOCK_ROWS)
        .withColumn("cell", F.monotonically_increasing_id()))
    # So the copies of the queries that are sent don't multiply with the blocks.
    numbers = blocks.agg(F.sort_array(F.collect_list("cell")).alias("cells")).select("cells").scalar()
    blocks = blocks.withColumn("cell", ((F.array_position(numbers, F.col("cell")) - 1) % LANES).cast("long"))
    wanted = materialize(queries.select(F.lit(0).cast("long").alias("cell"), "vec_id", "vector"))
    groups = max(1, math.ceil(wanted.count() / QUERY_ROWS))

    def everywhere(packed: DataFrame) -> DataFrame:
        # Each block of queries meets every block of candidates: a stated query set against all rows.
        lanes = F.when(F.size(numbers) > 0, F.sequence(F.lit(0).cast("long"), F.least(F.size(numbers), F.lit(LANES)).cast("long") - 1))
        return packed.drop("cell").withColumn("cell", F.explode(lanes))

    first = score_blocks(everywhere(pack(wanted.repartition(groups), QUERY_ROWS)), blocks, _local_lists(k))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (first.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k)
               .select("query_id", F.col("score").alias("cutoff")))
    cut = _split_cutoffs(pack(_with_cutoffs(wanted, materialize(cutoffs)).repartition(groups), QUERY_ROWS))
    found = score_blocks(everywhere(cut), blocks, _above_cutoff(k))
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))


def nearest_by_quantised_product(spark: SparkSession, base: str, every: int = 50, k: int = 5) -> DataFrame:
    """The five strongest matches, by inner product of ``floor(256 * x)``, of every 50th stored embedding."""
    rows = usable_vectors(spark.read.parquet(table_path(base, "embeddings")))
    whole = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return top_k_inner_product(whole.where(F.col("vec_id") % every == 0), whole, k)
