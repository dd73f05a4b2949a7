"""Vectors packed into blocks, and block-against-block scoring.

Searches compare a stated set of query vectors with all candidate vectors.
Row pairs would cost one row each, so rows travel packed: a block holds up to a
few thousand vectors of one *cell* as two binary columns.  Query blocks meet the
candidate blocks of their cell in an equi-join, a task scores one pair of blocks
with one matrix product, and only each query's best few candidates leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 512

PACKED = "cell long, dim int, ids binary, data binary"
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   allow_zero: bool = True) -> DataFrame:
    """``(vec_id, vector)`` of the rows whose vector is complete: no null, NaN or infinite component, not empty."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    keep = F.col(id_col).isNotNull() & v.isNotNull() & (F.size(v) > 0) & finite
    if not allow_zero:
        keep = keep & F.exists(v, lambda x: x != 0)
    return df.where(keep).select(F.col(id_col).cast("long").alias("vec_id"), v.alias("vector"))


def stacked(vectors: pd.Series) -> np.ndarray:
    """A column of equally long vectors as one matrix."""
    return np.stack([np.asarray(x, dtype=np.float64) for x in vectors])


def pack(df: DataFrame, rows: int) -> DataFrame:
    """Rows ``(cell, vec_id, vector)`` as blocks of at most ``rows`` vectors of one cell and dimension.

    Partitions must hold their rows sorted by cell; a task buffers one block at a time.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, data = None, [], []

        def block() -> pd.DataFrame:
            return pd.DataFrame({"cell": [key[0]], "dim": [key[1]], "ids": [np.concatenate(ids).tobytes()],
                                 "data": [np.concatenate(data).tobytes()]})

        for batch in batches:
            batch = batch.assign(dim=batch["vector"].map(len))
            for k, part in batch.groupby(["cell", "dim"], sort=False):
                for at in range(0, len(part), rows):
                    piece = part.iloc[at:at + rows]
                    if ids and (k != key or sum(map(len, ids)) + len(piece) > rows):
                        yield block()
                        ids, data = [], []
                    key = k
                    ids.append(piece["vec_id"].to_numpy(np.int64))
                    data.append(stacked(piece["vector"]))
        if ids:
            yield block()

    return df.select("cell", "vec_id", "vector").mapInPandas(blocks, PACKED)


def pack_by_cell(df: DataFrame, partitions: int, rows: int = BLOCK_ROWS) -> DataFrame:
    """``pack`` after bringing the rows of a cell together.

    A cell is dealt over several tasks by the row id, so a cell that holds a
    third of all rows does not become one task.
    """
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, partitions // 16)))
    dealt = df.withColumn("_spread", spread).repartition(partitions, "cell", "_spread")
    return pack(dealt.sortWithinPartitions("cell", F.size("vector")), rows)


def unpacked(ids: bytes, data: bytes, dim: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(data, np.float64).reshape(-1, dim)


Scorer = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, "np.ndarray | None"], pd.DataFrame]


def score_blocks(queries: DataFrame, candidates: DataFrame, scorer: Scorer) -> DataFrame:
    """Every query block against every candidate block of its cell and dimension.

    ``scorer(query_ids, query_matrix, ids, matrix, cutoffs)`` returns rows of
    ``FOUND``.  ``cutoffs`` comes from the optional binary column of that name
    on the query side: one double for each query.

    The sides are joined by a shuffle: copies of the queries for all cells can outgrow
    the driver, through which a broadcast table passes.
    """
    extra = [F.col("cutoffs")] if "cutoffs" in queries.columns else [F.lit(None).cast("binary").alias("cutoffs")]
    left = queries.select("cell", "dim", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), *extra)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                q_ids, q = unpacked(row.q_ids, row.q_data, row.dim)
                ids, c = unpacked(row.ids, row.data, row.dim)
                cut = np.frombuffer(row.cutoffs, np.float64) if row.cutoffs is not None else None
                yield scorer(q_ids, q, ids, c, cut)

    return candidates.join(left.hint("merge"), ["cell", "dim"]).mapInPandas(scored, FOUND)
