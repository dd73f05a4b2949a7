"""Exact similarity join of documents on their sets of word shingles.

Two sets of similar size whose Jaccard similarity reaches the threshold differ
in few elements, at most ``H``.  For each band of set sizes, a hash deals every
possible shingle to one of ``m`` segments.  If each segment is allowed ``v``
errors less one and the ``v`` add up to more than ``H``, two similar sets must
agree within the allowance of some segment.  ``v`` is 1 (the two subsets are
equal) or 2 (they also match when one is the other less one element, for which
both are indexed with all their one-element deletions).  ``allocation`` picks the
mix that costs least for the band: signatures to send against chance matches to check.

Documents that share a signature are compared exactly, in blocks of bounded
size.  Only links that join blocks' groups leave a task, never all pairs.

Signatures and shingles outweigh the texts.  They are sent in several passes, each
with its share of all signatures or blocks, so that only one share is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrorank.llm.components import components
from astrorank.llm.texthash import mix, shingle_sets
from astrorank.operators.broadcast import MAX_BROADCAST_ROWS, broadcast_if_small
from astrorank.operators.materialize import leaves_only_result, materialize
from astrorank.sources.tables import table_path

CHANCE = 1e-4          # how likely an unrelated set agrees on one more shingle of a segment
CHECK_COST = 4         # what checking one chance match costs, in signatures
LEVELS = 3             # fresh partitions tried for sets with too many empty segments
BLOCK_DOCS = 512       # documents of half a block
BLOCK_SHINGLES = 500_000
COLUMNS = 4096
SIGNATURE_PASSES = 3   # each works out all signatures again
PASS_DOCS = 50_000     # fewer documents than this for a pass are not worth it
MAX_KEYS = 4_000_000   # ids that are broadcast, so that whole texts need not be shuffled


@lru_cache(maxsize=None)
def band_starts(percent: int) -> tuple[int, ...]:
    """Smallest set size of each band.  A similar pair lies in one band or in two neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 10_000 // percent ** 2)))
    return tuple(starts)


@lru_cache(maxsize=None)
def allocation(percent: int, band: int, sets: int) -> tuple[int, int, int]:
    """``(segments, wide, spare)`` of a band: wide segments take one error; spare ones make up for empty ones."""
    low, top = band_starts(percent)[band], band_starts(percent)[band + 1] - 1
    errors = (100 - percent) * (top + top * 100 // percent) // (100 + percent)
    best = None
    for wide in sorted({0, (errors + 3) // 4, (errors + 1) // 2} if errors else {0}):
        # Enough spare segments for the empty ones that a set of this size can expect, as far as that settles.
        for spare in range(errors + 2):
            m = errors + 1 + spare - wide
            empty = m * math.exp(low * math.log1p(-1 / m)) if m > 1 else 0.0
            if empty + 3 * math.sqrt(empty) <= spare + 0.2:
                break
        size = low / m
        cost = m + wide * size + CHECK_COST * sets * (
            (m - wide) * CHANCE ** max(1, size) + wide * size * CHANCE ** max(1, size - 1))
        if best is None or cost < best[0]:
            best = cost, (m, wide, spare)
    return best[1] if best else (errors + 1, 0, 0)


def signatures(shingles: np.ndarray, percent: int, sets: int) -> np.ndarray:
    """The signatures under which a set meets every set at least ``percent`` per cent similar."""
    n, starts = len(shingles), band_starts(percent)
    if n == 0:
        return np.empty(0, np.int64)
    own = int(np.searchsorted(starts, n, side="right")) - 1
    out = []
    for band in {own, own - 1 if own and n * percent <= 100 * (starts[own] - 1) else own}:
        m, wide, spare = allocation(percent, band, sets)
        for level in range(LEVELS + 1):
            salt = mix(np.array([band * 8 + level + 1], np.uint64))
            segment = ((mix(shingles ^ salt) >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)).astype(np.int64)
            size = np.bincount(segment, minlength=m)
            total = np.zeros(m, np.uint64)
            np.add.at(total, segment, shingles)
            place = mix(salt + np.arange(m, dtype=np.uint64))
            full = size > 0
            out.append(mix(total[full] ^ place[full]))
            if wide:
                inner = (segment < wide) & (size[segment] > 1)
                at = segment[inner]
                out.append(mix((total[at] - shingles[inner]) ^ place[at]))
            lost = int((~full).sum() + (~full[:wide]).sum() + (size[:wide] == 1).sum())
            if lost <= spare:
                break
        else:
            out.append(mix(salt + np.uint64(m + 1)))  # such sets all meet one another
    return np.unique(np.concatenate(out)).view(np.int64)


def _linked(sizes: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """For a block of sets, the smallest row number each is linked with, directly or through others."""
    n = len(sizes)
    _, column, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = seen[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        part = np.zeros((n, COLUMNS), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    link = 100 * common >= percent * union
    np.fill_diagonal(link, True)
    label = np.arange(n)
    while True:
        lower = np.where(link, label[None, :], n).min(1)
        if (lower == label).all():
            return label
        label = lower[lower]


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches sorted by key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        k = batch[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((k[1:] != k[:-1]).any(1)) + 1), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and (held[-1][keys].to_numpy()[-1] != k[a]).any():
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[a:b])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def _shingled(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows in small groups, with the shingle set of each row's text."""
    for batch in batches:
        for at in range(0, len(batch), 512):
            rows = batch.iloc[at:at + 512]
            yield rows, shingle_sets(rows["text"].tolist(), width)


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)``: the group of each document under links of similarity.

    Documents link when their sets of ``width``-word shingles are at least
    ``percent`` per cent similar (Jaccard).  ``component_id`` is the smallest
    ``key`` reachable by links.  A null or wordless text has no shingles and
    links with nothing.  Rows without a key come back with a null component;
    an empty table gives an empty result.
    """
    total = docs.count()
    magnitude = 10 ** len(str(total))   # what the allocation knows of the number of sets

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, sets in _shingled(batches, width):
            yield pd.DataFrame({"key": rows["key"], "n": [len(s) for s in sets],
                                "mark": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]})

    passes = max(1, min(SIGNATURE_PASSES, total // PASS_DOCS))

    def sign(turn: int):
        def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows, sets in _shingled(batches, width):
                found = [signatures(s, percent, magnitude) for s in sets]
                yield pd.DataFrame({"key": rows["key"], "signatures": [s[s % passes == turn] for s in found]})
        return share

    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sets = materialize(texts.mapInPandas(describe, "key long, n long, mark long"))

    # Equal sets are one node: the document with the smallest key stands for all of them.
    nodes = materialize(sets.where((F.col("n") > 0) & F.col("key").isNotNull())
                        .groupBy("n", "mark").agg(F.min("key").alias("node")))
    copies = materialize(sets.where(F.col("n") > 0).select("key").join(nodes.select(F.col("node").alias("key")), "key", "left_anti").distinct())
    distinct = texts.where(F.col("key").isNotNull()).join(broadcast_if_small(copies, MAX_KEYS), "key", "left_anti")
    first = Window.partitionBy("signature").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def met(turn: int) -> DataFrame:
        # Signatures are worked out where they are sent from, and never stored.
        indexed = distinct.mapInPandas(sign(turn), "key long, signatures array<long>").select("key", F.explode("signatures").alias("signature"))
        return materialize(indexed.select("key", F.first("key").over(first).alias("pivot"))
                           .where(F.col("pivot") < F.col("key")).distinct())

    meetings = reduce(DataFrame.unionAll, map(met, range(passes)))
    meetings = materialize(meetings.distinct()) if passes > 1 else meetings
    links = _compare(texts, meetings, percent, width)
    groups = components(links).withColumnRenamed("node", "key")
    labelled = nodes.withColumnRenamed("node", "key").join(groups, "key", "left").select(
        "n", "mark", F.coalesce("component", "key").alias("component"))
    return sets.select("key", "n", "mark").join(labelled, ["n", "mark"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component_id"))


@leaves_only_result
def _compare(texts: DataFrame, meetings: DataFrame, percent: int, width: int) -> DataFrame:
    """Links ``(a, b)`` that connect what is similar among the documents that meet at the same pivot."""
    members = meetings.union(meetings.select("pivot", "pivot").distinct())

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, sets in _shingled(batches, width):
            yield pd.DataFrame({"key": rows["key"], "n": [len(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    wanted = broadcast_if_small(members.select("key").distinct(), MAX_KEYS)
    sets = materialize(texts.join(wanted, "key", "left_semi").mapInPandas(shingled, "key long, n long, shingles binary"))
    sizes = members.join(sets.select("key", "n"), "key").groupBy("pivot").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("chunks"))
    # A large group is cut into chunks, and every two chunks meet in a block of their own.
    chunk = F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int")
    dealt = materialize(members.join(sizes, "pivot").withColumn("own", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("key", "pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _groups(batches, ["pivot", "i", "j"]):
            keys = block["key"].to_numpy()
            label = _linked(block["n"].to_numpy(), np.frombuffer(b"".join(block["shingles"]), np.uint64), percent)
            joined = np.flatnonzero(label != np.arange(len(keys)))
            yield pd.DataFrame({"a": keys[joined], "b": keys[label[joined]]})

    # Each pass has a list of meetings small enough to broadcast, so the shingles are sent only once, to their blocks.
    passes = math.ceil(dealt.count() / (MAX_BROADCAST_ROWS // 2)) or 1
    turn = F.pmod(F.xxhash64("pivot", "i", "j"), F.lit(passes))

    def linked(number: int) -> DataFrame:
        blocks = sets.join(broadcast_if_small(dealt.where(turn == number)), "key").repartition("pivot", "i", "j")
        return materialize(blocks.sortWithinPartitions("pivot", "i", "j").select("pivot", "i", "j", "key", "n", "shingles")
                           .mapInPandas(compare, "a long, b long"))

    return reduce(DataFrame.unionAll, map(linked, range(passes)))


def linked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 per cent alike."""
    return similar_documents(spark.read.parquet(table_path(base, "documents")), percent=90, width=3)
