"""Language identification by prediction by partial matching.

Each language gets a tree of byte contexts of up to ``ORDER`` bytes with the
counts of what followed.  The tree predicts the next byte from the longest
context it knows; a byte new to that context costs an escape (its probability is
the share of distinct followers) and is predicted from the next shorter context,
down to a uniform guess.  The statistics are frozen after training, so a text's
code length under a language is a plain sum over its bytes, and the language
with the shortest code wins.

Every code length depends only on a byte and the ``ORDER`` bytes before it.  The
lengths of all such windows seen in training are therefore tabulated once, and
scoring a text is a table lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.llm.bytetext import own_positions, pieces, summed, windows
from astrorank.sources.tables import table_path

ORDER = 3
LEAD = b"\n" * ORDER
ROWS_PER_LANGUAGE = 1000    # labelled documents each language's tree is grown from, on average over samples
UNKNOWN = "und"


def _bytes(text: str | None) -> bytes:
    return text.lower().encode("utf-8", "replace") if text else b""


def window_counts(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows of ``ORDER + 1`` bytes in some texts and how often each occurs."""
    found = [(np.empty(0, np.uint32), np.empty(0, np.int64))]
    for data, starts, _ in pieces(texts, LEAD):
        w = windows(data, ORDER + 1, 8)[own_positions(len(data), starts, ORDER)]
        found.append(np.unique(w, return_counts=True))
    keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)


@dataclass(frozen=True)
class ContextTree:
    """One language's counts: for each order, the windows seen and how often, sorted."""

    seen: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray, times: np.ndarray) -> "ContextTree":
        """From the distinct windows of ``ORDER + 1`` bytes and how often each was seen."""
        seen, counts = [], []
        for order in range(ORDER + 1):
            part = keys & np.uint32((1 << 8 * (order + 1)) - 1)
            unique, place = np.unique(part, return_inverse=True)
            seen.append(unique)
            counts.append(np.bincount(place, times))
        return cls(seen, counts)

    @classmethod
    def grow(cls, texts: Iterable[bytes]) -> "ContextTree":
        return cls.of(*window_counts(texts))

    def code_lengths(self, w: np.ndarray) -> np.ndarray:
        """Bits to code the last byte of each window after the bytes before it."""
        bits, open_ = np.zeros(len(w)), np.ones(len(w), bool)
        for order in range(ORDER, -1, -1):
            seen, count = self.seen[order], self.counts[order]
            part = w & np.uint32((1 << 8 * (order + 1)) - 1)
            contexts, first = np.unique(seen >> np.uint32(8), return_index=True)
            total = np.add.reduceat(count, first)
            distinct = np.diff(np.append(first, len(seen)))
            at = np.minimum(np.searchsorted(contexts, part >> np.uint32(8)), len(contexts) - 1)
            known = open_ & (contexts[at] == part >> np.uint32(8))
            place = np.minimum(np.searchsorted(seen, part), len(seen) - 1)
            hit = known & (seen[place] == part)
            weight = total[at] + distinct[at]
            bits[hit] -= np.log2(count[place[hit]] / weight[hit])
            escaped = known & ~hit
            bits[escaped] -= np.log2(distinct[at[escaped]] / weight[escaped])
            open_ &= ~hit
        bits[open_] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """The trees of all languages and the tabulated code lengths of every window any of them has seen."""

    languages: list[str]
    trees: list[ContextTree]
    keys: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, trees: dict[str, ContextTree]) -> "LanguageModel":
        names = sorted(trees)
        if not names:
            return cls([], [], np.empty(0, np.uint32), np.empty((0, 0), np.float32))
        keys = np.unique(np.concatenate([trees[n].seen[ORDER] for n in names]))
        bits = np.stack([trees[n].code_lengths(keys) for n in names], axis=1).astype(np.float32)
        return cls(names, [trees[n] for n in names], keys, bits)

    def lengths(self, w: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.keys, w), len(self.keys) - 1)
        out, new = self.bits[place], np.flatnonzero(self.keys[place] != w)
        if len(new):
            unique, back = np.unique(w[new], return_inverse=True)
            out[new] = np.stack([t.code_lengths(unique) for t in self.trees], axis=1)[back]
        return out

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred`` and ``score`` (the winner's posterior probability) for each text."""
        readable = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
        if not self.languages or not readable.any():
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))})
        total = np.zeros((len(texts), len(self.languages)))
        for data, starts, rows in pieces((_bytes(t) if ok else b"" for t, ok in zip(texts, readable)), LEAD):
            bits = self.lengths(windows(data, ORDER + 1, 8))
            bits[~own_positions(len(data), starts, ORDER)] = 0
            total += summed(bits, starts, rows, len(texts))
        best = total.argmin(1)
        behind = np.minimum(total - total.min(1, keepdims=True), 1000)
        score = 1 / np.exp2(-behind).sum(1)
        names = np.array(self.languages, object)[best]
        return pd.DataFrame({"lang_pred": np.where(readable, names, UNKNOWN), "score": np.where(readable, score, 0.0)})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Grow one context tree for each value of ``lang`` from a bounded sample of labelled rows.

    About ``rows_per_language`` documents a language are counted whole, all of them where there are
    fewer.  A hash of ``key`` and text picks them, so the sample doesn't depend on the order of rows.
    Null languages and null texts are left out.  Tasks count the byte windows of
    their own documents; only counts are sent on, never texts.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(key).alias("key"), F.col(text).alias("text")).where("lang is not null")
    shares = {r["lang"]: min(1.0, rows_per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel.of({})
    share = F.create_map(*[F.lit(v) for pair in shares.items() for v in pair])[F.col("lang")]
    picked = rows.where((F.length("text") > 0) & (F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) < share * (1 << 30)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                keys, times = window_counts(map(_bytes, texts))
                yield pd.DataFrame({"lang": name, "window": keys.astype(np.int64), "times": times})

    found = (picked.select("lang", "text").mapInPandas(count, "lang string, window long, times long")
             .groupBy("lang", "window").agg(F.sum("times").alias("times")).toArrow().to_pandas())
    return LanguageModel.of({name: ContextTree.of(part["window"].to_numpy().astype(np.uint32), part["times"].to_numpy(np.float64))
                             for name, part in found.groupby("lang")})


def predicted(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct column ``(lang_pred, score)``: the language of each whole text.

    Of languages with equally short codes, the first in the alphabet wins.
    A text that is null or has no letter gets ``und`` and score 0; so does every
    text when nothing was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts)

    # Otherwise a filter on the result would have it worked out a second time.
    return predict.asNondeterministic()(text)


def language_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    A document whose ``crc32(doc_id) % 3`` is 1 is held out from training.
    """
    docs = spark.read.parquet(table_path(base, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted(spark, model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")
