"""An interpolated modified Kneser-Ney model of words, too large for any one machine.

The model predicts each word of a text, and its end, from the two words before.
Every trigram of all training text counts, so the model grows with the text.

No table of the model is stored.  Only what is known of single words is; trigrams
and word pairs are counted where they are needed.  Documents are scored in
``PASSES``, each for the trigrams with certain middle words: a pass counts these in
the training text, and tells every block of documents the counts it asks for, each
n-gram once.  The counts and the questions are dealt out by n-gram, so a frequent
word or phrase costs a task one question for each block and not one for each use,
and the disk holds a single pass at a time.

A document is never judged by a model that has read it, as its own phrases would
look usual.  The training documents are dealt into ``FOLDS`` parts, and each
document is measured by the model of the parts that cannot hold it.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.llm.texthash import mix, word_hashes
from astrorank.operators.materialize import materialize

ORDER = 3
START, END = 1, 2
FOLDS = 2
PASSES = 8
BATCH_CHARS = 1 << 22
# What a row of numbers is about: the documents' positions, or one kind of n-gram.
PLACES, WORD, CONTEXT, PAIR, TRIGRAM = range(5)
DEALT = "part int, kind int, block long, data binary"
ANSWERS = "block long, kind int, part int, data binary"
# Letters of scripts written without spaces count as words of their own.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                      "\U00020000-\U0003ffff]")


def _spaced(text: str) -> bytes:
    data = text.encode("utf-8", "replace")
    # The first byte of every such letter is 0xE0 or more, which few texts have.
    return UNSPACED.sub(r" \g<0> ", text).encode("utf-8", "replace") if np.frombuffer(data, np.uint8).max() >= 0xE0 else data


def _sequences(docs: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(words, ids, places)``: the words of some documents between start and end marks, document after document."""
    sizes = docs["text"].str.len().to_numpy()
    for _, part in docs.groupby(np.cumsum(sizes) // BATCH_CHARS):
        words, counts = word_hashes([_spaced(t) for t in part["text"]])
        lengths = counts + ORDER
        places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        left = np.repeat(lengths, lengths) - places
        out = np.where(left == 1, np.uint64(END), np.uint64(START))
        out[(places >= ORDER - 1) & (left > 1)] = words
        yield out.view(np.int64), np.repeat(part["doc"].to_numpy(), lengths), places


@dataclass(frozen=True)
class WordModel:
    """What is known of single words, the discounts of pairs and trigrams seen once, twice and more often, and the training text."""

    words: DataFrame
    pair_discounts: list[float]
    trigram_discounts: list[float]
    trusted: DataFrame


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each two neighbours."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def _trigrams(docs: pd.DataFrame, turn: int | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """``(first pair, middle word, last word, last pair, trigram, doc)`` for each predicted word; with ``turn``, of that pass only."""
    for words, ids, places in _sequences(docs):
        words = words.view(np.uint64)
        ends = np.flatnonzero(places >= ORDER - 1)
        if turn is not None:
            ends = ends[mix(words[ends - 1]) % np.uint64(PASSES) == turn]
        middle, last = words[ends - 1], words[ends]
        first = _joined(words[ends - 2], middle)
        yield first, middle, last, _joined(middle, last), _joined(first, last), ids[ends]


def _dealt(parts: int, kind: int, block: int, keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Rows of ``DEALT``: ascending keys and their columns, cut into ``parts`` equal ranges of keys."""
    limits = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    rows = np.stack([keys.view(np.int64), *[c.view(np.int64) for c in columns]])
    for part, (start, end) in enumerate(pairwise([0, *np.searchsorted(keys, limits), len(keys)])):
        if start < end:
            yield part, kind, block, rows[:, start:end].tobytes()


def _numbers(data: pd.Series, columns: int, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.empty((columns, 0), kind), *[np.frombuffer(d, kind).reshape(columns, -1) for d in data]], axis=1)


def _frame(rows: Iterator[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(list(rows), columns=[c.split()[0] for c in schema.split(", ")])


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in ascending order, with the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], *[np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values]


def _discounts(sizes: list[int]) -> list[float]:
    """Discounts from how many n-grams occur once, twice, three and four times."""
    n1, n2, n3, n4 = (max(1, n or 0) for n in sizes)
    y = n1 / (n1 + 2 * n2)
    return [min(max(v, 0.1), i + 0.9) for i, v in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]


def _parts(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where(F.length("text") > 0).select("doc", "text")


def train(trusted: DataFrame) -> tuple[WordModel, float]:
    """The model of all rows of ``(doc, text)``, and the bits of an unknown word."""
    parts = _parts(trusted)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, middle, last, pair, trigram, _ in _trigrams(batch):
                _, at, n = np.unique(trigram, return_index=True, return_counts=True)
                at, n = (x[np.argsort(pair[at])] for x in (at, n))
                yield _frame(_dealt(parts, PAIR, -1, pair[at], trigram[at], middle[at], last[at], n), DEALT)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        pair, trigram, middle, last, n = _numbers(group["data"], 5)
        _, at = np.unique(trigram, return_index=True)
        times = _summed(trigram, n)[1]
        # A shorter n-gram counts once for each different word before it.
        _, at2, before = np.unique(pair[at], return_index=True, return_counts=True)
        middle, last = middle[at][at2], last[at][at2]
        ends, seen = np.unique(last, return_counts=True)
        starts, *sums = _summed(middle, before, *[(before == i).astype(np.int64) for i in (1, 2)], (before > 2).astype(np.int64))
        sizes = [[kind, 0, *[(x == i).sum() for i in range(1, 5)], 0] for kind, x in ((PAIR, before), (TRIGRAM, times))]
        none = np.zeros_like
        rows = [np.array(sizes).T, np.stack([none(ends) + WORD, ends, seen, *[none(ends)] * 4]),
                np.stack([none(starts) + WORD, starts, none(starts), *sums])]
        return pd.DataFrame(np.concatenate(rows, axis=1).T, columns=names)

    names = ["kind", "word", "n", "total", "once", "twice", "more"]
    counts = materialize(_texts(trusted).mapInPandas(deal, DEALT).groupBy("part").applyInPandas(
        count, ", ".join(f"{c} long" for c in names)).groupBy("kind", "word").agg(*[F.sum(c).alias(c) for c in names[2:]]))
    sizes = {r.kind: [r.n, r.total, r.once, r.twice] for r in counts.where(F.col("kind") != WORD).collect()}
    pairs, trigrams = (_discounts(sizes.get(kind, [0] * 4)) for kind in (PAIR, TRIGRAM))
    words = counts.where(F.col("kind") == WORD)
    known = words.where("n > 0")
    single = _discounts(list(known.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()))
    discount = F.when(F.col("n") == 1, single[0]).when(F.col("n") == 2, single[1]).otherwise(single[2])
    whole = known.agg(F.sum("n").alias("total"), F.sum(discount).alias("free"), F.count(F.lit(1)).alias("size")).first()
    total = whole["total"] or 1
    unknown = (whole["free"] or 1) / total / (whole["size"] + 1)
    free = F.col("once") * pairs[0] + F.col("twice") * pairs[1] + F.col("more") * pairs[2]
    words = words.select("word", F.when(F.col("n") > 0, (F.col("n") - discount) / total + unknown).otherwise(unknown).alias("p"),
                         F.col("total").cast("double").alias("total"), free.cast("double").alias("free"))
    return WordModel(words, pairs, trigrams, trusted), -float(np.log2(unknown))


def _pass(docs: DataFrame, model: WordModel, unknown: float, turn: int) -> DataFrame:
    """``(doc, bits, n)``: the bits of the words predicted in one pass, and their number."""
    parts = _parts(docs)
    pair_discounts, trigram_discounts = (np.array([0, *d]) for d in (model.pair_discounts, model.trigram_discounts))

    def teach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, _, _, pair, trigram, _ in _trigrams(batch, turn):
                trigram, at, n = np.unique(trigram, return_index=True, return_counts=True)
                yield _frame(_dealt(parts, TRIGRAM, -1, trigram, n), DEALT)
                for kind, keys in ((CONTEXT, first[at]), (PAIR, pair[at])):
                    order = np.argsort(keys)
                    yield _frame(_dealt(parts, kind, -1, keys[order], trigram[order], n[order]), DEALT)

    def tell_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["word"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            yield _frame(_dealt(parts, WORD, -1, keys[order], *[batch[c].to_numpy()[order] for c in ("p", "total", "free")]), DEALT)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, middle, last, pair, trigram, ids in _trigrams(batch, turn):
                if not len(ids):
                    continue
                words, places = np.unique(np.append(middle, last), return_inverse=True)
                found = [*np.split(places, 2)]
                yield _frame(_dealt(parts, WORD, block, words), DEALT)
                for kind, keys in ((CONTEXT, first), (PAIR, pair), (TRIGRAM, trigram)):
                    keys, places = np.unique(keys, return_inverse=True)
                    found.append(places)
                    yield _frame(_dealt(parts, kind, block, keys), DEALT)
                starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
                sizes = np.diff(np.append(starts, len(ids)))
                found = [x.astype(np.min_scalar_type(x.max())) for x in found]
                yield _frame([(block % parts, PLACES, block, pickle.dumps((ids[starts], sizes, found)))], DEALT)
                block += 1

    def known(kind: int, data: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Ascending keys, and what the model has on each."""
        if kind == WORD:
            rows = _numbers(data, 4)
            order = np.argsort(rows[0].view(np.uint64))
            return rows[0].view(np.uint64)[order], rows[1:, order].view(np.float64)
        if kind == TRIGRAM:
            keys, n = _numbers(data, 2)
            keys, n = _summed(keys.view(np.uint64), n)
            return keys, n[None].astype(float)
        keys, trigrams, n = _numbers(data, 3)
        _, at = np.unique(trigrams.view(np.uint64), return_index=True)
        n, keys = _summed(trigrams.view(np.uint64), n)[1], keys.view(np.uint64)[at]
        if kind == PAIR:
            keys, n = _summed(keys, np.ones(len(keys)))
            return keys, n[None]
        keys, total, free = _summed(keys, n.astype(float), trigram_discounts[np.minimum(n, 3)])
        return keys, np.stack([total, free])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        out = [(r.block, PLACES, r.part, r.data) for r in group[group["kind"] == PLACES].itertuples()]
        for kind in (WORD, CONTEXT, PAIR, TRIGRAM):
            rows = group[group["kind"] == kind]
            keys, values = known(kind, rows.loc[rows["block"] < 0, "data"])
            keys, values = np.append(keys, np.uint64(0)), np.append(values, np.zeros((len(values), 1)), axis=1)
            for r in rows[rows["block"] >= 0].itertuples():
                asked = np.frombuffer(r.data, np.uint64)
                at = np.searchsorted(keys[:-1], asked)
                out.append((r.block, kind, r.part, np.where(keys[at] == asked, values[:, at], 0).tobytes()))
        return _frame(out, ANSWERS)

    def score(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        data = {kind: rows["data"] for kind, rows in group.groupby("kind")}
        ids, sizes, (middle, last, first, pair, trigram) = pickle.loads(data[PLACES].iloc[0])
        words, contexts = _numbers(data[WORD], 3, np.float64), _numbers(data[CONTEXT], 2, np.float64)
        pairs, trigrams = (_numbers(data[kind], 1, np.float64)[0] for kind in (PAIR, TRIGRAM))

        def longer(n: np.ndarray, discounts: np.ndarray, total: np.ndarray, free: np.ndarray, p: np.ndarray) -> np.ndarray:
            """The probability by the longer n-gram; by the shorter one's ``p`` alone where its context is unknown."""
            own = n - discounts[np.minimum(n, 3).astype(int)]
            return np.where(total > 0, (own + free * p) / np.maximum(total, 1), p)

        p = np.where(words[0, last] > 0, words[0, last], unknown)
        p = longer(pairs[pair], pair_discounts, *words[1:, middle], p)
        p = longer(trigrams[trigram], trigram_discounts, *contexts[:, first], p)
        return pd.DataFrame({"doc": ids, "bits": np.add.reduceat(-np.log2(p), np.cumsum(sizes) - sizes), "n": sizes})

    rows = [_texts(model.trusted).mapInPandas(teach, DEALT), model.words.mapInPandas(tell_words, DEALT), _texts(docs).mapInPandas(ask, DEALT)]
    return reduce(DataFrame.unionAll, rows).groupBy("part").applyInPandas(answer, ANSWERS).groupBy("block").applyInPandas(
        score, "doc long, bits double, n long")


def bits_per_word(docs: DataFrame, model: WordModel, unknown: float) -> DataFrame:
    """``(doc, word_bits)``: mean bits for a word of each whole text, its end included.  Null and empty texts have no row."""
    passes = [materialize(_pass(docs, model, 2 ** -unknown, turn)) for turn in range(PASSES)]
    return reduce(DataFrame.unionAll, passes).groupBy("doc").agg((F.sum("bits") / F.sum("n")).alias("word_bits"))


def measured(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(doc, word_bits)`` of all rows of ``(doc, text)``, each by the trusted documents of the other parts."""
    fold = F.pmod("doc", F.lit(FOLDS))
    return reduce(DataFrame.unionAll, [bits_per_word(docs.where(fold == i), *train(trusted.where(fold != i))) for i in range(FOLDS)])
