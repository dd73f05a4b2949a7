"""Text quality by perplexity under two interpolated modified Kneser-Ney models.

Both are trained on trusted documents only, and a text has to be ordinary under
both.  The word model (``wordmodel``) knows every word n-gram of all trusted text
and tells unusual words and phrases.  The character model predicts each character
from the ``WIDTH - 1`` before it and tells unusual spelling, also of words that no
trusted text has.  Its characters are folded into 64 classes (each ASCII letter by
case, digits, common punctuation, other symbols, and groups of the bytes of other
letters), so it has at most ``64 ** WIDTH`` n-grams and fits every executor.

What counts as ordinary perplexity differs by language and, as any average does,
varies more in short texts.  A text's *deviation* is therefore its distance from
the language's median, times the square root of its length, and the bounds are
quantiles of that deviation among the trusted documents of the language.  Text
above the upper bound is noise or foreign matter; text below the lower one
repeats itself.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.llm import wordmodel
from astrorank.llm.bytetext import own_positions, pieces, summed, windows
from astrorank.operators.broadcast import broadcast_if_small
from astrorank.operators.materialize import materialize
from astrorank.sources.tables import table_path

WIDTH = 4
BITS = 6
LEAD = b"\n" * (WIDTH - 1)
QUANTILES = (0.001, 0.999)
COUNTS = "gram int, n long"


def _classes() -> np.ndarray:
    """The class of each byte value."""
    out = np.full(256, 62, np.uint8)
    for i, char in enumerate(string.ascii_letters + " \n.,"):
        out[ord(char)] = i
    for chars, number in ((string.digits, 56), ("!?", 57), ("'\"-:;()", 58)):
        out[[ord(c) for c in chars]] = number
    out[128:192] = 59 + np.arange(64) % 3
    out[192:] = 63
    return out


CLASSES = _classes()


def _coded(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for data, starts, rows in pieces(((t or "").encode("utf-8", "replace") for t in texts), LEAD):
        yield windows(CLASSES[data], WIDTH, BITS), own_positions(len(data), starts, WIDTH - 1), starts, rows


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(gram, n)``: how often each folded n-gram occurs in all the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BITS * WIDTH, np.int64)
        for batch in batches:
            for codes, own, _, _ in _coded(batch["text"]):
                grams, times = np.unique(codes[own], return_counts=True)
                total[grams] += times
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen.astype(np.int32), "n": total[seen]})

    return docs.select(F.col(text).alias("text")).mapInPandas(count, COUNTS).groupBy("gram").agg(F.sum("n").alias("n"))


def _level(counts: DataFrame, lower: DataFrame | None, width: int) -> DataFrame:
    """``(gram, p, backoff)`` of one n-gram length, interpolated with the next shorter one.

    Discounts come from how many n-grams occur once, twice, three and four times.
    """
    sizes = counts.agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)]).first()
    n1, n2, n3, n4 = (max(1, sizes[f"n{i}"]) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    d = [min(max(v, 0.1), i + 0.9) for i, v in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]
    discount = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
    rows = counts.withColumn("context", F.shiftright("gram", BITS)).withColumn("d", F.least(discount, F.col("n")))
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("backoff"))
    rows = rows.join(contexts, "context")
    own = (F.col("n") - F.col("d")) / F.col("total")
    if lower is None:
        return rows.select("gram", (own + F.col("backoff") / (1 << BITS)).alias("p"), "context", "backoff")
    shorter = lower.select(F.col("gram").alias("suffix"), F.col("p").alias("q"))
    rows = rows.withColumn("suffix", F.col("gram").bitwiseAND((1 << BITS * (width - 1)) - 1))
    return rows.join(shorter, "suffix").select("gram", (own + F.col("backoff") * F.col("q")).alias("p"), "context", "backoff")


@dataclass(frozen=True)
class CharacterModel:
    """For each n-gram length from 1 up, the n-grams seen with their probability, and the contexts' backoff weights."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def table(self) -> np.ndarray:
        """Bits of every possible folded n-gram, addressed by its number."""
        p = np.full(1, 1 / (1 << BITS), np.float32)
        for grams, seen, contexts, backoff in self.levels:
            weight = np.ones(len(p), np.float32)
            weight[contexts] = backoff
            p = np.tile(p, 1 << BITS)
            p.reshape(-1, 1 << BITS)[:] *= weight[:, None]
            p[grams] = seen
        return np.negative(np.log2(p, out=p), out=p)


def train(trusted: DataFrame, text: str = "text") -> CharacterModel:
    """Fit the model on every trusted text.  Null and empty texts add nothing; without text, every character costs 6 bits."""
    counts = {WIDTH: materialize(count_ngrams(trusted, text))}
    for width in range(WIDTH - 1, 0, -1):
        # A shorter n-gram counts once for each different character before it.
        suffix = F.col("gram").bitwiseAND((1 << BITS * width) - 1).alias("gram")
        counts[width] = materialize(counts[width + 1].groupBy(suffix).agg(F.count(F.lit(1)).alias("n")))
    levels, lower = [], None
    for width in range(1, WIDTH + 1):
        lower = materialize(_level(counts[width], lower, width))
        rows = lower.toPandas()
        levels.append((rows["gram"].to_numpy(), rows["p"].to_numpy(np.float32),
                       rows["context"].to_numpy(), rows["backoff"].to_numpy(np.float32)))
    return CharacterModel(levels)


def bits_per_character(spark: SparkSession, model: CharacterModel, text: Column) -> Column:
    """Mean bits for a character of each whole text; null for a null or empty text.  Perplexity is 2 to that power."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared.value.table()
        for texts in batches:
            total, size = np.zeros(len(texts)), np.zeros(len(texts))
            for codes, own, starts, rows in _coded(texts):
                total += summed(np.where(own, table[codes], 0), starts, rows, len(texts))
                size += summed(own, starts, rows, len(texts))
            yield pd.Series(np.where(size > 0, total / np.maximum(size, 1), np.nan)).astype(object).where(size > 0, None)

    return score(text)


def _deviations(scores: DataFrame, known: DataFrame, bits: str) -> tuple[DataFrame, Column]:
    """``scores`` with the deviation of ``bits`` as ``<bits>_deviation``, and whether it is inside the bounds drawn from ``known``."""
    name, bounds = f"{bits}_deviation", f"{bits}_bounds"
    middle = known.groupBy("_lang").agg(F.percentile_approx(bits, 0.5, 10000).alias("median"))
    overall = known.agg(F.percentile_approx(bits, 0.5, 10000).alias("all_median"))

    def deviation(rows: DataFrame) -> DataFrame:
        median = F.coalesce("median", overall.select("all_median").scalar())
        return rows.join(middle, "_lang", "left").withColumn(name, (F.col(bits) - median) * F.sqrt("_size")).drop("median")

    measured = deviation(known)
    limits = F.percentile_approx(name, list(QUANTILES), 10000)
    own, every = measured.groupBy("_lang").agg(limits.alias(bounds)), measured.agg(limits.alias(bounds))
    limits = F.coalesce(bounds, every.select(bounds).scalar())
    inside = F.coalesce(F.col(name).between(limits[0], limits[1]), F.col(name).isNull())
    return deviation(scores).join(own, "_lang", "left"), inside


def classify(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
             lang: str = "lang") -> DataFrame:
    """One row ``(key, lang, bits, perplexity, deviation, word_bits, word_deviation, keep)`` for each document.

    ``trusted`` holds the ``key`` of the documents known to be good; the models
    and the bounds are drawn from all of them.  ``keep`` is false outside either
    model's bounds of the document's language, and for null and empty texts.  A language
    without trusted documents (null counts as a language) has the bounds of all
    trusted documents together; without any, every text is kept.
    """
    spark = docs.sparkSession
    good = trusted.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    texts = docs.select(key, F.xxhash64(key, text).alias("doc"), F.col(text).alias("text"))
    known = texts.join(broadcast_if_small(good), key, "left_semi")
    model = train(known)
    words = wordmodel.measured(texts, known)
    scores = materialize(docs.select(
        key, F.coalesce(F.col(lang), F.lit("")).alias("_lang"), F.col(lang).alias("lang"),
        F.length(text).alias("_size"), bits_per_character(spark, model, F.col(text)).alias("bits"),
        F.xxhash64(key, text).alias("doc")).join(words, "doc", "left").drop("doc"))
    known = scores.join(good, key, "left_semi").where(F.col("bits").isNotNull())
    scores, usual_spelling = _deviations(scores, known, "bits")
    scores, usual_words = _deviations(scores, known, "word_bits")
    return scores.select(
        key, "lang", "bits", F.pow(F.lit(2.0), "bits").alias("perplexity"), F.col("bits_deviation").alias("deviation"),
        "word_bits", F.col("word_bits_deviation").alias("word_deviation"),
        (F.col("bits").isNotNull() & usual_spelling & usual_words).alias("keep"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity and keep decision of every document, trusting those labelled good and not toxic."""
    labels = spark.read.parquet(table_path(base, "labels"))
    trusted = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    return classify(spark.read.parquet(table_path(base, "documents")), trusted)
