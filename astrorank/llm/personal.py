"""Finds personal data in texts: e-mail and IP addresses, card and phone numbers.

Generators with high recall propose spans, which may overlap.  A proposal in strict form
that passes its kind's check (a valid check digit, parts up to 255) is always personal data.  The
others, such as an address with "at" spelled out or a card number with dots, are judged by
boosted trees.  These see a proposal's numbers, groups, check and surroundings, but not the signs
that make the form strict.  They learn how likely a proposal of this look is strict, so one
that differs in nothing else gets the same score; a version number never does.

A kind's threshold is calibrated on documents that the trees haven't seen: a proposal is taken when its
score is at least ``SHARE`` of the mean score of the strict ones.

All of it is DataFrame functions and Spark ML; texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrorank.operators.materialize import leaves_only_result, materialize
from astrorank.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
SHARE = 0.5             # of the strict proposals' mean score
TASK_ROWS = 50_000      # proposals that one task of the training holds
LEAST_STRICT = 5        # strict proposals needed to calibrate a kind; with fewer, only strict ones are taken
AROUND = 24             # characters of context on each side

# Possessive quantifiers and a start at the beginning of a run (or where the last match
# ended) give the same matches as the plain patterns, in time linear in the text.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]++"
_WORD, _NUMBER = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++", r"(?:\G|(?<![0-9]))[0-9]++"
STRICT = {
    "email": rf"{_WORD}@{_LABEL}(?:\.{_LABEL})++",
    "ip": rf"{_NUMBER}(?:\.[0-9]++){{3}}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Addresses with "at" and "dot" spelled out; card numbers with other separators; numbers in
# groups without a country code, unless they start with a year.
_AT, _DOT = r" ?[(\[] ?at ?[)\]] ?", r" ?[(\[] ?dot ?[)\]] ?"
LOOSE = {
    "email": rf"{_WORD}(?:@|{_AT}){_LABEL}(?:(?:\.|{_DOT}){_LABEL})*+",
    "card": r"[0-9](?:[ ._/-]{0,3}[0-9])++",
    "phone": rf"(?:\G|(?<![0-9]))(?!(?:19|20)[0-9][0-9][ ./-])[0-9]++(?:[ ()./-]{{1,3}}[0-9]++)++",
}
# What a text must hold for a kind's patterns to match at all; most texts lack it.
NEEDED = {"email": r"@|[(\[] ?at", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CUES = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|credit|iban|account",
        "phone": "tel|phone|call|fax|mobil"}


def _proposals(text: Column) -> Column:
    """All matches in a text, each with the text before it, cut to its length and its ends.

    Every pattern ends with an entry for the text after its last match.
    """
    found = []
    for strict, patterns in [(True, STRICT), (False, LOOSE)]:
        for kind, pattern in patterns.items():
            parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
            entries = F.transform(parts, lambda p, i: F.struct(
                F.lit(kind).alias("kind"), F.lit(strict).alias("formal"), i.alias("n"), F.length(p["gap"]).alias("skipped"),
                F.left(p["gap"], F.lit(AROUND)).alias("head"), F.right(p["gap"], F.lit(AROUND)).alias("tail"), p["hit"].alias("hit")))
            found.append(F.when(text.rlike(NEEDED[kind]), F.filter(entries, lambda e: e["hit"].isNotNull() | (e["n"] > 0))))
    return F.flatten(F.array_compact(F.array(*found)))


def _by_kind(values: dict[str, Column], otherwise: Column) -> Column:
    return reduce(lambda rest, kind: F.when(F.col("kind") == kind, values[kind]).otherwise(rest), values, otherwise)


def _passes_check() -> Column:
    """Whether a proposal's numbers are valid for its kind."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    return _by_kind({"ip": F.col("hit").rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), "phone": F.length(digits).between(9, 15),
                     "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)}, F.lit(True))


def _features() -> dict[str, Column]:
    """What the trees see of a proposal: its numbers and its surroundings."""
    plain = F.regexp_replace("hit", _DOT, ".")
    digits = F.length(F.regexp_replace("hit", "[^0-9]", ""))
    groups = F.length(F.regexp_replace(F.regexp_replace("hit", "[0-9]+", "0"), "[^0]", ""))
    before, after = F.right("before", F.lit(1)), F.left("after", F.lit(1))
    numbers = {"digits": digits, "groups": groups, "group_size": digits / F.greatest(groups, F.lit(1))}
    values = {f"is_{kind}": F.col("kind") == kind for kind in KINDS} | {
        # The numbers in an e-mail address say nothing about it.
        name: F.when(F.col("kind") != "email", value) for name, value in numbers.items()} | {
        "valid": F.col("valid"), "dotted": F.when(F.col("kind") == "email", F.contains(plain, F.lit("."))),
        "joined_before": before.rlike(r"[\p{L}0-9_/=.-]"), "joined_after": after.rlike(r"[\p{L}0-9_/=]"),
        "cue": _by_kind({kind: F.col("before").rlike(f"(?i){words}") for kind, words in CUES.items()}, F.lit(False)),
    }
    return {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in values.items()}


def _overlaps(others: Column) -> Column:
    """Whether a span of the same document that starts before it, or at its start, reaches into a span, or one starts inside it."""
    # Spark reads a window up to the current row once, but one from the current row on once for each row.
    order = [F.col("start"), F.desc("end"), F.col("kind"), F.col("formal")]
    reverse = [F.desc("start"), F.col("end"), F.desc("kind"), F.desc("formal")]
    before, after = (Window.partitionBy("row").orderBy(*o).rowsBetween(Window.unboundedPreceding, -1) for o in (order, reverse))
    return (F.coalesce(F.max(F.when(others, F.col("end"))).over(before) > F.col("start"), F.lit(False))
            | F.coalesce(F.min(F.when(others, F.col("start"))).over(after) < F.col("end"), F.lit(False)))


def _scored(spans: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """``spans`` with ``score``, and the score from which on each kind counts as personal data."""
    names = list(_features())
    seen = VectorAssembler(inputCols=names, outputCol="features").transform(spans.withColumns(_features()))
    usable = seen.where(F.col("strict") | ~F.col("covered")).withColumn("label", F.col("strict").cast("double"))
    rows, strict = usable.agg(F.count(F.lit(1)), F.count_if("strict")).first()
    if not 0 < strict < rows:
        return seen.withColumn("score", F.lit(0.0)), {}
    # Every proposal counts: half of the documents teach the trees, the other half calibrates the thresholds.
    known = materialize(usable.select("kind", "strict", "label", "features", F.pmod(F.xxhash64("row"), F.lit(2)).alias("half")))
    learned_from = known.where("half = 0").coalesce(math.ceil(rows / TASK_ROWS))
    if learned_from.select("label").distinct().count() < 2:
        return seen.withColumn("score", F.lit(0.0)), {}
    model = GBTClassifier(maxIter=15, maxDepth=3, minInstancesPerNode=10, seed=7).fit(learned_from)

    def score(frame: DataFrame) -> DataFrame:
        return model.transform(frame).withColumn("score", vector_to_array("probability")[1])

    held_out = score(known.where("half = 1 and strict")).groupBy("kind").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"))
    return score(seen), {r.kind: SHARE * r["mean"] for r in held_out.collect() if r.n >= LEAST_STRICT}


@leaves_only_result
def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, spans)`` for every row of ``docs``: an array of ``(start, kind, end, text, strict, score)`` by start and kind.

    Positions count characters (code points); ``end`` is exclusive.  Strict spans are
    the leftmost matches of each kind that pass its check; a match that fails is not tried again in parts.  Learned spans
    overlap no strict one and no other learned one: the leftmost stays, then the longest.

    A null or empty text has no spans.  Repeated rows, and rows with a null or repeated key, each get
    a row of their own.  Without enough strict proposals to learn from, only these are returned.
    """
    stored = materialize(docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                                     _proposals(F.coalesce(F.col(text), F.lit(""))).alias("found")))
    order = Window.partitionBy("row", "kind", "formal").orderBy("n")
    size = F.col("skipped") + F.coalesce(F.length("hit"), F.lit(0))
    spans = (stored.select("row", F.inline("found")).withColumn("end", F.sum(size).over(order)).withColumn("after", F.lead("head").over(order))
             .where("hit is not null").select("row", "kind", "formal", "hit", (F.col("end") - F.length("hit")).alias("start"), "end",
                                              F.col("tail").alias("before"), "after"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = materialize(spans.withColumn("valid", _passes_check()).withColumn("strict", F.col("formal") & F.col("valid")).withColumn("covered", _overlaps(F.col("strict"))).withColumn("rank", rank))

    scored, least = _scored(spans)
    enough = _by_kind({kind: F.col("score") >= value for kind, value in least.items()}, F.lit(False))
    taken = scored.where(F.col("strict") | (~F.col("covered") & enough))
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank", "formal").rowsBetween(Window.unboundedPreceding, -1)
    taken = (taken.withColumn("reach", F.max(F.when(~F.col("strict"), F.col("end"))).over(earlier))
             .where("strict or reach is null or reach <= start"))
    span = F.struct("start", "rank", "kind", "end", F.col("hit").alias("text"), "strict", "score")
    listed = taken.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return stored.select("key", "row").join(listed, "row", "left").select(
        F.col("key").alias(key), F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of its ``spans`` replaced by its kind in brackets; of overlapping spans the first names the gap."""
    start = F.struct(F.lit("").alias("done"), text.alias("rest"), F.lit(0).cast("long").alias("at"))

    def cut(so_far: Column, span: Column) -> Column:
        fresh, at = span["start"] >= so_far["at"], so_far["at"]
        label = F.when(fresh, F.concat(F.left(so_far["rest"], (span["start"] - at).cast("int")), F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        end = F.greatest(at, span["end"])
        return F.struct(F.concat(so_far["done"], label).alias("done"),
                        F.substr(so_far["rest"], (end - at + 1).cast("int")).alias("rest"), end.alias("at"))

    return F.aggregate(spans, start, cut, lambda end: F.concat(end["done"], end["rest"]))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: strict spans counted by kind and as a checksum, and all spans as text."""
    found = personal_spans(spark.read.parquet(table_path(base, "documents")))
    strict = F.filter("spans", lambda s: s["strict"])
    counts = [F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(strict), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
