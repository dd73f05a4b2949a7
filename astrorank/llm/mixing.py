"""Mixes sources to target weights.

Weights sit on a tree (domain, language, source).  A budget of tokens is passed
down from the root: each node's share goes to its children by weight, but no
child gets more than its leaves can supply.  What a child cannot take goes to its
siblings first; only what a whole family cannot take was never given to it, and
went to the family's siblings instead.

A leaf that is to supply more than it holds is read in several epochs.  Full
epochs take every document once; the last, partial epoch takes a prefix of the
leaf's documents in a seeded random order.  That prefix is found from sums over
hash buckets, so no leaf is ever sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrorank.operators.materialize import materialize
from astrorank.sources.tables import table_path

BUCKETS = 1 << 16
LEVELS = ["domain", "lang", "source"]

# Target weights of a general-purpose mix.  A child that is not listed weighs 1.
WEIGHTS = {
    "domain": {"crawl": 0.4, "reference": 0.35, "community": 0.25},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
DOMAINS = {"reference": [f"src{i}" for i in range(1, 10)], "community": [f"src{i}" for i in range(10, 20)]}
MAX_EPOCHS = 4


def domain_of(source: str = "source") -> Column:
    """The domain a source belongs to; anything not listed is crawled text."""
    return reduce(lambda c, d: c.when(F.col(source).isin(DOMAINS[d]), d), DOMAINS, F.when(F.lit(False), "")).otherwise("crawl")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    named = weights.get(level, {})
    return reduce(lambda c, v: c.when(F.col(level) == v, float(named[v])), named, F.when(F.lit(False), 0.0)).otherwise(1.0)


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: Column) -> DataFrame:
    """Share ``budget`` among ``leaves``, rows of ``levels`` and ``capacity``; adds ``budget`` to each.

    Siblings fill up in order of capacity over weight.  When the smallest ones
    are full, the rest share what is left by weight, so one pass over the sorted
    siblings settles every share.
    """
    nodes = leaves.withColumn("budget", budget.cast("double"))
    for depth, level in enumerate(levels):
        path = levels[:depth + 1]
        family = levels[:depth]
        child = nodes.groupBy(*path).agg(F.sum("capacity").alias("_room"), F.first("budget").alias("_given"))
        child = child.withColumn("_w", _weight(level, weights)).withColumn("_fill", F.when(F.col("_w") > 0, F.col("_room") / F.col("_w")))
        order = Window.partitionBy(*family).orderBy(F.asc_nulls_last("_fill"), level)
        smaller, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("_given") - F.coalesce(F.sum("_room").over(smaller), F.lit(0.0))
        # The level all open siblings rise to; a sibling is full if that is above its own fill.
        child = child.withColumn("_rise", left / F.sum("_w").over(rest)).withColumn("_full", F.col("_rise") >= F.col("_fill"))
        water = F.first(F.when(~F.col("_full"), F.col("_rise")), ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        share = F.when(F.col("_w") <= 0, 0.0).otherwise(F.least("_room", F.coalesce(water * F.col("_w"), "_room")))
        child = child.select(*path, share.alias("budget"))
        same = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"c.{c}")) for c in path])
        nodes = nodes.drop("budget").alias("n").join(child.alias("c"), same).select("n.*", "c.budget")
    return nodes


def mix(docs: DataFrame, weights: dict[str, dict[str, float]], levels: list[str], share: float = 1.0,
        max_epochs: int = MAX_EPOCHS, seed: int = 17, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents of the mix, one row for each time one is used, with its ``epoch`` from 1.

    The budget is ``share`` of all tokens of ``docs``, a token being a run of
    characters other than white space.  A leaf supplies each document at most
    ``max_epochs`` times.  The last document of a leaf may exceed its budget, so
    each leaf is at most one document over.  Null levels form leaves of their own.
    Texts without a token cost nothing and are used in every full epoch.  Equal
    rows are drawn together.  If all leaves together can't fill the budget, all
    are used ``max_epochs`` times.  An earlier column ``epoch`` is replaced.
    """
    leaf = [f"_{i}" for i in range(len(levels))]
    words = F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("double")
    order = F.xxhash64(F.lit(seed), F.col(key), F.length(text))
    rows = materialize(docs.select(*[F.col(c).alias(a) for c, a in zip(levels, leaf)], words.alias("tokens"), order.alias("draw")))
    bucket = F.pmod(F.shiftrightunsigned("draw", 48), F.lit(BUCKETS)).cast("int")
    sums = materialize(rows.groupBy(*leaf, bucket.alias("bucket")).agg(F.sum("tokens").alias("tokens")))
    held = sums.groupBy(*leaf).agg(F.sum("tokens").alias("held"))
    named = {a: weights.get(c, {}) for c, a in zip(levels, leaf)}
    total = sums.agg(F.sum("tokens").alias("t")).select(F.coalesce("t", F.lit(0.0)) * share).scalar()
    plan = leaf_budgets(held.withColumn("capacity", F.col("held") * max_epochs), leaf, named, total)
    # A hair is taken off, so that rounding in the shares never opens an epoch for one document.
    times = F.when(F.col("held") > 0, F.col("budget") / F.col("held") - 1e-9).otherwise(F.lit(0.0))
    plan = materialize(plan.withColumn("full", F.greatest(F.floor(times + 2e-9), F.lit(0)).cast("int")).withColumn(
        "part", F.greatest(F.col("budget") - F.col("full") * F.col("held"), F.lit(0.0))))

    def on_leaf(a: str, b: str) -> Column:
        return reduce(lambda x, y: x & y, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in leaf])

    earlier = Window.partitionBy(*leaf).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edge = (sums.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0.0))).alias("s")
            .join(plan.alias("p"), on_leaf("s", "p"))
            .where((F.col("before") < F.col("part") - 1e-6 * F.col("p.held")) & (F.col("before") + F.col("s.tokens") >= F.col("part")))
            .select(*[f"s.{c}" for c in leaf], "bucket", "before", "part"))
    within = Window.partitionBy(*leaf, "bucket").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    last = (rows.withColumn("bucket", bucket).alias("r").join(edge.alias("e"), on_leaf("r", "e") & (F.col("r.bucket") == F.col("e.bucket")))
            .select("r.*", "before", "part")
            .withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0.0)))
            .where(F.col("start") < F.col("part")).groupBy(*leaf)
            .agg(F.max(F.struct("bucket", "draw")).alias("last")))
    quota = materialize(plan.alias("p").join(last.alias("l"), on_leaf("p", "l"), "left").select(
        *[F.col(f"p.{c}") for c in leaf], F.col("full").alias("_full"), F.col("last").alias("_last")))

    tagged = docs.select("*", *[F.col(c).alias(f"_l{a}") for c, a in zip(levels, leaf)], order.alias("draw_")).withColumn(
        "_place", F.struct(F.pmod(F.shiftrightunsigned("draw_", 48), F.lit(BUCKETS)).cast("int").alias("bucket"), F.col("draw_").alias("draw")))
    same = reduce(lambda x, y: x & y, [F.col(f"_l{a}").eqNullSafe(F.col(a)) for a in leaf])
    uses = F.col("_full") + F.coalesce((F.col("_place") <= F.col("_last")).cast("int"), F.lit(0))
    return (tagged.join(quota, same).withColumn("_uses", uses).where(F.col("_uses") > 0)
            .select(*[F.col(c) for c in docs.columns if c != "epoch"], F.explode(F.sequence(F.lit(1), F.col("_uses"))).alias("epoch")))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which documents a mix of the corpus's own size uses, and how often, by domain, language and source."""
    docs = spark.read.parquet(table_path(base, "documents")).withColumn("domain", domain_of())
    return mix(docs, WEIGHTS, LEVELS).select("doc_id", "domain", "lang", "source", "epoch")
