"""Merkle manifest of a dataset: one digest per row, tree and dataset, and each row's proof.

Rows are leaves.  Each tree (a language, say) orders its leaves; every ``fan_out``
consecutive nodes become a parent, until one node, the tree's subroot, remains.
The subroots become the root in the same way.

A level is built by a self-join.  Each node works out the places of its siblings
(``place XOR 1`` in a binary tree, its run's other slots otherwise) and is sent
there; an equijoin with the nodes of the level finds those that exist.  The nodes
in slot zero then emit the parents.  All keys are single places, so a tree that holds
most rows spreads over all tasks.  Texts are hashed where they are read and never shuffled.

Digests are SHA-256.  A parent hashes the lower-case hex text of its children.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrorank.operators.materialize import leaves_only_result, materialize
from astrorank.operators.numbering import numbered

FAN_OUT = 8
PROOF = "array<struct<before:binary,after:binary>>"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of the values: ``-`` for a null, else byte count, ``:`` and the value as text."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` (hex) leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(_hex(step["before"]), node, _hex(step["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all siblings in ``proof``, from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: _hex(F.concat(s["before"], s["after"]))), ""), 256)


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """``nodes`` with ``before`` and ``after``: the digests of their siblings on each side, joined."""
    place, slot = F.col("place"), F.col("place") % fan_out
    if fan_out == 2:
        siblings = F.array(place.bitwiseXOR(F.lit(1)))
    else:
        siblings = F.filter(F.sequence(place - slot, place - slot + (fan_out - 1)), lambda p: p != place)
    sent = nodes.select("tree", F.explode(siblings).alias("place"), F.struct(place.alias("origin"), "digest").alias("sibling"))
    met = sent.groupBy("tree", "place").agg(F.array_sort(F.collect_list("sibling")).alias("siblings"))

    def side(keep) -> Column:
        chosen = F.filter(F.coalesce("siblings", F.array()), lambda s: keep(s["origin"], place))
        return F.aggregate(chosen, F.lit("").cast("binary"), lambda joined, s: F.concat(joined, s["digest"]))

    return (nodes.join(met, ["tree", "place"], "left")
            .withColumn("before", side(lambda a, b: a < b)).withColumn("after", side(lambda a, b: a > b)).drop("siblings"))


def _levels(leaves: DataFrame, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """Each level's nodes with their siblings, and ``(tree, height, digest)`` of what remains of each tree.

    ``leaves`` has ``tree``, ``place``, ``digest`` (binary), ``size`` (leaves in the tree) and any others.
    """
    levels, tops, nodes = [], [], leaves
    most = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        if most <= 1:
            return levels, reduce(DataFrame.union, tops)
        level = materialize(_with_siblings(nodes.where("size > 1"), fan_out))
        levels.append(level)
        parent = F.unhex(F.sha2(F.concat(_hex(F.col("digest")), _hex(F.col("after"))), 256))
        nodes = level.where(F.col("place") % fan_out == 0).select(
            "tree", (F.col("place") / fan_out).cast("long").alias("place"), parent.alias("digest"),
            F.ceil(F.col("size") / fan_out).alias("size"))
        most = -(-most // fan_out)


def _proofs(levels: list[DataFrame], above: DataFrame, fan_out: int) -> DataFrame:
    """The leaves of ``levels`` with ``proof`` and the columns of ``above``.

    ``above`` has ``tree``, ``height`` and the ``proof`` from the tree's top on.
    """
    def tops(height: int) -> DataFrame:
        return above.where(F.col("height") == height).drop("height").withColumn("place", F.lit(0).cast("long"))

    known = tops(len(levels))
    for height in reversed(range(len(levels))):
        parents = known.withColumnRenamed("place", "up").withColumnRenamed("proof", "onward")
        step = F.array(F.struct("before", "after"))
        known = (levels[height].drop(*(["digest", "size"] if height else [])).withColumn("up", (F.col("place") / fan_out).cast("long"))
                 .join(parents, ["tree", "up"]).withColumn("proof", F.concat(step, "onward")).drop("up", "onward", "before", "after"))
        if height:
            known = materialize(known.unionByName(tops(height)))
    return known


@leaves_only_result
def manifest(rows: DataFrame, digest: Column, tree: Column, order: Column, keep: list[str], fan_out: int = FAN_OUT) -> DataFrame:
    """For each row: the columns ``keep``, ``leaf``, ``subroot``, ``root`` (hex) and ``proof``.

    ``digest`` gives a row's hex digest (see ``row_digest``) and ``tree`` the
    tree it belongs to.  Leaves stand by ``order``, nulls first; rows with equal
    ``order`` stand by digest, so that the root doesn't depend on how the table is stored.  Trees
    stand by UTF-8 bytes, the null one first.  Repeated rows are leaves of their own.  An empty table gives no rows.

    ``proof`` lists, level by level, the siblings before and after the row's node
    (binary, joined).  ``folded(leaf, proof)`` gives the root if nothing changed.
    """
    # "-" sorts before "=", so the null tree comes first and no name can equal it.
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit("-"))
    leaves = materialize(rows.select(F.struct(*keep).alias("kept"), name.alias("tree"), order.alias("order"),
                                     F.unhex(digest).alias("digest"), F.monotonically_increasing_id().alias("row")))
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    placed = materialize(numbered(leaves, "tree", ["order", "digest", "row"]).drop("order", "row").join(sizes, "tree"))
    levels, subroots = _levels(placed, fan_out)
    subroots = materialize(subroots.withColumn("all", F.lit("")))
    trunk = (numbered(subroots, "all", ["tree"]).select(
        F.col("all").alias("tree"), "place", "digest", F.lit(subroots.count()).cast("long").alias("size"),
        F.struct("tree", "height", F.col("digest").alias("subroot")).alias("top")))
    trunk_levels, roots = _levels(materialize(trunk), fan_out)
    if trunk_levels:
        end = roots.select("tree", "height", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
        above = _proofs(trunk_levels, end, fan_out).select("top.*", "root", "proof")
    else:  # a single tree: its subroot is the root
        above = subroots.select("tree", "height", *[F.col("digest").alias(n) for n in ("subroot", "root")],
                                F.array().cast(PROOF).alias("proof"))
    above = materialize(above)

    single = placed.where("size = 1").join(above.where("height = 0").drop("height"), "tree")
    found = single.select("kept", "digest", "subroot", "root", "proof")
    if levels:
        found = found.union(_proofs(levels, above, fan_out).select(*found.columns))
    return found.select("kept.*", *[_hex(F.col(c)).alias(n) for c, n in [("digest", "leaf"), ("subroot", "subroot"), ("root", "root")]], "proof")
