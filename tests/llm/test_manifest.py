"""The dataset manifest against a plain loop over lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from astrorank.llm.manifest import folded, manifest, proof_digest, row_digest

FIELDS = ["doc_id", "lang", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes, fan_out):
    """The last node left, and for each node its siblings up to there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = p - p % fan_out
            proofs[i].append((nodes[run:p], nodes[p + 1:run + fan_out]))
        nodes = [h(*nodes[i:i + fan_out]) for i in range(0, len(nodes), fan_out)]
        at = [p // fan_out for p in at]
    return nodes[0], proofs


def expected(rows, fan_out):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    found = {}
    for n in names:
        ordered = sorted(trees[n], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        found[n] = (ordered, *climb([leaf(r) for r in ordered], fan_out))
    root, upper = climb([found[n][1] for n in names], fan_out)
    out = []
    for n, above in zip(names, upper):
        ordered, subroot, proofs = found[n]
        for row, proof in zip(ordered, proofs):
            siblings = "".join("".join(a + b) for a, b in proof + above)
            out.append((row[0] if row[0] is not None else -1, leaf(row), subroot, root, h(siblings)))
    return sorted(out)


ODD = [(None, "de", None), (None, "de", "x"), (7, "de", "é\U0001f389"), (7, "de", "é\U0001f389"), (8, None, ""), (9, "", "A"),
       (10, "fr", "B" * 3_000_000), (11, "\U0001f389", "c"), (12, "￮", "d")]


@pytest.mark.parametrize("fan_out", [2, 8])
@pytest.mark.parametrize("rows", [
    ODD + [(i * 5, "en", f"Text {i % 9}") for i in range(150)], [(i, "en", "a") for i in range(9)], [(1, None, None)]])
def test_manifest_equals_a_plain_loop_and_betrays_changes(spark, rows, fan_out):
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit("clashing name"))
    received = row_digest(F.col("doc_id"), F.col("lang"), F.lower("text"))
    found = manifest(table.withColumn("received", received).repartition(3), row_digest(*map(F.col, FIELDS)), F.col("lang"),
                     F.col("doc_id"), ["doc_id", "text", "tree", "received"], fan_out)
    got = found.select("*", proof_digest(F.col("proof")).alias("p"), folded(F.col("leaf"), F.col("proof")).alias("same"),
                       folded(F.col("received"), F.col("proof")).alias("changed")).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.leaf, r.subroot, r.root, r.p) for r in got) == expected(rows, fan_out)
    assert all(r.same == r.root and (r.changed == r.root) == ((r.text or "").lower() == (r.text or "")) for r in got)


def test_manifest_of_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest(none, row_digest(*map(F.col, FIELDS)), F.col("lang"), F.col("doc_id"), ["doc_id"]).count() == 0
