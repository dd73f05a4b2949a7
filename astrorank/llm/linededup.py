"""Deletes line runs that an earlier document already has.

The lines of all documents form one long sequence.  Its suffixes are grouped by
prefix doubling: suffixes that agree on their first ``2 * n`` lines are those that
agree on the first ``n`` and, ``n`` lines further on, agree on ``n`` again.  A
group is an interval of the suffix array whose common prefix is at least that
long; it is named by its first suffix.  Only suffixes of groups with several
members go on to the next doubling.

A run of any length is then known by two names, of the longest doubled prefixes at its start
and at its end, which overlap.  Each line opens and closes a shortest run of enough
characters.  Where such a run has an earlier copy, it goes.  Every line of a maximal
repeated run lies in one of these, so together they make up the maximal runs.

Everything is DataFrame joins and aggregations; the number of rounds is the
logarithm of the least number of characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrorank.operators.materialize import materialize
from astrorank.sources.tables import table_path

MIN_CHARACTERS = 20
PLACE = ["doc", "version", "line"]


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` occur more than once, with ``name``: the first place they occur at."""
    first = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACE)).alias("name"))
    return rows.join(first.where(F.col("n") > 1).drop("n"), keys).select(*PLACE, "name")


def _shortest_runs(lines: DataFrame, min_characters: int) -> DataFrame:
    """``(doc, version, line, length)``: from each line on, and up to each line, the fewest lines with enough characters."""
    in_doc = Window.partitionBy("doc", "version")
    end = F.sum(F.col("size") + 1).over(in_doc.orderBy("line"))
    placed = lines.withColumn("end", end).withColumn("begin", F.col("end") - F.col("size") - 1)
    ahead = in_doc.orderBy("begin").rangeBetween(0, min_characters - 1)
    back = in_doc.orderBy("end").rangeBetween(1 - min_characters, 0)
    found = placed.withColumns({
        "opened": F.struct("line", F.count("line").over(ahead).alias("length"), (F.max("end").over(ahead) - F.col("begin")).alias("total")),
        "closed": F.struct(F.min("line").over(back).alias("line"), F.count("line").over(back).alias("length"),
                           (F.col("end") - F.min("begin").over(back)).alias("total"))})
    runs = found.select("doc", "version", F.explode(F.array("opened", "closed")).alias("run"))
    return runs.where(F.col("run.total") >= min_characters).select("doc", "version", "run.line", "run.length").distinct()


def repeated_runs(lines: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``(doc, version, first, last)``: stretches of lines that lie in runs with an earlier copy.

    ``lines`` has one row ``(doc, version, line, mark, size)`` for each line.  A
    run counts when it has ``min_characters`` or more, line ends included.
    """
    level, step = materialize(_shared(lines, ["mark"])), 1
    runs = materialize(_shortest_runs(lines, min_characters).join(level.select(*PLACE), PLACE, "left_semi"))
    copies = []
    while True:
        # Runs of ``step`` lines up to twice as many are known by the names at both ends.
        ends = level.select("doc", "version", F.col("line").alias("tail"), F.col("name").alias("end_name"))
        named = (runs.where(F.col("length").between(step, 2 * step - 1)).join(level.select(*PLACE, "name"), PLACE)
                 .withColumn("tail", F.col("line") + F.col("length") - step).join(ends, ["doc", "version", "tail"]))
        first = named.groupBy("length", "name", "end_name").agg(F.min(F.struct(*PLACE)).alias("p")).select("p.*", "length")
        # Stored level by level: one plan over all levels takes the driver much memory.
        copies.append(materialize(named.select(*PLACE, "length").join(first, [*PLACE, "length"], "left_anti")))
        if 2 * step > min_characters or not level.take(1):
            break
        ahead = level.select("doc", "version", (F.col("line") - step).alias("line"), F.col("name").alias("next"))
        pairs = level.withColumnRenamed("name", "own").join(ahead, PLACE)
        level, step = materialize(_shared(pairs, ["own", "next"])), 2 * step
    found = reduce(DataFrame.union, copies).select(*PLACE, (F.col("line") + F.col("length")).cast("int").alias("end"))
    # Runs that overlap or touch form one stretch.
    before = Window.partitionBy("doc", "version").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("doc", "version").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    runs = found.groupBy(*PLACE).agg(F.max("end").alias("end"))
    opens = F.coalesce(F.col("line") > F.max("end").over(before), F.lit(True))
    return (runs.withColumn("opens", opens.cast("int")).withColumn("stretch", F.sum("opens").over(up_to))
            .groupBy("doc", "version", "stretch").agg(F.min("line").alias("first"), (F.max("end") - 1).alias("last"))
            .drop("stretch"))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``, and ``lines_deleted``.

    The copy in the smallest ``key`` stays, and within a document the first one.
    Runs of fewer than ``min_characters`` characters, line ends included, stay everywhere.  A document
    whose lines are all copies keeps an empty text.  Null texts stay null.  Rows
    that are equal in ``key`` and ``text`` count as one document and stay equal;
    a null key comes before all others.  Other columns pass through unchanged, but for an
    earlier ``lines_deleted``, which is replaced.
    """
    columns = [c for c in docs.columns if c != "lines_deleted"]
    doc, version = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))), F.xxhash64(text)
    line_list = F.split(text, "\n", -1)
    lines = (docs.where(F.col(text).isNotNull()).select(doc.alias("doc"), version.alias("version"),
             F.posexplode(F.transform(line_list, lambda x: F.struct(F.xxhash64(x).alias("mark"), F.length(x).alias("size")))))
             .select("doc", "version", F.col("pos").alias("line"), "col.mark", "col.size").distinct())
    cuts = repeated_runs(lines, min_characters).groupBy("doc", "version").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    # The input's columns stay in a struct, so that none of their names can clash.
    rows = docs.select(F.struct(*columns).alias("row"), doc.alias("doc"), version.alias("version"))
    joined, own = rows.join(cuts, ["doc", "version"], "left"), F.col("row")[text]
    kept = F.array_join(F.filter(F.split(own, "\n", -1), lambda x, i: ~F.exists(
        "cuts", lambda c: (c["first"] <= i) & (i <= c["last"]))), "\n")
    deleted = F.aggregate("cuts", F.lit(0), lambda total, c: total + c["last"] - c["first"] + 1)
    return joined.select(*[F.when(F.col("cuts").isNull(), own).otherwise(kept).alias(text) if c == text else F.col("row")[c].alias(c)
                           for c in columns], F.coalesce(deleted, F.lit(0)).alias("lines_deleted"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the line runs that an earlier one has."""
    return without_repeated_lines(spark.read.parquet(table_path(base, "documents"))).select("doc_id", "text", "lines_deleted")
