"""Row numbers within groups, and the removal of intermediate tables."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from astrorank.operators.materialize import intermediate_tables, leaves_only_result, materialize
from astrorank.operators.numbering import numbered
from astrorank.session import warehouse_path


def test_rows_are_numbered_across_ranges(spark):
    rows = spark.range(5000).select((F.col("id") % 7 % 3).alias("part"), (-F.col("id")).alias("value"))
    rows = rows.union(spark.createDataFrame([(0, None), (9, 1)], "part long, value long"))
    got = {}
    for r in numbered(rows, "part", ["value"]).collect():
        got.setdefault(r.part, []).append((r.place, r.value))
    for found in got.values():
        ordered = sorted(found)
        assert [n for n, _ in ordered] == list(range(len(found)))
        values = [v for _, v in ordered]
        assert values == sorted(values, key=lambda v: (v is not None, v or 0))
    assert sum(map(len, got.values())) == 5002
    assert numbered(rows.limit(0), "part", ["value"]).count() == 0


def stored_tables(spark):
    folder = Path(warehouse_path(spark, "materialized").removeprefix("file:"))
    return set(folder.iterdir()) if folder.exists() else set()


def test_a_finished_job_leaves_only_its_result(spark):
    @leaves_only_result
    def doubled(session):
        return materialize(materialize(session.range(5)).withColumn("twice", 2 * F.col("id")))

    before = stored_tables(spark)
    assert doubled(spark).count() == 5 and len(stored_tables(spark) - before) == 1
    with intermediate_tables(spark):
        assert doubled(spark).count() == 5
    assert len(stored_tables(spark) - before) == 1


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f.name for d in disk.localDirs() for f in Path(d.toString()).glob("*/shuffle_*")}

    before = shuffle_files()
    assert materialize(spark.range(1000).repartition(4, "id").groupBy((F.col("id") % 7).alias("k")).count()).count() == 7
    deadline = time.time() + 20
    while (left := len([f for f in shuffle_files() - before if f.endswith(".data")])) > 1 and time.time() < deadline:
        time.sleep(0.2)   # files are deleted in the background
    assert left <= 1      # at most that of the count
