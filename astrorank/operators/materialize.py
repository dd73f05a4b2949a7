"""Cut a DataFrame's lineage by storing it once as Parquet in the shared work folder."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from astrorank.session import new_run_id, warehouse_path

# Lets Spark delete a query's shuffle files when the query ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The paths stored since the innermost ``intermediate_tables`` block began; None outside of any.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, written below the shared work folder and read back.

    Later readers, and tasks retried after a lost executor, read the stored
    files rather than re-running the plan.  Parquet rather than an RDD
    checkpoint, because several branches of a plan often re-read the same
    table: each scan then reads only the columns it needs, vectorised, and the
    planner sees the table's real size.  The write is committed only when every
    task succeeded, so a reader never sees a partial table.

    Once the table is stored, nothing needs the shuffle files behind it, so they go
    at once.  A job of many steps then takes the disk of its largest step, not of all.
    """
    spark = df.sparkSession
    path = warehouse_path(spark, "materialized", new_run_id())
    if (stored := _stored.get()) is not None:
        stored.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, every table that ``materialize`` stored within it.

    What the block hands on must be stored elsewhere, written out or collected by then.
    """
    before = _stored.set([])
    try:
        yield
    finally:
        jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
        for made in _stored.get():
            path = jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(conf).delete(path, True)
        _stored.reset(before)


def leaves_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``job`` store its result and delete the tables it stored on the way.

    For jobs whose result is small next to their intermediate tables.
    """
    @functools.wraps(job)
    def run(spark_or_frame: SparkSession | DataFrame, *args, **options) -> DataFrame:
        spark = getattr(spark_or_frame, "sparkSession", spark_or_frame)
        around = _stored.get()
        with intermediate_tables(spark):
            result = materialize(job(spark_or_frame, *args, **options))
            kept = _stored.get().pop()
        if around is not None:
            around.append(kept)
        return result
    return run
