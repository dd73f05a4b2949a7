"""Session settings and the shared work folder.

Jobs that store tables or checkpoints write below the folder the cluster names
in ``spark.checkpoint.dir``; it must be shared storage reachable by every
executor.  The library never invents a machine-local folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

# Settings a routing job relies on: UTC session time, adaptive execution with
# skew-join splitting and partition coalescing, and Arrow for pandas transfer.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "astrorank", master: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It is ``spark.checkpoint.dir``, which a cluster must name.  A local session
    without it uses a folder below its table warehouse (``spark.sql.warehouse.dir``).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/astrorank-work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/checkpoints")
    return root.rstrip("/")


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A stable location for a stored table below the work folder."""
    return "/".join([work_root(spark), "astrorank", *parts])


def source_key(base: str) -> str:
    """A short stable name for a folder of source tables, to keep state built from it apart from others'."""
    return hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]


def stored_table_path(spark: SparkSession, base: str, name: str) -> str:
    """Where a table made from the source folder ``base`` is stored; tables of other sources lie elsewhere."""
    return warehouse_path(spark, "tables", source_key(base), name)


def new_run_id() -> str:
    """A sortable, unique id for a run or snapshot."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
