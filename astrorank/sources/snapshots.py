"""Versioned snapshots of several tables that readers see all at once or not at all.

A snapshot is a folder ``<root>/snapshot=<id>/`` holding one sub-folder per
table.  Only after every table is written does the job add a small marker table
``<root>/committed/id=<id>``.  Readers list the markers and take the
newest id, so they never see a partial snapshot, and earlier snapshots stay in
place for readers that are still using them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.session import new_run_id


def publish_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                     snapshot_id: str | None = None) -> str:
    """Write all ``tables`` as a new snapshot below ``root`` and commit it; returns its id.

    Ids sort in publication order; a caller may pass its own (for example a
    zero-padded stream batch id).  Writing an id again before its commit
    marker exists replaces the partial files of an interrupted attempt.
    """
    snapshot_id = snapshot_id or new_run_id()
    folder = f"{root.rstrip('/')}/snapshot={snapshot_id}"
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    marker = spark.createDataFrame([(snapshot_id, sorted(tables))], "snapshot string, tables array<string>")
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/committed/id={snapshot_id}")
    return snapshot_id


def latest_snapshot_id(spark: SparkSession, root: str) -> str | None:
    """Id of the newest committed snapshot below ``root``, or None if there is none."""
    try:
        markers = spark.read.parquet(f"{root.rstrip('/')}/committed")
    except Exception as exc:  # the marker folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = markers.agg(F.max("snapshot").alias("latest")).first()
    return row["latest"] if row else None


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str | None = None) -> dict[str, DataFrame]:
    """Tables of a committed snapshot, the newest one by default."""
    snapshot_id = snapshot_id or latest_snapshot_id(spark, root)
    if snapshot_id is None:
        raise FileNotFoundError(f"no committed snapshot below {root}")
    marker = spark.read.parquet(f"{root.rstrip('/')}/committed/id={snapshot_id}").first()
    folder = f"{root.rstrip('/')}/snapshot={snapshot_id}"
    return {name: spark.read.parquet(f"{folder}/{name}") for name in marker["tables"]}
