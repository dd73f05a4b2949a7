"""Runs of several steps that resume where they stopped.

A step's tables are committed together (see ``astrorank.sources.snapshots``).  A finished
run is committed by one record, so readers see the tables of all its steps or of none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from astrorank.sources import snapshots


class StoredRun:
    """The steps of one run below ``root``; the same ``run`` name continues an earlier one."""

    def __init__(self, spark: SparkSession, root: str, run: str) -> None:
        self.spark, self.root, self.run = spark, root.rstrip("/"), run

    def _folder(self, step: str) -> str:
        return f"{self.root}/run={self.run}/{step}"

    def step(self, name: str, make: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
        """The stored tables of a step; ``make`` is only called if the step isn't committed yet."""
        folder = self._folder(name)
        if snapshots.latest_snapshot_id(self.spark, folder) is None:
            snapshots.publish_snapshot(self.spark, folder, make(), "only")
        return snapshots.read_snapshot(self.spark, folder)

    def finish(self, steps: list[str]) -> None:
        """Commit the run: from now on ``finished_tables`` gives the tables of these steps."""
        if self.run != snapshots.latest_snapshot_id(self.spark, self.root):
            record = self.spark.createDataFrame([(s,) for s in steps], "step string").coalesce(1)
            snapshots.publish_snapshot(self.spark, self.root, {"steps": record}, self.run)


def finished_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the latest finished run."""
    run = snapshots.latest_snapshot_id(spark, root)
    if run is None:
        raise FileNotFoundError(f"no finished run below {root}")
    steps = [r.step for r in snapshots.read_snapshot(spark, root, run)["steps"].collect()]
    return {name: table for s in steps for name, table in snapshots.read_snapshot(spark, f"{root.rstrip('/')}/run={run}/{s}").items()}
