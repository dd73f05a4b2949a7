"""Streaming upkeep of the stored bookings.

Changes are stored micro-batch by micro-batch and merged when read; a replayed
batch replaces its own folder, so every batch takes effect exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from astrorank.operators.changes import apply_changes, latest_changes
from astrorank.session import new_run_id, warehouse_path
from astrorank.sources.schemas import TABLES
from astrorank.sources.tables import read_bookings
from astrorank.streaming.sources import batch_version, read_stream, run_until_drained


def stream_apply_booking_changes_to(spark: SparkSession, base: str, root: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None,
                                    landing: str | None = None) -> DataFrame:
    """Store the change feed as it arrives; returns the bookings of ``base`` with the stored changes applied.

    A micro-batch stores only the newest change of each assignment it holds, in
    a folder of its own that a replay replaces, so its cost follows the changes
    and not the bookings.  Readers merge: the latest ChangedAt wins (ties to the
    higher ChangeID), so a late or re-sent change never overrides a newer one.
    Changes arrive in ``landing`` (default ``base``).
    """
    schema, _ = TABLES["booking_status_changes"]
    columns = schema.fieldNames()
    # Readers find a table even when no change has arrived yet.
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/batch=start")

    def store(batch: DataFrame, batch_id: int) -> None:
        latest_changes(batch).select(*columns).write.mode("overwrite").parquet(f"{root}/batch={batch_version(batch_id)}")

    query = (
        read_stream(spark, landing or base, "booking_status_changes", max_files_per_trigger)
        .writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    run_until_drained(query)
    stored = spark.read.schema(schema).parquet(root).select(*columns)
    return apply_changes(read_bookings(spark, base), latest_changes(stored))


def stream_apply_booking_changes(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Bookings after the whole change feed was applied as a stream; a call with an earlier ``run`` folder resumes it."""
    run = run or warehouse_path(spark, "streams", "booking_changes", new_run_id())
    return stream_apply_booking_changes_to(spark, base, f"{run}/store", f"{run}/checkpoint")
