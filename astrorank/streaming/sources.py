"""Stream sources over the stored tables and a runner for bounded runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from astrorank.sources import schemas


def stream_path(base: str, name: str) -> str:
    """Path of a table as a file-stream source; the brace glob matches a single file or a folder of files."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream with its declared schema (file sources never infer)."""
    schema, _ = schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(base, name))


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything it found and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_version(batch_id: int) -> str:
    """A micro-batch id as a name that sorts in order."""
    return f"{batch_id:012d}"
