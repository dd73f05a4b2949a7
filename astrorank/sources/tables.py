"""Typed readers, key checks and table writers.

Every reader applies the declared schema (no inference) and selects the declared
columns, so extra input columns are dropped and Catalyst prunes unread ones at
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.operators.materialize import materialize
from astrorank.sources import schemas


def table_path(base: str, name: str) -> str:
    """Location of a named table below a folder: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one routing table with its declared schema."""
    schema, _ = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name)).select(*schema.fieldNames())


def read_agents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "space_travel_agents")


def read_assignments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "assignment_history")


def read_bookings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bookings")


def read_status_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "booking_status_changes")


def read_leads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "leads")


def read_dump_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "history_dump_lines")


@dataclass(frozen=True)
class History:
    """The three tables the statistics are computed from."""

    agents: DataFrame
    assignments: DataFrame
    bookings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "History":
        return cls(read_agents(spark, base), read_assignments(spark, base), read_bookings(spark, base))

    def with_bookings(self, bookings: DataFrame) -> "History":
        return History(self.agents, self.assignments, bookings)


def key_problems(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or occur in more than one row, with their row counts.

    One shuffle on the key with map-side partial counts, so a hot key costs one
    partial row per input partition, not one row per occurrence.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("Rows"))
        .where(F.col(key).isNull() | (F.col("Rows") > 1))
    )


class KeyViolation(ValueError):
    """Raised when a table that must have a unique, non-null key does not."""


def require_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Fail when ``key`` has a null or repeated value; reads only the key column."""
    bad = key_problems(df.select(key), key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{row[key]!r} x{row['Rows']}" for row in bad)
        raise KeyViolation(f"{table}.{key} must be unique and non-null; violations include {shown}")


def replace_table(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path`` as Parquet, replacing earlier contents.

    An overwrite removes the old table before it runs the plan.  So the new
    rows are first stored completely in the work folder: if computing them
    fails, the old table stays, and ``df`` may read the table it replaces.
    """
    materialize(df).write.mode("overwrite").parquet(path)
