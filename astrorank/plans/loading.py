"""Loading jobs: typed, key-checked copies of the source tables, dump parsing and merging.

Each job reads with the declared schema, checks what must hold, and replaces
the stored table in one overwrite (Spark's commit protocol publishes the new
files only when every task succeeded).  Output locations default to folders
below the shared work folder, one for each source folder, and can be given explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from astrorank.session import stored_table_path
from astrorank.sources import dump
from astrorank.sources import tables as t


def _store(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    t.replace_table(df, out)
    return spark.read.parquet(out)


def load_agent_profiles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The roster under its declared types, stored after checking that AgentID is unique and non-null."""
    agents = t.read_agents(spark, base)
    t.require_unique_key(agents, "AgentID", "space_travel_agents")
    return _store(spark, agents, out or stored_table_path(spark, base, "agents"))


def load_assignment_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Past assignments under their declared types, stored after checking the AssignmentID key."""
    assignments = t.read_assignments(spark, base)
    t.require_unique_key(assignments, "AssignmentID", "assignment_history")
    return _store(spark, assignments, out or stored_table_path(spark, base, "assignments"))


def load_bookings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Booking outcomes under their declared types, every row kept (repeats and conflicts count)."""
    return _store(spark, t.read_bookings(spark, base), out or stored_table_path(spark, base, "bookings"))


def load_assignment_dump(spark: SparkSession, base: str, out: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Archived dump lines parsed into typed assignment rows; bad or repeated tuples go to a quarantine table."""
    rows, rejected = dump.parse_dump_lines(t.read_dump_lines(spark, base))
    out = out or stored_table_path(spark, base, "archived_assignments")
    quarantine = quarantine or stored_table_path(spark, base, "archived_assignments_quarantine")
    t.replace_table(rejected, quarantine)
    return _store(spark, rows.select(*dump.ASSIGNMENT_FIELDS), out)


def merge_dump_into_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Assignment history with archived assignments added; the history's row wins for a shared id."""
    rows, _ = dump.parse_dump_lines(t.read_dump_lines(spark, base))
    merged = dump.merge_into_history(t.read_assignments(spark, base), rows)
    return _store(spark, merged, out or stored_table_path(spark, base, "merged_assignments"))
