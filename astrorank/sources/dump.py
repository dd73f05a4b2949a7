"""Parse archived SQL dumps of the assignment history, one tuple per text line.

The dump text is a table of lines (file, line number, text) and is parsed with
built-in regular-expression functions, so each executor parses its share of the
lines inside whole-stage code generation.  A tuple line starts with ``(`` and
ends with ``),`` or ``);`` after one trailing carriage return is dropped; DDL,
``INSERT`` and blank lines are skipped.  A tuple is valid when it holds exactly
six fields: integer id, integer or NULL agent, three single-quoted strings or
NULL (a doubled quote stands for one quote; commas inside quotes are text) and
a quoted real date-time ``'YYYY-MM-DD HH:MM:SS'`` (read as UTC) or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INT = r"(-?\d+)"
_INT_OR_NULL = r"(-?\d+|NULL)"
_STR_OR_NULL = r"('(?:[^']|'')*+'|NULL)"  # possessive: matches long strings without a stack of retries
_TS_OR_NULL = r"('\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'|NULL)"
_SEP = r"\s*,\s*"
# A whole tuple line: six fields in order, then the closing parenthesis and ',' or ';'.
TUPLE_PATTERN = (
    r"^\(\s*" + _INT + _SEP + _INT_OR_NULL + _SEP + _STR_OR_NULL + _SEP + _STR_OR_NULL + _SEP
    + _STR_OR_NULL + _SEP + _TS_OR_NULL + r"\s*\)[,;]$"
)

ASSIGNMENT_FIELDS = ["AssignmentID", "AgentID", "CustomerName", "CommunicationMethod", "LeadSource",
                     "AssignedDateTime"]


def _group(text: Column, index: int) -> Column:
    return F.regexp_extract(text, TUPLE_PATTERN, index)


def _sql_string(raw: Column) -> Column:
    """A quoted SQL literal to its value: NULL is null, '' inside is one quote."""
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(raw == F.lit("NULL"), F.lit(None).cast("string")).otherwise(F.replace(inner, F.lit("''"), F.lit("'")))


def _sql_timestamp(raw: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as a UTC timestamp; null for NULL or an impossible date-time."""
    def part(start: int, length: int) -> Column:
        return F.substring(raw, start, length).cast("int")

    return F.try_make_timestamp(
        part(2, 4), part(7, 2), part(10, 2), part(13, 2), part(16, 2), part(19, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )


def parse_dump_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split dump lines into (valid assignment rows with DumpFile and LineNo, quarantined tuples).

    Quarantined rows carry DumpFile, LineNo, the line and a Reason: ``malformed``
    when the tuple does not parse, ``repeated_key`` when an earlier line of the
    same file already holds a valid tuple with its AssignmentID.
    """
    text = F.regexp_replace(F.col("Line"), r"\r\z", "")
    tuples = lines.select("DumpFile", "LineNo", "Line", text.alias("_text")).where(
        F.startswith(F.col("_text"), F.lit("(")) & (
            F.endswith(F.col("_text"), F.lit("),")) | F.endswith(F.col("_text"), F.lit(");"))
        )
    )
    t = F.col("_text")
    agent_raw, ts_raw = _group(t, 2), _group(t, 6)
    parsed = tuples.select(
        "DumpFile", "LineNo", "Line",
        t.rlike(TUPLE_PATTERN).alias("_shape"),
        _group(t, 1).try_cast("bigint").alias("AssignmentID"),
        F.when(agent_raw == F.lit("NULL"), F.lit(None).cast("bigint")).otherwise(agent_raw.try_cast("bigint"))
        .alias("AgentID"),
        F.when(agent_raw == F.lit("NULL"), F.lit(True)).otherwise(agent_raw.try_cast("bigint").isNotNull())
        .alias("_agent_ok"),
        _sql_string(_group(t, 3)).alias("CustomerName"),
        _sql_string(_group(t, 4)).alias("CommunicationMethod"),
        _sql_string(_group(t, 5)).alias("LeadSource"),
        F.when(ts_raw == F.lit("NULL"), F.lit(None).cast("timestamp")).otherwise(_sql_timestamp(ts_raw))
        .alias("AssignedDateTime"),
        ((ts_raw == F.lit("NULL")) | _sql_timestamp(ts_raw).isNotNull()).alias("_ts_ok"),
    )
    valid_shape = (
        F.col("_shape") & F.col("AssignmentID").isNotNull() & F.col("_agent_ok") & F.col("_ts_ok")
    )
    first_in_file = Window.partitionBy("DumpFile", "AssignmentID").orderBy("LineNo")
    valid = parsed.where(valid_shape).withColumn("_n", F.row_number().over(first_in_file))
    rows = valid.where(F.col("_n") == 1).select("DumpFile", "LineNo", *ASSIGNMENT_FIELDS)
    repeats = valid.where(F.col("_n") > 1).select("DumpFile", "LineNo", "Line", F.lit("repeated_key").alias("Reason"))
    malformed = parsed.where(~valid_shape).select("DumpFile", "LineNo", "Line", F.lit("malformed").alias("Reason"))
    return rows, malformed.unionByName(repeats)


def merge_into_history(history: DataFrame, archived: DataFrame) -> DataFrame:
    """Upsert archived assignments: one row per AssignmentID, the history's row winning unchanged.

    An id that several dump files hold is taken from the first file and line.
    Rerunning with the same archive leaves the result unchanged, since every
    archived id is then already present in the history side.
    """
    history = history.select(*ASSIGNMENT_FIELDS)
    first = F.min_by(F.struct(*ASSIGNMENT_FIELDS[1:]), F.struct("DumpFile", "LineNo")).alias("_row")
    archived = archived.groupBy("AssignmentID").agg(first).select("AssignmentID", "_row.*")
    missing = archived.select(*ASSIGNMENT_FIELDS).join(history.select("AssignmentID"), "AssignmentID", "left_anti")
    return history.unionByName(missing)
