"""Number the rows of each group in order, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from astrorank.operators.materialize import materialize


def numbered(rows: DataFrame, group: str, order: list[str], name: str = "place") -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2... within each ``group`` by ``order``, nulls first.

    Rows are sorted into ranges of ``group`` and ``order``, so a large group lies
    in many tasks.  Each task numbers its own rows; a group's count in the ranges
    before is added.  The ranges are stored first, so that a repeated task
    finds the same rows.  Rows equal in all these columns share a range and get their numbers
    in no fixed order, so let ``order`` end in a unique column where such groups may be large.
    ``group`` must not be null.
    """
    ranges = materialize(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy(group, "_range").orderBy(*order)
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
               .select(group, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    return (ranges.withColumn(name, F.row_number().over(inside).cast("long") - 1).join(offsets, [group, "_range"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before"))
