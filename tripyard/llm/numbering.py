"""Consecutive numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which each group is dealt; a group's sort is spread over as many tasks.
PARTS = 1024


def number_rows(df: DataFrame, group: str, order: list[str], column: str, parts: int = PARTS) -> DataFrame:
    """Add ``column``: 0, 1, 2 ... within each value of ``group``, every number used once.

    Groups are dealt into parts by a hash of ``order``, rows are numbered inside each part, and the
    counts of the parts before it are added. So no task holds a whole group. ``order`` should tell
    rows apart; if it doesn't, equal rows get their numbers in any order. ``df`` is read twice.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_part")
        .agg(F.count("*").alias("_n"))
        .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (
        dealt.withColumn("_row", inside)
        .join(starts, [group, "_part"])
        .withColumn(column, F.col("_start") + F.col("_row"))
        .drop("_part", "_row", "_start")
    )
