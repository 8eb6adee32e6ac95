"""How many intervals hold at the same time, by a sweep over their ends that no single task does alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.clock import hour_number, hour_start


def daily_peaks(intervals: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """(day, peak, at) of each date on which an interval holds: the most at one instant, and the first such instant.

    An interval holds from ``start`` until just before ``end``; both are zone-free timestamps and ``end`` is
    later. Changes are summed per instant and per hour. A running total over the hours, one row each, says
    how many intervals enter an hour; inside it a window sums the changes. So a window holds one hour's
    instants, or the hours, but never all ends.
    """
    changes = (
        intervals.select(F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))).alias("e"))
        .groupBy("e.at")
        .agg(F.sum("e.change").alias("change"))
        .withColumn("hour", hour_number("at"))
    )
    in_order = Window.orderBy("hour")
    hours = (
        changes.groupBy("hour")
        .agg(F.sum("change").alias("change"), F.min("at").alias("first_at"))
        .withColumn("after", F.sum("change").over(in_order))
        .withColumn("next_at", F.lead("first_at").over(in_order))
    )
    entering = hours.select("hour", (F.col("after") - F.col("change")).alias("before"))
    inside = Window.partitionBy("hour").orderBy("at")
    levels = changes.join(entering, "hour").select("at", (F.col("before") + F.sum("change").over(inside)).alias("level"))
    # What holds over midnight counts from there, also on dates without any start or end.
    first_midnight = F.to_date(hour_start("hour")) + 1
    last_midnight = F.to_date(F.col("next_at") - F.expr("INTERVAL '0.000001' SECOND"))
    midnights = (
        hours.filter((F.col("after") > 0) & (last_midnight >= first_midnight))
        .select(F.explode(F.sequence(first_midnight, last_midnight)).alias("day"), F.col("after").alias("level"))
        .select(F.col("day").cast("timestamp_ntz").alias("at"), "level")
    )
    return (
        levels.unionByName(midnights)
        .filter("level > 0")
        .groupBy(F.to_date("at").alias("day"))
        .agg(F.max("level").alias("peak"), F.min_by("at", F.struct(-F.col("level"), F.col("at"))).alias("at"))
    )


def after_quiet_spells(instants: DataFrame, at: str, gap: Column, by: Sequence[str] = ()) -> DataFrame:
    """(*``by``, ``at``, ``first_at``) of each distinct instant: the start of its run, where runs are ``gap`` or more apart.

    Each combination of the columns ``by``, which must not be NULL, has runs of its own. Windows hold the instants
    of one date. What a date needs to know of earlier ones, the last instant and the last start, comes from tables
    with one row per date.
    """
    instants = instants.select(*by, F.col(at).alias("at")).distinct().withColumn("day", F.to_date("at"))
    date = [*by, "day"]
    earlier = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*date).orderBy("at")
    days = instants.groupBy(*date).agg(F.max("at").alias("last_at")).select(*date, F.last("last_at").over(earlier).alias("day_before"))
    before = F.coalesce(F.lag("at").over(inside), "day_before")
    starts = instants.join(days, date).withColumn("before", before).select(*date, "at", F.when(F.col("before").isNull() | (F.col("at") >= F.col("before") + gap), F.col("at")).alias("start"))
    open_runs = starts.groupBy(*date).agg(F.max("start").alias("start")).select(*date, F.last("start", ignorenulls=True).over(earlier).alias("open"))
    return starts.join(open_runs, date).select(*by, F.col("at").alias(at), F.coalesce(F.last("start", ignorenulls=True).over(inside), "open").alias("first_at"))
