"""Approximate aggregates with stated error bounds.

All are mergeable sketches that Spark runs as partial aggregates: each task
builds a fixed-size summary, summaries merge after the shuffle, and memory per
group stays bounded however many rows a group (or a hot key) holds.

* quantiles: Greenwald-Khanna summaries (``percentile_approx``); with accuracy
  ``a`` the rank error is at most ``1/a`` of the group's rows;
* distinct counts: HyperLogLog++ (``approx_count_distinct``); relative standard
  deviation ``rsd``;
* heavy hitters: exact partial counts per key (keys are bounded by the zone
  grid), then a share threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error of percentile_approx is 1/accuracy of the group's size.
QUANTILE_ACCURACY = 10_000

# HyperLogLog++ relative standard deviation: 1% keeps 5% bounds at five sigma.
DISTINCT_RSD = 0.01


def quantiles(df: DataFrame, value: Column | str, qs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per q: an observed value whose rank is within n/accuracy of q*n (NULLs ignored)."""
    v = F.col(value) if isinstance(value, str) else value
    qs = [float(q) for q in qs]
    summary = df.agg(F.percentile_approx(v, qs, accuracy).alias("_v"))
    arr = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return summary.select(F.explode(arr).alias("_p")).select(F.col("_p.q").alias("q"), F.col("_p.v").alias("value"))


def grouped_median(
    df: DataFrame, keys: Sequence[str], value: Column | str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per group: exact row count and an approximate median of ``value``."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(v, 0.5, accuracy).alias("median")
    )


def distinct_estimate(
    df: DataFrame, keys: Sequence[str], columns: Sequence[Column], rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per group: exact rows and an estimate of distinct value tuples of ``columns``.

    The tuple is hashed to 64 bits first (NULL-safe, so NULL equals NULL);
    the sketch never holds the values themselves.
    """
    h = F.xxhash64(*columns)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(h, rsd).alias("estimate")
    )


def heavy_hitters(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Key tuples holding at least ``min_share`` of all rows, with their counts (NULL is a value).

    Counts are per-key partial aggregates (bounded memory per task for a
    bounded key grid such as zone pairs); the total is a scalar subquery over
    the aggregated counts, so the input is scanned once.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    # Scalar subquery: the total is computed once and broadcast as a value.
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= F.lit(float(min_share)) * total)
