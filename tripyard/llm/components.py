"""Connected components of a large link table, by aggregates and joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id in a link; the component is its smallest reachable id.

    Alternates two steps until no link changes. First every node passes its smallest neighbour on to
    its larger neighbours, then every node links its smaller neighbours to the smallest of them. All
    links end at their component's smallest id after a number of rounds that grows with the logarithm
    of the longest chain. Each round is cut off by a checkpoint.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high <> low").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        wide = both.join(smallest, "high").filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        # A node with no larger neighbour keeps its link to the smallest one.
        up = smallest.filter("least < high").select("high", F.col("least").alias("low"))
        wide = wide.unionByName(up).distinct()
        least = wide.groupBy("high").agg(F.min("low").alias("least"))
        narrow = wide.join(least, "high")
        edges = (
            narrow.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .filter("high <> low")
            .unionByName(least.select("high", F.col("least").alias("low")))
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    )
