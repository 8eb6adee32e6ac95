"""Drop most rows that a join would drop anyway, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in the filter: 16 MB to broadcast, whatever the number of keys.
BITS = 1 << 27
_BITS_A_ROW = 1 << 15  # what Spark's bitmap functions put in one row


def possible_matches(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` whose ``key`` is in ``keys``, and some others.

    The keys' hashes set bits of a bitmap of fixed size. The more keys there are for its bits, the more
    other rows stay, so follow it with the join itself.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    rows = (
        keys.select(place.alias("_bit"))
        .groupBy(F.floor(F.col("_bit") / _BITS_A_ROW).alias("_row"))
        .agg(F.bitmap_construct_agg(F.col("_bit") % _BITS_A_ROW).alias("_map"))
    )
    bit = place % _BITS_A_ROW
    byte = F.conv(F.hex(F.substring("_map", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        df.withColumn("_row", F.floor(place / _BITS_A_ROW))
        .join(F.broadcast(rows), "_row")
        .filter(F.getbit(byte, (bit % 8).cast("int")) == 1)
        .select(df.columns)
    )
