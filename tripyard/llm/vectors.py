"""Vector columns as numpy matrices, without rows that no distance can be taken of."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vector: str, **columns: str | Column) -> tuple[DataFrame, int]:
    """(``columns`` under their new names and ``vector`` as doubles, dimensions) of rows with a whole vector.

    ``columns`` must name an ``id``. A vector that is null or empty, or holds a null, NaN or infinite
    component, is left out. So is one whose length differs from that of the smallest id's vector.
    """
    rows = table.select(*[F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in columns.items()], F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & (F.size("vector") > 0))
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").select(F.size("vector")).first()
    dims = first[0] if first else 0
    return rows.filter(F.size("vector") == dims), dims


def matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """A list column without nulls as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
