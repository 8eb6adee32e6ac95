"""Column-level table operators: tag, conform, cast, rename, drop, flag.

Each returns a new DataFrame through a single ``select`` or ``withColumns``,
so long chains collapse into one projection and stay in generated code.
All compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.trips import indicator, uniform_value


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Tag every row with literal columns, replacing columns of the same name."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Change column types in place, keeping names; unparsable values become NULL."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns; an absent name is not an error."""
    return df.drop(*names)


def conform(
    df: DataFrame, schema: T.StructType | Sequence[str], defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Project onto a target layout, in its order.

    Listed columns must exist unless ``defaults`` gives a sentinel for them, in
    which case the sentinel is added with the target type. Columns not listed
    are dropped. NULLs in existing columns stay NULL. Conforming twice gives the
    same table.
    """
    defaults = dict(defaults or {})
    if isinstance(schema, T.StructType):
        fields = [(f.name, f.dataType) for f in schema.fields]
    else:
        fields = [(name, None) for name in schema]
    present = set(df.columns)
    out: list[Column] = []
    for name, dtype in fields:
        if name in present:
            c = F.col(name) if dtype is None else F.col(name).try_cast(dtype)
        elif name in defaults:
            c = F.lit(defaults[name]) if dtype is None else F.lit(defaults[name]).cast(dtype)
        else:
            raise ValueError(f"column {name!r} is missing and has no default")
        out.append(c.alias(name))
    return df.select(*out)


def with_indicator(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Add ``name``: 1 where ``predicate`` holds, else 0 (NULL counts as 0)."""
    return df.withColumn(name, indicator(predicate))


def with_uniform(
    df: DataFrame, name: str, keys: Sequence[str] | None = None, low: float = 0.0, high: float = 1.0, seed: int = 42
) -> DataFrame:
    """Add a repeatable uniform value in [low, high) derived from the row's values.

    The value depends only on the seed and ``keys`` (all columns by default):
    equal rows get equal values, and any input split or rerun gives the same.
    """
    keys = list(keys) if keys is not None else list(df.columns)
    return df.withColumn(name, uniform_value(keys, seed, low, high))


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str, columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Inner equi-join with a lookup table on one key, returning renamed columns from both sides.

    ``columns`` maps output names to qualified inputs ('left.name' or
    'right.name'), so equal column names on both sides (which Spark resolves
    case-insensitively) never clash. NULL keys do not match; repeated keys
    multiply. The join strategy is left to the optimizer: a lookup small by
    its statistics is broadcast, a large one is shuffled.
    """
    left, right = df.alias("left"), lookup.alias("right")
    joined = left.join(right, F.col(f"left.{on}") == F.col(f"right.{on}"), "inner")
    return joined.select(*[F.col(src).alias(out) for out, src in columns.items()], *[F.col(f"left.{k}") for k in keep])
