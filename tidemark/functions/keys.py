"""Key matching between two aliased DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_match(left: str, right: str, keys, null_safe: bool = True) -> Column:
    """Join condition matching ``left.k`` with ``right.k`` for every key column.

    ``null_safe`` makes a null key equal to a null key (``<=>``), which is how
    the default sync treats a null origin: as one key.  With plain equality a
    null key never matches, as in a SQL ``MERGE ... ON t.k = s.k``.
    """
    parts = []
    for k in keys:
        lc, rc = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        parts.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    return reduce(lambda a, b: a & b, parts)


_DEFAULTS = {
    T.StringType: "", T.LongType: 0, T.IntegerType: 0, T.ShortType: 0, T.ByteType: 0,
    T.DoubleType: 0.0, T.FloatType: 0.0, T.BooleanType: False,
}


def with_join_keys(df: DataFrame, keys) -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for the key columns.

    Plain equality on the stand-ins equals null-safe equality on the keys.
    Because they are real columns, a window or aggregation partitioned by
    them and a join on them share one hash partitioning, so the join needs
    no second shuffle.  Texts, numbers and booleans stand in as the value with
    nulls replaced, and a null flag; every other type as a struct around the
    value, in which two nulls are equal.
    """
    cols = []
    for i, k in enumerate(keys):
        dtype = type(df.schema[k].dataType)
        if dtype in _DEFAULTS:
            df = df.withColumn(f"_jk{i}", F.coalesce(F.col(k), F.lit(_DEFAULTS[dtype]).cast(df.schema[k].dataType)))
            df = df.withColumn(f"_jn{i}", F.col(k).isNull())
            cols += [f"_jk{i}", f"_jn{i}"]
        else:
            df = df.withColumn(f"_jk{i}", F.struct(F.col(k).alias("key")))
            cols.append(f"_jk{i}")
    return df, cols
