"""Orderings that decide which change of a key wins.

The newest-change rule picks, per key: the highest commit version, then
(optionally) the highest sequence number, then a non-delete before a delete,
then the larger payload value with null lowest, then an update before an
insert.  Rows still tied after that are identical in every column that is
returned, so which of them is taken does not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import DELETE, UPDATE, UPDATE_POSTIMAGE


def orderable(df: DataFrame, name: str) -> Column:
    """A comparable stand-in for a column: maps become their sorted entries."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(F.col(name)))
    return F.col(name)


def live_first(change_type: str) -> Column:
    """Sort key that puts inserts and updates before deletes."""
    return F.when(F.col(change_type) == DELETE, F.lit(0)).otherwise(F.lit(1)).desc()


def update_first(change_type: str) -> Column:
    """Sort key that puts an update (or update post-image) before an insert."""
    return F.when(F.col(change_type).isin(UPDATE, UPDATE_POSTIMAGE), F.lit(1)).otherwise(F.lit(0)).desc()


def within_version_order(df: DataFrame, change_type: str, payload, sequence: str | None = None) -> list[Column]:
    """Tie-break among changes of one key inside one commit version."""
    cols = []
    if sequence:
        cols.append(F.col(sequence).desc_nulls_last())
    cols.append(live_first(change_type))
    cols.extend(orderable(df, p).desc_nulls_last() for p in payload)
    cols.append(update_first(change_type))
    return cols


def newest_first(df: DataFrame, version: str, change_type: str, payload, sequence: str | None = None) -> list[Column]:
    """Total order of a key's changes from newest to oldest."""
    return [F.col(version).desc()] + within_version_order(df, change_type, payload, sequence)
