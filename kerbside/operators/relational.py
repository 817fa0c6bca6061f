"""Grouping and joining operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """One row per key combination with the maximum of ``column`` under its own name.

    NULL keys form groups of their own.  Planned as a partial aggregate before
    the shuffle and a final one after it, so a hot key is collapsed on the map
    side.
    """
    return df.groupBy(*keys).agg(F.max(column).alias(column))


def attach_by_key(df: DataFrame, derived: DataFrame, key: str) -> DataFrame:
    """Inner equi-join attaching ``derived``'s columns by ``key``.

    NULL keys find no partner, and a key on k rows of each side gives k*k
    rows.  The left side's columns come first, then the derived ones.
    """
    extra = [c for c in derived.columns if c != key]
    return df.join(derived, on=key, how="inner").select(*df.columns, *extra)


def latest_by_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest by ``order``, then by every column.

    Written as ``max`` of a struct of the order columns followed by the row,
    so it is an aggregation with a map-side partial step: a key repeated on
    many rows is reduced before the shuffle, unlike a window ranking, which
    would put every version of a hot key into one task.
    """
    cols = df.columns
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(f"`{c}`").alias(f"_c{i}") for i, c in enumerate(cols)])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(f"_best._c{i}").alias(c) for i, c in enumerate(cols)])
