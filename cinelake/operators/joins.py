"""Equi-joins used to attach surrogate keys and dimension attributes.

Large dimensions are joined with a shuffle and left to adaptive execution,
which switches to a broadcast at run time when the real size is small and
splits skewed partitions of the big side. Only a side whose row count has
been checked against a bound is broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table is broadcast explicitly.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unchanged, so the join falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_key(
    rows: DataFrame, dim: DataFrame, key: str | Sequence[str], id_col: str, small: bool = False
) -> DataFrame:
    """Left join on a same-named natural key to fetch a surrogate key.

    The dimension must be unique on the key, so the row count holds.
    """
    keys = [key] if isinstance(key, str) else list(key)
    side = dim.select(*keys, id_col)
    if small:
        side = broadcast_if_small(side)
    return rows.join(side, keys, "left")


def lookup_on(rows: DataFrame, dim: DataFrame, left: str, right: str, small: bool = False) -> DataFrame:
    """Left join on differently named keys; both key columns are kept."""
    side = broadcast_if_small(dim) if small else dim
    return rows.join(side, rows[left] == side[right], "left")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join a fact to dimensions by surrogate key; orphans and null keys drop."""
    out = fact
    for dim, id_col in dims:
        out = out.join(dim, id_col, "inner")
    return out


def enrich_left(df: DataFrame, other: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Attach optional attributes from another table; unmatched rows get null."""
    return df.join(other.select(key, *columns), key, "left")
