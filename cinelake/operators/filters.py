"""Row filters with the null rules the dashboard expects.

Negative filters keep nulls (a missing value is not an excluded value),
while plain comparisons drop them, as SQL does.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "All"


def current_rows(dim: DataFrame, flag: str = "is_current") -> DataFrame:
    """Keep the current versions of a versioned dimension."""
    return dim.where(F.col(flag))


def filter_above(df: DataFrame, column: str, floor: Any) -> DataFrame:
    """Strict ``column > floor``; nulls drop."""
    return df.where(F.col(column) > F.lit(floor))


def exclude_values(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """NOT IN that keeps rows whose value is null."""
    return df.where(~F.coalesce(F.col(column).isin(list(values)), F.lit(False)))


def exclude_sentinel(df: DataFrame, column: str, sentinel: Any = "Unknown") -> DataFrame:
    """Drop rows equal to the sentinel; nulls stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(sentinel)))


def optional_equals(df: DataFrame, column: str, choice: Any) -> DataFrame:
    """Exact equality, skipped entirely when the choice is ``All`` or None."""
    if choice is None or choice == ALL:
        return df
    return df.where(F.col(column) == F.lit(choice))


def filter_between(df: DataFrame, column: str, lo: Any = None, hi: Any = None) -> DataFrame:
    """Inclusive range filter; an open end is skipped."""
    cond = None
    if lo is not None:
        cond = F.col(column) >= F.lit(lo)
    if hi is not None:
        upper = F.col(column) <= F.lit(hi)
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)
