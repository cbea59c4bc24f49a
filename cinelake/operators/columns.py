"""Projection and null-handling operators over DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def normalize_name(name: str) -> str:
    """Lower-case, trim, then turn each space into ``_``; other punctuation stays."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name` in one projection.

    Two columns that normalize to the same name raise, since a silent
    collision would make later selections ambiguous.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, norm in zip(df.columns, names):
        if norm in seen:
            raise ValueError(f"columns {seen[norm]!r} and {raw!r} both normalize to {norm!r}")
        seen[norm] = raw
    if names == df.columns:
        return df
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; a name that is absent is ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_present(df: DataFrame, allowed: Iterable[str]) -> DataFrame:
    """Keep the allowed columns that exist, in the input's order."""
    allow = set(allowed)
    return df.select(*[c for c in df.columns if c in allow])


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep columns in the given order; an absent column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*columns)


def fill_by_column(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with a per-column default; empty strings stay."""
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"cannot fill absent columns: {missing}")
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def fill_by_type(df: DataFrame, value: Any) -> DataFrame:
    """Replace nulls only in the columns whose type matches the value's kind."""
    if isinstance(value, str):
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    elif isinstance(value, (int, float)) and not isinstance(value, bool):
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    else:
        raise TypeError(f"unsupported fill value {value!r}")
    return fill_by_column(df, {c: value for c in cols}) if cols else df


def with_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Add or overwrite literal columns (source tags, placeholders)."""
    return df.withColumns({c: F.lit(v) for c, v in values.items()})


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any (or any listed) column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def lower_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name, as a SQL client presents results."""
    return df.toDF(*[c.lower() for c in df.columns])
