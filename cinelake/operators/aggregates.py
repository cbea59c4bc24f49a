"""Aggregations, survivorship, top-k and set operators.

Survivorship (one row per key) is written as an aggregate of a struct
rather than a window: the aggregate combines partially on the map side, so
a key that holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.scalars import half_up_pct, quote

ALL = "All"


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates (nulls equal nulls)."""
    return df.distinct()


def best_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str],
    largest: bool = False,
) -> DataFrame:
    """One row per key: the payload of the row that is smallest (or largest) by ``order``.

    ``order`` is compared field by field, then the payload breaks any
    remaining tie, so the survivor is deterministic. Implemented as
    ``min``/``max`` of a struct, which aggregates partially before the shuffle.
    Order items are column names or Columns.
    """
    if all(isinstance(o, str) for o in order):
        return best_per_key_sql(df, keys, [quote(o) for o in order], payload, largest)
    order_fields = [
        (o if isinstance(o, Column) else F.col(o)).alias(f"_o{i}") for i, o in enumerate(order)
    ]
    payload_fields = [F.col(p).alias(f"_p{i}") for i, p in enumerate(payload)]
    agg = F.max if largest else F.min
    best = agg(F.struct(*order_fields, *payload_fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best._p{i}").alias(p) for i, p in enumerate(payload)]
    )


def best_per_key_sql(
    df: DataFrame, keys: Sequence[str], order_sql: Sequence[str], payload: Sequence[str], largest: bool = False
) -> DataFrame:
    """:func:`best_per_key` with the order given as SQL expressions, built in one call."""
    fields = [f"'_o{i}', {o}" for i, o in enumerate(order_sql)]
    fields += [f"'_p{i}', {quote(p)}" for i, p in enumerate(payload)]
    agg = "max" if largest else "min"
    best = F.expr(f"{agg}(named_struct({', '.join(fields)}))").alias("_best")
    return df.groupBy(*keys).agg(best).selectExpr(
        *[quote(k) for k in keys], *[f"_best._p{i} AS {quote(p)}" for i, p in enumerate(payload)]
    )


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep one whole row per key, the smallest by ``order_by`` then by every other column.

    ``order_by`` holds values compared ascending (nulls first); negate a
    number, or use :func:`best_per_key` with ``largest=True``, to prefer large ones.
    """
    payload = [c for c in df.columns if c not in keys]
    return best_per_key(df, keys, list(order_by or []), payload).select(*df.columns)


def group_count(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per non-null key, in key order."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(key)


def group_count_distinct(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Distinct non-null values of ``column`` per non-null key, in key order."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(column).alias(name))
        .orderBy(key)
    )


def count_distinct_values(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Global distinct non-null count per column (output name -> column); 0 on empty input."""
    return df.agg(*[F.count_distinct(c).alias(name) for name, c in columns.items()])


def row_count(df: DataFrame, name: str = "records") -> DataFrame:
    """Count all rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def column_bounds(df: DataFrame, column: str, lo: str = "min", hi: str = "max") -> DataFrame:
    """Global minimum and maximum of a column; nulls on empty input."""
    return df.agg(F.min(column).alias(lo), F.max(column).alias(hi))


def share_of_total(counts: DataFrame, column: str = "n", name: str = "pct") -> DataFrame:
    """Each count as a percentage of the rows passed in, half up to one decimal.

    ``counts`` is a small table of counts (a top-k cut or one row per
    platform), so the total is a window over those few rows, computed in
    the same pass rather than by evaluating the counts twice.
    """
    total = F.sum(column).over(Window.partitionBy())
    return counts.withColumn(name, half_up_pct(F.col(column), total))


def top_values(df: DataFrame, column: str, k: int | None = None, name: str = "n") -> DataFrame:
    """Frequencies of non-null values, largest first, ties by value ascending; cut at k."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
    ordered = counts.orderBy(F.col(name).desc(), F.col(column).asc())
    return ordered.limit(k) if k is not None else ordered


def option_list(df: DataFrame, column: str, first: str = ALL) -> DataFrame:
    """Sorted distinct values with ``first`` at position 0, as (position, option).

    The window runs over the distinct value domain (a filter's choices),
    not over the rows.
    """
    values = df.select(F.col(column).alias("option")).where(F.col("option").isNotNull()).distinct()
    ranked = values.select(
        F.row_number().over(Window.orderBy("option")).cast("int").alias("position"), "option"
    )
    head = df.sparkSession.range(1).select(F.lit(0).alias("position"), F.lit(first).alias("option"))
    return head.unionByName(ranked).orderBy("position")


def first_groups(df: DataFrame, key: str, n: int = 5, name: str = "n") -> DataFrame:
    """Counts for the first ``n`` keys in key order (not the largest counts)."""
    return group_count(df, key, name).limit(n)


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by a total order, numbered 1..k.

    The limit runs as a distributed top-k; numbering then sees only k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by a total order, numbered 1..k.

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle, so a large group is cut to k rows per map task first.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """N-way UNION ALL aligned by column name; differing column sets raise."""
    return reduce(DataFrame.unionByName, list(frames))
