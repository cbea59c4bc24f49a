"""Data-quality reports and checks: schemas, profiles, duplicates, lateness and star-schema integrity."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from cinelake.functions.scalars import INT_TEXT_PATTERN, sql_string, utc_date
from cinelake.operators.aggregates import first_groups, group_count
from cinelake.operators.columns import normalize_name
from cinelake.operators.joins import broadcast_if_small
from cinelake.plans import silver as S
from cinelake.sources.raw import RawFeeds

# Columns that cleaning turns into integers, by raw table.
INT_COLUMNS = {
    "title_feed": ("release_year",),
    "film_locations": ("release_year",),
    "theatre_list": ("average_ticket_price", "total_seats", "no_screens"),
}

# Raw table and required columns behind each manifest tag.
TAG_REQUIREMENTS = {
    **{tag: ("title_feed", S.CATALOG_REQUIRED) for tag in S.CATALOG_TAGS},
    S.FILM_TAG: ("film_metadata", S.FILM_REQUIRED),
    S.LOCATION_TAG: ("film_locations", S.LOCATION_REQUIRED),
    S.THEATRE_TAG: ("theatre_list", S.THEATRE_REQUIRED),
}


def _one_row_union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feed_schema_report(feeds: RawFeeds) -> DataFrame:
    """One row per manifest file and required column: is the column present?

    Names compare after header normalization; extra columns are ignored.
    """
    spark = feeds.manifest.sparkSession
    rows = []
    for tag, (table, required) in TAG_REQUIREMENTS.items():
        have = {normalize_name(c) for c in feeds.table(table).columns}
        rows.extend((tag, col, col in have) for col in required)
    schema = StructType(
        [StructField("tag", StringType()), StructField("column_name", StringType()), StructField("present", BooleanType())]
    )
    needs = spark.createDataFrame(rows, schema)
    files = feeds.manifest.select("file_name", "tag")
    return files.join(F.broadcast(needs), "tag", "inner").select("file_name", "column_name", "present")


def require_feed_columns(report: DataFrame) -> None:
    """Fail with one error naming every missing required column."""
    missing = report.where(~F.col("present")).select("file_name", "column_name").collect()
    if missing:
        names = ", ".join(f"{r['file_name']}.{r['column_name']}" for r in missing)
        raise S.MissingColumnsError(f"raw feeds lack required columns: {names}")


def column_profile(df: DataFrame, table_name: str, int_columns: Iterable[str] = ()) -> DataFrame:
    """Rows, nulls, blanks and unparsable numbers per column, from one scan.

    One aggregate computes every count of every column; ``stack`` then turns
    that single row into one row per column. The expressions are written as
    SQL text so that building the plan costs a handful of calls however wide
    the table is.
    """
    ints = set(int_columns)
    aggs = ["count(1) AS _rows"]
    cells = []
    for i, f in enumerate(df.schema.fields):
        c = "`" + f.name.replace("`", "``") + "`"
        aggs.append(f"sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS _n{i}")
        if isinstance(f.dataType, StringType):
            aggs.append(f"sum(CASE WHEN trim({c}) = '' THEN 1 ELSE 0 END) AS _b{i}")
        else:
            aggs.append(f"CAST(0 AS BIGINT) AS _b{i}")
        if f.name in ints:
            parsed = f"try_cast(regexp_extract(CAST({c} AS STRING), {sql_string(INT_TEXT_PATTERN)}, 1) AS INT)"
            aggs.append(f"sum(CASE WHEN {c} IS NOT NULL AND {parsed} IS NULL THEN 1 ELSE 0 END) AS _u{i}")
        else:
            aggs.append(f"CAST(NULL AS BIGINT) AS _u{i}")
        name = f.name.replace("'", "\\'")
        cells.append(f"'{name}', CAST(_n{i} AS BIGINT), CAST(_b{i} AS BIGINT), CAST(_u{i} AS BIGINT)")
    one = df.agg(*[F.expr(a) for a in aggs])
    stacked = one.selectExpr(
        f"'{table_name}' AS table_name",
        "CAST(_rows AS BIGINT) AS rows",
        f"stack({len(cells)}, {', '.join(cells)}) AS (column_name, nulls, blanks, unparsable)",
    )
    return stacked.select(
        "table_name",
        "column_name",
        "rows",
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("blanks", F.lit(0)).cast("long").alias("blanks"),
        F.col("unparsable").cast("long").alias("unparsable"),
    )


def raw_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several raw tables (name -> DataFrame), one row per column."""
    return _one_row_union(column_profile(df, name, INT_COLUMNS.get(name, ())) for name, df in tables.items())


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """All rows, distinct rows and the difference; distinct combines copies map-side."""
    distinct = df.distinct().agg(F.count(F.lit(1))).scalar()
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("long").alias("rows"),
        distinct.cast("long").alias("distinct_rows"),
        (F.col("rows") - distinct).cast("long").alias("duplicate_rows"),
    )


def raw_duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows of several raw tables (name -> DataFrame), one row per table."""
    return _one_row_union(duplicate_counts(df, name) for name, df in tables.items())


def late_arrivals(title_feed: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per file and weekly extract: rows, rows later than the grace period, and the largest delay."""
    delay = F.datediff(utc_date("ingested_at"), F.col("extract_date"))
    return (
        title_feed.select("source_file", "extract_date", delay.alias("delay_days"))
        .groupBy("source_file", "extract_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((F.col("delay_days") > F.lit(grace_days)).cast("long")).alias("late_rows"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
        .select("source_file", "extract_date", F.col("rows").cast("long"), F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"), "max_delay_days")
    )


def _check(name: str, failures: DataFrame) -> DataFrame:
    return failures.select(F.lit(name).alias("check_name"), F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))


def _extra_copies(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per key value (null is one value)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") - 1).alias("failures"))


def _known(dim: DataFrame, key: str) -> DataFrame:
    return dim.select(key).distinct().withColumn(f"has_{key}", F.lit(True))


def _orphans(fact: DataFrame, dim: DataFrame, key: str, small: dict[str, DataFrame]) -> DataFrame:
    """One row from one scan of a fact: its ``n`` rows, and per key those whose key is null or absent from the dimension.

    Rows are counted per ``key`` before they meet its dimension, so a popular
    title is one row in that join. ``small`` holds small dimensions by their keys.
    """
    for other, small_dim in small.items():
        fact = fact.join(broadcast_if_small(_known(small_dim, other)), other, "left")
    lost = [F.count_if(F.col(f"has_{k}").isNull()).alias(f"orphan_{k}") for k in small]
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *lost).join(_known(dim, key), key, "left")
    absent = F.when(F.col(f"has_{key}").isNull(), F.col("n"))
    return counts.agg(F.sum("n").alias("n"), F.sum(absent).alias(f"orphan_{key}"), *(F.sum(f"orphan_{k}").alias(f"orphan_{k}") for k in small))


def _gap(totals: DataFrame, source: DataFrame, name: str) -> DataFrame:
    """Turn the number of rows of a fact into how many it has more or fewer than the table it was built from."""
    other = source.agg(F.count(F.lit(1))).scalar()
    return totals.withColumn(name, F.abs(F.coalesce("n", F.lit(0)) - other)).drop("n")


def _fact_checks(totals: DataFrame) -> DataFrame:
    """One row per column of a single row of failures."""
    counts = totals.select(*(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in totals.columns))
    return counts.unpivot([], counts.columns, "check_name", "failures")


def gold_integrity_checks(gold: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its count of offending rows; 0 everywhere for a correct build."""
    streamed = _orphans(gold["fact_streaming"], gold["dim_movies"], "movie_id", {"platform_id": gold["dim_platform"]})
    shown = _orphans(gold["fact_theatre"], gold["dim_theatre"], "theatre_id", {})
    checks = [
        _check("dup_platform_name", _extra_copies(gold["dim_platform"], "platform_name")),
        _check("dup_platform_id", _extra_copies(gold["dim_platform"], "platform_id")),
        _check("dup_movie_title", _extra_copies(gold["dim_movies"], "title")),
        _check("dup_movie_id", _extra_copies(gold["dim_movies"], "movie_id")),
        _check("dup_location_title", _extra_copies(gold["dim_location"], "title")),
        _check("dup_location_id", _extra_copies(gold["dim_location"], "location_id")),
        _check("dup_theatre_name", _extra_copies(gold["dim_theatre"], "theatre_name")),
        _check("dup_theatre_id", _extra_copies(gold["dim_theatre"], "theatre_id")),
        _check("dup_fact_id", _extra_copies(gold["fact_streaming"], "fact_id")),
        _fact_checks(_gap(streamed, silver["ott"], "streaming_row_gap")),
        _fact_checks(_gap(shown, silver["theatre"], "theatre_row_gap")),
    ]
    return _one_row_union(checks)


class IntegrityError(RuntimeError):
    """The gold star schema failed a check."""


def require_integrity(report: DataFrame) -> DataFrame:
    """Fail the run if any check has failures; return the computed report, a row per check, otherwise."""
    rows = report.collect()
    failed = [r for r in rows if r["failures"]]
    if failed:
        raise IntegrityError("gold checks failed: " + ", ".join(f"{r['check_name']}={r['failures']}" for r in failed))
    return report.sparkSession.createDataFrame(rows, report.schema)


def audit_platform_rows(fact: DataFrame) -> DataFrame:
    """Fact rows per non-null platform id, in id order."""
    return group_count(fact, "platform_id")


def audit_theatre_cities(dim_theatre: DataFrame, n: int = 5) -> DataFrame:
    """Dimension rows for the first ``n`` cities in name order (all rows, no filters)."""
    return first_groups(dim_theatre, "city", n)
