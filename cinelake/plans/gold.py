"""Gold layer: a star schema of four dimensions and two facts.

Surrogate keys are content hashes of each dimension's natural key
(:func:`cinelake.functions.surrogate_key`). A fact therefore computes the key
of its dimension row directly from its own natural key: facts need no lookup
join, and they agree with the dimensions on any partitioning and on every rerun.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.scalars import quote, surrogate_key, surrogate_key_sql
from cinelake.operators.aggregates import best_per_key_sql

UNKNOWN = "Unknown"

DIM_PLATFORM_COLUMNS = ("platform_name", "platform_id")
DIM_MOVIES_COLUMNS = (
    "title",
    "director",
    "cast",
    "genre",
    "duration",
    "rating",
    "start_date",
    "end_date",
    "is_current",
    "movie_id",
)
DIM_LOCATION_COLUMNS = (
    "title",
    "location",
    "director",
    "production_company",
    "city",
    "start_date",
    "end_date",
    "is_current",
    "location_id",
)
DIM_THEATRE_COLUMNS = (
    "theatre_name",
    "city",
    "type",
    "theatre_chain",
    "start_date",
    "end_date",
    "is_current",
    "theatre_id",
)
FACT_STREAMING_COLUMNS = ("movie_id", "platform_id", "release_year", "fact_id")
FACT_THEATRE_COLUMNS = ("theatre_id", "city", "average_ticket_price", "total_seats", "no_screens", "type")

# Ids are dealt in this many ranges, so that no task orders all rows.
ID_RANGES = 4096
# Most equal rows that one task writes out at a time.
PIECE = 65_536

GOLD_TABLES = ("dim_platform", "dim_movies", "dim_location", "dim_theatre", "fact_streaming", "fact_theatre")


def movie_key(title: Column | str) -> Column:
    """Surrogate key of a movie, from its title."""
    return surrogate_key(title, namespace="movie")


def platform_key(platform: Column | str) -> Column:
    """Surrogate key of a platform, from its name."""
    return surrogate_key(platform, namespace="platform")


def location_key(title: Column | str) -> Column:
    """Surrogate key of a location row, from its title."""
    return surrogate_key(title, namespace="location")


def theatre_key(name: Column | str) -> Column:
    """Surrogate key of a theatre, from its name."""
    return surrogate_key(name, namespace="theatre")


def unknown_count_sql(*columns: str) -> str:
    """How many of the columns hold the ``Unknown`` placeholder, as SQL."""
    return " + ".join(f"(CASE WHEN {quote(c)} = '{UNKNOWN}' THEN 1 ELSE 0 END)" for c in columns)


def unknown_count(*columns: str) -> Column:
    """How many of the columns hold the ``Unknown`` placeholder."""
    return F.expr(unknown_count_sql(*columns))


def _as_of_sql(as_of: _dt.date | str | None) -> str:
    if as_of is None:
        as_of = _dt.date.today()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return f"DATE'{as_of.isoformat()}'"


def validity_sql(as_of: _dt.date | str | None) -> list[str]:
    """The three validity columns of one current version opened on ``as_of``."""
    return [f"{_as_of_sql(as_of)} AS start_date", "CAST(NULL AS DATE) AS end_date", "true AS is_current"]


def scd2_snapshot(df: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    """Stamp rows as one current version opened on ``as_of``."""
    return df.selectExpr("*", *validity_sql(as_of))


def survivor(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per key: fewest ``Unknown`` attributes, then the smallest attributes in order."""
    order = [unknown_count_sql(*attributes), *[quote(a) for a in attributes]]
    return best_per_key_sql(df, [key], order, attributes)


def dim_platform(ott: DataFrame) -> DataFrame:
    """Distinct non-null platforms with an id; no validity columns."""
    names = ott.selectExpr("platform AS platform_name").where("platform_name IS NOT NULL").distinct()
    return names.selectExpr("platform_name", f"{surrogate_key_sql('platform_name', namespace='platform')} AS platform_id")


def dim_movies(ott: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    """One current row per title across all feeds; listed_in becomes genre."""
    best = survivor(ott, "title", ["director", "cast", "listed_in", "duration", "rating"])
    return best.selectExpr(
        "title", "director", "`cast`", "listed_in AS genre", "duration", "rating",
        *validity_sql(as_of),
        f"{surrogate_key_sql('title', namespace='movie')} AS movie_id",
    )


def dim_location(location: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    """One current row per title; city is the location text before its first comma."""
    best = survivor(location, "title", ["location", "director", "production_company"])
    return best.selectExpr(
        "title", "location", "director", "production_company", "substring_index(location, ',', 1) AS city",
        *validity_sql(as_of),
        f"{surrogate_key_sql('title', namespace='location')} AS location_id",
    )


def dim_theatre(theatre: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    """One current row per theatre name; same-named theatres in different cities merge."""
    best = survivor(theatre, "theatre_name", ["city", "type", "theatre_chain"])
    return best.selectExpr(
        "theatre_name", "city", "type", "theatre_chain",
        *validity_sql(as_of),
        f"{surrogate_key_sql('theatre_name', namespace='theatre')} AS theatre_id",
    )


def streaming_rows(ott: DataFrame) -> DataFrame:
    """One row per silver ott row with movie and platform keys and its year, in one pass."""
    return ott.selectExpr(
        f"{surrogate_key_sql('title', namespace='movie')} AS movie_id",
        f"CASE WHEN platform IS NOT NULL THEN {surrogate_key_sql('platform', namespace='platform')} END AS platform_id",
        "release_year",
    )


def numbered_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique id to every row; the same rows get the same ids however they are split.

    Equal rows are counted first. Each distinct row falls into one of
    ``ID_RANGES`` ranges by its hash and takes as many ids there as it has
    copies, in sorted order. Copies are written out in pieces, so a row with
    very many of them is spread over tasks.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counted.withColumn("_range", F.pmod(F.xxhash64(*cols), F.lit(ID_RANGES)))
    before = Window.partitionBy("_range").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    first = F.shiftleft("_range", 50) + F.coalesce(F.sum("_n").over(before), F.lit(0))
    pieces = ranged.withColumn("_first", first).withColumn("_piece", F.expr(f"explode(sequence(0L, (_n - 1) div {PIECE}))"))
    ids = f"explode(sequence(_first + _piece * {PIECE}, _first + least((_piece + 1) * {PIECE}, _n) - 1))"
    return pieces.repartition("_first", "_piece").select(*cols, F.expr(ids).alias(id_col))


def fact_streaming(ott: DataFrame) -> DataFrame:
    """One row per silver ott row with movie and platform keys, its year and a repeatable fact id."""
    return numbered_rows(streaming_rows(ott), "fact_id")


def fact_theatre(theatre: DataFrame) -> DataFrame:
    """One row per silver theatre record; city and type come from the record itself."""
    return theatre.selectExpr(
        f"{surrogate_key_sql('theatre_name', namespace='theatre')} AS theatre_id",
        "city", "average_ticket_price", "total_seats", "no_screens", "type",
    )


def build_dimensions(silver: dict[str, DataFrame], as_of: _dt.date | str | None) -> dict[str, DataFrame]:
    """The four dimensions, lazily, all stamped with the same run date."""
    return {
        "dim_platform": dim_platform(silver["ott"]),
        "dim_movies": dim_movies(silver["ott"], as_of),
        "dim_location": dim_location(silver["location"], as_of),
        "dim_theatre": dim_theatre(silver["theatre"], as_of),
    }


def build_facts(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The two facts, lazily; their keys are computed from natural keys."""
    return {
        "fact_streaming": fact_streaming(silver["ott"]),
        "fact_theatre": fact_theatre(silver["theatre"]),
    }


def build_gold(silver: dict[str, DataFrame], as_of: _dt.date | str | None) -> dict[str, DataFrame]:
    """All six gold tables, lazily."""
    return {**build_dimensions(silver, as_of), **build_facts(silver)}
