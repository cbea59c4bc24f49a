"""Dashboard serving: the catalog view, its cleanup, filters, KPIs and chart series.

Every series is a lazy plan over the gold tables, so filters reach the
Parquet scans and only small results leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.scalars import format_label, leading_int_sql, platform_label_sql
from cinelake.operators.aggregates import option_list, share_of_total, top_values
from cinelake.operators.columns import lower_names
from cinelake.operators.filters import (
    ALL,
    current_rows,
    exclude_sentinel,
    filter_between,
    optional_equals,
)

UNKNOWN = "Unknown"
YEAR_FLOOR = 1900
EXCLUDED_DURATIONS = (1, 20)
PLATFORM_CHOICES = ("All", "Netflix", "Amazon", "Disney", "Movies")

VIEW_COLUMNS = ("title", "genre", "rating", "duration", "release_year", "platform_name", "city")
CLEAN_COLUMNS = (*VIEW_COLUMNS, "platform", "duration_min")


@dataclass(frozen=True)
class Filters:
    """The dashboard's filter choice; defaults select everything."""

    platform: str = ALL
    rating: str = ALL
    year_lo: int | None = None
    year_hi: int | None = None


def catalog_view(gold: dict[str, DataFrame]) -> DataFrame:
    """Streaming facts joined to current movies and platforms, with the title's filming city.

    The two title-keyed dimensions are joined to each other first (both hold
    one row per title), so the large fact side is shuffled once.
    """
    movies = current_rows(gold["dim_movies"]).select("movie_id", "title", "genre", "rating", "duration")
    cities = gold["dim_location"].where(F.col("is_current")).select("title", "city")
    movie_attrs = movies.join(cities, "title", "left")
    # Platforms are few; adaptive execution broadcasts them once their size is known.
    platforms = gold["dim_platform"].select("platform_id", "platform_name")
    fact = gold["fact_streaming"].select("movie_id", "platform_id", "release_year")
    view = fact.join(movie_attrs, "movie_id", "inner").join(platforms, "platform_id", "inner")
    return lower_names(view.select(*VIEW_COLUMNS))


def catalog_clean(view: DataFrame, year_floor: int = YEAR_FLOOR, excluded: Sequence[int] = EXCLUDED_DURATIONS) -> DataFrame:
    """Year floor, null fills, platform labels, parsed durations, excluded duration values."""
    kept = view.where(f"release_year > {int(year_floor)}")
    filled = kept.selectExpr(
        "title",
        f"coalesce(genre, '{UNKNOWN}') AS genre",
        f"coalesce(rating, '{UNKNOWN}') AS rating",
        "duration",
        "release_year",
        "platform_name",
        f"coalesce(city, '{UNKNOWN}') AS city",
        f"{platform_label_sql('platform_name')} AS platform",
        f"{leading_int_sql('duration')} AS duration_min",
    )
    if not excluded:
        return filled
    listed = ", ".join(str(int(v)) for v in excluded)
    return filled.where(f"duration_min IS NULL OR duration_min NOT IN ({listed})")


def theatre_view(dim_theatre: DataFrame) -> DataFrame:
    """Current theatres whose city is not ``Unknown``, labelled ``name (city)``."""
    cur = exclude_sentinel(current_rows(dim_theatre), "city", UNKNOWN)
    return cur.select("theatre_name", "city", format_label("theatre_name", "city").alias("label"))


def year_range(clean: DataFrame) -> DataFrame:
    """Smallest and largest release year before any user filter; nulls when empty."""
    return clean.agg(
        F.min("release_year").cast("int").alias("year_min"),
        F.max("release_year").cast("int").alias("year_max"),
    )


def rating_options(clean: DataFrame) -> DataFrame:
    """``All`` first, then every distinct rating in code-point order."""
    return option_list(clean, "rating", ALL)


def catalog_filtered(clean: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """AND of the platform, rating and year-range choices; unused filters are left out."""
    out = optional_equals(clean, "platform", filters.platform)
    out = optional_equals(out, "rating", filters.rating)
    return filter_between(out, "release_year", filters.year_lo, filters.year_hi)


def kpis(view: DataFrame) -> DataFrame:
    """Distinct titles, platforms and cities, and the row count, in one aggregate."""
    return view.agg(
        F.count_distinct("title").alias("movies"),
        F.count_distinct("platform").alias("platforms"),
        F.count_distinct("city").alias("cities"),
        F.count(F.lit(1)).alias("records"),
    )


def titles_per_year(view: DataFrame) -> DataFrame:
    """Distinct titles per release year present (no gap filling)."""
    return (
        view.where(F.col("release_year").isNotNull())
        .groupBy("release_year")
        .agg(F.count_distinct("title").alias("titles"))
    )


def top_genres(view: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent whole genre strings by rows, ties by genre."""
    return top_values(view, "genre", k)


def top_ratings(view: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent ratings other than Unknown, ties by rating."""
    return top_values(exclude_sentinel(view, "rating", UNKNOWN), "rating", k)


def top_durations(view: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent parsed durations (minutes or seasons), ties by the smaller value."""
    return top_values(view, "duration_min", k)


def rating_share(view: DataFrame, k: int = 10) -> DataFrame:
    """Shares within the top ratings' rows only, not of the whole view."""
    return share_of_total(top_ratings(view, k))


def platform_distribution(view: DataFrame) -> DataFrame:
    """Rows per platform label, largest first, uncut."""
    return top_values(view, "platform")


def titles_per_platform(view: DataFrame) -> DataFrame:
    """Distinct titles per platform label."""
    return view.groupBy("platform").agg(F.count_distinct("title").alias("titles"))


def top_theatres(theatres: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent theatre labels; the catalog filters do not apply."""
    return top_values(theatres, "label", k)


def platform_share(view: DataFrame) -> DataFrame:
    """Each platform label's share of the rows, half up to one decimal."""
    return share_of_total(platform_distribution(view))


def kpi_grid(clean: DataFrame) -> DataFrame:
    """Headline numbers for every platform choice x rating choice, in one pass.

    Grouping sets compute the four combinations of filtered/unfiltered
    platform and rating together; the grid of choices is generated from the
    rating options and joined to them, with 0 where a pair has no rows.
    """
    sets = clean.groupingSets(
        [["platform", "rating"], ["platform"], ["rating"], []], "platform", "rating"
    ).agg(
        F.count_distinct("title").alias("movies"),
        F.count_distinct("platform").alias("platforms"),
        F.count_distinct("city").alias("cities"),
        F.count(F.lit(1)).alias("records"),
        F.grouping("platform").alias("_gp"),
        F.grouping("rating").alias("_gr"),
    )
    cells = sets.select(
        F.when(F.col("_gp") == 1, F.lit(ALL)).otherwise(F.col("platform")).alias("platform_choice"),
        F.when(F.col("_gr") == 1, F.lit(ALL)).otherwise(F.col("rating")).alias("rating_choice"),
        "movies",
        "platforms",
        "cities",
        "records",
    )
    grid = rating_options(clean).select(
        F.explode(F.array(*[F.lit(p) for p in PLATFORM_CHOICES])).alias("platform_choice"),
        F.col("option").alias("rating_choice"),
    )
    out = grid.join(cells, ["platform_choice", "rating_choice"], "left")
    return out.select(
        "platform_choice",
        "rating_choice",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("movies", "platforms", "cities", "records")],
    )


def dashboard_series(clean: DataFrame, theatres: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Every KPI and chart series of one filter choice, as one long table.

    Columns: series, key, value (a count) and pct (shares only). The cleaned
    catalog should be persisted by the caller so that it is read once.
    """
    view = catalog_filtered(clean, filters)

    def series(name: str, df: DataFrame, key: str, value: str, pct: str | None = None) -> DataFrame:
        return df.select(
            F.lit(name).alias("series"),
            F.col(key).cast("string").alias("key"),
            F.col(value).cast("long").alias("value"),
            (F.col(pct) if pct else F.lit(None)).cast("double").alias("pct"),
        )

    k = kpis(view)
    kpi_rows = k.select(
        F.lit("kpis").alias("series"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in ("movies", "platforms", "cities", "records")])
        ).alias("kv"),
    ).select("series", F.col("kv.key").alias("key"), F.col("kv.value").cast("long").alias("value"), F.lit(None).cast("double").alias("pct"))
    parts = [
        kpi_rows,
        series("titles_per_year", titles_per_year(view), "release_year", "titles"),
        series("top_genres", top_genres(view), "genre", "n"),
        series("rating_share", rating_share(view), "rating", "n", "pct"),
        series("top_durations", top_durations(view), "duration_min", "n"),
        series("platform_share", platform_share(view), "platform", "n", "pct"),
        series("titles_per_platform", titles_per_platform(view), "platform", "titles"),
        series("top_theatres", top_theatres(theatres), "label", "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rating_by_platform(view: DataFrame) -> DataFrame:
    """Rows per platform label and rating (``Unknown`` included): the rating mix of each platform."""
    return view.groupBy("platform", "rating").agg(F.count(F.lit(1)).alias("n"))
