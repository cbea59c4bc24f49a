"""One spelling per title, and box-office results linked through it.

Feeds spell the same title with other capitals or with spaces around it.
Every spelling maps to one canonical spelling, the most used one, so films
and listings meet whatever their feed wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.scalars import INT_TEXT_PATTERN, sql_string, to_int_sql
from cinelake.plans.silver import FILM_TAG, UNKNOWN
from cinelake.plans.videos import ratio

# Spaces removed around a title before spellings are compared: the space and the no-break space.
OUTER_SPACES = " \u00a0"


def spelling(title: str) -> Column:
    """What all spellings of a title have in common: the text without outer spaces, in lower case."""
    return F.lower(F.expr(f"trim(BOTH {sql_string(OUTER_SPACES)} FROM {title})"))


def title_conform_map(ott: DataFrame) -> DataFrame:
    """One row per distinct ``title`` with the ``canonical_title`` of its spellings.

    Titles are spellings of one another when they are equal without outer
    spaces and in lower case. The canonical spelling has the most rows, ties
    going to the first in code-point order, and is kept exactly.
    """
    rows = ott.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    spelled = rows.withColumn("spelling", spelling("title"))
    by_use = Window.partitionBy("spelling").orderBy(F.desc("n"), "title")
    return spelled.select("title", F.first("title").over(by_use).alias("canonical_title"))


def _amount(name: str) -> str:
    """A sum of money landed as text, in 64 bits; null when it is unknown."""
    return f"try_cast(regexp_extract({name}, {sql_string(INT_TEXT_PATTERN)}, 1) AS BIGINT) AS {name}"


def fact_box_office(films: DataFrame, ott: DataFrame, conform: DataFrame) -> DataFrame:
    """One row per distinct film record with its sums and the number of platforms that stream its title.

    Unknown sums stay null. A title links to its listings through the
    canonical spelling, whatever the year; the film feed itself is no platform.
    """
    listed = ott.where(F.col("platform") != FILM_TAG).select("title", "platform").distinct()
    carried = listed.join(conform, "title").groupBy("canonical_title").agg(F.countDistinct("platform").alias("streaming_platforms"))
    films = films.distinct().selectExpr(
        f"coalesce(movie_title, '{UNKNOWN}') AS title",
        f"coalesce(director_name, '{UNKNOWN}') AS director",
        f"{to_int_sql('title_year')} AS release_year",
        "genres",
        _amount("budget"),
        _amount("gross"),
    )
    return (
        films.join(conform, "title")
        .join(carried, "canonical_title", "left")
        .select(
            F.col("canonical_title").alias("title"),
            "director",
            "release_year",
            "genres",
            "budget",
            "gross",
            F.coalesce("streaming_platforms", F.lit(0)).cast("long").alias("streaming_platforms"),
        )
    )


def mart_genre_box_office(box_office: DataFrame) -> DataFrame:
    """Films, money spent, money earned and their ratio per genre.

    A film counts once for each distinct genre it names, with its full sums;
    only films with both sums known enter the totals.
    """
    by_genre = box_office.select(
        F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre"),
        F.expr("budget IS NOT NULL AND gross IS NOT NULL").alias("known"),
        "budget",
        "gross",
    ).where("genre <> ''")
    totals = by_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if("known").alias("known_films"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("budget"))), F.lit(0)).alias("total_budget"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("gross"))), F.lit(0)).alias("total_gross"),
    )
    return totals.withColumn("return_ratio", ratio(F.col("total_gross"), F.col("total_budget")))
