"""Link trending videos to the films and shows named in their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fewest words of a title that counts when it is named: single words match by chance.
FEWEST_WORDS = 2


def words(text: str) -> Column:
    """The runs of letters and decimal digits in a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def phrases(sizes: list[int]) -> Column:
    """All runs of neighbouring ``words`` with one of the given numbers of words, each once."""
    sizes_sql = f"array({', '.join(map(str, sizes))})"
    return F.expr(
        f"array_distinct(flatten(transform(filter({sizes_sql}, n -> n <= size(words)), "
        "n -> transform(sequence(0, size(words) - n), at -> array_join(slice(words, at + 1, n), ' ')))))"
    )


def video_film_bridge(video_stats: DataFrame, fact_youtube: DataFrame, conform: DataFrame) -> DataFrame:
    """One row per video and canonical title that one of its own titles names, with the video's views.

    A title is named when all its words follow one another in the video's
    title; other characters and capitals don't matter. A video that names none
    has one row with a null title. Videos are cut into phrases as long as the
    titles are, and the phrases joined with the titles by equality: only true
    matches are ever paired.
    """
    titles = conform.select(F.col("canonical_title").alias("title")).distinct().withColumn("words", words("title"))
    titles = titles.where(F.size("words") >= FEWEST_WORDS)
    sizes = sorted(n for (n,) in titles.select(F.size("words")).distinct().collect())  # one for each length in words
    fact = fact_youtube.select("video_id", "view_count")
    if not sizes:
        return fact.select("video_id", F.lit(None).cast("string").alias("title"), "view_count")
    videos = video_stats.select("video_id", words("title").alias("words")).distinct()
    said = videos.select("video_id", F.explode(phrases(sizes)).alias("phrase"))
    named = said.join(titles.select("title", F.array_join("words", " ").alias("phrase")), "phrase").select("video_id", "title").distinct()
    return fact.join(named, "video_id", "left").select("video_id", "title", "view_count")
