"""Recommended titles against plain popularity on held-out viewings; viewers are made up."""

import random
from collections import Counter

from cinelake.plans import recommend

SEEN = "user_id long, title string, rating int"


def test_suggestions_beat_popularity(spark):
    rng = random.Random(1)
    tastes = [[f"{taste} {i}" for i in range(40)] for taste in ("war", "song", "cat", "sea")]
    rows, held = [], {}
    for user in range(400):
        liked = rng.sample(tastes[user % 4], 12) + rng.sample(tastes[(user + 1) % 4], 1)
        held[user * 10**10] = liked[0]
        rows += [(user * 10**10, t, rng.choice([None, 4, 5])) for t in liked[1:]]
    found = recommend.recommend_titles(spark.createDataFrame(rows, SEEN)).collect()
    watched = {(u, t) for u, t, _ in rows}
    assert not any((r["user_id"], r["title"]) in watched for r in found)
    assert Counter(r["user_id"] for r in found) == dict.fromkeys(held, 10)
    hits = sum(held[r["user_id"]] == r["title"] for r in found)
    popular = [t for t, _ in Counter(t for _, t, _ in rows).most_common()]
    by_popularity = sum(t in [p for p in popular if (u, p) not in watched][:10] for u, t in held.items())
    assert hits > 2 * by_popularity


def test_few_titles_and_no_viewings(spark):
    two = spark.createDataFrame([(1, "a", 5), (2, "a", None), (2, "b", 1)], SEEN)
    assert {tuple(r)[:3] for r in recommend.recommend_titles(two).collect()} == {(1, 1, "b")}
    assert recommend.recommend_titles(two.limit(0)).count() == 0


def test_latest_rating_of_any_spelling_counts(spark):
    ratings = spark.createDataFrame(
        [(1, "Ash", 2, "2026-01-05"), (1, "ash ", 4, "2026-02-05"), (1, "Gone", 5, "2026-02-05"), (2, "Ash", None, "2026-01-07")],
        "user_id long, title string, rating int, rated_at string",
    )
    conform = spark.createDataFrame([("Ash", "Ash"), ("ash ", "Ash")], "title string, canonical_title string")
    assert {tuple(r) for r in recommend.viewings(ratings, conform).collect()} == {(1, "Ash", 4), (2, "Ash", None)}
