"""Reference SQL (DuckDB dialect) stating what the queries return, for tests.

Each query is written independently of the Spark code, from the rules in
the docstrings, over the raw tables registered as views under their own
names. Instants are returned as UTC wall-clock timestamps. Shared steps are top-level constants; :func:`reference_queries`
composes them into one statement per query with a WITH clause.
"""

from __future__ import annotations

# Integer value of landed text: optional spaces, sign, digits, optional ".digits".
INT_TEXT = r"coalesce(try_cast(regexp_extract({c}, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER), 0)"
# First whitespace-separated token as an int, else null.
LEADING_INT = r"try_cast(regexp_extract({c}, '^\s*([+-]?[0-9]+)(\s|$)', 1) AS INTEGER)"


def _int(c: str) -> str:
    return INT_TEXT.format(c=c)


def _lead(c: str) -> str:
    return LEADING_INT.format(c=c)


def _key(ns: str, c: str) -> str:
    return f"('0x' || substr(md5('{ns}|' || length({c})::VARCHAR || ':' || {c} || '|'), 1, 15))::BIGINT"


SILVER_OTT = f"""
SELECT coalesce(t.title, 'Unknown') AS title, coalesce(t.director, 'Unknown') AS director,
       coalesce(t."cast", 'Unknown') AS "cast", {_int('t.release_year')} AS release_year,
       coalesce(t.duration, 'Unknown') AS duration, coalesce(t.rating, 'Unknown') AS rating,
       coalesce(t.listed_in, 'Unknown') AS listed_in, m.tag AS platform
FROM title_feed t JOIN feed_manifest m ON m.file_name = t.source_file
UNION ALL
SELECT coalesce(movie_title, 'Unknown'), coalesce(director_name, 'Unknown'), coalesce(actor_1_name, 'Unknown'),
       0, 'Unknown', 'Unknown', coalesce(genres, 'Unknown'), 'Movies'
FROM film_metadata
"""

SILVER_LOCATION = f"""
SELECT coalesce(title, 'Unknown') AS title, {_int('release_year')} AS release_year,
       coalesce(locations, 'Unknown') AS location, coalesce(fun_facts, 'Unknown') AS fun_facts,
       coalesce(production_company, 'Unknown') AS production_company, coalesce(director, 'Unknown') AS director,
       coalesce(writer, 'Unknown') AS writer, coalesce(actor_1, 'Unknown') AS actor1,
       coalesce(actor_2, 'Unknown') AS actor2, coalesce(actor_3, 'Unknown') AS actor3
FROM film_locations
"""

SILVER_THEATRE = f"""
SELECT coalesce(theatre_name, 'Unknown') AS theatre_name, coalesce(city, 'Unknown') AS city,
       coalesce(type, 'Unknown') AS type, coalesce(theatre_chain, 'Unknown') AS theatre_chain,
       {_int('average_ticket_price')} AS average_ticket_price, {_int('total_seats')} AS total_seats,
       {_int('no_screens')} AS no_screens
FROM theatre_list
"""

DIM_PLATFORM = f"""
SELECT platform AS platform_name, {_key('platform', 'platform')} AS platform_id
FROM (SELECT DISTINCT platform FROM silver_ott WHERE platform IS NOT NULL)
"""

DIM_MOVIES = f"""
SELECT title, director, "cast", listed_in AS genre, duration, rating,
       current_date AS start_date, CAST(NULL AS DATE) AS end_date, true AS is_current,
       {_key('movie', 'title')} AS movie_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY
      (director = 'Unknown')::INT + ("cast" = 'Unknown')::INT + (listed_in = 'Unknown')::INT
      + (duration = 'Unknown')::INT + (rating = 'Unknown')::INT,
      director, "cast", listed_in, duration, rating) AS rn
  FROM silver_ott) WHERE rn = 1
"""

DIM_LOCATION = f"""
SELECT title, location, director, production_company, split_part(location, ',', 1) AS city,
       current_date AS start_date, CAST(NULL AS DATE) AS end_date, true AS is_current,
       {_key('location', 'title')} AS location_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY
      (location = 'Unknown')::INT + (director = 'Unknown')::INT + (production_company = 'Unknown')::INT,
      location, director, production_company) AS rn
  FROM silver_location) WHERE rn = 1
"""

DIM_THEATRE = f"""
SELECT theatre_name, city, type, theatre_chain,
       current_date AS start_date, CAST(NULL AS DATE) AS end_date, true AS is_current,
       {_key('theatre', 'theatre_name')} AS theatre_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY theatre_name ORDER BY
      (city = 'Unknown')::INT + (type = 'Unknown')::INT + (theatre_chain = 'Unknown')::INT,
      city, type, theatre_chain) AS rn
  FROM silver_theatre) WHERE rn = 1
"""

FACT_STREAMING = f"""
SELECT m.movie_id, p.platform_id, s.release_year
FROM silver_ott s JOIN dim_movies m ON m.title = s.title JOIN dim_platform p ON p.platform_name = s.platform
"""

FACT_THEATRE = """
SELECT d.theatre_id, s.city, s.average_ticket_price, s.total_seats, s.no_screens, s.type
FROM silver_theatre s JOIN dim_theatre d ON d.theatre_name = s.theatre_name
"""

CATALOG_CLEAN = f"""
SELECT * FROM (
  SELECT title, coalesce(genre, 'Unknown') AS genre, coalesce(rating, 'Unknown') AS rating, duration,
         release_year, platform_name, coalesce(city, 'Unknown') AS city,
         CASE WHEN lower(platform_name) LIKE '%netflix%' THEN 'Netflix'
              WHEN lower(platform_name) LIKE '%amazon%' THEN 'Amazon'
              WHEN lower(platform_name) LIKE '%disney%' THEN 'Disney'
              ELSE 'Movies' END AS platform,
         {_lead('duration')} AS duration_min
  FROM catalog_view WHERE release_year > 1900)
WHERE duration_min IS NULL OR duration_min NOT IN (1, 20)
"""

THEATRE_VIEW = """
SELECT theatre_name, city, theatre_name || ' (' || city || ')' AS label
FROM dim_theatre WHERE is_current AND (city IS NULL OR city <> 'Unknown')
"""

TOP_RATINGS = """
SELECT rating, count(*) AS n FROM catalog_clean WHERE rating IS NOT NULL AND rating <> 'Unknown'
GROUP BY rating ORDER BY n DESC, rating LIMIT 10
"""

PLATFORM_DISTRIBUTION = "SELECT platform, count(*) AS n FROM catalog_clean GROUP BY platform"


def _share(src: str) -> str:
    return (
        f"SELECT *, ((2000 * n + (SELECT sum(n) FROM {src})) // (2 * (SELECT sum(n) FROM {src}))) / 10.0 AS pct "
        f"FROM {src}"
    )


FACT_YOUTUBE = """
SELECT video_id, channel_id, category_id, published_date, view_count,
       coalesce(like_count, 0) AS like_count, coalesce(comment_count, 0) AS comment_count,
       CASE WHEN view_count = 0 THEN NULL
            ELSE (coalesce(like_count, 0) + coalesce(comment_count, 0))::DOUBLE / view_count END AS engagement_score
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY view_count DESC, captured_at DESC) AS rn
      FROM video_stats) WHERE rn = 1
"""

DIM_CHANNEL = """
SELECT channel_id, channel_title FROM (
  SELECT channel_id, channel_title, row_number() OVER (PARTITION BY channel_id
         ORDER BY captured_at DESC, video_id DESC, channel_title DESC) AS rn FROM video_stats) WHERE rn = 1
"""

DIM_CATEGORY = """
SELECT u.category_id, c.category_name
FROM (SELECT DISTINCT category_id FROM video_stats WHERE category_id IS NOT NULL) u
LEFT JOIN video_category c ON c.category_id = u.category_id
"""

LISTING_SNAPSHOTS = """
SELECT source_file, show_id, extract_date, title, director, "cast", release_year, rating, duration, listed_in
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, show_id, extract_date ORDER BY ingested_at DESC) AS rn
      FROM title_feed) WHERE rn = 1
"""

LISTING_FLAGS = """
SELECT *, lag(extract_date) OVER w IS NULL AS is_new,
       lag(extract_date) OVER w IS NOT NULL AND NOT (
         title IS NOT DISTINCT FROM lag(title) OVER w AND director IS NOT DISTINCT FROM lag(director) OVER w
         AND "cast" IS NOT DISTINCT FROM lag("cast") OVER w AND release_year IS NOT DISTINCT FROM lag(release_year) OVER w
         AND rating IS NOT DISTINCT FROM lag(rating) OVER w AND duration IS NOT DISTINCT FROM lag(duration) OVER w
         AND listed_in IS NOT DISTINCT FROM lag(listed_in) OVER w) AS is_changed
FROM listing_snapshots WINDOW w AS (PARTITION BY source_file, show_id ORDER BY extract_date)
"""

LISTING_HISTORY = """
SELECT source_file, show_id, title, director, "cast", release_year, rating, duration, listed_in,
       extract_date AS start_date,
       lead(extract_date) OVER (PARTITION BY source_file, show_id ORDER BY extract_date) AS end_date,
       lead(extract_date) OVER (PARTITION BY source_file, show_id ORDER BY extract_date) IS NULL AS is_current
FROM listing_flags WHERE is_new OR is_changed
"""

CAST_MEMBERS = """
SELECT DISTINCT title, trim(name) AS name
FROM (SELECT title, unnest(string_split("cast", ',')) AS name FROM silver_ott)
WHERE trim(name) <> '' AND trim(name) <> 'Unknown'
"""

# Steps shared by several queries, in dependency order.
STEPS = {
    "silver_ott": SILVER_OTT,
    "silver_location": SILVER_LOCATION,
    "silver_theatre": SILVER_THEATRE,
    "dim_platform": DIM_PLATFORM,
    "dim_movies": DIM_MOVIES,
    "dim_location": DIM_LOCATION,
    "dim_theatre": DIM_THEATRE,
    "fact_streaming": FACT_STREAMING,
    "fact_theatre": FACT_THEATRE,
    "catalog_clean": CATALOG_CLEAN,
    "theatre_view": THEATRE_VIEW,
    "top_ratings": TOP_RATINGS,
    "platform_distribution": PLATFORM_DISTRIBUTION,
    "fact_youtube": FACT_YOUTUBE,
    "dim_channel": DIM_CHANNEL,
    "dim_category": DIM_CATEGORY,
    "listing_snapshots": LISTING_SNAPSHOTS,
    "listing_flags": LISTING_FLAGS,
    "listing_history": LISTING_HISTORY,
    "cast_members": CAST_MEMBERS,
}

DEPENDS = {
    "dim_platform": ["silver_ott"],
    "dim_movies": ["silver_ott"],
    "dim_location": ["silver_location"],
    "dim_theatre": ["silver_theatre"],
    "fact_streaming": ["dim_movies", "dim_platform"],
    "fact_theatre": ["dim_theatre"],
    "theatre_view": ["dim_theatre"],
    "top_ratings": ["catalog_clean"],
    "platform_distribution": ["catalog_clean"],
    "listing_flags": ["listing_snapshots"],
    "listing_history": ["listing_flags"],
    "cast_members": ["silver_ott"],
}

COUNTS = "SELECT {name!r} AS table_name, count(*)::BIGINT AS rows FROM {name}"

# Final statement per query, with the steps it reads.
QUERIES: dict[str, tuple[list[str], str]] = {
    "silver_ott": (["silver_ott"], "SELECT * FROM silver_ott"),
    "silver_location": (["silver_location"], "SELECT * FROM silver_location"),
    "silver_theatre": (["silver_theatre"], "SELECT * FROM silver_theatre"),
    "gold_dim_platform": (["dim_platform"], "SELECT * FROM dim_platform"),
    "gold_dim_movies": (["dim_movies"], "SELECT * FROM dim_movies"),
    "gold_dim_location": (["dim_location"], "SELECT * FROM dim_location"),
    "gold_dim_theatre": (["dim_theatre"], "SELECT * FROM dim_theatre"),
    "gold_fact_theatre": (["fact_theatre"], "SELECT * FROM fact_theatre"),
    "catalog_clean": (["catalog_clean"], "SELECT * FROM catalog_clean"),
    "catalog_filtered": (["catalog_clean"], "SELECT * FROM catalog_clean"),
    "theatre_view": (["theatre_view"], "SELECT * FROM theatre_view"),
    "year_range": (["catalog_clean"], "SELECT min(release_year) AS year_min, max(release_year) AS year_max FROM catalog_clean"),
    "rating_options": (
        ["catalog_clean"],
        "SELECT 0 AS position, 'All' AS option UNION ALL "
        "SELECT (row_number() OVER (ORDER BY rating))::INT, rating FROM (SELECT DISTINCT rating FROM catalog_clean WHERE rating IS NOT NULL)",
    ),
    "dashboard_kpis": (
        ["catalog_clean"],
        "SELECT count(DISTINCT title) AS movies, count(DISTINCT platform) AS platforms, "
        "count(DISTINCT city) AS cities, count(*) AS records FROM catalog_clean",
    ),
    "titles_per_year": (
        ["catalog_clean"],
        "SELECT release_year, count(DISTINCT title) AS titles FROM catalog_clean WHERE release_year IS NOT NULL GROUP BY release_year",
    ),
    "top_genres": (
        ["catalog_clean"],
        "SELECT genre, count(*) AS n FROM catalog_clean WHERE genre IS NOT NULL GROUP BY genre ORDER BY n DESC, genre LIMIT 10",
    ),
    "top_ratings": (["top_ratings"], "SELECT * FROM top_ratings"),
    "top_durations": (
        ["catalog_clean"],
        "SELECT duration_min, count(*) AS n FROM catalog_clean WHERE duration_min IS NOT NULL "
        "GROUP BY duration_min ORDER BY n DESC, duration_min LIMIT 10",
    ),
    "rating_share": (["top_ratings"], _share("top_ratings")),
    "platform_distribution": (["platform_distribution"], "SELECT * FROM platform_distribution"),
    "platform_share": (["platform_distribution"], _share("platform_distribution")),
    "titles_per_platform": (
        ["catalog_clean"],
        "SELECT platform, count(DISTINCT title) AS titles FROM catalog_clean GROUP BY platform",
    ),
    "top_theatres": (
        ["theatre_view"],
        "SELECT label, count(*) AS n FROM theatre_view WHERE label IS NOT NULL GROUP BY label ORDER BY n DESC, label LIMIT 10",
    ),
    "kpi_grid": (
        ["catalog_clean"],
        """
        SELECT p.choice AS platform_choice, r.option AS rating_choice,
               (SELECT count(DISTINCT title) FROM catalog_clean c WHERE (p.choice = 'All' OR c.platform = p.choice) AND (r.option = 'All' OR c.rating = r.option)) AS movies,
               (SELECT count(DISTINCT platform) FROM catalog_clean c WHERE (p.choice = 'All' OR c.platform = p.choice) AND (r.option = 'All' OR c.rating = r.option)) AS platforms,
               (SELECT count(DISTINCT city) FROM catalog_clean c WHERE (p.choice = 'All' OR c.platform = p.choice) AND (r.option = 'All' OR c.rating = r.option)) AS cities,
               (SELECT count(*) FROM catalog_clean c WHERE (p.choice = 'All' OR c.platform = p.choice) AND (r.option = 'All' OR c.rating = r.option)) AS records
        FROM (SELECT unnest(['All', 'Netflix', 'Amazon', 'Disney', 'Movies']) AS choice) p,
             (SELECT 'All' AS option UNION SELECT DISTINCT rating FROM catalog_clean) r
        """,
    ),
    "audit_platform_rows": (
        ["fact_streaming"],
        "SELECT platform_id, count(*) AS n FROM fact_streaming WHERE platform_id IS NOT NULL GROUP BY platform_id",
    ),
    "audit_theatre_cities": (
        ["dim_theatre"],
        "SELECT city, count(*) AS n FROM dim_theatre WHERE city IS NOT NULL GROUP BY city ORDER BY city LIMIT 5",
    ),
    "fact_youtube": (["fact_youtube"], "SELECT * FROM fact_youtube"),
    "dim_channel": (["dim_channel"], "SELECT * FROM dim_channel"),
    "dim_category": (["dim_category"], "SELECT * FROM dim_category"),
    "mart_top_videos": (
        ["fact_youtube"],
        "SELECT (row_number() OVER (ORDER BY view_count DESC, video_id))::INT AS rank, video_id, channel_id, view_count, "
        "engagement_score FROM fact_youtube ORDER BY view_count DESC, video_id LIMIT 10",
    ),
    "mart_channel_performance": (
        ["fact_youtube", "dim_channel"],
        """
        SELECT f.channel_id, d.channel_title, count(*) AS videos, sum(view_count)::BIGINT AS total_views,
               sum(like_count)::BIGINT AS total_likes, sum(comment_count)::BIGINT AS total_comments,
               CASE WHEN sum(view_count) = 0 THEN NULL
                    ELSE (sum(like_count) + sum(comment_count))::DOUBLE / sum(view_count) END AS engagement
        FROM fact_youtube f LEFT JOIN dim_channel d ON d.channel_id = f.channel_id
        GROUP BY f.channel_id, d.channel_title
        """,
    ),
    "category_engagement": (
        ["fact_youtube", "dim_category"],
        """
        SELECT f.category_id, d.category_name, count(*) AS videos, sum(view_count)::BIGINT AS total_views,
               CASE WHEN sum(view_count) = 0 THEN NULL
                    ELSE (sum(like_count) + sum(comment_count))::DOUBLE / sum(view_count) END AS engagement
        FROM fact_youtube f LEFT JOIN dim_category d ON d.category_id = f.category_id
        WHERE f.category_id IS NOT NULL GROUP BY f.category_id, d.category_name
        """,
    ),
    "channel_top_videos": (
        ["fact_youtube"],
        "SELECT channel_id, rank::INT AS rank, video_id, view_count FROM (SELECT channel_id, video_id, view_count, "
        "row_number() OVER (PARTITION BY channel_id ORDER BY view_count DESC, video_id) AS rank FROM fact_youtube) "
        "WHERE rank <= 3",
    ),
    "video_trending_days": (
        [],
        "SELECT video_id, count(DISTINCT trending_date) AS trending_days, min(trending_date) AS first_trending, "
        "max(trending_date) AS last_trending, (min(trending_date) - min(published_date))::INT AS days_to_trend "
        "FROM video_stats GROUP BY video_id",
    ),
    "video_daily_growth": (
        [],
        "SELECT video_id, trending_date, views, views - lag(views) OVER (PARTITION BY video_id ORDER BY trending_date) AS growth "
        "FROM (SELECT video_id, trending_date, max(view_count) AS views FROM video_stats GROUP BY ALL)",
    ),
    "channel_renames": (
        [],
        """
        SELECT channel_id, count(DISTINCT channel_title) AS names,
               arg_min(channel_title, (captured_at, channel_title)) AS first_title,
               arg_max(channel_title, (captured_at, channel_title)) AS last_title
        FROM video_stats GROUP BY channel_id HAVING count(DISTINCT channel_title) >= 2
        """,
    ),
    "late_arrivals": (
        [],
        """
        SELECT source_file, extract_date, count(*) AS rows, count(CASE WHEN d > 1 THEN 1 END) AS late_rows, max(d)::INT AS max_delay_days
        FROM (SELECT source_file, extract_date,
                     (CAST(timezone('UTC', ingested_at) AS DATE) - extract_date) AS d FROM title_feed)
        GROUP BY source_file, extract_date
        """,
    ),
    "raw_duplicate_report": (
        [],
        " UNION ALL ".join(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
            for t in ("title_feed", "film_metadata", "film_locations", "theatre_list", "video_stats")
        ),
    ),
    "scd2_listing_history": (["listing_history"], "SELECT * FROM listing_history"),
    "listing_as_of": (
        ["listing_history"],
        """
        SELECT source_file, show_id, title, director, "cast", release_year, rating, duration, listed_in, start_date
        FROM listing_history
        WHERE start_date <= (SELECT max(extract_date) FROM title_feed)
          AND (end_date IS NULL OR (SELECT max(extract_date) FROM title_feed) < end_date)
        """,
    ),
    "catalog_change_log": (
        ["listing_flags"],
        """
        SELECT extract_date, new_keys, changed_keys, unchanged_keys,
               coalesce(sum(new_keys) OVER (ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                 - changed_keys - unchanged_keys AS absent_keys
        FROM (SELECT extract_date, count(CASE WHEN is_new THEN 1 END) AS new_keys,
                     count(CASE WHEN is_changed THEN 1 END) AS changed_keys,
                     count(CASE WHEN NOT is_new AND NOT is_changed THEN 1 END) AS unchanged_keys
              FROM listing_flags GROUP BY extract_date)
        """,
    ),
    "title_feed_stream_ingest": ([], "SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM title_feed"),
    "current_listing_stream": (
        [],
        "SELECT * EXCLUDE (rn) REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM ("
        "SELECT *, row_number() OVER (PARTITION BY source_file, show_id "
        "ORDER BY extract_date DESC, ingested_at DESC) AS rn FROM title_feed) WHERE rn = 1",
    ),
    "weekly_listing_counts_stream": (
        [],
        "SELECT source_file, extract_date, count(DISTINCT show_id) AS listings, count(DISTINCT title) AS titles "
        "FROM title_feed GROUP BY source_file, extract_date",
    ),
    "video_latest_stream": (
        [],
        "SELECT video_id, trending_date, channel_id, view_count, like_count, comment_count, "
        "timezone('UTC', captured_at) AS captured_at FROM ("
        "SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC, captured_at DESC) AS rn "
        "FROM video_stats) WHERE rn = 1",
    ),
    "channel_daily_views_stream": (
        [],
        "SELECT channel_id, trending_date, count(*) AS videos, sum(v)::BIGINT AS views FROM ("
        "SELECT channel_id, trending_date, video_id, max(view_count) AS v FROM video_stats GROUP BY ALL) "
        "GROUP BY channel_id, trending_date",
    ),
    "trending_dedupe_stream": (
        [], "SELECT DISTINCT * REPLACE (timezone('UTC', captured_at) AS captured_at) FROM video_stats"
    ),
    "silver_build": (
        ["silver_ott", "silver_location", "silver_theatre"],
        "SELECT 'ott' AS table_name, count(*) AS rows FROM silver_ott UNION ALL "
        "SELECT 'location', count(*) FROM silver_location UNION ALL SELECT 'theatre', count(*) FROM silver_theatre",
    ),
    "gold_build": (
        ["fact_streaming", "fact_theatre", "dim_location"],
        " UNION ALL ".join(
            COUNTS.format(name=n)
            for n in ("dim_platform", "dim_movies", "dim_location", "dim_theatre", "fact_streaming", "fact_theatre")
        ),
    ),
    "warehouse_load": (
        ["fact_streaming", "fact_theatre", "dim_location"],
        " UNION ALL ".join(
            COUNTS.format(name=n)
            for n in ("dim_movies", "dim_platform", "dim_location", "dim_theatre", "fact_streaming", "fact_theatre")
        ),
    ),
    "bronze_landing": (
        [],
        """
        SELECT m.file_name, coalesce(c.rows, 0) AS rows FROM feed_manifest m LEFT JOIN (
          SELECT source_file AS file_name, count(*) AS rows FROM title_feed GROUP BY source_file
          UNION ALL SELECT 'movie_metadata.csv', count(*) FROM film_metadata
          UNION ALL SELECT 'film_locations.csv', count(*) FROM film_locations
          UNION ALL SELECT 'theatre_list.csv', count(*) FROM theatre_list) c ON c.file_name = m.file_name
        """,
    ),
}


def _with(steps: list[str]) -> list[str]:
    order: list[str] = []

    def visit(name: str) -> None:
        for dep in DEPENDS.get(name, []):
            visit(dep)
        if name not in order:
            order.append(name)

    for s in steps:
        visit(s)
    return order


def reference_queries(catalog_view: bool = False) -> dict[str, str]:
    """One complete DuckDB statement per query, over the raw tables as views.

    With ``catalog_view`` there are also the statements that read the serving
    view, which must then be registered under that name.
    """
    out = {}
    for name, (steps, final) in QUERIES.items():
        needed = _with(steps)
        if "catalog_clean" in needed and not catalog_view:
            continue
        if needed:
            ctes = ",\n".join(f"{s} AS ({STEPS[s]})" for s in needed)
            out[name] = f"WITH {ctes}\n{final}"
        else:
            out[name] = final
    return out


# Columns of the four raw feeds, in file order; all text except the two extract columns.
RAW_FEED_COLUMNS = {
    "title_feed": (
        "show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "rating",
        "duration", "listed_in", "description", "source_file", "extract_date", "ingested_at",
    ),
    "film_metadata": (
        "movie_title", "director_name", "actor_1_name", "actor_2_name", "actor_3_name", "genres", "duration",
        "title_year", "language", "country", "content_rating", "budget", "gross", "user_score",
    ),
    "film_locations": (
        "title", "release_year", "locations", "fun_facts", "production_company", "distributor", "director",
        "writer", "actor_1", "actor_2", "actor_3",
    ),
    "theatre_list": (
        "theatre_name", "address", "city", "state", "type", "theatre_chain", "average_ticket_price",
        "total_seats", "no_screens",
    ),
}
NON_TEXT = {("title_feed", "extract_date"), ("title_feed", "ingested_at")}
INT_FEED_COLUMNS = {
    ("title_feed", "release_year"), ("film_locations", "release_year"), ("theatre_list", "average_ticket_price"),
    ("theatre_list", "total_seats"), ("theatre_list", "no_screens"),
}


def _profile(table: str, col: str) -> str:
    q = f'"{col}"'
    blanks = "0" if (table, col) in NON_TEXT else f"count(CASE WHEN trim({q}) = '' THEN 1 END)"
    if (table, col) in INT_FEED_COLUMNS:
        parsed = f"try_cast(regexp_extract({q}, '^ *([+-]?[0-9]+)([.][0-9]+)? *$', 1) AS INTEGER)"
        unparsable = f"count(CASE WHEN {q} IS NOT NULL AND {parsed} IS NULL THEN 1 END)"
    else:
        unparsable = "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, count(*) - count({q}) AS nulls, "
        f"{blanks} AS blanks, {unparsable} AS unparsable FROM {table}"
    )


QUERIES["raw_quality_report"] = (
    [],
    " UNION ALL ".join(_profile(t, c) for t, cols in RAW_FEED_COLUMNS.items() for c in cols),
)

# Required columns of each cleaner, by manifest tag.
REQUIRED_BY_TAG = {
    "Netflix": ("title_feed", ("title", "director", "cast", "release_year", "duration", "rating", "listed_in")),
    "Amazon": ("title_feed", ("title", "director", "cast", "release_year", "duration", "rating", "listed_in")),
    "Disney": ("title_feed", ("title", "director", "cast", "release_year", "duration", "rating", "listed_in")),
    "Movies": ("film_metadata", ("movie_title", "director_name", "actor_1_name", "genres")),
    "location": ("film_locations", ("title", "release_year", "locations", "production_company", "director")),
    "theatre": ("theatre_list", (
        "theatre_name", "city", "type", "theatre_chain", "average_ticket_price", "total_seats", "no_screens",
    )),
}

QUERIES["feed_schema_check"] = (
    [],
    "SELECT m.file_name, r.column_name, EXISTS (SELECT 1 FROM information_schema.columns c "
    "WHERE c.table_name = r.tbl AND lower(trim(c.column_name)) = r.column_name) AS present "
    "FROM feed_manifest m JOIN (VALUES "
    + ", ".join(f"('{tag}', '{tbl}', '{col}')" for tag, (tbl, cols) in REQUIRED_BY_TAG.items() for col in cols)
    + ") r(tag, tbl, column_name) ON r.tag = m.tag",
)

QUERIES["full_refresh_run"] = (
    ["fact_streaming", "fact_theatre", "dim_location", "silver_location"],
    " UNION ALL ".join(
        [f"SELECT 'silver' AS layer, '{t}' AS table_name, count(*)::BIGINT AS rows FROM silver_{t}" for t in ("ott", "location", "theatre")]
        + [
            f"SELECT '{layer}', '{t}', count(*)::BIGINT FROM {t}"
            for layer in ("gold", "catalog")
            for t in ("dim_platform", "dim_movies", "dim_location", "dim_theatre", "fact_streaming", "fact_theatre")
        ]
    ),
)

QUERIES["video_star_build"] = (
    ["catalog_clean"],
    """
    SELECT 'dim_channel' AS table_name, count(DISTINCT channel_id)::BIGINT AS rows FROM video_stats
    UNION ALL SELECT 'dim_category', count(DISTINCT category_id) FROM video_stats
    UNION ALL SELECT 'fact_youtube', count(DISTINCT video_id) FROM video_stats
    UNION ALL SELECT 'mart_top_videos', least(10, count(DISTINCT video_id)) FROM video_stats
    UNION ALL SELECT 'mart_channel_performance', count(DISTINCT channel_id) FROM video_stats
    UNION ALL SELECT 'mart_movie_performance', count(DISTINCT title) FROM catalog_clean
    """,
)


def _dups(name: str, table: str, col: str) -> str:
    return f"SELECT '{name}' AS check_name, (count(*) - count(DISTINCT {col}))::BIGINT AS failures FROM {table}"


QUERIES["gold_integrity_check"] = (
    ["fact_streaming", "fact_theatre", "dim_location"],
    " UNION ALL ".join(
        [
            _dups("dup_platform_name", "dim_platform", "platform_name"),
            _dups("dup_platform_id", "dim_platform", "platform_id"),
            _dups("dup_movie_title", "dim_movies", "title"),
            _dups("dup_movie_id", "dim_movies", "movie_id"),
            _dups("dup_location_title", "dim_location", "title"),
            _dups("dup_location_id", "dim_location", "location_id"),
            _dups("dup_theatre_name", "dim_theatre", "theatre_name"),
            _dups("dup_theatre_id", "dim_theatre", "theatre_id"),
            # fact ids are not stated here; a correct build has none repeated
            "SELECT 'dup_fact_id', 0::BIGINT",
            "SELECT 'orphan_movie_id', count(*)::BIGINT FROM fact_streaming f WHERE movie_id IS NULL "
            "OR NOT EXISTS (SELECT 1 FROM dim_movies d WHERE d.movie_id = f.movie_id)",
            "SELECT 'orphan_platform_id', count(*)::BIGINT FROM fact_streaming f WHERE platform_id IS NULL "
            "OR NOT EXISTS (SELECT 1 FROM dim_platform d WHERE d.platform_id = f.platform_id)",
            "SELECT 'orphan_theatre_id', count(*)::BIGINT FROM fact_theatre f WHERE theatre_id IS NULL "
            "OR NOT EXISTS (SELECT 1 FROM dim_theatre d WHERE d.theatre_id = f.theatre_id)",
            "SELECT 'streaming_row_gap', abs((SELECT count(*) FROM fact_streaming) - (SELECT count(*) FROM silver_ott))::BIGINT",
            "SELECT 'theatre_row_gap', abs((SELECT count(*) FROM fact_theatre) - (SELECT count(*) FROM silver_theatre))::BIGINT",
        ]
    ),
)

QUERIES["rating_by_platform"] = (
    ["catalog_clean"],
    "SELECT platform, rating, count(*) AS n FROM catalog_clean GROUP BY platform, rating",
)
QUERIES["category_daily_trend"] = (
    [],
    "SELECT category_id, trending_date, count(*) AS videos, sum(v)::BIGINT AS views FROM ("
    "SELECT category_id, trending_date, video_id, max(view_count) AS v FROM video_stats "
    "WHERE category_id IS NOT NULL GROUP BY ALL) GROUP BY category_id, trending_date",
)
