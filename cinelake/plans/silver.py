"""Silver layer: clean and conform the raw feeds into three tables.

``ott`` unions the streaming-catalog exports with the film database, tagged
by platform; ``location`` holds filming locations; ``theatre`` the cinema
list. Text keeps its exact value (no trimming, case or Unicode change) and
only nulls become ``Unknown``; numbers landed as text become integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cinelake.functions.scalars import quote, sql_string, to_int_sql
from cinelake.operators.aggregates import union_by_name
from cinelake.operators.columns import normalize_headers
from cinelake.sources.raw import CATALOG_FILE_COLUMN, RawFeeds

UNKNOWN = "Unknown"

# Columns each cleaner needs, after header normalization.
CATALOG_REQUIRED = ("title", "director", "cast", "release_year", "duration", "rating", "listed_in")
FILM_REQUIRED = ("movie_title", "director_name", "actor_1_name", "genres")
LOCATION_REQUIRED = ("title", "release_year", "locations", "production_company", "director")
LOCATION_OPTIONAL = ("fun_facts", "writer", "actor_1", "actor_2", "actor_3")
THEATRE_REQUIRED = (
    "theatre_name",
    "city",
    "type",
    "theatre_chain",
    "average_ticket_price",
    "total_seats",
    "no_screens",
)

# Manifest tags and the cleaner each routes to.
CATALOG_TAGS = ("Netflix", "Amazon", "Disney")
FILM_TAG = "Movies"
LOCATION_TAG = "location"
THEATRE_TAG = "theatre"

OTT_COLUMNS = ("title", "director", "cast", "release_year", "duration", "rating", "listed_in", "platform")
LOCATION_COLUMNS = (
    "title",
    "release_year",
    "location",
    "fun_facts",
    "production_company",
    "director",
    "writer",
    "actor1",
    "actor2",
    "actor3",
)
THEATRE_COLUMNS = (
    "theatre_name",
    "city",
    "type",
    "theatre_chain",
    "average_ticket_price",
    "total_seats",
    "no_screens",
)


class MissingColumnsError(ValueError):
    """A raw feed lacks columns its cleaner requires."""


def require_columns(df: DataFrame, required: Iterable[str], feed: str) -> None:
    """Fail with one error naming every required column the feed lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{feed} lacks required columns: {', '.join(missing)}")


def _text_sql(df: DataFrame, c: str, alias: str | None = None) -> str:
    """``c`` with null replaced by ``Unknown``; a missing optional column is all ``Unknown``."""
    out = quote(alias or c)
    if c in df.columns:
        return f"coalesce(CAST({quote(c)} AS STRING), '{UNKNOWN}') AS {out}"
    return f"'{UNKNOWN}' AS {out}"


def clean_catalog(
    raw: DataFrame, platform: str | None = None, *, platform_sql: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """One or more streaming-catalog exports: seven columns filled, the year read as an int,
    tagged with a platform: a fixed name for one export, or a SQL expression per row.
    Columns named in ``keep`` follow unchanged."""
    if platform_sql is None:
        if platform is None:
            raise ValueError("give the platform name or a platform expression")
        platform_sql = sql_string(platform)
    df = normalize_headers(raw)
    require_columns(df, CATALOG_REQUIRED, "catalog feed")
    return df.selectExpr(
        _text_sql(df, "title"),
        _text_sql(df, "director"),
        _text_sql(df, "cast"),
        f"{to_int_sql('release_year')} AS release_year",
        _text_sql(df, "duration"),
        _text_sql(df, "rating"),
        _text_sql(df, "listed_in"),
        f"{platform_sql} AS platform",
        *map(quote, keep),
    )


def clean_films(raw: DataFrame, platform: str = FILM_TAG) -> DataFrame:
    """The film database export mapped onto the catalog columns.

    It carries no year, duration or rating that match the catalogs, so those
    are fixed placeholders: year 0, ``Unknown`` duration and rating.
    """
    df = normalize_headers(raw)
    require_columns(df, FILM_REQUIRED, "film feed")
    return df.selectExpr(
        _text_sql(df, "movie_title", "title"),
        _text_sql(df, "director_name", "director"),
        _text_sql(df, "actor_1_name", "cast"),
        "CAST(0 AS INT) AS release_year",
        f"'{UNKNOWN}' AS duration",
        f"'{UNKNOWN}' AS rating",
        _text_sql(df, "genres", "listed_in"),
        f"{sql_string(platform)} AS platform",
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Filming locations: renamed, text filled, year read as an int; extra columns drop."""
    df = normalize_headers(raw)
    require_columns(df, LOCATION_REQUIRED, "location feed")
    return df.selectExpr(
        _text_sql(df, "title"),
        f"{to_int_sql('release_year')} AS release_year",
        _text_sql(df, "locations", "location"),
        _text_sql(df, "fun_facts"),
        _text_sql(df, "production_company"),
        _text_sql(df, "director"),
        _text_sql(df, "writer"),
        _text_sql(df, "actor_1", "actor1"),
        _text_sql(df, "actor_2", "actor2"),
        _text_sql(df, "actor_3", "actor3"),
    )


def clean_theatres(raw: DataFrame) -> DataFrame:
    """Cinema list: four text columns filled, price, seats and screens as ints (default 0)."""
    df = normalize_headers(raw)
    require_columns(df, THEATRE_REQUIRED, "theatre feed")
    return df.selectExpr(
        _text_sql(df, "theatre_name"),
        _text_sql(df, "city"),
        _text_sql(df, "type"),
        _text_sql(df, "theatre_chain"),
        f"{to_int_sql('average_ticket_price')} AS average_ticket_price",
        f"{to_int_sql('total_seats')} AS total_seats",
        f"{to_int_sql('no_screens')} AS no_screens",
    )


def catalog_platform_sql(routes: dict[str, list[str]], file_col: str = CATALOG_FILE_COLUMN) -> str:
    """Platform of a catalog row: the manifest tag of its source file, as SQL.

    The manifest (a bounded list of files) becomes a literal map, so tagging
    needs no join. A row whose file is not a catalog file of the manifest
    fails the job when it is read, with no extra pass over the data.
    """
    pairs = [(f, tag) for tag in CATALOG_TAGS for f in routes.get(tag, [])]
    f = quote(file_col)
    missing = f"raise_error(concat('catalog file missing from the manifest: ', coalesce({f}, 'null')))"
    if not pairs:
        return missing
    entries = ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in pairs)
    return f"coalesce(try_element_at(map({entries}), {f}), {missing})"


def manifest_routes(manifest: DataFrame) -> dict[str, list[str]]:
    """Files per tag from the landing manifest (a list of files, not data rows).

    An unknown tag is an error.
    """
    rows = manifest.select("file_name", "tag").collect()
    known = set(CATALOG_TAGS) | {FILM_TAG, LOCATION_TAG, THEATRE_TAG}
    routes: dict[str, list[str]] = {}
    for r in rows:
        if r["tag"] not in known:
            raise ValueError(f"unknown manifest tag {r['tag']!r} for file {r['file_name']!r}")
        routes.setdefault(r["tag"], []).append(r["file_name"])
    return routes


def silver_ott(feeds: RawFeeds) -> DataFrame:
    """Catalog exports plus the film feed, one row per input row, tagged by platform."""
    return build_silver(feeds)["ott"]


def silver_location(feeds: RawFeeds) -> DataFrame:
    """Filming locations, one row per input row."""
    return clean_locations(feeds.film_locations)


def silver_theatre(feeds: RawFeeds) -> DataFrame:
    """Cinema list, one row per input row."""
    return clean_theatres(feeds.theatre_list)


def build_silver(feeds: RawFeeds) -> dict[str, DataFrame]:
    """Route every manifest file to its cleaner and union per subject.

    Returns the three silver tables by name: ``ott``, ``location``, ``theatre``.
    """
    routes = manifest_routes(feeds.manifest)
    ott_parts: list[DataFrame] = []
    if any(t in routes for t in CATALOG_TAGS):
        ott_parts.append(clean_catalog(feeds.title_feed, platform_sql=catalog_platform_sql(routes)))
    if FILM_TAG in routes:
        ott_parts.append(clean_films(feeds.film_metadata, FILM_TAG))
    out: dict[str, DataFrame] = {}
    if ott_parts:
        out["ott"] = union_by_name(ott_parts)
    if LOCATION_TAG in routes:
        out["location"] = clean_locations(feeds.film_locations)
    if THEATRE_TAG in routes:
        out["theatre"] = clean_theatres(feeds.theatre_list)
    return out
