"""Parse, validate and flatten the nested JSON pages of a "recently played" poll.

Each page is decoded and validated within its own row, so response bodies are never shuffled.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    size,
    transform,
)

from playledger import schemas
from playledger.functions.evaluation import evaluate_once
from playledger.functions.json_sql import (
    json_at,
    json_elements,
    json_fields,
    json_integer,
    json_text,
)
from playledger.functions.times import as_utc, midnight, parse_play_time, utc_date
from playledger.operators.contract import is_valid

# Default artist name for a track that lists no artists.
UNKNOWN_ARTIST = "Unknown"

PAGE_COLUMNS = ("page_id", "listener_id", "fetched_at")

_ARTISTS_TYPE = "array<struct<name: string>>"
_ITEMS_TYPE = f"""array<struct<
    played_at: string,
    track: struct<id: string, name: string, duration_ms: bigint, artists: {_ARTISTS_TYPE}>
>>"""

# Fast path: nearly all pages match the declared schema. This parse cannot distinguish an empty
# track from one with only unknown keys, so it is used only if every track has an id.
_STRICT_ITEMS = f"{json_fields('body', items=_ITEMS_TYPE)}.items"
_IS_STRICT_PARSE_VALID = (
    "forall(declared, item -> item.track IS NULL OR item.track.id IS NOT NULL) IS TRUE"
)

# Fallback: reparse the remaining pages field by field, so a type mismatch affects only that field.
_LENIENT_BODY = f"if(is_regular, NULL, {json_fields('body', items='variant')})"
_LENIENT_ITEMS = f"""transform({json_elements("loose.items")}, item -> struct(
    {json_text("item", "$.played_at")} AS played_at,
    CASE WHEN size({json_at("item", "$.track", "map<string, variant>")}) > 0 THEN struct(
        {json_text("item", "$.track.id")} AS id,
        {json_text("item", "$.track.name")} AS name,
        {json_integer(json_at("item", "$.track.duration_ms"), "bigint")} AS duration_ms,
        {json_at("item", "$.track.artists", _ARTISTS_TYPE)} AS artists
    ) END AS track
))"""

_PLAYS = f"""array_compact(transform(items, (item, item_index) -> CASE
    WHEN item.track IS NOT NULL THEN struct(
        item_index AS item_index,
        item.played_at AS played_at,
        item.track.id AS track_id,
        item.track.name AS track_name,
        if(size(item.track.artists) > 0, get(item.track.artists, 0).name, '{UNKNOWN_ARTIST}')
            AS artist_name,
        item.track.duration_ms AS duration_ms
    )
END))"""


def filter_fetched_since(pages: DataFrame, since: date | None) -> DataFrame:
    """Keep pages fetched strictly after a datetime, or on or after a UTC date; all if ``None``."""
    if since is None:
        return pages
    if isinstance(since, datetime):
        start_date = as_utc(since).date()
        is_recent = col("fetched_at") > as_utc(since)
    else:
        start_date = since
        is_recent = col("fetched_at") >= midnight(since)
    if "fetch_date" in pages.columns:
        is_recent &= col("fetch_date") >= start_date
    return pages.where(is_recent)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by ``page_id``. Redelivered pages are identical, so any copy can be kept."""
    return pages.dropDuplicates(["page_id"])


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's body with ``broken``, ``item_count`` and an array of ``plays``.

    A page is broken if its body is not a single JSON object. An item yields a play if its track is
    a non-empty object; other items are only counted. Pages are not deduplicated.
    """
    decoded_sql = f"""struct(
        NOT is_regular AND loose IS NULL AS broken,
        bigint(size(items)) AS item_count,
        {_PLAYS} AS plays
    )"""
    return (
        pages.withColumn("declared", expr(_STRICT_ITEMS))
        .withColumn("is_regular", expr(_IS_STRICT_PARSE_VALID))
        .withColumn("loose", expr(_LENIENT_BODY))
        .withColumn("items", expr(f"if(is_regular, declared, {_LENIENT_ITEMS})"))
        .withColumn("decoded", evaluate_once(expr(decoded_sql)))
        .select(*PAGE_COLUMNS, "decoded.*")
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Decode pages, add ``played_ts`` to each play, and add the validation result.

    The ``verdict`` is ``broken``, ``rejected`` (has ``invalid_plays``), ``empty`` or ``passed``.
    Only the last two are ``accepted``: a single invalid play rejects the whole page.
    """
    plays_with_ts = transform(
        "plays",
        lambda play: play.withField("played_ts", parse_play_time(play["played_at"])),
    )
    invalid_count = size(F.filter("plays", lambda play: ~is_valid(play))).cast("long")
    verdict_sql = """CASE
        WHEN broken THEN 'broken'
        WHEN invalid_plays > 0 THEN 'rejected'
        WHEN size(plays) = 0 THEN 'empty'
        ELSE 'passed'
    END"""
    accepted_sql = "NOT broken AND invalid_plays = 0"
    return (
        decode_pages(pages)
        .withColumn("plays", evaluate_once(plays_with_ts))
        .withColumn("invalid_plays", invalid_count)
        .withColumns({"verdict": expr(verdict_sql), "accepted": expr(accepted_sql)})
        .drop("broken")
    )


def flatten_plays(pages: DataFrame) -> DataFrame:
    """Explode deduplicated pages into unvalidated plays, keyed by page and ``item_index``."""
    plays = deduplicate_pages(decode_pages(pages)).select(
        "page_id", "listener_id", inline("plays")
    )
    return plays.select("page_id", "item_index", "listener_id", *schemas.PLAY.names)


def find_trackless_items(pages: DataFrame) -> DataFrame:
    """Return the page and ``item_index`` of each item without a track, deduplicating pages."""
    item_indexes = sequence(lit(0), col("item_count").cast("int") - 1)
    skipped_index = explode(array_except(item_indexes, "plays.item_index")).alias(
        "item_index"
    )
    incomplete_pages = decode_pages(pages).where(size("plays") < col("item_count"))
    return deduplicate_pages(incomplete_pages).select(
        "page_id", skipped_index, "listener_id"
    )


def summarize_page_validation(pages: DataFrame) -> DataFrame:
    """Return one row per page with its item counts and validation result."""
    play_count = size("plays").cast("long")
    summary = validate_pages(pages).select(
        "page_id",
        "listener_id",
        "item_count",
        (col("item_count") - play_count).alias("skipped_items"),
        play_count.alias("plays"),
        "invalid_plays",
        "verdict",
    )
    return summary.distinct()


def extract_accepted_plays(validated_pages: DataFrame) -> DataFrame:
    """Return the plays of pages accepted by ``validate_pages``, with parsed timestamp and date."""
    plays = validated_pages.where("accepted").select(*PAGE_COLUMNS, inline("plays"))
    return plays.withColumn("play_date", utc_date("played_ts"))


def rejected_pages(validated_pages: DataFrame) -> DataFrame:
    """Return one row per page that ``validate_pages`` did not accept."""
    return (
        validated_pages.where("NOT accepted")
        .select(*schemas.REJECTED_PAGE.names)
        .distinct()
    )
