"""Find the tracks that need a metadata lookup, and parse the lookup responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from playledger.functions.evaluation import evaluate_once
from playledger.functions.json_sql import json_at, json_fields, json_integer, json_text
from playledger.operators.joins import join_balanced
from playledger.operators.ranking import first_per_key, last_per_key

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_TOO_MANY_REQUESTS = 429

# Used when a document has no popularity key. An explicit null stays null.
DEFAULT_POPULARITY = 0

RESPONSE_ORDER = ("fetched_at", "response_id")

_DOCUMENT_KEYS = ("id", "name", "popularity", "artists", "album")

# Maps each required dimension column to its source field and JSON path in the document.
_REQUIRED_FIELD_PATHS = {
    "track_name": ("document.name", "$"),
    "artist_name": ("document.artists", "$[0].name"),
    "artist_id": ("document.artists", "$[0].id"),
    "album_name": ("document.album", "$.name"),
}


def distinct_track_ids(plays: DataFrame) -> DataFrame:
    """Return the distinct non-null track ids in ``plays``."""
    return plays.select("track_id").where(isnotnull("track_id")).distinct()


def uncached_track_ids(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the distinct track ids to look up: those in ``plays`` but not in the dimension."""
    return distinct_track_ids(plays).join(tracks, "track_id", "left_anti")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each successful response into a ``usable`` flag and the dimension columns.

    A document is usable if its name, first artist's id and name, and album name are all present,
    even if null. Otherwise the dimension columns are null. The key is always the requested id;
    the document's own id and its full artist list remain available in the ``document`` struct.
    """
    document_sql = json_fields("body", **dict.fromkeys(_DOCUMENT_KEYS, "variant"))
    usable_sql = " AND ".join(
        f"{json_at(*path)} IS NOT NULL" for path in _REQUIRED_FIELD_PATHS.values()
    )
    popularity_sql = json_integer("document.popularity", "int")
    column_exprs = {
        column: json_text(*path) for column, path in _REQUIRED_FIELD_PATHS.items()
    } | {
        "popularity": f"if(document.popularity IS NULL, {DEFAULT_POPULARITY}, {popularity_sql})"
    }
    return (
        responses.where(f"http_status = {HTTP_OK}")
        .select(
            "response_id",
            "track_id",
            "fetched_at",
            evaluate_once(F.expr(document_sql)).alias("document"),
        )
        .withColumn("usable", evaluate_once(F.expr(usable_sql)))
        .withColumns(
            {
                name: F.expr(f"if(usable, {expr}, NULL)")
                for name, expr in column_exprs.items()
            }
        )
    )


def look_up_tracks(track_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the decoded responses for ``track_ids``. Other responses are not parsed.

    Materialize ``track_ids`` first so that Spark knows its size. A short list is then broadcast,
    which filters the response log without shuffling its bodies.
    """
    matched_responses = join_balanced(responses, track_ids, "track_id", "left_semi")
    return decode_responses(matched_responses).drop("document")


def get_first_usable_responses(decoded: DataFrame) -> DataFrame:
    """Return the earliest usable response for each track."""
    return first_per_key(decoded.where("usable"), ["track_id"], RESPONSE_ORDER)


def get_latest_usable_responses(decoded: DataFrame) -> DataFrame:
    """Return the latest usable response for each track."""
    return last_per_key(decoded.where("usable"), ["track_id"], RESPONSE_ORDER)
