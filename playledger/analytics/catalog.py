"""Track analytics using lookup log details that the track dimension does not retain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    isnotnull,
    map_keys,
    struct,
    when,
)

from playledger import schemas
from playledger.functions.durations import sum_or_zero
from playledger.functions.evaluation import evaluate_once
from playledger.functions.json_sql import (
    json_elements,
    json_entries,
    json_text,
    json_type,
)
from playledger.functions.times import utc_date
from playledger.operators.charts import track_plays
from playledger.operators.graphs import connected_components
from playledger.operators.hot_keys import HotKeys
from playledger.operators.joins import join_balanced
from playledger.operators.sequences import Sequences
from playledger.operators.tracks import (
    HTTP_OK,
    RESPONSE_ORDER,
    decode_responses,
    get_latest_usable_responses,
)
from playledger.sources.scratch import materialize


def track_metadata_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of track metadata, with one row per version.

    A version is valid from its first usable response until the next one with different metadata.
    ``valid_to`` is exclusive, and null for the current version.
    """
    metadata = struct(*schemas.TRACK_METADATA.names).alias("metadata")
    snapshots = (
        decode_responses(responses)
        .where("usable")
        .select("track_id", *RESPONSE_ORDER, metadata)
    )
    is_version_end = col("next.metadata") != col("metadata")
    return (
        Sequences.of(snapshots, HotKeys.find(responses, "track_id"), RESPONSE_ORDER)
        .with_next("fetched_at", "metadata")
        .with_sum_before("changes", is_version_end.cast("int"))
        .aggregate(
            [(col("changes") + 1).cast("int").alias("version"), "metadata"],
            F.min("fetched_at").alias("valid_from"),
            F.max(when(is_version_end, col("next.fetched_at"))).alias("valid_to"),
            count("*").alias("responses"),
        )
        .select(
            "track_id", "version", "metadata.*", "valid_from", "valid_to", "responses"
        )
    )


def response_schema_drift(responses: DataFrame) -> DataFrame:
    """Count track documents by day, top-level field and JSON type."""
    # There are few distinct schemas, so aggregate by schema before exploding the fields.
    schema_counts = materialize(
        responses.where(col("http_status") == HTTP_OK)
        .withColumn("entries", evaluate_once(expr(json_entries("body"))))
        .where(isnotnull("entries"))
        .groupBy(
            utc_date("fetched_at").alias("fetch_date"),
            map_keys("entries").alias("fields"),
            expr(f"transform(map_values(entries), v -> {json_type('v')})").alias(
                "types"
            ),
        )
        .agg(count("*").alias("documents"))
    )
    daily_totals = schema_counts.groupBy("fetch_date").agg(
        F.sum("documents").alias("total")
    )
    first_type = get("types", array_position("fields", col("field")).cast("int") - 1)
    return (
        schema_counts.withColumn("field", explode(array_distinct("fields")))
        .groupBy("fetch_date", "field", first_type.alias("json_type"))
        .agg(F.sum("documents").alias("responses"))
        .transform(join_balanced, daily_totals, "fetch_date", like=schema_counts)
        .withColumn("share", col("responses") / col("total"))
        .drop("total")
    )


def credited_artist_plays(facts: DataFrame, responses: DataFrame) -> DataFrame:
    """Count lead and guest plays per artist, using each track's latest usable response."""
    artists = json_elements("document.artists")
    artist_ids = expr(f"transform({artists}, artist -> {json_text('artist', '$.id')})")
    track_artists = decode_responses(responses).select(
        "track_id", "usable", *RESPONSE_ORDER, artist_ids.alias("artist_ids")
    )
    credits = get_latest_usable_responses(track_artists).select(
        "track_id",
        get("artist_ids", 0).alias("lead_id"),
        explode(array_distinct(array_compact("artist_ids"))).alias("artist_id"),
    )
    is_lead = col("artist_id").eqNullSafe(col("lead_id"))
    return (
        join_balanced(
            track_plays(facts, ["listener_id"]), credits, "track_id", like=facts
        )
        .groupBy("artist_id")
        .agg(
            sum_or_zero(when(is_lead, col("plays"))).alias("lead_plays"),
            sum_or_zero(when(~is_lead, col("plays"))).alias("guest_plays"),
            count_distinct("track_id").alias("tracks"),
            count_distinct("listener_id").alias("listeners"),
        )
    )


def track_identity_groups(
    facts: DataFrame, tracks: DataFrame, responses: DataFrame
) -> DataFrame:
    """Group track ids that refer to the same song and sum each group's plays.

    Two ids are linked if a lookup of one returns the other, or if they share a title and an artist
    id. The smallest id in each connected component is its canonical id.
    """
    edges = materialize(
        _redirect_links(responses).union(_same_song_links(tracks)).distinct()
    )
    linked_ids = edges.select(explode(array(*edges.columns)).alias("track_id"))
    components = connected_components(edges).toDF("track_id", "root")
    id_mapping = materialize(
        linked_ids.union(tracks.select("track_id"))
        .distinct()
        .join(components, "track_id", "left")
        .select("track_id", coalesce("root", "track_id").alias("canonical_track_id"))
    )
    group_totals = (
        id_mapping.join(track_plays(facts), "track_id", "left")
        .groupBy("canonical_track_id")
        .agg(count("*").alias("group_size"), sum_or_zero("plays").alias("group_plays"))
    )
    return join_balanced(id_mapping, group_totals, "canonical_track_id").select(
        "track_id", "canonical_track_id", "group_size", "group_plays"
    )


def _redirect_links(responses: DataFrame) -> DataFrame:
    """Return edges from each requested track id to the id in the response document."""
    return (
        decode_responses(responses)
        .where(f"usable AND {json_type('document.id')} = 'string'")
        .selectExpr("track_id", f"{json_text('document.id')} AS other_id")
    )


def _same_song_links(tracks: DataFrame) -> DataFrame:
    """Return edges from each release of a song to its smallest track id, avoiding all pairs."""
    song_key = ["track_name", "artist_id"]
    named_tracks = tracks.where((col("track_name") != "") & (col("artist_id") != ""))
    canonical_releases = (
        named_tracks.groupBy(*song_key)
        .agg(F.min("track_id").alias("other_id"), count("*").alias("releases"))
        .where(col("releases") > 1)
    )
    return join_balanced(named_tracks, canonical_releases, song_key).select(
        "track_id", "other_id"
    )
