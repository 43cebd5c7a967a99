"""Explicit schemas for the inputs and the star schema. Readers do not use schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One API response to a "recently played" poll.
PAGE = build_schema(page_id=LONG, listener_id=LONG, fetched_at=TIMESTAMP, body=TEXT)

# One API response to a track lookup.
TRACK_RESPONSE = build_schema(
    response_id=LONG, track_id=TEXT, fetched_at=TIMESTAMP, http_status=INT, body=TEXT
)

# The raw Retry-After header of a failed lookup.
RETRY_HEADER = build_schema(response_id=LONG, retry_after=TEXT)

# The five fields of a flattened play, validated by the data contract.
PLAY = build_schema(
    played_at=TEXT, track_id=TEXT, track_name=TEXT, artist_name=TEXT, duration_ms=LONG
)

# A flattened play that has not been validated yet, with the metadata of its source poll.
STAGED_PLAY = build_schema(
    build_schema(batch_id=LONG, listener_id=LONG, received_at=TIMESTAMP), PLAY
)

# A play as exported by other systems. The fact table adds typed timestamp and date columns.
HISTORY = build_schema(
    listener_id=LONG, played_at=TEXT, track_id=TEXT, duration_ms=LONG
)
FACT = build_schema(HISTORY, played_ts=TIMESTAMP, play_date=DATE)
ARCHIVED_FACT = build_schema(FACT, week_start=DATE)

# The key uses the API's raw timestamp string, so the same instant in two formats counts as two plays.
FACT_KEY = ["listener_id", "played_at"]

TRACK_METADATA = build_schema(
    track_name=TEXT, artist_name=TEXT, artist_id=TEXT, album_name=TEXT, popularity=INT
)
TRACK = build_schema(build_schema(track_id=TEXT), TRACK_METADATA)

# Each listener's high-water mark for incremental loads.
CURSOR = build_schema(listener_id=LONG, cursor_ms=LONG)

# A lookup queue entry: an uncached track and its play count in the load that enqueued it.
QUEUED_LOOKUP = build_schema(track_id=TEXT, plays=LONG, first_seen_at=TIMESTAMP)

# Records rejected during a load.
REJECTED_PAGE = build_schema(
    page_id=LONG,
    listener_id=LONG,
    fetched_at=TIMESTAMP,
    verdict=TEXT,
    invalid_plays=LONG,
)
UNUSABLE_DOCUMENT = build_schema(response_id=LONG, track_id=TEXT, fetched_at=TIMESTAMP)
