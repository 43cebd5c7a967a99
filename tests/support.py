"""Test data builders and result comparison helpers."""

import json
import random
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playledger import schemas
from playledger.operators.facts import project_facts
from playledger.plain_sql import build_plain_sql
from playledger.sources.dataset import TABLE_SCHEMAS
from playledger.sources.folders import ManagedFolder


class Stopped(Exception):
    """Raised to simulate a job crash."""


def stop_after_commit():
    """Return a context manager that simulates a crash right after a commit to any table."""
    original_publish_as = ManagedFolder.publish_as

    def publish_and_stop(folder, target):
        published = original_publish_as(folder, target)
        if "/commit=" in target.path:
            raise Stopped
        return published

    return patch.object(ManagedFolder, "publish_as", publish_and_stop)


@contextmanager
def task_metrics(spark):
    """Yield a list that is populated on exit with per-task metrics, grouped by stage."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = sc._jsc.sc().statusStore().taskList(stage_id, 0, 1_000)
        stages.append([tasks.apply(n).taskMetrics().get() for n in range(tasks.size())])


@contextmanager
def shuffles(spark, in_bytes=False):
    """Yield a list populated on exit with per-task shuffle reads (rows or bytes), by stage."""
    stages = []
    with task_metrics(spark) as stage_metrics:
        yield stages
    for metrics in stage_metrics:
        reads = (task.shuffleReadMetrics() for task in metrics)
        if in_bytes:
            stages.append(
                [read.localBytesRead() + read.remoteBytesRead() for read in reads]
            )
        else:
            stages.append([read.recordsRead() for read in reads])


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_facts_df(spark, rows):
    return project_facts(make_df(spark, rows, schemas.HISTORY))


def make_pages_df(spark, *rows):
    return make_df(spark, rows, schemas.PAGE)


def make_responses_df(spark, *rows):
    return make_df(spark, rows, schemas.TRACK_RESPONSE)


def make_staged_df(spark, *rows):
    return make_df(spark, rows, schemas.STAGED_PLAY)


def write_dataset(folder, **tables):
    """Write a dataset folder. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_random_sessions(folder, id_length):
    """Write 200 synthetic sessions of 60 plays across 100 artists with IDs of ``id_length``."""
    rng = random.Random(4)
    artist_ids = [rng.randbytes(id_length // 2).hex() for _ in range(100)]
    tracks = [
        (f"t{n}", f"Song {n}", f"Band {n}", artist_id, "First", 1)
        for n, artist_id in enumerate(artist_ids)
    ]
    facts = [
        (listener_id, f"2024-12-01T10:{minute:02}:00Z", f"t{rng.randrange(100)}", 1)
        for listener_id in range(200)
        for minute in range(60)
    ]
    return write_dataset(folder, fact_listening_history=facts, dim_tracks=tracks)


def item(played_at, track_id="t1", **track):
    """Build a valid page item, with optional overrides for its track fields."""
    defaults = {
        "id": track_id,
        "name": "Dawn",
        "duration_ms": 180_000,
        "artists": [{"name": "Zoé"}],
    }
    return {"played_at": played_at, "track": defaults | track}


def make_page(page_id, *items, listener_id=1, fetched_at="2025-01-04T06:00:00"):
    return page_id, listener_id, utc(fetched_at), json.dumps({"items": items})


def make_track_document(**overrides):
    """Build a usable track document, with optional field overrides."""
    artists = [{"id": "a1", "name": "Zoé"}]
    return {
        "name": "Dawn",
        "popularity": 7,
        "artists": artists,
        "album": {"name": "First"},
    } | overrides


def make_response(
    response_id, track_id, fetched_at="2025-01-01T00:00:00", status=200, **overrides
):
    return (
        response_id,
        track_id,
        utc(fetched_at),
        status,
        json.dumps(make_track_document(**overrides)),
    )


def staged(batch_id, played_at, track_id="t1", duration_ms=180_000):
    return (
        batch_id,
        1,
        utc("2025-01-04T06:00:00"),
        played_at,
        track_id,
        "Dawn",
        "Zoé",
        duration_ms,
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    return value


def _sorted_rows(table):
    def sort_key(value):
        if isinstance(value, tuple | list):
            return 1, [sort_key(element) for element in value]
        return (0, 0) if value is None else (1, value)

    return sorted((_normalize_value(row) for row in table.to_pylist()), key=sort_key)


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(folder, statement):
    """Run a DuckDB statement against a dataset folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(folder, statement):
    return _sorted_rows(run_sql(folder, statement))


def _type_name(arrow_type):
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    if pa.types.is_list(arrow_type):
        return [_type_name(arrow_type.value_type)]
    if pa.types.is_struct(arrow_type):
        return [(field.name, _type_name(field.type)) for field in arrow_type]
    return str(arrow_type)


def _normalize_table(table):
    """Strip time zones and format floats to the precision used for comparison."""
    columns = {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_floating(column.type):
            column = pa.array(
                [v if v is None else f"{v:.12e}" for v in column.to_pylist()], "str"
            )
        columns[name] = column
    return pa.table(columns)


def assert_matches_sql(df, folder, query_name):
    """Assert that the schema and rows of ``df`` match the reference SQL for ``query_name``."""
    actual = df.toArrow()
    expected = run_sql(folder, build_plain_sql(query_name))
    column_types = [_type_name(pa.struct(table.schema)) for table in (actual, expected)]
    assert column_types[0] == column_types[1], column_types
    with duckdb.connect() as connection:
        connection.register("actual", _normalize_table(actual))
        connection.register("expected", _normalize_table(expected))
        unexpected = connection.sql(
            "FROM actual EXCEPT ALL FROM expected"
        ).to_arrow_table()
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual"
        ).to_arrow_table()
    message = f"got {unexpected[:3].to_pylist()}, wanted {missing[:3].to_pylist()}"
    assert (unexpected.num_rows, missing.num_rows) == (0, 0), message
