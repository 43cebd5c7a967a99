"""End-to-end tests for the command-line interface."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playledger.cli import main
from playledger.plain_sql import build_plain_sql
from playledger.registry import discover_queries
from playledger.sources.dataset import DEFAULT_AS_OF
from playledger.streaming.stats import StatsStream
from tests.support import (
    make_facts_df,
    item,
    make_page,
    make_response,
    rows,
    run_sql,
    sql_rows,
    staged,
    write_dataset,
)

AS_OF = "2025-01-05T00:00:00Z"
NOON = "2025-01-03T12:00:00Z"


@pytest.fixture
def cli(spark, capsys):
    def run(command, **options):
        arguments = [command]
        for name, value in options.items():
            arguments += [f"--{name.replace('_', '-')}"] + (
                [] if value is True else [str(value)]
            )
        assert main(arguments) == 0, capsys.readouterr().err
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run


@pytest.fixture
def tiny(tmp_path):
    """Write one synthetic page, one track response and two staged batches; return the paths."""
    write_dataset(
        tmp_path,
        play_pages=[make_page(1, item(NOON))],
        track_responses=[make_response(1, "t1")],
        staged_plays=[
            staged(1, "2024-12-24T12:00:00Z"),
            staged(2, NOON),
            staged(2, None),
        ],
    )
    tables = {
        "pages": "play_pages",
        "responses": "track_responses",
        "staged": "staged_plays",
    }
    return {option: tmp_path / f"{table}.parquet" for option, table in tables.items()}


def test_builds_report_from_exported_history_and_raw_pages(cli, tmp_path, small_data):
    data_dir = Path(small_data)
    warehouse_dir = tmp_path / "warehouse"
    raw_zone = tmp_path / "raw"
    history_path = data_dir / "fact_listening_history.parquet"
    tracks_path = data_dir / "dim_tracks.parquet"
    cli(
        "import-history",
        facts=history_path,
        tracks=tracks_path,
        warehouse=warehouse_dir,
    )
    land_summary = cli("land", pages=data_dir / "play_pages.parquet", raw_zone=raw_zone)
    assert (
        sum(cli("validate", raw_zone=raw_zone).values()) == land_summary["pages_landed"]
    )

    sources = {"pages": raw_zone, "responses": data_dir / "track_responses.parquet"}
    summary = cli(
        "run",
        **sources,
        warehouse=warehouse_dir,
        output=tmp_path / "report",
        as_of=AS_OF,
    )
    assert (
        summary.items()
        >= dict(sql_rows(data_dir, build_plain_sql("load_counts"))).items()
    )
    files = Path(summary["report"]).glob("*.json")
    actual = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    statement = f"SELECT * EXCLUDE (plays_added) FROM ({build_plain_sql('load_and_publish')}) ORDER BY 1"
    expected = run_sql(data_dir, statement).to_pylist()
    assert sorted(actual, key=lambda document: document["listener_id"]) == expected


def test_onboards_single_listener_from_export_and_saved_page(cli, tmp_path, tiny):
    old_play = {
        "played_at": "2025-01-02T12:00:00Z",
        "track_id": "t1",
        "duration_ms": 3_600_000,
    }
    export_path = tmp_path / "export.parquet"
    page_path = tmp_path / "page.json"
    pq.write_table(pa.Table.from_pylist([old_play]), export_path)
    page_path.write_text(json.dumps({"items": [item(NOON)]}, indent=4))
    warehouse_dir = tmp_path / "warehouse"
    raw_zone = tmp_path / "raw"
    report_dir = tmp_path / "report"

    tracks_path = tmp_path / "dim_tracks.parquet"
    cli(
        "import-history",
        facts=export_path,
        tracks=tracks_path,
        warehouse=warehouse_dir,
        listener=7,
    )
    cli("land", pages=page_path, raw_zone=raw_zone, listener=7)
    sources = {"pages": raw_zone, "responses": tiny["responses"], "since": "2025-01-01"}
    cli("run", **sources, warehouse=warehouse_dir, output=report_dir, as_of=AS_OF)
    assert cli("document", report=report_dir, listener=7) == {
        "listener_id": 7,
        "last_updated": "2025-01-05T00:00:00.000000",
        "total_listening_time": "1h 3m",
        "top_artists_weekly": [{"artist_name": "Zoé", "plays": 2}],
        "top_tracks_weekly": [{"track_name": "Dawn", "artist_name": "Zoé", "plays": 2}],
        "top_albums_weekly": [
            {"album_name": "First", "artist_name": "Zoé", "plays": 2}
        ],
    }


def test_maintenance_commands(cli, tmp_path, tiny):
    warehouse_opts = {"warehouse": tmp_path / "warehouse"}
    lookup_opts = {"responses": tiny["responses"], **warehouse_opts}
    cli("init", **warehouse_opts)
    load_summary = cli("load-staged", staged=tiny["staged"], **lookup_opts)
    assert load_summary == {"batches_refused": 1, "plays_added": 1, "tracks_added": 1}
    quarantine_summary = cli(
        "quarantine", staged=tiny["staged"], output=tmp_path / "quarantine"
    )
    assert quarantine_summary == {"quarantine": 1, "released": 1}
    reload_summary = cli(
        "load-staged",
        staged=tmp_path / "quarantine/released",
        strict=True,
        **lookup_opts,
    )
    assert reload_summary["plays_added"] == 1
    assert cli("repair-tracks", **lookup_opts) == {}
    assert cli("refresh-tracks", **lookup_opts) == {"unchanged": 1}
    assert cli("weekly-counts", output=tmp_path / "counts", **warehouse_opts) == {
        "entries": 2
    }
    publish_summary = cli(
        "publish",
        output=tmp_path / "week",
        week_only=True,
        as_of=AS_OF,
        **warehouse_opts,
    )
    assert publish_summary["documents"] == 1

    assert cli("archive", as_of=AS_OF, **warehouse_opts) == {"live_plays": 1}
    superseded = [
        Path(folder).parent.name
        for folder in cli("compact", **warehouse_opts)["superseded"]
    ]
    assert superseded == ["fact_listening_history"] * 2
    charts_summary = cli(
        "weekly-charts",
        output=tmp_path / "charts",
        week_of="2024-12-24",
        **warehouse_opts,
    )
    assert charts_summary == {"entries": 3}
    cursors = pq.read_table(
        cli("cursors", output=tmp_path / "cursors", **warehouse_opts)["cursors"]
    )
    assert cursors["cursor_ms"].to_pylist() == [1_735_905_600_000]
    assert (
        cli("query", name="listening_clock", data=warehouse_opts["warehouse"])[
            "columns"
        ][1]
        == "weekday"
    )


def test_model_commands(cli, tmp_path, imported):
    warehouse_dir = imported.path
    cutoff = "2024-12-16"
    assert "hits" in cli(
        "recommend", warehouse=warehouse_dir, output=tmp_path / "artists", cutoff=cutoff
    )
    assert "auc" in cli(
        "forecast", warehouse=warehouse_dir, output=tmp_path / "returns", cutoff=cutoff
    )
    segments = cli("segment", warehouse=warehouse_dir, output=tmp_path / "segments")
    assert set(pq.read_table(segments["listeners"])["cluster"].to_pylist()) == {
        0,
        1,
        2,
        3,
    }


def test_streaming_commands_consume_raw_zone_and_warehouse(
    spark, cli, tmp_path, tiny, warehouse
):
    warehouse_opts = {"warehouse": warehouse.path}
    raw_zone = tmp_path / "raw"
    cli("land", pages=tiny["pages"], raw_zone=raw_zone)
    cli("stream-load", pages=raw_zone, responses=tiny["responses"], **warehouse_opts)
    cli("stream-stats", output=tmp_path / "stats", as_of=AS_OF, **warehouse_opts)
    documents_df = StatsStream(
        spark, tmp_path / "stats", warehouse.tracks.read, DEFAULT_AS_OF
    ).read()
    stats = rows(documents_df, "total_listening_time", "top_artists_weekly")
    assert stats == [("0h 3m", [("Zoé", 1)])]

    for command, options in {
        "stream-rolling-time": warehouse_opts,
        "stream-chart": {"staged": tiny["staged"], **warehouse_opts},
        "stream-sessions": {"staged": tiny["staged"]},
        "stream-contract": {"staged": tiny["staged"]},
        "stream-late-metadata": {
            "staged": tiny["staged"],
            "responses": tiny["responses"],
            **warehouse_opts,
        },
    }.items():
        cli(command, output=tmp_path / command, **options)
        assert list((tmp_path / command).glob("*/commit=1"))


def test_user_errors_print_message_instead_of_traceback(spark, tmp_path, capsys):
    assert main(["validate", "--raw-zone", str(tmp_path)]) == 1
    assert "No raw zone at" in capsys.readouterr().err
    assert main(["archive", "--warehouse", str(tmp_path)]) == 1
    assert "No warehouse at" in capsys.readouterr().err


def test_all_queries_are_listed(capsys):
    assert main(["queries"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(discover_queries())


def test_strict_run_writes_nothing_until_since_excludes_invalid_page(
    cli, tmp_path, capsys
):
    invalid_page = make_page(1, item(None), fetched_at="2025-01-04T06:00:00")
    valid_page = make_page(
        2, item(NOON, "unknown"), fetched_at="2025-01-04T06:00:00.000001"
    )
    write_dataset(tmp_path, play_pages=[invalid_page, valid_page])
    raw_zone = tmp_path / "raw"
    lake_dir = tmp_path / "lake"
    cli("land", pages=tmp_path / "play_pages.parquet", raw_zone=raw_zone)
    lookup_opts = {
        "responses": tmp_path / "track_responses.parquet",
        "warehouse": lake_dir / "warehouse",
    }
    run_opts = {"pages": raw_zone, "output": lake_dir / "report", **lookup_opts}

    assert (
        main(
            [
                "run",
                "--strict",
                *(f"--{name}={value}" for name, value in run_opts.items()),
            ]
        )
        == 1
    )
    assert "1 (rejected)" in capsys.readouterr().err
    assert not lake_dir.exists()

    strict_opts = {"strict": True, "since": "2025-01-04T06:00:00Z"}
    assert cli("validate", raw_zone=raw_zone, **strict_opts) == {"passed": 1}
    summary = cli("run", **run_opts, **strict_opts)
    assert summary["report"].endswith(
        json.loads(Path(summary["pointer"]).read_text())["folder"]
    )
    pending_lookups = pq.read_table(
        cli("lookups", output=lake_dir / "lookups", **lookup_opts)["lookups"]
    )
    assert pending_lookups["track_id"].to_pylist() == ["unknown"]


def test_streaming_report_retains_documents_from_earlier_batches(
    spark, cli, tmp_path, warehouse
):
    for listener_id in (1, 2):
        warehouse.add_facts(
            make_facts_df(spark, [(listener_id, NOON, "t1", 60_000 * listener_id)])
        )
        cli(
            "stream-stats",
            warehouse=warehouse.path,
            output=tmp_path / "stats",
            as_of=AS_OF,
        )
    for listener_id in (1, 2):
        document = cli("document", report=tmp_path / "stats", listener=listener_id)
        assert (document["total_listening_time"], len(document)) == (
            f"0h {listener_id}m",
            6,
        )
