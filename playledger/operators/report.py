"""Build reports: one nested document per listener with listening time and three charts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from playledger.functions.times import as_utc
from playledger.operators.charts import CHARTS, build_all_charts
from playledger.operators.facts import (
    filter_iso_week,
    sum_listening_time,
    filter_rolling_window,
)
from playledger.operators.hot_keys import HotKeys
from playledger.schemas import INT, LONG, TEXT, build_schema

LIST_COLUMNS = {chart: f"top_{chart}_weekly" for chart in CHARTS}

_REPORT_BODY = build_schema(
    total_listening_time=TEXT,
    **{
        LIST_COLUMNS[chart]: ArrayType(
            build_schema(**dict.fromkeys(columns, TEXT), plays=LONG)
        )
        for chart, columns in CHARTS.items()
    },
)
STATS_DOCUMENT = build_schema(
    build_schema(listener_id=LONG, last_updated=TEXT), _REPORT_BODY
)
WEEK_DOCUMENT = build_schema(
    build_schema(listener_id=LONG, iso_year=INT, iso_week=INT), _REPORT_BODY
)


def build_stats_documents(
    facts: DataFrame, tracks: DataFrame, as_of: datetime
) -> DataFrame:
    """Build each listener's report of all-time listening time and last-seven-day charts."""
    recent_facts = filter_rolling_window(facts, as_of)
    return assemble_documents(
        sum_listening_time(facts), recent_facts, tracks, last_updated(as_of)
    )


def build_weekly_documents(
    facts: DataFrame, tracks: DataFrame, as_of: datetime
) -> DataFrame:
    """Build each listener's report of listening time and charts for the ISO week of ``as_of``.

    A listener who has facts, but none in that week, gets an empty document.
    """
    week_facts = filter_iso_week(facts, as_of)
    durations = week_facts.select("listener_id", "duration_ms").unionByName(
        facts.select("listener_id"), allowMissingColumns=True
    )
    iso_date = as_utc(as_of).isocalendar()
    return assemble_documents(
        sum_listening_time(durations),
        week_facts,
        tracks,
        lit(iso_date.year).alias("iso_year"),
        lit(iso_date.week).alias("iso_week"),
    )


def last_updated(as_of: datetime) -> Column:
    """Return the report timestamp in UTC, with microsecond precision and no time zone suffix."""
    timestamp = as_utc(as_of).replace(tzinfo=None).isoformat(timespec="microseconds")
    return lit(timestamp).alias("last_updated")


def assemble_documents(
    totals: DataFrame, facts: DataFrame, tracks: DataFrame, *header_cols: Column
) -> DataFrame:
    """Build one document per row of ``totals``, with charts from that listener's ``facts``."""
    chart_arrays = (
        build_all_charts(facts, tracks, HotKeys.find(facts, "listener_id"))
        .groupBy("listener_id")
        .agg(
            *(
                _collect_chart_entries(chart).alias(column)
                for chart, column in LIST_COLUMNS.items()
            )
        )
    )
    return totals.join(chart_arrays, "listener_id", "left").select(
        "listener_id",
        *header_cols,
        "total_listening_time",
        *(coalesce(column, array()).alias(column) for column in LIST_COLUMNS.values()),
    )


def _collect_chart_entries(chart: str) -> Column:
    """Return an aggregate that collects a chart's few top rows into an array sorted by rank."""
    *title_cols, artist_col = CHARTS[chart]
    entry = struct(
        *(col("title").alias(name) for name in title_cols), artist_col, "plays"
    )
    ranked_entry = when(col("chart") == chart, struct("rank", entry.alias("entry")))
    return sort_array(collect_list(ranked_entry))["entry"]
