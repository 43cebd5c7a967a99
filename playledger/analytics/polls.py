"""Audits of raw pages against the warehouse: per-poll load results and missing plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    isnull,
    size,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from playledger import schemas
from playledger.functions.times import millis_between, utc_date
from playledger.operators.contract import is_valid
from playledger.operators.cursor import cursor_ms, is_after_cursor, with_cursor
from playledger.operators.facts import PAGE_ARRIVAL_ORDER, PAGE_SIZE
from playledger.operators.hot_keys import HotKeys
from playledger.operators.joins import join_balanced
from playledger.operators.pages import PAGE_COLUMNS, validate_pages
from playledger.operators.sequences import Sequences
from playledger.sources.scratch import materialize
from playledger.sources.warehouse import Warehouse


def replay_scheduled_runs(pages: DataFrame, facts: DataFrame) -> DataFrame:
    """Return a simulated run log with one load per page, advancing the cursor after each run.

    Runs need not be evaluated sequentially: whatever a page adds, the cursor ends at the latest
    timestamp seen so far, so it can be computed as a running maximum.
    """
    distinct_times = array_distinct(arrays_zip("plays.played_at", "plays.played_ts"))
    times = when(col("accepted"), distinct_times["played_ts"]).otherwise(array())
    polls = (
        validate_pages(pages)
        .select(*PAGE_COLUMNS, "accepted", times.alias("times"))
        .distinct()
    )
    baseline = facts.groupBy("listener_id").agg(
        cursor_ms(), count("*").alias("stored_at_start")
    )
    runs = join_balanced(polls, baseline, "listener_id", "left", like=pages)

    cursor = greatest("cursor_ms", "polled_ms")
    plays_added = size(F.filter("times", lambda ts: is_after_cursor(ts, cursor))).cast(
        "long"
    )
    status = when(~col("accepted"), "rejected").when(plays_added > 0, "loaded")
    return (
        Sequences.of(runs, HotKeys.find(pages, "listener_id"), PAGE_ARRIVAL_ORDER)
        .with_max_before("polled_ms", unix_millis(array_max("times")))
        .with_sum_before("added_before", plays_added)
        .rows()
        .select(
            "page_id",
            "listener_id",
            cursor.alias("cursor_ms"),
            status.otherwise("nothing_new").alias("status"),
            plays_added.alias("plays_added"),
            (zeroifnull("stored_at_start") + col("added_before") + plays_added).alias(
                "plays_stored"
            ),
        )
    )


def page_overflow_gaps(pages: DataFrame, facts: DataFrame) -> DataFrame:
    """Find possible data gaps: full pages whose oldest play is after the latest known play."""
    polls = validate_pages(pages).select(
        *PAGE_COLUMNS,
        "item_count",
        array_min("plays.played_ts").alias("oldest_ts"),
        array_max("plays.played_ts").alias("newest_ts"),
    )
    full_pages = (
        Sequences.of(
            polls.distinct(), HotKeys.find(pages, "listener_id"), PAGE_ARRIVAL_ORDER
        )
        .with_max_before("polled_until", col("newest_ts"))
        .rows()
        .where(col("item_count") >= PAGE_SIZE)
    )
    high_watermarks = facts.groupBy("listener_id").agg(
        F.max("played_ts").alias("stored_until")
    )
    return (
        join_balanced(full_pages, high_watermarks, "listener_id", "left", like=pages)
        .withColumn("known_until", greatest("polled_until", "stored_until"))
        .where(col("oldest_ts") > col("known_until"))
        .withColumn("gap_ms", millis_between("known_until", "oldest_ts"))
        .select("page_id", "listener_id", "known_until", "oldest_ts", "gap_ms")
    )


def stalled_listeners(pages: DataFrame) -> DataFrame:
    """Find listeners whose ingestion has stalled because their latest pages were all rejected.

    The cursor cannot advance past an invalid play, so it reappears in every poll until it ages out
    of the service's window. ``held_plays`` counts the valid plays on the rejected pages.
    """
    valid_play_count = (size("plays") - col("invalid_plays")).alias("valid_plays")
    polls = validate_pages(pages).select(*PAGE_COLUMNS, "accepted", valid_play_count)
    polls = materialize(polls.distinct()).withColumn(
        "arrival", struct(*PAGE_ARRIVAL_ORDER)
    )
    last_accepted = (
        polls.where("accepted")
        .groupBy("listener_id")
        .agg(F.max("arrival").alias("last"))
    )
    return (
        join_balanced(polls.where("NOT accepted"), last_accepted, "listener_id", "left")
        .where(isnull("last") | (col("arrival") > col("last")))
        .groupBy("listener_id", col("last.fetched_at").alias("last_accepted_at"))
        .agg(
            F.min("fetched_at").alias("stalled_since"),
            count("*").alias("refused_pages"),
            F.sum("valid_plays").alias("held_plays"),
        )
    )


def reconcile_pages_with_facts(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Reconcile each distinct valid play in the raw pages against the fact table.

    ``status`` is ``stored``, ``conflict`` (stored with different values), ``missed`` (behind the
    cursor) or ``pending``. A play is ``loadable`` if at least one of its ``pages`` is accepted.
    """
    valid_plays = F.filter("plays", lambda play: is_valid(play))
    plays = materialize(
        validate_pages(pages)
        .select("page_id", "listener_id", "accepted", inline(valid_plays))
        .groupBy(*schemas.HISTORY.names, "played_ts")
        .agg(
            count_distinct("page_id").alias("pages"),
            bool_or("accepted").alias("loadable"),
        )
    )
    values = struct("track_id", "duration_ms")
    candidate_facts = warehouse.history_near(
        plays.withColumn("play_date", utc_date("played_ts"))
    )
    stored_facts = candidate_facts.select(*schemas.FACT_KEY, values.alias("stored"))
    status = (
        when(col("stored") == values, "stored")
        .when(col("stored").isNotNull(), "conflict")
        .when(is_after_cursor("played_ts"), "pending")
        .otherwise("missed")
    )
    return (
        with_cursor(plays, warehouse.cursors())
        .join(stored_facts, schemas.FACT_KEY, "left")
        .select(*schemas.HISTORY.names, "pages", "loadable", status.alias("status"))
    )
