"""Audits of the track lookup log: request failures, rate limiting and retry outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from playledger.functions.times import millis_between, gap_exceeds, utc_date
from playledger.operators.hot_keys import HotKeys
from playledger.operators.sequences import Sequences
from playledger.operators.tracks import (
    HTTP_NOT_FOUND,
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    RESPONSE_ORDER,
    decode_responses,
)

# Clients retry within seconds, so an attempt after a gap longer than this starts a new lookup.
RETRY_DELAY = timedelta(minutes=5)

# Only Retry-After values matching this pattern are parsed as a delay in seconds.
INTEGER_SECONDS_PATTERN = r"\A[0-9]{1,9}\z"


def lookup_outcomes_daily(responses: DataFrame) -> DataFrame:
    """Count track lookup ``attempts`` per UTC day, broken down by outcome."""
    status = col("http_status")
    fetch_date = utc_date("fetched_at").alias("fetch_date")
    status_counts = responses.groupBy(fetch_date).agg(
        count("*").alias("attempts"),
        count_if(status == HTTP_NOT_FOUND).alias("not_found"),
        count_if(status == HTTP_TOO_MANY_REQUESTS).alias("rate_limited"),
        count_if(~status.isin(HTTP_OK, HTTP_NOT_FOUND, HTTP_TOO_MANY_REQUESTS)).alias(
            "failed"
        ),
    )
    document_counts = (
        decode_responses(responses)
        .groupBy(fetch_date)
        .agg(
            count_if("usable").alias("found"),
            count_if(~col("usable")).alias("unusable"),
        )
    )
    return status_counts.join(document_counts, "fetch_date", "left").fillna(0)


def lookup_retry_audit(
    responses: DataFrame, headers: DataFrame, max_retry_gap: timedelta = RETRY_DELAY
) -> DataFrame:
    """Report the attempt count and elapsed time of each lookup whose first attempt failed.

    A lookup ends as ``found`` or ``not_found`` based on the response status, or as ``gave_up`` if
    no retry follows within ``max_retry_gap``. Its ``outcome`` is ``unanswered`` if the log ends
    before this can be determined. ``lookup_no`` numbers all of a track's lookups, including those
    that needed no retry.

    ``longest_asked_s`` is the longest delay in the lookup's Retry-After ``headers``, or null.
    ``waits_ignored`` counts delays that had not elapsed by the next request for the track, in this
    lookup or another. Header values other than integer seconds, including dates, are ignored.
    """
    (log_end_us,) = responses.agg(unix_micros(F.max("fetched_at"))).first()
    gap_end = coalesce(
        "next.fetched_at", timestamp_micros(lit(log_end_us).cast("long"))
    )
    status = col("http_status")
    outcome = (
        when(status == HTTP_OK, "found")
        .when(status == HTTP_NOT_FOUND, "not_found")
        .when(gap_exceeds("fetched_at", gap_end, max_retry_gap), "gave_up")
    )
    retry_delays = headers.where(col("retry_after").rlike(INTEGER_SECONDS_PATTERN))
    retry_delays = retry_delays.selectExpr(
        "response_id", "bigint(retry_after) AS asked_s"
    )
    attempts = responses.drop("body").join(retry_delays, "response_id", "left")
    is_early_retry = millis_between("fetched_at", "next.fetched_at") < 1_000 * col(
        "asked_s"
    )
    return (
        Sequences.of(attempts, HotKeys.find(responses, "track_id"), RESPONSE_ORDER)
        .with_next("fetched_at")
        .with_sum_before("ended", outcome.isNotNull().cast("int"))
        .aggregate(
            [(col("ended") + 1).alias("lookup_no")],
            F.min("fetched_at").alias("first_attempt_at"),
            count("*").alias("attempts"),
            count_if(status == HTTP_TOO_MANY_REQUESTS).alias("rate_limited"),
            millis_between(F.min("fetched_at"), F.max("fetched_at")).alias("waited_ms"),
            coalesce(F.max(outcome), lit("unanswered")).alias("outcome"),
            F.max("asked_s").alias("longest_asked_s"),
            count_if(is_early_retry).alias("waits_ignored"),
        )
        .where("attempts > 1 OR outcome IN ('gave_up', 'unanswered')")
    )
