"""Spark session configuration and helpers for query planning and execution."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Static configuration that cannot change after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of each column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load roughly fills the default codegen cache, and streaming queries run it repeatedly.
    "spark.sql.codegen.cache.maxEntries": "5000",
}

# Defaults, applied unless the cluster or the caller overrides them.
TUNING_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet has no statistics for Spark's default INT96 timestamps, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON bodies compress tenfold and are slow to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    ALLOW_DUPLICATE_JSON_KEYS: "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs, with ``settings`` overriding the defaults."""
    conf = SparkConf().setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    spark = SparkSession.builder.appName("playledger").config(conf=conf).getOrCreate()
    for name, value in TUNING_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key in a JSON object; by default Spark drops the object.

    This is the only setting that affects results. In particular, all dates are computed in UTC
    regardless of the session time zone.
    """
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def with_shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily set the number of shuffle partitions to ``tasks``.

    A streaming query started in this context keeps that partition count for its state store.
    """
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set(SHUFFLE_PARTITIONS, tasks)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
