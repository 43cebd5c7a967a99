"""Deterministic ranking and deduplication that never shuffle a whole large group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, max_by, min_by, row_number, struct

Ordering = Sequence[Column | str]


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows per ``partition_by`` group, or overall, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so even a heavily skewed group
    shuffles at most ``k`` rows per task.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {k}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Duplicates are combined before the shuffle."""
    return _deduplicate_by_key(df, key, order_by, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Duplicates are combined before the shuffle."""
    return _deduplicate_by_key(df, key, order_by, max_by)


def min_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the smallest row per key, comparing columns in order with nulls last."""
    value_cols = [column for column in df.columns if column not in key]
    order_by = [expr for name in value_cols for expr in (isnull(name), name)]
    # The sort key already contains every value column, so no second copy needs to be shuffled.
    return _deduplicate_by_key(
        df, key, order_by, lambda _, sort_key: F.min(sort_key)
    ).select(*key, *value_cols)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Ordering,
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*(column for column in df.columns if column not in key))
    deduplicated = df.groupBy(*key).agg(
        agg_func(values, struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*key, "picked.*")
