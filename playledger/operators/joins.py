"""Joins that keep partitions balanced when the join key is skewed."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from playledger.operators.hot_keys import HotKeys
from playledger.session import fits_broadcast, get_shuffle_partitions

TILE_SIZE = 1_000


def join_balanced(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows``, which may have hot keys, to a ``lookup`` that has none.

    Broadcasts the lookup if it fits the session's broadcast threshold, and otherwise falls back to
    ``join_salted``.
    """
    join_keys, lookup = _prepare_lookup_join(lookup, on, how)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    return join_salted(rows, lookup, join_keys, how, like)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys and replicating their lookup rows.

    Adaptive query execution alone misses hot keys when they compress well, or when an aggregation
    on either side groups by the join key.

    If ``rows`` is expensive to compute, pass a DataFrame with a similar key distribution as
    ``like`` to detect hot keys there instead.
    """
    join_keys, lookup = _prepare_lookup_join(lookup, on, how)
    hot_keys = HotKeys.find(rows if like is None else like, *join_keys)
    if not hot_keys:
        return rows.join(lookup, join_keys, how)

    num_salts = hot_keys.pieces(get_shuffle_partitions(rows.sparkSession))
    salt_col = make_unique_column_name("salt", rows, lookup)
    # Unlike a random salt, this one is stable across task retries. Hashing the row's values spreads
    # a key confined to one partition, and hashing the partition id spreads duplicate rows.
    hash_cols = [
        quoted(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salted = rows.withColumn(
        salt_col, pmod(F.hash(spark_partition_id(), *hash_cols), num_salts)
    )
    replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, salt_col], how).drop(salt_col)


def make_unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark reads it literally, including dots."""
    return f"`{name.replace('`', '``')}`"


def assign_tile(member_col: str, size_col: str) -> Column:
    """Hash each member to a tile (bucket) of about ``TILE_SIZE`` members within its group."""
    return pmod(xxhash64(member_col), _tile_count(size_col))


def join_in_tiles(
    probes: DataFrame,
    members: DataFrame,
    group_col: str,
    size_col: str,
    member_col: str,
) -> DataFrame:
    """Join ``probes`` to the ``members`` of their group, splitting large groups across tasks.

    Both sides must hold the group size in ``size_col``. Filter the result immediately: Spark
    pushes the predicate into the join, so rows that fail it are never produced.
    """
    join_keys = [group_col, "_tile"]
    all_tiles = explode(sequence(lit(0), _tile_count(size_col) - 1))
    # The work grows superlinearly, so the partition count must not be derived from the input size.
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    replicated = probes.withColumn("_tile", all_tiles).repartition(
        num_partitions, *join_keys
    )
    tiled = members.withColumn("_tile", assign_tile(member_col, size_col)).drop(
        size_col
    )
    return replicated.join(tiled, join_keys).drop("_tile")


def _tile_count(size_col: str) -> Column:
    return ceil(col(size_col) / TILE_SIZE)


def _prepare_lookup_join(
    lookup: DataFrame, on: str | Sequence[str], how: str
) -> tuple[list[str], DataFrame]:
    join_keys = [on] if isinstance(on, str) else list(on)
    if how in ("left_semi", "left_anti"):
        return join_keys, lookup.select(*join_keys)
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} join would keep the copies of lookup rows")
    return join_keys, lookup
