"""Hot key detection, so that only skewed keys incur the cost of being split across tasks."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from playledger.session import get_shuffle_partitions

# Keys at or below this row count are not worth splitting, however small the table is.
MIN_ROWS_SETTING = "spark.playledger.hotKey.minRows"
DEFAULT_MIN_ROWS = 10_000

# Expected sampled rows for a key at the minimum row count. Determines the sampling fraction.
MIN_SAMPLE_HITS = 100

# Hot keys are salted so that this many buckets add up to the average row count per task.
SALTS_PER_TASK = 4

# Target row count per task for per-key aggregations, regardless of table size.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class HotKeys:
    """The ``key`` values that would overload a task, and their ``shares`` of the total ``rows``.

    Hot keys are identified by hash. They only affect partitioning, never results.
    """

    key: tuple[str, ...]
    shares: dict[int, float]
    rows: int

    @classmethod
    def find(cls, df: DataFrame, *key: str) -> Self:
        """Sample ``df`` to estimate which keys exceed half the average row count per task.

        The number of such keys is always bounded by twice the number of tasks.
        """
        spark = df.sparkSession
        max_keys = 2 * get_shuffle_partitions(spark)
        min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
        fraction = min(1.0, MIN_SAMPLE_HITS / min_rows)
        sampled = (
            df.select(*key)
            .sample(fraction, seed=0)
            .selectExpr(f"{_key_hash_sql(key)} AS hash")
        )
        candidates = (
            sampled.rollup("hash").count().where(f"count > {min_rows * fraction}")
        )
        counts = dict(candidates.orderBy(desc("count")).take(max_keys + 1))
        total = counts.pop(None, 0)
        shares = {
            key_hash: n / total
            for key_hash, n in counts.items()
            if n * max_keys > total
        }
        return cls(key, shares, round(total / fraction))

    def __bool__(self) -> bool:
        return bool(self.shares)

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return df.where(self._is_hot)

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return df.where(f"NOT {self._is_hot}")

    def pieces(self, num_partitions: int) -> Column:
        """Return the number of salt buckets for each row's key: 1 unless the key is hot."""
        map_entries = ", ".join(
            f"{key_hash}L, {ceil(share * num_partitions * SALTS_PER_TASK)}"
            for key_hash, share in self.shares.items()
        )
        return expr(
            f"if({self._is_hot}, map({map_entries})[{_key_hash_sql(self.key)}], 1)"
            if self
            else "1"
        )

    def per_key(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        copies: int = 1,
    ) -> DataFrame:
        """Apply ``transform``: aggregations and rankings that all group by a superset of the key.

        Non-hot keys are repartitioned once by the key and need no further shuffle. Hot keys are
        shuffled at every step by that step's finer grouping, which spreads them across all tasks.

        Spark would size partitions by compressed bytes, ignoring that ``transform`` expands each
        row into ``copies`` rows. The partition count is therefore derived from the row count,
        except for small inputs.
        """
        num_partitions = ceil(self.rows * copies / ROWS_PER_TASK)
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitioning = (
            (max(num_partitions, cores), *self.key) if num_partitions > 1 else self.key
        )
        non_hot = transform(self.without(df).repartition(*partitioning))
        return non_hot.unionByName(transform(self.only(df))) if self else non_hot

    @property
    def _is_hot(self) -> str:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.shares)
        return f"{_key_hash_sql(self.key)} IN ({hashes})" if self else "false"


def _key_hash_sql(key: tuple[str, ...]) -> str:
    # Cast to string so that a value hashes the same regardless of its integer type.
    return f"xxhash64({', '.join(f'string({column})' for column in key)})"
