"""Ordinal encoding of long ids as integers, for computations that shuffle the ids repeatedly."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playledger.operators.joins import join_balanced
from playledger.operators.sequences import with_rows_before
from playledger.sources.scratch import materialize


@dataclass(frozen=True)
class OrdinalEncoder:
    """Maps each value of ``column`` to an ordinal, preserving sort order and nulls."""

    column: str
    _numbers: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Fit an encoder on the distinct values of ``column`` in ``df``, numbered from 0."""
        values = df.select(col(column).alias("_value")).dropna().distinct()
        mapping, _ = with_rows_before(values, ["_value"], "_number")
        return cls(column, materialize(mapping))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the column's values with their ordinals."""
        return self._replace(df, "_value", "_number")

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the column's ordinals with their original values."""
        return self._replace(df, "_number", "_value")

    def _replace(self, df: DataFrame, from_col: str, to_col: str) -> DataFrame:
        lookup = self._numbers.withColumnRenamed(from_col, self.column)
        joined = join_balanced(df, lookup, self.column, "left")
        return joined.withColumn(self.column, col(to_col)).select(*df.columns)
