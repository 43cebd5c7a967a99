"""Storage layouts for n-grams in Spark columns and in NumPy arrays inside tasks.

Symbol 0 is the padding before the start of a text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, substring

from playledger.llm.arrays import Ragged
from playledger.llm.hashing import hash_integers

SYMBOL_BITS, HIGHEST_ORDER = 16, 4


class PackedLayout:
    """Character n-grams: up to four 16-bit symbols per 64-bit integer, the last in the low bits."""

    sql_type, sql_empty = "long", "0L"

    def suffix(self, column: str, length: int) -> Column:
        """Return the last ``length`` symbols of each n-gram in ``column``."""
        mask = (1 << SYMBOL_BITS * length) - 1 if length < HIGHEST_ORDER else -1
        return col(column).bitwiseAND(mask)

    def context(self, column: str) -> Column:
        """Return all but the last symbol of each n-gram in ``column``."""
        return shiftrightunsigned(column, SYMBOL_BITS)

    def last_symbols(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        """Return the last ``length`` symbols of each n-gram (NumPy equivalent of ``suffix``)."""
        return ngrams & np.uint64((1 << SYMBOL_BITS * length) - 1)

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a 64-bit key for each n-gram."""
        return ngrams

    def context_keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a 64-bit key for each n-gram's context."""
        return ngrams >> SYMBOL_BITS

    def to_arrow(self, ngrams: np.ndarray) -> pa.Array:
        """Convert n-grams to an Arrow column matching ``sql_type``."""
        return pa.array(ngrams.view(np.int64))

    def from_arrow(self, column: pa.ChunkedArray) -> np.ndarray:
        """Convert an Arrow column of equal-length n-grams to a NumPy array."""
        return column.to_numpy().view(np.uint64)


class WideLayout:
    """Word n-grams: 64-bit symbols, concatenated in a binary value or stored as a matrix row."""

    sql_type, sql_empty = "binary", "X''"

    def suffix(self, column: str, length: int) -> Column:
        """Return the last ``length`` symbols of each n-gram in ``column``."""
        return substring(column, -8 * length, 8 * length)

    def context(self, column: str) -> Column:
        """Return all but the last symbol of each n-gram in ``column``."""
        return substring(column, 1, F.length(column) - 8)

    def last_symbols(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        """Return the last ``length`` symbols of each n-gram (NumPy equivalent of ``suffix``)."""
        return ngrams[:, -length:]

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each n-gram."""
        hashes = np.zeros(len(ngrams), np.uint64)
        for symbols in ngrams.T:
            hashes = hash_integers(hashes ^ symbols)
        return hashes

    def context_keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each n-gram's context."""
        return self.keys(ngrams[:, :-1])

    def to_arrow(self, ngrams: np.ndarray) -> pa.Array:
        """Convert n-grams to an Arrow column matching ``sql_type``."""
        return Ragged(
            ngrams.ravel(), np.arange(len(ngrams) + 1) * ngrams.shape[1]
        ).to_binary()

    def from_arrow(self, column: pa.ChunkedArray) -> np.ndarray:
        """Convert an Arrow column of equal-length n-grams to a NumPy array."""
        if not len(column):
            return np.zeros((0, 1), np.uint64)
        return Ragged.of_bytes(column.combine_chunks(), np.uint64).values.reshape(
            len(column), -1
        )


Layout = PackedLayout | WideLayout
PACKED, WIDE = PackedLayout(), WideLayout()
