"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

Applying merges in rank order yields the only token sequence in which every adjacent pair is
compatible, meaning that encoding the pair's bytes alone reproduces the same two tokens. The encoder
therefore never applies merges. It takes the longest token matched by an Aho-Corasick automaton,
falls back to shorter ones while the pair is incompatible, and never revisits a dead-end position.
"""

import json
from array import array
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.llm.arrays import Ragged
from playledger.llm.frames import text_column
from playledger.llm.pieces import pretokenize
from playledger.llm.tasks import BatchFunction, with_computed_columns

# Per-worker cache limits for short pieces and token pairs. Eviction only affects performance.
REMEMBERED_PIECES = 340_000
REMEMBERED_PAIRS = 250_000
SHORT_PIECE = 32

# Pre-tokenizing a block uses about 30 times its size in memory.
BLOCK_BYTES = 1_200_000

# Bytes that map to themselves in a vocabulary file. The rest map to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Model options that go beyond plain byte-level BPE.
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class BytePairCodec:
    """Encodes and decodes columns, matching the ``tokenizers`` library for the same JSON file.

    No special tokens are added, but any that appear in the text are encoded to their ids and
    preserved when decoding. There is no truncation or padding. Rows are processed independently,
    and nulls are treated as empty. The tokenizer file is read on the driver and broadcast.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        _check_supported(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column by encoding each ``text`` in full."""
        return self._apply(
            documents, self._encode, "token_ids array<int>", text_column()
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add a ``decoded_text`` column by decoding ``token_ids``.

        Null and unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
        """
        return self._apply(df, self._decode, "decoded_text string", col("token_ids"))

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and then decode in a single pass, adding ``token_ids`` and ``decoded_text``."""

        def encode_and_decode(block: pa.RecordBatch) -> dict:
            encoded = self._encode(block)
            return encoded | self._decode(pa.record_batch(encoded))

        schema = "token_ids array<int>, decoded_text string"
        return self._apply(documents, encode_and_decode, schema, text_column())

    @staticmethod
    def _apply(
        df: DataFrame, compute: BatchFunction, schema: str, column: Column
    ) -> DataFrame:
        return with_computed_columns(df, compute, schema, [column], BLOCK_BYTES)

    def _encode(self, block: pa.RecordBatch) -> dict:
        vocabulary = _vocabulary(self._definition.value)
        pieces, row_offsets = pretokenize(
            Ragged.of_bytes(block["text"]), vocabulary.special
        )
        distinct = pieces.to_binary().dictionary_encode()
        packed = map(
            vocabulary.__getitem__, distinct.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = Ragged.of_bytes(
            pa.array(packed, pa.large_binary()).take(distinct.indices), np.int32
        )
        return {"token_ids": Ragged(ids.values, ids.bounds[row_offsets]).to_lists()}

    def _decode(self, block: pa.RecordBatch) -> dict:
        table = _vocabulary(self._definition.value).offset_table
        ids = Ragged.of_lists(block["token_ids"], null=-1)
        indices = np.where(
            (ids.values >= 0) & (ids.values < len(table)), ids.values, len(table) - 1
        )
        tokens = Ragged.of_bytes(table.take(indices))
        texts = Ragged(tokens.values, tokens.bounds[ids.bounds]).to_binary().to_pylist()
        return {
            "decoded_text": [text.decode(errors="replace").encode() for text in texts]
        }


class _Vocabulary(dict):
    """A tokenizer's tokens and merges, and a cache from text pieces to packed 32-bit token ids."""

    def __init__(self, definition: dict) -> None:
        super().__init__()
        ids = definition["model"]["vocab"]
        added_tokens = definition.get("added_tokens") or []
        unprintable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        to_latin = dict(enumerate(unprintable, 0x100))
        self.special = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        token_bytes = {
            ids[text]: text.translate(to_latin).encode("latin-1", "replace")
            for text in ids
        }
        token_bytes |= {token: text for text, token in self.special.items()}
        # One buffer holds the bytes of all tokens, indexed by offset. The last entry is empty.
        self.offset_table = pa.array(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)],
            pa.large_binary(),
        )
        self._lengths = Ragged.of_bytes(self.offset_table).lengths.tolist()

        # Map each token to the (rank, left, right) of the merge that produces it.
        self._origins = {
            ids[token]: (-1, None, None) for token in ids if len(token) == 1
        }
        self._ranks: dict[tuple[int, int], int] = {}
        self._compatible: dict[int, bool] = {}
        for rank, (left, right) in enumerate(_parse_merges(definition)):
            pair = ids[left], ids[right]
            if all(part in self._origins for part in pair) and self._stay_apart(*pair):
                self._ranks[pair] = rank
                self._origins[ids[left + right]] = (rank, *pair)

        # Match in reverse, so that matches ending at a position are the tokens that start there.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter: list[int | None] = [None] * len(self._lengths)
        reachable = {token_bytes[token]: token for token in self._origins}
        for text, token in reachable.items():
            self._automaton.add_word(text.decode("latin-1")[::-1], token)
            prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
        self._automaton.make_automaton()

    def __missing__(self, piece: bytes) -> bytes:
        tokens = (
            [self.special[piece]] if piece in self.special else self._backtrack(piece)
        )
        packed = array("i", tokens).tobytes()
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(self._compatible) >= REMEMBERED_PAIRS:
            self._compatible.clear()
        if len(piece) <= SHORT_PIECE:
            self[piece] = packed
        return packed

    def _backtrack(self, piece: bytes) -> list[int]:
        # Positions are reversed (0 is the last byte). At each one, the longest match comes first.
        matches = groupby(
            self._automaton.iter(piece.decode("latin-1")[::-1]), itemgetter(0)
        )
        longest_matches = [next(group)[1] for _, group in matches]
        lengths = self._lengths
        prefix_tokens = self._shorter
        pair_cache = self._compatible
        tokens: list[int] = []
        dead_ends = set()
        position = len(piece) - 1
        token = longest_matches[position]
        while True:
            is_valid = position - lengths[token] not in dead_ends
            if is_valid and tokens:
                pair = tokens[-1] << 32 | token
                is_valid = pair_cache.get(pair)
                if is_valid is None:
                    is_valid = pair_cache[pair] = self._stay_apart(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                position -= lengths[token]
                if position < 0:
                    return tokens
                token = longest_matches[position]
            elif prefix_tokens[token] is not None:
                token = prefix_tokens[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position += lengths[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges, latest first, checking that no earlier merge crosses their boundary.
        """
        rank_limit = float("inf")
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> _Vocabulary:
    return _Vocabulary(json.loads(definition))


def _parse_merges(definition: dict) -> list[list[str]]:
    merges = definition["model"]["merges"]
    return [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in UNSUPPORTED_OPTIONS)
        or sum(len(token) == 1 for token in model["vocab"]) != 256
        or definition.get("normalizer")
        or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("ByteLevel", True)
        or pre_tokenizer.get("add_prefix_space")
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    merged_tokens = set()
    for parts in _parse_merges(definition):
        if any(len(part) > 1 and part not in merged_tokens for part in parts):
            raise ValueError("A merge uses a token that no earlier merge makes")
        merged_tokens.add("".join(parts))
