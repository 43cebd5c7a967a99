"""Word, symbol and repetition counts for texts."""

import numpy as np

from playledger.llm.arrays import Ragged
from playledger.llm.hashing import HashIndex, hash_integers, rolling_hashes
from playledger.llm.texts import Words, is_utf8_start_byte

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def text_statistics(words: Words, word_hashes: Ragged) -> dict[str, np.ndarray]:
    """Count the words, word characters, ``SYMBOLS`` and repetitions in each text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words in trigrams that occur more than once, including the first occurrence.
    """
    texts = words.texts
    is_symbol = np.logical_or.reduce([texts.values == symbol for symbol in SYMBOLS])
    n_continuation_bytes = texts.count(~is_utf8_start_byte(texts.values))
    return {
        "n_words": word_hashes.lengths,
        "word_chars": word_hashes.sums(words.stops - words.starts)
        - n_continuation_bytes,
        "n_symbols": texts.count(is_symbol),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(texts[i].tobytes()) for i in range(len(texts))]
        ),
        "n_repeat_words": word_hashes.count(_repeated_window_mask(word_hashes)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _repeated_window_mask(word_hashes: Ragged) -> np.ndarray:
    row_ids = word_hashes.owners()
    starts = np.flatnonzero(
        row_ids[: 1 - REPEAT_WINDOW] == row_ids[REPEAT_WINDOW - 1 :]
    )
    salts = hash_integers(np.arange(len(word_hashes)))[row_ids[starts]]
    window_hashes = rolling_hashes(word_hashes.values, REPEAT_WINDOW)[starts] ^ salts
    distinct_hashes, counts = np.unique(window_hashes, return_counts=True)
    starts = starts[HashIndex(distinct_hashes[counts > 1]).find(window_hashes) >= 0]
    mask = np.zeros(len(row_ids), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
