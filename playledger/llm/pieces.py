"""Splitting texts into the pieces that byte-level BPE encodes one by one.

A piece is a special token, an English contraction, a run of letters, of numbers or of other signs
with the space before it, or the white space that remains.
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from playledger.llm.arrays import Ragged
from playledger.llm.texts import CharacterTable, is_utf8_start_byte, code_points

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# One example per character class, numbered from 1: letter, number, other symbol, whitespace.
EXAMPLES, WHITE_SPACE = "a1!\n", 4


def _classify_char(character: str) -> int:
    # Regex engines differ in Unicode version, so use the tokenizer's own to match its token ids.
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        i
        for i, example in enumerate(EXAMPLES, 1)
        if len(split(example + character)) == 1
    )


_char_classes = CharacterTable(_classify_char, np.uint8)


def pretokenize(
    texts: Ragged, special_tokens: Collection[bytes]
) -> tuple[Ragged, np.ndarray]:
    """Return the bytes of all pieces, and each text's first piece index followed by the total.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    sanitized = [
        texts[i].tobytes().decode(errors="replace").encode() for i in range(len(texts))
    ]
    lengths = np.array([len(text) for text in sanitized])
    texts = Ragged.with_lengths(np.frombuffer(b"".join(sanitized), np.uint8), lengths)
    characters = code_points(texts)
    offsets = np.flatnonzero(np.append(is_utf8_start_byte(texts.values), True))
    spans = np.searchsorted(
        offsets, _special_spans(sanitized, texts.bounds, special_tokens)
    )

    is_boundary = np.zeros(len(offsets), bool)
    is_boundary[characters.bounds] = is_boundary[spans] = True
    is_start = _piece_starts(characters, is_boundary)
    for start, stop in spans:
        is_start[start + 1 : stop] = False
    bounds = offsets[np.flatnonzero(is_start)]
    return Ragged(texts.values, bounds), np.searchsorted(bounds, texts.bounds)


def _piece_starts(characters: Ragged, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of piece start positions, always splitting where ``is_boundary`` is set."""
    codes = characters.values
    classes = _char_classes(characters).values
    is_whitespace = classes == WHITE_SPACE
    # Split off the last whitespace character before other text; a plain space joins that text.
    is_last_space = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_start = is_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        is_last_space & (codes[:-1] == ord(" "))
    )
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return is_start


def _special_spans(
    texts: list[bytes], starts: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
    pattern = re.compile(b"|".join(longest_first) or b"(?!)")
    spans = [
        (start + match.start(), start + match.end())
        for text, start in zip(texts, starts[:-1], strict=True)
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
