"""Compare the backtracking BPE encoder and the decoder with the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from playledger.llm import queries
from playledger.llm.bpe import BytePairCodec
from tests.llm.brute_force import sha256
from tests.llm.corpora import read_texts, make_texts_df
from tests.support import rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )


def test_token_round_trip_matches_library(spark, library, folder):
    expected = []
    for doc_id, text in sorted(read_texts(folder).items()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert library.decode(ids, skip_special_tokens=False) == (text or "")
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        )
    assert rows(queries.token_round_trip(spark, folder)) == expected


def test_pretokenization_and_backtracking_edge_cases(spark, library):
    rng = random.Random(2)
    fragments = [
        *"'' \n\t\u00a0\x1fstmd0é!.",
        "  ",
        "re",
        "ve",
        "ll",
        "<|endoftext|>",
        "😀",
        "中",
    ]
    tokens = [library.decode([token_id]).strip() for token_id in range(0, 50_000, 7)]
    characters = [
        chr(code) for code in range(1, 0x33000, 3) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(25)))
        for alphabet in (fragments, tokens, characters, "ab", "-=", "0123")
        for _ in range(700)
    ]
    texts += [
        unit * count
        for unit in ("a", "=", " ", "ab", "\n")
        for count in (63, 129, 20_001)
    ]
    codec = queries.load_default_codec(spark)
    actual = rows(
        codec.decode(codec.encode(make_texts_df(spark, enumerate(texts)).coalesce(2)))
    )
    encodings = library.encode_batch(texts, add_special_tokens=False)
    assert actual == [(i, text, encodings[i].ids, text) for i, text in enumerate(texts)]


def test_decoding_invalid_and_special_ids_matches_library(spark, library):
    token_ids_df = spark.sql(
        "VALUES (array(64, NULL, -1, 99999, 50256, 127)), (NULL) AS t (token_ids)"
    )
    expected = library.decode([64, 99999, 50256, 127], skip_special_tokens=False)
    assert expected == "a<|endoftext|>\ufffd"
    assert rows(
        queries.load_default_codec(spark).decode(token_ids_df), "decoded_text"
    ) == [("",), (expected,)]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        BytePairCodec(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
