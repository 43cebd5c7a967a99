"""Compare substring and suffix deduplication with a brute-force scan that tracks every window."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import queries, substring_dedup
from playledger.llm.arrays import Ragged
from playledger.llm.frames import Workspace
from playledger.llm.substring_dedup import (
    remove_repeated_words,
    find_repeated_paths,
    word_codes,
)
from playledger.llm.suffix_dedup import (
    drop_repeated_bytes,
    remove_repeated_bytes,
    find_tied_suffixes,
)
from playledger.llm.windows import Windows
from tests.llm import brute_force
from tests.llm.corpora import generate_text, read_texts, make_texts_df
from tests.support import rows


def test_substring_dedup_matches_brute_force(spark, odd_folder):
    expected = brute_force.substring_dedup(read_texts(odd_folder))
    assert rows(queries.substring_dedup(spark, odd_folder)) == expected


def test_suffix_dedup_matches_brute_force(spark, odd_folder):
    expected = brute_force.suffix_dedup(read_texts(odd_folder))
    assert rows(queries.suffix_dedup(spark, odd_folder)) == expected


@pytest.mark.parametrize(
    ("remove", "separator", "symbols_of"),
    [(remove_repeated_bytes, "", str.encode), (remove_repeated_words, " ", str.split)],
)
def test_periodic_and_branching_texts_in_oversized_buckets(
    spark, remove, separator, symbols_of
):
    rng = random.Random(4)
    texts = {}
    for doc_id in rng.sample(range(1_000), 300):
        pattern = rng.choices(
            rng.choice(["ab", "abc", "defghijk"]), k=rng.randint(1, 40)
        )
        texts[doc_id] = separator.join(pattern * rng.choice([1, 1, 2, 14]))
    duplicate_masks = brute_force.mark_duplicate_windows(
        {doc_id: tuple(symbols_of(text)) for doc_id, text in texts.items()}, 11
    )
    deduped_df = remove(
        make_texts_df(spark, texts.items()).coalesce(2), 11, bucket_limit=6
    )
    expected = [
        (doc_id, brute_force.runs(mask)) for doc_id, mask in duplicate_masks.items()
    ]
    assert rows(deduped_df, "doc_id", "removed_spans") == expected


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_counts_duplicate_rows_once_and_ignores_null_or_ambiguous_ids(spark, remove):
    texts = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "other"),
        *2 * [(2, "a b c"), (3, "a b c")],
    ]
    actual = rows(
        remove(make_texts_df(spark, texts).coalesce(1), 3), "doc_id", "kept_text"
    )
    assert actual == [*texts[:3], (2, "a b c"), (2, "a b c"), (3, ""), (3, "")]


def test_shared_boilerplate_does_not_skew_buckets(spark):
    rng = random.Random(6)
    boilerplate = generate_text(rng, 30)[:130]
    texts = [
        (
            n,
            generate_text(rng, 20)
            + boilerplate[: 70 + n % 60]
            + generate_text(rng, 20),
        )
        for n in range(400)
    ]
    with Workspace(spark) as workspace:
        windows = Windows(100, Ragged.of_bytes, np.uint8, bucket_limit=20)
        segments_df, _ = windows.deal(
            make_texts_df(spark, texts).coalesce(2), workspace
        )
        assert max(rows(segments_df.groupBy("bucket").count(), "count")) <= (20,)


def test_suffix_sort_stops_at_requested_depth():
    data = bytes(random.Random(7).choices(b"\x00\xff", k=3_000))
    depth = 15
    starts = np.arange(len(data) - depth + 1)
    tied_starts, groups = find_tied_suffixes(
        np.frombuffer(data, np.uint8), starts, starts * 0, depth
    )
    windows = [data[start : start + depth] for start in starts]
    duplicate_starts = [start for start in starts if windows.count(windows[start]) > 1]
    assert list(tied_starts) == sorted(duplicate_starts, key=windows.__getitem__)
    assert len(set(groups)) == len(
        {(group, windows[offset]) for group, offset in zip(groups, tied_starts)}
    )


def test_byte_removal_respects_utf8_character_boundaries(spark):
    # In documents 1 and 2, the first and last characters differ in only one of their two bytes.
    texts = [(1, "Ł middle é"), (2, "Á middle è"), (3, " middle "), (4, ""), (5, None)]
    deduped_df = drop_repeated_bytes(
        make_texts_df(spark, texts).coalesce(1), min_bytes=8
    )
    assert rows(deduped_df) == [texts[0], (2, "Áè"), *texts[3:]]


def test_paths_are_compacted_between_branch_points(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [
        (1, " ".join(words)),
        (2, " ".join(words)),
        (3, " ".join(["x", *words[100:150]])),
    ]
    assert rows(find_repeated_paths(make_texts_df(spark, texts).coalesce(1), k=5)) == [
        (2, 0, 104, 1, 0),
        (2, 100, 50, 1, 100),
        (2, 146, 154, 1, 146),
        (3, 1, 50, 1, 100),
    ]


def test_hash_collisions_are_resolved_against_source_text(spark):
    words = [f"w{i}" for i in range(400_000)]
    codes = word_codes(pa.array([" ".join(words)])).values
    unique_codes, counts = np.unique(codes, return_counts=True)
    colliding_words = [
        words[index] for index in np.flatnonzero(codes == unique_codes[counts.argmax()])
    ]
    texts = [
        (doc_id, f"a b c {word} d e") for doc_id, word in enumerate(colliding_words)
    ]
    actual = rows(
        remove_repeated_words(make_texts_df(spark, texts).coalesce(1), 3),
        "doc_id",
        "kept_text",
    )
    assert actual == [texts[0], (1, f"{colliding_words[1]} d e")]


@pytest.mark.parametrize("bucket_limit", [10_000, 40], ids=["roomy", "crowded"])
def test_hash_collisions_do_not_cause_missed_duplicates(
    spark, monkeypatch, bucket_limit
):
    def compute_one_bit_codes(texts):
        codes = word_codes(texts)
        return Ragged(codes.values & 1, codes.bounds)

    monkeypatch.setattr(substring_dedup, "word_codes", compute_one_bit_codes)
    rng = random.Random(8)
    words_by_doc = {doc_id: tuple(rng.choices("abcdef", k=12)) for doc_id in range(120)}
    texts = [
        (doc_id, rng.choice(" \n").join(doc_words))
        for doc_id, doc_words in words_by_doc.items()
    ]
    deduped_df = remove_repeated_words(
        make_texts_df(spark, texts).coalesce(2), 4, bucket_limit
    )
    duplicate_masks = brute_force.mark_duplicate_windows(words_by_doc, 4)
    expected = [
        (doc_id, brute_force.runs(mask)) for doc_id, mask in duplicate_masks.items()
    ]
    assert rows(deduped_df, "doc_id", "removed_spans") == expected
