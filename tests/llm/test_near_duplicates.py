"""Check near-duplicate groups against a brute-force comparison of documents sharing a shingle."""

import random

import numpy as np
import pytest

from playledger.llm import queries
from playledger.llm.arrays import Ragged
from playledger.llm.components import find_connected_components
from playledger.llm.frames import Workspace
from playledger.llm.minhash import MinHash
from playledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from playledger.schemas import LONG, build_schema
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    read_texts,
    make_texts_df,
)
from tests.support import make_df, rows


def test_near_duplicates_match_brute_force(spark, odd_folder):
    expected = brute_force.near_duplicates(read_texts(odd_folder))
    assert rows(queries.near_duplicates(spark, odd_folder)) == expected


@pytest.mark.parametrize("tile_size", [1_000, 6])
def test_clusters_chains_boilerplate_and_pairs_at_similarity_threshold(
    spark, tile_size
):
    rng = random.Random(8)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    texts = [replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(90)]
    texts += [boilerplate + generate_text(rng, rng.randint(9, 25)) for _ in range(90)]
    texts.append(generate_text(rng, 100))
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 2))
    for pair_id in range(40):
        words = [f"p{pair_id}w{i}" for i in range(44)]
        texts += [" ".join(words), " ".join(words[: 34 - pair_id % 2])]
    texts = dict(zip(rng.sample(range(1_000), len(texts)), texts, strict=True))
    groups_df = near_duplicate_groups(
        make_texts_df(spark, texts.items()).coalesce(2), tile_size=tile_size
    )
    assert rows(groups_df) == brute_force.near_duplicates(texts)


def test_deduplicates_repeated_rows_and_keeps_rows_with_null_or_ambiguous_ids(spark):
    expected = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "b"),
        (2, "A"),
        (4, ""),
        (5, ""),
        (6, None),
    ]
    texts_df = make_texts_df(spark, [*expected, (2, "A"), (3, "a"), (3, "a")]).coalesce(
        1
    )
    assert rows(drop_near_duplicates(texts_df)) == expected


def test_minhash_agreement_approximates_jaccard_similarity():
    minhash = MinHash(75)
    union = np.random.default_rng(9).integers(-(2**63), 2**63, (2_000, 80))
    left_signatures, right_signatures = (
        minhash.signatures(Ragged.with_lengths(subset.ravel(), np.full(2_000, 70)))
        for subset in (union[:, :70], union[:, 10:])
    )
    shared_bands = minhash.band_keys(left_signatures) == minhash.band_keys(
        right_signatures
    )
    assert (left_signatures == right_signatures).mean() == pytest.approx(
        0.75, abs=0.005
    )
    assert shared_bands.mean() == pytest.approx(0.75**minhash.rows, abs=0.01)
    assert shared_bands.any(axis=1).all()
    assert (left_signatures == right_signatures).sum(
        axis=1
    ).min() >= minhash.fewest_agreements


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(10)
    nodes = rng.sample(range(10_000), 500)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:300]),
    ]
    edges += [tuple(rng.choices(nodes[300:], k=2)) for _ in range(130)]
    edges_df = make_df(
        spark, [*edges, *edges, (None, 1)], build_schema(one=LONG, other=LONG)
    )
    roots = brute_force.connected_components(nodes, edges)
    with Workspace(spark) as workspace:
        actual = rows(find_connected_components(edges_df, workspace))
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
