"""Tests for order-preserving encoding, which shrinks IDs and timestamps before a shuffle."""

from playledger.models.queries import DEFAULT_CUTOFF
from playledger.models.recommendations import recommend_artists
from playledger.operators.numbering import OrdinalEncoder
from playledger.schemas import LONG, TEXT, build_schema
from playledger.sources.dataset import Dataset
from tests.support import make_df, rows, shuffles, write_random_sessions
from tests.test_models import validate_recommendations


def test_ordinal_encoding_preserves_order_duplicates_and_nulls(spark):
    input_df = make_df(
        spark,
        list(enumerate(["b", None, "é", "", "b", "Z"])),
        build_schema(at=LONG, id=TEXT),
    )
    encoder = OrdinalEncoder.of(input_df, "id")
    encoded_df = encoder.encode(input_df)
    assert rows(encoded_df) == list(enumerate([2, None, 3, 0, 2, 1]))
    assert rows(encoder.decode(encoded_df)) == rows(input_df)


def test_long_artist_ids_do_not_inflate_recommendation_shuffle_size(spark, tmp_path):
    data = Dataset(spark, write_random_sessions(tmp_path, id_length=2_000))
    with shuffles(spark, in_bytes=True) as stages:
        validate_recommendations(
            data.folder, recommend_artists(data.facts(), data.tracks(), DEFAULT_CUTOFF)
        )
    assert sum(map(sum, stages)) < 3_000_000
