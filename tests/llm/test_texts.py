"""Tests for the batch processing helpers and connected components."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from shelfgauge.llm.arrays import slice_by_weight
from shelfgauge.llm.components import connected_components
from shelfgauge.llm.texts import Words, map_texts
from tests.helpers import to_sorted_tuples
from tests.llm.brute_force import split_on_whitespace


@settings(derandomize=True, database=None, deadline=None)
@given(strategies.lists(strategies.text("ab \n\té🌾\xa0", max_size=12), min_size=1))
def test_splitting_sliced_batch_matches_per_text_split(texts):
    words = Words.split(pa.array(["left over", *texts, "too"])[1:-1])
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    actual = [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [split_on_whitespace(text) for text in texts]


def test_slices_cover_input_and_exceed_limit_by_at_most_one_element():
    weights = [3, 0, 9, 50, 1, 1, 8, 0]
    chunks = [weights[chunk_slice] for chunk_slice in slice_by_weight(weights, 10)]
    assert sum(chunks, []) == weights and all(sum(chunk[:-1]) <= 10 for chunk in chunks)
    assert not list(slice_by_weight([], 10))


def test_map_texts_handles_special_column_names_and_invalid_utf8(spark):
    # The second byte is deliberately invalid UTF-8.
    input_df = spark.sql(
        "SELECT string(X'61FF') AS text, 1 AS `a.b`, array(2) AS `c``d`, 'x' AS N"
    )
    result_df = map_texts(
        input_df, lambda texts: [map(len, texts.to_pylist())], "n INT", input_df.columns
    )
    assert result_df.columns == ["text", "a.b", "c`d", "n"]
    assert result_df.collect() == [("a�", 1, [2], 2)]


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chains_resolve_to_minimum_node_id(spark, shuffled):
    chains = [list(range(0, 40, 2)), list(range(-5, 20, 2))]
    if shuffled:
        chains = [random.Random(1).sample(chain, len(chain)) for chain in chains]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "node BIGINT, parent BIGINT")
    )
    expected = {
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    }
    assert sorted(to_sorted_tuples(result_df, "node", "parent")) == sorted(expected)
