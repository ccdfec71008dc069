"""Tests for the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from shelfgauge.llm import similarity_join
from shelfgauge.llm.similarity_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from tests.helpers import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents,
    replace_words,
    make_prose,
    with_clashing_columns,
)


def assert_matches_brute_force(
    spark, texts, shingle_size=4, threshold_pct=85, *, count_links=False
):
    ids = random.Random(0).sample(range(-(2**60), 2**60), len(texts))
    texts_by_id = dict(zip(ids, texts))
    docs_df = make_documents(spark, texts_by_id)
    config = SimilarityConfig(shingle_size, threshold_pct / 100)
    result_df = cluster_similar_documents(docs_df, config, count_links=count_links)
    expected = brute_force.similarity_components(
        texts_by_id, shingle_size, threshold_pct
    )
    assert sorted(result_df.collect()) == [
        row if count_links else row[:3] for row in expected
    ]
    return len({component_id for _, _, component_id, _ in expected})


def make_near_duplicates() -> list[str]:
    """Build edited and truncated texts on both sides of the threshold, sized near band boundaries."""
    texts = []
    for n_words in (5, 11, 18, 35, 66, 70, 130, 140, 260, 520):
        original = make_prose(n_words, n_words)
        words = original.split()
        texts += [
            replace_words(original, round(n_words * step / 200), step)
            for step in range(12)
        ]
        texts += [
            " ".join(words[: round(n_words * fraction)])
            for fraction in (0.6, 0.72, 0.8, 0.86, 0.9)
        ]
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 40), (3, 100)])
def test_clusters_match_brute_force(spark, width, percent):
    texts = (
        make_near_duplicates()
        + EDGE_CASE_TEXTS * 2
        + ["TWO\twords", "two words three", "École", "éCOLE"]
    )
    assert 20 < assert_matches_brute_force(spark, texts, width, percent) < len(texts)


def test_counts_each_link_once_including_exact_duplicates(spark):
    texts = make_near_duplicates() + make_near_duplicates()[::3] + EDGE_CASE_TEXTS * 2
    assert assert_matches_brute_force(spark, texts, 5, 80, count_links=True) > 20


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = VOCABULARY[:23]
    below_threshold = VOCABULARY[100:123]
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:20],
            below_threshold,
            below_threshold[:19],
        )
    ]
    assert assert_matches_brute_force(spark, texts) == 3


def test_large_groups_are_split_into_tiles_without_losing_links(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(similarity_join, "TILE_WORDS", 40_000)
    original = make_prose("group", 120)
    boilerplate = make_prose("notice", 100)
    texts = [original] * 150 + [
        replace_words(original, 1 + seed % 4, seed) for seed in range(200)
    ]
    texts += [replace_words(text, 1, seed) for seed, text in enumerate(texts[150:200])]
    texts += [f"{boilerplate} {make_prose(seed, 4 + seed % 30)}" for seed in range(90)]
    assert assert_matches_brute_force(spark, texts, count_links=True) > 30


def test_unique_blocks_do_not_emit_individual_deltas(spark):
    docs_df = make_documents(spark, [make_prose(seed, 1_000) for seed in range(60)])
    deltas = similarity_join._unique_block_deltas(docs_df, SimilarityConfig()).collect()
    assert 20 * len(deltas) < sum(row.change for row in deltas)


def test_prefilter_counts_unique_blocks_exactly(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "hot_key_shares", lambda *_: {})
    docs_df = make_documents(spark, make_near_duplicates() + EDGE_CASE_TEXTS * 2)
    sketches = similarity_join._sketches(
        docs_df, SimilarityConfig(), "doc_id"
    ).collect()
    block_counts = Counter(block for sketch in sketches for block in sketch.blocks)
    expected = Counter(
        row.doc_id
        for row in sketches
        for block in row.blocks
        if block_counts[block] == 1
    )
    counts_df = (
        similarity_join._unique_block_deltas(docs_df, SimilarityConfig())
        .groupBy("doc_id")
        .sum("change")
    )
    assert Counter(dict(counts_df.collect())) == expected


def test_hot_block_does_not_cause_partition_skew(spark, settings):
    docs_df = make_documents(spark, [make_prose("notice", 10)] * 3_000)
    with settings(
        {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    ):
        deltas_df = similarity_join._unique_block_deltas(docs_df, SimilarityConfig())
        partition_sizes = Counter(
            deltas_df.selectExpr("spark_partition_id()").collect()
        )
    assert max(partition_sizes.values()) < 2 * partition_sizes.total() / 40
    assert {
        row.component_id for row in cluster_similar_documents(docs_df).collect()
    } == {0}


def test_cells_are_built_without_text_column(spark, monkeypatch):
    original_cells = similarity_join._cells

    def build_cells_without_text(distinct_df, *args):
        return original_cells(distinct_df.drop("text"), *args)

    monkeypatch.setattr(similarity_join, "_cells", build_cells_without_text)
    assert_matches_brute_force(spark, make_near_duplicates())


def test_refetches_texts_only_for_oversized_cells(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "TILE_WORDS", 40_000)
    group_texts = [
        replace_words(make_prose("group", 120), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    pair_texts = [
        replace_words(make_prose(seed // 2, 120), 1, seed) for seed in range(100)
    ]
    original_compare = similarity_join._compare
    fetch_counts = []

    def compare_spy(tiles, texts, config):
        fetch_counts.append(texts.count())
        return original_compare(tiles, texts, config)

    monkeypatch.setattr(similarity_join, "_compare", compare_spy)
    assert_matches_brute_force(spark, group_texts + pair_texts)
    assert fetch_counts[0] > len(pair_texts) and 0 < fetch_counts[1] <= len(group_texts)


def test_null_ids_null_texts_and_duplicate_rows_add_no_links(spark, as_if_huge):
    text = make_prose(1, 200)
    rows = [
        (1, text),
        (1, text),
        (2, replace_words(text, 1, 0)),
        (None, text),
        (None, text),
    ]
    ids, texts = map(
        list, zip(*rows, (None, None), (3, None), (4, None), (5, ""), (6, ""))
    )
    actual = cluster_similar_documents(
        make_documents(spark, texts, doc_id=ids)
    ).collect()
    unlinked_rows = (
        [(None, 196, None)] * 2 + [(None, 0, None)] + [(i, 0, i) for i in range(3, 7)]
    )
    assert Counter(actual) == Counter([(1, 196, 1), (2, 196, 1), *unlinked_rows])


def test_transitively_similar_texts_form_one_cluster(spark):
    texts = [" ".join(VOCABULARY[start : start + 100]) for start in range(0, 200, 6)]
    assert assert_matches_brute_force(spark, texts) == 1


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_prose(1, 200)
    other_text = make_prose(2, 200)
    docs_df = make_documents(
        spark,
        [
            text,
            replace_words(text, 1, 0),
            text,
            other_text,
            other_text,
            None,
            None,
            text,
            text,
        ],
        doc_id=[7, 3, 9, 4, 4, 5, 6, None, None],
    )
    docs_df = with_clashing_columns(
        docs_df, "component_id", "count", "size", "salt", "digest"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
        (None,),
        (None,),
    ]


def test_duplicate_id_is_compared_by_longest_text_and_keeps_other_texts(spark):
    long_text = make_prose(1, 200)
    medium_text = make_prose(2, 100)
    short_text = make_prose(3, 50)
    rows = [
        (1, long_text),
        (2, long_text),
        (2, medium_text),
        (3, short_text),
        (3, medium_text),
        (3, None),
    ] * 20
    ids, texts = map(list, zip(*rows))
    docs_df = with_clashing_columns(
        make_documents(spark, texts, doc_id=ids), "version", "longest"
    )
    assert to_sorted_tuples(
        cluster_similar_documents(docs_df), "doc_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 3)]
    deduped_rows = [
        (row.doc_id, row.text) for row in drop_near_duplicates(docs_df).collect()
    ]
    assert len(deduped_rows) == 5 and set(deduped_rows) == set(rows) - {(2, long_text)}


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
