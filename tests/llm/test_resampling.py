"""Tests for importance resampling, with weights checked against reference n-gram models."""

import math
from collections import Counter

import pytest

from shelfgauge.llm.queries import quality_resample, read_table
from shelfgauge.llm.resampling import resample
from tests.helpers import to_records, to_sorted_tuples
from tests.llm.brute_force import windows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


def test_weights_match_smoothed_ngram_likelihood_ratios(spark):
    raw_texts = ["a b a", "B c!", "c c"] * 2_000
    target_texts = ["a b", "a"] * 9_000
    n_buckets = 2**14

    def count_ngrams(*texts):
        tokenized = [text.lower().replace("!", " !").split() for text in texts]
        return Counter(
            ngram
            for tokens in tokenized
            for ngram in windows(tokens, 1) + windows(tokens, 2)
        )

    raw_counts = count_ngrams(*raw_texts)
    target_counts = count_ngrams(*target_texts)

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[ngram] + n_buckets * raw_prob)
            / (target_counts.total() + n_buckets)
            / raw_prob
        )

    result_df = resample(
        make_documents(spark, raw_texts),
        make_documents(spark, target_texts),
        0.5,
        buckets=n_buckets,
    )
    for row in to_records(result_df.where("doc_id < 3")):
        ngram_counts = count_ngrams(raw_texts[row["doc_id"]])
        assert row["n_features"] == ngram_counts.total()
        assert row["log_weight"] == pytest.approx(
            sum(map(log_ratio, ngram_counts.elements()))
        )


def test_small_sample_is_proportional_to_weights(spark):
    target_df = make_documents(spark, ["a"] * 30_000 + ["b"] * 10_000)
    result_df = resample(
        make_documents(spark, ["a", "b"] * 20_000), target_df, 0.05, buckets=64
    )
    is_text_a = [row.doc_id % 2 == 0 for row in result_df.where("kept").collect()]
    assert len(is_text_a) == 2_000 and sum(is_text_a) / 2_000 == pytest.approx(
        0.75, abs=0.04
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents(spark, ["a"] * 300)
    empty_df = make_documents(spark, [])

    def sample_ids(df, seed):
        return to_sorted_tuples(
            resample(df, empty_df, 0.1, seed=seed).where("kept"), "doc_id"
        )

    assert (
        sample_ids(docs_df, 1)
        == sample_ids(docs_df.repartition(5), 1)
        != sample_ids(docs_df, 2)
    )


def test_ranks_all_edge_case_rows_with_featureless_documents_last(spark):
    docs_df = make_documents(
        spark, EDGE_CASE_TEXTS * 2, doc_id=[None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2
    )
    docs_df = with_clashing_columns(docs_df, "rank", "kept", "log_weight")
    rows = sorted(
        to_records(resample(docs_df, docs_df, 0.5)), key=lambda row: row["rank"]
    )
    assert [row["kept"] for row in rows] == [True] * len(EDGE_CASE_TEXTS) + [
        False
    ] * len(EDGE_CASE_TEXTS)
    assert [row["n_features"] == 0 for row in rows[-7:]] == [False] + [True] * 6
    assert resample(make_documents(spark, []), docs_df, 0.5).isEmpty()


def test_sample_agrees_with_held_out_labels(spark, medium_tables):
    docs_df, labels_df = (
        read_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.where("quality = 1 AND doc_id % 4 > 0"), "doc_id", "left_semi"
    )
    held_out_df = resample(docs_df, target_df, 0.85).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.9


def test_sample_rate_matches_positive_label_rate(spark, small_tables):
    (positive_rate,) = (
        read_table(spark, small_tables, "labels").selectExpr("avg(quality)").first()
    )
    (sample_rate,) = (
        quality_resample(spark, small_tables).selectExpr("avg(int(kept))").first()
    )
    assert sample_rate == pytest.approx(positive_rate, abs=0.005)
