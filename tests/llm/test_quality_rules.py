"""Tests for document quality rules. All low-quality samples are synthetic."""

import math

import numpy as np
import pytest

from shelfgauge.llm.quality_rules import (
    assess_quality,
    drop_low_quality,
    jensen_shannon_divergence,
    language_references,
)
from shelfgauge.llm.queries import document_quality, read_table
from tests.helpers import physical_plan, to_records, to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents,
    make_prose,
    with_clashing_columns,
)

CLEAN_TEXTS = {
    lang: [make_prose(seed, 60 + 40 * seed, lang) for seed in range(12)]
    for lang in ("en", "de")
}
JUNK_TEXTS = {
    "shouting": make_prose("a", 200).upper(),
    "symbols": make_prose("b", 200).replace(" ", "### "),
    "keywords": " ".join(VOCABULARY[::5]),
    "numbers": " ".join(str(i * 7919) for i in range(200)),
}


@pytest.fixture(scope="module")
def references(spark):
    langs = [lang for lang, texts in CLEAN_TEXTS.items() for _ in texts] + ["en"] * len(
        JUNK_TEXTS
    )
    texts = [*CLEAN_TEXTS["en"], *CLEAN_TEXTS["de"], *JUNK_TEXTS.values()]
    return language_references(make_documents(spark, texts, lang=langs))


def test_divergence_of_equal_disjoint_and_overlapping_histograms():
    actual = jensen_shannon_divergence(
        np.array([[2, 2, 0], [0, 0, 5], [7, 0, 0]]), [1, 1, 0]
    )
    assert actual == pytest.approx([0, 1, 1.5 - 0.75 * math.log2(3)])


def test_counts_match_brute_force_on_edge_case_texts(spark, references):
    half_repeated = " ".join(VOCABULARY[:15] + VOCABULARY[100:130] + VOCABULARY[:15])
    boundary_texts = [half_repeated, half_repeated.replace(f" {VOCABULARY[110]}", "")]
    boundary_texts += [make_prose(1, 49), make_prose(1, 50)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a a a a",
        "a b c a b",
        *JUNK_TEXTS.values(),
    ]
    for row in to_records(assess_quality(make_documents(spark, texts), references)):
        expected = brute_force.quality_counts(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == expected
        assert not (row["base_failed"] and row["kept"])
        assert (row["char_distance"] is None) == (row["n_words"] == 0)


def test_language_distance_rejects_junk_that_passes_base_rules(spark, references):
    result_df = assess_quality(
        make_documents(spark, list(JUNK_TEXTS.values())), references
    )
    assert to_sorted_tuples(result_df, "base_failed", "kept") == [(False, False)] * len(
        JUNK_TEXTS
    )


def test_keeps_unseen_prose_regardless_of_length_or_language_label(spark, references):
    texts = [
        make_prose("x", 50),
        make_prose("y", 30_000),
        make_prose("z", 300, "de"),
        make_prose("z", 300, "de"),
    ]
    result_df = assess_quality(
        make_documents(spark, texts, lang=["en", "en", None, "fr"]), references
    )
    assert to_sorted_tuples(result_df, "doc_id", "kept", "nearest_lang") == [
        (0, True, "en"),
        (1, True, "en"),
        (2, True, "de"),
        (3, True, "de"),
    ]


def test_falls_back_to_base_rules_without_reference(spark):
    result_df = assess_quality(
        make_documents(spark, [JUNK_TEXTS["shouting"], "short", None])
    )
    assert to_sorted_tuples(result_df, "doc_id", "kept", "word_distance") == [
        (0, True, None),
        (1, False, None),
        (2, False, None),
    ]
    assert assess_quality(make_documents(spark, [])).isEmpty()


def to_cyrillic(text: str) -> str:
    return text.lower().translate(
        {ord("a") + offset: 0x430 + offset for offset in range(26)}
    )


def test_falls_back_to_base_rules_for_language_with_insufficient_text(spark):
    rare_lang_text = to_cyrillic(make_prose("rare", 200))
    texts = [
        rare_lang_text,
        rare_lang_text,
        "short",
        JUNK_TEXTS["shouting"],
        *CLEAN_TEXTS["en"],
    ]
    docs_df = make_documents(spark, texts, lang=["xx", None, "xx", *["en"] * 13])
    expected = [(doc_id,) for doc_id in range(16) if doc_id not in (2, 3)]
    for filtered_df in (
        assess_quality(docs_df).where("kept"),
        drop_low_quality(docs_df),
    ):
        assert sorted(filtered_df.select("doc_id").collect()) == expected


def test_smallest_of_many_languages_uses_its_own_reference(spark, as_if_huge):
    texts = [to_cyrillic(make_prose(seed, 300)) for seed in range(4)] + [
        JUNK_TEXTS["numbers"]
    ]
    langs = ["small"] * 5 + [f"large{i}" for i in range(200)]
    docs_df = make_documents(spark, texts + [make_prose(1, 1_500)] * 200, lang=langs)
    docs_df = with_clashing_columns(docs_df, "language", "figures")
    rows = sorted(assess_quality(docs_df).collect())
    assert [row.kept for row in rows] == [True] * 4 + [False] + [True] * 200
    assert {row.nearest_lang for row in rows[:4]} == {"small"}
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 204


def test_preserves_duplicate_rows_null_ids_and_clashing_columns(spark, references):
    texts = [CLEAN_TEXTS["en"][3]] * 3 + [JUNK_TEXTS["symbols"]]
    docs_df = with_clashing_columns(
        make_documents(spark, texts, doc_id=[1, 1, None, 2]), "kept", "n_words"
    )
    filtered_df = drop_low_quality(docs_df, references)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "kept") == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]
    assessed_df = assess_quality(docs_df, references, keep=docs_df.columns)
    assert sorted(row.kept for row in assessed_df.collect()) == [
        False,
        True,
        True,
        True,
    ]


def test_quality_flags_agree_with_held_out_labels(spark, medium_tables):
    result_df = document_quality(spark, medium_tables)
    assert "Exchange" not in physical_plan(result_df)
    labeled_df = result_df.where("n_words >= 50").join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    flags_df = labeled_df.selectExpr("quality", "int(kept) AS kept")
    pass_rates = dict(flags_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
