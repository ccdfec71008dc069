"""Tests for the prefix-filtered join, checked against brute force. All benchmarks are synthetic."""

import hashlib
import random

import pytest

from shelfgauge.llm import decontamination
from shelfgauge.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_benchmark_passages,
)
from shelfgauge.llm.queries import benchmark_contamination
from tests.helpers import physical_plan, read_table, to_records, to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_prose,
    with_clashing_columns,
)

QUESTION = make_prose("question", 25)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").coalesce(1)


def assert_matches_brute_force(spark, texts, items, **options):
    result_df = find_benchmark_passages(
        make_documents(spark, texts), make_benchmark(spark, items), **options
    )
    expected = list(brute_force.benchmark_hits(texts, items))
    assert [tuple(row[1:]) for row in sorted(result_df.collect())] == expected
    return expected


def test_match_requires_ten_words_and_ignores_case_and_punctuation(spark):
    words = QUESTION.split()
    texts = [
        f"{make_prose(1, 30)} {' -- '.join(words[3:13]).upper()} {make_prose(2, 30)}",
        " ".join(words[3:12]),
        " ".join(words[12:20]),
        f"{QUESTION}\n{QUESTION}",
    ]
    expected = assert_matches_brute_force(
        spark, texts, [(item_id, QUESTION) for item_id in (9, 10, 10)]
    )
    assert [
        (len(hit_positions), item_ids) for _, hit_positions, item_ids in expected
    ] == [
        (10, ["10", "9"]),
        (0, []),
        (0, []),
        (50, ["10", "9"]),
    ]


def test_handles_edge_case_documents_and_items(spark):
    items = [(1, None), (2, "?!"), (3, "ONE"), (None, "two words")]
    items += [(5, "la " * 12), (6, "école 漢字")]
    assert_matches_brute_force(spark, EDGE_CASE_TEXTS, items)


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_random_texts_from_three_word_vocabulary_match_brute_force(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "_VERIFIED_AT_ONCE", 5_000)
    rng = random.Random(4)

    def make_random_text(max_words):
        return " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, max_words)))

    items = [(item_id, f"c {make_random_text(16)}") for item_id in range(30)]
    assert_matches_brute_force(
        spark,
        [make_random_text(80) for _ in range(150)],
        items,
        block_bytes=block_bytes,
    )


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_partial_containment_finds_all_matching_passages(spark, containment):
    items = [make_prose(f"item{size}", size) for size in (2, 7, 20, 45)]
    texts = [
        f"{make_prose(seed, seed % 7)} {replace_words(item, min(seed % 5, 2 + len(item) // 60), seed)}"
        for item in items
        for seed in range(15)
    ] + [" ".join(items[3].split()[:size]) for size in (20, 30, 40)]
    rule = MatchRule(window_words=None, containment=containment, verbatim=False)
    benchmark_df = make_benchmark(spark, enumerate(items))
    result_df = find_benchmark_passages(
        make_documents(spark, texts), benchmark_df, rule
    )
    for row in to_records(result_df):
        text = texts[row["doc_id"]]
        hits = [
            brute_force.contained_words(text, item, 3, containment) for item in items
        ]
        assert row["hit_words"] == sorted(set().union(*hits))
        assert row["item_ids"] == [
            str(item_id) for item_id, hit_positions in enumerate(hits) if hit_positions
        ]


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(None, containment=0.5, verbatim=False)]
)
def test_large_benchmark_returns_same_hits_without_local_index(
    spark, monkeypatch, rule
):
    items = [(1, None), (2, "?!"), (3, "ONE"), (None, "two words"), (5, "la " * 12)]
    items = make_benchmark(
        spark, [*items, (6, "école 漢字"), (7, QUESTION), (8, "emoji 🌾🌾")]
    )
    texts = [
        f"{make_prose(seed, seed)} {replace_words(QUESTION, seed, seed)}"
        for seed in range(6)
    ]
    docs_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, *texts, " ".join(QUESTION.split()[:18])]
    )
    expected = sorted(find_benchmark_passages(docs_df, items, rule).collect())
    monkeypatch.delattr(decontamination, "_BenchmarkIndex")
    assert (
        sorted(find_benchmark_passages(docs_df, items, rule, block_bytes=50).collect())
        == expected
    )


def test_empty_tables_return_no_hits(spark):
    assert_matches_brute_force(spark, [QUESTION], [])
    assert_matches_brute_force(spark, [], [(1, QUESTION)])


def test_drops_all_rows_of_contaminated_documents(spark):
    texts = [QUESTION, QUESTION, "clean", "clean", None, QUESTION]
    docs_df = make_documents(spark, texts, doc_id=[1, 1, 2, 2, 3, None])
    docs_df = with_clashing_columns(docs_df, "hit_words", "item_id")
    benchmark_df = with_clashing_columns(
        make_benchmark(spark, [(1, QUESTION)]), "doc_id"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and to_sorted_tuples(
        clean_df, "doc_id"
    ) == [(2,), (2,), (3,)]


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_rows_with_duplicate_or_null_ids_are_matched_independently(
    spark, as_if_huge, block_bytes
):
    benchmark_df = make_benchmark(
        spark, [(item_id, make_prose(item_id, 15)) for item_id in range(8)]
    )
    texts = [make_prose(item_id, 15) for item_id in range(8)] + [
        "clean",
        "clean",
        "also clean",
        None,
    ]
    docs_df = make_documents(spark, texts, doc_id=[None, 1] * 6)
    docs_df = with_clashing_columns(
        docs_df, "digest", "clean", "other_hit_words", "a.b"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.dtypes == docs_df.dtypes
    expected = [(1, "clean"), (1, None), (None, "also clean"), (None, "clean")]
    assert to_sorted_tuples(clean_df, "doc_id", "text") == expected
    records = to_records(
        find_benchmark_passages(docs_df, benchmark_df, block_bytes=block_bytes)
    )
    assert sorted(row["item_ids"] for row in records) == [[]] * 4 + [
        [str(n)] for n in range(8)
    ]


def test_single_block_benchmark_uses_one_scan_and_no_shuffle(
    spark, small_tables, as_if_huge
):
    docs_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    for operator in (find_benchmark_passages, drop_contaminated):
        plan = physical_plan(operator(docs_df, make_benchmark(spark, [(1, QUESTION)])))
        assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_contamination_report_matches_brute_force_on_sample_data(spark, medium_tables):
    docs = read_table(medium_tables, "documents")
    items = to_sorted_tuples(read_table(medium_tables, "benchmark"), "item_id", "text")
    hits = brute_force.benchmark_hits([doc["text"] for doc in docs], items)
    expected = [
        (
            doc["doc_id"],
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
        for doc, (n_words, hit_positions, item_ids) in zip(docs, hits)
        for digest in [hashlib.sha256(",".join(item_ids).encode()).hexdigest()]
    ]
    assert sorted(benchmark_contamination(spark, medium_tables).collect()) == sorted(
        expected
    )
