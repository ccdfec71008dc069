"""Tests for the document-to-sequence pipeline. The documents and email address are synthetic."""

import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfgauge.llm.tokenizer_files import read_tokenizer
from shelfgauge.sources.scratch import get_checkpoint_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_prose,
    with_clashing_columns,
)

QUESTION = make_prose("question", 20)


def write_documents(spark, docs_df, location) -> str:
    docs_df = docs_df.selectExpr(
        "*", "'web' AS source", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{location}/documents.parquet")
    benchmark_df = spark.sql(
        "SELECT 1L AS item_id, :text AS text", args={"text": QUESTION}
    )
    benchmark_df.write.parquet(f"{location}/benchmark.parquet")
    return str(location)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {i: make_prose(i, 150 + 300 * i) for i in range(8)}
    pii_text = (
        f"{make_prose('private', 80)} mail kim@example.org {make_prose('rest', 80)}"
    )
    rejected_texts = [
        make_prose("junk", 300).replace(" ", " ### "),
        clean_texts[2],
        replace_words(clean_texts[3], 4, 0),
        f"{make_prose('leak', 100)} {QUESTION}",
        *EDGE_CASE_TEXTS,
    ]
    texts = clean_texts | {8: pii_text} | dict(enumerate(rejected_texts, 100))
    sequences_df = corpus_pipeline.run(
        spark, write_documents(spark, make_documents(spark, texts), tmp_path)
    )

    tokens_by_doc = {}
    for segment in sequences_df.orderBy("start").collect():
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            struct.unpack(f"<{segment.length}I", segment.ids)
        )
    tokenizer = Tokenizer.from_buffer(read_tokenizer("byte_bpe_50k.json"))
    expected = clean_texts | {8: pii_text.replace("kim@example.org", "<EMAIL>")}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_preserves_input_schema(spark, tmp_path, stage):
    ids = [None, 1, 1, *range(2, len(EDGE_CASE_TEXTS) - 1)]
    docs_df = make_documents(spark, EDGE_CASE_TEXTS, doc_id=ids, lang=[None] * len(ids))
    location = write_documents(
        spark, with_clashing_columns(docs_df, "kept", "spans", "size"), tmp_path
    )
    docs_df = spark.read.parquet(f"{location}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, location)
    assert result_df.dtypes == docs_df.dtypes and result_df.exceptAll(docs_df).isEmpty()


def test_retains_only_final_intermediate_table(spark, tmp_path):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    docs_df = make_documents(
        spark, [make_prose(1, 900), make_prose(1, 900), make_prose(2, 900)]
    )
    sequences_df = corpus_pipeline.run(spark, write_documents(spark, docs_df, tmp_path))
    assert {row.doc_id for row in sequences_df.collect()} == {0, 2}
    (remaining_path,) = set(checkpoint_dir.glob("*/*")) - existing_paths
    assert remaining_path.name.startswith("personal_data")


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_documents(spark, make_documents(spark, []), tmp_path)
    ).isEmpty()
