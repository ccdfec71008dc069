"""Tests for token counting and sequence packing against the reference tokenizer libraries."""

import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfgauge.llm import queries, word_memory
from shelfgauge.llm.packing import (
    ByteLevelEncoder,
    split_into_powers_of_two,
    pack_documents,
    write_buckets,
)
from shelfgauge.llm.token_counts import WholeTokenCounter, count_tokens
from shelfgauge.llm.tokenizer_files import read_tokenizer
from tests.helpers import physical_plan, read_table, to_records, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_clashing_columns,
)

PIECE_MODEL, BYTE_MODEL = map(
    read_tokenizer, ("piece_bpe_32k.model", "byte_bpe_50k.json")
)
PIECES = SentencePieceProcessor(model_proto=PIECE_MODEL)
BYTES = Tokenizer.from_buffer(BYTE_MODEL)
COUNTER = WholeTokenCounter.prove(PIECE_MODEL)
ENCODER = ByteLevelEncoder(BYTE_MODEL)

_FRAGMENTS = [
    *(" ", "  ", "\n", "\r", "\t", "\x1c", "\x85", "\xa0", " ", "　", "▁", "\x00"),
    *(
        "the",
        "ing",
        "A",
        "é",
        "ß",
        "漢",
        "🌾",
        "1",
        "20",
        "'",
        "'s",
        "'ll",
        ".",
        ");",
        "-",
        "|>",
    ),
    *("<s>", "<|endoftext|>", "<0x0A>"),
]
_fragments = strategies.sampled_from(_FRAGMENTS) | strategies.text(max_size=2)
batches_of_texts = strategies.lists(
    strategies.lists(_fragments).map("".join), min_size=1
)


def as_bytes(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_ids(text) -> list[int]:
    return BYTES.encode(text or "", add_special_tokens=False).ids


@settings(derandomize=True, database=None, deadline=None, max_examples=400)
@given(batches_of_texts)
def test_fast_path_token_counts_match_sentencepiece(texts):
    _, counts, _ = COUNTER.count(pa.array(texts))
    assert counts.tolist() == [len(PIECES.encode(text)) for text in texts]


@settings(derandomize=True, database=None, deadline=None, max_examples=400)
@given(batches_of_texts)
def test_cached_token_ids_match_reference_tokenizer(texts):
    assert ENCODER.encode(pa.array(texts)) == [
        as_bytes(byte_ids(text)) for text in texts
    ]


def test_common_words_skip_bpe_merges():
    _, counts, whole_word_counts = COUNTER.count(
        pa.array(["the house of the king", "the kalomiren"])
    )
    assert (counts[0], whole_word_counts[0], whole_word_counts[1]) == (
        5,
        5,
        1,
    ) and counts[1] > 2


def test_count_tokens_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs_df = make_documents(spark, texts, doc_id=[None] * len(texts))
    result_df = count_tokens(
        with_clashing_columns(docs_df, "n_tokens"), PIECE_MODEL, keep=["n_tokens"]
    )
    expected = [
        (len(text.encode()), len(PIECES.encode(text)))
        for text in (t or "" for t in texts)
    ]
    assert sorted(to_sorted_tuples(result_df, "n_bytes", "n_tokens")) == sorted(
        expected
    )
    assert count_tokens(make_documents(spark, []), PIECE_MODEL).isEmpty()


def test_counts_sample_document_tokens_without_shuffle(spark, small_tables):
    result_df = queries.document_token_counts(spark, small_tables)
    docs = read_table(small_tables, "documents")
    expected_counts = {doc["doc_id"]: len(PIECES.encode(doc["text"])) for doc in docs}
    assert set(to_sorted_tuples(result_df, "doc_id", "n_tokens", "over_limit")) == {
        (doc_id, count, count > 4096) for doc_id, count in expected_counts.items()
    }
    assert "Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize(
    ("n_tokens", "lengths"),
    [(1, [1]), (7, [4, 2, 1]), (8, [8]), (9, [8, 1]), (29, [8, 8, 8, 4, 1])],
)
def test_sequence_lengths_follow_binary_decomposition(n_tokens, lengths):
    assert split_into_powers_of_two(n_tokens, 8) == lengths


def test_concatenated_sequences_reconstruct_documents(spark):
    texts = [*EDGE_CASE_TEXTS, make_prose(1, 3_000), " a" * 2_047, " a" * 2_048]
    docs_df = with_clashing_columns(
        make_documents(spark, texts), "start", "ids", "pieces"
    )
    sequences = to_records(queries.training_sequences(docs_df))
    assert len({seq["sequence_id"] for seq in sequences}) == len(sequences)
    reconstructed = defaultdict(bytes)
    for seq in sorted(sequences, key=lambda seq: seq["start"]):
        assert seq["length"].bit_count() == 1 and seq["length"] <= 2_048
        assert (4 * seq["start"], seq["offset"]) == (
            len(reconstructed[seq["doc_id"]]),
            0,
        )
        assert seq["ids_crc32"] == zlib.crc32(seq["ids"])
        reconstructed[seq["doc_id"]] += seq["ids"]
    assert reconstructed == {
        doc_id: as_bytes([*byte_ids(text), 1]) for doc_id, text in enumerate(texts)
    }
    assert all(
        4 * seq["doc_tokens"] == len(reconstructed[seq["doc_id"]]) for seq in sequences
    )


def test_packs_duplicate_rows_and_null_ids_into_buckets(spark, output):
    docs_df = make_documents(spark, ["a b", "a b", None], doc_id=[5, 5, None])
    write_buckets(pack_documents(docs_df, BYTE_MODEL, end_id=1), output)
    assert sorted(path.name for path in Path(output).glob("length=*")) == [
        "length=1",
        "length=2",
    ]
    assert to_sorted_tuples(
        spark.read.parquet(output), "doc_id", "start", "length"
    ) == [
        *[(5, 0, 2)] * 2,
        *[(5, 2, 1)] * 2,
        (None, 0, 1),
    ]
    assert pack_documents(make_documents(spark, []), BYTE_MODEL, end_id=1).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(docs_df, BYTE_MODEL, end_id=1, max_length=1_000)


def test_packing_manifest_does_not_shuffle(spark, small_tables):
    assert "Exchange" not in physical_plan(
        queries.packing_manifest(spark, small_tables)
    )


def test_token_ids_match_reference_with_other_model_type_or_full_cache(monkeypatch):
    texts = ["Hello,  World!\n", make_prose(2, 50)]
    word_model = read_tokenizer("word_bpe_49k.json")
    expected = Tokenizer.from_buffer(word_model).encode_batch(
        texts, add_special_tokens=False
    )
    assert ByteLevelEncoder(word_model).encode(pa.array(texts)) == [
        as_bytes(encoding.ids) for encoding in expected
    ]
    monkeypatch.setattr(word_memory, "MAX_WORDS", 3)
    for text in texts * 2:
        assert ENCODER.encode(pa.array([text])) == [as_bytes(byte_ids(text))]
