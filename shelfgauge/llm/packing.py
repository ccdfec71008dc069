"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into as many full-length chunks as fit, and the remainder is split by the
binary representation of its length. Each chunk is a separate training sequence, bucketed by
length, so there is no padding and no sequence crosses a document boundary. No shuffle is needed.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from shelfgauge.llm.arrays import to_list_array, bounds_of
from shelfgauge.llm.shipping import broadcast_model
from shelfgauge.llm.texts import (
    Words,
    byte_classes,
    classify_bytes,
    map_texts,
    get_utf8_buffers,
)
from shelfgauge.llm.word_memory import WordCache

_WORDS_PER_CALL = 256

# Lead bytes of the characters that any Unicode version treats as whitespace.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The apostrophe is excluded because it is part of English contractions.
_PUNCTUATION = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
_BYTE_CLASSES = byte_classes(_LETTERS, b"0123456789", _PUNCTUATION, b"\n")
_NEWLINE_CLASS = 3


class ByteLevelEncoder:
    """Caching wrapper for a `tokenizers` model that encodes each distinct word once per worker.

    Texts are split only where the byte-level pre-tokenizer always splits, so the token ids match
    the library's. For other model types, or texts containing an added token, the whole text is
    passed to the library.
    """

    def __init__(self, tokenizer_json: bytes):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_by_pattern = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["normalizer"]
        )
        added_tokens = [re.escape(token["content"]) for token in config["added_tokens"]]
        self._added_token = re.compile("|".join(added_tokens) or "(?!)")
        self._memory = WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Each vocabulary character encodes one byte."""
        vocab = self._tokenizer.get_vocab()
        return np.bincount(list(vocab.values()), list(map(len, vocab))).astype(np.int64)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian unsigned 32-bit integers."""
        text_list = texts.to_pylist()
        if not self._splits_by_pattern:
            return [self._by_library([text]) for text in text_list]
        words = self._words(texts)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        ids = self._memory.recall(distinct_words, self._each)[words.ids]
        return [
            (
                self._by_library([text])
                if self._added_token.search(text)
                else b"".join(encoded_words.tolist())
            )
            for text, encoded_words in zip(text_list, np.split(ids, words.bounds[1:-1]))
        ]

    @staticmethod
    def _words(texts: pa.Array) -> Words:
        data, bounds = get_utf8_buffers(texts)
        classes = classify_bytes(data, _BYTE_CLASSES)
        is_non_whitespace = (
            classify_bytes(data, byte_classes(_WHITESPACE_LEAD_BYTES)) > 0
        )
        before, after = classes[:-1], classes[1:]
        is_boundary = (
            (before != after) & (before < _NEWLINE_CLASS) & (after <= _NEWLINE_CLASS)
        )
        is_boundary[:-1] |= (data[1:-1] == ord(" ")) & is_non_whitespace[2:]
        return Words.cut(data, bounds, is_boundary)

    def _each(self, words: np.ndarray) -> Iterator[bytes]:
        """Encode words in batches, using byte lengths to split the token ids back out per word."""
        for batch in batched(words, _WORDS_PER_CALL):
            ids = self._by_library(batch)
            token_bounds = bounds_of(self._token_bytes[np.frombuffer(ids, np.uint32)])
            offsets = 4 * token_bounds.searchsorted(
                bounds_of([len(word.encode()) for word in batch])
            )
            yield from (ids[start:stop] for start, stop in pairwise(offsets.tolist()))

    def _by_library(self, parts: Sequence[str]) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


def split_into_powers_of_two(n_tokens: int, max_length: int) -> list[int]:
    """Split `n_tokens` into powers of two no greater than `max_length`, largest first."""
    n_full, remainder = divmod(n_tokens, max_length)
    powers = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return [max_length] * n_full + powers


def pack_documents(
    docs: DataFrame, tokenizer: bytes, *, end_id: int, max_length: int = 2_048
) -> DataFrame:
    """Tokenize documents and split them into sequences with power-of-two lengths.

    Returns one row per sequence: doc_id, start, length, ids, doc_tokens and sequence_id.

    Each document is encoded with the serialized `tokenizer` and terminated with `end_id`. `start`
    is the token offset within the document, `length` identifies the bucket, and `ids` holds
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive, and are
    only stable once the result is written.

    Null or empty text yields one sequence containing only `end_id`. Long texts are not truncated,
    and duplicate rows and rows with a null id are packed like any other. Empty input yields an
    empty result, and other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    get_encoder = broadcast_model(docs.sparkSession, ByteLevelEncoder(tokenizer))
    eos_bytes = end_id.to_bytes(4, "little")

    def decompose(texts):
        token_counts = []
        chunk_counts = []
        starts = []
        ids = []
        for encoded in get_encoder().encode(texts):
            encoded += eos_bytes
            lengths = split_into_powers_of_two(len(encoded) // 4, max_length)
            start = 0
            for length in lengths:
                starts.append(start)
                ids.append(encoded[4 * start : 4 * (start + length)])
                start += length
            token_counts.append(start)
            chunk_counts.append(len(lengths))
        chunks = pa.StructArray.from_arrays([starts, ids], ["start", "ids"])
        return token_counts, to_list_array(chunks, bounds_of(chunk_counts))

    schema = "doc_tokens BIGINT, pieces ARRAY<STRUCT<start BIGINT, ids BINARY>>"
    chunks_df = map_texts(docs, decompose, schema).select(
        "doc_id", "doc_tokens", inline("pieces")
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length(ids) DIV 4 AS length",
        "ids",
        "doc_tokens",
        "monotonically_increasing_id() AS sequence_id",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new Parquet dataset partitioned by length."""
    sequences.write.partitionBy("length").parquet(path)
