"""Exact SentencePiece token counting that skips the merge loop for most words.

Two lookups are precomputed from the model: the pieces that encode to a single token on their own,
and the byte pairs that occur in no token and therefore cannot be merged across. Tasks split texts
into pre-tokens at those boundaries and count single-token matches by lookup. Only the remaining
pre-tokens are encoded by SentencePiece, once per distinct value.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfgauge.llm.arrays import group_sums
from shelfgauge.llm.shipping import broadcast_model
from shelfgauge.llm.texts import Words, map_texts, get_utf8_buffers
from shelfgauge.llm.word_memory import WordCache

_SPACE_MARK = "▁"
# SentencePiece prepends a space to its input. A newline never merges, so it keeps that space from
# merging with the pre-token.
_SENTINEL = "\n"


@dataclass
class WholeTokenCounter:
    """A token counter backed by a SentencePiece model and its precomputed lookups.

    `gaps[256 * a + b]` is true if it is safe to split between bytes a and b.
    """

    model: bytes
    prefix: str
    gaps: np.ndarray
    whole_tokens: pa.Array
    memory: WordCache = field(default_factory=WordCache)

    @classmethod
    def prove(cls, model: bytes) -> "WholeTokenCounter":
        """Validate a model and precompute its lookups.

        Raises ValueError if the model does not allow pre-tokens to be counted independently.
        """
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        pieces = [
            processor.id_to_piece(i).replace(_SPACE_MARK, " ")
            for i in ids
            if not (
                processor.is_byte(i)
                or processor.is_control(i)
                or processor.is_unknown(i)
            )
        ]
        prefix = processor.normalize("a").removesuffix("a").replace(_SPACE_MARK, " ")
        code_points = (*range(1, 0xD800), *range(0xE000, sys.maxunicode + 1))
        probe = "  " + "".join(map(chr, code_points)) + "  "
        if processor.normalize(probe) != (prefix + probe).replace(" ", _SPACE_MARK):
            raise ValueError(
                "the model rewrites characters or white space before it merges"
            )
        if not any(map(processor.is_byte, ids)) or any(
            _SENTINEL in piece for piece in pieces
        ):
            raise ValueError("the model must fall back to bytes, for line breaks too")

        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in pieces:
            data = list(piece.encode())
            can_split[data[:-1], data[1:]] = False
        is_whole = np.equal(_count_pretoken_tokens(processor, pieces), 1)
        return cls(
            model,
            prefix,
            can_split.ravel(),
            pa.array(pieces, pa.large_string()).filter(is_whole),
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's byte count, token count and number of tokens resolved by lookup."""
        sizes = pc.binary_length(texts).to_numpy()
        normalized = pc.replace_substring(texts, _SPACE_MARK, " ")
        data, bounds = get_utf8_buffers(
            pc.binary_replace_slice(normalized, 0, 0, self.prefix)
        )
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        pretokens = Words.cut(data, bounds, self.gaps[byte_pairs])

        is_whole = pc.is_in(pretokens.vocabulary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        unmatched = pretokens.vocabulary.filter(~is_whole).to_numpy(
            zero_copy_only=False
        )
        lengths = np.ones(len(is_whole), np.int64)
        lengths[~is_whole] = self.memory.recall(
            unmatched, partial(_count_pretoken_tokens, self._processor)
        )
        totals = (
            group_sums(values[pretokens.ids], pretokens.bounds)
            for values in (lengths, is_whole)
        )
        return sizes, *(np.where(sizes > 0, total, 0) for total in totals)


def count_tokens(
    docs: DataFrame, model: bytes, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns plus n_bytes, n_tokens and n_whole_tokens, without a shuffle.

    `n_tokens` matches the length of SentencePiece's encoding with the serialised `model`, excluding
    BOS and EOS tokens. Null and empty texts count as 0, long texts are not truncated and rows are
    not deduplicated. Empty input gives an empty result. Result columns replace `keep` columns of
    the same name.
    """
    get_counter = broadcast_model(docs.sparkSession, WholeTokenCounter.prove(model))
    result_ddl = "n_bytes BIGINT, n_tokens BIGINT, n_whole_tokens BIGINT"
    return map_texts(docs, lambda texts: get_counter().count(texts), result_ddl, keep)


def _count_pretoken_tokens(
    processor: SentencePieceProcessor, pretokens: Sequence[str]
) -> list[int]:
    prefixed = [_SENTINEL + text for text in ("", *pretokens)]
    sentinel_ids, *encoded = processor.encode(prefixed, num_threads=1)
    return [len(ids) - len(sentinel_ids) for ids in encoded]
