"""Per-batch shingle sets and parity sketches used by the tasks of a Jaccard similarity join."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfgauge.llm.arrays import (
    to_list_array,
    bounds_of,
    combined_hash,
    group_sums,
    group_indices,
    concat_ranges,
    factorize_rows,
    run_starts,
    mix64,
)
from shelfgauge.llm.texts import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and similarity threshold for near-duplicate detection.

    Two documents match if the Jaccard index of their shingle sets is at least `threshold`. Words
    are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words`
    words forms a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


class ShingleSets:
    """Exact shingle sets for a batch of texts, each with a parity sketch of one bit per block."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        words = Words.split(pc.ascii_lower(texts))
        columns, bounds = _shingle_columns(
            words, words.ids + 1, similarity.shingle_words
        )
        shingles, bounds = _as_sets(
            factorize_rows(np.column_stack(columns)).copy(), bounds
        )
        self._ratio = similarity.ratio
        self._sizes = np.diff(bounds)
        self._sets = np.split(shingles, bounds[1:-1])
        self._held = np.zeros(shingles.max(initial=0) + 1, bool)

        n_bits = 64 * (int(self._sizes.mean()) // 16 + 1)
        bit_indices = (mix64(shingles) % n_bits).view(np.int64)
        bit_indices += group_indices(self._sizes) * np.int64(n_bits)
        parity = np.bincount(bit_indices, minlength=len(texts) * n_bits) % 2
        self._sketches = np.packbits(parity).view(np.uint64).reshape(len(texts), -1)

    def candidates(self, query_index: int, indices: np.ndarray) -> np.ndarray:
        """Return the `indices` whose sketch Hamming distance to `query_index` allows a match."""
        p, q = self._ratio
        differing_bits = self._sketches[indices] ^ self._sketches[query_index]
        distances = np.bitwise_count(differing_bits).sum(axis=1, dtype=np.int64)
        return indices[
            (p + q) * distances
            <= (q - p) * (self._sizes[indices] + self._sizes[query_index])
        ]

    def verified(self, query_index: int, indices: Iterable[int]) -> Iterator[int]:
        """Yield the `indices` whose exact Jaccard similarity to `query_index` meets the threshold.

        Calls share a buffer, so exhaust the iterator before calling this method again.
        """
        p, q = self._ratio
        self._held[self._sets[query_index]] = True
        for index in indices:
            overlap = np.count_nonzero(self._held[self._sets[index]])
            if q * overlap >= p * (
                self._sizes[query_index] + self._sizes[index] - overlap
            ):
                yield index
        self._held[self._sets[query_index]] = False


def hash_shingle_sets(
    words: Words, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text bounds."""
    columns, bounds = _shingle_columns(words, words.hashes(), similarity.shingle_words)
    return _as_sets(combined_hash(*columns), bounds)


def build_block_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.ListArray:
    """Apply `build_set_sketches` to texts, omitting empty blocks as unrelated texts share them."""
    hashes, bounds = hash_shingle_sets(Words.split(pc.ascii_lower(texts)), similarity)
    return build_set_sketches(hashes, bounds, similarity, with_empty=False)


def build_set_sketches(
    hashes: np.ndarray,
    bounds: np.ndarray,
    similarity: SimilarityConfig,
    *,
    with_empty: bool = True,
) -> pa.ListArray:
    """Build a (size, band, spare, blocks) sketch per set for each size band it could match in."""
    p, q = similarity.ratio
    sizes = np.diff(bounds)
    min_band, max_band = (
        np.frexp(size)[1] for size in ((p * sizes + q - 1) // q, sizes)
    )
    n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)

    set_indices = group_indices(n_bands)
    bands = concat_ranges(min_band, n_bands)
    sizes, max_sizes = sizes[set_indices], (1 << bands) - 1
    max_distances = (q - p) * np.minimum(sizes, max_sizes) // p
    # A band with maximum distance d needs d + 1 blocks. The extra blocks let each document skip
    # its most frequent ones.
    n_blocks = ((q - p) * max_sizes // p + 1) * 5 // 4 + 4

    # Each block covers a hash range, so a sketch's sorted hashes are already grouped by block.
    hashes = hashes[concat_ranges(bounds[set_indices], sizes)]
    block_bounds = bounds_of(n_blocks)
    block_ids = (hashes >> 33).view(np.int64) * np.repeat(n_blocks, sizes) >> 31
    block_sizes = np.bincount(
        block_ids + np.repeat(block_bounds[:-1], sizes), minlength=block_bounds[-1]
    )
    prefix_xor = np.bitwise_xor.accumulate(np.append(np.uint64(0), hashes))[
        bounds_of(block_sizes)
    ]
    block_hashes = prefix_xor[1:] ^ prefix_xor[:-1]
    keys = combined_hash(
        block_hashes, np.repeat(bands, n_blocks), concat_ranges(0, n_blocks)
    )
    if not with_empty:
        keys = keys[block_sizes > 0]
        block_bounds = bounds_of(block_sizes > 0)[block_bounds]
    columns = [
        sizes,
        bands,
        n_blocks - max_distances - 1,
        to_list_array(keys.view(np.int64), block_bounds),
    ]
    sketches = pa.StructArray.from_arrays(columns, ["size", "band", "spare", "blocks"])
    return to_list_array(sketches, bounds_of(n_bands))


def _shingle_columns(
    words: Words, values: np.ndarray, width: int
) -> tuple[list, np.ndarray]:
    """Return a zero-padded column of word values per shingle position, and the per-text bounds."""
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    text_starts = words.bounds[:-1] + width * np.arange(len(counts))
    padded = np.zeros(len(values) + width * len(counts), values.dtype)
    padded[concat_ranges(text_starts, words.counts)] = values
    shingle_starts = concat_ranges(text_starts, counts)
    return [padded[offset:][shingle_starts] for offset in range(width)], bounds_of(
        counts
    )


def _as_sets(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's shingles, and return them with their new bounds."""
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_first = run_starts(shingles)
    is_first[bounds[bounds < len(is_first)]] = True
    return shingles[is_first], bounds_of(group_sums(is_first, bounds))
