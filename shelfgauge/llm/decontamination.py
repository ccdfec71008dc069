"""Benchmark decontamination using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles, sorted by ascending frequency in the
benchmark. A passage that contains t of a set's n shingles must contain one of its first n - t + 1,
so only that prefix is joined with the document shingles. Length and positional filters prune most
candidates, and the rest are verified by checking containment in window-sized passages. Words and
shingles are compared by value, never by hash.

A small benchmark is broadcast as a single index and searched map-side, without a shuffle. A larger
one uses a distributed join: its prefixes are joined with the shingles of the deduplicated texts,
with hot keys salted, and the hits are joined back to the input rows on the text digest.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, lit, split

from shelfgauge.functions.sql import exprs, unique_column_name
from shelfgauge.llm.arrays import (
    to_row_keys,
    to_list_array,
    bounds_of,
    group_sums,
    group_indices,
    slice_by_weight,
    concat_ranges,
    factorize_rows,
)
from shelfgauge.llm.shipping import broadcast_model
from shelfgauge.llm.texts import (
    PUNCTUATION,
    Words,
    byte_classes,
    map_texts,
    sanitize_utf8,
)
from shelfgauge.operators.joins import lookup, probed_shares
from shelfgauge.sources.scratch import freeing_shuffles, materialize, materialize_step

BLOCK_BYTES = 4 * 2**20

_ASCII_DELIMITER_CLASSES = byte_classes(bytes([*range(0x21), 0x7F]) + PUNCTUATION)
# Number of candidate passage shingles that a task verifies per batch.
_VERIFIED_AT_ONCE = 1_000_000

_MATCH_SCHEMA = "n_words BIGINT, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"
_HIT_COLUMNS = ("hit_words", "item_ids")
_DIGEST_EXPR = "unhex(sha2(string(text), 256))"
_LOWERCASE_EXPR = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORDS_EXPR = rf"regexp_extract_all(nvl({_LOWERCASE_EXPR}, ''), r'[^\x00-\x2f\x3a-\x60\x7b-\x7f]+', 0)"

type _Block = Callable[[], _BenchmarkIndex]


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a passage to a benchmark item.

    Attributes:
        window_words: size of the sliding window over each item, in words. Shorter items are
            matched whole. None matches whole items only.
        shingle_words: number of words per shingle. A shorter window forms a single shingle.
        containment: minimum fraction of a window's distinct shingles that a passage must contain.
        verbatim: whether the passage must also match the window word for word, in order.
    """

    window_words: int | None = 10
    shingle_words: int = 3
    containment: float = 1.0
    verbatim: bool = True

    def __post_init__(self):
        if not 0 < self.containment <= 1 or (self.verbatim and self.containment < 1):
            raise ValueError(
                "containment must be in (0, 1], and 1 for verbatim matches"
            )


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, hit_words (0-based positions) and item_ids (strings) per document.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased.
    `items` (item_id, text) is broadcast if it fits in `block_bytes`, otherwise joined as a table.

    Documents and items with null or empty text never match. An item with a null ID contributes to
    hit_words but not to item_ids. Long texts are not truncated. Each row is matched on its own
    text, even if its doc_id is null or duplicated; duplicate items count once. Empty `docs` yields
    no rows and empty `items` yields no hits. Other columns are ignored.
    """
    items = _deduplicate_items(items)
    if get_index := _try_broadcast_index(items, rule, block_bytes):
        matches = map_texts(
            docs, lambda texts: get_index().search(texts), _MATCH_SCHEMA
        )
    else:
        keyed_docs = docs.select(
            "doc_id", sanitize_utf8(), expr(f"{_DIGEST_EXPR} AS digest")
        )
        matches = lookup(
            keyed_docs.selectExpr(
                "doc_id", "digest", f"bigint(size({_WORDS_EXPR})) AS n_words"
            ),
            _find_hits_by_digest(docs, items, rule),
            ["digest"],
            "left",
            spread_by="doc_id",
            known_shares=partial(probed_shares, keyed_docs, ["digest"], "doc_id"),
        ).withColumns({name: expr(f"nvl({name}, array())") for name in _HIT_COLUMNS})
    sorted_hit_exprs = (
        f"sort_array(array_distinct({name})) AS {name}" for name in _HIT_COLUMNS
    )
    return matches.selectExpr("doc_id", "n_words", *sorted_hit_exprs)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` with no hits in `find_benchmark_passages`, keeping all columns.

    Each row is filtered on its own text, so clean rows are kept even with a null or duplicate ID.
    """
    items = _deduplicate_items(items)
    columns = docs.columns
    digest_col = unique_column_name("digest", docs)
    clean_col = unique_column_name("clean", docs)
    if not (get_index := _try_broadcast_index(items, rule, block_bytes)):
        hit_digests = _find_hits_by_digest(docs, items, rule).select(
            col("digest").alias(digest_col)
        )
        keyed_docs = docs.withColumn(digest_col, expr(_DIGEST_EXPR))
        return lookup(
            keyed_docs, hit_digests, [digest_col], "left_anti", spread_by="doc_id"
        ).drop(digest_col)

    def flag_clean_texts(texts):
        _, hit_words, _ = get_index().search(texts)
        return [pc.equal(pc.list_value_length(hit_words), 0)]

    return (
        map_texts(docs, flag_clean_texts, f"{clean_col} BOOLEAN", columns)
        .where(clean_col)
        .drop(clean_col)
    )


def _deduplicate_items(items: DataFrame) -> DataFrame:
    return (
        items.select(sanitize_utf8("item_id"), sanitize_utf8())
        .where("text != ''")
        .distinct()
    )


def _try_broadcast_index(
    items: DataFrame, rule: MatchRule, block_bytes: int
) -> _Block | None:
    """Build and broadcast an index of the items, or return None if they exceed `block_bytes`."""
    (total_bytes,) = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()
    if (total_bytes or 0) > block_bytes:
        return None
    return broadcast_model(items.sparkSession, _BenchmarkIndex(items.toArrow(), rule))


def _find_hits_by_digest(
    docs: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return a materialized table of digest, hit_words and item_ids for each matched text."""

    def compute_hits() -> DataFrame:
        windows = materialize(_build_item_windows(items, rule), "benchmark-windows")
        prefixes = materialize_step(
            lambda: _build_prefix_index(windows, rule), "benchmark-prefixes"
        )
        matches = materialize_step(
            lambda: _find_occurrences(docs, prefixes, rule), "occurrences"
        )
        text_windows = matches.select("digest", "window").distinct()
        window_items = windows["window", "item_id"]
        item_hits = lookup(
            text_windows, window_items, ["window"], spread_by="digest", bound=windows
        )
        word_hits = matches.selectExpr(
            "digest", "explode(sequence(first, last)) AS word"
        )
        grouped_hits = word_hits.unionByName(
            item_hits, allowMissingColumns=True
        ).groupBy("digest")
        return grouped_hits.agg(
            *exprs("collect_set(word) hit_words", "collect_set(item_id) item_ids")
        )

    with freeing_shuffles(docs.sparkSession):
        return materialize_step(compute_hits, "benchmark-hits")


def _shingles_expr(words_col: str) -> str:
    """Build a SQL expression that shingles a word array, with the size given by column `width`."""
    start_words_expr = (
        f"slice({words_col}, 1, greatest(size({words_col}) - width + 1, 0))"
    )
    return f"transform({start_words_expr}, (word, i) -> array_join(slice({words_col}, i + 1, width), ' '))"


def _build_item_windows(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Return one row per item window, with its text in `wording` and its digest in `window`."""
    length_expr = f"least(size(words), {rule.window_words or 'size(words)'})"
    return (
        items.selectExpr("item_id", f"{_WORDS_EXPR} AS words")
        .where("size(words) > 0")
        .selectExpr("*", f"{length_expr} AS width")
        .selectExpr(
            "item_id",
            "width AS length",
            f"explode({_shingles_expr('words')}) AS wording",
        )
        .withColumn("width", expr(f"least(length, {rule.shingle_words})"))
        .withColumn("window", expr("unhex(sha2(wording, 256))"))
    )


def _build_prefix_index(windows: DataFrame, rule: MatchRule) -> DataFrame:
    """Return one row per distinct window and prefix `shingle`; `needed` is the minimum overlap."""
    min_overlap_expr = (
        f"greatest(int(ceil(round({float(rule.containment)}D * size(members), 9))), 1)"
    )
    window_sets = (
        windows.drop("item_id")
        .distinct()
        .withColumn("words", split("wording", " "))
        .withColumn("members", expr(f"array_distinct({_shingles_expr('words')})"))
        .withColumn("needed", expr(min_overlap_expr))
    )
    window_sets = materialize(window_sets.drop("words"), "window-sets")
    shingles = window_sets.selectExpr("window", "explode(members) AS shingle")
    shingle_counts = materialize(
        shingles.groupBy("shingle").agg(expr("count(*) AS n")), "shingle-counts"
    )
    with_counts = lookup(shingles, shingle_counts, ["shingle"], spread_by="window")
    ranked = with_counts.groupBy("window").agg(
        expr("sort_array(collect_list((n, shingle))) ranked")
    )
    prefix_expr = (
        "explode(slice(ranked.shingle, 1, size(ranked) - needed + 1)) AS shingle"
    )
    return (
        window_sets.drop("members")
        .join(ranked, "window")
        .selectExpr("*", prefix_expr)
        .drop("ranked")
    )


def _find_occurrences(
    docs: DataFrame, prefixes: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the text digest, window, and first and last word positions of each verified match."""
    distinct_texts = docs.select(
        sanitize_utf8(), expr(f"{_DIGEST_EXPR} AS digest")
    ).distinct()
    tokenized = materialize(
        distinct_texts.selectExpr("digest", f"{_WORDS_EXPR} AS words"), "distinct-texts"
    )
    prefix_shingles = materialize(
        prefixes.select("shingle", "length").distinct(), "prefix-shingles"
    )
    (widths,) = prefixes.agg(collect_set("width")).first()
    shingles = tokenized.withColumn(
        "width", explode(lit(widths).cast("array<int>"))
    ).selectExpr(
        "digest", "width", f"posexplode({_shingles_expr('words')}) AS (place, shingle)"
    )
    prefix_hits = lookup(
        shingles, prefix_shingles, ["shingle"], spread_by="digest"
    ).groupBy("digest")
    # Pass only prefix matches downstream, each with the context words its passages can span.
    candidates = (
        prefix_hits.agg(expr("collect_list((place, shingle, length, width)) AS places"))
        .join(tokenized, "digest")
        .selectExpr("digest", "words", "inline(places)")
        .selectExpr("*", "greatest(place - length + width, 0) AS origin")
        .withColumn("around", expr("slice(words, origin + 1, place + length - origin)"))
        .select("digest", "shingle", "length", "origin", "around")
    )
    candidates = materialize(candidates, "candidate-passages")
    passage_expr = "slice(theirs, start + 1, size(ours))"
    containment_expr = f"size(array_intersect(ours, {passage_expr})) >= needed"
    match_expr = f"{passage_expr} = ours" if rule.verbatim else containment_expr
    starts_expr = f"filter(sequence(0, greatest(size(theirs) - size(ours), 0)), start -> {match_expr})"
    last_expr = "origin + least(shift + length, size(around)) - 1"
    return (
        lookup(candidates, prefixes, ["shingle", "length"], spread_by="digest")
        .withColumn("words", split("wording", " "))
        .selectExpr(
            "*",
            f"{_shingles_expr('words')} AS ours",
            f"{_shingles_expr('around')} AS theirs",
        )
        .selectExpr("*", f"explode({starts_expr}) AS shift")
        .selectExpr(
            "digest", "window", "origin + shift AS first", f"{last_expr} AS last"
        )
        .distinct()
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), _ASCII_DELIMITER_CLASSES)


class _BenchmarkIndex:
    """In-memory index of benchmark items: vocabulary, shingles by width and windows by length."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        words = _split_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.shingles: dict[int, pa.Array] = {}
        self.windows: list[_WindowIndex] = []

        item_lengths = words.counts
        window_lengths = np.minimum(item_lengths, rule.window_words or item_lengths)
        widths = np.minimum(window_lengths, rule.shingle_words)
        word_counts = np.bincount(words.ids)
        for width in np.unique(widths[widths > 0]).tolist():
            width_mask = widths == width
            starts = concat_ranges(
                words.bounds[:-1][width_mask], item_lengths[width_mask] - width + 1
            )
            shingles = words.ids[starts[:, None] + np.arange(width)]
            shingle_ids = factorize_rows(shingles)
            distinct_shingles = shingles[np.unique(shingle_ids, return_index=True)[1]]
            # Most shingles occur only once, so break ties by the frequency of their words.
            order = np.lexsort(
                [
                    np.log(word_counts[distinct_shingles]).sum(axis=1),
                    np.bincount(shingle_ids),
                ]
            )
            self.shingles[width] = to_row_keys(distinct_shingles[order])
            ranks = np.zeros(len(words.ids), np.int32)
            ranks[starts] = np.argsort(order)[shingle_ids]
            for length in np.unique(window_lengths[width_mask]).tolist():
                window_counts = np.where(
                    window_lengths == length, item_lengths - length + 1, 0
                )
                window_starts = concat_ranges(words.bounds[:-1], window_counts)
                window_shingles = ranks[
                    window_starts[:, None] + np.arange(length - width + 1)
                ]
                self.windows.append(
                    _WindowIndex(
                        width, window_shingles, group_indices(window_counts), rule
                    )
                )

    def search(self, texts: pa.Array) -> tuple:
        """Return the word count, matched word positions and matched item IDs for each text."""
        words = _split_words(texts)
        text_indices = words.owners()
        vocab_ids = words.positions_in(self.vocabulary)
        ranks = {
            width: self._shingle_ranks(words, vocab_ids, width)
            for width in self.shingles
        }
        coverage_deltas = np.zeros(len(vocab_ids) + 1, np.int64)
        text_item_pairs = np.empty(0, np.int64)
        for index in self.windows:
            for starts, ends, window_ids in index.join(
                ranks[index.width], words.bounds, text_indices
            ):
                np.add.at(coverage_deltas, starts, 1)
                np.add.at(coverage_deltas, ends, -1)
                text_item_pairs = np.union1d(
                    text_item_pairs, index.items_of(text_indices[starts], window_ids)
                )

        is_hit = np.cumsum(coverage_deltas[:-1]) > 0
        positions = np.flatnonzero(is_hit) - words.bounds[text_indices[is_hit]]
        item_ids = self.item_ids.take(text_item_pairs % 2**32)
        hit_text_indices = (text_item_pairs >> 32)[
            item_ids.is_valid().to_numpy(zero_copy_only=False)
        ]
        return (
            words.counts,
            to_list_array(
                positions.astype(np.int32), bounds_of(group_sums(is_hit, words.bounds))
            ),
            to_list_array(
                item_ids.drop_null(),
                bounds_of(np.bincount(hit_text_indices, minlength=len(texts))),
            ),
        )

    def _shingle_ranks(
        self, words: Words, vocab_ids: np.ndarray, width: int
    ) -> np.ndarray:
        """Return the rank of the shingle starting at each word, or -1 if no item contains it."""
        starts = words.window_starts(width)
        oov_cumsum = bounds_of(vocab_ids < 0)
        starts = starts[oov_cumsum[starts + width] == oov_cumsum[starts]]
        shingles = to_row_keys(vocab_ids[starts[:, None] + np.arange(width)])
        matched_ranks = pc.index_in(shingles, self.shingles[width])
        ranks = np.full(len(vocab_ids), -1, np.int32)
        ranks[starts] = matched_ranks.fill_null(-1).to_numpy()
        return ranks


class _WindowIndex:
    """Prefix index over the distinct windows of one length, stored as rows of shingle ranks."""

    def __init__(
        self, width: int, shingles: np.ndarray, items: np.ndarray, rule: MatchRule
    ):
        window_ids = factorize_rows(shingles)
        self.width, self.verbatim = width, rule.verbatim
        self.shingles = shingles[np.unique(window_ids, return_index=True)[1]]
        self.items = items[np.argsort(window_ids)]
        self.item_bounds = bounds_of(np.bincount(window_ids))

        sorted_shingles, is_distinct = self._as_sets(self.shingles)
        set_sizes = is_distinct.sum(axis=1)
        self.needed = np.maximum(
            np.ceil(np.round(rule.containment * set_sizes, 9)), 1
        ).astype(np.int32)
        in_prefix = is_distinct & (
            np.cumsum(is_distinct, axis=1) <= (set_sizes - self.needed + 1)[:, None]
        )
        order = np.argsort(sorted_shingles[in_prefix])
        self.prefix_shingles = sorted_shingles[in_prefix][order]
        self.prefix_windows = np.nonzero(in_prefix)[0][order]

    @staticmethod
    def _as_sets(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sorted_shingles = np.sort(shingles, axis=1)
        return sorted_shingles, np.diff(sorted_shingles, axis=1, prepend=-1) > 0

    def join(
        self, ranks: np.ndarray, bounds: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of matches as (start positions, exclusive end positions, window IDs)."""
        n_shingles = self.shingles.shape[1]
        indexed_cumsum = bounds_of(ranks >= 0)
        positions = np.flatnonzero(ranks >= 0)
        posting_starts = np.searchsorted(self.prefix_shingles, ranks[positions])
        fanout = (
            np.searchsorted(self.prefix_shingles, ranks[positions], "right")
            - posting_starts
        )
        for batch in slice_by_weight(
            fanout * n_shingles * n_shingles, _VERIFIED_AT_ONCE
        ):
            anchors = np.repeat(positions[batch], fanout[batch])[:, None]
            window_ids = self.prefix_windows[
                concat_ranges(posting_starts[batch], fanout[batch])
            ]
            min_overlap = self.needed[window_ids, None]
            text_start = bounds[text_indices[anchors]]
            text_stop = bounds[text_indices[anchors] + 1] - self.width + 1
            # Enumerate window-sized passages containing the shingle, or the whole text if shorter.
            starts = np.clip(
                anchors - np.arange(n_shingles),
                text_start,
                np.maximum(text_stop - n_shingles, text_start),
            )
            ends = np.minimum(starts + n_shingles, text_stop)
            length_mask = text_stop - text_start >= min_overlap
            position_mask = indexed_cumsum[ends] - indexed_cumsum[starts] >= min_overlap
            is_distinct = np.diff(starts, axis=1, prepend=-1) != 0
            candidates = np.nonzero(length_mask & position_mask & is_distinct)
            starts = starts[candidates]
            ends = ends[candidates]
            window_ids = window_ids[candidates[0]]
            is_match = self._verify(ranks, starts, ends, window_ids)
            yield starts[is_match], ends[is_match] + self.width - 1, window_ids[
                is_match
            ]

    def _verify(self, ranks, starts, ends, window_ids) -> np.ndarray:
        window_shingles = self.shingles[window_ids]
        positions = starts[:, None] + np.arange(window_shingles.shape[1])
        passages = np.where(
            positions < ends[:, None], ranks.take(positions, mode="clip"), -1
        )
        sorted_shingles, is_distinct = self._as_sets(window_shingles)
        row_offsets = np.arange(len(window_ids))[:, None] << 32
        overlap = (
            np.isin(sorted_shingles + row_offsets, passages + row_offsets) & is_distinct
        ).sum(axis=1)
        is_contained = overlap >= self.needed[window_ids]
        return (
            is_contained & (passages == window_shingles).all(axis=1)
            if self.verbatim
            else is_contained
        )

    def items_of(self, text_indices: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Expand (text, window) matches to (text, item) pairs, packed as `text << 32 | item`."""
        text_indices, window_ids = np.divmod(
            np.unique(text_indices.astype(np.int64) << 32 | window_ids), 2**32
        )
        item_counts = self.item_bounds[window_ids + 1] - self.item_bounds[window_ids]
        items = self.items[concat_ranges(self.item_bounds[window_ids], item_counts)]
        return np.repeat(text_indices, item_counts) << 32 | items
