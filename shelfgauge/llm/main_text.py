"""Main-text extraction with a suffix array per host.

Elements that a page's markup identifies as non-content are dropped before the shuffle. The
remaining blocks of a host's pages are concatenated into one token stream, whose suffix array gives
the number of distinct pages containing each long substring. Blocks covered by repeated substrings
are the site's boilerplate, and the unique runs between them are kept.

Article text also repeats, through duplicates and quotations, so repetition is evaluated per slot
of the site's template. A slot with mostly repeated text is boilerplate, but in the slot with the
most distinct text, only text found on nearly every page is. Comments and teasers are unique but
not part of the article, so pages without article markup keep only the unique runs around the main
text.

A host that is too large for one task is partitioned into groups of distinct pages. Substring and
slot counts are aggregated across all of the host's groups before any block is classified.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, regexp_extract, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgauge.functions.sql import exprs
from shelfgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    bounds_of,
    combined_hash,
    from_binary_array,
    group_sums,
    group_indices,
    concat_ranges,
    run_starts,
    span_hashes,
)
from shelfgauge.llm.html_blocks import Block, extract_blocks
from shelfgauge.llm.texts import (
    Words,
    map_texts,
    select_texts,
    iter_text_batches,
    get_utf8_buffers,
    sanitize_utf8,
)
from shelfgauge.operators.joins import hot_key_shares, lookup
from shelfgauge.sources.scratch import freeing_shuffles, materialize, materialize_step

# Minimum length of a repeated substring, in tokens. Must be a power of two.
REPEAT_TOKENS = 8
# Minimum share and number of a host's pages on which text must appear to count as site-wide.
EVERYWHERE_SHARE, EVERYWHERE_PAGES = 0.9, 5

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_MARKUP_SCHEMA = "layout ARRAY<INT>, marked BOOLEAN, digest BINARY"
_BLOCKS_SCHEMA = f"blocks STRING, {_MARKUP_SCHEMA}"
_GROUP_KEYS = ["host", "group_no"]
# Substring hashes are larger than the text itself, so they are shuffled in sequential passes.
_NUM_PASSES = 4


class _Layout(NamedTuple):
    """Per-block arrays: page index, the page's article markup flag, and numeric `Block` fields."""

    pages: np.ndarray
    marked: np.ndarray
    slots: np.ndarray
    headings: np.ndarray
    depths: np.ndarray
    joints: np.ndarray


class _RepetitionStats(NamedTuple):
    """Word counts (total; on 2+, 3+ or nearly all pages) and integer weight per block or slot."""

    words: np.ndarray
    twice: np.ndarray
    thrice: np.ndarray
    everywhere: np.ndarray
    weight: np.ndarray


def extract_main_text(
    pages: DataFrame, *, group_pages: int = 128, group_bytes: int = 8 * 2**20
) -> DataFrame:
    """Extract the main text of each (page_id, url, html) row.

    Returns page_id, url and `text`, the page's main blocks joined by newlines.

    Each page is compared with all pages of its host. A host with more than `group_pages` pages or
    `group_bytes` of HTML is processed in groups of about that size, which compare substrings by
    64-bit hash. The two limits bound task memory and do not affect the result.

    Null or empty HTML yields empty text. Pages without a host are treated as one host. Long pages
    are not truncated. Pages with identical blocks count as one page, so duplicate pages and rows
    keep their text, as does a host's only page. Ties for the main slot go to the lowest hash.
    Empty input yields an empty result, and other columns are ignored.
    """
    pages_df = pages.select("page_id", sanitize_utf8("url"), "html")
    pages_df = pages_df.withColumn(
        "host", xxhash64(lower(regexp_extract("url", _HOST_PATTERN, 1)))
    )
    size_ratios = f"count(*) / {group_pages}, sum(octet_length(html)) / {group_bytes}"
    hosts = pages_df.groupBy("host").agg(
        expr(f"ceil(greatest({size_ratios})) AS groups")
    )
    large_hosts = materialize(hosts.where("groups > 1"), "large-hosts")
    get_hot_hosts = partial(hot_key_shares, large_hosts, ["host"], "groups")
    sized_df = lookup(
        pages_df,
        large_hosts,
        ["host"],
        "left",
        spread_by="page_id",
        known_shares=get_hot_hosts,
    )

    def parse_html(df: DataFrame) -> DataFrame:
        return map_texts(
            df, _parse_pages, _BLOCKS_SCHEMA, ("page_id", "url", "host"), "html"
        )

    small_host_pages = sized_df.where("groups IS NULL")
    large_host_pages = sized_df.where("groups IS NOT NULL")
    schema = StructType(
        [pages_df.schema["page_id"], *StructType.fromDDL("url STRING, text STRING")]
    )
    small_host_texts = (
        parse_html(small_host_pages)
        .groupBy("host")
        .applyInArrow(_remove_boilerplate, schema)
    )
    if large_hosts.isEmpty():
        return small_host_texts
    with freeing_shuffles(pages.sparkSession):
        boilerplate_df = materialize_step(
            lambda: _find_boilerplate_blocks(large_host_pages), "dropped-blocks"
        )
    text_expr = """IF(dropped IS NULL, coalesce(blocks, ''), concat_ws('\\n',
        filter(split(blocks, '\\n'), (block, i) -> array_contains(dropped, i) IS NOT TRUE)))"""
    join_keys = ["host", "digest"]
    sample_df = parse_html(
        large_host_pages.where("pmod(xxhash64(page_id, url), 100) = 0")
    )
    get_hot_digests = partial(hot_key_shares, sample_df, join_keys)
    joined_df = lookup(
        parse_html(large_host_pages),
        boilerplate_df,
        join_keys,
        "left",
        spread_by="page_id",
        known_shares=get_hot_digests,
    )
    return small_host_texts.union(
        joined_df.selectExpr("page_id", "url", f"{text_expr} AS text")
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first `depth` tokens, and a mask of prefix changes.

    Prefix doubling stops at `depth`, a power of two, because every longer repeat is a union of
    repeats of that length. Suffixes with equal prefixes are ordered by position.
    """
    ranks, width = tokens.astype(np.int64) + 1, 1
    while True:
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[:-width] += ranks[width:]
        width *= 2
        order = np.argsort(keys, kind="stable" if width >= depth else None)
        is_new_prefix = run_starts(keys[order])
        if width >= depth:
            return order, is_new_prefix
        ranks[order] = np.cumsum(is_new_prefix)


def count_pages_sharing_substring(
    tokens: np.ndarray,
    pages: np.ndarray,
    length: int,
    external_counts: np.ndarray | int = 0,
) -> np.ndarray:
    """Return, per token, the highest page count of any `length`-token substring covering it.

    `external_counts` is the number of additional pages with the substring starting at each token.
    """
    order, is_new_prefix = build_suffix_array(tokens, length)
    intervals = np.cumsum(is_new_prefix) - 1
    page_counts = np.empty(len(tokens), np.int64)
    page_counts[order] = np.bincount(
        intervals[is_new_prefix | run_starts(pages[order])]
    )[intervals]
    page_counts += external_counts
    for shift in 2 ** np.arange(length.bit_length() - 1):
        page_counts[shift:] = np.maximum(page_counts[shift:], page_counts[:-shift])
    return page_counts


def _parse_pages(pages: pa.Array) -> Iterator[tuple]:
    element_cache = {}

    def parse_page(page: str) -> tuple:
        blocks, has_article_markup = extract_blocks(page, element_cache)
        layout = [value for block in blocks for value in block[1:]]
        text = "\n".join(block.text for block in blocks)
        digest = hashlib.sha256(f"{has_article_markup}{layout}{text}".encode()).digest()
        return text or None, layout, has_article_markup, digest

    return zip(*map(parse_page, pages.to_pylist()))


class _TokenStream:
    """The blocks of a set of distinct pages, concatenated into one token sequence."""

    def __init__(self, pages: pa.Table):
        block_lists = pc.split_pattern(pages["blocks"].combine_chunks(), "\n")
        self.blocks = block_lists.flatten()
        self.sizes = pc.list_value_length(block_lists).fill_null(0).to_numpy()
        columns = (
            pc.list_flatten(pages["layout"])
            .to_numpy()
            .reshape(-1, len(Block._fields) - 1)
            .T
        )
        has_article_markup = np.repeat(pages["marked"].to_numpy(), self.sizes)
        self.layout = layout = _Layout(
            group_indices(self.sizes), has_article_markup, *columns
        )

        # Words within a block are separated by single spaces.
        data, bounds = get_utf8_buffers(self.blocks)
        spaces = np.flatnonzero(data == ord(" "))
        spaces_before = np.searchsorted(spaces, bounds)
        word_starts = np.insert(spaces + 1, spaces_before[:-1], bounds[:-1])
        self._word_spans = (
            data,
            word_starts,
            np.insert(spaces, spaces_before[1:], bounds[1:]),
        )
        n_words = np.diff(spaces_before) + 1

        # Pad each block with its slot's token so that even one word forms a full-length substring.
        # Pad each page with token 0 so that no substring with a word depends on the next page.
        self.slots, slot_indices = np.unique(layout.slots, return_inverse=True)
        padded_sizes = n_words + REPEAT_TOKENS - 1
        starts = (
            bounds_of(padded_sizes)[:-1]
            + REPEAT_TOKENS * layout.pages
            + REPEAT_TOKENS // 2
        )
        self.owners = group_indices(
            group_sums(padded_sizes, bounds_of(self.sizes)) + REPEAT_TOKENS
        )
        self.places = concat_ranges(starts + REPEAT_TOKENS // 2, n_words)
        self._frames = np.zeros(len(self.owners), np.int64)
        self._frames[concat_ranges(starts, padded_sizes)] = np.repeat(
            1 + slot_indices, padded_sizes
        )

    def substring_hashes(self) -> np.ndarray:
        """Hash the substring starting at each token, consistently across groups."""
        padding_hashes = np.append(np.uint64(0), combined_hash(self.slots, 1))
        hashes = np.pad(padding_hashes[self._frames], (0, REPEAT_TOKENS))
        hashes[self.places] = span_hashes(*self._word_spans)
        return combined_hash(
            *(hashes[i : i - REPEAT_TOKENS] for i in range(REPEAT_TOKENS))
        )

    def evidence(
        self, n_pages: int, external_counts: np.ndarray | int = 0
    ) -> _RepetitionStats:
        """Compute per-block repetition stats for a host with `n_pages` distinct non-empty pages."""
        words = Words.split(self.blocks)
        tokens = self._frames.copy()
        tokens[self.places] = 1 + len(self.slots) + words.ids
        page_counts = count_pages_sharing_substring(
            tokens, self.owners, REPEAT_TOKENS, external_counts
        )[self.places]
        thresholds = (2, 3, max(EVERYWHERE_PAGES, EVERYWHERE_SHARE * n_pages))
        repeats = (
            group_sums(page_counts >= threshold, words.bounds)
            for threshold in thresholds
        )
        # Weight blocks by the amount of sibling text, which favours paragraphs over comments.
        distinct_words = np.add.reduceat(1 / page_counts, words.bounds[:-1])
        sibling_ids = _sibling_group_ids(self.layout)
        sibling_words = np.bincount(sibling_ids, distinct_words)[sibling_ids]
        # Store weights as integer millionths so that sums do not depend on aggregation order.
        weights = np.rint(1e6 * distinct_words * np.sqrt(sibling_words)).astype(
            np.int64
        )
        return _RepetitionStats(words.counts, *repeats, weights)


def _sibling_group_ids(layout: _Layout) -> np.ndarray:
    return np.cumsum(run_starts(layout.pages) | (layout.joints < layout.depths - 1))


def _remove_boilerplate(host: pa.Table) -> pa.Table:
    digest_ids = host["digest"].combine_chunks().dictionary_encode().indices.to_numpy()
    stream = _TokenStream(host.take(np.unique(digest_ids, return_index=True)[1]))

    blocks = stream.blocks
    keep_mask = np.zeros(0, bool)
    if len(blocks):
        block_stats = stream.evidence(np.count_nonzero(stream.sizes))
        slot_indices = np.searchsorted(stream.slots, stream.layout.slots)
        slot_stats = _RepetitionStats(
            *(np.bincount(slot_indices, column) for column in block_stats)
        )
        keep_mask = _select_main_blocks(
            stream.layout, block_stats, slot_indices, slot_stats
        )
    block_lists = to_list_array(
        blocks.filter(keep_mask),
        bounds_of(group_sums(keep_mask, bounds_of(stream.sizes))),
    )
    texts = pc.binary_join(block_lists, pa.scalar("\n", blocks.type))
    return host.select(["page_id", "url"]).append_column("text", texts.take(digest_ids))


def _find_boilerplate_blocks(pages: DataFrame) -> DataFrame:
    """Return host, digest and `dropped` block indices for each distinct page with boilerplate."""
    block_stats = materialize_step(
        lambda: _compute_block_stats(pages), "block-evidence"
    )
    sum_exprs = (
        f"double(sum(CAST({name} AS DECIMAL(28)))) AS {name}"
        for name in _RepetitionStats._fields
    )
    slot_stats = block_stats.groupBy("host", "slots").agg(*exprs(*sum_exprs))
    main_slots = slot_stats.groupBy("host").agg(
        expr("min_by(slots, (-weight, slots)) AS slots")
    )
    required_slots = block_stats.select(_GROUP_KEYS).distinct().join(main_slots, "host")
    required_slots = required_slots.unionByName(
        block_stats.select(*_GROUP_KEYS, "slots")
    ).distinct()
    group_slots = required_slots.join(slot_stats, ["host", "slots"])
    cogrouped = block_stats.groupBy(_GROUP_KEYS).cogroup(
        group_slots.toDF(*group_slots.columns).groupBy(_GROUP_KEYS)
    )
    return cogrouped.applyInArrow(
        _find_group_boilerplate, "host BIGINT, digest BINARY, dropped ARRAY<INT>"
    )


def _compute_block_stats(pages: DataFrame) -> DataFrame:
    """Return the `_Layout` and host-wide `_RepetitionStats` of each block of each distinct page."""
    schema = StructType.fromDDL(
        f"host BIGINT, groups BIGINT, blocks BINARY, {_MARKUP_SCHEMA}, size INT"
    )
    html_df = select_texts(pages, col("host"), col("groups"), source="html")
    # Duplicate pages hash to the same group, and each batch is deduplicated before the shuffle.
    parsed_df = html_df.mapInArrow(
        partial(_parse_distinct_pages, to_arrow_schema(schema)), schema
    )
    keyed_df = parsed_df.selectExpr("*", "pmod(xxhash64(digest), groups) AS group_no")
    key_schema = "host BIGINT, group_no BIGINT"
    group_schema = f"{key_schema}, groups BIGINT, n_pages BIGINT, pages BINARY"
    groups = materialize(
        keyed_df.groupBy(_GROUP_KEYS).applyInArrow(_serialize_group, group_schema),
        "page-groups",
    )

    host_sizes = groups.groupBy("host").agg(F.sum("n_pages").alias("n_pages"))
    count_dfs = [groups.select(_GROUP_KEYS).join(host_sizes, "host")]
    partial_schema = f"{key_schema}, part BIGINT, hashes BINARY, counts BINARY"
    shared_schema = (
        f"{key_schema}, part BIGINT, places ARRAY<INT>, elsewhere ARRAY<BIGINT>"
    )
    for pass_index in range(_NUM_PASSES):
        partial_counts = groups.mapInArrow(
            partial(_count_substrings, pass_index), partial_schema
        )
        shared_counts = partial_counts.groupBy("host", "part").applyInArrow(
            _sum_substrings, shared_schema
        )
        count_dfs.append(materialize(shared_counts, "shared-substrings"))
    counts_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    stat_names = ("place", *_Layout._fields, *_RepetitionStats._fields)
    stats_schema = ", ".join(f"{name} BIGINT" for name in stat_names)

    def compute_stats_for_half(half: int) -> DataFrame:
        predicate = f"pmod(xxhash64(host, group_no), 2) = {half}"
        half_groups = groups.where(predicate)
        half_counts = counts_df.toDF(*counts_df.columns).where(predicate)
        cogrouped = half_groups.groupBy(_GROUP_KEYS).cogroup(
            half_counts.groupBy(_GROUP_KEYS)
        )
        return cogrouped.applyInArrow(
            _compute_group_stats, f"{key_schema}, digest BINARY, {stats_schema}"
        )

    # Shuffle only half of the materialized groups at a time.
    return materialize(compute_stats_for_half(0), "block-evidence").union(
        compute_stats_for_half(1)
    )


def _parse_distinct_pages(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse and deduplicate the pages in each batch.

    The text is compressed here because the shuffle codec saves little on it.
    """
    codec = pa.Codec("zstd")
    for batch, html in iter_text_batches(batches, "html"):
        rows = zip(
            batch["host"].to_pylist(), batch["groups"].to_pylist(), *_parse_pages(html)
        )
        pages = (dict(zip(schema.names, row)) for row in rows)
        distinct_pages = {
            (page["host"], page["digest"]): page for page in pages if page["blocks"]
        }
        for page in distinct_pages.values():
            text = page["blocks"].encode()
            page.update(blocks=codec.compress(text, asbytes=True), size=len(text))
        yield pa.RecordBatch.from_pylist(list(distinct_pages.values()), schema)


def _serialize_group(group: pa.Table) -> pa.Table:
    """Serialize a group's distinct pages as one compressed row, so rereading needs no shuffle."""
    first_indices = pc.index_in(pc.unique(group["digest"]), group["digest"])
    pages = group.take(first_indices)
    codec = pa.Codec("zstd", compression_level=3)
    compressed = zip(pages["blocks"].to_pylist(), pages["size"].to_pylist())
    texts = pa.array(
        [codec.decompress(*entry, asbytes=True) for entry in compressed], pa.string()
    )
    pages = pages.select(["digest", "layout", "marked"]).append_column("blocks", texts)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=codec)
    with pa.ipc.new_stream(sink, pages.schema, options=options) as writer:
        writer.write_table(pages)
    row = group.select([*_GROUP_KEYS, "groups"])[:1].append_column(
        "n_pages", [[len(pages)]]
    )
    return row.append_column("pages", [[sink.getvalue().to_pybytes()]])


def _deserialize_pages(pages: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(pages.as_py()).read_all()


def _partitions_per_pass(group: pa.Table | pa.RecordBatch) -> int:
    return -(-group["groups"][0].as_py() // _NUM_PASSES)


def _hash_partition_ids(hashes: np.ndarray, per_pass: int) -> np.ndarray:
    """Return each hash's range partition id; a pass covers `per_pass` consecutive partitions."""
    return ((hashes >> 32) * np.uint64(per_pass * _NUM_PASSES) >> 32).view(np.int64)


def _count_substrings(
    number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each group's pages per substring hash, for the partitions in pass `number`."""
    for group in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        stream = _TokenStream(_deserialize_pages(group["pages"][0]))
        hashes = stream.substring_hashes()
        selected = np.flatnonzero(_hash_partition_ids(hashes, 1) == number)
        hashes = hashes[selected]
        is_new_page = run_starts(stream.owners[selected])
        for page_hashes in np.split(hashes, np.flatnonzero(is_new_page)[1:]):
            page_hashes.sort()
        hashes, counts = np.unique(
            hashes[run_starts(hashes) | is_new_page], return_counts=True
        )
        partition_ids = _hash_partition_ids(hashes, _partitions_per_pass(group))
        starts = np.flatnonzero(run_starts(partition_ids))
        bounds = np.append(starts, len(hashes))
        yield pa.record_batch(
            {name: pa.repeat(group[name][0], len(starts)) for name in _GROUP_KEYS}
            | {"part": partition_ids[starts], "hashes": to_binary_array(hashes, bounds)}
            | {"counts": to_binary_array(counts.astype(np.int32), bounds)}
        )


def _sum_substrings(part: pa.Table) -> pa.Table:
    """Aggregate substring counts across the groups in one hash partition.

    For each group, `places` holds the indices of the hashes that also occur in other groups, and
    `elsewhere` holds their page counts in those groups.
    """
    hashes = from_binary_array(part["hashes"], np.uint64)
    counts = from_binary_array(part["counts"], np.int32)
    hash_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    external_counts = np.bincount(hash_ids, counts).astype(np.int64)[hash_ids] - counts
    starts = bounds_of(pc.binary_length(part["hashes"]).to_numpy() // hashes.itemsize)
    shared_indices = np.flatnonzero(external_counts)
    bounds = np.searchsorted(shared_indices, starts)
    positions = (shared_indices - np.repeat(starts[:-1], np.diff(bounds))).astype(
        np.int32
    )
    rows = part.select([*_GROUP_KEYS, "part"]).append_column(
        "places", to_list_array(positions, bounds)
    )
    rows = rows.append_column(
        "elsewhere", to_list_array(external_counts[shared_indices], bounds)
    )
    return rows.filter(np.diff(bounds) > 0)


def _compute_group_stats(group: pa.Table, news: pa.Table) -> pa.Table:
    pages = _deserialize_pages(group["pages"][0])
    stream = _TokenStream(pages)
    shared_counts = news.filter(news["part"].is_valid())
    distinct_hashes, hash_ids = np.unique(
        stream.substring_hashes(), return_inverse=True
    )
    external_counts = np.zeros(len(distinct_hashes), np.int64)
    sizes = pc.list_value_length(shared_counts["elsewhere"]).to_numpy()
    partition_ids = _hash_partition_ids(distinct_hashes, _partitions_per_pass(group))
    starts = np.searchsorted(partition_ids, shared_counts["part"].to_numpy())
    positions = (
        np.repeat(starts, sizes) + pc.list_flatten(shared_counts["places"]).to_numpy()
    )
    external_counts[positions] = pc.list_flatten(shared_counts["elsewhere"]).to_numpy()
    block_stats = stream.evidence(
        pc.max(news["n_pages"]).as_py(), external_counts[hash_ids]
    )
    columns = (
        {"place": concat_ranges(0, stream.sizes)}
        | stream.layout._asdict()
        | block_stats._asdict()
    )
    return pa.table(
        {name: pa.repeat(group[name][0], len(stream.blocks)) for name in _GROUP_KEYS}
        | {"digest": pages["digest"].take(stream.layout.pages)}
        | {name: column.astype(np.int64) for name, column in columns.items()}
    )


def _find_group_boilerplate(blocks: pa.Table, slots: pa.Table) -> pa.Table:
    def to_namedtuple(tuple_type, table):
        return tuple_type(*(table[name].to_numpy() for name in tuple_type._fields))

    blocks = blocks.sort_by([("pages", "ascending"), ("place", "ascending")])
    layout = to_namedtuple(_Layout, blocks)
    slots = slots.sort_by("slots")
    slot_indices = np.searchsorted(slots["slots"].to_numpy(), layout.slots)
    keep_mask = _select_main_blocks(
        layout,
        to_namedtuple(_RepetitionStats, blocks),
        slot_indices,
        to_namedtuple(_RepetitionStats, slots),
    )
    dropped = np.flatnonzero(~keep_mask)
    page_starts = np.flatnonzero(run_starts(layout.pages[dropped]))
    positions = blocks["place"].to_numpy()[dropped].astype(np.int32)
    dropped_by_page = to_list_array(positions, np.append(page_starts, len(dropped)))
    return (
        blocks.select(["host", "digest"])
        .take(dropped[page_starts])
        .append_column("dropped", dropped_by_page)
    )


def _select_main_blocks(
    layout: _Layout,
    blocks: _RepetitionStats,
    slots: np.ndarray,
    slot_stats: _RepetitionStats,
) -> np.ndarray:
    """Return a mask of the blocks to keep from a set of distinct pages.

    `slot_stats` holds host-wide totals for the main slot and the blocks' slots, sorted by slot
    hash. `slots` gives each block's index into `slot_stats`.
    """
    n_words = blocks.words
    weights = slot_stats.weight
    sibling_ids = _sibling_group_ids(layout)
    main_slot = weights.argmax()
    in_main_slot = slots == main_slot
    twice, thrice, sitewide = (repeats / n_words for repeats in blocks[1:4])
    slot_twice, slot_thrice, slot_sitewide = (
        repeats / slot_stats.words for repeats in slot_stats[1:4]
    )
    # Blocks inside article markup must meet higher repetition thresholds to be dropped.
    is_repeated_insert = (
        (thrice >= 0.7) & (slot_thrice[slots] >= 0.9) & (layout.headings == 0)
    )
    is_template = (twice >= 0.5) & (slot_twice[slots] >= 0.6)
    is_boilerplate = sitewide >= 0.7
    # Repetition is uninformative if the articles repeat as often, e.g. versions of one article.
    is_repeated_insert &= slot_thrice[main_slot] < 0.5
    is_template &= (slot_twice[main_slot] < 0.5) | ~np.isin(
        sibling_ids, sibling_ids[in_main_slot]
    )
    is_boilerplate &= slot_sitewide[main_slot] < 0.5
    is_boilerplate |= ~in_main_slot & np.where(
        layout.marked, is_repeated_insert, is_template
    )

    keep_mask = ~is_boilerplate
    for indices in np.split(
        np.arange(len(keep_mask)), np.flatnonzero(run_starts(layout.pages))[1:]
    ):
        if keep_mask[indices].any():
            page_layout = _Layout(*(column[indices] for column in layout))
            first, last = _find_article_range(
                page_layout,
                keep_mask[indices],
                weights[slots[indices]],
                n_words[indices],
            )
            keep_mask[indices[:first]] = keep_mask[indices[last + 1 :]] = False
    return keep_mask


def _find_article_range(
    layout: _Layout, is_unique: np.ndarray, weights: np.ndarray, n_words: np.ndarray
) -> tuple[int, int]:
    """Return the indices of the first and last block of a page's article.

    With article markup, the range ends early only at a boilerplate heading after the text, such as
    a comments heading. Without it, the range covers the unique blocks of the page's highest-weight
    slot, adjacent unique runs under their common ancestor, and everything from the last preceding
    title. On pages without class names a sidebar may share that slot, so only the title's container
    is considered if it holds most of the slot's text.
    """
    main_blocks = np.flatnonzero(is_unique & (weights == weights[is_unique].max()))
    if layout.marked[0]:
        boilerplate_headings = np.flatnonzero(~is_unique & (layout.headings > 0))
        return (
            0,
            boilerplate_headings[boilerplate_headings > main_blocks[-1]].min(
                initial=len(is_unique)
            )
            - 1,
        )
    titles = np.flatnonzero(is_unique & (layout.headings == 1))
    if len(titles) and titles[0] < main_blocks[-1]:
        after_title = main_blocks[main_blocks > titles[0]]
        ancestor_depths = np.minimum.accumulate(layout.joints[titles[0] + 1 :])[
            after_title - titles[0] - 1
        ]
        container_blocks = after_title[ancestor_depths == ancestor_depths[0]]
        if 2 * n_words[container_blocks].sum() >= n_words[main_blocks].sum():
            main_blocks = container_blocks
    first, last = main_blocks[0], main_blocks[-1]
    parent_depth = (
        layout.joints[first + 1 : last + 1].min()
        if first < last
        else layout.depths[first] - 1
    )
    while first > 0 and is_unique[first - 1] and layout.joints[first] >= parent_depth:
        first -= 1
    while (
        last + 1 < len(is_unique)
        and is_unique[last + 1]
        and layout.joints[last + 1] >= parent_depth
    ):
        last += 1
    return min([first, *titles[titles <= main_blocks[0]][-1:]]), last
