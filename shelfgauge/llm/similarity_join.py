"""An exact Jaccard self-join on word shingles, using parity sketches.

Each shingle's hash is XORed into one block of its document's sketch. Shingles shared by two
documents cancel out, so the block-level Hamming distance of their sketches is at most the size of
their symmetric difference, which the threshold bounds by some d. By the pigeonhole principle,
similar documents match on at least one of any d + 1 blocks. The block count depends on the size
band, a range of set sizes between powers of two; a pair is matched in the band of its smaller set.

1. Count block frequencies. Prune documents with over d unique blocks, which eliminates most.
2. Deduplicate identical texts among the remaining candidates.
3. Join on the d + 1 rarest blocks of each document, which skips boilerplate. Each block's most
   typical document is its pivot, and the documents assigned to a pivot form a cell.
4. Compare within cells, in tiles of bounded size: first by the Hamming distance of one-bit parity
   sketches, then on the shingles themselves. Emit only the links that merge components.
5. In multi-tile cells, compare documents still outside the largest component with the whole cell.

The cost of a cluster of exact or near duplicates is therefore linear in its size. Only documents
just below the similarity threshold to a large cluster must be compared with all of its tiles.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    min_by,
)

from shelfgauge.functions.sql import is_in, unique_column_name
from shelfgauge.llm.components import connected_components
from shelfgauge.llm.parity_sketches import (
    ShingleSets,
    SimilarityConfig,
    build_block_sketches,
    hash_shingle_sets,
    build_set_sketches,
)
from shelfgauge.llm.texts import Words, map_texts
from shelfgauge.operators.joins import hot_key_shares, lookup
from shelfgauge.sources.scratch import freeing_shuffles, materialize, materialize_step

# Approximate words per tile. A fixed per-document overhead also bounds the rows per tile.
TILE_WORDS = 500_000
_WORDS_PER_ROW = 2_000
# Sample one in this many documents to detect hot blocks that would skew a shuffle.
_PROBE_INTERVAL = 100

_SKETCHES_SCHEMA = "sketches ARRAY<STRUCT<size BIGINT, band BIGINT, spare BIGINT, blocks ARRAY<BIGINT>>>"


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest id in its cluster) per document.

    `count_links` adds n_links, the number of other documents each one matches. Exact duplicates
    are counted without comparison, but every near-duplicate pair is then verified, in tiles that
    emit only counts.

    The threshold is inclusive. Null texts and texts without words have no shingles and never match.
    Rows with a null id never match either, and get a null component. Long texts are not truncated.
    Rows sharing an integer id produce one row, for the longest text, with ties broken by digest.
    Empty input gives an empty result, and other columns are ignored.
    """
    primary_docs, _ = _split_duplicate_ids(docs.select("doc_id", "text"))
    return _compute_clusters(primary_docs, similarity, count_links)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows that `cluster_similar_documents` does not
    compare (null ids and additional texts of a duplicate id) are never dropped as near duplicates.
    """
    primary_docs, other_versions = _split_duplicate_ids(docs)
    duplicates = materialize_step(
        lambda: _compute_clusters(primary_docs, similarity)
        .where("doc_id != component_id")
        .select("doc_id"),
        "copies",
    )
    return other_versions.unionByName(
        lookup(primary_docs, duplicates, ["doc_id"], "left_anti", spread_by=None)
    )


def _split_duplicate_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows and split them into each id's longest text and its other texts.

    Later steps join on id, so all rows of a frequent id would otherwise end up in the same tile.
    """
    duplicate_ids = (
        docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    )
    duplicate_ids = materialize(duplicate_ids.select("doc_id"), "repeats")
    if duplicate_ids.isEmpty():
        return docs, docs.limit(0)
    unique_docs = lookup(docs, duplicate_ids, ["doc_id"], "left_anti", spread_by="text")
    versions = lookup(docs, duplicate_ids, ["doc_id"], "left_semi", spread_by="text")

    version_col = unique_column_name("version", docs)
    longest_col = unique_column_name("longest", docs)
    version_expr = (
        "concat_ws(' ', doc_id, lpad(length(text), 10, '0'), sha2(string(text), 256))"
    )
    versions = versions.withColumn(version_col, expr(version_expr)).dropDuplicates(
        [version_col]
    )
    versions = materialize(versions, "repeated-rows")
    longest_keys = (
        versions.groupBy("doc_id")
        .agg(F.max(version_col).alias(longest_col))
        .select(longest_col)
    )
    longest_versions, other_versions = (
        versions.join(longest_keys, col(version_col) == col(longest_col), how).drop(
            version_col
        )
        for how in ("left_semi", "left_anti")
    )
    return longest_versions.unionByName(unique_docs), other_versions


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool = False
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    with freeing_shuffles(docs.sparkSession):
        prefilter_stats = _prefilter_documents(texts, similarity)
        candidates = _select_candidates(texts, prefilter_stats, similarity)
        members = _with_canonical_id(candidates)
        canonical_ids = members.where("doc_id = node").select("doc_id")
        distinct = lookup(
            candidates, canonical_ids, ["doc_id"], "left_semi", spread_by=None
        )

        def build_components() -> DataFrame:
            cells = _cells(distinct)
            components = _find_components(cells, candidates, similarity)
            if not count_links:
                return components
            link_counts = _count_links(cells, members, candidates, similarity)
            return link_counts.join(components, "node", "left")

        nodes = materialize_step(build_components, "components")
    clustered = lookup(members, nodes, ["node"], "left", spread_by="doc_id")
    singletons = prefilter_stats.where("alone").selectExpr(
        "doc_id", "size AS n_shingles"
    )
    return clustered.unionByName(singletons, allowMissingColumns=True).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(parent, node, doc_id) AS component_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
    )


def _sketches(texts: DataFrame, similarity: SimilarityConfig, *keep: str) -> DataFrame:
    """Return one row per document and band, with its non-empty sketch blocks."""
    sketched = map_texts(
        texts,
        lambda batch: [build_block_sketches(batch, similarity)],
        _SKETCHES_SCHEMA,
        keep,
    )
    return sketched.select(*keep, inline("sketches"))


def _prefilter_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return documents with unique blocks and their share; `alone` means no match is possible."""
    p, q = similarity.ratio
    unique_counts = _unique_block_deltas(
        texts.where("doc_id IS NOT NULL"), similarity
    ).groupBy("doc_id", "band")
    unique_counts = unique_counts.agg(
        F.max("size").alias("size"), F.sum("change").alias("count")
    ).where("count > 0")
    max_distance = f"{q - p} * least(size, shiftleft(1L, band) - 1) DIV {p}"
    n_bands = f"length(bin(size)) - length(bin(({p} * size + {q - 1}) DIV {q})) + 1"
    prefilter_stats = unique_counts.groupBy("doc_id", "size").agg(
        expr(f"count_if(count > {max_distance}) = {n_bands} AS alone"),
        expr("least(1000 * max(count) DIV size, 1000) AS own_permille"),
    )
    return materialize(prefilter_stats, "screened")


def _unique_block_deltas(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return rows whose `change` sums to the number of unique blocks per doc_id and band.

    Most blocks are unique, so they are not emitted individually. A sketch's first block carries
    the total block count and the document's `size`, and each shared block subtracts one.
    """

    def explode_blocks(df: DataFrame) -> DataFrame:
        sketches = _sketches(df, similarity, "doc_id")
        return sketches.selectExpr("*", "posexplode(blocks) AS (place, block)")

    sampled_blocks = explode_blocks(
        texts.where(f"pmod(xxhash64(doc_id), {_PROBE_INTERVAL}) = 0")
    )
    is_hot = is_in("xxhash64(block)", hot_key_shares(sampled_blocks, ["block"]))
    # Count hot blocks as shared up front, so their rows need not be shuffled to a single task.
    # A false positive from the sample only causes an unnecessary comparison.
    blocks = explode_blocks(texts).selectExpr(
        f"IF(place = 0, size(blocks), 0) - int({is_hot}) AS known",
        f"IF({is_hot}, xxhash64(block, doc_id), block) AS block",
        "doc_id",
        "IF(place = 0, 64 * size, 0) + band AS shape",
    )
    delta_expr = expr("known - int(count(*) OVER (PARTITION BY block) > 1)")
    deltas = blocks.withColumn("change", delta_expr).where("change != 0")
    return deltas.selectExpr(
        "doc_id", "shape DIV 64 AS size", "int(shape % 64) AS band", "change"
    )


def _select_candidates(
    texts: DataFrame, prefilter_stats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the documents that may have a match. A lower `oddity` indicates a better pivot.

    `sketches` are included so that texts need not be shuffled again until they are compared.
    """

    def compute_features(batch):
        words = Words.split(pc.ascii_lower(batch))
        hashes, offsets = hash_shingle_sets(words, similarity)
        sketches = build_set_sketches(hashes, offsets, similarity)
        return np.diff(offsets), words.counts + _WORDS_PER_ROW, sketches

    flagged = lookup(
        texts, prefilter_stats.hint("shuffle_hash"), ["doc_id"], "left", spread_by=None
    )
    pivot_rank_expr = "shiftleft(coalesce(own_permille, 0), 52) + shiftrightunsigned(xxhash64(doc_id), 12)"
    candidates = flagged.where("alone IS NOT TRUE").withColumn(
        "oddity", expr(pivot_rank_expr)
    )
    schema = f"n_shingles BIGINT, weight BIGINT, {_SKETCHES_SCHEMA}"
    features = map_texts(
        candidates, compute_features, schema, ["doc_id", "text", "oddity"]
    )
    digest_expr = (
        "IF(n_shingles > 0 AND doc_id IS NOT NULL, unhex(sha2(text, 256)), NULL)"
    )
    return materialize(features.withColumn("digest", expr(digest_expr)), "suspects")


def _with_canonical_id(candidates: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and `node`, the smallest id with the same text."""
    digests = candidates.select("doc_id", "n_shingles", "digest")
    canonical_ids = materialize(
        digests.groupBy("digest").agg(F.min("doc_id").alias("node")), "originals"
    )
    members = lookup(
        digests, canonical_ids, ["digest"], "left", spread_by="doc_id"
    ).drop("digest")
    return materialize(members, "members")


def _cells(distinct: DataFrame) -> DataFrame:
    """Return (pivot, doc_id, weight) rows; each similar pair shares a cell, counting its pivot."""
    keep = ("doc_id", "oddity", "weight")
    sketches = materialize(distinct.select(*keep, inline("sketches")), "sketches")
    blocks = sketches.select(*keep, "band", "spare", explode("blocks").alias("block"))
    block_stats = blocks.groupBy("block").agg(
        count("*").alias("n"), min_by("doc_id", "oddity").alias("pivot")
    )
    shared_blocks = materialize(block_stats.where("n > 1"), "shared-blocks")
    joined = lookup(blocks, shared_blocks, ["block"], spread_by="doc_id")
    rank_expr = (
        "row_number() OVER (PARTITION BY doc_id, band ORDER BY n DESC, block DESC)"
    )
    ranked = joined.repartition("doc_id").withColumn("place", expr(rank_expr))
    rarest_blocks = ranked.where("place > spare AND doc_id != pivot")
    return materialize(
        rarest_blocks.select("pivot", "doc_id", "weight").distinct(), "cells"
    )


def _find_components(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map the documents in `cells` to the smallest id in their connected component."""
    cell_sizes = cells.groupBy("pivot").agg(
        ceil(F.sum("weight") / TILE_WORDS).alias("tiles")
    )
    cell_sizes = materialize(cell_sizes, "cell-sizes")
    members = lookup(cells, cell_sizes, ["pivot"], spread_by="doc_id")
    tiles = members.selectExpr(
        "pivot", "pmod(xxhash64(doc_id), tiles) AS tile", "doc_id"
    ).union(cell_sizes.selectExpr("pivot", "explode(sequence(0, tiles - 1))", "pivot"))
    links = _compare(tiles.withColumn("component", col("doc_id")), texts, similarity)
    components = connected_components(links)
    if cell_sizes.where("tiles > 1").isEmpty():
        return components

    doc_components = components.toDF("doc_id", "component")
    large_cells = lookup(
        members.where("tiles > 1"), doc_components, ["doc_id"], "left", spread_by=None
    )
    large_cells = large_cells.withColumn("component", coalesce("component", "doc_id"))
    large_cells = materialize(large_cells, "crowded")
    large_cell_texts = lookup(
        texts, large_cells.select("doc_id"), ["doc_id"], "left_semi", spread_by=None
    )
    links = _compare(_build_outlier_tiles(large_cells), large_cell_texts, similarity)
    return connected_components(components.union(links))


def _build_outlier_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each document outside a cell's largest component with the whole cell."""
    weights = members.groupBy("pivot", "component").agg(F.sum("weight").alias("weight"))
    layout = weights.groupBy("pivot").agg(
        expr("max((weight, component)).component AS largest"),
        expr(f"ceil(2 * (sum(weight) - max(weight)) / {TILE_WORDS}) AS n_outer"),
        expr(f"ceil(2 * max(weight) / {TILE_WORDS}) AS n_inner"),
    )
    layout = materialize(layout.where("n_outer > 0"), "cell-layout")
    # Outliers go into a cell's first strips (hash buckets); a tile is a pair of strips.
    strips = lookup(members, layout, ["pivot"], spread_by="doc_id").selectExpr(
        "*",
        """IF(component = largest, n_outer + pmod(xxhash64(doc_id), n_inner),
              pmod(xxhash64(doc_id), n_outer)) AS strip""",
        "explode(sequence(0, n_outer - 1 + IF(component = largest, 0, n_inner))) AS other",
    )
    tile_expr = (
        "least(strip, other) * (n_outer + n_inner) + greatest(strip, other) AS tile"
    )
    return strips.selectExpr("pivot", tile_expr, "doc_id", "component")


def _compare(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        order = np.argsort(tile["oddity"].to_numpy())
        merged = _merge_similar(
            tile["text"].combine_chunks(), components, order, similarity
        )
        nodes, indices = np.unique(components, return_index=True)
        return pa.table({"node": nodes, "parent": merged[indices]}).filter(
            nodes != merged[indices]
        )

    tiles_with_text = lookup(
        tiles, texts.select("doc_id", "oddity", "text"), ["doc_id"], spread_by=None
    )
    return tiles_with_text.groupBy("pivot", "tile").applyInArrow(
        find_links, "node BIGINT, parent BIGINT"
    )


def _merge_similar(
    texts: pa.Array,
    components: np.ndarray,
    order: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return a tile's component ids after merging all similar texts, compared in `order`."""
    shingle_sets, components = ShingleSets(texts, similarity), components.copy()
    for position, current in enumerate(order):
        remaining = order[position + 1 :]
        remaining = remaining[components[remaining] != components[current]]
        if not len(remaining):
            break
        # Evaluated lazily to skip verifying texts already connected by an earlier link.
        unmerged = (
            row
            for row in shingle_sets.candidates(current, remaining)
            if components[row] != components[current]
        )
        for other in shingle_sets.verified(current, unmerged):
            low, high = sorted((components[current], components[other]))
            components[components == high] = low
    return components


def _count_links(
    cells: DataFrame, members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct text's `node` and the n_links of every document with that text."""
    duplicate_counts = (
        members.where("node IS NOT NULL")
        .groupBy("node")
        .count()
        .toDF("doc_id", "copies")
    )
    pivot_docs = texts.join(
        cells.selectExpr("pivot AS doc_id").distinct(), "doc_id", "left_semi"
    )
    cells = cells.union(pivot_docs.select("doc_id", "doc_id", "weight"))
    cells = materialize(cells, "cells-with-pivots")
    # A document belongs to its own cell and at most one more per sketch block.
    doc_pivots = cells.groupBy("doc_id").agg(collect_list("pivot").alias("pivots"))
    enriched_docs = doc_pivots.join(duplicate_counts, "doc_id").join(
        texts.select("doc_id", "text"), "doc_id"
    )

    cell_sizes = cells.groupBy("pivot").agg(
        ceil(2 * F.sum("weight") / TILE_WORDS).alias("strips")
    )
    strips = lookup(
        cells, cell_sizes, ["pivot"], spread_by="doc_id", bound=cells
    ).selectExpr(
        "pivot",
        "doc_id",
        "pmod(xxhash64(doc_id), strips) AS strip",
        "explode(sequence(0, strips - 1)) AS other",
    )
    near_duplicate_counts = (
        strips.join(enriched_docs, "doc_id")
        .selectExpr("*", "least(strip, other) AS low", "greatest(strip, other) AS high")
        .withColumn("pivots", expr("filter(pivots, earlier -> earlier < pivot)"))
        .groupBy("pivot", "low", "high")
        .applyInArrow(
            lambda tile: _count_tile_links(tile, similarity), "node BIGINT, n BIGINT"
        )
    )
    link_counts = near_duplicate_counts.union(
        duplicate_counts.selectExpr("doc_id", "copies - 1")
    )
    return link_counts.groupBy("node").agg(F.sum("n").alias("n_links"))


def _count_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Count a tile's links. A pair counts only in its first shared cell, in its strips' tile."""
    shingle_sets = ShingleSets(tile["text"].combine_chunks(), similarity)
    strips, paired_strips, duplicate_counts = (
        tile[name].to_numpy() for name in ("strip", "other", "copies")
    )
    earlier_cells = [set(pivots) for pivots in tile["pivots"].to_pylist()]
    link_counts = np.zeros(len(tile), np.int64)
    for current, cells in enumerate(earlier_cells):
        candidates = shingle_sets.candidates(
            current, np.flatnonzero(strips[:current] == paired_strips[current])
        )
        uncounted = (row for row in candidates if cells.isdisjoint(earlier_cells[row]))
        matches = list(shingle_sets.verified(current, uncounted))
        link_counts[current] += duplicate_counts[matches].sum()
        link_counts[matches] += duplicate_counts[current]
    return pa.table({"node": tile["doc_id"], "n": link_counts}).filter(link_counts > 0)
