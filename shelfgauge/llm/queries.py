"""Queries that apply the corpus operators to the stored tables with production settings.

A location contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text),
`labels` (doc_id, quality, toxic), `pages` (page_id, url, html) and `conversations` (conv_id, turn,
role, text), each as a Parquet file or directory named `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from shelfgauge.llm.chats import format_chats
from shelfgauge.llm.decontamination import find_benchmark_passages
from shelfgauge.llm.main_text import extract_main_text
from shelfgauge.llm.packing import pack_documents
from shelfgauge.llm.personal_data import RULE_KINDS, find_personal_data
from shelfgauge.llm.quality_rules import assess_quality
from shelfgauge.llm.resampling import resample
from shelfgauge.llm.sharding import assign_shards
from shelfgauge.llm.similarity_join import SimilarityConfig, cluster_similar_documents
from shelfgauge.llm.token_counts import count_tokens
from shelfgauge.llm.tokenizer_files import read_tokenizer

CONTEXT_TOKENS = 4_096
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the corpus table `name` from `location`."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    return assess_quality(read_table(spark, location, "documents"))


def document_token_counts(
    spark: SparkSession, location: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag those over the context length."""
    model = read_tokenizer("piece_bpe_32k.model", tokenizer_folder)
    counts = count_tokens(read_table(spark, location, "documents"), model)
    over_limit_sql = f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", over_limit_sql, "n_whole_tokens"
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matching items."""
    docs, items = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the rule-based matches."""
    detections = find_personal_data(read_table(spark, location, "documents"))
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return detections.withColumn(
        "base", expr("filter(spans, s -> s.by_rule)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in RULE_KINDS
        ),
        f"sha2({spans_template.format('base')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def training_sequences(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into byte-level BPE sequences of up to 2,048 token `ids`, with checksums."""
    tokenizer = read_tokenizer("byte_bpe_50k.json", tokenizer_folder)
    return pack_documents(docs, tokenizer, end_id=END_OF_DOCUMENT_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS `offset`",
        "ids",
    )


def packing_manifest(
    spark: SparkSession, location: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the mapping of document chunks to training sequences."""
    docs = read_table(spark, location, "documents")
    return training_sequences(docs, tokenizer_folder).drop("ids")


def quality_resample(
    spark: SparkSession,
    location: str,
    fraction: float | None = None,
    max_examples: int = 1_000_000,
) -> DataFrame:
    """Resample the corpus towards documents labelled high quality and not toxic.

    The target model is fitted on a sample of at most `max_examples` such documents, whose ids are
    broadcast; the raw model is fitted on all documents. `fraction` defaults to the proportion of
    high-quality labels, or to 1 if there are no labels.
    """
    docs, labels = (
        read_table(spark, location, name) for name in ("documents", "labels")
    )
    if fraction is None:
        (fraction,) = labels.selectExpr("coalesce(avg(int(quality = 1)), 1D)").first()
    positive_ids = labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    target_ids = broadcast(positive_ids.orderBy(xxhash64("doc_id")).limit(max_examples))
    return resample(docs, docs.join(target_ids, "doc_id", "left_semi"), fraction)


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.85 on four-word shingles."""
    return cluster_similar_documents(
        read_table(spark, location, "documents"), SimilarityConfig(4, 0.85)
    )


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, location, "pages"))
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


def document_shards(
    spark: SparkSession, location: str, n_shards: int = 256
) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(
        read_table(spark, location, "documents").select("doc_id"), n_shards
    )


def formatted_chats(spark: SparkSession, location: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its role sequence."""
    return format_chats(read_table(spark, location, "conversations"))
