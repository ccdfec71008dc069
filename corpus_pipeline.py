"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and pack sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus
tables. All stages except the last return the same columns as `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfgauge.llm.decontamination import drop_contaminated
from shelfgauge.llm.personal_data import mask_personal_data
from shelfgauge.llm.quality_rules import drop_low_quality
from shelfgauge.llm.queries import read_table, training_sequences
from shelfgauge.llm.similarity_join import drop_near_duplicates
from shelfgauge.sources.scratch import materialize_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or match no language in the corpus."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type-specific placeholders and recompute `n_chars`."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token IDs into sequences with power-of-two lengths."""
    return training_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet.

    Once a stage's output is written, its input and temporary tables are deleted, so the shared
    directory does not accumulate one copy of the corpus per stage.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    return final_stage(
        spark, _materialize_stages(spark, cleaning_stages, sf_dir), sf_dir
    )


def _materialize_stages(spark: SparkSession, stages: list, sf_dir: str) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    return materialize_step(
        lambda: stage(
            spark, _materialize_stages(spark, upstream_stages, sf_dir), sf_dir
        ),
        name,
    )
