"""Data selection by importance resampling (Xie et al., 2023).

Two generative bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on target
text, one on all raw text. A document's importance weight is its likelihood ratio under the two.
Taking the top k by log weight plus Gumbel noise gives a weighted sample without replacement.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shelfgauge.llm.arrays import combined_hash
from shelfgauge.llm.shipping import broadcast_model
from shelfgauge.llm.texts import (
    PUNCTUATION,
    WHITESPACE,
    Words,
    byte_classes,
    map_texts,
    select_texts,
    iter_text_batches,
)
from shelfgauge.operators.ranking import with_rank
from shelfgauge.sources.scratch import materialize

NUM_BUCKETS = 2**16

_TOKEN_BYTE_CLASSES = byte_classes(WHITESPACE, PUNCTUATION)


def count_ngrams(docs: DataFrame, buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket over all texts; each task emits one batch of partial counts."""

    def count_partition(batches):
        totals = np.zeros(buckets, np.int64)
        for _, texts in iter_text_batches(batches):
            for _, features in _features(texts, buckets):
                totals += np.bincount(features, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = select_texts(docs).mapInArrow(
        count_partition, "bucket BIGINT, n BIGINT"
    )
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts


def compute_log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The raw model uses add-one smoothing. The target model is smoothed towards the raw model with
    the same number of pseudo-counts, so without target text every ratio is 1 (log ratio 0).
    """
    raw_probs = (raw + 1) / (raw.sum() + len(raw))
    return np.log((target / raw_probs + len(raw)) / (target.sum() + len(raw)))


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns with `n_features` and `log_weight`, without a shuffle."""
    get_log_ratios = broadcast_model(docs.sparkSession, log_ratios)

    def score_batch(texts):
        counts, log_weights = 0, 0.0
        for text_indices, features in _features(texts, len(get_log_ratios())):
            counts += np.bincount(text_indices, minlength=len(texts))
            log_weights += np.bincount(
                text_indices, get_log_ratios()[features], len(texts)
            )
        return counts, log_weights

    return map_texts(docs, score_batch, "n_features BIGINT, log_weight DOUBLE", keep)


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    *,
    buckets: int = NUM_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return doc_id, n_features, log_weight, sample_key, rank and `kept` for each row of `docs`.

    Exactly `fraction` of the rows (rounded) are kept, lowest ranks first. The noise is derived from
    a hash of the id and seed, so the sample is deterministic across partitionings and retries.

    Null and empty texts have no features, get a null key and rank last. Ties are broken by id.
    Long texts are not truncated, and duplicate rows are counted and ranked separately. An empty
    `target` gives a uniform sample; empty `docs` gives an empty result. Other columns are ignored.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share to keep must be from 0 to 1, not {fraction}")
    log_ratios = compute_log_ratios(
        count_ngrams(target, buckets), count_ngrams(docs, buckets)
    )
    weights = materialize(compute_importance_weights(docs, log_ratios), "weights")
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    sample_key = when(col("n_features") > 0, col("log_weight") - log(-log(uniform)))
    ranked = with_rank(
        weights.withColumn("sample_key", sample_key), desc("sample_key"), "doc_id"
    )
    return ranked.withColumn("kept", col("rank") < round(fraction * weights.count()))


def _features(texts: pa.Array, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a (text indices, hash buckets) pair for the unigrams and another for the bigrams."""
    words = Words.split(pc.ascii_lower(texts), _TOKEN_BYTE_CLASSES)
    text_indices = words.owners()
    hashes = words.hashes()
    starts = words.window_starts(2)
    ngrams = (
        (text_indices, hashes),
        (text_indices[starts], combined_hash(hashes[starts], hashes[1:][starts])),
    )
    return [
        (rows, ((values >> 32) * buckets >> 32).view(np.int64))
        for rows, values in ngrams
    ]
