"""Isolation forest for price anomaly detection (Liu, Ting and Zhou, 2008).

By design each tree is trained on only 256 observations, so the model has a fixed size. With one
feature a tree is a step function of the price, and so is the forest: scoring a fact takes one
binary search instead of a hundred tree traversals.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pandas_udf

from shelfgauge.functions.sql import literal
from shelfgauge.operators.distributions import prices_at

NUM_TREES = 100
SAMPLES_PER_TREE = 256


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest. `score` is a price's anomaly score; scores above `threshold` are flagged."""

    score: Column
    threshold: float

    @classmethod
    def grow(
        cls, counts: DataFrame, contamination: float, seed: int
    ) -> "IsolationForest":
        """Fit a forest to materialized price counts, flagging at most a `contamination` fraction.

        Each tree gets an independent sample of all observations. Sampling is by price rank, so the
        forest depends only on the seed and the prices, not on partitioning.
        """
        if not 0 < contamination < 1:
            raise ValueError("contamination is a share between 0 and 1")
        (total,) = counts.selectExpr("sum(observations)").first()
        if not total:
            return cls(lit(0.5), 0.5)
        rng = np.random.default_rng(seed)
        sample_size = min(SAMPLES_PER_TREE, total)
        ranks = np.sort(
            [rng.choice(total, sample_size, replace=False) for _ in range(NUM_TREES)]
        )
        splits, scores = _build_score_function(prices_at(counts, ranks), rng)

        @pandas_udf("double")
        def score(prices: pd.Series) -> pd.Series:
            return pd.Series(scores[np.searchsorted(splits, prices.to_numpy())])

        # `percentile` buffers one entry per distinct score, which the forest's size bounds.
        quantile = f"percentile(score, {literal(1 - contamination)}, observations)"
        (threshold,) = (
            counts.withColumn("score", score("price")).selectExpr(quantile).first()
        )
        return cls(score("price"), threshold)

    @property
    def flags(self) -> Column:
        """Boolean column that is true when a row's price is an anomaly."""
        return self.score > self.threshold

    def scored(self, facts: DataFrame) -> DataFrame:
        """Add anomaly_score and is_anomaly to a DataFrame with a price column."""
        scored = facts.withColumn("anomaly_score", self.score)
        return scored.selectExpr(
            "*", f"anomaly_score > {literal(self.threshold)} AS is_anomaly"
        )


def _build_score_function(
    samples: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted split points of all trees and the score of each interval they define."""
    size = samples.shape[1]
    leftmost_depth_sum = 0.0
    splits = []
    depth_deltas = []
    for prices in samples:
        edges, depths = zip(
            *_iter_leaves(prices, -math.inf, 0, math.ceil(math.log2(size)), rng)
        )
        leftmost_depth_sum += depths[0]
        splits.extend(edges[1:])
        depth_deltas.extend(np.diff(depths))
    order = np.argsort(splits, kind="stable")
    mean_depths = (
        np.cumsum([leftmost_depth_sum, *np.array(depth_deltas)[order]]) / NUM_TREES
    )
    scores = (
        2.0 ** (-mean_depths / _average_path_length(size))
        if size > 1
        else np.array([0.5])
    )
    return np.array(splits)[order], scores.round(12)


def _iter_leaves(
    prices: np.ndarray,
    lower_bound: float,
    depth: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[tuple[float, float]]:
    """Yield the lower bound and path length of each leaf below a node, from left to right."""
    if depth == max_depth or len(prices) < 2 or prices[0] == prices[-1]:
        yield lower_bound, depth + _average_path_length(len(prices))
        return
    split_value = rng.uniform(prices[0], prices[-1])
    split_idx = prices.searchsorted(split_value, side="right")
    yield from _iter_leaves(prices[:split_idx], lower_bound, depth + 1, max_depth, rng)
    yield from _iter_leaves(prices[split_idx:], split_value, depth + 1, max_depth, rng)


def _average_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of `size` points."""
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
