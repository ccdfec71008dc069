"""K-means with multiple restarts, run together over the full dataset.

Heavy-tailed data gives k-means many local optima, so it needs many restarts. Restarts share each
pass over the data: every seeding step and Lloyd iteration is one aggregation that collects only one
row per restart and cluster. To save most iterations, the first pass refines the centres separately
on random buckets of rows and averages the results. Sampling and bucketing use hashes of the row
keys, so results do not depend on the input partitioning.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfgauge.functions.sql import exprs, literal

log = logging.getLogger(__name__)

NUM_RESTARTS = 24
MAX_ITERATIONS = 300
# A restart has converged once at most this fraction of the rows is reassigned.
CONVERGENCE_TOLERANCE = 0.005
ROWS_PER_PART = 50_000

# Cluster centres keyed by restart index.
type Centres = dict[int, np.ndarray]


class NotConvergedError(RuntimeError):
    """Raised when no restart converges within `MAX_ITERATIONS`."""


def with_clusters(
    df: DataFrame, key: str, features: Sequence[str], clusters: int, seed: int
) -> DataFrame:
    """Cluster a materialized table on standardised `features` and add a zero-based cluster_no.

    `key` must uniquely identify rows. All clusters are used unless there are fewer distinct points.
    """
    if clusters < 1:
        raise ValueError("there must be at least one cluster")
    count, feature_exprs = _standardise_features(df, features)
    if not count:
        return df.selectExpr("*", "0 AS cluster_no")
    points = df.selectExpr(
        f"xxhash64({literal(seed)}, {key}) AS draw",
        *(f"{expr} AS x{i}" for i, expr in enumerate(feature_exprs)),
    )
    initial_centres = _refine_centres_per_partition(
        points, _init_centres(points, clusters), math.ceil(count / ROWS_PER_PART)
    )
    best_centres = _fit_best_centres(points, initial_centres)
    sorted_centres = best_centres[np.lexsort(best_centres.T[::-1].round(9))]
    return df.selectExpr(
        "*",
        f"{_nearest_centre_expr(feature_exprs, sorted_centres)}.cluster_no AS cluster_no",
    )


def _standardise_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[int, list[str]]:
    """Return the row count and a z-score expression per feature (0 for constant features)."""
    moments = (f"array(avg({feature}), stddev_pop({feature}))" for feature in features)
    count, *moments = df.selectExpr("count(*)", *moments).first()
    return count, [
        (
            f"({feature} - {literal(mean)}) / {literal(stddev)}"
            if stddev is not None and stddev > 1e-12 * abs(mean)
            else "0D"
        )
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _init_centres(points: DataFrame, clusters: int) -> Centres:
    """Seed each restart with k-means++, weighting by squared distance to the nearest centre."""
    features = points.columns[1:]
    centres = {restart: np.empty((0, len(features))) for restart in range(NUM_RESTARTS)}

    def sample_candidates(batch: pa.RecordBatch) -> Iterator[list]:
        values = _batch_to_numpy(batch)
        for restart, chosen in centres.items():
            weights = (
                _compute_squared_distances(values, chosen).min(axis=0)
                if len(chosen)
                else np.ones(len(batch))
            )
            hashes = pd.util.hash_array(
                batch["draw"].to_numpy() ^ (restart * clusters + len(chosen))
            )
            # Weighted sampling: taking the largest weight / Exp(1) selects a point with probability
            # proportional to its weight.
            priorities = (
                weights * (weights > 1e-20) / -np.log(((hashes >> 12) + 0.5) / 2**52)
            )
            yield [restart, priorities.max(), *values[:, priorities.argmax()]]

    argmax_exprs = exprs(
        "max(speed) > 0", *(f"max_by({feature}, speed)" for feature in features)
    )
    for _ in range(clusters):
        sampled = (
            _map_point_batches(
                points, sample_candidates, ["restart", "speed", *features]
            )
            .groupBy("restart")
            .agg(*argmax_exprs)
        )
        for restart, is_new, *point in sampled.collect():
            if is_new:
                centres[int(restart)] = np.vstack([centres[int(restart)], point])
    return centres


def _refine_centres_per_partition(
    points: DataFrame, centres: Centres, num_buckets: int
) -> Centres:
    """Run Lloyd's algorithm within each hash bucket and return the combined cluster means."""

    def fit_local_centres(
        values: np.ndarray, restart: int
    ) -> tuple[np.ndarray, np.ndarray]:
        means, prev_labels = centres[restart], -1
        for _ in range(MAX_ITERATIONS):
            labels = _compute_squared_distances(values, means).argmin(axis=0)
            if np.mean(labels != prev_labels) <= CONVERGENCE_TOLERANCE / 4:
                break
            membership = labels == np.arange(len(means))[:, None]
            prev_labels = labels
            sizes = membership.sum(axis=1, keepdims=True)
            means = np.where(
                sizes > 0, membership @ values.T / np.maximum(sizes, 1), means
            )
        return means, means

    stats = _compute_cluster_stats(points, centres, fit_local_centres, num_buckets)
    return centres | {restart: means for restart, (means, _, _) in stats.items()}


def _fit_best_centres(points: DataFrame, centres: Centres) -> np.ndarray:
    """Run Lloyd's algorithm to convergence for each restart and return the lowest-cost centres."""
    previous, converged = centres, []
    for iteration in range(MAX_ITERATIONS):
        stats = _compute_cluster_stats(
            points, centres, lambda _, restart: (centres[restart], previous[restart])
        )
        unconverged = {}
        for restart, (means, reassigned_fraction, cost) in stats.items():
            if iteration and reassigned_fraction <= CONVERGENCE_TOLERANCE:
                # Keep the previous centres: it is their assignment that was just shown to be stable.
                converged.append((round(cost, 9), restart, previous[restart]))
            else:
                unconverged[restart] = means
        previous, centres = centres, unconverged
        if not unconverged:
            break
    if not converged:
        raise NotConvergedError(
            f"k-means did not settle in {MAX_ITERATIONS} iterations"
        )
    if len(converged) < NUM_RESTARTS:
        log.warning(
            "%d k-means restarts lost a cluster or did not settle",
            NUM_RESTARTS - len(converged),
        )
    return min(converged)[-1]


def _compute_cluster_stats(
    points: DataFrame,
    restarts: Iterable[int],
    get_centres: Callable,
    num_buckets: int | None = None,
) -> dict[int, tuple[np.ndarray, float, float]]:
    """Return the cluster means, fraction of rows reassigned and mean cost for each restart.

    Restarts with an empty cluster are omitted. `get_centres(values, restart)` returns the centres
    to assign points to and the previous centres to compare against.
    """

    def aggregate_batch(batch) -> Iterator[list]:
        values = _batch_to_numpy(batch)
        for restart in restarts:
            dists, prev_dists = (
                _compute_squared_distances(values, centres)
                for centres in get_centres(values, restart)
            )
            labels = dists.argmin(axis=0)
            reassigned = labels != prev_dists.argmin(axis=0)
            measures = np.vstack(
                [np.ones(len(labels)), reassigned, dists.min(axis=0), values]
            )
            yield from (
                [restart, n, *measures @ (labels == n)] for n in range(len(dists))
            )

    columns = ["restart", "cluster_no", "size", "moved", "cost", *points.columns[1:]]
    totals = (
        _map_point_batches(points, aggregate_batch, columns, num_buckets)
        .groupBy(columns[:2])
        .sum(*columns[2:])
    )
    totals = np.array(sorted(totals.collect()))
    stats = {}
    for restart in restarts:
        sizes, reassigned, cost, *sums = totals[totals[:, 0] == restart, 2:].T
        if sizes.all():
            stats[restart] = (
                (sums / sizes).T,
                reassigned.sum() / sizes.sum(),
                cost.sum() / sizes.sum(),
            )
    return stats


def _map_point_batches(
    points: DataFrame,
    func: Callable,
    columns: list[str],
    num_buckets: int | None = None,
) -> DataFrame:
    """Return the numeric rows `func` yields per Arrow batch, or per bucket given `num_buckets`."""

    def apply(to_arrow: Callable, batch):
        return to_arrow(list(np.array(list(func(batch)), float).T), names=columns)

    schema = ", ".join(f"{name} DOUBLE" for name in columns)
    if num_buckets is None:
        return points.mapInArrow(
            lambda batches: map(partial(apply, pa.record_batch), batches), schema
        )
    buckets = points.groupBy(*exprs(f"pmod(draw, {num_buckets})"))
    return buckets.applyInArrow(lambda bucket: apply(pa.table, bucket), schema)


def _batch_to_numpy(batch) -> np.ndarray:
    """Convert a batch of points to an array of shape (features, points)."""
    return np.array([column.to_numpy() for column in batch.columns[1:]])


def _compute_squared_distances(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        np.square(feature - coords[:, None])
        for feature, coords in zip(values, centres.T)
    )


def _nearest_centre_expr(features: Sequence[str], centres: np.ndarray) -> str:
    """Build a struct expression with the nearest centre's squared distance and cluster_no."""
    candidates = []
    for cluster_no, centre in enumerate(centres):
        squares = (
            f"pow({expr} - {literal(coord)}, 2)"
            for expr, coord in zip(features, centre)
        )
        candidates.append(
            f"struct({' + '.join(squares)} AS distance, {cluster_no} AS cluster_no)"
        )
    return f"array_min(array({', '.join(candidates)}))"
