"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import math

import numpy as np


def two_sided_p_value(t: float, dof: float) -> float:
    """Compute the two-sided p-value by integrating the t density in log space (Simpson's rule)."""
    if t == 0:
        return 1.0
    log_grid, step = np.linspace(
        math.log(abs(t)), math.log(abs(t)) + 60, 400_001, retstep=True
    )
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    integrand = np.exp(
        log_norm + log_grid - (dof + 1) / 2 * np.log1p(np.exp(2 * log_grid) / dof)
    )
    return float(
        2 * step / 3 * (integrand[:-2:2] + 4 * integrand[1::2] + integrand[2::2]).sum()
    )


def t_test(stats: dict, pooled: bool = True) -> dict:
    """Compute t_stat, dof and p_value from the size, mean and variance of samples a and b."""
    n_a, n_b, var_a, var_b = (
        stats[key] for key in ("n_a", "n_b", "variance_a", "variance_b")
    )
    if min(n_a, n_b) < 2 or var_a + var_b < 1e-18:
        return dict.fromkeys(("t_stat", "dof", "p_value"))
    if pooled:
        dof = n_a + n_b - 2
        se_squared = ((n_a - 1) * var_a + (n_b - 1) * var_b) / dof * (1 / n_a + 1 / n_b)
    else:
        se_squared = var_a / n_a + var_b / n_b
        dof = se_squared**2 / (
            (var_a / n_a) ** 2 / (n_a - 1) + (var_b / n_b) ** 2 / (n_b - 1)
        )
    t = (stats["mean_a"] - stats["mean_b"]) / math.sqrt(se_squared)
    p = two_sided_p_value(t, dof)
    return {"t_stat": t, "dof": float(dof), "p_value": p if p >= 1e-12 else 0.0}


def with_significance(stats: dict) -> dict:
    """Replace the variances in a row of brand means with p_value and a 'Yes'/'No'/'N/A' label."""
    p = t_test(stats)["p_value"]
    if min(stats["n_a"], stats["n_b"]) < 2:
        label = "N/A"
    else:
        p = 0.0 if p is None and stats["difference"] else p
        label = "Yes" if p is not None and p < 0.05 else "No"
    base_fields = {
        key: value for key, value in stats.items() if not key.startswith("variance")
    }
    return base_fields | {"p_value": p, "significant": label}


def holt_winters(
    values, alpha, beta, gamma, initial_state, horizon=0
) -> tuple[np.ndarray, list[float]]:
    """Return the one-step-ahead errors over `values` and forecasts for the next `horizon` days."""
    level, trend, *seasonals = initial_state
    errors, forecasts = [], []
    for day in range(len(values) + horizon):
        predicted = level + trend + seasonals[day % 7]
        error = values[day] - predicted if day < len(values) else 0.0
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        seasonals[day % 7] += gamma * error
        errors.append(error)
        forecasts.append(predicted)
    return np.array(errors[: len(values)]), forecasts[len(values) :]


def min_level_only_error(values) -> float:
    """Return the minimum SSE over all initial states, with beta = gamma = 0 and alpha in 0.1 steps."""
    min_sse = math.inf
    for alpha in np.linspace(0, 1, 11):
        base_errors = holt_winters(values, alpha, 0, 0, np.zeros(9))[0]
        effects = np.array(
            [
                holt_winters(values, alpha, 0, 0, basis)[0] - base_errors
                for basis in np.eye(9)
            ]
        )
        initial_state = np.linalg.lstsq(effects.T, -base_errors, rcond=1e-9)[0]
        min_sse = min(
            min_sse,
            np.square(holt_winters(values, alpha, 0, 0, initial_state)[0]).sum(),
        )
    return min_sse


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    return np.square(points[:, None] - np.array(centroids)[None]).sum(axis=2)


def best_k_means_cost(points: np.ndarray, n_clusters: int, n_runs: int = 10) -> float:
    """Return the lowest cost across `n_runs` converged k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids = [rng.choice(points)]
        while len(centroids) < n_clusters:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(200):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def isolation_scores(
    prices: np.ndarray, query_prices: np.ndarray, n_trees: int
) -> np.ndarray:
    """Compute isolation forest anomaly scores for `query_prices` by traversing every tree."""
    rng = np.random.default_rng(0)
    sample_size = min(256, len(prices))

    def average_path_length(n):
        return 2 * sum(1 / k for k in range(1, n)) - 2 * (n - 1) / n if n else 0

    def traverse(sample, points, depth):
        if depth >= math.ceil(math.log2(sample_size)) or len(set(sample)) < 2:
            return np.full(len(points), depth + average_path_length(len(sample)))
        split = rng.uniform(sample.min(), sample.max())
        lengths = np.empty(len(points))
        lengths[points < split] = traverse(
            sample[sample < split], points[points < split], depth + 1
        )
        lengths[points >= split] = traverse(
            sample[sample >= split], points[points >= split], depth + 1
        )
        return lengths

    depths = [
        traverse(rng.choice(prices, sample_size, replace=False), query_prices, 0)
        for _ in range(n_trees)
    ]
    return 2 ** (-np.mean(depths, axis=0) / average_path_length(sample_size))
