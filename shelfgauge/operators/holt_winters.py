"""Fit additive Holt-Winters models with weekly seasonality to an Arrow batch of series.

The one-step forecast is level + trend + the weekday's seasonal component. With
e = actual - predicted, the update adds trend + alpha * e to the level, alpha * beta * e to the
trend and gamma * e to that seasonal component.

For fixed smoothing parameters the errors are linear in the initial state, so it can be solved by
least squares. Only the three parameters need a grid search, which is vectorized across the batch.
"""

from itertools import product

import numpy as np
import pandas as pd

PERIOD = 7

MODEL_SCHEMA = """
    alpha DOUBLE, beta DOUBLE, gamma DOUBLE, start_state ARRAY<DOUBLE>, end_state ARRAY<DOUBLE>,
    error_std DOUBLE"""

# Candidates for (alpha, beta, gamma). For each of them the effect of the initial state decays or
# stays bounded, so long series remain well conditioned.
SMOOTHING_GRID = np.array(
    [(alpha / 20, 0, 0) for alpha in range(21)]
    + [
        (alpha, beta, gamma)
        for alpha, beta, gamma in product(
            (0, 0.2, 0.4, 0.6, 0.8, 1), (0, 0.05, 0.2), (0, 0.2, 0.5)
        )
        if (beta or gamma) and (alpha or not beta) and alpha + gamma <= 1
    ]
)

# Basis for the initial state: level, trend and seven seasonal components that sum to 0, giving
# eight degrees of freedom.
_STATE_BASIS = np.eye(2 + PERIOD)[:, :-1]
_STATE_BASIS[-1, 2:] = -1

# Series are processed in blocks sized to fit in the CPU cache or, for long series, in memory.
_SERIES_PER_BLOCK = 160
_ERRORS_PER_BLOCK = 8_000_000


def fit(series: pd.Series) -> pd.DataFrame:
    """Return one fitted `MODEL_SCHEMA` row per array of at least `PERIOD` + 1 daily values."""
    lengths = series.map(len).sort_values()
    max_len = lengths.max()
    # The Jacobian of the errors with respect to the initial state is the same for every series, as
    # is the normal-equations matrix for a given length.
    zeros = np.zeros((max_len, 1, 1))
    jacobian, _ = _run(
        zeros, np.ones(max_len), SMOOTHING_GRID.T[:, :, None], _STATE_BASIS[:, None, :]
    )
    gram = np.cumsum(jacobian[..., :, None] * jacobian[..., None, :], axis=0)

    block_size = np.clip(
        _ERRORS_PER_BLOCK // (max_len * len(SMOOTHING_GRID)), 1, _SERIES_PER_BLOCK
    )
    blocks = (
        series[lengths.index[i : i + block_size]]
        for i in range(0, len(series), block_size)
    )
    return pd.concat(_fit_block(block, jacobian, gram) for block in blocks).loc[
        series.index
    ]


def _fit_block(
    series: pd.Series, jacobian: np.ndarray, gram: np.ndarray
) -> pd.DataFrame:
    """Fit series of similar length. Array axes are day, grid candidate, basis vector and series."""
    lengths = series.map(len).to_numpy()
    series_idx = np.arange(len(series))
    values = np.zeros((lengths.max(), len(series)))
    for i, prices in enumerate(series):
        values[: len(prices), i] = prices
    mask = np.arange(len(values))[:, None] < lengths

    # Start from the best fixed trend and seasonality (all smoothing parameters at 0). This keeps
    # the errors small, so floating-point rounding does not dominate the candidate comparison.
    rhs = jacobian[: len(values), 0].T @ ((values - values[0]) * mask)
    baseline = (
        _STATE_BASIS
        @ np.linalg.solve(gram[lengths - 1, 0], -rhs.T[..., None])[..., 0].T
    )
    baseline[0] += values[0]

    # For each candidate, solve for the offset from the baseline state that minimizes squared error.
    errors, _ = _run(
        values[:, None, :], mask, SMOOTHING_GRID.T[:, :, None], baseline[:, None, :]
    )
    grads = jacobian[: len(values)].transpose(1, 2, 0) @ errors.transpose(1, 0, 2)
    offsets = np.empty_like(grads)
    for length in np.unique(lengths):
        same_length = lengths == length
        offsets[..., same_length] = np.linalg.solve(
            gram[length - 1], -grads[..., same_length]
        )
    best = (
        np.einsum("dws,dws->ws", errors, errors) + (grads * offsets).sum(axis=1)
    ).argmin(axis=0)

    start_state = baseline + _STATE_BASIS @ offsets[best, :, series_idx].T
    errors, end_state = _run(values, mask, SMOOTHING_GRID[best].T, start_state)
    # Rotate the final seasonal components so that they start at the first forecast day.
    end_state[2:] = end_state[
        2 + (lengths + np.arange(PERIOD)[:, None]) % PERIOD, series_idx
    ]
    return pd.DataFrame(
        SMOOTHING_GRID[best], series.index, ["alpha", "beta", "gamma"]
    ).assign(
        start_state=list(start_state.T),
        end_state=list(end_state.T),
        error_std=errors.std(axis=0, ddof=1, where=mask),
    )


def _run(
    values: np.ndarray,
    mask: np.ndarray,
    smoothing_params: np.ndarray,
    start_state: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the Holt-Winters recursion and return the daily errors and the final state.

    All axes after the first are broadcast together. Where `mask` is false, the error is zero and
    the state is not updated.
    """
    alpha, beta, gamma = smoothing_params
    shape = np.broadcast_shapes(values.shape[1:], alpha.shape, start_state.shape[1:])
    state = np.array(np.broadcast_to(start_state, (2 + PERIOD, *shape)), order="C")
    level, trend, *seasonals = state
    errors = np.empty((len(values), *shape))
    trend_gain = alpha * beta
    for day, (value, active) in enumerate(zip(values, mask.astype(float))):
        seasonal = seasonals[day % PERIOD]
        level += active * trend
        error = np.multiply(value - level - seasonal, active, out=errors[day])
        level += alpha * error
        trend += trend_gain * error
        seasonal += gamma * error
    return errors, state
