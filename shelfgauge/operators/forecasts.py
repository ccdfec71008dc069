"""Distributed forecasting of daily price series.

Spark averages the facts per series and day, shuffles each series to one task as an array of at
most one value per calendar day, and expands the fitted models into forecasts. Only model fitting
runs in Python.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from shelfgauge.functions.numbers import EPSILON, snap_to_zero, percent
from shelfgauge.functions.sql import exprs, literal, partition_by
from shelfgauge.operators import holt_winters
from shelfgauge.operators.holt_winters import PERIOD
from shelfgauge.operators.joins import partitioned

MODEL_COLUMNS = ("alpha", "beta", "gamma", "start_state")
BAND_COLUMNS = ("forecast_date", "days_ahead", "forecast", "lower_bound", "upper_bound")

MIN_DATES = 10

# Half-width of the error band, in standard deviations of the one-step-ahead errors.
BAND_Z_SCORE = 1.96

_FITTED_SCHEMA = f"{holt_winters.MODEL_SCHEMA}, current_avg DOUBLE"


def fit_models(
    daily: DataFrame,
    keys: Sequence[str],
    min_dates: int = MIN_DATES,
    tasks: int | None = None,
) -> DataFrame:
    """Fit a model to each series that has at least `min_dates` dates.

    `daily` must have one row per `keys` and price_date. Missing days are forward-filled. The output
    also includes last_date and current_avg, the mean of the last week. `tasks` sets the number of
    shuffle partitions and defaults to the session setting.
    """
    if min_dates <= PERIOD:
        raise ValueError("a weekly pattern and a trend need more than a week of dates")
    # Rows are already unique, so partial aggregation before the shuffle has no benefit.
    grouped = partitioned(daily, keys, tasks).groupBy(*keys)
    return (
        grouped.agg(
            *exprs(
                "max(price_date) AS last_date",
                "collect_list(unix_date(price_date)) AS days",
                "collect_list(avg_price) AS prices",
            )
        )
        .where(f"size(days) >= {literal(min_dates)}")
        .withColumn("model", pandas_udf(_fit_models, _FITTED_SCHEMA)("days", "prices"))
        .selectExpr(*keys, "last_date", "model.*")
    )


def _fit_models(days: pd.Series, prices: pd.Series) -> pd.DataFrame:
    series = pd.Series(map(_forward_fill_daily, days, prices))
    return holt_winters.fit(series).assign(
        current_avg=[ts[-PERIOD:].mean() for ts in series]
    )


def _forward_fill_daily(days: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Sort prices by day and forward-fill missing days."""
    order = days.argsort()
    return prices[order].repeat(np.diff(days[order], append=days.max() + 1))


def daily_forecasts(models: DataFrame, horizon: int) -> DataFrame:
    """Explode each model into one row per day of the `horizon` and add `BAND_COLUMNS`."""
    return models.selectExpr(
        "*", f"explode({_horizon_days_expr(horizon)}) AS days_ahead"
    ).selectExpr(
        "*",
        "last_date + days_ahead AS forecast_date",
        f"{_forecast_expr('days_ahead')} AS forecast",
        f"forecast - {literal(BAND_Z_SCORE)} * error_std AS lower_bound",
        f"forecast + {literal(BAND_Z_SCORE)} * error_std AS upper_bound",
    )


def summarize_forecasts(
    models: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Return one row per model comparing its `horizon`-day forecast with the current average."""
    path_expr = f"transform({_horizon_days_expr(horizon)}, ahead -> {_forecast_expr('ahead')}) AS path"
    return models.selectExpr("*", path_expr).selectExpr(
        *keys,
        "last_date",
        "current_avg",
        f"{_array_mean_expr('path')} AS forecast_avg",
        "array_min(path) AS forecast_min",
        "array_max(path) AS forecast_max",
        f"{snap_to_zero(percent('forecast_avg - current_avg', 'current_avg'))} AS change_pct",
        *MODEL_COLUMNS,
    )


def item_forecasts(daily_prices: DataFrame, horizon: int) -> DataFrame:
    """Return daily forecasts for each item and store with prices on at least 14 dates."""
    keys = ("item_name", "store_name")
    forecasts = daily_forecasts(
        fit_models(daily_prices, keys, min_dates=2 * PERIOD), horizon
    )
    return forecasts.selectExpr(
        *keys, "forecast_date", "days_ahead", "current_avg", "forecast", *MODEL_COLUMNS
    )


def backtest(daily: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Backtest each series of a materialized daily summary, holding out its last `horizon` days.

    Errors are mean absolute errors (MAE) over the held-out days that have prices. naive_error is
    the MAE of a baseline that always predicts the mean of the last training week.
    """
    cutoff = f"max(price_date) OVER ({partition_by(keys)}) - {literal(horizon)}"
    split = daily.selectExpr(
        *keys, "price_date", "avg_price", f"price_date > {cutoff} AS held_out"
    )
    models = fit_models(split.where("NOT held_out"), keys)
    abs_error = (
        f"abs(avg_price - ({_forecast_expr('datediff(price_date, last_date)')}))"
    )
    in_band_count = (
        f"count_if({abs_error} <= {literal(BAND_Z_SCORE)} * error_std + {EPSILON})"
    )
    return (
        split.where("held_out")
        .join(models, list(keys))
        .groupBy(*keys)
        .agg(
            *exprs(
                "count(*) AS days_tested",
                f"avg({abs_error}) AS forecast_error",
                "avg(abs(avg_price - current_avg)) AS naive_error",
                f"{percent(in_band_count, 'count(*)')} AS within_band_pct",
            )
        )
    )


def _horizon_days_expr(horizon: int) -> str:
    if horizon < 1:
        raise ValueError("the horizon must be at least one day")
    return f"sequence(1, {literal(horizon)})"


def _forecast_expr(steps: str) -> str:
    return f"end_state[0] + {steps} * end_state[1] + end_state[2 + pmod({steps} - 1, {PERIOD})]"


def _array_mean_expr(column: str) -> str:
    return f"aggregate({column}, 0D, (total, value) -> total + value) / size({column})"
