"""Daily, weekly and monthly price time series.

Every function expects one pre-aggregated row per series and day, so the size of a window partition
is bounded by the number of calendar days, regardless of the number of underlying facts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfgauge.functions.dates import month_start, week_start
from shelfgauge.functions.numbers import snap_to_zero
from shelfgauge.functions.sql import literal, partition_by
from shelfgauge.operators.ranking import top_n
from shelfgauge.operators.summaries import merge

DAYS_PER_WEEK = 7

_PERIOD_STACK_EXPR = f"""stack(3,
    'daily', price_date,
    'weekly', {week_start("price_date")},
    'monthly', {month_start("price_date")}) AS (grain, period_start)"""


def roll_up_time_grains(daily: DataFrame, key: str) -> DataFrame:
    """Roll up a summary with price_date to daily, weekly and monthly grains per `key`."""
    periods = merge(
        daily.selectExpr("*", _PERIOD_STACK_EXPR), ["grain", "period_start", key]
    )
    return periods.selectExpr("grain", "period_start", key, "observations", "avg_price")


def get_top_category_series(daily: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most observed categories' series from a materialized daily category summary."""
    top_categories = top_n(
        merge(daily, ["category_name"]), limit, "observations", ["category_name"]
    )
    filtered = daily.join(top_categories, "category_name", "left_semi")
    return roll_up_time_grains(filtered, "category_name").drop("observations")


def with_moving_average(
    daily: DataFrame,
    keys: Sequence[str],
    input_col: str,
    output_col: str,
    window_size: int,
) -> DataFrame:
    """Add a centred moving average over `window_size` rows, truncated at the ends of a series."""
    if window_size < 1:
        raise ValueError("the window needs at least one row")
    frame = f"ROWS BETWEEN {window_size // 2} PRECEDING AND {(window_size - 1) // 2} FOLLOWING"
    mean = f"avg({input_col}) OVER ({partition_by(keys)} ORDER BY price_date {frame})"
    return daily.selectExpr(*keys, "price_date", input_col, f"{mean} AS {output_col}")


def gapless(daily: DataFrame, keys: Sequence[str], min_dates: int = 1) -> DataFrame:
    """Forward-fill avg_price for missing days between each series' first and last date.

    Series observed on fewer than `min_dates` dates are dropped. Each row is exploded to fill the
    gap that follows it, avoiding a join to a calendar table.
    """
    date_window = f"{partition_by(keys)} ORDER BY price_date"
    full_window = (
        f"{date_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        daily.selectExpr(
            *keys,
            "price_date",
            "avg_price",
            f"count(*) OVER ({full_window}) AS dates",
            f"coalesce(datediff(lead(price_date) OVER ({date_window}), price_date), 1) AS days_held",
        )
        .where(f"dates >= {literal(min_dates)}")
        .selectExpr("*", "explode(sequence(0, days_held - 1)) AS age")
        .selectExpr(
            *keys, "price_date + age AS price_date", "avg_price", "age > 0 AS is_filled"
        )
    )


def decompose_series(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each series of at least two weeks into trend + weekly seasonality + residual.

    Uses classical additive decomposition: the trend is the centred 7-day moving average, and the
    seasonal component is the mean detrended value for each weekday, centred on zero.
    """
    series_window = partition_by(keys)
    week_window = (
        f"{series_window} ORDER BY price_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING"
    )
    weekday_means = [
        f"avg(IF(weekday(price_date) = {day}, observed - trend, NULL)) OVER ({series_window})"
        for day in range(DAYS_PER_WEEK)
    ]
    seasonal = f"(pattern[weekday(price_date)] - aggregate(pattern, 0D, (a, b) -> a + b) / {DAYS_PER_WEEK})"
    return (
        gapless(daily, keys)
        .selectExpr(
            *keys,
            "price_date",
            "avg_price AS observed",
            f"IF(count(*) OVER ({week_window}) = {DAYS_PER_WEEK}, avg(avg_price) OVER ({week_window}), NULL) AS trend",
            f"count(*) OVER ({series_window}) AS days",
        )
        .where(f"days >= {2 * DAYS_PER_WEEK}")
        .selectExpr("*", f"array({', '.join(weekday_means)}) AS pattern")
        .selectExpr(
            *keys,
            "price_date",
            "observed",
            "trend",
            f"{snap_to_zero(seasonal)} AS seasonal",
            f"{snap_to_zero(f'observed - trend - {seasonal}')} AS residual",
        )
    )
