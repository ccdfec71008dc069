"""Mergeable price summaries that can be rolled up to a coarser grain.

A summary has its grouping keys and the columns observations, total_price, avg_price, std_price,
min_price and max_price. Facts are summarised once, with map-side partial aggregation; reports then
query the summary. Catalyst prunes the measures that a report does not select.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfgauge.functions.sql import exprs
from shelfgauge.sources.scratch import materialize

PRICE_STAT_COLUMNS = ("observations", "avg_price", "min_price", "max_price")

_MEASURE_EXPRS = (
    "count(*) AS observations",
    "sum(price) AS total_price",
    "sum(price) / count(*) AS avg_price",
    "IF(count(*) > 1 AND min(price) = max(price), 0D, stddev_samp(price)) AS std_price",
    "min(price) AS min_price",
    "max(price) AS max_price",
)


def summarise(df: DataFrame, keys: Sequence[str], *extra: str) -> DataFrame:
    """Aggregate `price` by `keys` into a summary, including any `extra` aggregates."""
    return df.groupBy(*keys).agg(*exprs(*_MEASURE_EXPRS, *extra))


def stored_summaries(
    df: DataFrame, *grains: Sequence[str], extra: Sequence[str] = ()
) -> list[DataFrame]:
    """Materialise one summary per grain (a list of grouping keys) in a single pass over `df`."""
    if len(grains) == 1:
        return [materialize(summarise(df, grains[0], *extra), "summary")]
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    measures = exprs("grouping_id() AS grain", *_MEASURE_EXPRS, *extra)
    aggregated = df.groupingSets(grains, *keys).agg(*measures)
    materialised = materialize(aggregated, "summaries")
    summaries = []
    for grain in grains:
        excluded_keys = [key for key in keys if key not in grain]
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key in excluded_keys
        )
        summaries.append(
            materialised.where(f"grain = {grouping_id}").drop("grain", *excluded_keys)
        )
    return summaries


def merge(summary: DataFrame, keys: Sequence[str], *extra: str) -> DataFrame:
    """Roll a summary up to `keys`, equivalent to aggregating the underlying facts by them."""
    measures = (
        f"{expression} AS {name}" for name, expression in merge_measure_exprs().items()
    )
    return summary.groupBy(*keys).agg(*exprs(*measures, *extra))


def merge_measure_exprs(condition: str | None = None) -> dict[str, str]:
    """Return the SQL aggregates that merge summary rows, optionally filtered by `condition`."""
    filter_clause = f" FILTER (WHERE {condition})" if condition else ""
    count_expr = f"sum(observations){filter_clause}"
    min_expr = f"min(min_price){filter_clause}"
    max_expr = f"max(max_price){filter_clause}"
    mean_expr = f"(sum(total_price){filter_clause} / {count_expr})"
    ss_within = (
        f"sum((observations - 1) * coalesce(std_price * std_price, 0D)){filter_clause}"
    )
    # Between-group sum of squares, sum(n * (group mean - mean)^2), in one pass. Spark's covariance
    # uses running means, which avoids the catastrophic cancellation of subtracting sums of squares.
    ss_between = f"""count(*){filter_clause} * (covar_pop(total_price, avg_price){filter_clause}
        - {mean_expr} * covar_pop(observations, avg_price){filter_clause})"""
    return {
        "observations": f"coalesce({count_expr}, 0)",
        "total_price": f"sum(total_price){filter_clause}",
        "avg_price": f"IF({min_expr} = {max_expr}, {min_expr}, {mean_expr})",
        "std_price": f"""CASE WHEN {count_expr} < 2 THEN NULL WHEN {min_expr} = {max_expr} THEN 0D
            ELSE sqrt(({ss_within} + greatest({ss_between}, 0D)) / ({count_expr} - 1)) END""",
        "min_price": min_expr,
        "max_price": max_expr,
    }


def count_by_price(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each price per `keys`, preserving the full distribution."""
    return df.groupBy(*keys, "price").agg(*exprs("count(*) AS observations"))


def counts_to_summary(price_counts: DataFrame) -> DataFrame:
    """Convert price counts to a summary with one row per distinct price."""
    return price_counts.selectExpr(
        "*",
        "observations * price AS total_price",
        "price AS avg_price",
        "0D AS std_price",
        "price AS min_price",
        "price AS max_price",
    )
