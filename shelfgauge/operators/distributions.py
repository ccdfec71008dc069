"""Exact quantiles and histograms for groups of any size."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from shelfgauge.functions.sql import exprs, literal, partition_by
from shelfgauge.operators.joins import can_broadcast
from shelfgauge.operators.summaries import counts_to_summary, merge

QUARTILES = {"p25": 0.25, "median_price": 0.5, "p75": 0.75}

# Log-scale bucket index that increases by one for roughly every 0.1% increase in price.
_PRICE_BUCKET_EXPR = "signum(price) * floor(log1p(abs(price)) * 1000)"


def describe(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    *,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Summarise price counts by `keys`, with exact, linearly interpolated quantiles.

    Spark's `percentile` holds all distinct values of a group in the memory of one task, so it is
    used only if the counts are small enough to broadcast. Otherwise each group is ranked in narrow
    price buckets distributed across the cluster. `counts` must be a materialised table, or a subset
    of the materialised table `bound`, which is then used for the size check.
    """
    if can_broadcast(counts if bound is None else bound):
        levels = f"array({', '.join(map(literal, quantiles.values()))})"
        quantile_exprs = [
            f"percentile(price, {levels}, observations)[{index}] AS {name}"
            for index, name in enumerate(quantiles)
        ]
    else:
        counts = _with_cumulative_counts(counts, keys)
        quantile_exprs = [
            f"{_quantile_expr(level)} AS {name}" for name, level in quantiles.items()
        ]
    return merge(counts_to_summary(counts), keys, *quantile_exprs)


def prices_at(counts: DataFrame, ranks: np.ndarray) -> np.ndarray:
    """Return the prices at zero-based `ranks` among all observations in materialised `counts`.

    If `counts` is too large to broadcast, only rows that cover a requested rank are collected.
    """
    if can_broadcast(counts):
        rows = counts.toArrow().sort_by("price")
        cumulative_counts = np.cumsum(rows["observations"].to_numpy())
    else:
        target_ranks = np.unique(ranks)

        @pandas_udf("boolean")
        def contains_rank(start: pd.Series, end: pd.Series) -> pd.Series:
            return pd.Series(
                target_ranks.searchsorted(start) < target_ranks.searchsorted(end)
            )

        ranked = _with_cumulative_counts(counts, []).selectExpr(
            "*", "cheaper + observations AS reached"
        )
        rows = ranked.where(contains_rank("cheaper", "reached")).select(
            "price", "reached"
        )
        rows = rows.toArrow().sort_by("reached")
        cumulative_counts = rows["reached"].to_numpy()
    return rows["price"].to_numpy()[cumulative_counts.searchsorted(ranks, side="right")]


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `group_size` and `cheaper`, the group's count of preceding observations by price."""
    fields = ", ".join([*keys, f"{_PRICE_BUCKET_EXPR} AS slice_no"])
    bucketed_df = counts.selectExpr("*", f"struct({fields}) AS slice")
    partition_clause = partition_by(f"slice.{key}" for key in keys)
    bucket_sizes = bucketed_df.groupBy("slice").agg(*exprs("sum(observations) AS size"))
    bucket_offsets = bucket_sizes.selectExpr(
        "slice",
        f"sum(size) OVER ({partition_clause} ORDER BY slice.slice_no) - size AS slice_start",
        f"sum(size) OVER ({partition_clause}) AS group_size",
    )
    running_total = "sum(observations) OVER (PARTITION BY slice ORDER BY price ROWS UNBOUNDED PRECEDING)"
    return bucketed_df.join(bucket_offsets, "slice").selectExpr(
        "*", f"slice_start + {running_total} - observations AS cheaper"
    )


def _quantile_expr(level: float) -> str:
    position = f"{literal(level)} * (group_size - 1)"
    lower = f"max(IF(cheaper <= floor({position}), price, NULL))"
    upper = f"max(IF(cheaper <= ceil({position}), price, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def store_profile(counts: DataFrame) -> DataFrame:
    """Summarise materialised price counts per store, plus an overall row with a null store_name."""
    rollup_df = counts.selectExpr(
        "explode(array(store_name, NULL)) AS store_name", "price", "observations"
    )
    return describe(rollup_df, ["store_name"]).selectExpr(
        "store_name",
        "observations",
        "avg_price",
        "std_price",
        "min_price",
        *QUARTILES,
        "max_price",
        "p75 - p25 AS iqr",
    )


def histogram(counts: DataFrame, bins: int) -> DataFrame:
    """Group materialised price counts into equal-width bins; the last includes its upper edge."""
    bin_counts = counts.sparkSession.sql(
        """
        SELECT low, high,
               int(least(floor(coalesce(try_divide(:bins * (price - low), high - low), 0)) + 1,
                         :bins)) AS bin_no,
               sum(observations) AS observations
        FROM (SELECT *, (SELECT min(price) FROM {counts}) AS low,
                        (SELECT max(price) FROM {counts}) AS high
              FROM {counts})
        GROUP BY ALL
        """,
        args={"bins": bins},
        counts=counts,
    )
    return with_empty_bins(bin_counts, [], bins, "observations")


def with_empty_bins(
    bin_counts: DataFrame, keys: Sequence[str], bins: int, count_col: str
) -> DataFrame:
    """Fill in missing bins with zero counts and add the edges of every bin.

    `bin_counts` holds the non-empty bins, with columns `keys`, low, high, bin_no and `count_col`.
    """
    return (
        bin_counts.groupBy(*keys, "low", "high")
        .agg(
            *exprs(
                f"map_from_entries(collect_list(struct(bin_no, {count_col}))) AS by_bin"
            )
        )
        .selectExpr("*", f"explode(sequence(1, {literal(bins)})) AS bin_no")
        .selectExpr(
            *keys,
            "bin_no",
            f"{bin_edge('bin_no - 1', bins)} AS lower_edge",
            f"{bin_edge('bin_no', bins)} AS upper_edge",
            f"coalesce(by_bin[bin_no], 0) AS {count_col}",
        )
    )


def bin_edge(index: str, bins: int) -> str:
    """Return SQL for edge `index` of `bins` equal-width bins between columns `low` and `high`."""
    return f"low + (high - low) * ({index}) / {literal(bins)}"
