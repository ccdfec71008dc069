"""Tests that compare merged summaries, exact quantiles and smoothing with NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from shelfgauge.operators import series
from shelfgauge.operators.distributions import describe, histogram
from shelfgauge.operators.ranking import with_rank
from shelfgauge.operators.summaries import (
    merge,
    count_by_price,
    stored_summaries,
    summarise,
)
from shelfgauge.sources.scratch import materialize
from tests.helpers import assert_same_rows, physical_plan, to_records, to_sorted_tuples
from tests.samples import sample_date

random = np.random.default_rng(1)
SAMPLE_GROUPS = {
    "single": [5.0],
    "pair": [1.0, 2.0],
    "constant": [0.1] * 50,
    "nearly constant": [1e6] * 999 + [1e6 + 0.01],
    "one slice": list(100 + random.random(300) / 1e4),
    "both signs": list(random.normal(0, 50, 500).round(1)),
    None: list(random.lognormal(5, 3, 2_000)) + [180.0] * 1_000,
}


@pytest.fixture(scope="module")
def prices(spark):
    rows = [
        (name, int(i**0.5) % 9, float(price))
        for name, values in SAMPLE_GROUPS.items()
        for i, price in enumerate(values)
    ]
    return spark.createDataFrame(rows, "name STRING, part INT, price DOUBLE")


def expected_summary(name):
    values = np.array(SAMPLE_GROUPS[name])
    return {
        "name": name,
        "observations": len(values),
        "total_price": values.sum(),
        "avg_price": values.mean(),
        "std_price": values.std(ddof=1) if len(values) > 1 else None,
        "min_price": values.min(),
        "max_price": values.max(),
    }


def test_merged_summaries_match_direct_aggregation(prices):
    merged = to_records(merge(summarise(prices, ["name", "part"]), ["name"]))
    assert_same_rows(merged, map(expected_summary, SAMPLE_GROUPS))
    assert ("constant", 0.1, 0.0) in to_sorted_tuples(
        merged, "name", "avg_price", "std_price"
    )


def test_stored_summaries_aggregate_multiple_grains_and_preserve_null_keys(prices):
    by_name, by_part = stored_summaries(prices, ["name"], ["part"])
    assert_same_rows(by_name, map(expected_summary, SAMPLE_GROUPS))
    assert_same_rows(by_part, summarise(prices, ["part"]))


@pytest.mark.parametrize("in_slices", [False, True])
def test_quantiles_are_exact(prices, request, in_slices):
    if in_slices:
        request.getfixturevalue("as_if_huge")
    quantiles = {
        "lowest": 0.0,
        "third": 0.33,
        "median": 0.5,
        "p75": 0.75,
        "highest": 1.0,
    }
    expected = [
        expected_summary(name)
        | {key: np.quantile(values, q) for key, q in quantiles.items()}
        for name, values in SAMPLE_GROUPS.items()
    ]
    result = describe(
        materialize(count_by_price(prices, ["name"]), "counts"), ["name"], quantiles
    )
    assert ("percentile" not in physical_plan(result)) == in_slices
    assert_same_rows(result, expected)


def test_histogram_assigns_constant_prices_to_first_bin(prices):
    bins = histogram(count_by_price(prices.where("name = 'constant'")), 3)
    assert to_sorted_tuples(bins, "bin_no", "observations") == [(1, 50), (2, 0), (3, 0)]


@pytest.mark.parametrize("window", [1, 2, 4, 7, 14])
def test_moving_average_matches_pandas_centred_rolling_mean(spark, window):
    values = [float(value) for value in random.integers(50, 90, 12)]
    rows = [(sample_date(i**2), value) for i, value in enumerate(values)]
    daily = spark.createDataFrame(rows, "price_date DATE, cost DOUBLE")
    actual = to_sorted_tuples(
        series.with_moving_average(daily, [], "cost", "smooth", window),
        "price_date",
        "smooth",
    )
    expected = pd.Series(values).rolling(window, center=True, min_periods=1).mean()
    assert [value for _, value in actual] == pytest.approx(list(expected))


def test_ranks_are_consecutive_across_partitions(spark, settings):
    df = spark.range(5_000, numPartitions=3).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 97) AS key"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = with_rank(df, desc("key"), "id")
    expected = sorted(df.collect(), key=lambda row: (-row.key, row.id))
    assert sorted((row["rank"], row.id) for row in ranked.collect()) == [
        (rank, row.id) for rank, row in enumerate(expected)
    ]
    assert with_rank(df.where("false"), "id").isEmpty()
