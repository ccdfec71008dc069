"""Test forecasting, clustering, anomaly detection and sketches against brute-force references."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from shelfgauge import plain_sql
from shelfgauge.operators import holt_winters, isolation, kmeans, segments
from shelfgauge.plans import models, stores
from shelfgauge.sources.snapshots import Snapshot
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    plans_for_huge_tables,
    to_records,
    run_sql,
    to_sorted_tuples,
)
from tests.samples import sample_date, write_prices

WEEKLY_SEASONALITY = np.array([0, 3, -2, 5, 1, -4, -3.0])


def load_daily_series(
    location, keys: str, source: str, min_dates: int
) -> dict[tuple, pd.Series]:
    sql = f"SELECT {keys}, price_date, avg(price) AS price FROM {source} GROUP BY ALL"
    daily_means = run_sql(location, sql, source).to_pandas(date_as_object=False)
    return {
        key: rows.set_index("price_date").price.sort_index().asfreq("D", method="ffill")
        for key, rows in daily_means.groupby(keys.split(", "))
        if len(rows) >= min_dates
    }


def group_by_series(forecasts, *keys: str) -> dict[tuple, list[dict]]:
    grouped = defaultdict(list)
    for row in sorted(to_records(forecasts), key=lambda row: row.get("days_ahead", 0)):
        grouped[tuple(row[key] for key in keys)].append(row)
    return grouped


def replay_and_validate_model(
    model: dict, series: pd.Series, horizon: int
) -> tuple[np.ndarray, list[float]]:
    """Replay a fitted model on its series, validate the fit, and return residuals and forecasts."""
    smoothing_params = [model[name] for name in ("alpha", "beta", "gamma")]
    values = series.tolist()
    residuals, predictions = brute_force.holt_winters(
        values, *smoothing_params, model["start_state"], horizon
    )
    assert all(0 <= param <= 1 for param in smoothing_params)
    assert (
        np.square(residuals).sum()
        <= 1.01 * brute_force.min_level_only_error(values) + 1e-6
    )
    return residuals, predictions


def assert_forecasts_with_intervals(
    rows: list[dict], series: pd.Series, residuals, predictions
) -> None:
    margin = 1.96 * residuals.std(ddof=1)
    assert len(rows) == len(predictions)
    for days_ahead, (row, value) in enumerate(zip(rows, predictions), 1):
        assert row["days_ahead"] == days_ahead
        assert row["forecast_date"] == series.index[-1].date() + timedelta(days_ahead)
        actual = (row["lower_bound"], row["forecast"], row["upper_bound"])
        assert actual == pytest.approx(
            (value - margin, value, value + margin), rel=1e-8, abs=1e-7
        )


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"], indirect=True)
def test_product_forecasts_continue_well_fitted_models(spark, tables):
    series = load_daily_series(tables, "product_name", "shelf", 10)
    forecasts = group_by_series(
        models.product_price_forecast(spark, tables), "product_name"
    )
    assert series and set(forecasts) == set(series)
    for key, rows in forecasts.items():
        assert_forecasts_with_intervals(
            rows, series[key], *replay_and_validate_model(rows[0], series[key], 30)
        )


def test_product_forecasts_with_large_catalogue(spark, tables):
    with plans_for_huge_tables(spark, always_broadcast_bytes=0):
        test_product_forecasts_continue_well_fitted_models(spark, tables)


def test_category_outlooks_aggregate_daily_forecasts(spark, tables, output):
    series = load_daily_series(tables, "category_name", "shelf", 10)
    outlooks = group_by_series(
        models.category_price_outlook(spark, tables, output=output), "category_name"
    )
    daily_forecasts = group_by_series(
        Snapshot.latest(spark, output).read("daily_forecasts"), "category_name"
    )
    assert series and set(outlooks) == set(series)
    for key, (row,) in outlooks.items():
        residuals, predictions = replay_and_validate_model(row, series[key], 30)
        current_avg = series[key].tail(7).mean()
        forecast_avg = np.mean(predictions)
        columns = (
            "current_avg",
            "forecast_avg",
            "forecast_min",
            "forecast_max",
            "change_pct",
        )
        expected = (
            current_avg,
            forecast_avg,
            min(predictions),
            max(predictions),
            100 * (forecast_avg - current_avg) / current_avg,
        )
        assert [row[name] for name in columns] == pytest.approx(expected, abs=1e-7)
        assert row["last_date"] == series[key].index[-1].date()
        assert_forecasts_with_intervals(
            daily_forecasts[key], series[key], residuals, predictions
        )


def test_product_outlooks_aggregate_daily_forecasts(spark, small_tables, caplog):
    series = load_daily_series(small_tables, "product_name", "shelf", 10)
    outlooks = group_by_series(
        models.product_price_outlook(spark, small_tables), "product_name"
    )
    assert set(outlooks) == set(series)
    for key, (row,) in outlooks.items():
        _, predictions = replay_and_validate_model(row, series[key], 30)
        metrics = [
            row[name] for name in ("current_avg", "forecast_avg", "forecast_max")
        ]
        assert metrics == pytest.approx(
            [series[key].tail(7).mean(), np.mean(predictions), max(predictions)]
        )
    (filtered_row,) = to_records(
        models.product_price_outlook(spark, small_tables, product=key[0])
    )
    assert filtered_row == {name: pytest.approx(value) for name, value in row.items()}
    assert models.product_price_outlook(spark, small_tables, product="?").isEmpty()
    assert "too few dates" in caplog.text


def test_basket_items_are_forecast_per_store(spark, tables):
    series = load_daily_series(tables, "item_name, store_name", "basket_brands", 14)
    forecasts = group_by_series(
        models.item_store_forecast(spark, tables), "item_name", "store_name"
    )
    assert series and set(forecasts) == set(series)
    for key, rows in forecasts.items():
        assert [row["forecast"] for row in rows] == pytest.approx(
            replay_and_validate_model(rows[0], series[key], 14)[1]
        )
        assert rows[0]["current_avg"] == pytest.approx(series[key].tail(7).mean())


def test_forecast_is_exact_for_noiseless_series_and_skips_short_series(spark, tmp_path):
    true_prices = [100 + 0.5 * day + WEEKLY_SEASONALITY[day % 7] for day in range(50)]
    prices = [
        (day, "StoreA", "Pattern", price) for day, price in enumerate(true_prices[:40])
    ]
    prices += [(3 * i, "StoreA", "Flat", 80) for i in range(10)]
    prices += [(3 * i, "StoreA", "Short", 80) for i in range(9)]
    forecast_df = models.product_price_forecast(
        spark, write_prices(tmp_path, prices), horizon=10
    )
    expected = [
        ("Pattern", sample_date(day), true_prices[day]) for day in range(40, 50)
    ]
    expected += [("Flat", sample_date(day), 80.0) for day in range(28, 38)]
    columns = ("product_name", "forecast_date", "upper_bound")
    assert_same_rows(
        forecast_df.select(*columns), [dict(zip(columns, row)) for row in expected]
    )


def test_backtest_scores_only_holdout_days(spark, tmp_path):
    days = [day for day in range(42) if day not in (27, 30)]
    prices = [(day, "S", "A", 100 + 2 * day, "Rising") for day in days]
    prices += [(day, "S", "B", 100 if day < 28 else 130, "Jumping") for day in days]
    prices += [(day, "S", "C", 100, "Young") for day in days[-20:]]
    scores = models.category_forecast_backtest(spark, write_prices(tmp_path, prices))
    baseline_error = 2 * (np.mean([day for day in days if day >= 28]) - 23)
    expected = [
        ("Jumping", 13, 30.0, 30.0, 0.0),
        ("Rising", 13, 0.0, baseline_error, 100.0),
    ]
    assert_same_rows(scores, [dict(zip(scores.columns, row)) for row in expected])


def test_fit_adapts_to_changing_trend_and_seasonality():
    days = np.arange(1_500)
    varying_trend = 500 + 300 * np.sin(days / 40)
    varying_seasonality = 500 + 10 * WEEKLY_SEASONALITY[days % 7] * np.where(
        days < 700, 1, -1
    )
    fitted = holt_winters.fit(pd.Series([varying_trend, varying_seasonality])).to_dict(
        "records"
    )
    assert fitted[0]["beta"] > 0 and fitted[1]["gamma"] > 0
    for model, values in zip(fitted, (varying_trend, varying_seasonality)):
        residuals, _ = replay_and_validate_model(model, pd.Series(values), 0)
        assert residuals.std(ddof=1) == pytest.approx(model["error_std"])


def test_fit_handles_steep_low_noise_series_of_mixed_lengths():
    noise = np.random.default_rng(0).normal(scale=0.01, size=700)
    series = [
        1e8 + 3.3e6 * np.arange(days) + noise[:days] for days in (700, 11, 119, 30, 10)
    ]
    for model, values in zip(
        holt_winters.fit(pd.Series(series)).to_dict("records"), series
    ):
        replay_and_validate_model(model, pd.Series(values), 0)


def test_smoothing_grid_keeps_residuals_bounded():
    initial_state = [1.0, 0.0, *WEEKLY_SEASONALITY]
    for smoothing_params in holt_winters.SMOOTHING_GRID:
        assert (
            np.abs(
                brute_force.holt_winters(
                    [0.0] * 4_000, *smoothing_params, initial_state
                )[0]
            ).max()
            < 20
        )


def assert_near_optimal_clustering(members: pd.DataFrame, num_clusters: int) -> None:
    features = members[list(segments.FEATURES)].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = members.cluster_no.to_numpy()
    assert set(labels) == set(range(num_clusters))
    centroids = [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    distances = brute_force.squared_distances(points, centroids)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert assigned_distances.sum() <= 1.05 * brute_force.best_k_means_cost(
        points, num_clusters
    )


@pytest.mark.parametrize("clusters", [2, 4, 8])
def test_segment_cost_is_close_to_kmeans_with_restarts(spark, tables, clusters):
    members = models.product_segments(spark, tables, clusters=clusters).toArrow()
    features = members.drop_columns("cluster_no")
    expected = run_sql(tables, plain_sql.build_statement("product_price_features"))
    assert_same_rows(features, expected.select(features.column_names))
    assert_near_optimal_clustering(members.to_pandas(), clusters)


def test_segments_converge_across_multiple_partitions(
    spark, medium_tables, monkeypatch
):
    monkeypatch.setattr(kmeans, "ROWS_PER_PART", 150)
    assert_near_optimal_clustering(
        models.product_segments(spark, medium_tables).toArrow().to_pandas(), 4
    )


def test_segments_raise_when_kmeans_does_not_converge(spark, small_tables, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    with pytest.raises(kmeans.NotConvergedError):
        models.product_segments(spark, small_tables)


def test_segment_members_ranks_all_products_by_descending_price(spark, awkward_tables):
    features, clusters, profiles, members = (
        query(spark, awkward_tables).toArrow().to_pandas()
        for query in (
            models.product_price_features,
            models.product_segments,
            models.segment_profiles,
            models.segment_members,
        )
    )
    expected = features.merge(clusters[["product_name", "cluster_no"]]).merge(profiles)
    expected["order"] = -expected.price_mean.round(6)
    expected = expected.sort_values(["order", "product_name"])
    expected["rank_no"] = expected.groupby("cluster_no").cumcount() + 1
    assert_same_rows(
        members.to_dict("records"), expected[members.columns].to_dict("records")
    )
    filtered_df = models.segment_members(spark, awkward_tables, cluster=2)
    assert_same_rows(filtered_df, members[members.cluster_no == 2].to_dict("records"))


@pytest.mark.parametrize(
    "prices", [[5], [5, 5, 5], [5, 5, 9, 70], [100, 100.001, 100.002, 100.002, 5_000]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, tmp_path, prices):
    location = write_prices(
        tmp_path, [(0, "S", f"P{i}", price) for i, price in enumerate(prices)]
    )
    assignments = set(
        to_sorted_tuples(
            models.product_segments(spark, location), "price_mean", "cluster_no"
        )
    )
    assert sorted(cluster for _, cluster in assignments) == list(
        range(len(set(prices)))
    )


def test_profiles_and_top_products_match_segment_members(spark, tables):
    members = models.product_segments(spark, tables).toArrow().to_pandas()
    budget_cutoff, mid_range_cutoff = members.price_mean.quantile([0.33, 0.67])
    expected = []
    for cluster_no, rows in members.groupby("cluster_no"):
        means = dict(
            zip(
                ("avg_price", "avg_std", "avg_range", "avg_cv"),
                rows.iloc[:, 1:5].mean(),
            )
        )
        price = means["avg_price"]
        tier = (
            "Budget"
            if price < budget_cutoff
            else "Mid-Range" if price < mid_range_cutoff else "Premium"
        )
        label = f"{tier} - {'Stable' if means['avg_cv'] < 0.2 else 'Volatile'}"
        expected.append(
            {"cluster_no": cluster_no, "products": len(rows), **means, "segment": label}
        )
    assert_same_rows(models.segment_profiles(spark, tables), expected)

    top_products_df = models.segment_top_products(spark, tables, count=1).select(
        "cluster_no", "price_mean"
    )
    max_prices = members.groupby("cluster_no", as_index=False).price_mean.max()
    assert_same_rows(top_products_df, max_prices.to_dict("records"))


def test_isolation_scores_match_reference_forest(spark, tables):
    scored = models.isolation_forest_anomalies(spark, tables).toArrow()
    expected = run_sql(tables, "SELECT price_id, price FROM shelf", "shelf")
    assert_same_rows(scored.select(["price_id", "price"]), expected)

    rows = scored.to_pandas()
    per_price = rows.drop_duplicates(["price", "anomaly_score"])
    assert per_price.price.is_unique
    reference_scores = brute_force.isolation_scores(
        rows.price.to_numpy(), per_price.price.to_numpy(), 600
    )
    assert np.abs(per_price.anomaly_score - reference_scores).max() < 0.05
    assert (
        rows.is_anomaly == (rows.anomaly_score > rows.anomaly_score.quantile(0.95))
    ).all()
    assert 0 < rows.is_anomaly.mean() <= 0.0501


def test_each_tree_samples_from_all_fact_rows(spark, monkeypatch):
    sampled_ranks = []
    monkeypatch.setattr(
        isolation,
        "prices_at",
        lambda _, ranks: sampled_ranks.append(ranks) or 1.0 * ranks,
    )
    counts = spark.sql("SELECT 5D AS price, 10000000000 AS observations")
    isolation.IsolationForest.grow(counts, 0.05, 1)
    assert (
        sampled_ranks[0].shape == (100, 256) and len(np.unique(sampled_ranks)) > 25_590
    )


def test_isolation_report_matches_flagged_rows(spark, tables, output):
    flagged = (
        models.isolation_forest_anomalies(spark, tables).where("is_anomaly").toArrow()
    )
    rows = run_sql(tables, "FROM shelf", "shelf").to_pandas()
    prices_by_product = rows.groupby("product_name").price
    rows["avg_price"] = prices_by_product.transform("mean")
    rows["z_score"] = (rows.price - rows.avg_price) / prices_by_product.transform("std")
    rows.loc[prices_by_product.transform("nunique") == 1, "z_score"] = 0.0
    rows = rows[rows.price_id.isin(flagged["price_id"].to_numpy())].copy()
    for dimension in ("category", "store"):
        rows[f"{dimension}_anomalies"] = rows.groupby(
            f"{dimension}_name"
        ).price.transform("size")
    sorted_anomalies = rows.assign(order=-rows.z_score.abs().round(6)).sort_values(
        ["order", "price_id"]
    )

    report = models.isolation_anomaly_report(spark, tables, output=output)
    assert_same_rows(
        report.drop("top_rank"), rows[report.columns[:-1]].to_dict("records")
    )
    ranked = sorted(report.select("top_rank", "price_id").dropna().collect())
    assert ranked == list(enumerate(sorted_anomalies.price_id[:20], 1)) != []
    by_store = Snapshot.latest(spark, output).read("by_store")
    assert dict(by_store.collect()) == rows.store_name.value_counts().to_dict()


@pytest.mark.parametrize(
    ("prices", "flagged"),
    [([], []), ([7], []), ([7] * 30, []), ([*range(50, 69), 9_000], [9_000])],
)
def test_isolation_forest_handles_small_or_constant_input(
    spark, tmp_path, prices, flagged
):
    location = write_prices(tmp_path, [(0, "S", "P", price) for price in prices])
    rows = to_records(models.isolation_forest_anomalies(spark, location))
    assert len(rows) == len(prices) and all(
        0 < row["anomaly_score"] < 1 for row in rows
    )
    assert [row["price"] for row in rows if row["is_anomaly"]] == flagged


@pytest.mark.parametrize(
    "model", [models.product_segments, models.isolation_forest_anomalies]
)
def test_models_are_independent_of_partitioning(
    spark, medium_tables, settings, request, model
):
    expected = to_records(model(spark, medium_tables))
    request.getfixturevalue("as_if_huge")
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    ):
        assert_same_rows(model(spark, medium_tables), expected)


@pytest.mark.parametrize(
    "model",
    [
        models.segment_profiles,
        models.segment_members,
        models.isolation_anomaly_report,
        models.product_price_forecast,
        models.product_price_outlook,
        models.category_price_outlook,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_tables, model):
    assert model(spark, empty_tables).isEmpty()


def test_approx_quartiles_are_within_rank_error_bound(spark, tables):
    sql = """
        SELECT category_name, store_name, list(price ORDER BY price) AS prices
        FROM shelf GROUP BY ALL"""
    groups = to_sorted_tuples(
        run_sql(tables, sql, "shelf"), "category_name", "store_name", "prices"
    )
    actual = group_by_series(
        stores.approx_price_quartiles(spark, tables), "category_name", "store_name"
    )
    assert len(actual) == len(groups)
    for category, store, prices in groups:
        (row,), size = actual[category, store], len(prices)
        assert (row["observations"], row["min_price"], row["max_price"]) == (
            size,
            prices[0],
            prices[-1],
        )
        for name, quantile in (("p25", 0.25), ("median_price", 0.5), ("p75", 0.75)):
            ranks = np.flatnonzero(np.array(prices) == row[name]) + 1
            assert np.abs(ranks - quantile * size).min() <= 0.001 * size + 1


def test_approx_distinct_product_counts_are_within_five_percent(spark, tables):
    sql = """
        SELECT store_name, month_start, count(*) AS facts, count(DISTINCT product_name) AS products
        FROM (SELECT *, date_trunc('month', price_date)::DATE AS month_start FROM observed)
        GROUP BY store_name, ROLLUP (month_start)"""
    expected = group_by_series(
        run_sql(tables, sql, "observed"), "store_name", "month_start"
    )
    actual = group_by_series(
        stores.approx_distinct_products(spark, tables), "store_name", "month_start"
    )
    assert set(actual) == set(expected)
    for key, (expected_row,) in expected.items():
        assert actual[key][0]["observations"] == expected_row["facts"]
        assert actual[key][0]["approx_products"] == pytest.approx(
            expected_row["products"], rel=0.05
        )
