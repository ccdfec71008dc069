"""Tests for statistical significance calculations and the studies that use them."""

import math

import pytest

from shelfgauge import plain_sql
from shelfgauge.operators.significance import StorePair
from shelfgauge.plans import baskets, brands, models, stores, studies
from shelfgauge.sources.snapshots import Snapshot
from tests import brute_force
from tests.helpers import (
    assert_matches_plain_sql,
    assert_same_rows,
    to_records,
    run_sql,
    to_sorted_tuples,
)
from tests.samples import write_prices


def get_two_sample_stats(location, value_col: str, statement: str) -> dict:
    aggregates = ", ".join(
        f"{function}({value_col}) FILTER (store_name = 'Store{side.upper()}') AS {name}_{side}"
        for name, function in (
            ("n", "count"),
            ("mean", "avg"),
            ("variance", "var_samp"),
        )
        for side in "ab"
    )
    return to_records(
        run_sql(location, f"SELECT {aggregates} FROM {statement}", statement)
    )[0]


def compute_brand_comparison(location, statement: str) -> list[dict]:
    means = to_records(run_sql(location, plain_sql.build_statement(statement)))
    return [brute_force.with_significance(row) for row in means]


def test_store_prices_are_compared_with_student_and_welch_t_tests(spark, tables):
    stats = get_two_sample_stats(tables, "price", "shelf")
    expected = []
    for name in ("student", "welch"):
        t_test = brute_force.t_test(stats, pooled=name == "student")
        counts_and_means = {
            key: stats[key] for key in ("n_a", "n_b", "mean_a", "mean_b")
        }
        expected.append(
            {"test_name": name}
            | counts_and_means
            | t_test
            | {"significant": t_test["p_value"] < 0.05}
        )
    assert_same_rows(stores.store_price_ttest(spark, tables), expected)


@pytest.mark.parametrize(
    ("a", "b"), [([], [1, 2]), ([1], [1, 2]), ([0.1] * 3, [0.7] * 3), ([], [])]
)
def test_t_test_is_null_for_too_few_prices_or_zero_variance(spark, tmp_path, a, b):
    prices = [
        (0, store, "Jam", x)
        for store, values in (("StoreA", a), ("StoreB", b))
        for x in values
    ]
    result = stores.store_price_ttest(spark, write_prices(tmp_path, prices))
    expected = [(len(a), len(b), None, None, None, None)] * 2
    assert (
        to_sorted_tuples(
            result, "n_a", "n_b", "t_stat", "dof", "p_value", "significant"
        )
        == expected
    )


def test_common_brands_are_compared_with_t_test(spark, tables):
    expected = compute_brand_comparison(tables, "basket_brand_means")
    assert expected
    assert_same_rows(brands.common_brand_comparison(spark, tables), expected)


def test_significance_of_single_and_constant_prices(spark, tmp_path):
    prices_by_item = {
        "Rice": ([150], [160, 170]),
        "Tea": ([150.1] * 3, [150.1] * 7),
        "Bean": ([150] * 2, [160] * 2),
    }
    prices = [
        (0, store, f"Alvo {item}", price)
        for item, samples in prices_by_item.items()
        for store, store_prices in zip(("StoreA", "StoreB"), samples)
        for price in store_prices
    ]
    comparison = brands.common_brand_comparison(spark, write_prices(tmp_path, prices))
    assert to_sorted_tuples(comparison, "item_name", "p_value", "significant") == [
        ("bean", 0.0, "Yes"),
        ("rice", None, "N/A"),
        ("tea", None, "No"),
    ]


def test_basket_study_returns_conclusion_and_publishes_tables(spark, tables, output):
    stats = get_two_sample_stats(tables, "basket_cost", "complete_basket_cost")
    mean_a = stats["mean_a"]
    mean_b = stats["mean_b"]
    t_test = brute_force.t_test(stats)
    cohens_d = (mean_a - mean_b) / math.sqrt(
        (stats["variance_a"] + stats["variance_b"]) / 2
    )
    expected = {
        "days_a": stats["n_a"],
        "days_b": stats["n_b"],
        "mean_a": mean_a,
        "mean_b": mean_b,
        "cheaper_store": "StoreA" if mean_a < mean_b else "StoreB",
        "saving": abs(mean_a - mean_b),
        "pct_of_dearer": 100 * abs(mean_a - mean_b) / max(mean_a, mean_b),
        "pct_of_cheaper": 100 * abs(mean_a - mean_b) / min(mean_a, mean_b),
        "annual_saving": 52 * abs(mean_a - mean_b),
        "t_stat": t_test["t_stat"],
        "p_value": t_test["p_value"],
        "significant": t_test["p_value"] < 0.05,
        "cohens_d": cohens_d,
        "effect": (
            "Small"
            if abs(cohens_d) < 0.2
            else "Medium" if abs(cohens_d) < 0.5 else "Large"
        ),
    }
    assert_same_rows(studies.basket_study(spark, tables, output=output), [expected])
    statements_by_table = {
        "store_volume": "store_volume_imbalance",
        "price_ranges": "basket_price_caps",
        "common_dates": "basket_common_dates",
        "completeness": "basket_completeness",
        "daily_costs": "complete_basket_cost",
        "weekly_summary": "weekly_basket_summary",
        "head_to_head": "basket_head_to_head",
        "cheaper_days": "basket_cheaper_days",
    }
    snapshot = Snapshot.latest(spark, output)
    assert set(snapshot.tables) == {
        *statements_by_table,
        "cost_statistics",
        "conclusion",
    }
    for table, statement in statements_by_table.items():
        assert_matches_plain_sql(snapshot.read(table), statement, tables)


def test_store_verdict_combines_basket_and_brand_comparisons(spark, tables, output):
    cost_stats = get_two_sample_stats(tables, "basket_cost", "daily_basket_cost")
    item_comparisons = compute_brand_comparison(tables, "basket_brand_means")
    basket_diff = cost_stats["mean_a"] - cost_stats["mean_b"]
    item_diffs = [row["difference"] for row in item_comparisons]
    cheaper_a = sum(diff < 0 for diff in item_diffs)
    cheaper_b = sum(diff > 0 for diff in item_diffs)
    basket_winner = "StoreA" if basket_diff < 0 else "StoreB"
    brand_winner = (
        "StoreA"
        if cheaper_a > cheaper_b
        else "StoreB" if cheaper_b > cheaper_a else "Neither (tied)"
    )
    expected = {
        "mean_cost_a": cost_stats["mean_a"],
        "mean_cost_b": cost_stats["mean_b"],
        "basket_winner": basket_winner,
        "basket_saving": abs(basket_diff),
        "annual_saving": 52 * abs(basket_diff),
        "items_cheaper_a": cheaper_a,
        "items_cheaper_b": cheaper_b,
        "significant_items": sum(
            row["significant"] == "Yes" for row in item_comparisons
        ),
        "brand_winner": brand_winner,
        "brand_gap": sum(map(abs, item_diffs)) / len(item_diffs),
        "agree": basket_winner == brand_winner,
    }
    assert_same_rows(studies.store_verdict(spark, tables, output=output), [expected])
    snapshot = Snapshot.latest(spark, output)
    assert_matches_plain_sql(
        snapshot.read("cost_statistics"), "basket_cost_stats", tables
    )
    assert_same_rows(snapshot.read("common_brand_comparison"), item_comparisons)
    t_stat = snapshot.read("cost_test").first().t_stat
    assert t_stat == pytest.approx(brute_force.t_test(cost_stats)["t_stat"])


def test_budget_brands_can_reverse_store_verdict(spark, tmp_path):
    prices = [
        ("Joe's", "Alvo Rice", 220),
        ("Joe's", "Budget Rice", 100),
        ("Mart", "Alvo Rice", 200),
    ]
    location = write_prices(tmp_path, [(day, *row) for day in (0, 1) for row in prices])
    store_pair = StorePair("Joe's", "Mart")

    recommendations = studies.shopper_recommendations(
        spark, location, stores=store_pair
    )
    assert to_sorted_tuples(recommendations, *recommendations.columns) == [
        ("brand_loyal", "rice", "Mart", 20.0),
        ("brand_loyal", None, "Mart", 20.0),
        ("budget", None, "Joe's", 40.0),
        ("strategic", None, "Split", None),
    ]
    reconciliation = studies.method_reconciliation(spark, location, stores=store_pair)
    assert to_sorted_tuples(reconciliation, "method", "winner", "saving", "agree") == [
        ("basket", "Joe's", 40.0, False),
        ("brand", "Mart", 20.0, False),
    ]
    mix_effect = brands.brand_mix_effect(spark, location, stores=store_pair)
    assert to_sorted_tuples(mix_effect, *mix_effect.columns) == [
        ("rice", -40.0, 20.0, -60.0, True)
    ]


@pytest.mark.parametrize(
    ("product_at_b", "advice"),
    [
        (
            "Alvo Rice",
            {"budget": "StoreB", "brand_loyal": "Neither (tied)", "strategic": "Split"},
        ),
        ("Other Rice", {"budget": "StoreB"}),
        ("Jam", {}),
    ],
)
def test_recommendations_handle_ties_and_missing_comparisons(
    spark, tmp_path, product_at_b, advice
):
    prices = [(0, "StoreA", "Alvo Rice", 150), (0, "StoreB", product_at_b, 150)]
    recommendations = studies.shopper_recommendations(
        spark, write_prices(tmp_path, prices)
    )
    assert dict(to_sorted_tuples(recommendations, "shopper", "shop_at")) == advice


def test_studies_handle_empty_warehouse(spark, empty_tables):
    assert studies.basket_study(spark, empty_tables).isEmpty()
    assert studies.brand_study(spark, empty_tables).isEmpty()
    (verdict,) = to_records(studies.store_verdict(spark, empty_tables))
    assert list(verdict.values()) == [None] * 5 + [0] * 3 + [None] * 3


def test_retained_facts_and_outliers_reconcile_with_input(spark, tables, output):
    brands.brand_price_outliers(spark, tables, output=output)
    snapshot = Snapshot.latest(spark, output)
    all_ids = (
        snapshot.read("kept_facts").union(snapshot.read("outliers")).select("price_id")
    )
    assert_same_rows(
        all_ids, run_sql(tables, "SELECT price_id FROM single_packs", "single_packs")
    )
    assert_matches_plain_sql(
        snapshot.read("outlier_summary"), "brand_outlier_summary", tables
    )


@pytest.mark.parametrize(
    ("job", "table", "statement", "columns"),
    [
        (baskets.complete_basket_cost, "completeness", "basket_completeness", "*"),
        (models.anomaly_report, "strongest_anomalies", "strongest_anomalies", "*"),
        (
            brands.brand_availability_matrix,
            "availability_classes",
            "brand_availability_matrix",
            "availability, count(*) AS brands",
        ),
    ],
)
def test_reports_publish_secondary_table(
    spark, small_tables, output, job, table, statement, columns
):
    job(spark, small_tables, output=output)
    expected = run_sql(
        small_tables, f"SELECT {columns} FROM {statement} GROUP BY ALL", statement
    )
    assert_same_rows(Snapshot.latest(spark, output).read(table), expected)


def test_store_pair_rejects_identical_stores():
    with pytest.raises(ValueError):
        StorePair("StoreA", "StoreA")
