"""Test queries against hand-calculated results, covering ties, nulls and missing data."""

from datetime import date

import pytest

from shelfgauge import catalog
from tests.helpers import assert_same_rows, read_table, write_table
from tests.samples import (
    sample_date,
    make_sheet_file_rows,
    write_definitions,
    write_prices,
)

A, B = "StoreA", "StoreB"


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on `tmp_path` and checks all or selected `columns`."""

    def assert_query_result(
        query_name: str, expected: list[tuple], columns: str = "*", **options
    ) -> None:
        result_df = catalog.run(spark, str(tmp_path), query_name, **options).select(
            columns.split()
        )
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def update_products(location, **updates: dict) -> None:
    """Apply column updates to dim_products, keyed by the first word of the product name."""
    rows = read_table(location, "dim_products")
    updated_rows = [
        row | updates.get(row["product_name"].split()[0], {}) for row in rows
    ]
    write_table(location, "dim_products", updated_rows)


def test_weekly_metrics_compare_with_previous_observed_week(tmp_path, expect):
    price_by_day = {0: 100, 7: 100, 21: 150, 28: 150}
    prices = [(day, A, "Rice", price) for day, price in price_by_day.items()]
    # StoreB has no missing weeks, but none of its products appears in consecutive weeks.
    write_prices(
        tmp_path, [*prices, (0, B, "Rice", 10), (7, B, "Tea", 20), (14, B, "Rice", 40)]
    )
    expect(
        "store_price_index",
        [
            (A, sample_date(0), 0, None, 100.0),
            (A, sample_date(7), 1, 0.0, 100.0),
            (A, sample_date(21), 1, 50.0, 150.0),
            (A, sample_date(28), 1, 0.0, 150.0),
            *((B, sample_date(day), 0, None, 100.0) for day in (0, 7, 14)),
        ],
    )
    expect(
        "week_over_week_growth",
        [
            (A, sample_date(7), 100.0, 100.0, 0.0),
            (A, sample_date(21), 150.0, 100.0, 50.0),
            (A, sample_date(28), 150.0, 150.0, 0.0),
            (B, sample_date(7), 20.0, 10.0, 100.0),
            (B, sample_date(14), 40.0, 20.0, 100.0),
        ],
    )


def test_only_loadable_files_are_reported_as_duplicates(tmp_path, expect):
    sheet = b"Name\nRice\n"
    names = ("a_2026-04-01.bak", "a_2026-04-01.csv", "a_2026-04-02.csv")
    files = {
        (A, name): sheet
        for name in (*names, "b_02-04-2026.csv", "a_2026-04-02 (1).csv")
    }
    files |= {
        (B, names[2]): sheet,
        (B, "x_2026-04-03.csv"): b"",
        (B, "y_2026-04-03.csv"): b"",
    }
    write_table(tmp_path, "sheet_files", make_sheet_file_rows(files))
    duplicates = [("a_2026-04-02 (1).csv", names[2]), ("b_02-04-2026.csv", names[2])]
    expect("duplicate_sheets", duplicates, "file_name copy_of")


def test_recent_and_latest_daily_prices(tmp_path, expect):
    write_prices(
        tmp_path,
        [(day, store, "Rice", day + 1) for day in (0, 1, 31, 32) for store in (B, A)],
    )
    recent = [(sample_date(day), store) for day in (1, 31) for store in (A, B)]
    expect(
        "recent_daily_prices", recent, "price_date store_name", as_of=sample_date(31)
    )
    latest = [
        (1, sample_date(32), A, 33.0),
        (2, sample_date(32), B, 33.0),
        (3, sample_date(31), A, 32.0),
    ]
    expect(
        "latest_daily_prices",
        latest,
        "rank_no price_date store_name avg_price",
        count=3,
    )


def test_prices_are_compared_within_the_same_product(tmp_path, expect):
    prices = [(0, A, "Rice", 30), (0, A, "Rice", 50), (0, B, "Rice", 10)]
    prices += [
        (1, A, "Rice", 40),
        (1, B, "Rice", 40),
        (5, A, "Rice", 20),
        (6, B, "Rice", 0),
    ]
    write_prices(tmp_path, [*prices, (0, A, "Jam", 9, "Sweet"), (0, A, "X", 1, None)])
    expect("matched_product_comparison", [("Food", 2, 0, 1, 200.0)])
    frequencies = [(A, "Food", 2, 0, 1, 50.0, 50.0), (B, "Food", 1, 1, 0, 100.0, 300.0)]
    expect("price_change_frequency", frequencies)


def test_listing_and_store_rankings_break_ties_by_name(tmp_path, expect):
    prices = [
        (day, A, "Rice", price) for day, price in enumerate((10, 10, 10, 10, 10, 70))
    ]
    prices += [(day, B, "Tea", 20, None) for day in range(5)]
    write_prices(tmp_path, [*prices, (0, B, "Gift", 0), (0, B, "Jam", 40)])
    expect("well_observed_listings", [("Rice", "Food", A, 6, 20.0, 10.0, 70.0)])
    expect(
        "price_range_volatility",
        [(1, "Rice", "Food", A, 6, 20.0, 10.0, 70.0, 60.0, 300.0)],
    )
    extremes = [("dearest", 1, "Jam"), ("dearest", 2, "Rice")]
    extremes += [("cheapest", 1, "Rice"), ("cheapest", 2, "Tea")]
    expect(
        "dearest_and_cheapest_products",
        extremes,
        "ranking rank_no product_name",
        count=2,
    )
    ranking = [(1, A, 20.0, 10.0), (2, B, 20.0, 20.0)]
    expect("store_price_ranking", ranking, "rank_no store_name avg_price median_price")
    category_prices = [("Food", A, 1, 20.0), ("Food", B, 2, 20.0)]
    expect(
        "category_store_prices",
        category_prices,
        "category_name store_name products avg_price",
    )
    row_counts = {
        "dim_stores": 2,
        "dim_categories": 2,
        "dim_dates": 6,
        "dim_products": 4,
    }
    expect("warehouse_table_sizes", [*row_counts.items(), ("fact_prices", 13)])


def test_preview_skips_orphaned_facts(tmp_path, expect):
    write_prices(
        tmp_path,
        [(0, A, "Lost", 1)] * 20 + [(0, A, "Rice", price) for price in (5, 6, 7)],
    )
    update_products(tmp_path, Lost={"product_id": 99})
    expected = [(1, 21, "2.0Kg", 5.0), (2, 22, "2.0Kg", 6.0)]
    expect(
        "price_details_preview", expected, "rank_no price_id pack_size price", count=2
    )


def test_basket_metrics(tmp_path, expect):
    rice_prices = [
        (day, A, "Alvo Rice", price) for day, price in enumerate((100, 110, 120, 300))
    ]
    other_prices = [
        (0, A, "Zed Tea", 100),
        (0, B, "Zed Rice", 130),
        (1, B, "Zed Tea", 200),
    ]
    write_prices(
        tmp_path,
        [*rice_prices, *other_prices, (9, A, "Alvo Rice", 301), (9, A, "Big Rice", 0)],
    )
    expect(
        "basket_item_quartiles",
        [
            ("rice", A, 4, 100.0, 107.5, 115.0, 165.0, 300.0),
            ("rice", B, 1, *[130.0] * 5),
            ("tea", A, 1, *[100.0] * 5),
            ("tea", B, 1, *[200.0] * 5),
        ],
    )
    expect("like_for_like_basket", [(sample_date(0), 1, 100.0, 130.0, -30.0)])
    bins = [(A, 1, 110.0, 205.0, 3), (A, 2, 205.0, 300.0, 1)]
    bins += [(B, 1, 130.0, 165.0, 1), (B, 2, 165.0, 200.0, 1)]
    expect("basket_cost_histogram", bins, bins=2)
    imbalance = [
        ("rice", 6, 2, 2, 5.0, ["Alvo", "Zed"]),
        ("tea", 2, 2, 1, 1.0, ["Zed"]),
    ]
    expect("item_store_imbalance", imbalance)
    expect("most_observed_brands", [(1, "Alvo", 5, 186.2), (2, "Zed", 3, 430 / 3)])


def test_bulk_pack_report_uses_first_observation(tmp_path, expect):
    fat_prices = [
        (2, A, "Big Fat", 9),
        (1, B, "Big Fat", 8),
        (1, A, "Big Fat", 7),
        (0, A, "Big Fat", 0),
    ]
    oil_prices = [
        (0, A, name, 5) for name in ("Can Oil", "Small Oil", "Solid Oil", "Odd Oil")
    ]
    write_prices(tmp_path, fat_prices + oil_prices)
    one_litre = {"unit": "L", "quantity": 1.0}
    update_products(tmp_path, Can={"unit": "L"}, Small=one_litre, Odd={"unit": None})
    packs = [("fat", "Big Fat", 2.0, "Kg", 7.0, sample_date(1), A)]
    packs += [("oil", "Can Oil", 2.0, "L", 5.0, sample_date(0), A)]
    expect("bulk_pack_report", packs)


def test_fact_key_lookup_reports_first_rejection_reason(tmp_path, expect):
    write_prices(tmp_path, [(0, A, "Rice", 1), (0, A, "Rice", 1, "Grains")])
    valid_row = {
        "price_date": sample_date(0),
        "store_name": A,
        "name_1": "Rice",
        "price_1": "KES 5",
    }
    overrides = [{}, {"price_1": "?", "name_1": "NA"}, {"name_1": "NA"}]
    overrides += [
        {"price_date": sample_date(1), "store_name": B},
        {"store_name": B},
        {"name_1": "rice"},
    ]
    rows = [
        valid_row | override | {"row_id": i} for i, override in enumerate(overrides)
    ]
    write_table(tmp_path, "master_rows", rows)
    expect(
        "fact_key_lookup",
        [
            (0, 1, 1, 1, 5.0, "loaded"),
            (1, 1, 1, None, None, "no_price"),
            (2, 1, 1, None, 5.0, "no_name"),
            (3, None, None, 1, 5.0, "unknown_date"),
            (4, 1, None, 1, 5.0, "unknown_store"),
            (5, 1, 1, None, 5.0, "unknown_product"),
        ],
    )


def test_pack_size_falls_back_from_columns_to_product_name(tmp_path, expect):
    sizes = {
        ("Tea 9kg", " G ", 250.0): ("columns", "kg", 0.25),
        ("Rice 2.5Kg Bale", "pack", 1.0): ("name", "kg", 2.5),
        ("Soda 1l 6x500 ml 0g", "ml", 0.0): ("name", "l", 0.5),
        ("Eggs 2 large", None, 2.0): ("none", None, None),
        ("Jam 1,5kg .5kg 3  kg", "kg", None): ("none", None, None),
    }
    columns = ("product_id", "product_name", "unit", "quantity")
    products = [dict(zip(columns, (i, *key))) for i, key in enumerate(sizes)]
    write_table(tmp_path, "dim_products", products)
    write_definitions(tmp_path)
    expect(
        "product_pack_sizes", [(i, key[0], *sizes[key]) for i, key in enumerate(sizes)]
    )


def test_unit_price_comparison_normalizes_pack_sizes(tmp_path, expect):
    prices = [
        (0, A, "Plain Rice", 200),
        (0, A, "Small Rice", 70),
        (0, A, "Small Rice", 76),
    ]
    write_prices(
        tmp_path, [*prices, (0, B, "Plain Rice", 160), (0, B, "Liquid Rice", 160)]
    )
    update_products(
        tmp_path, Small={"unit": "g", "quantity": 500.0}, Liquid={"unit": "l"}
    )
    expected = [
        ("rice", "kg", A, 2, 1, 120.0, 100.0, 50.0),
        ("rice", "kg", B, 1, 0, 80.0, 80.0, 0.0),
    ]
    expect("unit_price_comparison", expected)


def test_cpi_benchmark_uses_items_present_in_both_months(tmp_path, expect):
    december = [(0, A, name, 100) for name in ("Rice", "Tea", "Milk", "Sugar")]
    january = [(20, A, name, 130) for name in ("Rice", "Maize Meal", "Milk", "Sugar")]
    write_prices(tmp_path, december + january)
    base_month = date(2025, 12, 1)
    next_month = date(2026, 1, 1)
    expect(
        "basket_cpi_benchmark",
        [
            (A, base_month, base_month, 2, 200.0, 200.0, 100.0, 100.0, 0.0),
            (A, next_month, base_month, 1, 130.0, 100.0, 130.0, 110.0, 20.0),
        ],
    )


def test_category_fill_uses_highest_confidence_keyword(tmp_path, expect):
    by_category = {
        "Hot": ["Red Tea", "red TEA2", "Tea tea"],
        "Drinks": ["Red Cola", "Red Soda"],
    }
    by_category[None] = ["Red Tea Pot", "Red Pot", "Cola Pot", "42"]
    write_prices(
        tmp_path,
        [
            (0, A, name, 1, category)
            for category, names in by_category.items()
            for name in names
        ],
    )
    expect(
        "product_category_fill",
        [
            (6, "Red Tea Pot", "Hot", "tea", 3, 1.0),
            (7, "Red Pot", "Drinks", "red", 4, 0.5),
            (8, "Cola Pot", None, None, None, None),
            (9, "42", None, None, None, None),
        ],
    )
