"""Test dashboard refresh jobs: output tables, filters, fallback and error handling."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shelfgauge.operators.filters import BasketFilter, PriceFilter
from shelfgauge.plans import brands, ingest, models, stores, studies
from shelfgauge.plans.dashboards import (
    AnomalyOptions,
    ForecastOptions,
    NoDataError,
    TrendOptions,
    basket_dashboard_panels,
    basket_dashboard_refresh,
    price_dashboard_refresh,
)
from shelfgauge.sources.snapshots import Snapshot
from tests.helpers import (
    assert_matches_plain_sql,
    assert_same_rows,
    physical_plan,
    to_records,
    run_sql,
    to_sorted_tuples,
)
from tests.samples import sample_date, write_store_folders, write_prices

HEADLINE_SQL = """
    SELECT count(*) AS observations, count(DISTINCT product_name) AS products,
           count(DISTINCT category_name) AS categories,
           avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
           min(price_date) AS first_date, max(price_date) AS last_date,
           last_date - first_date AS span_days"""


def assert_same_tables(spark, actual_location: str, expected_location: str) -> None:
    actual = Snapshot.latest(spark, actual_location)
    expected = Snapshot.latest(spark, expected_location)
    assert set(actual.tables) == set(expected.tables)
    for name in actual.tables:
        assert to_records(expected.read(name)), f"{name} is empty"
        assert_same_rows(actual.read(name), expected.read(name))


def make_varied_prices(product_names: list[str]) -> list[tuple]:
    return [
        (
            day,
            store,
            name,
            120
            + 9 * product_idx
            + (day * (product_idx + store_idx + 2)) % 11
            + 3 * store_idx,
        )
        for day in range(1, 17)
        for store_idx, store in enumerate(("StoreA", "StoreB"))
        for product_idx, name in enumerate(product_names)
    ]


def test_price_dashboard_tables_match_standalone_reports(spark, small_tables, output):
    price_dashboard_refresh(spark, small_tables, output=output)
    snapshot = Snapshot.latest(spark, output)
    for table, query_name in {
        "store_series": "store_price_series",
        "category_series": "top_category_series",
        "seasonal_decomposition": "seasonal_decomposition",
        "category_leaders": "category_leaders",
        "store_profile": "store_price_profile",
        "store_correlation": "store_price_correlation",
        "category_comparison": "category_store_comparison",
        "product_gaps": "top_product_gaps",
        "volatility": "price_variation_ranking",
        "anomalies": "zscore_anomalies",
        "anomaly_report": "anomaly_report",
        "price_histogram": "price_histogram",
    }.items():
        assert_matches_plain_sql(snapshot.read(table), query_name, small_tables)
    assert_same_rows(
        snapshot.read("store_tests"), stores.store_price_ttest(spark, small_tables)
    )
    segments_df = snapshot.read("product_segments").drop("category_name")
    assert_same_rows(segments_df, models.product_segments(spark, small_tables))
    outlook = (
        models.category_price_outlook(spark, small_tables)
        .orderBy("category_name")
        .first()
    )
    forecast = (
        snapshot.read("forecast").groupBy("series_name").avg("forecast").collect()
    )
    assert forecast == [(outlook.category_name, pytest.approx(outlook.forecast_avg))]
    assert snapshot.read("forecast_summary").first().change_pct == pytest.approx(
        outlook.change_pct
    )


def test_large_price_dashboard_scans_facts_three_times_without_materializing_them(
    spark, medium_tables, output, as_if_huge, settings, monkeypatch
):
    rows_written_per_scan = []
    original_write = DataFrameWriter.parquet

    def write_and_record_scans(writer, path, **options):
        original_write(writer, path, **options)
        for _ in range(physical_plan(writer._df).count("fact_prices")):
            rows_written_per_scan.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_scans)
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        anomaly_options = AnomalyOptions("isolation")
        price_dashboard_refresh(
            spark, medium_tables, output=output, anomalies=anomaly_options
        )
    assert len(rows_written_per_scan) == 3 and sum(rows_written_per_scan) < 40_000
    expected_df = models.isolation_forest_anomalies(spark, medium_tables).where(
        "is_anomaly"
    )
    anomalies_df = Snapshot.latest(spark, output).read("anomalies")
    assert to_sorted_tuples(anomalies_df, "price_id") == to_sorted_tuples(
        expected_df, "price_id"
    )


def test_price_filters_apply_to_every_table(spark, tmp_path, output):
    included_prices = make_varied_prices([f"Rice {i}" for i in range(6)]) + [
        (3, "StoreA", "Rice 0", 290)
    ]
    excluded_prices = [
        (0, "StoreA", "Rice 1", 150),
        (17, "StoreB", "Rice 1", 150),
        (5, "StoreA", "Tea", 150),
        (5, "StoreA", "Rice 1", 150, "Other"),
        (5, "StoreB", "Rice 1", 99),
        (5, "StoreB", "Rice 1", 291),
    ]
    filters = PriceFilter(
        sample_date(1), sample_date(16), "All", "Food", r"^rICE \d", 100.0, 290.0
    )
    forecast = ForecastOptions(product="Rice 1")
    full_location = write_prices(tmp_path / "all", included_prices + excluded_prices)
    price_dashboard_refresh(
        spark, full_location, output=output, filters=filters, forecast=forecast
    )
    prefiltered_location = write_prices(tmp_path / "wanted", included_prices)
    price_dashboard_refresh(
        spark, prefiltered_location, output=f"{output}-plain", forecast=forecast
    )
    assert_same_tables(spark, output, f"{output}-plain")


@pytest.mark.parametrize("warehouse", ["missing", "empty"])
def test_price_dashboard_falls_back_to_master_file(
    spark, awkward_tables, empty_tables, tmp_path, output, warehouse
):
    location = empty_tables if warehouse == "empty" else str(tmp_path / "missing")
    with pytest.raises(NoDataError):
        price_dashboard_refresh(spark, location)
    ingest.master_file_fallback(spark, awkward_tables, output=output)
    (master_file,) = Snapshot.latest(spark, output).paths("master_file")
    assert_same_rows(
        price_dashboard_refresh(spark, location, master_file=master_file),
        run_sql(
            awkward_tables,
            f"{HEADLINE_SQL} FROM master_file_fallback",
            "master_file_fallback",
        ),
    )


def test_master_file_unions_sheets_by_header_and_returns_valid_prices(
    spark, tmp_path, output
):
    files = {
        (
            "A",
            "2026-04-01.csv",
        ): b'Price,Name,Product_Category\n"1,250.00"," a ""b""\r\n",NA\n'
        b"KES 90,Jam,\n0,Free,\n7,,Food\n7,,Food\n",
        ("B", "2026-04-02.csv"): b"product_name,price\nTea,5\n",
        ("B", "latest.csv"): b"Name,Price\nTea,5\n",
    }
    folders = write_store_folders(tmp_path, files)
    result_df = ingest.sheets_to_master_file(spark, "", output=output, folders=folders)
    assert to_sorted_tuples(result_df, *result_df.columns) == [
        (date(2026, 4, 1), "A", ' a "b"\r\n', None, 1250.0),
        *[(date(2026, 4, 1), "A", None, "Food", 7.0)] * 2,
    ]
    snapshot = Snapshot.latest(spark, output)
    assert sorted(snapshot.read("row_report").collect()) == [
        ("A", 5, 3, 2),
        ("B", 1, 0, 1),
    ]
    assert ("latest.csv", "no_date") in to_sorted_tuples(
        snapshot.read("sheet_log"), "file_name", "status"
    )
    assert to_sorted_tuples(
        snapshot.read("master_file").where("store_name = 'B'"), "price_2"
    ) == [("5",)]
    assert (
        next(Path(output).glob("master_file/*/*.csv"))
        .read_text()
        .startswith(
            "Date,Store,Source_File,Name,Product_Category,Unit,Quantity,Price,"
            "product_name,category,unit,quantity,price\n"
        )
    )


def test_price_dashboard_accepts_any_master_file_with_required_columns(spark, tmp_path):
    master_path = tmp_path / "master.csv"
    master_path.write_bytes(
        b"\xef\xbb\xbfStore,price,Price,Note,Name,Product_Category,Date\r\n"
        b"A,1,20,x,Tea,Hot,2026-04-01\r\nA,1,40,x,Jam,,2026-04-03\r\nA,1,9,x,Jam,,soon\r\n"
    )
    (headline,) = price_dashboard_refresh(
        spark, str(tmp_path), master_file=str(master_path)
    ).collect()
    assert (headline.observations, headline.avg_price, headline.span_days) == (
        2,
        30.0,
        2,
    )


def test_basket_panels_apply_filters(spark, tmp_path):
    prices = [
        (day, "StoreA", "Alvo Rice", price) for day, price in enumerate((100, 110, 120))
    ]
    prices += [
        (day, "StoreB", "Alvo Rice", price) for day, price in enumerate((130, 140))
    ]
    prices += [(2, "StoreB", "Zed Rice", 150), (3, "StoreA", "Late Rice", 300)]
    location = write_prices(tmp_path, [*prices, (0, "StoreA", "Tea", 200)])
    filters = BasketFilter(last_date=sample_date(2), without=["tea"])
    panels_df = basket_dashboard_panels(spark, location, filters=filters)
    metrics = {tuple(row[:-1]): row.metric_value for row in panels_df.collect()}
    bins = {
        ("cost_histogram", None, store, f"bin_{bin_number}"): float(
            bin_number in (1, 11, 20)
        )
        for store in ("StoreA", "StoreB")
        for bin_number in range(1, 21)
    }
    brand_counts = {
        ("brand_counts", item, store, "brands"): count
        for item in ("rice", None)
        for store, count in (("StoreA", 1), ("StoreB", 2), (None, 2))
    }
    other_metrics = {
        ("item_prices", "rice", "StoreA", "avg_price"): 110,
        ("item_prices", "rice", "StoreB", "avg_price"): 140,
        ("availability", None, None, "Both Stores"): 1,
        ("availability", None, None, "StoreA Only"): 0,
        ("availability", None, None, "StoreB Only"): 1,
        ("ttest", None, None, "t_stat"): -3.674235,
        ("ttest", None, None, "p_value"): 0.021312,
    }
    assert metrics == pytest.approx(bins | brand_counts | other_metrics, abs=1e-6)
    no_match_df = basket_dashboard_panels(
        spark, location, filters=BasketFilter(items=["caviar"])
    )
    expected = [("availability", 0)] * 3 + [("ttest", None)] * 2
    assert to_sorted_tuples(no_match_df, "panel", "metric_value") == expected


def test_basket_dashboard_tables_match_standalone_reports(spark, medium_tables, output):
    basket_dashboard_refresh(spark, medium_tables, output=output)
    snapshot = Snapshot.latest(spark, output)
    for table, query_name in {
        "daily_costs": "daily_basket_cost",
        "cost_statistics": "basket_cost_stats",
        "cost_trend": "basket_cost_smoothed",
        "top_brands": "top_brands_per_store",
        "cost_histogram": "basket_cost_histogram",
        "brand_counts": "brand_variety",
    }.items():
        assert_matches_plain_sql(snapshot.read(table), query_name, medium_tables)
    for table, report in {
        "common_brand_comparison": brands.common_brand_comparison,
        "verdict": studies.store_verdict,
        "recommendations": studies.shopper_recommendations,
    }.items():
        assert_same_rows(snapshot.read(table), report(spark, medium_tables))
    sql = (
        "FROM item_price_trend QUALIFY rank() OVER (ORDER BY item_name, store_name) = 1"
    )
    expected_trend = run_sql(medium_tables, sql, "item_price_trend")
    assert_same_rows(snapshot.read("item_trend"), expected_trend)
    forecast = to_sorted_tuples(
        snapshot.read("item_forecast"), "item_name", "store_name"
    )
    assert (
        forecast == to_sorted_tuples(expected_trend, "item_name", "store_name")[:1] * 14
    )


def test_basket_filters_apply_to_every_table(spark, tmp_path, output):
    included_prices = make_varied_prices(["Alvo Rice", "Other Rice", "Alvo Tea"])
    excluded_prices = [
        (0, "StoreA", "Alvo Rice", 150),
        (17, "StoreB", "X Tea", 150),
        (5, "StoreA", "Bean", 150),
    ]
    options = {
        "items": ["rice", "tea", "caviar"],
        "trend": TrendOptions("tea", "StoreB"),
    }
    full_location = write_prices(tmp_path / "all", included_prices + excluded_prices)
    basket_dashboard_refresh(
        spark,
        full_location,
        output=output,
        first_date=sample_date(1),
        last_date=sample_date(16),
        **options,
    )
    prefiltered_location = write_prices(tmp_path / "wanted", included_prices)
    basket_dashboard_refresh(
        spark, prefiltered_location, output=f"{output}-plain", **options
    )
    assert_same_tables(spark, output, f"{output}-plain")

    snapshot = Snapshot.latest(spark, output)
    assert snapshot.read("headline").collect() == [(96, 2, 2, 15)]
    definition = to_sorted_tuples(
        snapshot.read("basket_definition"), "item_name", "observations"
    )
    assert definition == [("caviar", 0), ("rice", 64), ("tea", 32)]
    assert set(
        to_sorted_tuples(snapshot.read("item_trend"), "item_name", "store_name")
    ) == {("tea", "StoreB")}


def test_basket_dashboard_raises_without_matching_facts(spark, empty_tables, tmp_path):
    no_staples_location = write_prices(tmp_path / "jam", [(0, "StoreA", "Jam", 150)])
    for location in (str(tmp_path / "missing"), empty_tables, no_staples_location):
        with pytest.raises(NoDataError):
            basket_dashboard_refresh(spark, location)
