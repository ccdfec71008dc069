"""Tests for warehouse initial loads, full refreshes and incremental appends."""

from datetime import date
from pathlib import Path

import pytest

from shelfgauge import plain_sql
from shelfgauge.operators import loading, views
from shelfgauge.operators.dimensions import IdBlock
from shelfgauge.plans import ingest, loads, quality, sql_reports
from shelfgauge.schemas import WAREHOUSE_TABLES
from shelfgauge.sources.snapshots import Snapshot
from shelfgauge.sources.storage import Folder
from shelfgauge.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    read_table,
    to_records,
    run_sql,
    to_sorted_tuples,
    write_table,
)
from tests.samples import (
    sample_date,
    make_sheet_file_rows,
    write_store_folders,
    make_workbook,
    write_definitions,
)

CSV_HEADER = b"Name,Product_Category,Unit,Quantity,Price\n"
SHEETS = {
    ("StoreA", "a_2026-04-01.csv"): CSV_HEADER
    + b"Rice,NA,Kg,,200\nRice,,Kg,,200\nTea,Hot,g,2x,0\n,X,,,5\n",
    ("StoreA", "a_2026-04-02.csv"): CSV_HEADER
    + b"Rice,Late,g,9,220\nTea,,,250,Sold out\nSugar,,kg,2,150",
    ("StoreA", "a_latest.csv"): CSV_HEADER + b"Ghost,,,,1\n",
    ("StoreB", "b_01-04-2026.xlsx"): make_workbook(
        [
            ["product_name", "category", "quantity", "price"],
            ["Rice", "Grains", 2, "KES 1,250.00"],
        ]
    ),
}
FIRST, SECOND = date(2026, 4, 1), date(2026, 4, 2)
FACT_ROWS = [
    (FIRST, "StoreA", "Rice", "Grains", "Kg", 2.0, 200.0, "a_2026-04-01.csv"),
    (FIRST, "StoreA", "Rice", "Grains", "Kg", 2.0, 200.0, "a_2026-04-01.csv"),
    (FIRST, "StoreA", "Tea", "Hot", "g", None, 0.0, "a_2026-04-01.csv"),
    (FIRST, "StoreB", "Rice", "Grains", "Kg", 2.0, 1250.0, "b_01-04-2026.xlsx"),
    (SECOND, "StoreA", "Rice", "Grains", "Kg", 2.0, 220.0, "a_2026-04-02.csv"),
    (SECOND, "StoreA", "Sugar", None, "kg", 2.0, 150.0, "a_2026-04-02.csv"),
]


@pytest.fixture
def source(tmp_path):
    write_table(tmp_path / "in", "sheet_files", make_sheet_file_rows(SHEETS))
    write_definitions(tmp_path / "in")
    return str(tmp_path / "in")


def read_warehouse_tables(spark, location) -> dict[str, list[dict]]:
    warehouse = Warehouse.open(spark, location)
    return {
        name: sorted(
            to_records(warehouse[name]), key=lambda row: next(iter(row.values()))
        )
        for name in WAREHOUSE_TABLES
    }


def count_integrity_violations(spark, location) -> dict[str, int]:
    checks_df = quality.warehouse_integrity_check(spark, location).where(
        "check_name LIKE 'unknown%'"
    )
    return dict(to_sorted_tuples(checks_df, "check_name", "violations"))


def assert_unique_ids(tables: dict[str, list[dict]]) -> None:
    for rows in tables.values():
        assert len({next(iter(row.values())) for row in rows} - {None}) == len(rows)


@pytest.mark.parametrize("from_folders", [False, True])
def test_sheet_load_writes_warehouse_and_reports(
    spark, source, output, tmp_path, from_folders
):
    folders = write_store_folders(tmp_path, SHEETS) if from_folders else None
    facts_df = loads.sheets_to_warehouse(spark, source, output=output, folders=folders)
    assert to_sorted_tuples(facts_df, *facts_df.columns) == FACT_ROWS

    snapshot = Snapshot.latest(spark, output)
    assert to_sorted_tuples(snapshot.read("dim_categories"), "category_name") == [
        ("Grains",),
        ("Hot",),
        ("Late",),
        ("X",),
    ]
    assert ("a_latest.csv", "no_date") in to_sorted_tuples(
        snapshot.read("sheet_log"), "file_name", "status"
    )
    assert to_records(snapshot.read("load_report")) == [
        {"loaded": 6, "skipped": 2, "ignored": 0}
    ]
    report_df = snapshot.read("cleaning_report")
    assert to_sorted_tuples(
        report_df, "store_name", "valid_prices", "missing_prices"
    ) == [
        ("StoreA", 6, 1),
        ("StoreB", 1, 0),
    ]
    assert snapshot.read("clean_rows").count() == 8
    assert spark.table("price_details").count() == 6


def test_basket_cost_from_sheets_uses_product_pack_size(spark, source):
    costs_df = loads.sheets_to_basket_cost(spark, source)
    assert to_sorted_tuples(costs_df, *costs_df.columns) == [
        (FIRST, "StoreA", 1, 200.0),
        (SECOND, "StoreA", 2, 370.0),
    ]


def test_load_fails_when_required_store_is_missing(spark, source, output, tmp_path):
    with pytest.raises(ValueError, match="StoreC"):
        loads.sheets_to_warehouse(
            spark, source, output=output, required_stores=["StoreA", "StoreC"]
        )
    with pytest.raises(FileNotFoundError, match="StoreB"):
        loads.sheets_to_warehouse(
            spark, source, folders={"StoreB": str(tmp_path / "absent")}
        )
    assert not Warehouse.open(spark, output).exists()


def test_sheet_load_returns_same_rows_with_large_table_plans(
    spark, medium_tables, request
):
    expected = to_records(loads.sheets_to_warehouse(spark, medium_tables))
    request.getfixturevalue("as_if_huge")
    assert_same_rows(loads.sheets_to_warehouse(spark, medium_tables), expected)


def test_full_refresh_replaces_warehouse_atomically(
    spark, source, awkward_tables, output, stopping
):
    loads.sheets_to_warehouse(spark, source, output=output)
    tables_before = read_warehouse_tables(spark, output)
    with stopping(Folder, "publish_text"):
        loads.warehouse_full_refresh(spark, awkward_tables, output=output)
    assert read_warehouse_tables(spark, output) == tables_before

    loads.warehouse_full_refresh(spark, awkward_tables, output=output)
    columns = "price_date, store_name, product_name, price, source_file"
    expected = run_sql(
        awkward_tables,
        f"""SELECT {columns}, p.category_name, p.unit, p.quantity
            FROM clean_price_rows JOIN master_products p USING (product_name)
            WHERE price IS NOT NULL""",
        "clean_price_rows",
        "master_products",
    )
    assert_same_rows(
        spark.table("price_details").select(expected.column_names), expected
    )
    for name in views.VIEWS:
        assert_same_rows(spark.table(name), getattr(sql_reports, name)(spark, output))
    assert "sheet_log" not in Snapshot.latest(spark, output).tables
    assert not any(count_integrity_violations(spark, output).values())
    assert_unique_ids(read_warehouse_tables(spark, output))


def test_append_preserves_existing_rows_and_is_idempotent(
    spark, awkward_tables, output, stopping
):
    source_files = {path: path.read_bytes() for path in Path(awkward_tables).iterdir()}
    with stopping(Folder, "publish_text"):
        loads.warehouse_append(spark, awkward_tables, output=output)
    summary_rows = to_records(
        loads.warehouse_append(spark, awkward_tables, output=output)
    )
    assert_same_rows(
        summary_rows,
        run_sql(awkward_tables, plain_sql.build_statement("warehouse_append")),
    )

    (report,) = to_records(Snapshot.latest(spark, output).read("load_report"))
    assert report["loaded"] == sum(row["added"] for row in summary_rows) and all(
        report.values()
    )
    assert sum(report.values()) == len(read_table(awkward_tables, "master_rows"))
    tables_after = read_warehouse_tables(spark, output)
    assert_unique_ids(tables_after)
    for name, rows in read_warehouse_tables(spark, awkward_tables).items():
        assert tables_after[name][: len(rows)] == rows and len(
            tables_after[name]
        ) > len(rows)
    # New surrogate keys must not collide with existing orphaned foreign keys.
    assert count_integrity_violations(spark, output) == count_integrity_violations(
        spark, awkward_tables
    )

    rerun_df = loads.warehouse_append(spark, awkward_tables, output=output)
    assert_same_rows(rerun_df, [row | {"added": 0} for row in summary_rows])
    assert read_warehouse_tables(spark, output) == tables_after
    assert {
        path: path.read_bytes() for path in Path(awkward_tables).iterdir()
    } == source_files


def test_warehouse_copy_is_isolated_from_new_source_facts(spark, tmp_path, output):
    source = tmp_path / "a source [1]"
    write_table(source, "dim_stores", [{"store_id": 1, "store_name": "S"}])
    write_table(source, "dim_dates", [{"date_id": 1, "price_date": sample_date(0)}])
    write_table(source, "dim_products", [{"product_id": 1, "product_name": "Rice"}])
    (source / "dim_categories.parquet").mkdir()
    fact = {"date_id": 1, "store_id": 1, "product_id": 1, "price": 10.0}
    row = {
        "price_date": sample_date(0),
        "store_name": "S",
        "name_1": "Rice",
        "price_1": "10",
    }
    for row_id, fact_file, master_file in (
        (1, "one.csv", "late.csv"),
        (2, "two.csv", "two.csv"),
    ):
        facts = [fact | {"price_id": row_id, "source_file": fact_file}]
        write_table(source, "fact_prices", facts, fact_file)
        rows = [row | {"row_id": row_id, "source_file": master_file}]
        write_table(source, "master_rows", rows, master_file)
        loads.warehouse_append(spark, str(source), output=output)
    tables = read_warehouse_tables(spark, output)
    loaded_files = sorted(fact["source_file"] for fact in tables["fact_prices"])
    assert loaded_files == ["late.csv", "one.csv", "two.csv"]
    assert_unique_ids(tables)


def test_load_persists_hot_keys_so_view_planning_skips_fact_scan(
    spark, medium_tables, output, as_if_huge
):
    loads.warehouse_full_refresh(spark, medium_tables, output=output)
    warehouse = Warehouse.open(spark, output)
    fail_on_scan_df = warehouse["fact_prices"].where(
        "assert_true(price_id < 0) IS NULL"
    )
    assert "salt" in physical_plan(
        views.price_details(warehouse.with_tables(fact_prices=fail_on_scan_df))
    )


def test_large_load_partitions_by_date_and_supports_partition_pruning(
    spark, awkward_tables, output, monkeypatch
):
    monkeypatch.setattr(loading, "MIN_FACTS_PER_PARTITION", 1)
    summary_df = loads.warehouse_append(spark, awkward_tables, output=output)
    assert_same_rows(
        summary_df,
        run_sql(awkward_tables, plain_sql.build_statement("warehouse_append")),
    )
    assert len(list(Path(output).glob("fact_prices/*/date_id=*"))) == 20

    sql = f"SELECT price FROM price_details WHERE price_date = '{sample_date(45)}'"
    filtered_df = sql_reports.adhoc_warehouse_sql(spark, output, sql=sql)
    assert "dynamicpruning" in physical_plan(filtered_df) and not filtered_df.isEmpty()


@pytest.mark.parametrize("facts_per_partition", [1, 1_000])
def test_append_in_place(spark, tmp_path, monkeypatch, facts_per_partition):
    monkeypatch.setattr(loading, "MIN_FACTS_PER_PARTITION", facts_per_partition)
    row = {
        "price_date": sample_date(0),
        "store_name": "StoreA",
        "name_1": "Rice",
        "price_1": "10",
    }
    write_table(
        tmp_path, "master_rows", [row | {"row_id": 1, "source_file": "one.csv"}], "one"
    )
    loads.warehouse_full_refresh(spark, str(tmp_path), output=str(tmp_path))
    write_table(
        tmp_path, "master_rows", [row | {"row_id": 2, "source_file": "two.csv"}], "two"
    )
    summary_df = loads.warehouse_append(spark, str(tmp_path), output=str(tmp_path))
    assert to_sorted_tuples(summary_df, "product_name", "observations", "added") == [
        ("Rice", 2, 1)
    ]

    # One ledger entry per sheet shows that no append rescanned facts read by an earlier append.
    for _ in range(2):
        summary_df = loads.warehouse_append(spark, str(tmp_path), output=str(tmp_path))
    assert to_sorted_tuples(summary_df, "product_name", "observations", "added") == [
        ("Rice", 2, 0)
    ]
    ledger_df = Snapshot.latest(spark, str(tmp_path)).read("loaded_sheets")
    assert to_sorted_tuples(ledger_df, "source_file") == [("one.csv",), ("two.csv",)]


def test_append_from_drop_folders_loads_only_new_sheets(
    spark, source, output, tmp_path
):
    loads.sheets_to_warehouse(spark, source, output=output)
    late_sheets = {
        ("StoreA", "a_2026-03-30.csv"): CSV_HEADER + b"Rice,Other,g,1,190\nJam,,,,80\n"
    }
    loads.warehouse_append(
        spark,
        source,
        output=output,
        folders=write_store_folders(tmp_path, SHEETS | late_sheets),
    )
    snapshot = Snapshot.latest(spark, output)
    assert to_records(snapshot.read("load_report")) == [
        {"loaded": 2, "skipped": 0, "ignored": 8}
    ]
    assert to_sorted_tuples(snapshot.read("dim_products"), "product_name", "unit") == [
        ("Jam", None),
        ("Rice", "Kg"),
        ("Sugar", "kg"),
        ("Tea", "g"),
    ]


def test_id_block_is_allocated_below_used_range_to_avoid_overflow():
    assert IdBlock.beside(3, 9).first == 10
    assert IdBlock.beside(3, 2**63 - 1).first == 3 - 2**56
    with pytest.raises(OverflowError):
        IdBlock.beside(-(2**63), 2**63 - 1)


@pytest.mark.parametrize(
    ("step", "key", "statement"),
    [
        (ingest.product_dimension_build, "product_id", "master_products"),
        (ingest.date_dimension_build, "date_id", "master_dates"),
    ],
)
def test_dimensions_match_plain_sql(spark, tables, step, key, statement):
    dimension = step(spark, tables).toArrow()
    attributes = dimension.drop_columns(key)
    expected = run_sql(tables, plain_sql.build_statement(statement))
    assert_same_rows(attributes, expected.select(attributes.column_names))
    assert_unique_ids({key: to_records(dimension)})


def test_clean_rows_export_round_trip(spark, awkward_tables, output):
    clean_df = ingest.clean_price_rows(spark, awkward_tables, output=output)
    assert_same_rows(Snapshot.latest(spark, output).read("clean_rows"), clean_df)
    (csv_path,) = Path(output).glob("clean_rows/*/*.csv")
    assert csv_path.read_text().startswith(
        "row_id,price_date,store_name,product_name,price,"
    )
