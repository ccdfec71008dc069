"""Test running reports and jobs by name through the CLI and catalog."""

from datetime import date

import pytest

from shelfgauge import catalog, cli
from shelfgauge.operators import views
from tests.helpers import to_sorted_tuples
from tests.samples import sample_date, write_store_folders, write_prices


@pytest.fixture
def location(tmp_path):
    prices = [
        (0, "Joe's", "Rice", 150),
        (0, "Mart", "Rice", 170),
        (40, "Mart", "Tea", 90),
    ]
    return write_prices(tmp_path / "tables", prices)


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    assert "store_verdict" in parser.format_help()
    for name, plan in catalog.QUERIES.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert plan.__doc__.split()[0] in capsys.readouterr().out


def test_report_prints_rows_for_selected_stores(spark, location, capsys):
    cli.main(
        ["top_product_gaps", location, "--stores-a", "Mart", "--stores-b", "Joe's"]
    )
    assert "|1      |Rice        |170.0|150.0|20.0|" in capsys.readouterr().out


def test_filter_options_override_default_filters(spark, location, output):
    cli.main(
        [
            "filtered_prices",
            location,
            "--filters-first-date",
            str(sample_date(1)),
            "--save-parquet",
            output,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(output), "product_name") == [("Tea",)]


def test_warehouse_loaded_from_folders_is_queryable_with_sql(
    spark, tmp_path, output, capsys
):
    folders = write_store_folders(
        tmp_path, {("A", "2026-01-02.csv"): b"Name,Price\nTea,5\nJam,7\n"}
    )
    load_args = [
        "--folders",
        f"A={folders['A']}",
        "--required-stores",
        "A",
        "--no-export-csv",
    ]
    cli.main(["sheets_to_warehouse", str(tmp_path), *load_args, "--output", output])
    sql = "SELECT concat('total ', sum(price)) FROM Price_Details WHERE store_name = :store"
    cli.main(["adhoc_warehouse_sql", output, "--sql", sql, "--parameters", "store=A"])
    assert "total 12.0" in capsys.readouterr().out

    cli.main(["published", output])
    assert f"{output}/sheet_log/" in capsys.readouterr().out
    cli.main(["published", output, "--table", "sheet_log"])
    assert "2026-01-02.csv" in capsys.readouterr().out


def test_job_requires_output_option(location):
    with pytest.raises(SystemExit):
        cli.main(["store_verdict", location])


def test_reports_run_by_name_with_options(spark, location):
    recent_df = catalog.run(
        spark, location, "recent_daily_prices", as_of=date(2026, 1, 26), days=2
    )
    assert to_sorted_tuples(recent_df, "price_date", "store_name") == [
        (sample_date(40), "Mart")
    ]
    with pytest.raises(ValueError, match="no report"):
        catalog.run(spark, location, "horoscope")


def test_warehouse_sql_report_registers_views(spark, location):
    session = spark.newSession()
    catalog.run(session, location, "warehouse_sql_report")
    assert {table.name for table in session.catalog.listTables()} == set(
        views.SQL_NAMES
    )
    assert (
        session.sql("SELECT sum(observations) FROM daily_store_prices").first()[0] == 3
    )
