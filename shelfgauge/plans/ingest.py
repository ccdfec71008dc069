"""Ingestion steps that can be run independently to preview a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.sql import exprs
from shelfgauge.operators import cleaning, dimensions
from shelfgauge.operators.dimensions import MASTER_ORDER, IdBlock
from shelfgauge.operators.joins import lookup
from shelfgauge.sources import sheets
from shelfgauge.sources.master_files import MASTER_HEADERS, read_master_file
from shelfgauge.sources.scratch import materialize, temporary_tables
from shelfgauge.sources.snapshots import publishing
from shelfgauge.sources.warehouse import Warehouse


def sheet_file_log(
    spark: SparkSession, location: str, *, folders: Mapping[str, str] | None = None
) -> DataFrame:
    """List every source file with its load status and the date parsed from its name.

    The status is 'loaded', with a row count, or the first reason to skip the file: 'ignored'
    (neither .csv nor .xlsx), 'no_date', 'bad_date' or 'unreadable'. Files are read from `folders`
    (keyed by store) if given, otherwise from the sheet_files table.
    """
    return sheets.get_file_log(
        sheets.scan_sheets(sheets.get_source_files(spark, location, folders))
    )


def duplicate_sheets(
    spark: SparkSession, location: str, *, folders: Mapping[str, str] | None = None
) -> DataFrame:
    """List loadable files that are byte-identical to another file for the same store and date.

    A load double-counts these duplicates, so they should be removed first. The file with the
    shortest name is treated as the original. Only digests are shuffled, never file contents.
    """
    keys = ["store_name", "price_date", "digest"]
    scan = sheets.scan_sheets(
        sheets.get_source_files(spark, location, folders), digests=True
    )
    loaded = scan.where("digest IS NOT NULL")
    files = materialize(
        loaded.selectExpr("file_id", "source_file AS file_name", *keys), "digests"
    )
    original_expr = "min(struct(length(file_name), file_name, file_id)) AS original"
    originals = (
        files.groupBy(*keys)
        .agg(*exprs(original_expr, "count(*) AS files"))
        .where("files > 1")
    )
    return (
        lookup(files, originals, keys, spread_by="file_id", bound=files, remeasure=True)
        .where("file_id != original.file_id")
        .selectExpr(
            "file_id",
            "store_name",
            "price_date",
            "file_name",
            "original.file_name AS copy_of",
        )
    )


def csv_sheet_scan(
    spark: SparkSession, location: str, *, folders: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the dated, readable CSV sheets as raw strings, matching columns by header name."""
    return _scan_rows_by_suffix(
        sheets.get_source_files(spark, location, folders), ".csv"
    )


def workbook_sheet_scan(
    spark: SparkSession, location: str, *, folders: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the first worksheet of each dated, readable XLSX workbook as raw strings."""
    return _scan_rows_by_suffix(
        sheets.get_source_files(spark, location, folders), ".xlsx"
    )


def clean_price_rows(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Normalise the master rows' two source formats, parse their prices and export them as CSV.

    Rows with a missing name or price are kept, so the export accounts for every collected row.
    """
    cleaned = _clean_master_rows(Warehouse.open(spark, location)).selectExpr(
        "row_id", "price_date", "store_name", *cleaning.CLEAN_COLUMNS, "source_file"
    )
    with publishing(spark, output, "clean_price_rows") as draft:
        draft.write("clean_rows", cleaned, file_format="csv")
    return cleaned


def cleaning_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Count rows without a valid price or name per store, to detect bad feeds."""
    return cleaning.quality_report(_clean_master_rows(Warehouse.open(spark, location)))


def product_dimension_build(spark: SparkSession, location: str) -> DataFrame:
    """Build the product dimension with one row per name, keeping the earliest value on conflict."""
    products = dimensions.products(
        _clean_master_rows(Warehouse.open(spark, location)), MASTER_ORDER
    )
    return products.selectExpr(f"{IdBlock().next_id} AS product_id", "*")


def date_dimension_build(spark: SparkSession, location: str) -> DataFrame:
    """Build the date dimension from the master rows' collection dates."""
    dates = dimensions.build_date_dimension(
        Warehouse.open(spark, location)["master_rows"]
    )
    return dates.selectExpr(f"{IdBlock().next_id} AS date_id", "*")


def fact_key_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Look up each master row's surrogate keys and report the reason if it would be rejected.

    This is a dry run against the existing dimensions and does not modify them.
    """
    warehouse = Warehouse.open(spark, location)
    keyed = dimensions.with_fact_keys(
        _clean_master_rows(warehouse),
        warehouse["dim_dates"],
        warehouse["dim_stores"],
        warehouse["dim_products"],
        spread_by="row_id",
    )
    return keyed.selectExpr(
        "row_id",
        "date_id",
        "store_id",
        "product_id",
        "price",
        """CASE WHEN price IS NULL THEN 'no_price'
                WHEN product_name IS NULL THEN 'no_name'
                WHEN date_id IS NULL THEN 'unknown_date'
                WHEN store_id IS NULL THEN 'unknown_store'
                WHEN product_id IS NULL THEN 'unknown_product'
                ELSE 'loaded' END AS outcome""",
    )


def master_file_fallback(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Export the master rows as a flat CSV and return the rows that the dashboard can use.

    `price_dashboard_refresh` falls back to this export when there is no warehouse.
    """
    with publishing(spark, output, "master_file_fallback") as draft:
        draft.write(
            "master_file",
            Warehouse.open(spark, location)["master_rows"],
            file_format="csv",
        )
    return cleaning.select_plain_prices(draft.read("master_file"), "row_id")


@temporary_tables()
def sheets_to_master_file(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union all sheets into a master CSV with their original headers and return its valid rows.

    Valid rows have a plain positive number in the Price column and are read back from master_file.
    Also writes sheet_log and row_report (total, valid and dropped rows per store) to `output`.
    """
    scan = materialize(
        sheets.scan_sheets(sheets.get_source_files(spark, location, folders)), "sheets"
    )
    raw_rows = sheets.get_data_rows(scan).select(*MASTER_HEADERS.values())
    with publishing(spark, output, "sheets_to_master_file") as draft:
        draft.write("sheet_log", sheets.get_file_log(scan))
        draft.write(
            "master_file", raw_rows, file_format="csv", titles=list(MASTER_HEADERS)
        ).result()
        valid_rows = cleaning.select_plain_prices(
            read_master_file(spark, *draft.paths("master_file"))
        )
        flagged = raw_rows.selectExpr("store_name", "false AS is_served")
        flagged = flagged.union(valid_rows.selectExpr("store_name", "true"))
        count_exprs = (
            "count_if(NOT is_served) AS stacked",
            "count_if(is_served) AS served",
        )
        report = flagged.groupBy("store_name").agg(
            *exprs(*count_exprs, "stacked - served AS dropped")
        )
        draft.write("row_report", report)
    return valid_rows


def _scan_rows_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    return sheets.get_data_rows(
        sheets.scan_sheets(files.where(f"endswith(file_name, '{suffix}')"))
    )


def _clean_master_rows(source: Warehouse) -> DataFrame:
    return cleaning.clean_raw_prices(source["master_rows"])
