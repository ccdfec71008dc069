"""Read the master file, a single CSV of all sheet rows for running dashboards with no warehouse."""

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.dates import parse_date
from shelfgauge.schemas import SHEET_HEADERS
from shelfgauge.sources.csv_files import read_columns_by_header, read_header

MASTER_HEADERS = {
    "Date": "price_date",
    "Store": "store_name",
    "Source_File": "source_file",
}
MASTER_HEADERS |= SHEET_HEADERS

_SELECTED_HEADERS = ("Date", "Store", "Name", "Product_Category", "Price")


def read_master_file(spark: SparkSession, path: str) -> DataFrame:
    """Read price_date, store_name and the first dialect's name, category and price columns.

    Accepts the original sheet headers or an export of master_rows. Invalid dates become null.
    """
    column_mapping = {header: MASTER_HEADERS[header] for header in _SELECTED_HEADERS}
    if "row_id" in (headers := read_header(spark, path)) and "Date" not in headers:
        column_mapping = {name: name for name in column_mapping.values()}
    raw_df = read_columns_by_header(spark, path, column_mapping)
    return raw_df.selectExpr(
        f"{parse_date('price_date')} AS price_date", "* EXCEPT (price_date)"
    )
