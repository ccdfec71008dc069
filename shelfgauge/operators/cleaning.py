"""Normalise raw string columns from both header formats into canonical price rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfgauge.functions.numbers import percent
from shelfgauge.functions.sql import exprs
from shelfgauge.functions.text import parse_number, parse_price, null_if_missing
from shelfgauge.schemas import CELL_COLUMNS

CLEAN_COLUMNS = ("product_name", "price", "category_name", "unit", "quantity")


def clean_raw_prices(raw_df: DataFrame) -> DataFrame:
    """Replace the ten raw columns with `CLEAN_COLUMNS` without dropping any rows.

    If a row has values in both header formats, the first takes precedence, except for category.
    """

    def coalesce_columns(preferred: str, fallback: str) -> str:
        return f"coalesce({null_if_missing(preferred)}, {null_if_missing(fallback)})"

    return raw_df.selectExpr(
        f"* EXCEPT ({', '.join(CELL_COLUMNS)})",
        f"{coalesce_columns('name_1', 'name_2')} AS product_name",
        f"coalesce({parse_price('price_1')}, {parse_price('price_2')}) AS price",
        f"{coalesce_columns('category_2', 'category_1')} AS category_name",
        f"{coalesce_columns('unit_1', 'unit_2')} AS unit",
        f"{coalesce_columns('quantity_1', 'quantity_2')} AS quantity",
    )


def filter_by_price(df: DataFrame, condition: str) -> DataFrame:
    """Filter cleaned rows by a price condition, parsing each price only once.

    The generator blocks predicate pushdown. Without it, Catalyst would inline the parsing
    expression into every clause of the filter.
    """
    return df.withColumn("price", expr("explode(array(price))")).where(condition)


def quality_report(df: DataFrame) -> DataFrame:
    """Report missing prices, missing names and price statistics per store for cleaned rows."""
    return df.groupBy("store_name").agg(
        *exprs(
            "count(*) AS total_rows",
            "count(price) AS valid_prices",
            "total_rows - valid_prices AS missing_prices",
            f"{percent('missing_prices', 'total_rows')} AS missing_pct",
            "count_if(product_name IS NULL) AS missing_names",
            "avg(price) AS avg_price",
            "min(price) AS min_price",
            "max(price) AS max_price",
        )
    )


def select_plain_prices(master_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select master rows that have a positive numeric price in the first header format.

    These rows can be used without running the load step.
    """
    price_expr = parse_number("replace(price_1, ',')")
    prices_df = master_df.selectExpr(
        *extra_cols,
        "price_date",
        "store_name",
        f"{null_if_missing('name_1')} AS product_name",
        f"{null_if_missing('category_1')} AS category_name",
        f"{price_expr} AS price",
    )
    return filter_by_price(prices_df, "price > 0")
