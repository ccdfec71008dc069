"""Maintenance jobs for the basket definitions and the product catalogue."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.concurrency import run_concurrently
from shelfgauge.operators import keywords, loading, pack_sizes
from shelfgauge.operators.definitions import definition_report
from shelfgauge.operators.observations import with_category_names
from shelfgauge.schemas import DEFINITION_TABLES, TABLES
from shelfgauge.sources.definition_files import read_definitions, write_definitions
from shelfgauge.sources.scratch import (
    materialize,
    new_scratch_location,
    temporary_tables,
)
from shelfgauge.sources.snapshots import publishing, read_parquet, revising
from shelfgauge.sources.warehouse import WAREHOUSE_OWNER, Warehouse

log = logging.getLogger(__name__)


@temporary_tables()
def basket_definition_load(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load basket items, rules and brand lists from CSV and validate them against the products.

    `folder` contains basket_items.csv, basket_rules.csv and brand_terms.csv. If it is omitted, the
    definitions at `location` are exported and reloaded. The tables are published to the warehouse
    at `output`, which is shallow-cloned from `location` if it does not exist. If a file is
    malformed or a definition is 'invalid', the existing definitions are left unchanged.
    """
    source = Warehouse.open(spark, location)
    csv_folder = folder or new_scratch_location(spark, "definitions")

    def load_table(name: str) -> tuple[str, DataFrame]:
        if not folder:
            write_definitions(source[name], csv_folder, name)
        return name, read_definitions(spark, csv_folder, name)

    tables = dict(
        run_concurrently(
            spark, *(partial(load_table, name) for name in DEFINITION_TABLES)
        )
    )
    staged = source.with_tables(**tables)
    if "dim_products" not in source:
        staged = staged.with_tables(
            dim_products=read_parquet(spark, [], TABLES["dim_products"])
        )
    report = materialize(definition_report(staged), "definition-report", lasting=True)
    if invalid_count := report.where("status = 'invalid'").count():
        log.warning(
            "invalid definitions: %d; the earlier ones stay in force", invalid_count
        )
        return report

    target = Warehouse.open(
        spark, output or new_scratch_location(spark, WAREHOUSE_OWNER)
    )
    with revising(target.snapshot, WAREHOUSE_OWNER) as draft:
        if source.exists() and not target.exists():
            loading.shallow_clone(draft, source)
        for name, df in tables.items():
            draft.write(name, df)
    return report


def product_pack_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's pack size in kilograms, litres or pieces, along with its source.

    `size_source` is 'columns' for a positive quantity in a known unit, 'name' for the last size
    parsed from the product name (e.g. 500 ml in 'Soda 6x500 ml'), and 'none' otherwise.
    """
    warehouse = Warehouse.open(spark, location)
    return pack_sizes.extract_product_sizes(
        warehouse["dim_products"], warehouse["unit_factors"]
    )


def product_category_fill(
    spark: SparkSession,
    location: str,
    *,
    min_support: int = keywords.MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """Suggest a category for each uncategorised product from its name's most predictive keyword.

    A keyword is a word found in at least `min_support` categorised products. All keywords are
    written to the `keywords` table at `output`. Matches are ranked by confidence, then by support.
    """
    products = with_category_names(Warehouse.open(spark, location))
    with publishing(spark, output, "product_category_fill") as draft:
        draft.write(
            "keywords", keywords.extract_category_keywords(products, min_support)
        )
    return keywords.suggest_categories(products, draft.read("keywords"))
