"""Warehouse load jobs.

Each job reads from `location` and publishes the star schema to `output` atomically, so a failed job
can be rerun and readers never see a partial load. Views are defined over the published tables, so
SQL queries on that location see the new version immediately.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.sql import exprs, is_in
from shelfgauge.operators import baskets, cleaning, loading, staples, views
from shelfgauge.operators.dimensions import MASTER_ORDER
from shelfgauge.operators.observations import get_all_prices
from shelfgauge.operators.significance import STORE_A, STORE_B
from shelfgauge.operators.summaries import merge, summarise
from shelfgauge.schemas import DEFINITION_TABLES, REFERENCE_TABLES
from shelfgauge.sources import sheets
from shelfgauge.sources.scratch import (
    materialize,
    new_scratch_location,
    temporary_tables,
)
from shelfgauge.sources.snapshots import Draft, Snapshot, publishing, revising
from shelfgauge.sources.warehouse import WAREHOUSE_OWNER, Warehouse

log = logging.getLogger(__name__)


def sheets_to_warehouse(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    folders: Mapping[str, str] | None = None,
    required_stores: Sequence[str] = (STORE_A, STORE_B),
    export_csv: bool = True,
) -> DataFrame:
    """Rebuild the warehouse from the stores' sheets and return the published facts.

    Sheets are read from `folders` (keyed by store) if given, otherwise from the sheet_files table.
    Also writes sheet_log, cleaning_report, load_report and, with `export_csv`, clean_rows. Fails
    without changing the existing warehouse if any of `required_stores` has no loadable sheet.
    """
    warehouse = _load_sheets(
        spark, location, output, folders, required_stores, export_csv
    )
    views.register_temp_views(warehouse)
    return get_all_prices(warehouse).rows(
        "price_date",
        "store_name",
        "product_name",
        "category_name",
        "unit",
        "quantity",
        "price",
        "source_file",
    )


def sheets_to_basket_cost(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    folders: Mapping[str, str] | None = None,
    required_stores: Sequence[str] = (STORE_A, STORE_B),
) -> DataFrame:
    """Rebuild the warehouse from the stores' sheets, then compute daily basket costs."""
    warehouse = _load_sheets(
        spark, location, output, folders, required_stores, export_csv=False
    )
    facts = staples.get_basket_facts(warehouse, staples.BROAD)
    return baskets.daily_costs(summarise(facts, baskets.ITEM_DAY_KEYS))


def warehouse_full_refresh(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the master rows and return per-table and skipped row counts."""
    source = Warehouse.open(spark, location)
    with temporary_tables(), publishing(spark, output, WAREHOUSE_OWNER) as draft:
        report = loading.build_star_schema(
            draft, cleaning.clean_raw_prices(source["master_rows"]), MASTER_ORDER
        )
        _finalise_load(draft, source, report)
    warehouse = Warehouse(draft)
    views.register_temp_views(warehouse)
    skipped = draft.read("load_report").selectExpr("'skipped'", "skipped")
    return views.count_table_rows(warehouse).toDF("entry", "row_count").union(skipped)


def warehouse_append(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Incrementally load the master rows, or the sheets in `folders`, into a warehouse.

    The target is the warehouse at `output`. If it does not exist, it starts as a shallow clone of
    the one at `location`, sharing its current files but not later ones. Already loaded sheets,
    identified by store and file name, are ignored, so the job is idempotent. Returns one row per
    listing with its total and `added` observation counts; load_report counts the ignored, skipped
    and loaded rows.
    """
    source = Warehouse.open(spark, location)
    target = Warehouse.open(
        spark, output or new_scratch_location(spark, WAREHOUSE_OWNER)
    )
    with temporary_tables(), revising(target.snapshot, WAREHOUSE_OWNER) as draft:
        if folders:
            file_log, cleaned = _read_sheets(spark, location, folders)
            draft.write("sheet_log", file_log)
        else:
            cleaned = cleaning.clean_raw_prices(source["master_rows"])
        order = sheets.SHEET_ORDER if folders else MASTER_ORDER
        report = loading.append(
            draft, target if target.exists() else source, cleaned, order
        )
        _finalise_load(draft, source, report)

    merged = Warehouse(draft)
    flagged = merged["fact_prices"].selectExpr(
        "*", f"{report.fact_ids.holds('price_id')} AS is_new"
    )
    keys = ("store_name", "product_name", "category_name")
    partial_aggs = get_all_prices(
        merged.with_tables(fact_prices=flagged), dated=False
    ).parts(*keys, "is_new")
    listings = merge(partial_aggs, keys, "sum(IF(is_new, observations, 0)) AS added")
    return listings.selectExpr(*keys, "observations", "added", "avg_price")


@temporary_tables()
def _load_sheets(
    spark: SparkSession,
    location: str,
    output: str | None,
    folders: Mapping[str, str] | None,
    required_stores: Sequence[str],
    export_csv: bool,
) -> Warehouse:
    file_log, cleaned = _read_sheets(spark, location, folders, required_stores)
    with publishing(spark, output, WAREHOUSE_OWNER) as draft:
        draft.write("sheet_log", file_log)
        draft.write("cleaning_report", cleaning.quality_report(cleaned))
        if export_csv:
            columns = (
                "price_date",
                "store_name",
                *cleaning.CLEAN_COLUMNS,
                "source_file",
            )
            draft.write("clean_rows", cleaned.selectExpr(*columns), file_format="csv")
        report = loading.build_star_schema(draft, cleaned, sheets.SHEET_ORDER)
        _finalise_load(draft, Warehouse.open(spark, location), report)
    return Warehouse(draft)


def _read_sheets(
    spark: SparkSession,
    location: str,
    folders: Mapping[str, str] | None,
    required_stores: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the file log and cleaned rows. The scan is materialised because decoding is costly."""
    scan = sheets.scan_sheets(sheets.get_source_files(spark, location, folders))
    scan = materialize(cleaning.clean_raw_prices(scan), "sheets")
    file_log = sheets.get_file_log(scan)
    missing_stores = set(required_stores)
    stores_expr = (
        f"collect_set(store_name) FILTER (WHERE {is_in('store_name', required_stores)})"
    )
    for status, count, stores in (
        file_log.groupBy("status").agg(*exprs("count(*)", stores_expr)).collect()
    ):
        if status == "loaded":
            missing_stores -= set(stores)
        else:
            log.warning("files skipped as %s: %d", status, count)
    if missing_stores:
        raise ValueError(
            f"no loadable sheet for {', '.join(sorted(missing_stores))}; see sheet_file_log"
        )
    return file_log, sheets.get_data_rows(scan)


def _finalise_load(draft: Draft, source: Warehouse, report: loading.LoadReport) -> None:
    """Write the load report and carry over the definition and reference tables.

    Tables already published in the output are kept; missing ones reference the source's files.
    """
    count_exprs = (
        f"{getattr(report, name)}L AS {name}"
        for name in ("loaded", "skipped", "ignored")
    )
    draft.write("load_report", draft.spark.sql(f"SELECT {', '.join(count_exprs)}"))
    published = Snapshot.latest(draft.spark, draft.folder.uri).tables
    for name, schema in (DEFINITION_TABLES | REFERENCE_TABLES).items():
        if name in published:
            draft.tables[name] = published[name]
        elif name in source and name not in Warehouse(draft):
            draft.borrow(name, schema, source.paths(name))
