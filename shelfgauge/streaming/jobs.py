"""Incremental processing jobs.

Each job reads the new files of one table at `location`, updates its tables at `output`, then stops
and returns the full result. Jobs can be scheduled at any frequency with the same `output`: the
result does not depend on arrival order, batch size or restarts.
"""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.sql import exprs
from shelfgauge.operators import baskets, cleaning, dimensions, outliers, staples
from shelfgauge.operators.dimensions import MASTER_ORDER, PRODUCT_ATTRIBUTES, IdBlock
from shelfgauge.operators.joins import lookup
from shelfgauge.operators.observations import (
    join_fact_dimensions,
    get_shelf_prices,
    summarise_by_store_day,
)
from shelfgauge.operators.summaries import (
    PRICE_STAT_COLUMNS,
    merge,
    merge_measure_exprs,
    summarise,
)
from shelfgauge.sources import sheets
from shelfgauge.sources.drop_folders import list_files
from shelfgauge.sources.scratch import (
    materialize,
    new_scratch_location,
    temporary_tables,
)
from shelfgauge.sources.snapshots import Draft, Snapshot, revising
from shelfgauge.sources.warehouse import Warehouse
from shelfgauge.streaming.batches import (
    process_new_facts,
    process_new_files,
    read_table_stream,
    upsert,
)

_STORE_DAY_KEYS = ("price_date", "store_name")
_FILE_METADATA_COLUMNS = ("length", "modified")


def stream_sheet_ingest(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    folders: Mapping[str, str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each new sheet exactly once, appending its cleaned rows to the `sheets` table.

    Sheets are read from `folders` (keyed by store) if given, otherwise from the `sheet_files` table.
    `sheet_log` holds one row per file with its status. An unreadable file in a folder, such as an
    upload in progress, is retried once its size or modification time changes.
    """
    if folders:
        return sheets.get_data_rows(
            _ingest_folders(spark, folders, output, files_per_batch)
        )

    def process_batch(draft: Draft, files: DataFrame) -> None:
        draft.write("sheet_log", _ingest_files(draft, files), append=True)

    stream_df = read_table_stream(spark, location, "sheet_files", files_per_batch)
    return sheets.get_data_rows(
        process_new_files(stream_df, output, "sheets", process_batch)
    )


def _ingest_files(draft: Draft, files: DataFrame) -> DataFrame:
    """Append the cleaned rows of `files` to the `sheets` table and return their log entries."""
    cleaned_df = cleaning.clean_raw_prices(sheets.scan_sheets(files))
    pending_write = draft.write(
        "sheets", cleaned_df, append=True, partition_by="status"
    )
    return sheets.get_file_log(pending_write.result())


@temporary_tables()
def _ingest_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str | None,
    files_per_batch: int | None,
) -> DataFrame:
    """Ingest new and retryable files, committing each batch together with its log entries."""
    snapshot = Snapshot.latest(spark, output or new_scratch_location(spark, "sheets"))
    files = list_files(spark, folders)
    if snapshot.tables:
        log_df = snapshot.read("sheet_log").selectExpr(
            "file_id", "(status, length, modified) AS seen"
        )
        changed_expr = "length != seen.length OR modified != seen.modified"
        files = files.join(log_df, "file_id", "left")
        files = files.where(
            f"seen IS NULL OR seen.status = 'unreadable' AND ({changed_expr})"
        )
    files = materialize(files.drop("seen"), "new-files")
    n_pending = files.count()
    n_batches = (
        math.ceil(n_pending / files_per_batch) if files_per_batch else min(n_pending, 1)
    )
    # The first run commits even if there are no files, so that readers find empty tables.
    for batch_id in range(n_batches or not snapshot.tables):
        batch_df = files.where(f"pmod(file_id, {n_batches or 1}) = {batch_id}")
        with revising(snapshot, "sheets") as snapshot:
            entries_df = _ingest_files(snapshot, batch_df).join(
                batch_df.select("file_id", *_FILE_METADATA_COLUMNS), "file_id"
            )
            snapshot.write("sheet_log", entries_df, append=True, keys=["file_id"])
    return snapshot.read("sheets")


def _combine_products(rows: DataFrame, ids: IdBlock) -> DataFrame:
    earliest_columns = [f"earliest_{name}" for name in PRODUCT_ATTRIBUTES]
    merged_df = rows.groupBy("product_name").agg(
        *exprs(
            "max(product_id) AS given_id",
            "min(first_date) AS first_date",
            "max(last_date) AS last_date",
            "sum(row_count) AS row_count",
            *(f"min({column}) AS {column}" for column in earliest_columns),
        )
    )
    return merged_df.selectExpr(
        f"coalesce(given_id, {ids.next_id}) AS product_id",
        "product_name",
        *dimensions.RESOLVED_ATTRIBUTE_EXPRS,
        "first_date",
        "last_date",
        "row_count",
        *earliest_columns,
    )


def _get_max_product_id(products: DataFrame) -> int:
    return products.selectExpr("coalesce(max(product_id), 0)").first()[0]


def stream_product_upsert(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new master rows into the product table, keeping product ids stable.

    Each attribute is stored with the sort key of its source row, so a late-arriving row with an
    earlier date can still take precedence.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        valid_df = cleaning.clean_raw_prices(batch_df).where("product_name IS NOT NULL")
        updates_df = valid_df.groupBy("product_name").agg(
            *exprs(
                "bigint(NULL) AS product_id",
                "min(price_date) AS first_date",
                "max(price_date) AS last_date",
                "count(*) AS row_count",
                *dimensions.earliest_attributes(MASTER_ORDER),
            )
        )
        max_id = draft.properties.get("highest_id")
        if max_id is None:
            max_id = (
                _get_max_product_id(draft.read("products"))
                if "products" in draft.tables
                else 0
            )
        combine = partial(_combine_products, ids=IdBlock.beside(max_id))
        written_df = upsert(
            draft, "products", ["product_name"], updates_df, combine
        ).result()
        draft.properties["highest_id"] = max(max_id, _get_max_product_id(written_df))

    stream_df = read_table_stream(spark, location, "master_rows", files_per_batch)
    products_df = process_new_files(stream_df, output, "products", process_batch)
    return products_df.selectExpr(
        "product_id",
        "product_name",
        *PRODUCT_ATTRIBUTES,
        "first_date",
        "last_date",
        "row_count",
    )


def stream_daily_store_prices(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each store's daily price summary; late-arriving facts update their original dates."""
    warehouse = Warehouse.open(spark, location)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        daily_df = summarise_by_store_day(warehouse.with_tables(fact_prices=batch_df))
        updates_df = daily_df.selectExpr(*_STORE_DAY_KEYS, *merge_measure_exprs())
        upsert(
            draft,
            "daily_store_prices",
            _STORE_DAY_KEYS,
            updates_df,
            partial(merge, keys=_STORE_DAY_KEYS),
        )

    summary_df = process_new_facts(
        warehouse, files_per_batch, output, "daily_store_prices", process_batch
    )
    return summary_df.selectExpr(*_STORE_DAY_KEYS, *PRICE_STAT_COLUMNS)


def _combine_baskets(rows: DataFrame) -> DataFrame:
    daily_items_df = (
        rows.selectExpr(*_STORE_DAY_KEYS, "inline(items)")
        .groupBy(*baskets.ITEM_DAY_KEYS)
        .agg(
            *exprs(
                "sum(observations) AS observations",
                "sum(total_price) AS total_price",
                "sum(total_price) / sum(observations) AS avg_price",
            )
        )
    )
    return baskets.daily_costs(
        daily_items_df,
        "collect_list(struct(item_name, observations, total_price)) AS items",
        "sum(observations) AS observations",
    )


@temporary_tables()
def stream_basket_cost(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each store's daily basket cost from new facts.

    Basket cost is a sum of means and is not additive, so each basket stores its per-item totals.
    """
    warehouse = Warehouse.open(spark, location)
    staples_df = staples.get_staple_products(warehouse, staples.BROAD)
    staples_df = materialize(
        staples.with_price_range(staples_df, warehouse["basket_items"]), "staples"
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        facts_df = join_fact_dimensions(warehouse.with_tables(fact_prices=batch_df))
        facts_df = lookup(facts_df, staples_df, ["product_id"], spread_by="price_id")
        daily_items_df = summarise(
            staples.filter_in_price_range(staples.with_range_check(facts_df)),
            baskets.ITEM_DAY_KEYS,
        )
        items_expr = "array(struct(item_name, observations, total_price)) AS items"
        updates_df = daily_items_df.selectExpr(*_STORE_DAY_KEYS, items_expr)
        upsert(draft, "basket_costs", _STORE_DAY_KEYS, updates_df, _combine_baskets)

    costs_df = process_new_facts(
        warehouse, files_per_batch, output, "basket_costs", process_batch
    )
    return costs_df.selectExpr(
        *_STORE_DAY_KEYS, "observations", "items_count", "basket_cost"
    )


@temporary_tables()
def stream_price_alerts(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    threshold: float = outliers.Z_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append an alert for each new master row whose price is a z-score outlier for its product.

    The baseline is computed from the warehouse history once per run and is never updated with new
    rows, so a burst of incorrect prices cannot shift it and go undetected.
    """
    history_df = get_shelf_prices(Warehouse.open(spark, location)).summary(
        "product_name"
    )
    baseline_df = materialize(outliers.get_price_baselines(history_df), "baseline")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        valid_df = cleaning.filter_by_price(
            cleaning.clean_raw_prices(batch_df), "price > 0"
        )
        scored_df = lookup(
            valid_df, baseline_df, ["product_name"], spread_by="row_id"
        ).selectExpr(
            "row_id",
            *_STORE_DAY_KEYS,
            "product_name",
            "price",
            "avg_price",
            "std_price",
            f"{outliers.z_score()} AS z_score",
        )
        draft.write(
            "alerts",
            scored_df.where(outliers.exceeds_threshold_expr("z_score", threshold)),
            append=True,
        )

    stream_df = read_table_stream(spark, location, "master_rows", files_per_batch)
    return process_new_files(stream_df, output, "alerts", process_batch)
