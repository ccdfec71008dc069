"""Full and incremental loads of cleaned price rows into the star schema."""

import logging
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfgauge.concurrency import run_concurrently
from shelfgauge.functions.sql import exprs
from shelfgauge.operators import cleaning, dimensions
from shelfgauge.operators.dimensions import IdBlock
from shelfgauge.operators.joins import hot_key_shares, lookup
from shelfgauge.schemas import WAREHOUSE_TABLES
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.snapshots import Draft, read_parquet
from shelfgauge.sources.warehouse import HOT_PRODUCTS, LINEAGE, Warehouse

log = logging.getLogger(__name__)

LOADABLE_CONDITION = "product_name IS NOT NULL AND price IS NOT NULL"

# Loads with fewer facts per day are written unpartitioned to avoid small files.
MIN_FACTS_PER_PARTITION = 1_000_000

# The (surrogate key, natural key) of each dimension.
_DIMENSION_KEYS = {
    "dim_stores": ("store_id", "store_name"),
    "dim_categories": ("category_id", "category_name"),
    "dim_dates": ("date_id", "price_date"),
    "dim_products": ("product_id", "product_name"),
}
_FACT_ID_COLUMNS = ("price_id", "date_id", "store_id", "product_id")
_ID_COLUMNS = (*_FACT_ID_COLUMNS, "category_id")
_SHEET_KEYS = ("store_name", "source_file")
# A product is no longer tracked as a hot key once its share of all facts drops to this threshold.
_COOLED = 1e-6


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load, by outcome.

    `loaded` rows were inserted as facts with ids from `fact_ids`, `skipped` rows lack a name or a
    price, and `ignored` rows belong to sheets that were already loaded.
    """

    loaded: int
    skipped: int
    ignored: int
    fact_ids: IdBlock


def build_star_schema(
    draft: Draft, rows: DataFrame, order: Sequence[str]
) -> LoadReport:
    """Write the five tables from cleaned rows. `order` determines each product's earliest row."""
    draft.properties |= {LINEAGE: uuid.uuid4().hex, HOT_PRODUCTS: {}, "facts": 0}
    return _StarSchemaLoader(
        draft, order, dict.fromkeys(_ID_COLUMNS, IdBlock())
    ).insert(rows)


def shallow_clone(draft: Draft, base: Warehouse) -> None:
    """Add any missing star schema tables to `draft` by referencing the current files of `base`."""
    for name, schema in WAREHOUSE_TABLES.items():
        if name not in draft.tables:
            draft.borrow(name, schema, base.pinned_paths(name))


def append(
    draft: Draft, base: Warehouse, rows: DataFrame, order: Sequence[str]
) -> LoadReport:
    """Append the sheets not yet loaded into `base`. Existing files are shared, never rewritten."""
    shallow_clone(draft, base)
    sheets = _update_loaded_sheets(draft)
    existing = lookup(sheets, base["dim_stores"], ["store_id"], spread_by="source_file")
    new_rows = lookup(
        rows,
        existing,
        _SHEET_KEYS,
        "left_anti",
        spread_by=_sort_key_expr(order),
        bound=sheets,
    )
    id_blocks, new_rows, input_count = run_concurrently(
        draft.spark,
        lambda: _allocate_id_blocks(base, sheets),
        lambda: materialize(new_rows, "fresh-rows"),
        rows.count,
    )
    if new_rows.isEmpty():
        return LoadReport(0, 0, input_count, id_blocks["price_id"])
    return _StarSchemaLoader(draft, order, id_blocks).insert(new_rows, input_count)


def _update_loaded_sheets(draft: Draft) -> DataFrame:
    """Update and return loaded_sheets, which tracks the source sheets and id ranges of the facts.

    Only fact directories added since the last update are read, so daily appends do not slow down
    as the history grows.
    """
    paths = draft.paths("fact_prices")
    new_paths = paths[draft.properties.get("fact_paths_in_ledger", 0) :]
    draft.properties["fact_paths_in_ledger"] = len(paths)
    if not new_paths and "loaded_sheets" in draft.tables:
        return draft.read("loaded_sheets")
    range_exprs = (
        f"{fn}({key}) AS {fn}_{key}"
        for key in _FACT_ID_COLUMNS
        for fn in ("min", "max")
    )
    facts = read_parquet(draft.spark, new_paths, WAREHOUSE_TABLES["fact_prices"])
    sheets = facts.groupBy("store_id", "source_file").agg(*exprs(*range_exprs))
    draft.write("loaded_sheets", sheets, append=True).result()
    return draft.read("loaded_sheets")


def _allocate_id_blocks(base: Warehouse, sheets: DataFrame) -> dict[str, IdBlock]:
    """Allocate a block of unused ids for each id column.

    Orphaned foreign keys count as used, so that they cannot end up referencing a new row.
    """
    range_exprs = (
        f"array(min(min_{key}), max(max_{key})) AS {key}" for key in _FACT_ID_COLUMNS
    )
    range_dfs = [sheets.selectExpr(*range_exprs)]
    for name in _DIMENSION_KEYS:
        keys = [column for column in base[name].columns if column in _ID_COLUMNS]
        range_exprs = (f"array(min({key}), max({key})) AS {key}" for key in keys)
        range_dfs.append(base[name].selectExpr(*range_exprs))
    id_ranges = run_concurrently(base.spark, *(df.first for df in range_dfs))
    return {
        key: IdBlock.beside(
            *(bound for row in id_ranges if key in row for bound in row[key])
        )
        for key in _ID_COLUMNS
    }


@dataclass(frozen=True)
class _StarSchemaLoader:
    """Inserts into a draft's tables, loading each dimension before the table that references it."""

    draft: Draft
    order: Sequence[str]
    ids: Mapping[str, IdBlock]

    def insert(self, rows: DataFrame, input_count: int | None = None) -> LoadReport:
        """Load `rows`. `input_count` is the row count before dropping already loaded sheets."""
        products = dimensions.products(rows, self.order, row_count="count(*)")
        (loaded, skipped, num_days), products = run_concurrently(
            self.draft.spark,
            lambda: self._insert_labels(rows),
            lambda: materialize(products, "products"),
        )
        categorised = self._with_id(
            products, "dim_categories", spread_by="product_name"
        )
        self._insert_missing("dim_products", categorised)
        self._insert_facts(
            rows, partitioned=loaded >= num_days * MIN_FACTS_PER_PARTITION
        )
        if HOT_PRODUCTS in self.draft.properties and loaded:
            self._note_hot_products(products, loaded)
        ignored = 0 if input_count is None else input_count - loaded - skipped
        log.info("rows loaded: %d, skipped: %d, ignored: %d", loaded, skipped, ignored)
        return LoadReport(loaded, skipped, ignored, self.ids["price_id"])

    def _insert_labels(self, rows: DataFrame) -> tuple[int, int, int]:
        """Populate the store, category and date dimensions in one pass over `rows`.

        Returns the counts of loadable rows, skipped rows and distinct dates.
        """
        counts = rows.groupBy("price_date", "store_name", "category_name").agg(
            *exprs(
                f"count_if({LOADABLE_CONDITION}) AS loaded",
                "count(*) - loaded AS skipped",
            )
        )
        counts = materialize(counts, "labels")
        candidates = {
            "dim_stores": counts.selectExpr("store_name").distinct(),
            "dim_categories": counts.selectExpr("category_name").dropna().distinct(),
            "dim_dates": dimensions.build_date_dimension(counts),
        }
        totals = counts.selectExpr(
            "coalesce(sum(loaded), 0)",
            "coalesce(sum(skipped), 0)",
            "size(collect_set(price_date))",
        )
        inserts = (
            partial(self._insert_missing, *table) for table in candidates.items()
        )
        return run_concurrently(self.draft.spark, totals.first, *inserts)[0]

    def _insert_missing(self, dimension: str, candidates: DataFrame) -> None:
        key, _ = _DIMENSION_KEYS[dimension]
        if dimension in self.draft.tables:
            candidates = (
                self._with_id(candidates, dimension).where(f"{key} IS NULL").drop(key)
            )
        self._write(dimension, key, candidates).result()

    def _insert_facts(self, rows: DataFrame, partitioned: bool) -> None:
        loadable = cleaning.filter_by_price(rows, LOADABLE_CONDITION)
        dim_tables = map(self.draft.read, ("dim_dates", "dim_stores", "dim_products"))
        facts = dimensions.with_fact_keys(
            loadable, *dim_tables, _sort_key_expr(self.order)
        )
        facts = facts.selectExpr(
            "date_id", "store_id", "product_id", "price", "source_file"
        )
        # Cluster facts by date to enable data skipping on date filters. Unlike a repartition, a
        # rebalance splits a skewed date across several tasks.
        clustered = facts.hint("rebalance", "date_id").sortWithinPartitions(
            "date_id", "store_id"
        )
        self._write(
            "fact_prices", "price_id", clustered, "date_id" if partitioned else None
        )

    def _note_hot_products(self, products: DataFrame, loaded: int) -> None:
        """Record each hot product's share of the facts so that queries need not sample for skew."""
        counts = self._with_id(
            products.select("product_name", "row_count"), "dim_products"
        )
        properties = self.draft.properties
        properties["facts"] += loaded
        new_fraction = loaded / properties["facts"]
        previous_shares = properties[HOT_PRODUCTS].items()
        shares = Counter(
            {key: (1 - new_fraction) * share for key, share in previous_shares}
        )
        for key, share in hot_key_shares(counts, ["product_id"], "row_count").items():
            shares[str(key)] += new_fraction * share
        properties[HOT_PRODUCTS] = {
            key: share for key, share in shares.items() if share > _COOLED
        }

    def _with_id(
        self, rows: DataFrame, dimension: str, spread_by: str | None = None
    ) -> DataFrame:
        key, natural_key = _DIMENSION_KEYS[dimension]
        return dimensions.with_surrogate_key(
            rows, self.draft.read(dimension), natural_key, key, spread_by
        )

    def _write(
        self, table: str, key: str, rows: DataFrame, partition_by: str | None = None
    ) -> Future[DataFrame]:
        rows_with_ids = rows.selectExpr(
            f"{self.ids[key].next_id} AS {key}",
            "*",
            "current_timestamp() AS created_at",
        )
        conformed = rows_with_ids.to(StructType.fromDDL(WAREHOUSE_TABLES[table]))
        return self.draft.write(
            table, conformed, append=True, partition_by=partition_by
        )


def _sort_key_expr(order: Sequence[str]) -> str:
    return f"struct({', '.join(order)})"
