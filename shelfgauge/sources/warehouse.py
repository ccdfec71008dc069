"""Open a folder of warehouse tables for analysis."""

import copy
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfgauge import schemas
from shelfgauge.sources.snapshots import Snapshot, read_parquet
from shelfgauge.sources.storage import estimated_bytes, with_split_limit

# All load jobs share one owner, so any of them can write to the output of another.
WAREHOUSE_OWNER = "warehouse"

# Property keys of a published warehouse: its lineage ID (changed by a rebuild, preserved by
# appends) and the fraction of fact rows belonging to each hot product.
LINEAGE, HOT_PRODUCTS = "lineage", "hot_products"

# A task buffers all the fact rows it sends to a wide shuffle, at about ten times their stored size.
SMALL_SPLIT_BYTES = 32 * 2**20


class Warehouse:
    """The star schema at a location, plus the input and definition tables stored with it.

    A table name resolves to the table published by the latest load, falling back to the Parquet
    file or folder `<location>/<name>.parquet`. The version is pinned when the warehouse is opened.
    """

    def __init__(self, snapshot: Snapshot):
        self.spark = snapshot.spark
        self.snapshot = snapshot
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open the latest snapshot of the warehouse at `location`."""
        return cls(Snapshot.latest(spark, location))

    @classmethod
    def open_for_shuffle(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open with fact splits capped at `SMALL_SPLIT_BYTES`, for shuffling unaggregated facts."""
        warehouse = cls.open(spark, location)
        name = "fact_prices"
        if estimated_bytes(warehouse[name]) <= SMALL_SPLIT_BYTES:
            return warehouse
        read_session = with_split_limit(spark, SMALL_SPLIT_BYTES)
        facts_df = read_parquet(
            read_session, warehouse.paths(name), schemas.TABLES[name]
        )
        # A union runs in the session of its first branch, which the optimizer prunes as empty.
        return warehouse.with_tables(
            fact_prices=warehouse[name].limit(0).union(facts_df)
        )

    def __contains__(self, name: str) -> bool:
        return name in self.snapshot.tables or self.snapshot.folder.exists(
            f"{name}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_parquet(
                self.spark, self.paths(name), schemas.TABLES[name]
            )
        return self._opened[name]

    def exists(self) -> bool:
        """Return whether the fact table and all four dimension tables exist."""
        return all(name in self for name in schemas.WAREHOUSE_TABLES)

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's files or folders."""
        if name in self.snapshot.tables:
            return self.snapshot.paths(name)
        return [f"{self.snapshot.folder.uri}/{name}.parquet"]

    def pinned_paths(self, name: str) -> list[str]:
        """Return paths that will always contain exactly the table's current rows.

        Published folders are immutable, but an unversioned folder may grow, so list its files.
        """
        if name in self.snapshot.tables:
            return self.snapshot.paths(name)
        return sorted(
            unquote(uri).replace(":///", ":/", 1) for uri in self[name].inputFiles()
        )

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy of this warehouse with the given tables overridden. Nothing is written."""
        warehouse_copy = copy.copy(self)
        warehouse_copy._opened = self._opened | tables
        return warehouse_copy

    def on_dates(self, dates_df: DataFrame) -> "Warehouse":
        """Return a copy of this warehouse filtered to a subset of its date dimension.

        Facts are stored by day, so the range of the selected date IDs is pushed down to the fact
        scan, which prunes the partitions or row groups outside that range.
        """
        min_id, max_id = dates_df.selectExpr("min(date_id)", "max(date_id)").first()
        predicate = (
            "false" if min_id is None else f"date_id BETWEEN {min_id} AND {max_id}"
        )
        return self.with_tables(
            dim_dates=dates_df, fact_prices=self["fact_prices"].where(predicate)
        )
