"""Atomically publish the tables that a job writes.

A job writes each table to a new folder and then publishes one small manifest that lists the
current folders of every table:

    <location>/_versions/00000002.json
    <location>/<table>/v00000002-<run>/part-*

Readers see all of a job's tables or none of them, so an interrupted job can simply be rerun.
A failed job cleans up its own output. Output from other runs is never overwritten or deleted;
`Snapshot.unused_folders` lists the folders eligible for cleanup. All manifests must be retained.
A location supports one writer at a time.
"""

import copy
import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgauge.concurrency import submit
from shelfgauge.sources.csv_files import read_csv, write_csv
from shelfgauge.sources.scratch import new_scratch_location
from shelfgauge.sources.storage import Folder, OwnFolder, escape_glob

log = logging.getLogger(__name__)

CONCURRENT_WRITES = 8

_TABLE_NAME = re.compile(r"[a-z][a-z0-9_]*")
# Naming run folders like partitions lets multiple partitioned writes be read as one table.
_RUN_PARTITION_PREFIX = "run="
_RUN_FOLDER = re.compile(r"(?:run=)?v(?P<version>[0-9]{8,})-[0-9a-f]{12}")
_PARTITION_PATH = re.compile(
    r"(?P<table>.+?)(?:/run=[^/]+|(?<=\.parquet)(?:/[^/=]+=[^/]*)+/[^/]+)"
)


@dataclass
class StoredTable:
    """A table's manifest entry, with `folders` under the location and external `borrowed` paths.

    If `keys` is set, a later appended row supersedes the earlier row with the same key. If `titles`
    is set, a CSV table uses them as its header instead of its column names.
    """

    schema: str
    file_format: str = "parquet"
    folders: list[str] = field(default_factory=list)
    borrowed: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    titles: list[str] = field(default_factory=list)


@dataclass
class Snapshot:
    """The tables at a location as of one version. Version 0 is an empty location."""

    spark: SparkSession
    folder: Folder
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> "Snapshot":
        """Load the latest snapshot published at `location`."""
        folder = Folder(spark, location)
        version = _find_latest_version(folder)
        if not version:
            return cls(spark, folder)
        manifest = json.loads(folder.read_text(_manifest_name(version)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return cls(spark, folder, version, tables, manifest["properties"])

    def paths(self, name: str) -> list[str]:
        """Return the full paths of the files or folders that make up a table."""
        return self._paths(self._table(name))

    def read(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read a table as of this version, ignoring anything published later.

        `key_filter` filters rows by key before the shuffle that finds the latest row for each key.
        """
        return self._read(self._table(name), key_filter)

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and aborted jobs that this version does not use."""
        referenced_paths = {
            path for table in self.tables.values() for path in self._paths(table)
        }
        candidate_paths = (
            f"{self.folder.uri}/{name}/{run}"
            for name in self.folder.names()
            if _TABLE_NAME.fullmatch(name)
            for run in self.folder.names(name)
            if (match := _RUN_FOLDER.fullmatch(run))
            and int(match["version"]) <= self.version
        )
        return [path for path in candidate_paths if path not in referenced_paths]

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise FileNotFoundError(
                f"no table {name} has been published at {self.folder.uri}"
            )
        return self.tables[name]

    def _paths(self, table: StoredTable) -> list[str]:
        return table.borrowed + [
            f"{self.folder.uri}/{folder}" for folder in table.folders
        ]

    def _read(
        self, table: StoredTable, key_filter: Callable | None = None
    ) -> DataFrame:
        if table.file_format == "csv":
            return read_csv(
                self.spark, self._paths(table), table.schema, bool(table.titles)
            )
        paths = self._paths(table)
        df = read_parquet(self.spark, paths, table.schema)
        if key_filter:
            df = key_filter(df)
        if table.keys and len(paths) > 1:
            rank_expr = f"row_number() OVER (PARTITION BY {', '.join(table.keys)} ORDER BY _version DESC)"
            df = df.selectExpr("*", f"{rank_expr} AS _age").where("_age = 1")
        return df.drop("_version", "_age") if table.keys else df


class Draft(Snapshot):
    """The next, uncommitted version of a location; see `publishing`."""

    def __init__(self, base: Snapshot, writer_pool: ThreadPoolExecutor, keep: bool):
        super().__init__(base.spark, base.folder, base.version + 1)
        if keep:
            self.tables = copy.deepcopy(base.tables)
            self.properties = dict(base.properties)
        self._writers = writer_pool
        self._writes: list[Future] = []
        self._made: list[OwnFolder] = []

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        append: bool = False,
        file_format: str = "parquet",
        partition_by: str | None = None,
        keys: Sequence[str] = (),
        titles: Sequence[str] = (),
    ) -> Future[DataFrame]:
        """Overwrite or append to a table asynchronously. Return a future of the rows written."""
        if keys:
            df = df.selectExpr("*", f"{self.version} AS _version")
        prefix = _RUN_PARTITION_PREFIX if partition_by else ""
        run_folder = self.folder.new_subfolder(f"{name}/{prefix}v{self.version:08d}")
        self._made.append(run_folder)
        relative_path = f"{name}/{run_folder.uri.rpartition('/')[2]}"
        schema = df.schema.toNullable().toDDL()
        entry = StoredTable(
            schema, file_format, [relative_path], keys=list(keys), titles=list(titles)
        )
        if append and name in self.tables:
            self.tables[name].folders.append(relative_path)
        else:
            self.tables[name] = copy.deepcopy(entry)

        def write_table() -> DataFrame:
            (target_path,) = self._paths(entry)
            if file_format == "csv":
                write_csv(df.toDF(*titles) if titles else df, target_path)
            else:
                df.write.parquet(target_path, partitionBy=partition_by)
            return self._read(entry)

        self._writes.append(submit(self._writers, self.spark, write_table))
        return self._writes[-1]

    def borrow(self, name: str, schema: str, paths: list[str]) -> None:
        """Register external Parquet files as a table without copying or modifying them."""
        self.tables[name] = StoredTable(schema, borrowed=list(paths))

    def _finish_writes(self) -> None:
        for future in self._writes:
            future.result()

    def _discard(self) -> None:
        self._writers.shutdown(cancel_futures=True)
        for folder in self._made:
            folder.remove()

    def _publish(self) -> None:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = json.dumps(
            {"tables": tables, "properties": self.properties}, indent=1
        )
        self.folder.publish_text(_manifest_name(self.version), manifest)
        log.info(
            "published version %d at %s: %s",
            self.version,
            self.folder.uri,
            ", ".join(tables),
        )


@contextmanager
def publishing(
    spark: SparkSession, location: str | None, owner: str
) -> Iterator[Draft]:
    """Replace all tables at `location` with those written in the block, if it succeeds.

    Writes run concurrently. If no location is given, the tables are written to scratch space.
    """
    base = Snapshot.latest(spark, location or new_scratch_location(spark, owner))
    with revising(base, owner, keep=False) as draft:
        yield draft


@contextmanager
def revising(base: Snapshot, owner: str, *, keep: bool = True) -> Iterator[Draft]:
    """Publish the version after `base` if the block succeeds and no other run has published it.

    A location belongs to the `owner` that first published there, so a mistyped output path cannot
    overwrite a warehouse with a report.
    """
    if base.properties.get("owner", owner) != owner:
        raise ValueError(
            f"{base.folder.uri} belongs to {base.properties['owner']}, not {owner}"
        )
    with ThreadPoolExecutor(CONCURRENT_WRITES) as writer_pool:
        draft = Draft(base, writer_pool, keep)
        draft.properties["owner"] = owner
        try:
            yield draft
            draft._finish_writes()
        except Exception:
            draft._discard()
            raise
        draft._publish()


def read_parquet(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read a table with one scan per partitioned base path and one for all unpartitioned paths."""
    unpartitioned_paths, paths_by_base = [], {}
    for path in paths:
        if match := _PARTITION_PATH.fullmatch(path):
            paths_by_base.setdefault(match["table"], []).append(escape_glob(path))
        else:
            unpartitioned_paths.append(escape_glob(path))
    # Put partitioned scans first: dynamic partition pruning inspects the first branch of a union.
    scans = []
    for base_path, partitioned_paths in paths_by_base.items():
        scan_df = (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partitioned_paths)
        )
        scans.append(scan_df.select(StructType.fromDDL(schema).names))
    if unpartitioned_paths:
        scans.append(spark.read.schema(schema).parquet(*unpartitioned_paths))
    return (
        reduce(DataFrame.union, scans) if scans else spark.read.schema(schema).parquet()
    )


def _manifest_name(version: int) -> str:
    return f"_versions/{version:08d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version in few probes by exponential search, as versions have no gaps."""
    latest_version, step = 0, 1
    while step:
        if folder.exists(_manifest_name(latest_version + step)):
            latest_version = latest_version + step
            step = step * 2
        else:
            step //= 2
    return latest_version
