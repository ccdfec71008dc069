"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result used by several branches is written there once. Unlike a cache, a materialized table
survives executor loss and gives downstream joins accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.sources.storage import Folder, OwnFolder, estimated_bytes

TINY_TABLE_BYTES = 256 * 1024

_application_folders: dict[str, Folder] = {}
_temp_table_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "temporary tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _create_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        app_folder = Folder(spark, checkpoint_dir).new_subfolder("shelfgauge")
        app_folder.remove_at_exit()
        _application_folders[checkpoint_dir] = Folder(spark, app_folder.uri)
    return _application_folders[checkpoint_dir].new_subfolder(purpose)


def new_scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory that is deleted on application exit."""
    return _create_scratch_folder(spark, purpose).uri


def materialize(df: DataFrame, purpose: str, *, lasting: bool = False) -> DataFrame:
    """Eagerly write `df` to a scratch table and return a DataFrame that reads it.

    The table is deleted when the enclosing `temporary_tables` block exits. Outside such a block, or
    if `lasting` is set, it is kept until the application exits.
    """
    return _write_scratch_table(
        df, purpose, None if lasting else _temp_table_folders.get()
    )


def materialize_step(step: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of `step()`, then delete the temporary tables that it created."""
    outer_temp_folders = _temp_table_folders.get()
    with temporary_tables():
        return _write_scratch_table(step(), purpose, outer_temp_folders)


def _write_scratch_table(
    df: DataFrame, purpose: str, temp_folders: list[OwnFolder] | None
) -> DataFrame:
    spark = df.sparkSession
    folder = _create_scratch_folder(spark, purpose)
    if temp_folders is not None:
        temp_folders.append(folder)
    df.write.parquet(folder.uri)
    return coalesce_if_tiny(spark.read.schema(df.schema).parquet(folder.uri))


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete a block's or decorated job's scratch tables on exit; its result must not read them."""
    temp_folders = []
    token = _temp_table_folders.set(temp_folders)
    try:
        yield
    finally:
        _temp_table_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as the query finishes.

    A chain of materialized steps then needs only enough disk space for its largest step.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a stored table of at most `TINY_TABLE_BYTES` to one partition to avoid shuffles.

    A table this small is read by one task anyway. Making that explicit lets Catalyst plan
    downstream aggregations and windows as a single stage. Larger tables are returned unchanged.
    """
    return df.coalesce(1) if estimated_bytes(df) <= TINY_TABLE_BYTES else df
