"""Exactly-once processing of file streams into published tables.

Prices arrive weeks late and must never be dropped, so there is no watermark and no state store:
the output table holds the state, and each micro-batch is merged into it.
"""

import re
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from shelfgauge import schemas
from shelfgauge.operators.joins import lookup
from shelfgauge.sources.scratch import (
    materialize,
    new_scratch_location,
    temporary_tables,
)
from shelfgauge.sources.snapshots import Draft, Snapshot, revising
from shelfgauge.sources.storage import escape_glob
from shelfgauge.sources.warehouse import LINEAGE, Warehouse

# An upserted table is compacted once this many batches have written to it.
MAX_REVISIONS = 16

# Writes one micro-batch's changes to the next version of a job's table.
BatchHandler = Callable[[Draft, DataFrame], None]


def _create_stream_reader(
    spark: SparkSession, name: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for a table's files. Without a limit, all new files form one batch."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schemas.TABLES[name]).option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, location: str, name: str, files_per_batch: int | None
) -> DataFrame:
    """Read the Parquet file or growing folder `<location>/<name>.parquet` as a stream."""
    # A file source accepts a single file only as a glob pattern, hence the braces.
    pattern = f"{escape_glob(str(location))}/{{{name}.parquet}}"
    return _create_stream_reader(spark, name, files_per_batch).parquet(pattern)


def read_fact_stream(warehouse: Warehouse, files_per_batch: int | None) -> DataFrame:
    """Read a warehouse's fact files as a stream, whether they are unversioned or published.

    The source glob matches only the table's current paths, so it never picks up files from an
    aborted load. Spark's log of processed files is preserved when the glob changes.
    """
    spark = warehouse.spark
    warehouse_uri = warehouse.snapshot.folder.uri
    paths_by_root = {warehouse_uri: []}
    for path in warehouse.paths("fact_prices"):
        root = (
            warehouse_uri
            if path.startswith(f"{warehouse_uri}/")
            else path.rpartition("/fact_prices")[0]
        )
        paths_by_root.setdefault(root, []).append(path.removeprefix(f"{root}/"))
    streams = []
    for root, paths in paths_by_root.items():
        # Glob metacharacters cannot be escaped inside braces, so match them with the ? wildcard.
        alternatives = (
            ",".join(re.sub(r"[\\{}\[\]*,]", "?", path) for path in paths) or "_none"
        )
        reader = _create_stream_reader(spark, "fact_prices", files_per_batch).option(
            "recursiveFileLookup", True
        )
        stream_df = reader.parquet(f"{escape_glob(root)}/{{{alternatives}}}")
        partition_expr = "regexp_extract(_metadata.file_path, '/date_id=(-?[0-9]+)/')"
        date_id = expr(f"coalesce(date_id, try_cast({partition_expr} AS BIGINT))")
        streams.append(stream_df.withColumn("date_id", date_id))
    return reduce(DataFrame.union, streams)


def process_new_files(
    stream_df: DataFrame, output: str | None, table: str, handler: BatchHandler
) -> DataFrame:
    """Call `handler` on each batch not yet committed to `output`, then stop and return `table`.

    A batch's rows and its batch ID are published atomically. If the job stops before Spark commits
    the batch to its checkpoint, the batch is replayed, recognized by its ID and skipped.
    """
    spark = stream_df.sparkSession
    output = output or new_scratch_location(spark, table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        snapshot = Snapshot.latest(batch_df.sparkSession, output)
        if snapshot.properties.get("source", query_id) != query_id:
            raise RuntimeError(
                f"the table at {output} was built with another checkpoint"
            )
        if batch_id > snapshot.properties.get("batch_id", -1):
            with temporary_tables(), revising(snapshot, table) as draft:
                handler(draft, batch_df)
                draft.properties.update(source=query_id, batch_id=batch_id)

    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()

    result = Snapshot.latest(spark, output)
    if not result.tables:
        # No file has arrived yet. An empty batch gives readers an empty table instead of an error.
        with revising(result, table) as result:
            handler(result, spark.createDataFrame([], stream_df.schema))
    return result.read(table)


def process_new_facts(
    warehouse: Warehouse,
    files_per_batch: int | None,
    output: str | None,
    table: str,
    handler: BatchHandler,
) -> DataFrame:
    """Run `process_new_files` on warehouse facts; resume after appends but fail after a rebuild."""
    lineage = warehouse.snapshot.properties.get(LINEAGE)
    previous_properties = (
        Snapshot.latest(warehouse.spark, output).properties if output else {}
    )
    if previous_properties.get(LINEAGE, lineage) != lineage:
        raise RuntimeError(
            "the warehouse has been rebuilt since the last run; use a new output"
        )

    def process_batch_with_lineage(draft: Draft, batch_df: DataFrame) -> None:
        handler(draft, batch_df)
        draft.properties[LINEAGE] = lineage

    stream_df = read_fact_stream(warehouse, files_per_batch)
    return process_new_files(stream_df, output, table, process_batch_with_lineage)


def upsert(
    draft: Draft,
    name: str,
    keys: Sequence[str],
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Future[DataFrame]:
    """Merge `updates_df`, pre-aggregated to a few rows per key, into a table with one row per key.

    `merge_fn` receives the updates and the existing rows with matching keys, and returns one row
    per key. Only those rows are written, unless the table is due for compaction. Return a future
    of the rows written.
    """
    if name not in draft.tables:
        return draft.write(name, merge_fn(updates_df), keys=keys)
    updates_df = materialize(updates_df, "changes")
    join_updated_keys = partial(
        lookup, table=updates_df.select(*keys), keys=keys, spread_by=None
    )
    matched_df = draft.read(name, partial(join_updated_keys, how="left_semi"))
    merged_df = merge_fn(matched_df.select(updates_df.columns).unionByName(updates_df))
    if len(draft.paths(name)) < MAX_REVISIONS:
        return draft.write(name, merged_df, keys=keys, append=True)
    unmatched_df = draft.read(name, partial(join_updated_keys, how="left_anti"))
    return draft.write(name, merged_df.unionByName(unmatched_df), keys=keys)
