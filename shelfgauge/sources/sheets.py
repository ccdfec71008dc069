"""Scan the stores' daily CSV and XLSX sheets into raw text cells.

The input has one row per file: file_id, store_name, file_name, and either its content in file_bytes
or its parent folder. Spark extracts the date from each file name, validates the name and
distributes the files across tasks; each task opens and decodes one eligible file at a time.
"""

import hashlib
import io
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.dates import extract_date_string, parse_date
from shelfgauge.schemas import CELL_COLUMNS, CELL_SCHEMA
from shelfgauge.sources.drop_folders import FileOpener, list_files
from shelfgauge.sources.sheet_formats import read_sheet
from shelfgauge.sources.storage import estimated_bytes
from shelfgauge.sources.warehouse import Warehouse

# Sort order for rows across sheets, used wherever the earliest row takes precedence.
SHEET_ORDER = ("price_date", "store_name", "source_file", "row_no", "file_id")

# Decoding costs far more per byte than scanning, so an input with fewer scan splits than there are
# cores is worth repartitioning.
_MIN_BYTES_PER_TASK = 512 * 1024
_SCAN_SPLIT_BYTES = 128 * 1024 * 1024
_ROWS_PER_BATCH = 10_000

_FILE_COLUMNS = ("file_id", "price_date", "store_name", "source_file")
_SCAN_SCHEMA = f"""
    file_id BIGINT, price_date DATE, store_name STRING, source_file STRING,
    status STRING, row_count BIGINT, digest BINARY, row_no INT, {CELL_SCHEMA}"""
_DECODED_TYPES = {"status": pa.string(), "row_count": pa.int64(), "digest": pa.binary()}
_DECODED_TYPES |= {"row_no": pa.int32()} | dict.fromkeys(CELL_COLUMNS, pa.string())


def get_source_files(
    spark: SparkSession, location: str, folders: Mapping[str, str] | None = None
) -> DataFrame:
    """List the files in `folders` if given; otherwise read the sheet_files table at `location`."""
    if folders:
        return list_files(spark, folders)
    return Warehouse.open(spark, location)["sheet_files"]


def scan_sheets(files_df: DataFrame, *, digests: bool = False) -> DataFrame:
    """Decode the files from `get_source_files` in a single pass, without failing on bad files.

    The result has one entry per file and one per data row; `get_file_log` and `get_data_rows`
    separate them. If `digests` is set, each loaded file's entry includes the SHA-256 of its bytes.
    """
    is_listing = "folder" in files_df.columns
    classified_df = files_df.selectExpr(
        "file_id",
        "store_name",
        "file_name AS source_file",
        f"{extract_date_string('file_name')} AS date_text",
        f"{parse_date('date_text')} AS price_date",
        """CASE WHEN NOT (endswith(file_name, '.csv') OR endswith(file_name, '.xlsx'))
                THEN 'ignored'
                WHEN date_text IS NULL THEN 'no_date'
                WHEN price_date IS NULL THEN 'bad_date' END AS skip_reason""",
        (
            "folder"
            if is_listing
            else "IF(skip_reason IS NULL, file_bytes, NULL) AS content"
        ),
    )
    shuffle_partitions = int(
        files_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = (
        shuffle_partitions if is_listing else _estimate_decode_partitions(files_df)
    )
    if num_partitions:
        classified_df = classified_df.repartition(num_partitions, "file_id")
    return classified_df.mapInArrow(
        partial(_decode_batches, digests=digests), _SCAN_SCHEMA
    )


def get_file_log(scan_df: DataFrame) -> DataFrame:
    """Return one status row per file: 'loaded' with its row count, or the reason it was skipped."""
    return scan_df.where("row_no IS NULL").selectExpr(
        "file_id",
        "store_name",
        "source_file AS file_name",
        "price_date",
        "status",
        "row_count",
    )


def get_data_rows(scan_df: DataFrame) -> DataFrame:
    """Return the loaded files' data rows: source metadata followed by the raw or cleaned cells."""
    metadata_columns = ("file_id", "row_no", "price_date", "store_name", "source_file")
    cells_expr = f"* EXCEPT ({', '.join(metadata_columns)}, status, row_count, digest)"
    return scan_df.where("row_no IS NOT NULL").selectExpr(*metadata_columns, cells_expr)


def _estimate_decode_partitions(files_df: DataFrame) -> int | None:
    """Return the partition count for decoding, or None if the existing scan splits suffice."""
    size_bytes = estimated_bytes(files_df)
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        num_partitions
        if num_partitions > 1 and size_bytes < cores * _SCAN_SPLIT_BYTES
        else None
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], digests: bool
) -> Iterator[pa.RecordBatch]:
    opener = FileOpener()
    for file_batch in batches:
        for entries in batched(
            _iter_scan_entries(file_batch, opener, digests), _ROWS_PER_BATCH
        ):
            file_indices, *columns = zip(*entries)
            output_batch = file_batch.select(_FILE_COLUMNS).take(list(file_indices))
            for (name, arrow_type), values in zip(_DECODED_TYPES.items(), columns):
                output_batch = output_batch.append_column(
                    name, pa.array(values, arrow_type)
                )
            yield output_batch


def _iter_scan_entries(
    file_batch: pa.RecordBatch, opener: FileOpener, digests: bool
) -> Iterator[tuple]:
    """Yield a tuple per file and per data row: the file index, then the `_DECODED_TYPES` fields."""
    null_row = (None,) * (1 + len(CELL_COLUMNS))
    for file_index, file_name in enumerate(file_batch["source_file"].to_pylist()):
        if skip_reason := file_batch["skip_reason"][file_index].as_py():
            yield file_index, skip_reason, None, None, *null_row
            continue
        if "folder" in file_batch.column_names:
            file = opener.open(file_batch["folder"][file_index].as_py(), file_name)
        else:
            file = io.BytesIO(file_batch["content"][file_index].as_py())
        with file:
            digest = hashlib.file_digest(file, "sha256").digest() if digests else None
            if (sheet := read_sheet(file_name, file)) is None:
                yield file_index, "unreadable", None, None, *null_row
                continue
            row_count, rows = sheet
            yield file_index, "loaded", row_count, digest, *null_row
            for row_no, cells in enumerate(rows, 1):
                yield file_index, "loaded", None, None, row_no, *cells
