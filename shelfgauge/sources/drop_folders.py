"""List and open the files in the stores' drop folders from within Spark tasks.

Spark's built-in file sources hide names that begin with '_' or '.', skip empty files and fail on a
colon in a name or on a file over 2 GB. Stores send all of these, so drop folders are read through
Arrow's file systems instead: local, HDFS, S3, GCS and Azure.
"""

import io
from collections.abc import Iterator, Mapping
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shelfgauge.sources.storage import Folder

_FILES_PER_BATCH = 10_000
_BUFFER_BYTES = 2**20
_FILE_LISTING_SCHEMA = (
    "store_name STRING, file_name STRING, folder STRING, length BIGINT, modified BIGINT"
)


class StorageError(Exception):
    """A read failed for a reason unrelated to the file's content, so the task must be retried."""


def list_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return one metadata row per file in each store's folder, using one task per folder."""
    store_folders = []
    for store, location in folders.items():
        folder = Folder(spark, location)
        if not folder.exists():
            raise FileNotFoundError(f"{store} has no drop folder at {location}")
        store_folders.append((store, folder.uri))

    def list_folder_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for store, uri in (
            store_folders[i] for batch in batches for i in batch[0].to_pylist()
        ):
            filesystem, path = _resolve_filesystem(uri)
            file_rows = (
                (store, entry.base_name, uri, entry.size, entry.mtime_ns or 0)
                for entry in filesystem.get_file_info(fs.FileSelector(path))
                if entry.is_file
            )
            for chunk in batched(file_rows, _FILES_PER_BATCH):
                names = [
                    column.split()[0] for column in _FILE_LISTING_SCHEMA.split(",")
                ]
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*chunk)], names=names
                )

    files_df = spark.range(
        len(store_folders), numPartitions=len(store_folders)
    ).mapInArrow(list_folder_files, _FILE_LISTING_SCHEMA)
    return files_df.selectExpr("xxhash64(store_name, file_name) AS file_id", "*")


class FileOpener:
    """Opens listed files, reusing one file system connection per folder."""

    def __init__(self):
        self._folders: dict[str, tuple[fs.FileSystem, str]] = {}

    def open(self, folder: str, name: str) -> io.BufferedIOBase:
        """Open a file for reading. Return an empty stream if it is missing or access is denied."""
        if folder not in self._folders:
            self._folders[folder] = _resolve_filesystem(folder)
        filesystem, path = self._folders[folder]
        try:
            file = filesystem.open_input_file(f"{path}/{name}")
        except (FileNotFoundError, PermissionError):
            return io.BytesIO()
        return io.BufferedReader(_StorageFile(file), _BUFFER_BYTES)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


class _StorageFile(io.RawIOBase):
    """A file wrapper that raises `StorageError` so read failures aren't mistaken for corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
