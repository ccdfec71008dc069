"""File system access and size statistics. This is the only module that calls the JVM directly.

Paths are resolved through Hadoop's FileSystem API, so they may be local, on HDFS or in an object
store.
"""

import copy
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path(str(location))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the entry `name` exists, or the folder itself if no name is given."""
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._child(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder without creating it."""
        return OwnFolder(self._files, self._child(f"{prefix}-{uuid.uuid4().hex[:12]}"))


class OwnFolder:
    """A folder named and written by the current run. Only these folders can be deleted."""

    def __init__(self, files, path):
        self._files, self._path = files, path
        self.uri: str = path.toString()

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def estimated_bytes(table: DataFrame) -> int:
    """Return Catalyst's size estimate for `table`: its file size scaled to the selected columns."""
    return int(str(table._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def with_split_limit(spark: SparkSession, max_split_bytes: int) -> SparkSession:
    """Return a clone of the session that reads files in splits of at most `max_split_bytes`.

    There is no reader option for this, but a scan keeps the split size of its original session.
    """
    # `newSession` would drop runtime config changes and rebind `RDD.toDF` to the new session.
    cloned_session = copy.copy(spark)
    cloned_session._jsparkSession = spark._jsparkSession.cloneSession()
    split_bytes = min(max_split_bytes, spark._jconf.filesMaxPartitionBytes())
    cloned_session._jconf.setConfString(
        "spark.sql.files.maxPartitionBytes", str(split_bytes)
    )
    return cloned_session


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
