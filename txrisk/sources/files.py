"""Hadoop FileSystem helpers for HDFS, object store and local paths."""

import hashlib
import posixpath
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.errors import MissingInputError, UnsafeOutputError

# Matches Spark output entries: part files, partition directories, marker files and staging directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_(SUCCESS|temporary|\w*metadata)|\.(.*\.crc|spark-staging.*)"
)


def join_path(folder: str, *names: str) -> str:
    """Join path components onto a directory path."""
    return posixpath.join(str(folder), *names)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _join_java_array(spark: SparkSession, java_array) -> str:
    """Join the elements with commas in the JVM, avoiding one Py4J call per element."""
    return getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        java_array
    )[1:-1]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise `MissingInputError` if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found at {path}")


def require_safe_overwrite(rows: DataFrame, path: str) -> None:
    """Raise `UnsafeOutputError` if the path holds anything but Spark output, or is an input of `rows`."""
    spark = rows.sparkSession
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    names = (
        list_names(spark, path)
        if fs.getFileStatus(hadoop_path).isDirectory()
        else ["this file"]
    )
    for name in names:
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise UnsafeOutputError(
                f"will not replace {path}: {name} is not part of an earlier output"
            )
    uri_prefix = fs.makeQualified(hadoop_path).toUri().toString() + "/"
    if uri_prefix.replace(":///", ":/") in _join_java_array(
        spark, rows._jdf.inputFiles()
    ).replace(":///", ":/"):
        raise UnsafeOutputError(f"will not replace {path}: the job reads from it")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if len(statuses) == 0:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    prefix = paths[0].getParent().toString().rstrip("/") + "/"
    return sorted(
        _join_java_array(spark, paths).removeprefix(prefix).split("," + prefix)
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Search the path recursively and return the first file Spark would read as data, if any."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status_iter = fs.listStatusIterator(hadoop_path)
    while status_iter.hasNext():
        status = status_iter.next()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        candidate_path = status.getPath().toString()
        if status.isDirectory():
            candidate_path = find_first_data_file(spark, candidate_path)
        if candidate_path:
            return candidate_path
    return None


def read_leading_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first `count` bytes of a file, for format detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory tree, in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path`, `length` and `modificationTime` of every data file, without reading its content."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return files_df.drop("content")


def fingerprint(spark: SparkSession, path: str, *settings: object) -> str:
    """Return a short run ID that changes whenever an input file's metadata or a setting changes."""
    files_df = list_data_files(spark, path)
    metadata_hash = files_df.agg(F.bit_xor(F.xxhash64(*files_df.columns))).first()[0]
    return hashlib.sha256(repr((metadata_hash, settings)).encode()).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or a header-only file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set modification times in file name order, since file streams read the oldest files first."""
    now_ms = int(time.time() * 1000)
    for i, name in enumerate(list_names(spark, folder)):
        fs, hadoop_path = _get_filesystem_and_path(spark, join_path(folder, name))
        fs.setTimes(hadoop_path, now_ms + i, -1)


class ManagedFolder:
    """A new directory created and owned by this object. The library only deletes such directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Register the directory for deletion by Hadoop when the application's JVM shuts down."""
        self._file_system.deleteOnExit(self._location)
