"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, allows column pruning in later scans and has accurate
size statistics, so Spark broadcasts it only when it really is small.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.errors import TxRiskError
from txrisk.session import is_local
from txrisk.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

_application_folders: dict[str, str] = {}
_lock = threading.Lock()
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise TxRiskError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            dir_name = f"txrisk-{uuid.uuid4().hex}"
            app_dir = files.ManagedFolder(
                spark, files.join_path(get_checkpoint_dir(spark), dir_name)
            )
            app_dir.remove_on_exit()
            _application_folders[app_id] = app_dir.path
    parent_dir = _current_scope.get() or _application_folders[app_id]
    return files.join_path(parent_dir, f"{prefix}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Loops and streams need this to bound storage."""
    scope_dir = files.ManagedFolder(spark, new_scratch_path(spark, "scope"))
    token = _current_scope.set(scope_dir.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scope_dir.remove()


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd writer for internal Parquet tables. They are mostly hex, which Snappy cannot compress."""
    return df.write.options(**_COMPACT_PARQUET)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage."""
    return materialize_at(df, new_scratch_path(df.sparkSession), partition_by)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and delete the intermediate scratch tables it created."""
    return IterationCheckpoint(spark).advance(build_fn)


class IterationCheckpoint:
    """Checkpoint for an iterative job. Each version is deleted as soon as the next one is written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._current: files.ManagedFolder | None = None

    def advance(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Replace the checkpoint with the result of `build_fn`, which may read the previous version."""
        step_dir = files.ManagedFolder(
            self._spark, new_scratch_path(self._spark, "step")
        )
        with scratch_scope(self._spark):
            checkpoint_df = materialize_at(
                build_fn(), files.join_path(step_dir.path, "rows")
            )
        if self._current is not None:
            self._current.remove()
        self._current = step_dir
        return checkpoint_df


def materialize_at(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize at a path obtained earlier from `new_scratch_path`, e.g. in an outer scope."""
    compact_writer(df).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def from_arrow(spark: SparkSession, table: pa.Table, schema: StructType) -> DataFrame:
    """Convert a small Arrow table to a DataFrame that needs no Python worker."""
    # Spark stops reading at the first empty chunk, which filtering an Arrow table can produce.
    return spark.createDataFrame(table.combine_chunks(), schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as settings."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return from_arrow(
        spark,
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)),
        struct_type,
    )


def materialize_local(df: DataFrame) -> DataFrame:
    """Collect a DataFrame to the driver and embed it in the plan. Its size must be bounded by construction."""
    return from_arrow(df.sparkSession, df.toArrow(), df.schema)
