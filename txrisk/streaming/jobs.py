"""Shared streaming job utilities: directory layout, query startup and sinks."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txrisk.session import get_local_settings
from txrisk.sources.files import join_path, exists
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.scratch import (
    new_scratch_path,
    scratch_scope,
    create_small_dataframe,
)

# Defaults for streaming queries. Values already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store and local defaults for any unset config keys.

    A streaming query copies the session config at startup, so the defaults can be unset afterwards.
    """
    with _settings_lock:
        settings = {**STATE_STORE_SETTINGS, **get_local_settings(spark)}
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink, resumed from the checkpoint under `folder` on every start.

    `read` returns the current contents of the job's output table.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start the query with the given trigger options, e.g. `processingTime="1 minute"`."""
        writer = self.writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        )
        with _use_state_store_settings(self.spark):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by batch ID. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.names).write.parquet(self._folder(batch_id), "overwrite")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch was fully written, based on its `_SUCCESS` marker."""
        return exists(self.spark, join_path(self._folder(batch_id), "_SUCCESS"))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches if `batch_ids` is None."""
        if not exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        paths = [self.path] if batch_ids is None else map(self._folder, batch_ids)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _folder(self, batch_id: int) -> str:
        return join_path(self.path, f"batch={batch_id}")


def get_batch_table(spark: SparkSession, job_dir: str, schema: str) -> BatchTable:
    """Return the batch-partitioned output table under `job_dir`, used for appends."""
    return BatchTable(spark, join_path(job_dir, "table"), StructType.fromDDL(schema))


def get_output_table(
    spark: SparkSession, job_dir: str, key_cols: Sequence[str], clustered: bool = False
) -> KeyedTable:
    """Return the keyed output table under `job_dir`, used for upserts."""
    return KeyedTable(spark, join_path(job_dir, "table"), key_cols, clustered)


def format_batch_label(batch_id: int) -> str:
    """Return the label used as the idempotency key when writing a batch to a table."""
    return f"batch_{batch_id}"


def create_append_job(stream_df: DataFrame, job_dir: str) -> StreamJob:
    """Create a job that appends a stream to a Parquet table with exactly-once semantics."""
    spark = stream_df.sparkSession
    path = join_path(job_dir, "table")
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark,
        job_dir,
        writer,
        lambda: spark.read.schema(stream_df.schema).parquet(path),
    )


def create_upsert_job(
    updates_df: DataFrame, job_dir: str, key_cols: Sequence[str]
) -> StreamJob:
    """Create a job that upserts the changed groups of a streaming aggregation on each micro-batch."""
    table = get_output_table(updates_df.sparkSession, job_dir, key_cols)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if format_batch_label(batch_id) in table.labels():
            # This batch is already written, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, format_batch_label(batch_id))

    writer = updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(
        updates_df.sparkSession,
        job_dir,
        writer,
        lambda: table.read_or_empty(updates_df.schema),
    )


def create_foreach_batch_job(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    read_output: Callable[[], DataFrame],
    output_mode: str = "append",
) -> StreamJob:
    """Create a job that calls `process_batch` on each micro-batch.

    `process_batch` must be idempotent because the last batch may be replayed.

    Each batch is first staged to Parquet so it can be read repeatedly without recomputing stateful
    operators. It is read back in the job's own session, where adaptive query execution is enabled
    and handles skewed joins.
    """
    spark = stream_df.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            staging_path = new_scratch_path(spark, "batch")
            batch_df.write.parquet(staging_path)
            process_batch(
                spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        stage_and_process
    )
    return StreamJob(spark, job_dir, writer, read_output)
