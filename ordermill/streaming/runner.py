"""Run streaming queries with exactly-once output semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.session import changed_settings
from ordermill.sources.formats import create_empty_df
from ordermill.sources.outbox import Outbox
from ordermill.sources.paths import StoragePath
from ordermill.sources.stored import StoredTable

FILES_PER_BATCH = 1000

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SMALL_STATE_PARTITIONS = 4

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def get_large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings for state that grows with the data. Values set on the session take precedence."""
    return {
        key: spark.conf.get(key, value) for key, value in ROCKSDB_STATE_SETTINGS.items()
    }


def get_small_state_settings() -> dict[str, str]:
    """Return settings for daily or hourly state that avoid running and committing thousands of empty tasks per batch."""
    return {SHUFFLE_PARTITIONS_KEY: str(SMALL_STATE_PARTITIONS)}


def make_upsert_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function for running totals that upserts rows by ``keys``."""
    return lambda target_df, updates_df: target_df.join(
        updates_df, list(keys), "left_anti"
    ).unionByName(updates_df)


def make_additive_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that adds increments to the stored rows, summing all non-key columns by ``keys``."""

    def add_increments(target_df: DataFrame, increments_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in keys
        ]
        return target_df.unionByName(increments_df).groupBy(*keys).agg(*sum_exprs)

    return add_increments


def is_stored(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already in the table, which can happen if Spark stopped right after the write."""
    last_batch_id = table.progress.get("batch", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.folder} is at batch {last_batch_id}, but its stream's checkpoint is at {batch_id}"
        )
    return batch_id == last_batch_id


def format_batch_name(batch_id: int) -> str:
    return f"batch={batch_id:010d}"


def is_delivered(outbox: Outbox, batch_id: int) -> bool:
    """Return whether the batch's folder is already in the outbox. Takes two lookups regardless of batch count."""
    if (outbox.folder / format_batch_name(batch_id + 1)).exists():
        raise RuntimeError(
            f"{outbox.folder} is past batch {batch_id}, where its stream's checkpoint is"
        )
    return (outbox.folder / format_batch_name(batch_id)).exists()


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming query that writes its checkpoint and output under ``folder``.

    Attributes:
        every: Processing-time trigger interval for a query that runs indefinitely. If unset, the query
            stops after processing all available data.
        settings: Spark settings that apply only to this query.
    """

    spark: SparkSession
    folder: StoragePath
    every: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def for_each_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``write_batch`` on each batch of new or updated rows. A restart may replay the last batch."""
        self._run(stream_df.writeStream.outputMode("update").foreachBatch(write_batch))

    def append_to_files(self, stream_df: DataFrame) -> DataFrame:
        """Append to a Parquet sink and return its contents. The sink's metadata log excludes failed batches."""
        result_path = str(self.folder / "result")
        self._run(stream_df.writeStream.format("parquet").option("path", result_path))
        return self.spark.read.schema(stream_df.schema).parquet(result_path)

    def append_batches(self, stream_df: DataFrame) -> DataFrame:
        """Write each batch of a stateful stream to its own Parquet folder and return the rows of all batches."""
        outbox = Outbox(self.spark, self.folder / "result")

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            staged_batch, row_count = outbox.pack(batch_df)
            outbox.send(staged_batch, format_batch_name(batch_id), rows=row_count)

        self._store_once(stream_df, publish_batch, partial(is_delivered, outbox))
        return outbox.read(stream_df.schema, outbox.folder.names())

    def merge_into_table(
        self,
        stream_df: DataFrame,
        partition_by: Column,
        merge_fn: MergeFunction,
        summarize: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> DataFrame:
        """Merge each summarized batch into the affected partitions of a stored table and return its contents."""
        table = StoredTable(self.spark, self.folder / "result")

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = summarize(batch_df).persist()
            try:
                table.merge(updates_df, partition_by, merge_fn, {"batch": batch_id})
            finally:
                updates_df.unpersist()

        self._store_once(stream_df, merge_batch, partial(is_stored, table))
        return (
            table.read()
            if table.exists
            else summarize(create_empty_df(self.spark, stream_df.schema))
        )

    def _store_once(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        is_committed: Callable[[int], bool],
    ) -> None:
        def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
            if is_committed(batch_id):
                # A replayed batch must still be evaluated so that the state store is updated.
                batch_df.count()
            else:
                write_batch(batch_df, batch_id)

        self.for_each_batch(stream_df, write_if_new)

    def _run(self, writer: DataStreamWriter) -> None:
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        # A query copies the session's settings on start, so the overrides are only needed during start().
        with changed_settings(self.spark, self.settings):
            query = writer.option(
                "checkpointLocation", str(self.folder / "checkpoint")
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
