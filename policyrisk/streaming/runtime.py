"""Shared sources, state store configuration and startup logic for streaming jobs.

Each job stores its checkpoint and output under one directory. Restarting with the same directory
resumes from the checkpoint.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from policyrisk.schema import FEED_SCHEMA, RECORD_SCHEMA
from policyrisk.session import is_local
from policyrisk.sources.scratch import scratch_scope
from policyrisk.sources.store import Load, Store
from policyrisk.sources.tables import table_path

BYTES_PER_BATCH = 64 * 2**30

# By default, Spark ignores files more than a week older than the newest file it has seen.
# That would skip files from a backfill or from a move that preserves timestamps.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk and checkpoints
# only the changes. Values already set on the session take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction feed as a stream with size-limited micro-batches."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        maxBytesPerTrigger=BYTES_PER_BATCH, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(_table_glob(data_dir, "transaction_feed"))


def read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extract records. Each micro-batch reads all available data, so no CSV file is split."""
    reader = spark.readStream.schema(RECORD_SCHEMA).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(_table_glob(data_dir, "extract_records"))


def _table_glob(data_dir: str, table: str) -> str:
    """Return the table path as a glob, since a streaming source can read a single file only via a glob."""
    return table_path(data_dir, "{" + table + "}")


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late a duplicate arrives.

    Streaming deduplication has no partial aggregation before its shuffle, so a hot key would overload
    one task. A stateless map-side step first removes the duplicates within each Arrow batch.
    """
    key_columns = list(key_columns)

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(key_columns)
                .append_column("_row", pa.array(np.arange(len(batch))))
            )
            first_rows = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    ).dropDuplicates(key_columns)


def append_to_files(
    stream_df: DataFrame, output_dir: str, table: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append to ``<output_dir>/<table>`` as Parquet. The sink's log commits each batch exactly once."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/{table}"
    )
    return _start(stream_df, writer, output_dir, trigger_interval)


def apply_to_store(
    stream_df: DataFrame,
    output_dir: str,
    apply_batch: Callable[[DataFrame, Load], None],
    trigger_interval: str | None,
    upserted: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch as one load of the store at ``output_dir``. Replays are idempotent.

    Each batch contains the stream's new and updated rows. The ``upserted`` table is compacted periodically.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, output_dir)
        load_id = f"batch-{batch_id}"
        if store.holds(load_id):
            # A replayed batch must still be fully consumed for Spark to commit the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession), store.load(load_id) as load:
            apply_batch(batch_df, load)
        if upserted:
            store.tidy(upserted)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(stream_df, writer, output_dir, trigger_interval)


def _start(
    stream_df: DataFrame,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query. Without a ``trigger_interval``, it processes the available data and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _state_store_conf(stream_df.sparkSession):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .start()
        )


@contextmanager
def _state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Override the session config only during query startup, which is when the query copies it."""
    with _STREAM_START_LOCK:
        overrides = {
            name: value
            for name, value in STATE_STORE_CONF.items()
            if not spark.conf.get(name, None)
        }
        if is_local(spark):
            # Each partition has its own state stores, and local mode cannot scale out to use more partitions.
            overrides["spark.sql.shuffle.partitions"] = (
                spark.sparkContext.defaultParallelism
            )
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
