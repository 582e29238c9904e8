"""Queries that incrementally load a backlog into stored tables. Reruns add only new data."""

from pyspark.sql import DataFrame, SparkSession

from policyrisk.plans import incremental
from policyrisk.queries.preparation import DETAIL_COLUMNS
from policyrisk.sources.scratch import new_scratch_path
from policyrisk.sources.store import Store
from policyrisk.sources.tables import read_feed, read_score_log, read_transactions


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Load the extract into the history table, then merge in the feed, inserting only new rows."""
    store = Store(spark, output or new_scratch_path(spark, "history"))
    for batch_df in _read_transaction_loads(spark, data_dir, n_loads):
        incremental.merge_transactions(store, batch_df)
    return incremental.read_history(store)


def compact_stored_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Build the history in several loads, then compact it into one version without blocking readers."""
    output = output or new_scratch_path(spark, "history")
    merge_feed_into_history(spark, data_dir, output=output, n_loads=n_loads)
    store = Store(spark, output)
    store.compact(incremental.HISTORY)
    return incremental.read_history(store)


def refresh_prepared_policies(
    spark: SparkSession, data_dir: str, *, output: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Write the prepared table and refresh it incrementally from the feed, matching a full rebuild."""
    store = Store(spark, output or new_scratch_path(spark, "prepared"))
    for batch_df in _read_transaction_loads(spark, data_dir, n_loads):
        incremental.refresh_prepared(store, batch_df)
    return store.read(incremental.PREPARED).drop(*DETAIL_COLUMNS)


def upsert_latest_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Upsert score log batches into a table of the latest valid score per policy and model."""
    store = Store(spark, output or new_scratch_path(spark, "latest_scores"))
    for batch_df in incremental.split_loads_by_time(
        read_score_log(spark, data_dir), "scored_at", n_loads
    ):
        incremental.upsert_latest_scores(store, batch_df)
    return incremental.read_latest_scores(store)


def _read_transaction_loads(
    spark: SparkSession, data_dir: str, n_loads: int
) -> list[DataFrame]:
    feed_batches = incremental.split_loads_by_time(
        read_feed(spark, data_dir), "received_at", n_loads
    )
    return [read_transactions(spark, data_dir), *feed_batches]
