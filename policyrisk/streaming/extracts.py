"""Incremental ingestion of CSV files as they land.

Each micro-batch appends to the transactions, quarantine and manifest tables in one atomic load, keeping
them consistent. Files already listed in the manifest are skipped.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from policyrisk.operators.joins import Lookup
from policyrisk.plans import extracts
from policyrisk.sources.csv_records import read_csv_records
from policyrisk.sources.store import Load
from policyrisk.streaming.runtime import UNLIMITED_FILE_AGE_OPTIONS, apply_to_store

FILES_PER_BATCH = 10_000
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
GLOB_ESCAPES = str.maketrans({character: f"\\{character}" for character in "\\*?[]{}"})


def start_record_loading(
    records: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of CSV records. All records of a file must arrive in the same micro-batch."""

    def load_batch(batch_df: DataFrame, load: Load) -> None:
        if load.store.has_table(extracts.MANIFEST):
            batch_df = _skip_loaded_files(batch_df, load.store.read(extracts.MANIFEST))
        _load_files(batch_df, load)

    return apply_to_store(records, output_dir, load_batch, trigger_interval)


def start_file_loading(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest CSV files as they are moved into ``landing_dir``.

    The stream contains only file paths. File contents are read in parallel blocks.
    """
    reader = spark.readStream.format("binaryFile").schema(LISTING_SCHEMA)
    reader = reader.options(
        maxFilesPerTrigger=FILES_PER_BATCH, **UNLIMITED_FILE_AGE_OPTIONS
    )
    files_df = reader.load(landing_dir).select(
        col("_metadata.file_path").alias("file_id")
    )

    def load_batch(batch_df: DataFrame, load: Load) -> None:
        paths = [
            unquote(row.file_id).translate(GLOB_ESCAPES) for row in batch_df.collect()
        ]
        if paths:
            _load_files(read_csv_records(batch_df.sparkSession, paths), load)

    return apply_to_store(files_df, output_dir, load_batch, trigger_interval)


def _skip_loaded_files(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Filter out already loaded files. Raise ``ValueError`` if a redelivered file's record count differs."""
    record_counts = records.groupBy("file_id").agg(
        count_if(col("record_no") != 0).alias("n_records")
    )
    unchanged_expr = "n_records = n_accepted + n_rejected AS unchanged"
    redelivered_files = Lookup(
        manifest.join(record_counts, "file_id").selectExpr("file_id", unchanged_expr),
        ["file_id"],
    )
    if changed_file := redelivered_files.table.filter("NOT unchanged").first():
        raise ValueError(
            f"File {changed_file.file_id} was loaded before, with another number of records."
        )
    return (
        redelivered_files.attach(records).filter("unchanged IS NULL").drop("unchanged")
    )


def _load_files(records: DataFrame, load: Load) -> None:
    transactions, quarantine = extracts.load_records(records, load, append=True)
    headers = extracts.check_headers(records)
    load.append(
        extracts.MANIFEST, extracts.build_manifest(headers, transactions, quarantine)
    )
