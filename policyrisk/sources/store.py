"""A directory of Parquet tables with atomic multi-table commits, one load at a time.

A load only writes new directories and is committed by creating an empty marker file::

    <table>/00000002-<attempt>.rows/      rows appended by load 2
    <table>/00000002-<attempt>.retired/   tombstones: keys whose earlier rows load 2 deleted, if any
    <table>/00000005-<attempt>.full/      full snapshot that supersedes all earlier data
    _loads/00000002-<attempt>.<load id>   commit marker

An interrupted load therefore has no visible effect, and a load writes only its changes rather than the
whole table. Files are never overwritten or deleted: ``Store.unused_folders`` lists what a retention job
can remove. A store supports one writer at a time and any number of readers.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from policyrisk.operators.joins import MAX_BROADCAST_BYTES, KeySet, salted_join
from policyrisk.operators.sorting import sort_in_runs
from policyrisk.sources.files import HadoopFileSystem
from policyrisk.sources.scratch import materialize

LOAD_NO = "_load_no"
ROWS, RETIRED, FULL = ".rows", ".retired", ".full"

# A table is due for compaction when it has more directories than this.
MAX_FOLDERS = 50


class Store:
    """A snapshot of the tables under ``path`` at construction time, plus loads this instance commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.files = HadoopFileSystem(spark, self.path)
        self._loads = self._finished_loads()
        self._retired_bytes: dict[tuple[str, ...], int] = {(): 0}

    def holds(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        return load_id in self._loads.values()

    def has_table(self, table: str) -> bool:
        """Return whether a committed load has written the table."""
        return bool(self.folders(table))

    def folders(self, table: str) -> list[str]:
        """Return the directories in the table's current version, oldest first."""
        names = [
            name for name in self._list(table) if name.partition(".")[0] in self._loads
        ]
        snapshot_index = max(
            (i for i, name in enumerate(names) if name.endswith(FULL)), default=0
        )
        return [f"{self.path}/{table}/{name}" for name in names[snapshot_index:]]

    def unused_folders(self, table: str) -> list[str]:
        """Return directories of superseded versions and aborted loads, never of later or running loads."""
        load_numbers = tuple(attempt.partition("-")[0] for attempt in self._loads)
        names = (name for name in self._list(table) if name.startswith(load_numbers))
        return sorted(
            {f"{self.path}/{table}/{name}" for name in names} - set(self.folders(table))
        )

    def read(self, table: str) -> DataFrame:
        """Read the table's current rows. Later loads do not change the returned DataFrame.

        No shuffle of the rows is needed while the tombstones can be broadcast, which ``tidy`` ensures.
        """
        table_dirs = self.folders(table)
        if not table_dirs:
            raise FileNotFoundError(f"No finished load has written {self.path}/{table}")
        df = self.spark.read.parquet(
            *(path for path in table_dirs if not path.endswith(RETIRED))
        )
        if tombstone_dirs := _filter_retired_folders(table_dirs):
            tombstones = self.spark.read.parquet(*tombstone_dirs)
            join_key = _key_struct(tombstones.drop(LOAD_NO).columns)
            tombstones = tombstones.groupBy(join_key).agg(
                F.max(LOAD_NO).alias("_retired_by")
            )
            if self._can_broadcast(tombstone_dirs):
                df = df.select("*", join_key).join(
                    broadcast(tombstones), "_key", "left"
                )
            else:
                df = salted_join(df.select("*", join_key), tombstones, ["_key"], "left")
            df = df.filter(f"({LOAD_NO} < _retired_by) IS NOT TRUE").drop(
                "_key", "_retired_by"
            )
        return df.drop(LOAD_NO)

    @contextmanager
    def load(self, load_id: str | None = None) -> Iterator["Load"]:
        """Stage changes to any of the tables and commit them atomically if the context exits normally."""
        load = Load(self, len(self._loads) + 1)
        yield load
        if len(self._finished_loads()) >= load.number:
            raise RuntimeError(
                f"Another writer changed {self.path}; open it again and repeat this load."
            )
        load_id = load_id or load.attempt
        self.files.create_empty(
            f"{self.path}/_loads/{load.attempt}.{quote(load_id, safe='')}"
        )
        self._loads[load.attempt] = load_id

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table in a separate load and return the stored rows."""
        with self.load() as load:
            return load.replace(table, df)

    def compact(self, table: str) -> DataFrame:
        """Rewrite the table as a single snapshot and return its rows. Existing readers are unaffected."""
        return self.publish(table, self.read(table))

    def tidy(self, table: str) -> None:
        """Compact the table if it has too many directories or its tombstones are too large to broadcast."""
        table_dirs = self.folders(table)
        if len(table_dirs) > MAX_FOLDERS or not self._can_broadcast(
            _filter_retired_folders(table_dirs)
        ):
            self.compact(table)

    def _can_broadcast(self, tombstone_dirs: tuple[str, ...]) -> bool:
        if tombstone_dirs not in self._retired_bytes:
            tombstones = self.spark.read.parquet(*tombstone_dirs)
            variable_width_columns = (
                name
                for name, dtype in tombstones.dtypes
                if dtype in ("string", "binary")
            )
            byte_lengths = (
                zeroifnull(octet_length(name)) for name in variable_width_columns
            )
            row_bytes = sum(byte_lengths, lit(8 * len(tombstones.columns)))
            self._retired_bytes[tombstone_dirs] = (
                tombstones.agg(F.sum(row_bytes)).first()[0] or 0
            )
        return self._retired_bytes[tombstone_dirs] <= MAX_BROADCAST_BYTES

    def _finished_loads(self) -> dict[str, str]:
        markers = (name.partition(".") for name in self._list("_loads"))
        return {attempt: unquote(load_id) for attempt, _, load_id in markers}

    def _list(self, subdir: str) -> list[str]:
        return self.files.names_in(f"{self.path}/{subdir}")


class Load:
    """A single transaction attempt. Each table may be modified once; writes return the rows written."""

    def __init__(self, store: Store, number: int):
        self.store = store
        self.number = number
        self.attempt = f"{number:08d}-{uuid.uuid4().hex[:12]}"

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table."""
        return self._write(df, self.folder(table, ROWS))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write(df, self.folder(table, FULL))

    def replace_keys(self, table: str, keys: DataFrame, df: DataFrame) -> DataFrame:
        """Delete existing rows that match ``keys`` and append ``df``. ``keys`` should be cheap to evaluate."""
        if not keys.isEmpty():
            self._write(keys, self.folder(table, RETIRED))
        return self.append(table, df)

    def upsert(
        self, table: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Insert ``df``, replacing existing rows with the same key."""
        written_df = self.append(table, df)
        if self.store.has_table(table):
            replaced_keys = materialize(
                _find_rows_with_matching_keys(
                    self.store.read(table), written_df, key_columns
                )
                .select(*key_columns)
                .distinct()
            )
            if not replaced_keys.isEmpty():
                self._write(replaced_keys, self.folder(table, RETIRED))
        return written_df

    def merge(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        rank: Column,
        cluster_by: str | None = None,
    ) -> DataFrame:
        """Insert rows with new keys and replace existing rows where the incoming ``rank`` is higher.

        ``df`` must have one row per key. ``cluster_by`` names a low-cardinality column determined by the
        key. Files are sorted by it in runs, so a load can skip data that holds none of its values.
        """
        replaced_keys = df.select(*key_columns).limit(0)
        if self.store.has_table(table):
            df = materialize(df)
            target_df = self.store.read(table)
            if cluster_by:
                target_df = target_df.filter(
                    col(cluster_by).isin(df.agg(collect_set(cluster_by)).first()[0])
                )
            stored_ranks = materialize(
                _find_rows_with_matching_keys(target_df, df, key_columns).select(
                    _key_struct(key_columns), rank.alias("_stored_rank")
                )
            )
            joined_df = df.select("*", _key_struct(key_columns)).join(
                stored_ranks, "_key", "left"
            )
            replaced_keys = joined_df.filter(rank > col("_stored_rank")).select(
                *key_columns
            )
            df = joined_df.filter(coalesce(rank > col("_stored_rank"), lit(True))).to(
                df.schema
            )
        return self.replace_keys(
            table, replaced_keys, sort_in_runs(df, cluster_by) if cluster_by else df
        )

    def folder(self, table: str, suffix: str = FULL) -> str:
        """Return this load's output directory for a table. It can also hold non-Parquet output."""
        return f"{self.store.path}/{table}/{self.attempt}{suffix}"

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.withColumn(LOAD_NO, lit(self.number)).write.parquet(path)
        return self.store.spark.read.schema(df.schema).parquet(path)


def _filter_retired_folders(table_dirs: Sequence[str]) -> tuple[str, ...]:
    return tuple(path for path in table_dirs if path.endswith(RETIRED))


def _key_struct(key_columns: Sequence[str]) -> Column:
    """Pack the key columns into a ``_key`` struct for null-safe equality."""
    return struct(*key_columns).alias("_key")


def _find_rows_with_matching_keys(
    target_df: DataFrame, source_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return target rows whose key is in ``source_df``, prefiltering by key hash before any shuffle."""
    key_hash = xxhash64(*key_columns).alias("_hash")
    candidates = KeySet(source_df.select(key_hash), "_hash").pick(
        target_df.select("*", key_hash, _key_struct(key_columns))
    )
    return candidates.join(
        source_df.select(_key_struct(key_columns)), "_key", "left_semi"
    ).drop("_key", "_hash")
