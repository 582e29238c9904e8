"""Helpers for passing rows with any schema through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

from policyrisk.functions.names import quoted
from policyrisk.operators.joins import merge_join
from policyrisk.sources.scratch import materialize

COPIES_PER_SLICE = 20_000


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def pack_row(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Pack all columns not in ``exclude`` into a ``row`` struct to avoid collisions with internal columns."""
    return F.struct(*map(quoted, df.drop(*exclude).columns)).alias("row")


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any existing columns in ``field_names``."""
    return df.select(pack_row(df, field_names), struct.alias("added")).select(
        "row.*", "added.*"
    )


def row_key(doc_id: Column | str, *content: Column | str) -> Column:
    """Build a non-null ``key`` from the id and a content hash, to distinguish null or duplicate ids."""
    return F.struct(
        column(doc_id).alias("id"), xxhash64(*content).alias("content")
    ).alias("key")


def repeat_rows(df: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate one row per ``key`` by that key's total in ``copy_counts``, a ``(key, copies)`` table.

    Rows are deduplicated by key and shuffled once. Hot keys are then split into slices and
    repartitioned, so that no single task reads or writes all copies of a row.
    """
    totals = materialize(
        copy_counts.filter("copies > 0")
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    # The join key types must match exactly, or an implicit cast would trigger another shuffle.
    key = key.cast(totals.schema["key"].dataType).alias("key")
    deduplicated = df.select(key, pack_row(df)).dropDuplicates(["key"])
    is_hot = col("copies") > COPIES_PER_SLICE
    slices = merge_join(deduplicated, totals.filter(~is_hot), "key")
    if not totals.filter(is_hot).isEmpty():
        remaining_copies = explode(sequence("copies", lit(1), lit(-COPIES_PER_SLICE)))
        hot_slices = merge_join(deduplicated, totals.filter(is_hot), "key").withColumn(
            "copies", remaining_copies
        )
        hot_slices = hot_slices.repartition(get_shuffle_partitions(df), "key", "copies")
        slices = slices.union(
            hot_slices.withColumn("copies", least("copies", lit(COPIES_PER_SLICE)))
        )
    return slices.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly to ``repartition`` stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, as processing costs far more than the shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
