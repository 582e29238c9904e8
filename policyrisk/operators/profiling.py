"""Data profiling: type inference, column statistics and frequent values."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    get,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField

from policyrisk.functions.names import to_sql_array, quoted
from policyrisk.functions.parsing import parse_number

TYPES_BY_WIDTH = ("empty", "bigint", "double", "string")

# During profiling, each value is stored in the typed column (slot) that represents it exactly.
SLOT_TYPES = {"whole": "bigint", "fraction": "double", "text": "string"}
COLUMNS_PER_SCAN = 12

# Hash buckets per possible frequent value. More buckets mean fewer false-positive candidates.
BUCKETS_PER_FREQUENT_VALUE = 16


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value``, retaining the ``keep`` columns."""
    id_cols = [quoted(name) for name in keep]
    value_cols = [quoted(name) for name in columns]
    as_strings = df.selectExpr(
        *id_cols, *(f"CAST({name} AS string) AS {name}" for name in value_cols)
    )
    return as_strings.unpivot(id_cols, value_cols, "column_name", "value")


def inferred_type(col_name: str) -> Column:
    """Return an aggregate for the narrowest of ``TYPES_BY_WIDTH`` that fits all of a string column."""
    type_index = (
        when(col(col_name).isNull(), 0)
        .when(parse_number(col_name, "bigint").isNotNull(), 1)
        .when(parse_number(col_name, "double").isNotNull(), 2)
        .otherwise(3)
    )
    return get(lit(list(TYPES_BY_WIDTH)), F.max(type_index))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's missing and distinct counts, numeric range, string length and padding.

    Values are partially aggregated before the shuffle, so neither constant nor unique columns cause
    skew. Columns are scanned in small batches, which adds up to one full read of a columnar table
    and keeps each task's aggregation hash table small.
    """
    fields = df.schema.fields
    batch_dfs = []
    for slot in SLOT_TYPES:
        indices = [
            i for i, field in enumerate(fields) if _get_value_slot(field) == slot
        ]
        batch_dfs += [
            _unpivot_by_index(df, batch, slot)
            for batch in batched(indices, COLUMNS_PER_SCAN)
        ]
    unpivoted = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), batch_dfs
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).count()
    zero_counts = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id) AS column_no",
        "0 AS count",
        *(f"{dtype}(NULL) {slot}" for slot, dtype in SLOT_TYPES.items()),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    number = expr("coalesce(nanvl(fraction, NULL), double(whole))")
    text = col("text")
    is_missing = number.isNull() & text.isNull()
    is_text = col("column_no").isin(
        [i for i, field in enumerate(fields) if _get_value_slot(field) == "text"]
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            expr(f"{to_sql_array(df.columns)}[column_no] AS column_name"),
            F.sum("count").alias("n_rows"),
            count_rows_where(is_missing).alias("n_missing"),
            count_if(~is_missing).alias("n_distinct"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.max(length(text)).alias("max_length"),
            when(
                is_text, count_rows_where(text.startswith(" ") | text.endswith(" "))
            ).alias("n_padded"),
        )
        .drop("column_no")
    )


def _get_value_slot(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "whole"
    return "fraction" if isinstance(field.dataType, FractionalType) else "text"


def _unpivot_by_index(df: DataFrame, indices: Sequence[int], slot: str) -> DataFrame:
    """Unpivot the columns at ``indices`` into ``column_no`` and a value column named by ``slot``."""
    names = df.columns
    stack_args = ", ".join(
        f"{i}, {SLOT_TYPES[slot]}({quoted(names[i])})" for i in indices
    )
    return df.selectExpr(f"stack({len(indices)}, {stack_args}) AS (column_no, {slot})")


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find non-null values that occur in at least a ``min_support`` fraction of the rows.

    Returns ``column_name``, ``value`` and an exact ``count``, while shuffling few of the rare values.
    The first pass counts rows per hash bucket, since a frequent value must be in a frequent bucket.
    Each column has at most ``1 / min_support`` such buckets, which bounds the broadcast size. The
    second pass counts only the values in those buckets.
    """
    if not 1e-5 <= min_support <= 1:
        raise ValueError("share must lie between 0.00001 and 1")
    bucket = pmod(xxhash64("value"), lit(int(BUCKETS_PER_FREQUENT_VALUE / min_support)))
    unpivoted = (
        unpivot_columns(df, columns)
        .filter("value IS NOT NULL")
        .withColumn("bucket", bucket)
    )
    is_frequent = col("count") / df.groupBy().count().scalar() >= min_support
    frequent_buckets = (
        unpivoted.groupBy("column_name", "bucket").count().filter(is_frequent)
    )
    candidates = unpivoted.join(
        broadcast(frequent_buckets), ["column_name", "bucket"], "left_semi"
    )
    return candidates.groupBy("column_name", "value").count().filter(is_frequent)
