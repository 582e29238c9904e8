"""Skew-resistant joins that broadcast a table only when its size is known.

Adaptive execution splits a skewed join only if both sides come straight from a shuffle. Here the
other side is usually an aggregate on the join key, which rules that out, so hot keys are salted.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
)

from policyrisk.functions.names import quoted
from policyrisk.sources.scratch import materialize

ROWS_PER_SLICE = 20_000
MAX_SLICES = 100_000

# Caps the broadcast list of hot keys. Any key past the cap holds less than 1/10,000 of the rows and
# is joined without salting.
MAX_HOT_KEYS = 10_000

# Streaming keys cannot be counted in advance, so every key gets this many salt values.
STREAM_SLICES = 16

KEY_RANGES = 32

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def merge_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two aggregates that grow with the data and have no hot keys.

    Spark estimates an aggregate's size from the compressed input files, so without the hint it can
    mistake millions of rows for a table small enough to broadcast.
    """
    return left.join(right.hint("merge"), key, how)


def salted_join(
    df: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
    census_rows: Column | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``other_df``, which has none, preserving column order.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Rows with a hot key are spread
    across salt values, and only that key's rows in ``other_df`` are replicated for each salt.

    ``census`` is an optional table to count keys in instead of ``df``. It should have roughly the
    same keys and be cheaper to scan. Its rows are weighted by ``census_rows``, or 1 by default. The
    counts affect performance only, never the result. ``min_tasks`` overrides the session's shuffle
    partition count when that is lower.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be {how!r}")
    key = list(key)
    hot_keys = broadcast(
        _find_hot_keys(df if census is None else census, key, census_rows)
    )
    n_salts = coalesce("_slices", lit(1))
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salt = spark_partition_id() % n_salts
    all_salts = explode(sequence(lit(0), n_salts - 1))
    left = df.join(hot_keys, key, "left").withColumn("_slice", salt).drop("_slices")
    right = (
        other_df.join(hot_keys, key, "left")
        .withColumn("_slice", all_salts)
        .drop("_slices")
    )
    if min_tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        left, right = (
            side.repartition(min_tasks, *key, "_slice") for side in (left, right)
        )
    return _restore_column_order(
        df, left.join(right, [*key, "_slice"], how).drop("_slice")
    )


def can_be_hot(n_rows: int) -> bool:
    """Return whether a table of this size can have a key that is worth salting."""
    return n_rows > ROWS_PER_SLICE


def _find_hot_keys(df: DataFrame, key: list[str], weight: Column | None) -> DataFrame:
    n_salts = least(ceil(col("_rows") / ROWS_PER_SLICE), lit(MAX_SLICES)).cast("int")
    return (
        df.groupBy(*key)
        .agg((count("*") if weight is None else F.sum(weight)).alias("_rows"))
        .filter(col("_rows") > ROWS_PER_SLICE)
        .orderBy(desc("_rows"), *key)
        .limit(MAX_HOT_KEYS)
        .select(*key, n_salts.alias("_slices"))
    )


class KeySet:
    """Distinct integer keys, materialized and counted once, for filtering large tables."""

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self.table = materialize(df.select(key).distinct())
        self.size = self.table.count()

    def pick(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set, shuffling only if the set is too large to broadcast."""
        if self.size == 0:
            return df.filter(lit(False))
        if self.size * 8 <= MAX_BROADCAST_BYTES:
            return _restore_column_order(
                df, df.join(broadcast(self.table), self.key, "left_semi")
            )
        return salted_join(df, self.table, [self.key], "left_semi")

    def pick_from_sorted(self, df: DataFrame) -> DataFrame:
        """Apply ``pick`` to files sorted by the key, pushing down range predicates to prune the scan."""
        min_key, max_key = self.table.agg(F.min(self.key), F.max(self.key)).first()
        shift = (((max_key or 0) - (min_key or 0)) // KEY_RANGES).bit_length()
        ranges = self.table.groupBy(shiftright(self.key, shift)).agg(
            F.min(self.key), F.max(self.key)
        )
        predicates = (
            col(self.key).between(lower, upper) for _, lower, upper in ranges.collect()
        )
        return self.pick(df.filter(reduce(or_, predicates, lit(False))))


class Lookup:
    """A lookup table with one row per key that is usually, but not always, small.

    The table is evaluated eagerly on construction. If its measured size allows, it is broadcast to
    avoid shuffling the other side of the join. Otherwise it falls back to a salted shuffle join.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]):
        self.key = list(key)
        head = table.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        self.is_small = (
            head.num_rows <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES
        )
        if self.is_small:
            self.table = table.sparkSession.createDataFrame(head, table.schema)
        else:
            self.table = materialize(table)

    def attach(
        self,
        df: DataFrame,
        census: DataFrame | None = None,
        census_rows: Column | None = None,
    ) -> DataFrame:
        """Left join the lookup's non-key columns onto ``df``; they are null for unmatched keys.

        If the lookup is large, passing ``census`` avoids scanning ``df`` twice (see ``salted_join``).
        """
        if self.is_small:
            return _restore_column_order(
                df, df.join(broadcast(self.table), self.key, "left")
            )
        if not df.isStreaming:
            return salted_join(df, self.table, self.key, "left", census, census_rows)
        salted = df.withColumn("_slice", spark_partition_id() % STREAM_SLICES)
        replicated = self.table.withColumn(
            "_slice", explode(lit(list(range(STREAM_SLICES))))
        )
        return _restore_column_order(
            df, salted.join(replicated, [*self.key, "_slice"], "left").drop("_slice")
        )


def _restore_column_order(df: DataFrame, joined: DataFrame) -> DataFrame:
    return joined.selectExpr(*map(quoted, dict.fromkeys(df.columns + joined.columns)))
