"""Ranks and running totals for groups of any size.

A window function processes each group in a single task. These operators instead range-partition the
rows into ranges of similar size, so that a large group spans many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from policyrisk.session import estimate_sort_partitions
from policyrisk.sources.scratch import materialize

RANGE = "_range"
SAMPLES_PER_RANGE = 100


def split_into_ranges(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Range-partition by ``order_by``, adding a zero-based ``RANGE``; also return the range count.

    Spark samples the range boundaries, so the result is materialized to keep them stable. Rows that
    tie on ``order_by`` share a range; if ties are common, append a hash as a tiebreaker.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(RANGE, spark_partition_id())
    )
    return partitioned, (partitioned.agg(F.max(RANGE)).first()[0] or 0) + 1


def assign_ranges(df: DataFrame, sort_key: Column) -> tuple[DataFrame, int]:
    """Assign ranges like ``split_into_ranges``, but by one ascending key and without a shuffle.

    ``sort_key`` may be a struct. The boundaries come from a sample of the keys, and each row's range
    is found by binary search.
    """
    df = materialize(df).withColumn("_key", sort_key)
    n_rows = df.count()
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(
        estimate_sort_partitions(df.sparkSession, n_rows),
        min(shuffle_partitions, n_rows),
    )
    with_ranges = df.withColumn(RANGE, lit(0))
    if n_ranges > 1:
        sample = df.select("_key").sample(
            min(SAMPLES_PER_RANGE * n_ranges / n_rows, 1.0), seed=0
        )
        keys = sample.agg(sort_array(collect_list("_key")).alias("keys"))
        quantile = f"get(keys, int(i * size(keys) DIV {n_ranges}))"
        bounds = materialize(
            keys.selectExpr(
                f"transform(sequence(1L, {n_ranges - 1}), i -> {quantile}) AS ends"
            )
        )
        with_ranges = with_ranges.withColumn("_borders", bounds.scalar())
        for bit in reversed(range((n_ranges - 1).bit_length())):
            exceeds_bound = f"_key > get(_borders, {RANGE} + {2**bit - 1})"
            with_ranges = with_ranges.withColumn(
                RANGE, expr(f"{RANGE} + IF({exceeds_bound}, {2**bit}, 0)")
            )
    return with_ranges.drop("_key", "_borders"), n_ranges


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    sort_key: Column | None = None,
) -> DataFrame:
    """Add cumulative sums within each group, up to and including the current row.

    ``amounts`` maps output column names to non-null expressions. The result is sorted by
    ``group_cols`` and ``order_by``, within and across partitions. Passing ``sort_key``, a single
    expression with exactly that ordering, avoids one of the two shuffles of ``df``.
    """
    if sort_key is None:
        with_ranges, n_ranges = split_into_ranges(df, [*group_cols, *order_by])
    else:
        with_ranges, n_ranges = assign_ranges(df, sort_key)
    with_ranges = with_ranges.withColumn("_piece", struct(RANGE, *group_cols))

    prior_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = (
        F.sum(F.sum(amount)).over(prior_ranges).alias(name)
        for name, amount in amounts.items()
    )
    offset = when(count("*").over(prior_ranges) > 0, struct(*prefix_sums))
    # Only a range's first group can start in an earlier range, so each range has at most one offset row.
    range_offsets = (
        with_ranges.groupBy(RANGE, *group_cols)
        .agg(offset.alias("_carry"))
        .filter("_carry IS NOT NULL")
        .select(struct(RANGE, *group_cols).alias("_piece"), "_carry")
    )

    range_window = Window.partitionBy(RANGE, *group_cols).orderBy(*order_by)
    cumulative_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    totals = {
        name: F.sum(amount).over(cumulative_window)
        + coalesce(col("_carry")[name], lit(0))
        for name, amount in amounts.items()
    }
    return (
        with_ranges.join(broadcast(range_offsets), "_piece", "left")
        .repartitionById(n_ranges, RANGE)
        .withColumns(totals)
        .drop(RANGE, "_piece", "_carry")
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    sort_key: Column | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group. The result is sorted by group and row number."""
    return running_totals(df, group_cols, order_by, {output_col: lit(1)}, sort_key)


def top_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so each task shuffles
    at most ``n`` rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)
