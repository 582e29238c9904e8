"""Best-fit decreasing bin packing of indivisible groups of rows into shards.

Spark sums each group's size and ranks the groups in descending order. The packing only needs a size
histogram: n distinct sizes sum to at least n(n - 1)/2, so even 100 TB has under 15 million entries.
It produces a shard for each range of ranks, and these ranges are joined back to the groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from policyrisk.llm.best_fit import pack_best_fit, compute_balanced_capacity
from policyrisk.llm.rows import pack_row, column
from policyrisk.operators.joins import salted_join
from policyrisk.operators.ranking import number_rows
from policyrisk.sources.scratch import materialize
from policyrisk.sources.tables import create_small_dataframe

# Groups join their rank range on size and page, so that a very common size does not skew the join.
GROUPS_PER_PAGE = 2**16


def assign_shards(
    df: DataFrame,
    group_key: Column | str,
    size: Column | str,
    capacity: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add or replace ``shard``, a zero-based shard number shared by all rows of a group.

    With ``capacity``, best fit uses as few shards as it can within that size limit. With ``n_shards``,
    there are at most that many, balanced as far as the groups allow. In both modes an oversized group
    gets its own shard, and the result does not depend on row order.

    All rows are kept, and duplicates count towards the size. Null group keys form one group, and null
    or negative sizes count as 0. Groups are identified by a 64-bit hash; a collision only co-locates them.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    size = greatest(column(size).cast("long"), lit(0))
    members = df.select(
        pack_row(df, ["shard"]), xxhash64(group_key).alias("group"), size.alias("size")
    )
    groups = materialize(members.groupBy("group").agg(F.sum("size").alias("size")))

    histogram = sorted(
        zip(*groups.groupBy("size").count().toArrow().to_pydict().values()),
        reverse=True,
    )
    rank_ranges, n_assigned = [], 0
    capacity = capacity or compute_balanced_capacity(histogram, n_shards)
    for group_size, count, shard in pack_best_fit(histogram, capacity, n_shards):
        rank_ranges.append((group_size, n_assigned + 1, n_assigned + count, shard))
        n_assigned += count

    def to_page(rank_col: str) -> Column:
        return expr(f"{rank_col} DIV {GROUPS_PER_PAGE}")

    plan = create_small_dataframe(
        df.sparkSession, rank_ranges, "size long, first long, last long, shard int"
    )
    plan = plan.withColumn("page", explode(sequence(to_page("first"), to_page("last"))))
    ranked = number_rows(groups, [], [desc("size"), "group"], "number").withColumn(
        "page", to_page("number")
    )
    assignments = ranked.join(plan, ["size", "page"]).filter(
        "number BETWEEN first AND last"
    )
    return salted_join(members, assignments.select("group", "shard"), ["group"]).select(
        "row.*", "shard"
    )


def assign_slots(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number within each ``shard``; a shard may span many tasks."""
    keyed = df.select(pack_row(df, ["slot"]), "shard", struct(*order).alias("order"))
    # Use the input partition id as a tie-breaker, however many rows share a sort key.
    keyed = materialize(keyed.withColumn("origin", spark_partition_id()))
    ranked = number_rows(keyed, ["shard"], ["order", "origin"], "number")
    return ranked.select("row.*", (col("number") - 1).alias("slot"))


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write each ``shard`` as Parquet under ``<output_dir>/shard=<n>``. The directory must not exist."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
