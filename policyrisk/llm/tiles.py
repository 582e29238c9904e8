"""Tiled top-k search: each tile pairs a bounded block of rows with a bounded batch of its queries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from policyrisk.llm.rows import column, get_shuffle_partitions
from policyrisk.operators.joins import Lookup
from policyrisk.sources.scratch import materialize

QUERIES_PER_TILE = 16_384

# The query ids, row ids and scores of a tile's top matches for each of its queries.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
HIT_COLUMNS = ["query_id", "id", "score"]


def one_per_id(rows: DataFrame, row_id: Column | str, vector: Column) -> DataFrame:
    """Materialize ``(id, vector)`` without nulls, deduplicating by id and keeping the greatest vector."""
    projected = rows.select(
        column(row_id).cast("long").alias("id"), vector.alias("vector")
    )
    non_null = projected.filter("id IS NOT NULL AND vector IS NOT NULL")
    return materialize(non_null.groupBy("id").agg(F.max("vector").alias("vector")))


def search_tiles(
    rows: DataFrame,
    probes: DataFrame,
    search: Callable[[pa.Table, pa.Table], Hits],
    score_type: str,
) -> DataFrame:
    """Run ``search(rows, queries)`` on each tile. Both inputs are ``(block, id, vector)``.

    The queries of a hot block are salted (the ``lane`` column), and the block is replicated per salt.
    """
    required_salts = ceil(count("*") / QUERIES_PER_TILE)
    hot_blocks = Lookup(
        probes.groupBy("block").agg(required_salts.alias("lanes")).filter("lanes > 1"),
        ["block"],
    )
    n_salts = coalesce("lanes", lit(1))

    def group_by_tile(df: DataFrame, salt: Column):
        salted = hot_blocks.attach(df).select(
            "block", salt.alias("lane"), "id", "vector"
        )
        return salted.repartition(get_shuffle_partitions(df), "block", "lane").groupBy(
            "block", "lane"
        )

    def search_tile(block: pa.Table, queries: pa.Table) -> pa.Table:
        if block.num_rows and queries.num_rows:
            return pa.table(list(search(block, queries)), HIT_COLUMNS)
        return pa.table({})

    tiles = group_by_tile(rows, explode(sequence(lit(0), n_salts - 1)))
    tiles = tiles.cogroup(group_by_tile(probes, pmod(xxhash64("id"), n_salts)))
    return tiles.applyInArrow(
        search_tile, f"query_id long, id long, score {score_type}"
    )


def merge_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge hits into ``(query_id, rank, id, score)``, ranked by descending score, then ascending id.

    Hits found by several tiles are deduplicated. Each task shuffles only its top ``k`` hits per query.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        hits.select("query_id", rank.alias("rank"), "id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )
