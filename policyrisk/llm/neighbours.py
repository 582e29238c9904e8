"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Rows are sorted along several Hilbert curves by range partitioning on their keys. Each query takes a
window of candidates around its key on each curve; the candidates are merged and reranked using the
original vectors.

The required window size depends on the data, so it is calibrated: a bounded sample of queries is
searched by brute force, and the window is sized to reach the target recall on that sample. Windows
are small for clustered vectors. For unstructured vectors they cover much of the table, and the
search is no cheaper than brute force.

Each additional curve shrinks the windows but shuffles all vectors once more. Calibration gives the
window size for each curve count, and the search uses the cheapest count that reaches the target recall.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from policyrisk.llm.hilbert import HilbertCurves
from policyrisk.llm.rows import column
from policyrisk.llm.samples import hash_sample
from policyrisk.llm.tiles import (
    HIT_COLUMNS,
    Hits,
    merge_top_k_hits,
    one_per_id,
    search_tiles,
)
from policyrisk.operators.joins import merge_join
from policyrisk.operators.ranking import running_totals
from policyrisk.session import run_concurrently
from policyrisk.sources.scratch import materialize
from policyrisk.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 64, 16_384
SCORES_PER_BATCH = 2**21

# Shuffling one vector costs about as much as computing this many inner products.
SCORES_PER_MOVE = 500


@dataclass(frozen=True)
class CurveSettings:
    """Search settings.

    The grid is fitted on ``fit_rows`` rows. The curve count and window size are calibrated on
    ``trial_queries`` queries to reach ``recall``.
    """

    min_curves: int = 3
    max_curves: int = 8
    recall: float = 0.95
    fit_rows: int = 4096
    trial_queries: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_curves <= self.max_curves and 0 < self.recall <= 1):
            raise ValueError(
                "Give a range of curves from 1 up, and a recall above 0 and at most 1."
            )


def is_finite(vector: Column) -> Column:
    """Return true where the vector has no null, NaN or infinite components."""
    # array_contains returns null rather than false if the value is absent and the array contains a null.
    has_nan, has_inf, has_neg_inf = (
        array_contains(vector, lit(x).cast("float")) for x in ("nan", "inf", "-inf")
    )
    return (has_nan | has_inf | has_neg_inf).eqNullSafe(False)


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector: Column | str = "embedding",
    settings: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` rows per query as ``query_id``, 1-based ``rank``, the row id and ``score``.

    The score is the double-precision inner product, and ties are broken by ascending id. The row with
    the query's own id is excluded; if fewer than ``k`` rows remain, all are returned.

    Rows and queries are dropped if the id is null, or the vector is null, zero, or has a null or
    non-finite component. Both inputs are deduplicated by id, keeping the greatest vector. Shorter
    vectors are zero-padded. Other columns are ignored, and empty input returns no rows.
    """
    spark = rows.sparkSession
    vector = column(vector)
    valid_vector = when(
        is_finite(vector) & ((array_max(vector) > 0) | (array_min(vector) < 0)), vector
    )
    dedup_jobs = (
        partial(one_per_id, df, id_col, valid_vector) for df in (rows, queries)
    )
    rows, queries = run_concurrently(spark, *dedup_jobs)

    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    n_rows, width, max_norm = rows.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    query_sample = _sample_vectors(queries, settings.trial_queries, settings.seed)
    if n_rows == 0 or query_sample.num_rows == 0:
        hits = create_small_dataframe(spark, [], "query_id long, id long, score double")
        return merge_top_k_hits(hits, k).withColumnRenamed("id", id_col)

    row_sample = _to_matrix(
        _sample_vectors(rows, settings.fit_rows, settings.seed)["vector"], width
    )
    positions = _compute_curve_positions(
        rows,
        queries,
        HilbertCurves(row_sample, max_norm, settings.max_curves, settings.seed),
        width,
    )
    search = partial(_top_k_inner_products, k=k, width=width)
    radii = _needed_reaches(rows, query_sample, positions, search, k, settings)
    n_curves = _choose_curve_count(radii, n_rows, queries.count())
    radius = max(k, radii[n_curves])
    log.info(
        "Searching %d curves, %d of %d rows on either side of a query.",
        n_curves,
        radius,
        n_rows,
    )

    block_size = min(max(radius // 2, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    window_start = greatest(
        lit(0), least(col("place") - radius, lit(n_rows - 1 - 2 * radius))
    )
    window_end = least(window_start + 2 * radius, lit(n_rows - 1))

    def assign_blocks(
        vectors: DataFrame, curve_positions: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        joined_df = merge_join(
            vectors,
            curve_positions.withColumn("places", F.slice("places", 1, n_curves)),
            "id",
        )
        exploded_df = joined_df.select(
            "id", "vector", posexplode("places").alias("curve", "place")
        )
        block_range = sequence(floor(start / block_size), floor(end / block_size))
        block_ids = transform(
            block_range, lambda block_idx: block_idx * n_curves + col("curve")
        )
        return exploded_df.select(explode(block_ids).alias("block"), "id", "vector")

    row_blocks = assign_blocks(
        rows, positions.filter("NOT is_query"), col("place"), col("place")
    )
    query_blocks = assign_blocks(
        queries, positions.filter("is_query"), window_start, window_end
    )
    return merge_top_k_hits(
        search_tiles(row_blocks, query_blocks, search, "double"), k
    ).withColumnRenamed("id", id_col)


def _sample_vectors(vectors: DataFrame, n: int, seed: int) -> pa.Table:
    return hash_sample(vectors, "id", n, seed).toArrow().sort_by("draw")


def _compute_curve_positions(
    rows: DataFrame, queries: DataFrame, curves: HilbertCurves, width: int
) -> DataFrame:
    """Count the rows preceding each row and query on each curve. Only keys and ids are sorted.

    A query sorts before all rows with the same key. However many duplicates a vector has, the query
    is therefore next to those with the smallest ids, which take precedence on ties.
    """

    def compute_curve_keys(vectors: DataFrame, is_query: bool) -> DataFrame:
        def encode_batch(batch: pa.Array) -> pa.Array:
            keys = curves.keys(_to_matrix(batch, width), is_query)
            return pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
            )

        exploded_keys = posexplode_outer(
            arrow_udf(encode_batch, "array<long>")("vector")
        )
        return vectors.select(
            "id", lit(is_query).alias("is_query"), exploded_keys.alias("curve", "key")
        )

    is_row = (~col("is_query")).cast("long")
    all_keys = compute_curve_keys(rows, False).unionByName(
        compute_curve_keys(queries, True)
    )
    order = ["key", desc("is_query"), "id"]
    ranked_keys = running_totals(
        materialize(all_keys), ["curve"], order, {"n_rows": is_row}
    )
    position = col("n_rows") - is_row
    positions = array(
        *(F.max(when(col("curve") == curve, position)) for curve in range(len(curves)))
    )
    return materialize(
        ranked_keys.groupBy("is_query", "id").agg(positions.alias("places"))
    )


def _needed_reaches(
    rows: DataFrame,
    trial: pa.Table,
    places: DataFrame,
    search,
    k: int,
    settings: CurveSettings,
) -> dict[int, int]:
    """Map each curve count to the window radius needed to reach the target recall on the sampled queries."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(list(search(pa.table(batch), trial)), HIT_COLUMNS)

    # The ground truth has at most k rows per sampled query, so it is small enough to broadcast.
    ground_truth = merge_top_k_hits(
        rows.mapInArrow(brute_force_search, "query_id long, id long, score double"), k
    )
    neighbours = places.filter("NOT is_query").join(broadcast(ground_truth), "id")
    neighbours = neighbours.select(
        col("query_id").alias("id"), col("places").alias("found")
    )
    distances = zip_with(
        "places",
        "found",
        lambda query_pos, neighbour_pos: F.abs(query_pos - neighbour_pos),
    )
    pairs = places.filter("is_query").join(broadcast(neighbours), "id")
    curve_counts = range(settings.min_curves, settings.max_curves + 1)
    radius_exprs = (
        ceil(percentile(array_min(F.slice(distances, 1, n)), settings.recall))
        for n in curve_counts
    )
    return {
        n_curves: radius or 0
        for n_curves, radius in zip(curve_counts, pairs.agg(*radius_exprs).first())
    }


def _choose_curve_count(radii: dict[int, int], n_rows: int, n_queries: int) -> int:
    """Return the curve count with the lowest combined shuffle and scoring cost."""

    def estimate_cost(n_curves: int) -> int:
        return n_curves * (
            n_rows * SCORES_PER_MOVE + n_queries * min(2 * radii[n_curves], n_rows)
        )

    return min(radii, key=estimate_cost)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``width``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    vectors = pa.chunked_array(vectors).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _top_k_inner_products(
    block: pa.Table, queries: pa.Table, k: int, width: int
) -> Hits:
    """Return the top ``k`` rows in a block for each query.

    Rounding in a matrix product depends on a row's position in the matrix. The product is therefore only
    used to select candidates, whose scores are then summed in a fixed order so they match across tiles.
    Only the first ``k`` duplicates of a vector can qualify; one more is kept in case the query is among them.
    """
    ids = block["id"].to_numpy()
    rows = _to_matrix(block["vector"], width)
    _, duplicate_groups = np.unique(
        rows.view(f"V{rows[0].nbytes}").ravel(), return_inverse=True
    )
    candidates = _first_n_per_group(duplicate_groups, [ids], k + 1)
    ids = ids[candidates]
    rows = rows[candidates].T.copy()
    max_norm = np.linalg.norm(rows, axis=0).max()
    hits = []
    for batch in queries.combine_chunks().to_batches(
        max(1, SCORES_PER_BATCH // len(ids))
    ):
        query_ids = batch["id"].to_numpy()
        vectors = _to_matrix(batch["vector"], width)
        is_not_self = query_ids[:, None] != ids
        approx_scores = np.where(is_not_self, vectors @ rows, -np.inf)
        kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        tolerance = (
            4 * width * np.finfo(float).eps * max_norm * np.linalg.norm(vectors, axis=1)
        )
        query_idx, row_idx = np.nonzero(
            (approx_scores >= (kth_score - tolerance)[:, None]) & is_not_self
        )

        scores = np.zeros(len(query_idx))
        for query_component, row_component in zip(vectors.T, rows):
            scores += query_component[query_idx] * row_component[row_idx]
        top_indices = _first_n_per_group(query_idx, [-scores, ids[row_idx]], k)
        hits.append(
            (
                query_ids[query_idx[top_indices]],
                ids[row_idx[top_indices]],
                scores[top_indices],
            )
        )
    return tuple(map(np.concatenate, zip(*hits)))


def _first_n_per_group(
    groups: np.ndarray, order: list[np.ndarray], n: int
) -> np.ndarray:
    """Return the indices of the first ``n`` members of each group, sorted by ``order``."""
    positions = np.lexsort([*reversed(order), groups])
    groups = groups[positions]
    return positions[np.arange(len(groups)) - np.searchsorted(groups, groups) < n]
