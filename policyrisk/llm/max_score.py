"""Exact top-k search over integer term weights with MaxScore (Turtle and Flood, 1995).

Rows are hash-partitioned into shards, and each task builds an inverted index for its shard. Each query
term has an upper bound on its score contribution. Terms whose bounds sum to less than the top-k
threshold are non-essential: no row can qualify on them alone. Only the essential posting lists are
traversed. The rest are probed for the remaining candidates, pruning those that cannot reach the threshold.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    map_entries,
    map_filter,
    pmod,
    sequence,
    size,
)

from policyrisk.llm.rows import column
from policyrisk.llm.texts import lengths_to_offsets
from policyrisk.llm.tiles import Hits, merge_top_k_hits, one_per_id, search_tiles
from policyrisk.session import run_concurrently

POSTINGS_PER_SHARD = 2**20

# After this fraction of a query's total upper bound is processed, fully score the top rows to set the threshold.
OPENING_SHARE = 0.5
LEADERS_PER_HIT = 8


def top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str,
    weights: Column | str,
    postings_per_shard: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, 1-based ``rank``, the row id and ``score``.

    ``weights`` maps integer terms to signed integer weights, and the score is the inner product; a
    row that shares no term with a query scores 0. Ties are broken by ascending id. The row with the
    query's own id is excluded; if fewer than ``k`` rows remain, all are returned.

    Rows and queries with a null id or map are dropped, and null weights are treated as 0. Both inputs
    are deduplicated by id, independently of row order. Other columns are ignored, and empty input
    returns no rows. The search fails if a score could overflow a bigint.
    """
    weights = column(weights).cast("map<long, long>")
    vector = map_entries(map_filter(weights, lambda _, weight: weight != 0))
    dedup_jobs = (partial(one_per_id, df, id_col, vector) for df in (rows, queries))
    rows, queries = run_concurrently(rows.sparkSession, *dedup_jobs)

    n_shards = ceil(
        (rows.agg(F.sum(size("vector") + 1)).first()[0] or 1) / postings_per_shard
    )
    sharded_rows = rows.withColumn("block", pmod(F.hash("id"), lit(n_shards)))
    replicated_queries = queries.withColumn(
        "block", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    hits = search_tiles(
        sharded_rows, replicated_queries, partial(_search_shard, k=k), "long"
    )
    return merge_top_k_hits(hits, k).withColumnRenamed("id", id_col)


class Postings:
    """A term's posting list of rows and weights. Frequent terms use a dense, zero-filled array."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_rows: int):
        self.highest = max(int(weights.max()), 0)
        self.lowest = min(int(weights.min()), 0)
        self.rows, self.weights = rows, weights
        if 2 * len(rows) >= n_rows:
            self.rows = None
            self.weights = np.zeros(n_rows, np.int64)
            self.weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        """Return the upper bound on this term's score contribution for the given query weight."""
        return query_weight * (self.highest if query_weight > 0 else self.lowest)

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        """Add this term's contribution to ``scores`` in place for every row that contains it."""
        if self.rows is None:
            scores += query_weight * self.weights
        else:
            scores[self.rows] += query_weight * self.weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up this term's weight in the given rows, returning 0 where it is absent."""
        if self.rows is None:
            return self.weights[rows]
        positions = np.searchsorted(self.rows, rows).clip(max=len(self.rows) - 1)
        return np.where(self.rows[positions] == rows, self.weights[positions], 0)


class Shard:
    """An inverted index over one shard of ``(id, vector)`` rows, numbered in id order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("id")
        self.ids = rows["id"].to_numpy()
        terms, weights, offsets = _flatten_sparse_vectors(rows)
        row_indices = np.repeat(np.arange(len(self.ids)), np.diff(offsets))
        order = np.argsort(terms, kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        self.postings = {
            term: Postings(row_indices[positions], weights[positions], len(self.ids))
            for term, positions in zip(
                unique_terms.tolist(), np.split(order, starts[1:])
            )
        }

    def search(
        self, query_id: int, query: dict[int, int], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the query's top ``k`` rows."""
        terms = [
            (self.postings[term], weight)
            for term, weight in query.items()
            if term in self.postings
        ]
        if any(
            sum(postings.bound(sign * weight) for postings, weight in terms) >= 2**63
            for sign in (1, -1)
        ):
            raise OverflowError(
                f"The scores of query {query_id} may not fit into a bigint."
            )
        terms.sort(key=lambda term: term[0].bound(term[1]))
        # Cumulative upper bounds, indexed by the number of remaining terms. The highest-bound term is last.
        upper_bounds = lengths_to_offsets(
            np.array([postings.bound(weight) for postings, weight in terms], np.int64)
        )
        scores = np.zeros(len(self.ids), np.int64)

        def traverse_until_below(bound: float) -> None:
            while terms and upper_bounds[len(terms)] >= bound:
                postings, weight = terms.pop()
                postings.traverse(weight, scores)

        candidates = np.flatnonzero(self.ids != query_id)
        if len(candidates) == 0:
            return candidates, candidates
        traverse_until_below((1 - OPENING_SHARE) * upper_bounds[-1])
        top_rows = candidates[_highest(scores[candidates], LEADERS_PER_HIT * k)]
        full_scores = scores[top_rows] + sum(
            weight * postings.probe(top_rows) for postings, weight in terms
        )
        threshold = full_scores[_highest(full_scores, k)].min()

        traverse_until_below(threshold)
        candidate_scores = scores[candidates]
        while True:
            competitive = np.flatnonzero(
                candidate_scores + upper_bounds[len(terms)] >= threshold
            )
            candidates = candidates[competitive]
            candidate_scores = candidate_scores[competitive]
            if not terms:
                break
            postings, weight = terms.pop()
            candidate_scores += weight * postings.probe(candidates)
        top_indices = np.argsort(-candidate_scores, kind="stable")[:k]
        return self.ids[candidates[top_indices]], candidate_scores[top_indices]


def _highest(values: np.ndarray, n: int) -> np.ndarray:
    n = min(n, len(values))
    return np.argpartition(values, -n)[-n:]


def _flatten_sparse_vectors(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks()
    terms, weights = vectors.flatten().flatten()
    return (
        terms.to_numpy(),
        weights.to_numpy(),
        lengths_to_offsets(vectors.value_lengths().to_numpy()),
    )


def _search_shard(rows: pa.Table, queries: pa.Table, k: int) -> Hits:
    shard = Shard(rows)
    terms, weights, offsets = _flatten_sparse_vectors(queries)
    hits = []
    for query_id, start, end in zip(queries["id"].to_pylist(), offsets, offsets[1:]):
        query = dict(zip(terms[start:end].tolist(), weights[start:end].tolist()))
        ids, scores = shard.search(query_id, query, k)
        hits.append((np.full(len(ids), query_id), ids, scores))
    return tuple(map(np.concatenate, zip(*hits)))
