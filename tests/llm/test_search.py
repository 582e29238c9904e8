"""Tests for approximate and exact top-k search against a brute-force reference."""

import random
from itertools import product
from math import floor

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from policyrisk.llm import max_score, neighbours, queries, tiles
from policyrisk.llm.hilbert import hilbert_keys
from policyrisk.sources.tables import create_small_dataframe
from tests.llm.corpus import read_sample_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
WEIGHT_SCHEMA = "doc long, weights map<int, long>"
NAN, INF = float("nan"), float("inf")


def brute_force_search(vectors, query_ids, k, score_fn):
    hits = []
    for query_id in sorted(query_ids):
        candidate_ids = vectors.keys() - {query_id}
        scored = sorted(
            (-score_fn(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return hits


def dense_product(one, other):
    total = 0
    for x, y in zip(one, other):
        total += x * y
    return total


def sparse_product(one, other):
    return sum((weight or 0) * (other.get(term) or 0) for term, weight in one.items())


def recall(actual, expected):
    return len(
        {(hit[0], hit[2]) for hit in actual} & {(hit[0], hit[2]) for hit in expected}
    ) / len(expected)


def query_top_scores(files):
    connection = duckdb.connect()
    connection.read_parquet(files).create("embeddings")
    return sorted(connection.sql(queries.EXACT_TOP_SCORES_SQL).fetchall())


def read_sample_vectors(sample_dir):
    return {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_neighbours_have_exact_scores_and_high_recall_on_sample(
    spark, sample_dir
):
    vectors = read_sample_vectors(sample_dir)
    actual = sorted(queries.nearest_neighbours(spark, sample_dir).collect())
    expected = brute_force_search(
        vectors, range(0, len(vectors), 20), 20, dense_product
    )
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected] and recall(
        actual, expected
    ) >= 0.9
    assert all(
        score == dense_product(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, score in actual
    )
    assert actual == sorted(
        actual, key=lambda hit: (hit.query_id, -hit.score, hit.vec_id)
    )


@pytest.mark.parametrize("copies", [range(0), range(0, 3000, 3)])
def test_clustered_vectors_use_narrow_windows_with_or_without_duplicates(
    spark, monkeypatch, copies
):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(150, 24)), 20, axis=0) + 0.1 * rng.normal(
        size=(3000, 24)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = dict(enumerate(rng.permutation(points).astype(np.float32).tolist()))
    vectors |= dict.fromkeys(copies, vectors[0])
    radii = {}
    estimate_radii = neighbours._needed_reaches
    monkeypatch.setattr(
        neighbours,
        "_needed_reaches",
        lambda *args: radii.update(estimate_radii(*args)) or radii,
    )

    df = create_small_dataframe(spark, list(vectors.items()), VECTOR_SCHEMA)
    curve_settings = neighbours.CurveSettings(trial_queries=20, fit_rows=200)
    queries_df = df.filter("vec_id % 20 = 0")
    actual = neighbours.nearest_neighbours(
        df, queries_df, 10, settings=curve_settings
    ).collect()
    expected = brute_force_search(vectors, range(0, 3000, 20), 10, dense_product)
    assert (
        radii[neighbours._choose_curve_count(radii, 3000, 150)] < 30
        and recall(actual, expected) >= 0.9
    )


def test_adds_curve_only_if_narrower_windows_offset_shuffle_cost():
    radii = {3: 90_000, 4: 20_000, 5: 19_000}
    assert neighbours._choose_curve_count(radii, n_rows=10**9, n_queries=1000) == 3
    assert neighbours._choose_curve_count(radii, n_rows=10**9, n_queries=10**8) == 4


@pytest.mark.parametrize("kind", ["float", "double"])
def test_is_finite_rejects_null_nan_and_infinity(spark, kind):
    vectors = [
        [],
        [0.0, -3e38],
        None,
        [1.0, None],
        [None, NAN],
        [1.0, NAN],
        [INF],
        [-INF, 1.0],
    ]
    df = create_small_dataframe(
        spark, [(vector,) for vector in vectors], f"vector array<{kind}>"
    )
    actual = [row[0] for row in df.select(neighbours.is_finite(df.vector)).collect()]
    assert actual == [True] * 2 + [False] * 6


def test_ranks_by_inner_product_rather_than_distance(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 6)) * rng.lognormal(size=(2000, 1))
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = create_small_dataframe(spark, list(vectors.items()), VECTOR_SCHEMA)
    actual = neighbours.nearest_neighbours(df, df.filter("vec_id < 60"), 5).collect()
    assert (
        recall(actual, brute_force_search(vectors, range(60), 5, dense_product)) >= 0.9
    )


def test_handles_edge_case_vectors_ties_and_skewed_blocks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "QUERIES_PER_TILE", 3)
    valid = {
        1: [1.0, 2.0],
        2: [-3.0],
        -(2**63): [0.5, 0.0, 4.0],
        **{i: [0.25, 0.75] for i in range(10, 16)},
    }
    invalid = [
        *enumerate([None, [], [0.0, -0.0], [1.0, None], [NAN], [-INF]], start=3),
        (None, [1.0]),
    ]
    rows = [*valid.items(), *invalid, (1, [1.0, 2.0]), (1, [0.0, 9.0])]
    df = with_conflicting_columns(create_small_dataframe(spark, rows, VECTOR_SCHEMA))
    for k in (3, 20):
        actual = sorted(neighbours.nearest_neighbours(df, df, k).collect())
        assert actual == brute_force_search(valid, valid, k, dense_product)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_searches_without_candidates_return_no_rows(spark, tmp_path, rows):
    create_small_dataframe(spark, rows, VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    for query, score_type in (
        (queries.nearest_neighbours, "double"),
        (queries.exact_top_scores, "bigint"),
    ):
        result_df = query(spark, str(tmp_path))
        assert dict(result_df.dtypes) == {
            "query_id": "bigint",
            "rank": "int",
            "vec_id": "bigint",
            "score": score_type,
        }
        assert result_df.collect() == []


def test_exact_search_matches_brute_force_on_sample(spark, sample_dir):
    quantized = {
        vec_id: [floor(256 * x) for x in vector]
        for vec_id, vector in read_sample_vectors(sample_dir).items()
    }
    expected = brute_force_search(
        quantized, range(0, len(quantized), 50), 5, dense_product
    )
    assert sorted(queries.exact_top_scores(spark, sample_dir).collect()) == expected
    assert query_top_scores(f"{sample_dir}/embeddings.parquet") == expected


def test_exact_search_includes_zero_vectors_and_excludes_invalid_vectors(
    spark, tmp_path
):
    rows = [(0, [-0.001, 1.0]), (50, [0.0, 0.0]), (1, [1.0, -1.0]), (2, [])]
    rows += [(100, [NAN]), (3, [None]), (4, None)]
    create_small_dataframe(spark, rows, VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = brute_force_search(
        {0: [-1, 256], 50: [0, 0], 1: [256, -256], 2: []}, [0, 50], 5, dense_product
    )
    assert sorted(queries.exact_top_scores(spark, str(tmp_path)).collect()) == expected
    assert query_top_scores(f"{tmp_path}/embeddings.parquet/*.parquet") == expected


@pytest.mark.parametrize("postings_per_shard", [40, 10**6])
def test_sparse_search_handles_mixed_sign_weights_and_ties(
    spark, monkeypatch, postings_per_shard
):
    monkeypatch.setattr(tiles, "QUERIES_PER_TILE", 50)
    rng = random.Random(3)
    vectors = {
        doc: {
            int(rng.paretovariate(0.6)): rng.choice([None, *range(-2, 5)])
            for _ in range(rng.randrange(9))
        }
        for doc in range(400)
    }
    vectors |= {doc: {1: 4, 2: 4} for doc in range(400, 600)} | {-1: {1: -3, 2: -1}}
    rows = [*vectors.items(), *[(400, vectors[400])] * 9, (None, {1: 99}), (700, None)]
    df = with_conflicting_columns(create_small_dataframe(spark, rows, WEIGHT_SCHEMA))
    query_ids = [*range(-1, 60), *range(591, 600)]
    result_df = max_score.top_k(
        df, df[df.doc.isin(query_ids)], 4, "doc", "weights", postings_per_shard
    )
    assert sorted(result_df.collect()) == brute_force_search(
        vectors, query_ids, 4, sparse_product
    )


def test_frequent_low_weight_term_is_probed_not_traversed(monkeypatch):
    rare_term = {"key": 1, "value": 100}
    entries = [
        [{"key": 0, "value": 1 + doc % 2}] + [rare_term] * (doc < 6)
        for doc in range(1000)
    ]
    shard = max_score.Shard(pa.table({"id": range(1000), "vector": entries}))
    monkeypatch.setattr(shard.postings[0], "traverse", None)
    ids, scores = shard.search(1, {0: 1, 1: 1}, 3)
    assert (ids.tolist(), scores.tolist()) == ([3, 5, 0], [102, 102, 101])


def test_search_raises_on_possible_score_overflow(spark):
    df = create_small_dataframe(
        spark, [(1, {0: 2**40}), (2, {0: 2**40})], WEIGHT_SCHEMA
    )
    with pytest.raises(PythonException, match="may not fit"):
        max_score.top_k(df, df, 1, "doc", "weights").collect()
