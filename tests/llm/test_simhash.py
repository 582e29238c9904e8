"""Tests for SimHash fingerprints and their connected components against an all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from policyrisk.llm import queries, simhash
from policyrisk.sources.tables import create_small_dataframe
from tests.brute_force import components_of
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    make_documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def group_by_hamming_distance(fingerprints, max_distance):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return components_of(
        pair
        for pair in pairs
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )


def expected_rows(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    group_by_fp = {
        fp: group
        for group in group_by_hamming_distance([fp for _, fp in fingerprints], 3)
        for fp in group
    }
    docs_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in group_by_fp.get(fp, {fp})
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def signed(value):
    return value - (value >> 63 << 64)


@given(st.text("aB \n\x0b\x1cÄ", max_size=40), st.integers(1, 9))
def test_fingerprint_is_independent_of_chunk_boundaries(text, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            simhash, "STRETCH", re.compile(rb".{1,%d}\S*" % chunk_bytes, re.DOTALL)
        )
        assert int.from_bytes(
            simhash._compute_simhash(text.encode(), 3), "little"
        ) == reference_simhash(text)


def test_components_match_all_pairs_reference_on_sample(spark, sample_dir):
    expected = expected_rows(
        [tuple(doc.values()) for doc in read_sample_rows(sample_dir, "documents")]
    )
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == [
        (doc_id, f"{fp:016x}", component) for doc_id, fp, component in expected
    ]
    assert any(component != doc_id for doc_id, _, component in expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 5])
def test_spanning_edges_preserve_components_with_skewed_segments(
    spark, like_a_cluster, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "CELL_SIZE", 16)
    rng = random.Random(max_distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(150):
        base_fp = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 1))
        fingerprints |= {base_fp, base_fp ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints |= {
        rng.getrandbits(6 + 4 * max_distance) << 32 | rng.choice([5, 7])
        for _ in range(200)
    }
    df = create_small_dataframe(
        spark, [(signed(fp),) for fp in fingerprints], "fingerprint long"
    )

    actual = components_of(simhash.find_spanning_edges(df, max_distance).collect())
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, group_by_hamming_distance(map(signed, fingerprints), max_distance))
    )


def test_shared_segment_does_not_cause_quadratic_comparisons(spark, monkeypatch):
    def count_comparisons(batches, max_distance):
        for batch in batches:
            n_low, n_high = (
                side.value_lengths().cast("int64") for side in batch.columns
            )
            yield batch.from_arrays([n_low, n_high], ["a", "b"])

    monkeypatch.setattr(simhash, "_verify", count_comparisons)
    fingerprints_df = (
        spark.range(50_000)
        .selectExpr("shiftleft(xxhash64(id), 32) AS fingerprint")
        .distinct()
    )
    assert (
        simhash.find_spanning_edges(fingerprints_df, 3)
        .selectExpr("sum(a * b)")
        .first()[0]
        < 50_000**2 / 50
    )


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    edges = simhash.find_spanning_edges(
        spark.range(512).toDF("fingerprint"), 3
    ).collect()
    assert len(components_of(edges)) == 1 and len(edges) < 512 * 129 / 2 / 10


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    long_text = prose(1, 4000)
    near_duplicate = f"{long_text.upper()} {prose(2, 30)}"
    rows = [
        *make_edge_case_rows(),
        (200, long_text, "web"),
        (199, near_duplicate, "web"),
        (200, prose(99), "web"),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    expected = expected_rows(rows)
    assert [
        (i, component)
        for i, fp, component in expected
        if fp == reference_simhash(long_text)
    ] == [(200, 199)]
    assert_same_rows(
        simhash.near_duplicates(docs_df).collect(),
        [(i, signed(fp), c) for i, fp, c in expected],
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    representatives = {
        row
        for row, (doc_id, _, component) in zip(rows, expected)
        if doc_id == component
    }
    assert_same_rows(
        [row[:3] for row in deduplicated_df.collect()], list(representatives)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(make_documents(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []
