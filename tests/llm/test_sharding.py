"""Tests for packing groups into shards against a sequential best-fit-decreasing reference."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from policyrisk.llm import queries, sharding
from policyrisk.llm.best_fit import pack_best_fit, compute_balanced_capacity
from policyrisk.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item long, family string, weight long"
SIZES = st.lists(st.integers(0, 30), max_size=60)


def pack_sequentially(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def pack_into_bins(sizes, *limits):
    bins = defaultdict(list)
    for size, count, bin_id in pack_best_fit(
        sorted(Counter(sizes).items(), reverse=True), *limits
    ):
        bins[bin_id] += [size] * count
    return [bins[bin_id] for bin_id in range(len(bins))]


def assert_slots_have_no_gaps(rows):
    row_counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 50))
def test_histogram_packing_matches_sequential_packing(sizes, capacity):
    assert pack_into_bins(sizes, capacity) == pack_sequentially(sizes, capacity)


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 6))
def test_load_imbalance_is_bounded_for_fixed_bin_count(sizes, n_bins):
    capacity = compute_balanced_capacity(
        sorted(Counter(sizes).items(), reverse=True), n_bins
    )
    loads = [sum(items) for items in pack_into_bins(sizes, capacity, n_bins)]
    assert len(loads) <= n_bins and sum(loads) == sum(sizes)
    loads += [0] * (n_bins - len(loads))
    assert max(loads) - min(loads) <= max([n_bins, *sizes])


def test_tree_stays_shallow_when_bins_are_inserted_in_order():
    assert len(pack_into_bins(range(60_000, 80_000), 100_000)) == 20_000


def test_shard_assignment_matches_sequential_best_fit(
    spark, like_a_cluster, monkeypatch, tmp_path
):
    monkeypatch.setattr(sharding, "GROUPS_PER_PAGE", 16)
    rng = random.Random(4)
    weights = [*[7] * 150, *[None, -3] * 50, *range(0, 90, 2)]
    rows = [(i, str(rng.randrange(250)), rng.choice(weights)) for i in range(400)]
    rows += [(400, None, 2)] * 200
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, ITEM_SCHEMA), "shard", "SLOT"
    )
    sharded_df = sharding.assign_slots(
        sharding.assign_shards(df, "family", "weight", capacity=300), "item"
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()

    assert_same_rows([row[:3] for row in actual], rows)
    assert_slots_have_no_gaps(actual)
    group_sizes = Counter()
    for row in actual:
        group_sizes[row.shard, row.family] += max(row.weight or 0, 0)
    assert len(group_sizes) == len({family for _, family, _ in rows})
    expected = pack_sequentially(group_sizes.values(), 300)
    assert sorted((shard, size) for (shard, _), size in group_sizes.items()) == sorted(
        (shard, size) for shard, sizes in enumerate(expected) for size in sizes
    )


def test_shards_are_balanced_on_sample(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_rows(sample_dir, "documents")
    }
    actual = sorted(queries.document_shards(spark, sample_dir).collect())
    assert [row[:4] for row in actual] == [
        (i, len(text) + 8, crc32(text), "bytes") for i, text in texts.items()
    ]
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    assert_slots_have_no_gaps(actual)
    loads = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(24)
    ]
    assert max(loads) < 1.01 * min(loads)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "awkward"])
def test_every_row_gets_a_slot(spark, tmp_path, rows):
    with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.document_shards(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(i, len((text or "").encode()) + 8) for i, text, _ in rows],
    )
    assert_slots_have_no_gaps(actual)


@pytest.mark.parametrize(
    "limits", [{}, {"capacity": 0}, {"n_shards": -1}, {"capacity": 5, "n_shards": 5}]
)
def test_assign_shards_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError, match="either"):
        sharding.assign_shards(spark.range(1), "id", "id", **limits)
