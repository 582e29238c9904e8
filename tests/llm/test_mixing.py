"""Tests for source mixing: targets against iterative redistribution, and systematic sampling guarantees."""

import random
from collections import Counter
from math import ceil, floor

import pytest

from policyrisk.llm import mixing, queries
from policyrisk.llm.mixing import MixConfig
from policyrisk.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)


def n_words(text):
    return len((text or "").encode().split())


def compute_redistributed_targets(sizes, weights, config):
    targets, budget = dict.fromkeys(sizes, 0.0), config.total_share * sum(
        sizes.values()
    )
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        targets |= {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] > config.max_repeats * sizes[source]
        }
        targets |= {source: config.max_repeats * sizes[source] for source in capped}
        budget -= sum(map(targets.get, capped))
        uncapped = uncapped - capped if capped else set()
    return targets


def assert_follows_recipe(plan, rows, config):
    assert_same_rows(
        [row[:3] for row in plan],
        [(i, source, n_words(text)) for i, text, source in rows],
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += n_words(text)
    weights = config.weights
    if not isinstance(weights, dict):
        sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = {
            source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
        }
    for source, target in compute_redistributed_targets(sizes, weights, config).items():
        source_rows, sampling_rate = [
            row for row in plan if row.source == source
        ], target / (sizes[source] or 1)
        assert all(
            row[3:5] == pytest.approx((sizes[source], target)) for row in source_rows
        )
        assert all(
            floor(sampling_rate) <= row.copies <= ceil(sampling_rate)
            for row in source_rows
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def make_skewed_rows():
    rng = random.Random(5)
    sources = ["hot"] * 6 + ["B", "a", "", "é", "\uffff", "😀", None]
    rows = [
        (i, "word " * int(rng.paretovariate(1.2)), rng.choice(sources))
        for i in range(1500)
    ]
    return [*rows, (1500, "", "mute")]


@pytest.mark.parametrize(
    "recipe",
    [
        queries.MIX_CONFIG,
        MixConfig({"hot": 1, None: 3, "absent": 9}, total_share=0.4),
        MixConfig((1, 0), total_share=9, max_repeats=2.5),
    ],
)
def test_skewed_source_meets_target_across_partitions(spark, like_a_cluster, recipe):
    rows = make_skewed_rows()
    plan_df = mixing.plan_mix(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA), recipe
    )
    assert_follows_recipe(plan_df.collect(), rows, recipe)


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(spark, monkeypatch):
    docs_df = create_small_dataframe(spark, make_skewed_rows(), DOCUMENT_SCHEMA)

    def get_copy_counts(df, seed):
        return dict(
            mixing.plan_mix(df, MixConfig((5, 2, 1), seed=seed))
            .select("doc_id", "copies")
            .collect()
        )

    baseline = get_copy_counts(docs_df, 0)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert (
        baseline
        == get_copy_counts(docs_df.repartition(5), 0)
        != get_copy_counts(docs_df, 1)
    )


def test_edge_case_rows_are_unchanged_and_replicated_as_planned(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    plan = mixing.plan_mix(docs_df, queries.MIX_CONFIG).collect()
    mixed_df = mixing.mix(docs_df, queries.MIX_CONFIG)
    assert_follows_recipe(plan, rows, queries.MIX_CONFIG)
    assert mixed_df.dtypes == docs_df.dtypes
    sampled_rows = [tuple(row[:3]) for row in mixed_df.collect()]
    assert set(sampled_rows) <= set(rows)
    expected = [row[:3] for row in plan for _ in range(row.copies)]
    assert_same_rows(
        [(i, source, n_words(text)) for i, text, source in sampled_rows], expected
    )


def test_hot_row_copies_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("policyrisk.llm.rows.COPIES_PER_SLICE", 7)
    docs_df = create_small_dataframe(
        spark, [(1, "hot", "web")] * 300 + [(2, "other", "web")], DOCUMENT_SCHEMA
    )
    upsampled_df = mixing.mix(docs_df, MixConfig([1], total_share=2))
    mixed_rows = upsampled_df.selectExpr("doc_id", "spark_partition_id()").collect()
    assert Counter(doc_id for doc_id, _ in mixed_rows) == {1: 600, 2: 2}
    assert max(Counter(partition_id for _, partition_id in mixed_rows).values()) < 200


def test_texts_are_shuffled_once(spark, sample_dir, nodes):
    mixed_df = mixing.mix(
        queries.read_table(spark, sample_dir, "documents"), queries.MIX_CONFIG
    )
    assert (
        sum(
            "first#" in shuffle or "row#" in shuffle
            for shuffle in nodes(mixed_df, "Exchange")
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix(make_documents(spark, []), queries.MIX_CONFIG).collect() == []


def test_mixes_sample_data_without_python_operators(spark, sample_dir, nodes, written):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    result_df = queries.source_mix(spark, sample_dir)
    assert not any(
        nodes(df, r"\w*(Python|Arrow|Pandas|RDD)\w*") for df in (result_df, *written)
    )

    plan = mixing.plan_mix(
        queries.read_table(spark, sample_dir, "documents"), queries.MIX_CONFIG
    ).collect()
    assert_follows_recipe(plan, rows, queries.MIX_CONFIG)
    assert_same_rows(
        result_df.collect(),
        [(row.doc_id, *row[2:5], row.copies * row.size) for row in plan],
    )


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
