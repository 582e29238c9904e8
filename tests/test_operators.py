"""Test the distributed operators against brute-force references, using data spread over many partitions."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from policyrisk.operators import isotonic, joins
from policyrisk.operators.components import connected_components
from policyrisk.operators.encoding import FEATURES, Encoding
from policyrisk.operators.metrics import classifier_metrics
from policyrisk.operators.profiling import frequent_values
from policyrisk.operators.ranking import number_rows, running_totals
from policyrisk.operators.sampling import holdout, stratified_fold
from policyrisk.operators.tiers import with_tier
from policyrisk.sources.tables import create_small_dataframe
from tests.brute_force import components_of, isotonic_fit, pairwise_auc
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame with key 0 in two thirds of its rows, and a lookup table covering most keys."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    skewed_df = spark.range(3000, numPartitions=40).selectExpr(
        "id", "nullif(IF(id % 3 > 0, 0, id), 9) AS k"
    )
    return skewed_df, spark.range(2500).selectExpr("id AS k", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, how):
    skewed_df, lookup_df = skewed
    salted_df = joins.salted_join(skewed_df, lookup_df, ["k"], how)
    assert_same_rows(
        salted_df.collect(),
        skewed_df.join(lookup_df, "k", how).select(salted_df.columns).collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    skewed_df, lookup_df = skewed
    assert largest_partition_share(skewed_df.join(lookup_df, "k", "left")) > 0.66
    assert (
        largest_partition_share(joins.salted_join(skewed_df, lookup_df, ["k"], "left"))
        < 0.25
    )


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_over_broadcast_limit_returns_same_rows(skewed, monkeypatch, limit):
    skewed_df, lookup_df = skewed
    small_lookup = joins.Lookup(lookup_df, ["k"])
    monkeypatch.setattr(joins, limit, 100)
    large_lookup = joins.Lookup(lookup_df, ["k"])
    assert small_lookup.is_small and not large_lookup.is_small
    assert_same_rows(
        large_lookup.attach(skewed_df).collect(),
        small_lookup.attach(skewed_df).collect(),
    )


def test_key_set_selects_same_rows_regardless_of_broadcast_limit(skewed, monkeypatch):
    skewed_df, lookup_df = skewed
    key_set = joins.KeySet(lookup_df.union(lookup_df), "k")
    expected = skewed_df.filter("k < 2500").collect()
    assert_same_rows(key_set.pick(skewed_df).collect(), expected)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert_same_rows(key_set.pick(skewed_df).collect(), expected)
    assert joins.KeySet(lookup_df.filter("k < 0"), "k").pick(skewed_df).isEmpty()


def test_running_totals_span_range_partitions_and_return_sorted_rows(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "a", "b", "b", "b"]), x, rng.randrange(-5, 9))
        for x in range(500)
    ]
    df = create_small_dataframe(spark, rows, "g string, x int, amount int")
    expected = []
    for group in (None, "a", "b"):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(row[2] for row in group_rows))
        ]
    result_df = running_totals(df, ["g"], [desc("x")], {"total": col("amount")})
    assert result_df.collect() == expected


def test_number_rows_spreads_single_group_across_partitions(spark):
    numbered_df = number_rows(
        spark.range(4000).withColumn("g", lit(1)), ["g"], ["id"], "n"
    )
    partition_sizes = numbered_df.rdd.glom().map(len).collect()
    assert max(partition_sizes) < 1000
    assert numbered_df.filter("n <> id + 1").isEmpty()


@pytest.mark.parametrize(
    "volumes, tiers",
    [
        ([1, 4, 6, 8, 11], [5, 4, 3, 2, 1]),
        ([1, 3, 5, 9, 10, 11], [5, 5, 4, 2, 1, 1]),
        ([7, 7], [3, 3]),
    ],
)
def test_tiers_use_right_closed_bins(spark, volumes, tiers):
    volumes_df = create_small_dataframe(spark, [(n,) for n in volumes], "n bigint")
    assert [row.tier for row in with_tier(volumes_df, "n", "tier").collect()] == [
        f"decile_{t}" for t in tiers
    ]


def get_holdout_ids(df, seed=123):
    return {row.id for row in df.filter(holdout(df, "id", 0.4, seed)).collect()}


@pytest.mark.parametrize(
    "n, expected", [(0, 0), (1, 1), (10, 4), (11, 5), (35, 14), (20_001, 8001)]
)
def test_holdout_size_is_exact(spark, n, expected):
    assert len(get_holdout_ids(spark.range(n))) == expected


def test_holdout_depends_on_keys_and_seed_only(spark):
    n = 10_000
    holdout_ids = get_holdout_ids(spark.range(n))
    assert get_holdout_ids(spark.range(n - 1, -1, -1, numPartitions=3)) == holdout_ids
    assert get_holdout_ids(spark.range(n), seed=124) != holdout_ids
    assert sum(key < n / 2 for key in holdout_ids) / (n / 2) == pytest.approx(
        0.4, abs=3 / math.sqrt(n)
    )


@pytest.mark.parametrize("n", [4, 9_001])
def test_folds_are_balanced_within_each_label(spark, n):
    df = spark.range(n).selectExpr(
        "id", "IF(id % 5 = 1, NULL, int(id % 7 = 0)) AS label"
    )
    fold_col = stratified_fold(df, "id", col("label"), 3, seed=1)
    counts = Counter(map(tuple, df.select("label", fold_col).collect()))
    assert all((label is None) == (fold is None) for label, fold in counts)
    for label in (0, 1):
        fold_sizes = [counts[label, fold] for fold in range(3)]
        assert (
            max(fold_sizes) - min(fold_sizes) <= 1
            and sum(fold_sizes) == df.filter(col("label") == label).count()
        )


@pytest.mark.parametrize("edges_per_task", [0, 50, 1000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, settings, monkeypatch, edges_per_task
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(300)]
    edges += [tuple(rng.sample(range(-400, -1), 2)) for _ in range(220)]
    nodes_by_component = {}
    edges_df = create_small_dataframe(spark, edges, "a long, b long")
    for node, component in connected_components(edges_df, edges_per_task).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, components_of(edges))
    )


def test_isotonic_fit_with_multilevel_range_merge(spark, monkeypatch):
    monkeypatch.setattr(isotonic, "FAN_IN", 3)
    rng = random.Random(3)
    trends = {"rising": lambda x: x / 60, "falling": lambda x: 1 - x / 60}
    rows = [
        (name, x / 60, n, sum(rng.random() < trend(x) for _ in range(n)))
        for name, trend in trends.items()
        for x in range(60)
        for n in [rng.randrange(1, 6)]
    ]
    points_df = create_small_dataframe(
        spark, rows, "g string, x double, n long, k long"
    )
    fitted = sorted(
        isotonic.isotonic_rates(points_df, ["g"], "x", "n", "k", "rate").collect()
    )
    assert len(fitted) == len(rows)
    for name in trends:
        group_rows = [row for row in fitted if row.g == name]
        assert [row.rate for row in group_rows] == pytest.approx(
            isotonic_fit([(r.n, r.k) for r in group_rows])
        )


def test_auc_matches_pairwise_auc_with_half_credit_for_ties(spark):
    rng = random.Random(4)
    rows = [("mixed", round(rng.random(), 1), rng.randrange(2)) for _ in range(300)]
    scored_df = create_small_dataframe(
        spark, [*rows, ("pure", 0.0, 1)], "g string, probability double, label int"
    )
    metrics = {
        row.g: row for row in classifier_metrics(scored_df, ["g"], 0.5).collect()
    }
    assert metrics["mixed"].auc == pytest.approx(
        pairwise_auc([(y, p) for _, p, y in rows])
    )
    assert metrics["pure"].auc is None
    assert metrics["pure"].log_loss == pytest.approx(-math.log(1e-15))


def test_frequent_values_are_exact_at_threshold(spark):
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 100 THEN -1 WHEN id < 199 THEN -2 ELSE id END v"
    )
    assert frequent_values(df, ["v"], 0.01).collect() == [("v", "-1", 100)]


def test_encoding_keeps_all_training_levels_and_ignores_unseen_levels(spark):
    schema = "id int, cost double, cover string, term int"
    train_df = create_small_dataframe(
        spark, [(1, 2.9, "full cov.", 10), (2, None, "a`b", 2)], schema
    )
    encoding = Encoding.learn(train_df, ["cost"], ["cover", "term"])
    assert encoding.features == [
        "cost",
        "cover_a`b",
        "cover_full cov.",
        "term_2",
        "term_10",
    ]

    test_df = create_small_dataframe(
        spark, [(3, -2.9, "full cov.", 7), (4, None, None, 2)], schema
    )
    expected = [(3, -2, 0, 1, 0, 0), (4, 0, 0, 0, 1, 0)]
    assert encoding.widen(test_df, ["id"]).collect() == expected
    assert [
        (r.id, *r[FEATURES].toArray()) for r in encoding.assemble(test_df).collect()
    ] == expected
    with pytest.raises(ValueError, match="over 3 levels"):
        Encoding.learn(train_df, [], ["cover", "term"], max_levels=3)
