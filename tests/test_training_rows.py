"""Test that converting transactions to binned training rows has low per-row overhead. All data is synthetic."""

import re

import numpy as np
from pyspark.sql.functions import col, expr

from policyrisk.functions.values import map_to_group
from policyrisk.ml import passes
from policyrisk.ml.boosting import FitSpec, Settings, fit_boosted_trees
from policyrisk.operators.encoding import CODES, MAX_COMPARED_LEVELS, Encoding
from policyrisk.plans.preparation import build_policy_features
from policyrisk.session import MAX_COMPILED_METHOD
from policyrisk.sources.tables import read_transactions, create_small_dataframe
from tests.tables import make_transaction, write_tables


def test_policy_feature_codegen_stays_within_jit_method_limit(
    spark, tmp_path, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    raw_df = read_transactions(
        spark, write_tables(tmp_path, policy_transactions=[make_transaction(1)])
    )
    build_policy_features(raw_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD


def test_map_to_group_uses_first_matching_group(spark):
    df = create_small_dataframe(spark, [("a",), ("b'",), ("c",), (None,)], "x string")
    groups_df = df.select(
        map_to_group(col("x"), {"one": ["a"], "two": ["a", "b'"]}, "rest")
    )
    assert [group for (group,) in groups_df.collect()] == ["one", "two", "rest", "rest"]


def test_small_vocabulary_encoding_avoids_udfs_and_matches_large_vocabulary(
    spark, nodes
):
    rows = [("b", 6), ("it's", 12), ("", None), (None, 6), ("unseen", 7), (None, None)]
    df = create_small_dataframe(spark, rows, "`a.b` string, term int").coalesce(1)
    levels = (("a.b", ""), ("term", "6"), ("a.b", "b"), ("a.b", "it's"), ("term", "12"))
    unused_levels = tuple(("term", str(100 + i)) for i in range(MAX_COMPARED_LEVELS))
    small_vocab_df, large_vocab_df = (
        Encoding(("term",), vocab).encode(df)
        for vocab in (levels, levels + unused_levels)
    )
    assert [row[CODES].levels for row in small_vocab_df.collect()] == [
        [1, 2],
        [3, 4],
        [0],
        [1],
        [],
        [],
    ]
    assert (
        small_vocab_df.collect() == large_vocab_df.collect()
        and small_vocab_df.dtypes == large_vocab_df.dtypes
    )
    assert not any("UDF" in node for node in nodes(small_vocab_df, "Project"))


def test_rows_are_binned_before_repartitioning(spark, monkeypatch):
    encoding = Encoding(("a",), ())
    encoded_df = encoding.encode(spark.range(0, 2001, 1, 1).selectExpr("id % 7 AS a"))
    fit_specs = [
        FitSpec(expr(f"int(a > {threshold})"), ["a"], Settings(2, 0.5, 1))
        for threshold in (1, 4)
    ]
    shuffled_counts = []
    original_repartition = type(encoded_df).repartition

    def spy_repartition(df, *args):
        shuffled_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(encoded_df), "repartition", spy_repartition)
    chunked_ensembles = fit_boosted_trees(encoded_df, encoding, fit_specs)
    assert shuffled_counts == [5]
    assert [ensemble.threshold[0, 0] for ensemble in chunked_ensembles] == [1, 4]
    monkeypatch.setattr(passes, "PIECE_ROWS", 1)
    np.testing.assert_equal(
        fit_boosted_trees(encoded_df, encoding, fit_specs), chunked_ensembles
    )
