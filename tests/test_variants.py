"""Test that model variants share histogram computation while their trees are identical."""

import numpy as np
from pyspark.sql.functions import expr

from policyrisk.ml import passes
from policyrisk.ml.boosting import FitSpec, Settings, fit_boosted_trees
from policyrisk.operators.encoding import Encoding


def test_variants_produce_same_models_with_fewer_histograms(spark, monkeypatch):
    histogram_bytes = []
    original_total = passes._total

    def spy_total(arrays, n_arrays, n_bytes, allowance):
        histogram_bytes.append(n_bytes)
        return original_total(arrays, n_arrays, n_bytes, allowance)

    monkeypatch.setattr(passes, "_total", spy_total)
    encoding = Encoding(("a", "b", "c"), ())
    encoded_df = encoding.encode(
        spark.range(770).selectExpr("id % 7 AS a", "id % 11 AS b", "0 AS c")
    )
    label = expr("int(a > 3 OR b > 9)")
    fit_specs = [
        FitSpec(label, list(features), Settings(14, 0.3, 1))
        for features in ("abc", "bc", "ac", "ab")
    ]
    fit_specs += [
        FitSpec(label, list("abc"), Settings(3, 0.1, 1)),
        FitSpec(1 - label, list("abc"), Settings(3, 0.3, 1)),
    ]

    independent_ensembles = fit_boosted_trees(encoded_df, encoding, fit_specs)
    independent_bytes = sum(histogram_bytes)
    variant_ensembles = fit_boosted_trees(
        encoded_df, encoding, fit_specs, variants=True
    )
    assert sum(histogram_bytes) - independent_bytes < 0.8 * independent_bytes
    assert variant_ensembles[0].feature[0] == 0 and 1 in variant_ensembles[0].feature
    for actual, expected in zip(variant_ensembles, independent_ensembles):
        np.testing.assert_equal(tuple(actual), tuple(expected))
