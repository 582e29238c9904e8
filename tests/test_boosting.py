"""Tests for gradient boosting and hyperparameter search on synthetic data with a known signal."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, expr, lit, when

from policyrisk.ml import passes, prediction
from policyrisk.ml.bins import FeatureBundles, find_bin_edges
from policyrisk.ml.boosting import FitSpec, Settings, fit_boosted_trees
from policyrisk.ml.search import SearchConfig, tune
from policyrisk.ml.trees import FeatureBatch, traverse_tree, logistic
from policyrisk.operators.encoding import CODES, FEATURES, Encoding
from policyrisk.operators.sampling import stratified_fold
from policyrisk.sources.scratch import materialize
from policyrisk.sources.tables import create_small_dataframe
from tests.brute_force import boosted_trees, pairwise_auc

INPUTS = ("a", "b", "noise", "kind")
ENCODING = Encoding(("a", "b", "noise"), (("kind", "p"), ("kind", "q"), ("kind", "r")))
N_TRAIN = 1500


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(6)
    a, b, noise = rng.integers(-10, 10, (3, 3000))
    kind = rng.choice(["p", "q", "r"], 3000)
    label = rng.random(3000) < logistic(0.2 * a + 2.5 * ((b > 2) & (kind == "q")) - 1.5)
    columns = (np.arange(3000), a, b, noise, kind, label.astype(int))
    schema = "id long, a int, b int, noise int, kind string, label int"
    df = create_small_dataframe(
        spark, list(zip(*(column.tolist() for column in columns))), schema
    )
    return materialize(ENCODING.assemble(ENCODING.encode(df)))


@pytest.fixture(scope="module")
def arrays(rows):
    sorted_rows = sorted(
        rows.select("id", "label", vector_to_array(FEATURES)).collect()
    )
    return np.array([row[2] for row in sorted_rows]), np.array(
        [row.label for row in sorted_rows]
    )


def train_label():
    return when(col("id") < N_TRAIN, col("label"))


def fit(rows, params, label=None, inputs=INPUTS):
    label = train_label() if label is None else label
    return fit_boosted_trees(rows, ENCODING, [FitSpec(label, inputs, params)])[0]


def predict_probabilities(rows, ensemble):
    return np.array(
        [
            p
            for _, p in sorted(
                rows.select("id", prediction.probability(ensemble)).collect()
            )
        ]
    )


def assert_same_model(actual_model, expected_model):
    for actual, expected in zip(actual_model, expected_model):
        np.testing.assert_array_equal(actual, expected)


@pytest.fixture(scope="module")
def model(rows):
    return fit(rows, Settings(n_estimators=30))


@pytest.mark.parametrize("depth", [1, 3, 4])
def test_tree_splits_match_reference_implementation(rows, arrays, depth):
    ensemble = fit(rows, Settings(8, 0.3, depth), col("label"))
    expected_trees, expected_probabilities = boosted_trees(*arrays, 8, 0.3, depth)
    features = arrays[0]
    for feature, threshold, expected in zip(
        ensemble.feature, ensemble.threshold, expected_trees
    ):
        node, actual = np.zeros(len(features), dtype=int), set()
        for _ in range(depth):
            node = (
                2 * node
                + 1
                + (features[np.arange(len(node)), feature[node]] > threshold[node])
            )
            actual |= {
                frozenset(np.flatnonzero(node == node_id))
                for node_id in np.unique(node)
            }
        assert actual == expected
    assert predict_probabilities(rows, ensemble) == pytest.approx(
        expected_probabilities, abs=1e-5
    )


def test_binning_isolates_frequent_value_without_losing_other_bins(spark):
    skewed_expr = "IF(id < 200, 100001 + 2 * id, {})"
    frequent_values = {"top": 200_000, "zero": 0, "middle": 100_200}
    columns = {
        name: skewed_expr.format(value) for name, value in frequent_values.items()
    } | {"even": "id"}
    encoding = Encoding(tuple(columns), ())
    df = encoding.encode(
        spark.range(10_000).selectExpr(*columns.values()).toDF(*columns)
    )

    bin_edges, n_rows = find_bin_edges(df, 4, max_bins=32)
    assert n_rows == 10_000 and all(29 <= len(edges) <= 31 for edges in bin_edges)
    assert (
        199_999 in bin_edges[0]
        and 0 in bin_edges[1]
        and {100_199, 100_200} <= set(bin_edges[2])
    )
    assert set(np.diff(bin_edges[3])) == {312, 313}
    assert find_bin_edges(df, 4, max_bins=256)[0][0] == list(range(100_001, 100_401, 2))


def test_collected_bytes_are_bounded_for_high_cardinality_feature(spark, monkeypatch):
    monkeypatch.setattr(passes, "MAX_ROWS_PER_TASK", 1000)
    collected_bytes = []
    original_collect = RDD.collect

    def collect_spy(rdd):
        results = original_collect(rdd)
        collected_bytes.append(sum(result.nbytes for result in results))
        return results

    monkeypatch.setattr(RDD, "collect", collect_spy)
    encoding = Encoding(
        ("a", "b"), tuple(("kind", str(level)) for level in range(10_000))
    )
    df = spark.range(12_000).selectExpr(
        "id % 7 AS a", "id % 11 AS b", "least(id, 9999) AS kind"
    )
    label = expr("int(kind = 9999 OR a > 2 AND b > 5)")
    fit_specs = [
        FitSpec(label, ["a", "b", "kind"], Settings(1, max_depth=4)) for _ in range(48)
    ]
    ensembles = fit_boosted_trees(encoding.encode(df), encoding, fit_specs)
    assert 2**24 < max(collected_bytes) <= passes.MAX_GATHERED_BYTES
    assert "kind_9999" in [
        encoding.features[feature] for feature in ensembles[0].feature[0]
    ]


def test_collected_bytes_do_not_grow_with_task_count(spark, monkeypatch):
    collected_bytes = []
    original_collect = RDD.collect

    def measure_collect_and_abort(rdd):
        results = original_collect(rdd)
        collected_bytes.append(sum(result.nbytes for result in results))
        raise InterruptedError

    monkeypatch.setattr(RDD, "collect", measure_collect_and_abort)
    encoding = Encoding(("a",), ())
    df = encoding.encode(spark.range(1000).selectExpr("id % 250 AS a"))
    fit_specs = [
        FitSpec(expr("int(a > 99)"), ["a"], Settings(300, max_depth=4))
        for _ in range(40)
    ]
    for rows_per_task in (500, 100):
        monkeypatch.setattr(passes, "MAX_ROWS_PER_TASK", rows_per_task)
        with pytest.raises(InterruptedError):
            fit_boosted_trees(df, encoding, fit_specs)
    assert collected_bytes == [40 * 251 * 16] * 2


@pytest.mark.parametrize("max_cells, n_bundles", [(0, 8), (16, 4), (2048, 2)])
def test_feature_bundling_preserves_per_bin_sums(max_cells, n_bundles):
    rng = np.random.default_rng(2)
    widths = [1, 2, 300, 2, 3, 5, 2, 7]
    binned_columns = np.array(
        [rng.integers(0, width, 500) for width in widths], np.uint16
    )
    weights = rng.integers(-99, 99, 500)
    bundles = FeatureBundles(widths, max_cells)
    cells = bundles.cells_of(binned_columns)
    assert len(cells) == n_bundles
    cell_sums = sum(
        np.bincount(bundle_cells, weights, bundles.n_cells) for bundle_cells in cells
    )
    expected = np.hstack(
        [
            np.bincount(bins, weights, width)
            for bins, width in zip(binned_columns, widths)
        ]
    )
    np.testing.assert_array_equal(bundles.by_bin(cell_sums[None])[0], expected)


@pytest.mark.parametrize("depth, n_bytes", [(0, 1), (4, 1), (7, 1), (8, 2)])
def test_traverse_tree_returns_leaf_ids_in_smallest_dtype(depth, n_bytes):
    goes_right = np.random.default_rng(depth).random((2**depth - 1, 200)) < 0.8
    expected = np.zeros(200, int)
    for _ in range(depth):
        expected = 2 * expected + 1 + goes_right[expected, np.arange(200)]
    leaf_ids = traverse_tree(goes_right)
    assert leaf_ids.tolist() == expected.tolist() and leaf_ids.itemsize == n_bytes


def test_leaf_values_are_newton_steps_from_previous_trees(arrays, model):
    features, labels = (array[:N_TRAIN] for array in arrays)
    log_odds = np.zeros(N_TRAIN)
    for feature, threshold, _, value in zip(*model):
        node = np.zeros(N_TRAIN, dtype=int)
        for _ in range(3):
            node = (
                2 * node
                + 1
                + (features[np.arange(N_TRAIN), feature[node]] > threshold[node])
            )
        p = logistic(log_odds)
        g, h = (
            np.bincount(node, derivative, 15)[7:]
            for derivative in (p - labels, p * (1 - p))
        )
        assert value[7:] == pytest.approx(-0.1 * g / (h + 1), abs=1e-5)
        log_odds += value[node]


def test_holdout_auc_is_comparable_to_mllib(rows, arrays, model):
    mllib_model = GBTClassifier(maxIter=20, maxDepth=3).fit(
        rows.filter(train_label().isNotNull()).coalesce(1)
    )
    holdout_df = mllib_model.transform(rows.filter(train_label().isNull()))
    mllib_auc = pairwise_auc(
        holdout_df.select("label", vector_to_array("probability")[1]).collect()
    )
    model_auc = pairwise_auc(
        list(zip(arrays[1], predict_probabilities(rows, model.first(20))))[N_TRAIN:]
    )
    assert model_auc > max(0.78, mllib_auc - 0.01)


def test_model_is_independent_of_partitioning_and_other_fits_in_batch(
    rows, model, monkeypatch
):
    monkeypatch.setattr(passes, "MAX_ROWS_PER_TASK", 500)
    monkeypatch.setattr(passes, "BLOCK_ROWS", 77)
    monkeypatch.setattr(passes, "MAX_GATHERED_RESULTS", 4)
    monkeypatch.setattr(passes, "REFRESHES_PER_CHECKPOINT", 2)
    subset_spec = FitSpec(1 - col("label"), ["noise", "kind"], Settings(5, max_depth=4))
    full_spec = FitSpec(train_label(), INPUTS, Settings(n_estimators=18))
    subset_model, full_model = fit_boosted_trees(
        rows.repartition(5, "b"), ENCODING, [subset_spec, full_spec]
    )
    assert_same_model(full_model, model.first(18))
    assert subset_model.importance(6)[:2].tolist() == [0, 0]


def test_fit_recovers_from_cache_eviction(spark, rows, model, monkeypatch):
    monkeypatch.setattr(passes, "REFRESHES_PER_CHECKPOINT", 2)
    original_histograms = passes.TrainingBlocks.histograms

    def histograms_after_unpersist(blocks, growers):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_histograms(blocks, growers)

    monkeypatch.setattr(passes.TrainingBlocks, "histograms", histograms_after_unpersist)
    assert_same_model(fit(rows, Settings(n_estimators=18)), model.first(18))


def test_importance_and_contributions_identify_predictive_feature(rows, arrays, model):
    importance = model.importance(6)
    assert (
        importance.sum() == pytest.approx(1)
        and importance.argmax() == 0
        and importance[2] < 0.05
    )

    features = arrays[0].T
    batch = FeatureBatch(
        rows.select("id", CODES).toArrow().sort_by("id")[CODES].combine_chunks()
    )
    contributions = model.contributions(batch, np.arange(6))
    assert contributions.sum(axis=0) + model.value[:, 0].sum() == pytest.approx(
        model.log_odds(features, [30])[0]
    )
    assert (contributions[0, features[0] > 6] > 0).all() and (
        contributions[0, features[0] < -6] < 0
    ).all()


def test_constant_label_produces_no_splits(rows):
    ensemble = fit(rows, Settings(n_estimators=5), lit(0))
    assert ensemble.importance(6).sum() == 0
    assert len(set(predict_probabilities(rows, ensemble))) == 1


def test_default_search_samples_ten_distinct_param_sets():
    assert len(set(SearchConfig().draw())) == 10
    assert SearchConfig().draw() == SearchConfig().draw() != SearchConfig(seed=1).draw()


def test_search_matches_separate_fits_per_param_set_and_fold(rows, arrays):
    search = SearchConfig(
        n_estimators=(2, 8), learning_rate=(0.3,), max_depth=(1, 2), n_draws=4
    )
    (tuned,) = tune(rows, "id", ENCODING, [FitSpec(train_label(), INPUTS)], search)

    fold_col = stratified_fold(rows, "id", train_label(), 3, search.seed)
    folds = np.array(
        [value for _, value in sorted(rows.select("id", fold_col).collect())]
    )
    features, labels = arrays
    cases = [(trial, k) for trial in tuned.trials for k in range(3)]
    fit_specs = [
        FitSpec(when(fold_col != k, col("label")), INPUTS, trial.settings)
        for trial, k in cases
    ]
    for (trial, k), ensemble in zip(
        cases, fit_boosted_trees(rows, ENCODING, fit_specs)
    ):
        predicted = ensemble.log_odds(features.T, [trial.settings.n_estimators])[0] > 0
        assert trial.fold_accuracy[k] == pytest.approx(
            (predicted == labels)[folds == k].mean()
        )

    assert tuned.n_train == N_TRAIN
    assert tuned.best.mean_accuracy == max(
        trial.mean_accuracy for trial in tuned.trials
    )
    assert_same_model(tuned.ensemble, fit(rows, tuned.best.settings))
