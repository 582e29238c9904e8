"""Tests for the model training queries, using production hyperparameters on the sample tables."""

import csv
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from policyrisk import rules
from policyrisk.catalog import QUERIES
from policyrisk.ml.boosting import Settings
from policyrisk.ml.search import SearchConfig
from policyrisk.operators.encoding import CODES
from policyrisk.plans import evaluation, promotion
from policyrisk.plans.models import RiskModels
from policyrisk.plans.training import TrainingSet
from policyrisk.queries.sql import load_statement
from policyrisk.rules import EARLY_CLAIM, EARLY_ENDORSEMENT
from policyrisk.schema import POLICY_ID
from policyrisk.sources.tables import read_transactions
from tests.brute_force import pairwise_auc, ridge_logistic
from tests.comparing import assert_same_rows, run_sql, fetch_sql_rows
from tests.tables import make_dataframe, make_transaction

QUERIES_WITH_OUTPUT = (
    "score_policies",
    "tune_claims_model",
    "tune_endorsement_model",
    "score_new_policies",
    "retrain_and_promote_models",
)
NON_TUNING_QUERIES = (
    "boosting_curve",
    "score_early_claims",
    "score_early_endorsements",
    "holdout_split",
    "stratified_folds",
    "holdout_evaluation",
    "out_of_time_backtest",
    "feature_importance",
    "explain_policy_scores",
    "logistic_claim_baseline",
    "stream_score_new_business",
    "fit_boosted_trees",
    "score_rows",
)
TUNING_QUERIES = {"claim": "tune_claims_model", "endorsement": "tune_endorsement_model"}
SCORING_QUERIES = {
    "claim": "score_early_claims",
    "endorsement": "score_early_endorsements",
}


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return {name: str(tmp_path_factory.mktemp(name)) for name in QUERIES_WITH_OUTPUT}


@pytest.fixture(scope="module")
def result(spark, sample_dir, outputs):
    """Run the queries concurrently and yield a function that returns a query's rows by name."""

    def run_query(name):
        options = {"output": outputs[name]} if name in outputs else {}
        return QUERIES[name](spark, sample_dir, **options).collect()

    pool = ThreadPoolExecutor(6)
    futures = {
        name: pool.submit(run_query, name)
        for name in QUERIES_WITH_OUTPUT + NON_TUNING_QUERIES
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def matrix(sample_dir):
    return {row[POLICY_ID]: row for row in fetch_sql_rows(sample_dir, "claims_matrix")}


def compute_model_auc(rows, model):
    for row in rows:
        probability = row[f"{model.name}_probability"]
        assert 0 <= probability <= 1 and row[f"{model.name}_prediction"] == (
            probability > 0.5
        )
    return pairwise_auc(
        [(row[model.label], row[f"{model.name}_probability"]) for row in rows]
    )


def test_holdout_split_and_stratified_folds_cover_all_policies(result, matrix):
    split = dict(result("holdout_split"))
    assert set(split) == set(matrix) and sum(split.values()) == math.ceil(
        len(matrix) * 2 / 5
    )
    for model in rules.MODELS:
        assignments = {
            r[POLICY_ID]: (r[model.label], r[f"{model.name}_fold"])
            for r in result("stratified_folds")
        }
        assert {
            policy_id: fold is None for policy_id, (_, fold) in assignments.items()
        } == split
        sizes = Counter(assignments.values())
        assert all(
            np.ptp([sizes[label, fold] for fold in range(3)]) <= 1 for label in (0, 1)
        )


@pytest.mark.parametrize("model", rules.MODELS, ids=SCORING_QUERIES)
def test_holdout_scores_match_evaluation_metrics(result, matrix, model):
    scores = result(SCORING_QUERIES[model.name])
    assert {row[POLICY_ID]: row.is_holdout for row in scores} == dict(
        result("holdout_split")
    )
    assert all(
        row[model.label] == matrix[row[POLICY_ID]][model.label] for row in scores
    )

    holdout_rows = [row for row in scores if row.is_holdout]
    confusion_matrix = Counter(
        (row[f"{model.name}_prediction"], row[model.label]) for row in holdout_rows
    )
    (metrics,) = [
        row for row in result("holdout_evaluation") if row.model_name == model.name
    ]
    assert (
        metrics.auc == pytest.approx(compute_model_auc(holdout_rows, model))
        and metrics.auc > 0.7
    )
    assert metrics[1:7] == (
        *(len(scores) - len(holdout_rows), len(holdout_rows)),
        *(
            confusion_matrix[1, 1],
            confusion_matrix[1, 0],
            confusion_matrix[0, 1],
            confusion_matrix[0, 0],
        ),
    )


def test_lookahead_features_inflate_claim_model_auc(result):
    auc = {row.model_name: row.auc for row in result("holdout_evaluation")}
    assert 0.6 < auc["claim_no_history"] < auc["claim"]


@pytest.mark.parametrize("model", rules.MODELS, ids=TUNING_QUERIES)
def test_tuning_saves_best_of_ten_trials(spark, result, outputs, matrix, model):
    name = TUNING_QUERIES[model.name]
    trials = sorted(result(name))
    assert [row.draw_no for row in trials] == list(range(1, 11))
    assert all(
        row.mean_accuracy == pytest.approx(np.mean(row.fold_accuracy)) for row in trials
    )
    (best,) = [row for row in trials if row.is_best]
    assert best == max(trials, key=lambda row: row.mean_accuracy)

    labels = [
        matrix[policy_id][model.label]
        for policy_id, is_holdout in result("holdout_split")
        if not is_holdout
    ]
    assert (
        best.n_train == len(labels) and best.mean_accuracy >= 1 - np.mean(labels) - 0.02
    )
    saved_ensemble = RiskModels.load(spark, outputs[name]).ensembles[model.name]
    assert saved_ensemble.feature.shape == (best.n_estimators, 2**best.max_depth - 1)


def test_reloaded_models_reproduce_original_scores(spark, sample_dir, result, outputs):
    result("score_new_policies")
    models = RiskModels.load(spark, outputs["score_new_policies"])
    rescored = sorted(
        models.score(
            QUERIES["policy_first_values"](spark, sample_dir), POLICY_ID
        ).collect()
    )
    assert rescored == sorted(result("score_rows"))
    assert [row[:3] for row in rescored] == sorted(
        r[:1] + r[3:] for r in result("score_early_claims")
    )
    assert models.tree_table(spark).collect() == result("fit_boosted_trees")


def test_score_new_policies_excludes_existing_policies(sample_dir, result):
    _, expected = run_sql(
        sample_dir,
        f"WITH fresh AS (FROM ({load_statement('feed_transactions')}) ANTI JOIN policy_transactions "
        "USING (policy_id) WHERE policy_id IS NOT NULL) "
        f"SELECT DISTINCT policy_id, {EARLY_CLAIM}, {EARLY_ENDORSEMENT} "
        f"FROM (WITH policy_transactions AS (FROM fresh) FROM ({load_statement('prepared_rows')}))",
    )
    rows = result("score_new_policies")
    assert_same_rows([row[:3] for row in rows], expected)
    assert 0 < sum(row.unseen_levels > 0 for row in rows) < len(rows) / 2
    assert all(compute_model_auc(rows, model) > 0.6 for model in rules.MODELS)


def test_empty_input_reports_models_without_promoting_them(spark, tmp_path):
    empty_df = make_dataframe(spark, [])
    params = Settings(n_estimators=1)
    metrics = evaluation.holdout_evaluation(empty_df, params).collect()
    assert [row[1:] for row in metrics] == [(0, 0, 0, 0, 0, 0, None, None)] * 3
    assert (
        promotion.retrain_and_promote(empty_df, empty_df, str(tmp_path), params).count()
        == 0
    )
    decisions_df = promotion.ModelRegistry(spark, tmp_path).store.read(
        promotion.DECISIONS
    )
    assert [row[3:] for row in decisions_df.collect()] == [(None, None, False)] * 2


def test_streaming_scores_predict_early_endorsements(sample_dir, result):
    _, label_rows = run_sql(
        sample_dir,
        f"WITH policy_transactions AS ({load_statement('feed_transactions')}) "
        f"SELECT policy_id, {EARLY_ENDORSEMENT} FROM ({load_statement('policy_event_flags')})",
    )
    labels = dict(label_rows)
    rows = result("stream_score_new_business")
    assert (
        pairwise_auc(
            [(labels[row[POLICY_ID]], row.endorsement_probability) for row in rows]
        )
        > 0.6
    )


def test_boosting_curve_reports_log_loss_by_tree_count(result):
    curve = sorted(result("boosting_curve"))
    assert [row.n_trees for row in curve] == list(range(10, 301, 10))
    assert all(
        next_row.train_log_loss < row.train_log_loss
        for row, next_row in pairwise(curve)
    )
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda row: row.holdout_log_loss)
    ]

    holdout_rows = [row for row in result("score_early_endorsements") if row.is_holdout]
    likelihoods = [
        abs(1 - row[EARLY_ENDORSEMENT] - row.endorsement_probability)
        for row in holdout_rows
    ]
    assert curve[9].holdout_log_loss == pytest.approx(-np.log(likelihoods).mean())


def test_backtest_trains_on_all_earlier_years(sample_dir, result):
    _, yearly_counts = run_sql(
        sample_dir,
        "SELECT year(start_month), sum(policies), sum(early_claims), sum(early_endorsements) "
        f"FROM ({load_statement('monthly_cohort_rates')}) GROUP BY 1 ORDER BY 1",
    )
    expected = [
        (
            name,
            year,
            sum(prior_year[1] for prior_year in yearly_counts[:i]),
            n,
            positives,
        )
        for i, (year, n, *event_counts) in enumerate(yearly_counts)
        for name, positives in zip(SCORING_QUERIES, event_counts)
        if i > 0
    ]
    rows = result("out_of_time_backtest")
    assert_same_rows([row[:5] for row in rows], expected)
    assert all((row.auc is None) == (row.test_positives == 0) for row in rows)
    assert all(0.6 < row.auc < 0.85 for row in rows if row.test_positives >= 100)


def test_point_in_time_backtest_does_not_leak_future_transactions(spark):
    rows = []
    for policy_id in range(1, 101):
        day = 0 if policy_id <= 60 else 50
        method = "Paper" if policy_id % 2 else "App"
        rows.append(
            make_transaction(policy_id, booked=day, start=day, signing_method=method)
        )
        if method == "Paper":
            rows.append(
                make_transaction(
                    policy_id,
                    "Endorsement",
                    booked=day + 3,
                    start=day,
                    endorsed=day + 3,
                )
            )
            rows.append(
                make_transaction(policy_id, booked=day + 30, start=day, loss=day + 2)
            )
    early, late = date(2019, 1, 20), date(2019, 2, 10)
    metrics_df = evaluation.point_in_time_backtest(
        make_dataframe(spark, rows), [early, late], Settings(n_estimators=3)
    )
    assert [row[:6] for row in sorted(metrics_df.collect())] == [
        (early, "claim", 60, 40, 20, 0.5),
        (early, "endorsement", 60, 40, 20, 1.0),
        (late, "claim", 60, 40, 20, 1.0),
        (late, "endorsement", 60, 40, 20, 1.0),
    ]


def test_feature_importance_ranks_input_features_per_model(result, matrix):
    indicators = {name for row in matrix.values() for name in row["indicators"]}
    features = {}
    for name in SCORING_QUERIES:
        rows = [row for row in result("feature_importance") if row.model_name == name]
        rows.sort(key=lambda row: (-row.importance, row.feature))
        assert [row.importance_rank for row in rows] == list(range(1, len(rows) + 1))
        assert (
            sum(row.importance for row in rows) == pytest.approx(1)
            and rows[-1].importance == 0
        )
        features[name] = [row.feature for row in rows]
    assert features["claim"][0] == "min_endorse_count"
    assert len(features["claim"]) == len(indicators) + 23
    assert not any(
        name.startswith(rules.LOOKAHEAD_COLUMNS) for name in features["endorsement"]
    )


def test_explanations_match_published_scores(result, matrix):
    reasons_by_policy = {}
    for row in sorted(result("explain_policy_scores")):
        reasons_by_policy.setdefault(
            (row[POLICY_ID], row.claim_probability), []
        ).append(row)
    assert set(reasons_by_policy) == {
        (r[POLICY_ID], r.claim_probability) for r in result("score_early_claims")
    }
    for (policy_id, _), reasons in reasons_by_policy.items():
        assert all(
            row.contribution >= next_row.contribution > 0
            for row, next_row in pairwise(reasons)
        )
        if count := matrix[policy_id]["min_endorse_count"]:
            assert (reasons[0].feature, reasons[0].feature_value) == (
                "min_endorse_count",
                str(count),
            )


def test_logistic_baseline_converges_to_unique_minimum(sample_dir, result, matrix):
    policies = sorted(
        fetch_sql_rows(sample_dir, "endorsement_matrix"), key=lambda row: row[POLICY_ID]
    )
    numeric_cols = [
        name
        for name in policies[0]
        if name not in (POLICY_ID, EARLY_ENDORSEMENT, "indicators")
    ]
    indicators = {name for row in policies for name in row["indicators"]}
    features = [
        [p[n] for n in numeric_cols] + [n in p["indicators"] for n in indicators]
        for p in policies
    ]
    labels = [matrix[row[POLICY_ID]][EARLY_CLAIM] for row in policies]
    expected = ridge_logistic(np.array(features, dtype=float), np.array(labels), 0.005)
    actual = [row.probability for row in sorted(result("logistic_claim_baseline"))]
    assert actual == pytest.approx(expected, abs=1e-6)


def test_ablation_increases_loss_only_for_non_redundant_columns(spark):
    rows = []
    for policy_id in range(1, 401):
        is_young = policy_id % 2
        is_direct = policy_id % 3 == 0
        channel = dict.fromkeys(
            ["agency_type", "signing_method"], "Online" if is_direct else None
        )
        rows.append(
            make_transaction(
                policy_id, driver_one_age=20 if is_young else 50, **channel
            )
        )
        rows += (
            [make_transaction(policy_id, loss=3)] * 2 if is_young or is_direct else []
        )
    model = rules.ModelSpec(
        "claim", EARLY_CLAIM, ("age_bucket", "agency_type", "signing_method", "term")
    )
    metrics = evaluation.column_ablation(
        make_dataframe(spark, rows), model, Settings(10, 0.5)
    ).collect()
    loss_increase = {row.column_name: row.loss_increase for row in metrics}
    assert loss_increase.pop("age_bucket") > 0.3
    assert loss_increase == pytest.approx(dict.fromkeys(model.inputs[1:], 0))


def test_holdout_labels_do_not_affect_tuning(spark, awkward_dir):
    model = rules.ENDORSEMENT_MODEL
    search = SearchConfig(n_estimators=(3,), n_draws=2)
    data = TrainingSet.of(read_transactions(spark, awkward_dir), model)
    flipped_df = data.policies.withColumn(
        model.label, expr(f"{model.label} ^ int(is_holdout)")
    )
    flipped_data = TrainingSet(
        flipped_df.drop(CODES, "is_holdout"), data.tiers, [model]
    )
    (models, trials_df), (flipped_models, flipped_trials_df) = data.tune(
        search
    ), flipped_data.tune(search)
    assert trials_df.collect() == flipped_trials_df.collect()
    assert (
        models.tree_table(spark).collect() == flipped_models.tree_table(spark).collect()
    )
