"""Queries that split the policies and fit, tune, apply or evaluate the models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policyrisk.plans import evaluation, history, promotion, training
from policyrisk.plans.models import RiskModels
from policyrisk.plans.training import TrainingSet
from policyrisk.queries.preparation import YEAR_ENDS
from policyrisk.rules import CLAIM_MODEL, ENDORSEMENT_MODEL, MODELS, ModelSpec
from policyrisk.schema import POLICY_ID
from policyrisk.sources.scratch import new_scratch_path
from policyrisk.sources.tables import read_feed, read_transactions


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 40% of the policies to the holdout set."""
    policies_df = history.get_reported_policies(read_transactions(spark, data_dir))
    return training.with_holdout(policies_df.select(POLICY_ID))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training policies to three folds per model, stratified by its label."""
    return training.assign_folds(read_transactions(spark, data_dir))


def tune_claims_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Tune the early-claim model's hyperparameters, save the best model and return the trials."""
    return _tune(spark, data_dir, CLAIM_MODEL, output)


def tune_endorsement_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Tune the early-endorsement model's hyperparameters, save the best model and return the trials."""
    return _tune(spark, data_dir, ENDORSEMENT_MODEL, output)


def score_early_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the early-claim model with default hyperparameters and score every policy."""
    return _fit_and_score(spark, data_dir, CLAIM_MODEL)


def score_early_endorsements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the early-endorsement model with default hyperparameters and score every policy."""
    return _fit_and_score(spark, data_dir, ENDORSEMENT_MODEL)


def score_new_policies(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save both models, then reload them to score new policies in the feed."""
    history_df = read_transactions(spark, data_dir)
    model_path = output or new_scratch_path(spark, "models")
    TrainingSet.of(history_df, *MODELS).fit().save(spark, model_path)
    return RiskModels.load(spark, model_path).score_new_policies(
        read_feed(spark, data_dir), history_df
    )


def retrain_and_promote_models(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Retrain both models with the feed and promote each challenger only if it ranks new policies better."""
    history_df = read_transactions(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    return promotion.retrain_and_promote(
        history_df, feed_df, output or new_scratch_path(spark, "registry")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fitted model's features by importance."""
    models = TrainingSet.of(read_transactions(spark, data_dir), *MODELS).fit()
    return models.feature_importance(spark)


def explain_policy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that raised each policy's early-claim score most, for underwriters."""
    training_set = TrainingSet.of(read_transactions(spark, data_dir), CLAIM_MODEL)
    return training_set.fit().explain(training_set.policies, CLAIM_MODEL.name)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models on the holdout set, plus the claim model without leaky features."""
    return evaluation.holdout_evaluation(read_transactions(spark, data_dir))


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both models as used in production: train on earlier start years, evaluate on the next."""
    return evaluation.out_of_time_backtest(read_transactions(spark, data_dir))


def point_in_time_backtest(
    spark: SparkSession, data_dir: str, *, days: Sequence[date] = YEAR_ENDS[:-1]
) -> DataFrame:
    """Fit both models only on data booked by each as-of date and evaluate them on policies sold later."""
    return evaluation.point_in_time_backtest(read_transactions(spark, data_dir), days)


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the endorsement model's loss by boosting iteration to choose the number of trees."""
    return evaluation.boosting_curve(read_transactions(spark, data_dir))


def column_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each feature known at policy start contributes to predicting early claims."""
    return evaluation.column_ablation(read_transactions(spark, data_dir))


def logistic_claim_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score early claims with logistic regression as a baseline for the boosted trees."""
    return evaluation.logistic_baseline(read_transactions(spark, data_dir))


def _tune(
    spark: SparkSession, data_dir: str, model: ModelSpec, output: str | None
) -> DataFrame:
    models, trials_df = TrainingSet.of(read_transactions(spark, data_dir), model).tune()
    models.save(spark, output or new_scratch_path(spark, "models"))
    return trials_df.drop("model_name")


def _fit_and_score(spark: SparkSession, data_dir: str, model: ModelSpec) -> DataFrame:
    training_set = TrainingSet.of(read_transactions(spark, data_dir), model)
    return training_set.fit().score(
        training_set.policies, POLICY_ID, model.label, "is_holdout"
    )
