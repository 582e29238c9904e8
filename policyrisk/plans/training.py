"""Split policies into training and holdout sets, and fit or tune the early-event models on the training set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from policyrisk import rules
from policyrisk.ml.boosting import FitSpec, Settings, fit_boosted_trees
from policyrisk.ml.search import SearchConfig, TuningResult, tune
from policyrisk.ml.trees import Ensemble
from policyrisk.operators.encoding import Encoding
from policyrisk.operators.sampling import holdout, stratified_fold
from policyrisk.plans import history
from policyrisk.plans.models import RiskModels
from policyrisk.plans.preparation import build_policy_features
from policyrisk.plans.tiers import Tiers
from policyrisk.schema import POLICY_ID
from policyrisk.sources.scratch import materialize
from policyrisk.sources.tables import create_small_dataframe

HOLDOUT_SHARE = 0.4
HOLDOUT_SEED = 123


def with_holdout(
    policies: DataFrame, seed: int = HOLDOUT_SEED, eligible: Column | None = None
) -> DataFrame:
    """Materialize the policies and add ``is_holdout``, which depends only on the seed and the eligible IDs."""
    policies = materialize(policies)
    return policies.withColumn(
        "is_holdout", holdout(policies, POLICY_ID, HOLDOUT_SHARE, seed, eligible)
    )


def training_label(model: rules.ModelSpec) -> Column:
    """Return the model's label column, masked to null for holdout policies."""
    return when(~col("is_holdout"), col(model.label))


def assign_folds(raw: DataFrame, search: SearchConfig = SearchConfig()) -> DataFrame:
    """Return each policy's labels and the cross-validation fold that tuning assigns it for each model."""
    label_columns = [model.label for model in rules.MODELS]
    policies = with_holdout(
        history.get_reported_policies(raw).select(POLICY_ID, *label_columns)
    )
    folds = {
        f"{model.name}_fold": stratified_fold(
            policies, POLICY_ID, training_label(model), search.n_folds, search.seed
        )
        for model in rules.MODELS
    }
    return policies.withColumns(folds).drop("is_holdout")


def drop_unused_features(
    policies: DataFrame, models: Sequence[rules.ModelSpec]
) -> DataFrame:
    """Drop the model columns that none of the given models uses."""
    used_columns = {name for model in models for name in (model.label, *model.inputs)}
    return policies.drop(
        *(name for name in rules.MODEL_COLUMNS if name not in used_columns)
    )


def fit_encoding(policies: DataFrame, models: Sequence[rules.ModelSpec]) -> Encoding:
    """Fit a shared encoding for all model inputs, using the category levels of all policies."""
    input_columns = {name for model in models for name in model.inputs}
    numeric_columns, categorical_columns = (
        [c for c in names if c in input_columns]
        for names in (rules.NUMERIC_COLUMNS, rules.CATEGORICAL_COLUMNS)
    )
    return Encoding.learn(policies, numeric_columns, categorical_columns)


class TrainingSet:
    """Materialized policies with a holdout split and encoded features for the given models.

    ``policies`` retains the unencoded values. Category levels are also fitted on holdout policies,
    which does not leak their labels. The holdout is sampled from ``eligible`` policies (default: all).
    """

    def __init__(
        self,
        policies: DataFrame,
        tiers: Tiers,
        models: Sequence[rules.ModelSpec],
        eligible: Column | None = None,
    ):
        policies = with_holdout(
            drop_unused_features(policies, models), eligible=eligible
        )
        self.models = tuple(models)
        self.tiers = tiers
        self.encoding = fit_encoding(policies, models)
        self.policies = self.encoding.encode(policies)

    @classmethod
    def of(cls, raw: DataFrame, *models: rules.ModelSpec) -> "TrainingSet":
        """Build a training set from raw transactions."""
        tiers = Tiers.learn(raw)
        return cls(build_policy_features(raw, tiers), tiers, models)

    def fit(self, params: Settings = Settings()) -> RiskModels:
        """Fit every model with the given hyperparameters."""
        fit_specs = [
            FitSpec(training_label(model), model.inputs, params)
            for model in self.models
        ]
        return self._bundle(fit_boosted_trees(self.policies, self.encoding, fit_specs))

    def tune(
        self, search: SearchConfig = SearchConfig()
    ) -> tuple[RiskModels, DataFrame]:
        """Return every model refitted with its best hyperparameters, and a table of all tuning trials."""
        fit_specs = [
            FitSpec(training_label(model), model.inputs) for model in self.models
        ]
        results = tune(self.policies, POLICY_ID, self.encoding, fit_specs, search)
        results_by_model = {
            model.name: result for model, result in zip(self.models, results)
        }
        trials = _build_trial_table(self.policies.sparkSession, results_by_model)
        return self._bundle([result.ensemble for result in results]), trials

    def _bundle(self, ensembles: Sequence[Ensemble]) -> RiskModels:
        model_names = [model.name for model in self.models]
        return RiskModels(self.tiers, self.encoding, dict(zip(model_names, ensembles)))


def _build_trial_table(
    spark: SparkSession, results: dict[str, TuningResult]
) -> DataFrame:
    rows = [
        (
            name,
            trial_number,
            trial.settings.n_estimators,
            trial.settings.learning_rate,
            trial.settings.max_depth,
            list(trial.fold_accuracy),
            trial.mean_accuracy,
            trial is result.best,
            result.n_train,
        )
        for name, result in results.items()
        for trial_number, trial in enumerate(result.trials, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "model_name string, draw_no int, n_estimators int, learning_rate double, max_depth int, "
        "fold_accuracy array<double>, mean_accuracy double, is_best boolean, n_train bigint",
    )
