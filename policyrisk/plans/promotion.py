"""Retrain models on newer transactions and promote challengers that outperform the current models.

Each model version is saved in its own immutable directory with its tiers and encoding. A small table
tracks the current versions. An interrupted run therefore always leaves a complete model for each
label, and superseded versions can still be loaded.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from policyrisk import rules
from policyrisk.ml.boosting import Settings
from policyrisk.operators.joins import merge_join
from policyrisk.operators.metrics import classifier_metrics
from policyrisk.plans.models import RiskModels
from policyrisk.plans.preparation import build_policy_features
from policyrisk.plans.tiers import Tiers
from policyrisk.plans.training import TrainingSet
from policyrisk.plans.transactions import standardize
from policyrisk.schema import POLICY_ID, conform_to_schema
from policyrisk.session import run_concurrently
from policyrisk.sources.scratch import materialize
from policyrisk.sources.store import Store
from policyrisk.sources.tables import create_small_dataframe

CURRENT, DECISIONS = "current_models", "decisions"
CURRENT_SCHEMA = "model_name string, version string"
DECISION_SCHEMA = (
    "model_name string, old_version string, new_version string, "
    "old_auc double, new_auc double, promoted boolean"
)


class ModelRegistry:
    """Registry of models saved under ``path``, their ``CURRENT`` versions and all promotion ``DECISIONS``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.store = spark, Store(spark, path)
        self._prepared: list[tuple[DataFrame, Tiers, DataFrame]] = []

    def current_versions(self) -> dict[str, str]:
        """Return the current version by model name, or an empty dict if no models are installed."""
        return (
            dict(self.store.read(CURRENT).collect())
            if self.store.has_table(CURRENT)
            else {}
        )

    def model(self, version: str) -> RiskModels:
        """Load a saved model version, whether or not it is current."""
        return RiskModels.load(self.spark, f"{self.store.path}/models/{version}")

    def install(self, models: RiskModels) -> None:
        """Save the models and make them current without evaluation."""
        versions = self.current_versions() | self._save(models)
        self.store.publish(
            CURRENT,
            create_small_dataframe(self.spark, list(versions.items()), CURRENT_SCHEMA),
        )

    def challenge(
        self, challengers: RiskModels, auc: dict[tuple[str, str], float | None]
    ) -> list[str]:
        """Save the challengers, promote those that improve AUC, and return the promoted model names.

        ``auc`` is keyed by (model name, "old" or "new").
        """
        old_versions = self.current_versions()
        new_versions = self._save(challengers)
        decisions = []
        for name in new_versions:
            old_auc = auc.get((name, "old"))
            new_auc = auc.get((name, "new"))
            should_promote = None not in (old_auc, new_auc) and new_auc > old_auc
            decisions.append(
                (
                    name,
                    old_versions[name],
                    new_versions[name],
                    old_auc,
                    new_auc,
                    should_promote,
                )
            )
        promoted = {
            name: new_versions[name]
            for name, *_, should_promote in decisions
            if should_promote
        }
        with self.store.load() as load:
            load.append(
                DECISIONS,
                create_small_dataframe(self.spark, decisions, DECISION_SCHEMA),
            )
            load.replace(
                CURRENT,
                create_small_dataframe(
                    self.spark, list((old_versions | promoted).items()), CURRENT_SCHEMA
                ),
            )
        return list(promoted)

    def policies(self, raw: DataFrame, tiers: Tiers) -> DataFrame:
        """Return the ``build_policy_features`` output, cached across models with the same input and tiers."""
        for cached_raw, cached_tiers, policies in self._prepared:
            if cached_raw is raw and cached_tiers.same_as(tiers):
                return policies
        policies = materialize(build_policy_features(raw, tiers))
        self._prepared.append((raw, tiers, policies))
        return policies

    def score(self, raw: DataFrame, output_column: str) -> DataFrame:
        """Predict a probability per policy with each current model, reloaded with its own tiers."""
        models = map(self.model, self.current_versions().values())
        return reduce(
            DataFrame.union,
            (
                _predict_probabilities(
                    model, self.policies(raw, model.tiers), output_column
                )
                for model in models
            ),
        )

    def _save(self, models: RiskModels) -> dict[str, str]:
        versions = {
            name: f"{name}-{uuid.uuid4().hex[:12]}" for name in models.ensembles
        }
        for name, version in versions.items():
            model = RiskModels(
                models.tiers, models.encoding, {name: models.ensembles[name]}
            )
            model.save(self.spark, f"{self.store.path}/models/{version}")
        return versions


def retrain_and_promote(
    existing: DataFrame, incoming: DataFrame, path: str, params: Settings = Settings()
) -> DataFrame:
    """Fit challengers on all transactions and promote those with a higher holdout AUC.

    If the registry at ``path`` is empty, models fitted on the ``existing`` transactions are installed
    first. Current models and challengers are evaluated on a holdout sample of the policies found only
    in ``incoming``. Returns the old, new and post-promotion probabilities per model and policy.
    """
    spark = existing.sparkSession
    registry = ModelRegistry(spark, path)
    transactions = conform_to_schema(existing).unionByName(conform_to_schema(incoming))

    def score_with_current() -> DataFrame:
        if not registry.current_versions():
            registry.install(TrainingSet.of(existing, *rules.MODELS).fit(params))
        return materialize(registry.score(transactions, "old"))

    def fit_challengers() -> tuple[TrainingSet, RiskModels]:
        tiers = Tiers.learn(transactions)
        existing_ids = (
            standardize(existing, POLICY_ID).distinct().withColumn("is_new", lit(False))
        )
        policies = merge_join(
            registry.policies(transactions, tiers), existing_ids, POLICY_ID, "left"
        )
        training_set = TrainingSet(
            policies.fillna({"is_new": True}),
            tiers,
            rules.MODELS,
            eligible=col("is_new"),
        )
        return training_set, training_set.fit(params)

    old_scores, (training_set, challengers) = run_concurrently(
        spark, score_with_current, fit_challengers
    )
    join_keys = ["model_name", POLICY_ID]
    label_columns = [model.label for model in rules.MODELS]
    label = coalesce(
        *(when(col("model_name") == m.name, col(m.label)) for m in rules.MODELS)
    )
    new_scores = _predict_probabilities(
        challengers,
        training_set.policies,
        "new",
        *label_columns,
        "is_new",
        "is_holdout",
    )
    paired_scores = materialize(
        merge_join(new_scores.withColumn("label", label), old_scores, join_keys)
    )

    holdout_scores = paired_scores.filter("is_holdout")
    holdout_scores = holdout_scores.unpivot(
        ["model_name", "label"], ["old", "new"], "side", "probability"
    )
    holdout_metrics = classifier_metrics(
        holdout_scores, ["model_name", "side"], rules.DECISION_THRESHOLD
    ).collect()
    promoted = registry.challenge(
        challengers, {(row.model_name, row.side): row.auc for row in holdout_metrics}
    )
    return merge_join(
        paired_scores, registry.score(transactions, "live_probability"), join_keys
    ).select(
        *join_keys,
        "label",
        "is_new",
        "is_holdout",
        col("old").alias("old_probability"),
        col("new").alias("new_probability"),
        col("model_name").isin(promoted).alias("promoted"),
        "live_probability",
    )


def _predict_probabilities(
    models: RiskModels,
    policies: DataFrame,
    output_column: str,
    *passthrough_columns: str,
) -> DataFrame:
    scores = models.score(policies, POLICY_ID, *passthrough_columns)
    probabilities = [
        col(f"{model}_probability").alias(model) for model in models.ensembles
    ]
    return scores.unpivot(
        [POLICY_ID, *passthrough_columns], probabilities, "model_name", output_column
    )
