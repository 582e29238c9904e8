"""Scoring, explanation and persistence for fitted early-event models."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    expr,
    isnotnull,
    posexplode_outer,
    size,
    sort_array,
)

from policyrisk import rules
from policyrisk.functions.names import to_sql_array
from policyrisk.functions.values import flag
from policyrisk.ml import prediction
from policyrisk.ml.trees import Ensemble
from policyrisk.operators.encoding import CODES, Encoding, sparse_one_hot
from policyrisk.operators.joins import salted_join
from policyrisk.plans.preparation import build_policy_features
from policyrisk.plans.tiers import Tiers
from policyrisk.schema import POLICY_ID, conform_to_schema
from policyrisk.sources.scratch import materialize
from policyrisk.sources.store import Load, Store
from policyrisk.sources.tables import create_small_dataframe

ENCODING, TREES = "encoding", "trees"
ENCODING_SCHEMA = "feature_no int, column_name string, level_value string"
TREE_SCHEMA = (
    "model_name string, tree_no int, "
    "feature array<int>, threshold array<double>, gain array<double>, value array<double>"
)


def score_columns(*model_names: str) -> list[str]:
    """Return the probability and prediction column names for each model."""
    return [
        f"{name}_{suffix}"
        for name in model_names
        for suffix in ("probability", "prediction")
    ]


def with_predictions(rows: DataFrame, *model_names: str) -> DataFrame:
    """Add a 0/1 prediction for each model by applying the decision threshold to its probability."""
    return rows.withColumns(
        {
            f"{name}_prediction": flag(
                col(f"{name}_probability") > rules.DECISION_THRESHOLD
            )
            for name in model_names
        }
    )


@dataclass(frozen=True)
class RiskModels:
    """Ensembles by model name, with the tiers and encoding used in training."""

    tiers: Tiers
    encoding: Encoding
    ensembles: dict[str, Ensemble]

    def score(self, policies: DataFrame, *keep_columns: str) -> DataFrame:
        """Return ``keep_columns`` and every model's scores. Levels unseen in training are ignored."""
        probabilities = {
            f"{name}_probability": prediction.probability(ensemble)
            for name, ensemble in self.ensembles.items()
        }
        scored = with_predictions(
            self._encoded(policies).withColumns(probabilities), *self.ensembles
        )
        return scored.select(*keep_columns, *score_columns(*self.ensembles))

    def score_new_policies(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Prepare and score the policies in ``incoming`` that have no ``existing`` transactions.

        ``unseen_levels`` counts a policy's categorical levels that were not seen in training.
        """
        rows = conform_to_schema(incoming).filter(isnotnull(POLICY_ID))
        rows = materialize(
            salted_join(
                rows, existing.select(POLICY_ID).distinct(), [POLICY_ID], "left_anti"
            )
        )
        vocabulary = expr(to_sql_array(self.encoding.indicators))
        n_unseen = size(
            array_except(sparse_one_hot(rules.CATEGORICAL_COLUMNS), vocabulary)
        )
        policies = build_policy_features(rows, self.tiers).withColumn(
            "unseen_levels", n_unseen
        )
        labels = [rules.EARLY_CLAIM, rules.EARLY_ENDORSEMENT]
        return self.score(policies, POLICY_ID, *labels, "unseen_levels")

    def explain(
        self, policies: DataFrame, model_name: str, n_reasons: int = 3
    ) -> DataFrame:
        """Return each policy's largest positive contributions by source column, with the column values.

        ``contribution`` is in log odds: along the policy's decision path in each tree, every change in
        the expected score is attributed to the split column. A policy with no positive contributions
        gets a single row with null reason columns.
        """
        ensemble = self.ensembles[model_name]
        sources = self.encoding.sources
        columns = list(dict.fromkeys(sources))
        reasons = arrays_zip(
            col("_parts").alias("contribution"),
            expr(to_sql_array(columns)).alias("feature"),
            expr(f"array({', '.join(f'string({name})' for name in columns)})").alias(
                "value"
            ),
        )
        positive_reasons = F.filter(reasons, lambda reason: reason["contribution"] > 0)
        top_reasons = F.slice(sort_array(positive_reasons, asc=False), 1, n_reasons)
        probability_column = f"{model_name}_probability"
        return (
            self._encoded(policies)
            .withColumn(probability_column, prediction.probability(ensemble))
            .withColumn("_parts", prediction.contributions(ensemble, sources, columns))
            .select(POLICY_ID, probability_column, posexplode_outer(top_reasons))
            .selectExpr(
                POLICY_ID,
                probability_column,
                "pos + 1 AS reason_no",
                "col.feature",
                "col.value AS feature_value",
                "col.contribution",
            )
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank each model's features by their share of the total split gain."""
        rows = []
        for model in rules.MODELS:
            if model.name not in self.ensembles:
                continue
            importances = (
                self.ensembles[model.name]
                .importance(len(self.encoding.features))
                .tolist()
            )
            features = zip(self.encoding.features, self.encoding.sources, importances)
            model_features = [
                feature for feature in features if feature[1] in model.inputs
            ]
            model_features.sort(key=lambda feature: (-feature[2], feature[0]))
            rows += [
                (model.name, *feature, rank)
                for rank, feature in enumerate(model_features, start=1)
            ]
        return create_small_dataframe(
            spark,
            rows,
            "model_name string, feature string, source_column string, "
            "importance double, importance_rank int",
        )

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree with its ``Ensemble`` arrays."""
        trees = [
            (name, tree_no, *(array.tolist() for array in tree))
            for name, ensemble in self.ensembles.items()
            for tree_no, tree in enumerate(zip(*ensemble), start=1)
        ]
        return create_small_dataframe(spark, trees, TREE_SCHEMA)

    def write(self, load: Load) -> None:
        """Write the models as plain tables within the given load."""
        spark = load.store.spark
        features = [(name, None) for name in self.encoding.numbers] + list(
            self.encoding.levels
        )
        encoding_rows = [
            (feature_no, *feature) for feature_no, feature in enumerate(features)
        ]
        load.replace(
            ENCODING, create_small_dataframe(spark, encoding_rows, ENCODING_SCHEMA)
        )
        load.replace(TREES, self.tree_table(spark))
        self.tiers.write(load)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models to the store at ``path``, replacing the current ones."""
        with Store(spark, path).load() as load:
            self.write(load)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModels":
        """Load the current models from the store at ``path``. They score exactly as before saving."""
        store = Store(spark, path)
        features = sorted(store.read(ENCODING).collect())
        encoding = Encoding(
            tuple(column for _, column, level in features if level is None),
            tuple(
                (column, level) for _, column, level in features if level is not None
            ),
        )
        trees_by_model: dict[str, list] = {}
        for name, _, *tree in sorted(store.read(TREES).collect()):
            trees_by_model.setdefault(name, []).append(tree)
        ensembles = {
            name: Ensemble(*map(np.array, zip(*trees)))
            for name, trees in trees_by_model.items()
        }
        return cls(Tiers.read(store), encoding, ensembles)

    def _encoded(self, policies: DataFrame) -> DataFrame:
        return policies if CODES in policies.columns else self.encoding.encode(policies)
