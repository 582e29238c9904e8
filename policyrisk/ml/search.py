"""Random search over boosting hyperparameters, scored by cross-validated accuracy."""

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, posexplode, when

from policyrisk.ml.boosting import FitSpec, Settings, fit_boosted_trees
from policyrisk.ml.prediction import staged_probabilities
from policyrisk.ml.trees import Ensemble
from policyrisk.operators.encoding import Encoding
from policyrisk.operators.sampling import stratified_fold
from policyrisk.sources.scratch import materialize


@dataclass(frozen=True)
class SearchConfig:
    """The hyperparameter grid, number of candidates to sample, and cross-validation settings."""

    n_estimators: tuple[int, ...] = (100, 200, 300)
    learning_rate: tuple[float, ...] = (0.05, 0.1, 0.15)
    max_depth: tuple[int, ...] = (2, 3, 4)
    n_draws: int = 10
    n_folds: int = 3
    seed: int = 314

    def draw(self) -> list[Settings]:
        """Sample candidates from the grid without replacement. Deterministic for a given seed."""
        grid = [
            Settings(*v)
            for v in product(self.n_estimators, self.learning_rate, self.max_depth)
        ]
        return random.Random(self.seed).sample(grid, min(self.n_draws, len(grid)))


@dataclass(frozen=True)
class Trial:
    """A hyperparameter candidate and its validation accuracy on each held-out fold."""

    settings: Settings
    fold_accuracy: tuple[float, ...]

    @property
    def mean_accuracy(self) -> float:
        """The unweighted mean accuracy across folds."""
        return fmean(self.fold_accuracy)


@dataclass(frozen=True)
class TuningResult:
    """All trials in sampling order, the best trial (first on ties), and its refit on all training rows."""

    trials: list[Trial]
    best: Trial
    ensemble: Ensemble
    n_train: int


def tune(
    df: DataFrame,
    key: str,
    encoding: Encoding,
    specs: Sequence[FitSpec],
    search: SearchConfig,
) -> list[TuningResult]:
    """Tune hyperparameters for each spec, ignoring its existing settings. All fits share their data passes.

    Candidates that differ only in ``n_estimators`` reuse the largest one's ensemble. Only the best
    candidate for each spec is refitted on all training rows.
    """
    candidates = search.draw()
    shared_params = {
        candidate: _find_largest_ensemble_params(candidate, candidates)
        for candidate in candidates
    }
    fold_cols = {spec: f"_fold_{i}" for i, spec in enumerate(specs)}
    for spec, name in fold_cols.items():
        df = df.withColumn(
            name, stratified_fold(df, key, spec.label, search.n_folds, search.seed)
        )
    df = materialize(df.dropna("all", subset=list(fold_cols.values())))

    cv_specs = {}
    for spec, fold in product(specs, range(search.n_folds)):
        train_label = when(col(fold_cols[spec]) != fold, spec.label)
        cv_specs |= {
            (spec, params, fold): FitSpec(train_label, spec.inputs, params)
            for params in shared_params.values()
        }
    cv_models = dict(
        zip(cv_specs, fit_boosted_trees(df, encoding, list(cv_specs.values())))
    )

    cv_results = []
    for spec, fold in fold_cols.items():
        probabilities = {}
        for params in dict.fromkeys(shared_params.values()):
            group = [
                candidate
                for candidate in candidates
                if shared_params[candidate] == params
            ]
            fold_models = {k: cv_models[spec, params, k] for k in range(search.n_folds)}
            staged = staged_probabilities(
                fold_models, col(fold), [c.n_estimators for c in group]
            )
            probabilities |= {candidate: staged[i] for i, candidate in enumerate(group)}
        trials, n_train = _score_trials(
            df,
            spec.label,
            fold,
            search.n_folds,
            {c: probabilities[c] for c in candidates},
        )
        cv_results.append(
            (trials, max(trials, key=lambda trial: trial.mean_accuracy), n_train)
        )

    best_specs = [
        replace(spec, settings=best.settings)
        for spec, (_, best, _) in zip(specs, cv_results)
    ]
    refits = fit_boosted_trees(df, encoding, best_specs)
    return [
        TuningResult(trials, best, refit, n_train)
        for (trials, best, n_train), refit in zip(cv_results, refits)
    ]


def _find_largest_ensemble_params(
    params: Settings, candidates: Sequence[Settings]
) -> Settings:
    matching = (
        other
        for other in candidates
        if replace(other, n_estimators=params.n_estimators) == params
    )
    return max(matching, key=lambda other: other.n_estimators)


def _score_trials(
    df: DataFrame,
    label: Column,
    fold_col: str,
    n_folds: int,
    probabilities: dict[Settings, Column],
) -> tuple[list[Trial], int]:
    """Return each candidate's per-fold accuracy (0 for an empty fold) and the row count across all folds."""
    is_correct = array(
        *((prob > 0.5) == (label == 1) for prob in probabilities.values())
    )
    scored_df = df.filter(label.isNotNull()).select(fold_col, posexplode(is_correct))
    counts = (
        scored_df.groupBy("pos", fold_col).agg(count_if("col"), count("*")).collect()
    )
    accuracy = {(i, k): n_correct / n for i, k, n_correct, n in counts}
    trials = [
        Trial(params, tuple(accuracy.get((i, k), 0.0) for k in range(n_folds)))
        for i, params in enumerate(probabilities)
    ]
    return trials, sum(n for i, _, _, n in counts if i == 0)
