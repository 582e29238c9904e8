"""Column expressions that apply fitted ensembles to rows with encoded features."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from policyrisk.ml.trees import FeatureBatch, Ensemble, logistic
from policyrisk.operators.encoding import CODES


def probability(ensemble: Ensemble) -> Column:
    """Return the predicted probability of the positive class."""
    return staged_probabilities({0: ensemble}, lit(0), [len(ensemble.value)])[0]


def staged_probabilities(
    ensembles: Mapping[int, Ensemble], ensemble_key: Column, stages: Sequence[int]
) -> Column:
    """Return an array column of positive-class probabilities, one per tree count in ``stages``.

    ``ensemble_key`` selects each row's ensemble, e.g. by fold for out-of-fold predictions.
    """
    stages = list(stages)

    @arrow_udf("array<double>")
    def predict(codes: pa.Array, ensemble_keys: pa.Array) -> pa.Array:
        row_keys = ensemble_keys.to_numpy(zero_copy_only=False)
        log_odds = np.full((len(stages), len(row_keys)), np.nan)
        for key, ensemble in ensembles.items():
            if (row_mask := row_keys == key).any():
                log_odds[:, row_mask] = ensemble.log_odds(
                    FeatureBatch(codes.filter(row_mask)), stages
                )
        return _to_list_array(logistic(log_odds))

    return predict(CODES, ensemble_key)


def contributions(
    ensemble: Ensemble, source_columns: Sequence[str], columns: Sequence[str]
) -> Column:
    """Return an array of each column's log-odds contribution; ``source_columns`` maps features to columns.

    The contributions sum to the row's log odds minus the baseline log odds of an average training row.
    """
    column_indices = np.array([columns.index(source) for source in source_columns])

    @arrow_udf("array<double>")
    def compute_contributions(codes: pa.Array) -> pa.Array:
        return _to_list_array(
            ensemble.contributions(FeatureBatch(codes), column_indices)
        )

    return compute_contributions(CODES)


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(values.shape[1] + 1) * len(values), values.T.ravel()
    )
