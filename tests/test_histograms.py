"""Tests that packed gradient and Hessian sums stay exact for any number of rows per bin."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from policyrisk.ml import passes
from policyrisk.ml.bins import SlotAllocator
from policyrisk.ml.boosting import FitSpec, Settings, fit_boosted_trees
from policyrisk.operators.encoding import Encoding


def test_slots_respect_capacity_and_map_to_original_cells():
    rng = np.random.default_rng(3)
    allocator = SlotAllocator(6, capacity=7)
    blocks = [
        rng.choice(3, (2, n), p=[0.9, 0.08, 0.02]) + [[0], [3]]
        for n in (7, 1, 1000, 30)
    ]
    slot_ids = np.hstack([allocator.of(cells) for cells in blocks])
    assert np.bincount(slot_ids.ravel()).max() == 7
    np.testing.assert_array_equal(
        np.array([*range(6), *allocator.spare])[slot_ids], np.hstack(blocks)
    )


@pytest.mark.parametrize(
    "log_odds, label, sums", [(40, 0, (1, 0)), (-40, 1, (-1, 0)), (0, 1, (-0.5, 0.25))]
)
def test_full_slot_does_not_overflow_with_extreme_gradients_and_hessians(
    log_odds, label, sums
):
    n_rows = passes.ROWS_PER_SLOT
    packed = passes._compute_packed_gradients(
        np.full(n_rows, log_odds, np.float32), np.full(n_rows, label, np.int8)
    ).sum()
    assert (
        tuple(
            np.array(divmod(packed, 2**passes.HESSIAN_BITS))
            * passes.GRADIENT_STEP
            / n_rows
        )
        == sums
    )


def test_leaf_values_are_exact_when_bin_spans_multiple_slots(spark):
    encoding = Encoding(("a",), ())
    df = encoding.encode(spark.range(80_000).selectExpr("int(id % 4 = 0) AS a"))
    (ensemble,) = fit_boosted_trees(
        df, encoding, [FitSpec(col("a"), ["a"], Settings(1, 1.0, 1))]
    )
    assert ensemble.value[0, 1:].tolist() == [-30_000 / 15_001, 10_000 / 5_001]
