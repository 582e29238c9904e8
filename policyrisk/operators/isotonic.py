"""Distributed isotonic regression over many groups, without collecting a whole group into one task.

Adjacent violators can be pooled in any order. Each range of the sorted points is therefore pooled
independently, and only the resulting pools are merged with those of adjacent ranges.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from policyrisk.operators.ranking import RANGE, split_into_ranges
from policyrisk.sources.scratch import materialize

# Number of ranges whose pools are merged by one task at the next level.
FAN_IN = 64


def isotonic_rates(
    points_df: DataFrame,
    group_cols: Sequence[str],
    x_col: str,
    trials_col: str,
    successes_col: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the best-fitting success rate that is non-decreasing in ``x_col``.

    ``points_df`` must have one row per group and ``x_col`` value, with no nulls and at least one trial each.
    """

    def pool_adjacent_violators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x_col)
        pools = []
        for start, (n, k) in enumerate(
            zip(pdf[trials_col].tolist(), pdf[successes_col].tolist())
        ):
            while pools and pools[-1][2] * n >= k * pools[-1][1]:
                start, prev_n, prev_k = pools.pop()
                n, k = n + prev_n, k + prev_k
            pools.append((start, n, k))
        starts, n, k = np.array(pools).T
        sizes = np.diff(starts, append=len(pdf))
        first_x = pdf[x_col].to_numpy()[starts]
        return pdf.assign(_pool=first_x.repeat(sizes), **{name: (k / n).repeat(sizes)})

    def fit_level(level_df: DataFrame, n_ranges: int) -> DataFrame:
        schema = level_df.withColumns({"_pool": col(x_col), name: lit(0.0)}).schema
        pooled_df = level_df.groupBy(*group_cols, RANGE).applyInPandas(
            pool_adjacent_violators, schema
        )
        if n_ranges == 1:
            return pooled_df
        pooled_df = materialize(pooled_df.drop(name))
        parent_range = expr(f"{RANGE} DIV {FAN_IN}").alias(RANGE)
        totals_df = pooled_df.groupBy(
            *group_cols, parent_range, col("_pool").alias(x_col)
        ).agg(
            F.sum(trials_col).alias(trials_col),
            F.sum(successes_col).alias(successes_col),
        )
        rates_df = fit_level(totals_df, -(-n_ranges // FAN_IN)).select(
            *group_cols, col(x_col).alias("_pool"), name
        )
        # Each pool lies within one range, which bounds skew: no join key has more rows than a range.
        return pooled_df.join(rates_df, [*group_cols, "_pool"])

    return fit_level(*split_into_ranges(points_df, [*group_cols, x_col])).select(
        *points_df.columns, name
    )
