"""Exact binary classification metrics, computed for many models at once.

Scored rows have a ``probability`` and a 0/1 ``label`` column. They are first aggregated to one row
per group and distinct probability, with counts of ``positives`` and ``negatives``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    covar_pop,
    explode,
    greatest,
    lit,
    log,
    rint,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from policyrisk.operators.joins import salted_join
from policyrisk.operators.ranking import running_totals

# Clip probabilities so that a confidently wrong prediction has a finite log loss.
MIN_PROBABILITY = 1e-15


def count_labels_by_score(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each group's positives and negatives per distinct probability."""
    return scored.groupBy(*group_cols, "probability").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def negative_log_likelihood(probability: Column) -> Column:
    """Return the log loss, given the probability predicted for the observed outcome."""
    return -log(greatest(probability, lit(MIN_PROBABILITY)))


def confusion_counts(predicted_positive: Column) -> list[Column]:
    """Return aggregate expressions that sum per-score label counts into a confusion matrix."""
    cells = {
        "true_pos": (predicted_positive, "positives"),
        "false_pos": (predicted_positive, "negatives"),
        "false_neg": (~predicted_positive, "positives"),
        "true_neg": (~predicted_positive, "negatives"),
    }
    return [
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in cells.items()
    ]


def classifier_metrics(
    scored: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Compute ``n``, ``positives``, confusion counts, accuracy, AUC, Brier score and log loss per group.

    A probability above ``threshold`` predicts 1. The AUC counts ties as half, and is null unless
    both classes are present.
    """
    p = col("probability")
    positives = col("positives")
    negatives = col("negatives")
    score_counts = running_totals(
        count_labels_by_score(scored, group_cols),
        group_cols,
        ["probability"],
        {"negatives_so_far": negatives},
    )
    n = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    metrics = score_counts.groupBy(*group_cols).agg(
        n.alias("n"),
        F.sum(positives).alias("positives"),
        *confusion_counts(p > threshold),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        (F.sum(positives * (1 - p) ** 2 + negatives * p**2) / n).alias("brier"),
        (
            F.sum(
                positives * negative_log_likelihood(p)
                + negatives * negative_log_likelihood(1 - p)
            )
            / n
        ).alias("log_loss"),
    )
    return metrics.withColumn(
        "accuracy", (col("true_pos") + col("true_neg")) / col("n")
    )


def confusion_by_threshold(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision and recall at each ``threshold_pct`` from 0 to 100.

    Here a probability at or above the threshold predicts 1. Probabilities are first rounded down to
    the nearest threshold, so at most 101 rows per group are exploded across the 101 thresholds.
    """
    p = col("probability")
    nearest_pct = rint(p * 100)
    floored = when(p >= nearest_pct / 100, nearest_pct).otherwise(nearest_pct - 1) / 100
    true_pos = col("true_pos")
    return (
        count_labels_by_score(scored.withColumn("probability", floored), group_cols)
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*group_cols, "threshold_pct")
        .agg(*confusion_counts(p >= col("threshold_pct") / 100))
        .withColumn("precision_rate", try_divide(true_pos, true_pos + col("false_pos")))
        .withColumn("recall_rate", try_divide(true_pos, true_pos + col("false_neg")))
    )


def with_mean_ranks(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_rank``, each value's rank within its group, using the mean rank for ties.

    The columns must share a type and have no nulls. ``df`` is scanned repeatedly and should be
    materialized.
    """
    partition_cols = [*group_cols, "_column"]
    unpivoted = df.unpivot(list(group_cols), list(columns), "_column", "_value")
    value_counts = unpivoted.groupBy(*partition_cols, "_value").count()
    ranks = running_totals(
        value_counts, partition_cols, ["_value"], {"_last": col("count")}
    )
    mean_rank = col("_last") - (col("count") - 1) / 2
    ranked = df
    for name in columns:
        col_ranks = ranks.filter(col("_column") == name)
        col_ranks = col_ranks.select(
            *group_cols, col("_value").alias(name), mean_rank.alias(f"{name}_rank")
        )
        ranked = salted_join(ranked, col_ranks, [*group_cols, name], census=df)
    return ranked


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that is null, not an error, if either column is constant."""
    return try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
