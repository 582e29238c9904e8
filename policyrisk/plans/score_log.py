"""Score log analysis: latest scores, thresholded predictions and model evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    struct,
    try_divide,
    when,
)

from policyrisk import rules
from policyrisk.functions.values import threshold_flag
from policyrisk.operators import metrics
from policyrisk.operators.isotonic import isotonic_rates
from policyrisk.operators.joins import Lookup, merge_join
from policyrisk.operators.ranking import number_rows, top_rows
from policyrisk.plans import history
from policyrisk.plans.transactions import opens_term, standardize
from policyrisk.schema import EVENT_DATES, POLICY_ID
from policyrisk.sources.scratch import materialize

VERSION_KEY = ["model_name", "model_version"]

# Sort key for recency: the latest score has the greatest values, compared in this order.
RECENCY_COLUMNS = ("scored_at", "score_id")


def apply_decision_threshold(log: DataFrame, threshold: float) -> DataFrame:
    """Deduplicate logged scores and add ``prediction``, which is 1 at or above the probability threshold."""
    scores = log.select("score_id", POLICY_ID, "model_name", "probability").distinct()
    return scores.withColumn(
        "prediction", threshold_flag(col("probability"), threshold)
    )


def get_latest_scores(log: DataFrame, per_version: bool = False) -> DataFrame:
    """Return each policy's latest valid score per model, or per model version.

    A valid score has a non-null policy ID and a probability in [0, 1].
    """
    group_keys = [POLICY_ID, *VERSION_KEY] if per_version else [POLICY_ID, "model_name"]
    value_columns = [
        name
        for name in (*RECENCY_COLUMNS, "model_version", "probability")
        if name not in group_keys
    ]
    valid_scores = log.filter(isnotnull(POLICY_ID) & col("probability").between(0, 1))
    return (
        valid_scores.groupBy(*group_keys)
        .agg(F.max(struct(*value_columns)).alias("last"))
        .select(*group_keys, "last.*")
    )


def labelled_scores(log: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the latest scores per model version with each policy's ground-truth ``label``."""
    model_names = [model.name for model in rules.MODELS]
    scores = get_latest_scores(
        log.filter(col("model_name").isin(model_names)), per_version=True
    )
    label = coalesce(
        *(when(col("model_name") == m.name, col(m.label)) for m in rules.MODELS)
    )
    scores = merge_join(scores, history.compute_policy_facts(raw), POLICY_ID)
    return scores.select(*VERSION_KEY, POLICY_ID, "probability", label.alias("label"))


def compute_quality_metrics(scores: DataFrame) -> DataFrame:
    """Compute accuracy, AUC, Brier score and log loss per version from ``labelled_scores`` output."""
    version_metrics = metrics.classifier_metrics(
        scores, VERSION_KEY, rules.DECISION_THRESHOLD
    )
    return version_metrics.withColumnRenamed("n", "policies").select(
        *VERSION_KEY, "policies", "positives", "accuracy", "auc", "brier", "log_loss"
    )


def gains(scores: DataFrame) -> DataFrame:
    """Build a cumulative gains table per version from ``labelled_scores`` output, top score decile first."""
    scores = materialize(scores)
    version_counts = Lookup(
        scores.groupBy(*VERSION_KEY).agg(count("*").alias("n")), VERSION_KEY
    )
    ranked = number_rows(scores, VERSION_KEY, [desc("probability"), POLICY_ID], "rank")
    deciles = (
        version_counts.attach(ranked)
        .groupBy(*VERSION_KEY, expr("int((10 * rank + n - 1) DIV n) AS decile"))
        .agg(
            count("*").alias("policies"),
            F.sum("label").alias("positives"),
            avg("probability").alias("mean_probability"),
            avg("label").alias("observed_rate"),
        )
    )
    version_window = Window.partitionBy(*VERSION_KEY)
    cumulative_positives = F.sum("positives").over(version_window.orderBy("decile"))
    return deciles.withColumn(
        "captured_share",
        try_divide(cumulative_positives, F.sum("positives").over(version_window)),
    )


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit an isotonic calibration from each version's probabilities to the observed event rates."""
    label_counts = metrics.count_labels_by_score(scores, VERSION_KEY).selectExpr(
        *VERSION_KEY, "probability", "positives + negatives AS policies", "positives"
    )
    return isotonic_rates(
        label_counts, VERSION_KEY, "probability", "policies", "positives", "calibrated"
    )


def compare_model_versions(log: DataFrame) -> DataFrame:
    """Compare each pair of versions of a model on the policies that both have scored.

    A policy has one latest score per version, so join fan-out is bounded by the number of versions.
    """
    scores = get_latest_scores(log, per_version=True)
    old_scores, new_scores = (
        scores.selectExpr(
            POLICY_ID,
            "model_name",
            f"model_version AS {side}_version",
            f"probability {side}",
        )
        for side in ("old", "new")
    )
    group_keys = ["model_name", "old_version", "new_version"]
    paired_scores = merge_join(
        old_scores, new_scores, [POLICY_ID, "model_name"]
    ).filter("old_version < new_version")
    ranked = metrics.with_mean_ranks(
        materialize(paired_scores.drop(POLICY_ID)), group_keys, ["old", "new"]
    )
    was_flagged, is_flagged = (
        col(side) > rules.DECISION_THRESHOLD for side in ("old", "new")
    )
    return ranked.groupBy(*group_keys).agg(
        count("*").alias("policies"),
        count_if(is_flagged & ~was_flagged).alias("newly_flagged"),
        count_if(was_flagged & ~is_flagged).alias("no_longer_flagged"),
        avg(F.abs(col("new") - col("old"))).alias("mean_abs_change"),
        metrics.correlation("old_rank", "new_rank").alias("rank_correlation"),
    )


def build_review_queue(log: DataFrame, raw: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` policies opened by each agency, ranked by latest early-claim score."""
    scores = get_latest_scores(log.filter(col("model_name") == rules.CLAIM_MODEL.name))
    scores = scores.select(POLICY_ID, col("probability").alias("claim_probability"))
    transactions = standardize(
        raw, POLICY_ID, "agency_code", "transaction_type", *EVENT_DATES
    )
    policy_agencies = (
        transactions.filter(opens_term())
        .select(POLICY_ID, "agency_code")
        .dropna()
        .distinct()
    )
    candidates = merge_join(
        merge_join(policy_agencies, history.get_reported_policies(raw), POLICY_ID),
        scores,
        POLICY_ID,
    )
    order_by = [desc("claim_probability"), POLICY_ID]
    return top_rows(candidates, ["agency_code"], order_by, top_n, "queue_no").select(
        "agency_code",
        "queue_no",
        POLICY_ID,
        "claim_probability",
        rules.EARLY_ENDORSEMENT,
    )
