"""Event timing and reporting lag analyses that support the labels' day thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    product,
    sequence,
    try_divide,
    when,
)

from policyrisk import rules
from policyrisk.plans.history import FLAG_THRESHOLDS, compute_policy_facts
from policyrisk.plans.transactions import day_offsets, opens_term, standardize
from policyrisk.schema import EVENT_DATES, POLICY_ID

SWEPT_FLAGS = {
    "early_endorsement": "endorsement_after_start",
    "early_claim": "loss_after_start",
    "late_claim": "loss_before_end",
}
WAIT_DAYS = (7, 14, 21, 30, 45, 60, 90, 180, 365)


def sweep_day_thresholds(raw: DataFrame, max_threshold: int = 60) -> DataFrame:
    """Count the flagged policies per flag at every day threshold from 0 to ``max_threshold``."""
    overflow_bucket = max_threshold + 1
    offsets = compute_policy_facts(raw).selectExpr(
        *(f"{offset} AS {flag}" for flag, offset in SWEPT_FLAGS.items())
    )
    min_threshold = expr(f"greatest(least(gap, {overflow_bucket}), 0) AS day_limit")
    counts = (
        offsets.unpivot([], None, "flag_name", "gap")
        .groupBy("flag_name", min_threshold)
        .count()
    )
    thresholds = raw.sparkSession.range(overflow_bucket + 1, numPartitions=1).select(
        explode(lit(list(SWEPT_FLAGS))).alias("flag_name"), expr("int(id) AS day_limit")
    )
    flag_window = Window.partitionBy("flag_name")
    flagged_count = F.sum("count").over(flag_window.orderBy("day_limit"))
    return (
        thresholds.join(counts, ["flag_name", "day_limit"], "left")
        .fillna(0)
        .select(
            "flag_name",
            "day_limit",
            flagged_count.alias("flagged"),
            try_divide(flagged_count, F.sum("count").over(flag_window)).alias(
                "flagged_share"
            ),
        )
        .filter(col("day_limit") < overflow_bucket)
    )


def compute_label_maturity(
    raw: DataFrame, waits: Sequence[int] = WAIT_DAYS
) -> DataFrame:
    """Count the flagged policies known per label and waiting period, in days from the term start.

    A label is known once the first row that sets it has been booked. Policies younger than the period
    after which nearly all labels are known could enter training as false negatives.

    Only terms observed for the longest waiting period are included. More recent terms are still
    missing their late-arriving bookings, so they would understate the reporting lag.
    """
    transactions = standardize(raw, POLICY_ID, *EVENT_DATES)
    last_booking_date = transactions.agg(F.max("policy_transaction_date")).scalar()
    days_to_booking = datediff("policy_transaction_date", "policy_start_date")
    labels = [model.label for model in rules.MODELS]
    offsets = day_offsets()
    triggered_flags = (
        when(offsets[FLAG_THRESHOLDS[name][0]] <= FLAG_THRESHOLDS[name][1], name)
        for name in labels
    )
    delay_counts = (
        transactions.filter(
            datediff(last_booking_date, "policy_start_date") >= max(waits)
        )
        .withColumn("flag_name", explode(array_compact(array(*triggered_flags))))
        .groupBy(POLICY_ID, "flag_name")
        .agg(F.min(days_to_booking).alias("delay"))
        .groupBy("flag_name", "delay")
        .count()
    )
    known_count = F.sum(
        when(col("delay") <= col("wait_days"), col("count")).otherwise(0)
    )
    return (
        delay_counts.withColumn("wait_days", explode(lit(list(waits))))
        .groupBy("flag_name", "wait_days")
        .agg(F.sum("count").alias("flagged"), known_count.alias("known"))
        .withColumn("known_share", col("known") / col("flagged"))
    )


def compute_first_claim_hazard(raw: DataFrame) -> DataFrame:
    """Build a weekly life table of each term's time to first loss, for new business and for renewals.

    A term is at risk from its start until its first loss, or until censored by its end, cancellation
    or the last booking date in the data. ``hazard`` is the share of at-risk terms with their first
    loss in that week, and ``claim_free`` is the Kaplan-Meier survival estimate at the end of the week.
    The result has a row for every week up to the last one with a term at risk.
    """
    transactions = standardize(
        raw.filter(isnotnull(POLICY_ID)), POLICY_ID, "transaction_type", *EVENT_DATES
    )
    start_date, booking_date, loss_date = map(
        col, ("policy_start_date", "policy_transaction_date", "claim_date_of_loss")
    )
    terms = transactions.groupBy(POLICY_ID, start_date).agg(
        F.min(when(opens_term(), col("transaction_type"))).alias("term_type"),
        F.min(when(opens_term(), col("policy_end_date"))).alias("ended"),
        F.min(when(col("transaction_type") == "cancel", booking_date)).alias(
            "cancelled"
        ),
        F.min(when(loss_date >= start_date, loss_date)).alias("first_loss"),
    )
    exit_date = least(
        "first_loss",
        "ended",
        "cancelled",
        transactions.agg(F.max(booking_date)).scalar(),
    )
    weekly_exits = (
        terms.withColumn("left", exit_date)
        .filter("term_type IS NOT NULL AND left >= policy_start_date")
        .groupBy(
            "term_type",
            expr("int(datediff(left, policy_start_date) DIV 7) + 1 AS last_week"),
        )
        .agg(
            count("*").alias("leaving"),
            count_if(expr("left = first_loss")).alias("claims"),
        )
    )
    term_type_window = Window.partitionBy("term_type")
    # The at-risk count is constant between exits, so each exit week closes one interval.
    risk_intervals = weekly_exits.select(
        "term_type",
        (
            lag("last_week", default=0).over(term_type_window.orderBy("last_week")) + 1
        ).alias("first_week"),
        "last_week",
        F.sum("leaving")
        .over(term_type_window.orderBy(desc("last_week")))
        .alias("at_risk"),
        "claims",
    )
    return (
        risk_intervals.withColumn(
            "week_no", explode(sequence("first_week", "last_week"))
        )
        .selectExpr(
            "term_type",
            "week_no",
            "at_risk",
            "IF(week_no = last_week, claims, 0) AS first_claims",
        )
        .withColumn("hazard", col("first_claims") / col("at_risk"))
        .withColumn(
            "claim_free",
            product(1 - col("hazard")).over(term_type_window.orderBy("week_no")),
        )
    )
