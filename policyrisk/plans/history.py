"""Aggregates over a policy's full transaction history: event flags, cancellation and counts.

The facts are minimums, maximums or distinct counts, so duplicate rows do not affect them. Partial
aggregation before the shuffle keeps large fleet policies from causing skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    size,
    when,
)

from policyrisk import rules
from policyrisk.functions.values import flag
from policyrisk.plans.transactions import day_offsets, opens_term, standardize
from policyrisk.schema import EVENT_DATES, POLICY_ID

# The aggregate function for each fact, which also merges partial aggregates.
FACT_AGGREGATIONS = {
    "endorsement_after_start": "min",
    "loss_after_start": "min",
    "loss_before_end": "max",
    "first_loss_date": "min",
    "last_loss_date": "max",
    "cancelled_at_start": "max",
    "has_opening_row": "max",
    "first_start_date": "min",
}

# Each flag is set when its fact is at or below the threshold. The late-claim flag tests the largest
# gap to the end of the term, so a single earlier claim clears it.
FLAG_THRESHOLDS = {
    rules.EARLY_ENDORSEMENT: ("endorsement_after_start", rules.EARLY_ENDORSEMENT_DAYS),
    rules.EARLY_CLAIM: ("loss_after_start", rules.EARLY_CLAIM_DAYS),
    rules.LATE_CLAIM: ("loss_before_end", rules.LATE_CLAIM_DAYS),
}


def is_start_day_cancellation() -> Column:
    """Return whether a standardized row is a cancellation on the term's start date; never null."""
    return expr(
        "(transaction_type = 'cancel' AND policy_transaction_date = policy_start_date) IS TRUE"
    )


def compute_row_facts(raw: DataFrame, *keep_columns: str) -> DataFrame:
    """Compute row-level facts, with the standardized policy ID, term start date and ``keep_columns``."""
    loss_date = col("claim_date_of_loss")
    facts = day_offsets() | {
        "first_loss_date": loss_date,
        "last_loss_date": loss_date,
        "cancelled_at_start": is_start_day_cancellation(),
        "has_opening_row": coalesce(opens_term(), lit(False)),
        "first_start_date": when(opens_term(), col("policy_start_date")),
    }
    rows = standardize(
        raw,
        *dict.fromkeys([POLICY_ID, "transaction_type", *EVENT_DATES, *keep_columns]),
    )
    return rows.withColumns(facts).selectExpr(
        POLICY_ID, "policy_start_date", *FACT_AGGREGATIONS, *keep_columns
    )


def aggregate_facts(
    facts: DataFrame, *keys: str, more: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate facts by key, adding the flags and ``more`` aggregates. Facts can be re-aggregated."""
    agg_exprs = (
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in FACT_AGGREGATIONS.items()
    )
    flags = {
        name: flag(col(fact) <= threshold)
        for name, (fact, threshold) in FLAG_THRESHOLDS.items()
    }
    return facts.groupBy(*keys).agg(*agg_exprs, *more).withColumns(flags)


def compute_policy_facts(raw: DataFrame) -> DataFrame:
    """Return one row per policy with its facts and flags. Spark prunes unused aggregates."""
    return aggregate_facts(compute_row_facts(raw), POLICY_ID)


def get_reported_policies(raw: DataFrame) -> DataFrame:
    """Filter ``compute_policy_facts`` to the policies included in the prepared table."""
    return compute_policy_facts(raw).filter(
        "has_opening_row AND NOT cancelled_at_start"
    )


def summarize_policies(raw: DataFrame) -> DataFrame:
    """Compute each policy's flags, ``cancelled_at_start``, counts and ``n_rows`` in a single scan.

    ``min_endorse_count`` counts endorsement dates up to the first loss of a policy with an early
    claim, and ``max_endorse_count`` up to the last loss of one with only late claims. They are null
    for other policies, and for those that were never endorsed. ``has_garaging_address_2`` is 1 if any
    row has a second address line, else null. Spark prunes unused columns.
    """
    rows = raw.withColumn("has_second_line", isnotnull("garaging_address_2"))
    rows = compute_row_facts(
        rows, "effective_date_endorsement", "garaging_address", "has_second_line"
    )
    extra_aggs = [
        # The set is bounded by the number of distinct dates, regardless of the policy's row count.
        collect_set("effective_date_endorsement").alias("days"),
        F.max(when(col("has_second_line"), 1)).alias("has_garaging_address_2"),
        count_distinct("garaging_address").cast("int").alias("garaging_address_count"),
        count("*").alias("n_rows"),
    ]

    def count_endorsement_dates(cutoff_column: str, flag_name: str) -> Column:
        applies = (col(flag_name) == 1) & (size("days") > 0)
        return when(
            applies, size(F.filter("days", lambda day: day <= col(cutoff_column)))
        )

    return aggregate_facts(rows, POLICY_ID, more=extra_aggs).select(
        POLICY_ID,
        *rules.FLAGS,
        "cancelled_at_start",
        count_endorsement_dates("first_loss_date", rules.EARLY_CLAIM).alias(
            "min_endorse_count"
        ),
        count_endorsement_dates("last_loss_date", rules.LATE_CLAIM).alias(
            "max_endorse_count"
        ),
        "has_garaging_address_2",
        "garaging_address_count",
        "n_rows",
    )
