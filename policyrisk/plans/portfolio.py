"""Early-event rates and costs by category level, segment, agency, month and territory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    when,
)

from policyrisk import rules
from policyrisk.operators.joins import merge_join
from policyrisk.operators.profiling import unpivot_columns
from policyrisk.operators.tiers import with_tier
from policyrisk.plans import history
from policyrisk.plans.preparation import aggregate_by_policy, join_policies
from policyrisk.plans.transactions import (
    clean,
    day_offsets,
    opens_term,
    standardize,
    with_segments,
    with_term_values,
)
from policyrisk.schema import POLICY_ID, conform_to_schema
from policyrisk.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%; small counts are nearly exact.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _event_counts() -> list[Column]:
    return [
        count("*").alias("policies"),
        F.sum(rules.EARLY_CLAIM).alias("early_claims"),
        F.sum(rules.EARLY_ENDORSEMENT).alias("early_endorsements"),
    ]


def _claim_rate() -> Column:
    return F.sum("early_claims") / F.sum("policies")


def compute_rates_by_level(policies: DataFrame) -> DataFrame:
    """Compute early-event rates per level, including null, of each categorical in ``build_policy_features``."""
    unpivoted = unpivot_columns(
        policies,
        rules.CATEGORICAL_COLUMNS,
        keep=[rules.EARLY_CLAIM, rules.EARLY_ENDORSEMENT],
    )
    level_counts = materialize(
        unpivoted.groupBy("column_name", "value").agg(*_event_counts())
    )
    claim_rate = col("early_claims") / col("policies")
    return level_counts.select(
        "column_name",
        col("value").alias("level_value"),
        "policies",
        claim_rate.alias("early_claim_rate"),
        (col("early_endorsements") / col("policies")).alias("early_endorsement_rate"),
        try_divide(claim_rate, level_counts.agg(_claim_rate()).scalar()).alias(
            "claim_lift"
        ),
    )


def build_segment_cube(raw: DataFrame) -> DataFrame:
    """Aggregate early events and mean premium by age, city and prior insurer; 'all' marks a subtotal."""
    dimensions = ["age_bucket", "garaging_city_bucket", "prior_insurance_group"]
    opening_rows = with_term_values(
        with_segments(standardize(raw).filter(opens_term()))
    )
    earliest_values = aggregate_by_policy(
        opening_rows.select(
            POLICY_ID, "policy_transaction_date", "written_premium_amt", *dimensions
        )
    )
    policies = merge_join(
        earliest_values, history.get_reported_policies(raw), POLICY_ID
    )
    count_columns = ["policies", "early_claims", "early_endorsements", "both_early"]
    # The cube expands each input row eight times, so pre-aggregate to the finest grain first.
    segment_totals = policies.groupBy(*dimensions).agg(
        *_event_counts(),
        F.sum(col(rules.EARLY_CLAIM) * col(rules.EARLY_ENDORSEMENT)).alias(
            "both_early"
        ),
        F.sum("written_premium_amt").alias("premium"),
        count("written_premium_amt").alias("priced"),
    )
    cube = segment_totals.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in count_columns),
        _claim_rate().alias("early_claim_rate"),
        try_divide(F.sum("premium"), F.sum("priced")).alias("mean_premium"),
    )
    return cube.fillna("all", dimensions)


def build_agency_scorecard(raw: DataFrame) -> DataFrame:
    """Count early events and start-day cancellations per agency.

    ``claim_z`` is the z-score of the agency's early-claim count against the count expected at the
    overall rate. A policy counts towards every agency that appears on any of its rows.
    """
    outcome_columns = [rules.EARLY_CLAIM, rules.EARLY_ENDORSEMENT, "cancelled_at_start"]
    policies = materialize(
        history.compute_policy_facts(raw).select(POLICY_ID, *outcome_columns)
    )
    policy_agencies = standardize(raw, POLICY_ID, "agency_code").dropna().distinct()
    agency_counts = materialize(
        merge_join(policy_agencies, policies, POLICY_ID)
        .groupBy("agency_code")
        .agg(
            *_event_counts(), count_if("cancelled_at_start").alias("start_day_cancels")
        )
    )
    return (
        with_tier(agency_counts, "policies", "agency_code_group")
        .withColumn("p", policies.agg(avg(rules.EARLY_CLAIM)).scalar())
        .selectExpr(
            "agency_code",
            "agency_code_group",
            "policies",
            "start_day_cancels",
            "early_claims",
            "early_endorsements",
            "try_divide(early_claims - policies * p, sqrt(policies * p * (1 - p))) AS claim_z",
        )
    )


def build_monthly_cohorts(raw: DataFrame) -> DataFrame:
    """Count early events by each policy's first start month, with a rolling three-month claim rate."""
    monthly_counts = (
        history.get_reported_policies(raw)
        .filter("first_start_date IS NOT NULL")
        .groupBy(trunc("first_start_date", "month").alias("month"))
        .agg(*_event_counts())
    )

    def sum_cohort_month(name: str) -> Column:
        return F.sum(when(col("lag") == 0, col(name)))

    return (
        monthly_counts.withColumn("lag", explode(lit([0, 1, 2])))
        .groupBy(add_months("month", "lag").alias("start_month"))
        .agg(
            *(
                sum_cohort_month(name).alias(name)
                for name in ("policies", "early_claims", "early_endorsements")
            ),
            (sum_cohort_month("early_claims") / sum_cohort_month("policies")).alias(
                "early_claim_rate"
            ),
            _claim_rate().alias("claim_rate_3m"),
        )
        .filter("policies IS NOT NULL")
    )


def compute_early_claim_cost(raw: DataFrame) -> DataFrame:
    """Sum written premium, total losses and early-claim losses per territory.

    Rows are deduplicated after cleaning so that a resent claim is not double-counted.
    """
    is_loss = isnotnull("claim_date_of_loss")
    is_early = day_offsets()["loss_after_start"] <= rules.EARLY_CLAIM_DAYS
    incurred_loss = col("incurred_loss_dcc_total")
    transactions = with_term_values(
        standardize(conform_to_schema(raw)).filter(opens_term() | is_loss).distinct()
    )
    amounts = transactions.groupBy(POLICY_ID, "territory_code").agg(
        F.sum(when(~is_loss, col("written_premium_amt"))).alias("premium"),
        F.sum(when(is_loss, incurred_loss)).alias("incurred"),
        F.sum(when(is_early, incurred_loss)).alias("early_incurred"),
    )
    amounts = merge_join(
        amounts, history.compute_policy_facts(raw), POLICY_ID
    ).selectExpr(
        "territory_code",
        "IF(cancelled_at_start, 0, premium) AS premium",
        "incurred",
        "early_incurred",
    )
    totals = (
        coalesce(F.sum(name), lit(0.0)).alias(name) for name in amounts.columns[1:]
    )
    return (
        amounts.unionByName(
            standardize(raw, "territory_code"), allowMissingColumns=True
        )
        .groupBy("territory_code")
        .agg(*totals)
        .withColumn(
            "early_loss_ratio", expr("IF(premium > 0, early_incurred / premium, NULL)")
        )
    )


def estimate_volume_shares(raw: DataFrame) -> DataFrame:
    """Estimate distinct policy counts and shares per territory and agency. Only HLL sketches are shuffled."""
    transactions = standardize(
        raw, POLICY_ID, "territory_code AS territory", "agency_code AS agency"
    )
    approx_count = hll_sketch_estimate(hll_sketch_agg(POLICY_ID, SKETCH_BITS))
    return (
        unpivot_columns(transactions, ["territory", "agency"], keep=[POLICY_ID])
        .filter("value IS NOT NULL")
        .groupBy(col("column_name").alias("code_kind"), col("value").alias("code"))
        .agg(approx_count.alias("approx_policies"))
        .withColumn("approx_total", transactions.agg(approx_count).scalar())
        .withColumn("approx_share", col("approx_policies") / col("approx_total"))
    )


def estimate_premium_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate quantiles of opening premiums by territory and early-claim label."""
    premiums = with_term_values(clean(raw).filter(opens_term()))
    premiums = premiums.select(
        POLICY_ID, "territory_code", "written_premium_amt"
    ).dropna()
    labels = history.get_reported_policies(raw).select(POLICY_ID, rules.EARLY_CLAIM)
    quantiles = percentile_approx(
        "written_premium_amt", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_policies(premiums, labels, raw)
        .groupBy("territory_code", rules.EARLY_CLAIM)
        .agg(
            count("*").alias("n_values"),
            *(quantiles[i].alias(q) for i, q in enumerate(QUANTILES)),
        )
    )
