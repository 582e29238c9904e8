"""Portfolio queries for early-event rates, costs and cases to investigate."""

from pyspark.sql import DataFrame, SparkSession

from policyrisk.plans import investigations, portfolio, timing
from policyrisk.plans.preparation import build_policy_features
from policyrisk.sources.tables import read_transactions


def label_rates_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute early-claim and early-endorsement rates for each level of every categorical feature."""
    return portfolio.compute_rates_by_level(
        build_policy_features(read_transactions(spark, data_dir))
    )


def segment_risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate early events and premium by age band, city bucket and prior insurer, with all subtotals."""
    return portfolio.build_segment_cube(read_transactions(spark, data_dir))


def agency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agencies with unusually high early-claim, early-endorsement or start-day cancellation rates."""
    return portfolio.build_agency_scorecard(read_transactions(spark, data_dir))


def monthly_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute early-claim and early-endorsement rates by policy start month."""
    return portfolio.build_monthly_cohorts(read_transactions(spark, data_dir))


def day_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count policies per flag at thresholds of 0 to 60 days to validate the 7- and 14-day thresholds."""
    return timing.sweep_day_thresholds(read_transactions(spark, data_dir))


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after policy start the labels become reliable enough for training."""
    return timing.compute_label_maturity(read_transactions(spark, data_dir))


def first_claim_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the first-loss hazard rate by week of term to compare early and later claim risk."""
    return timing.compute_first_claim_hazard(read_transactions(spark, data_dir))


def early_claim_cost_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare early-claim cost with total losses and written premium per territory."""
    return portfolio.compute_early_claim_cost(read_transactions(spark, data_dir))


def approx_volume_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate policy counts per territory and agency to monitor tiers cheaply between full runs."""
    return portfolio.estimate_volume_shares(read_transactions(spark, data_dir))


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate opening premium quantiles per territory, with and without an early claim."""
    return portfolio.estimate_premium_quantiles(read_transactions(spark, data_dir))


def term_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event flags per term to compare renewals with first terms and find repeat cases."""
    return investigations.compute_term_flags(read_transactions(spark, data_dir))


def last_endorsement_before_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each loss, find the policy's latest prior endorsement and count the endorsements to date."""
    return investigations.find_last_endorsement_before_loss(
        read_transactions(spark, data_dir)
    )


def cover_raised_before_early_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms in which a coverage increase preceded an early loss."""
    return investigations.find_coverage_increases_before_early_claim(
        read_transactions(spark, data_dir)
    )


def endorsement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the policy changes made by each endorsement to explain the early-endorsement label."""
    return investigations.find_endorsement_changes(read_transactions(spark, data_dir))


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early claims per connected component of policies sharing addresses to find possible fraud rings."""
    return investigations.group_by_shared_address(read_transactions(spark, data_dir))
