"""Queries that transform raw transactions into feature matrices."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from policyrisk import rules
from policyrisk.plans import history, matrices, preparation, tiers, transactions
from policyrisk.schema import OPTIONAL_COLUMNS, POLICY_ID
from policyrisk.session import run_concurrently
from policyrisk.sources.scratch import new_scratch_path
from policyrisk.sources.store import Store
from policyrisk.sources.tables import read_transactions

# Included in the stored prepared table and the report, but dropped from query results.
DETAIL_COLUMNS = (
    *OPTIONAL_COLUMNS,
    "policy_drivers",
    "policy_drivers_excluded",
    "policy_drivers_unlicensed",
    "policy_drivers_minor",
    "flag_excluded_driver",
    "flag_unlicensed",
    "flag_minor",
    "policy_vehicles",
)
YEAR_ENDS = (date(2022, 12, 31), date(2023, 12, 31), date(2024, 12, 31))


def clean_transactions(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Drop exact duplicates, fill numeric nulls, lowercase strings, parse dates and relabel claims.

    Logs the number of invalid dates. In ``strict`` mode, any invalid date raises an error.
    """
    raw_df = read_transactions(spark, data_dir)
    transactions.report_invalid_dates(raw_df)
    return transactions.clean(raw_df, strict)


def enrich_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all cleaned transactions with policy-level flags and row-level tiers and buckets."""
    enriched_df = preparation.enrich(read_transactions(spark, data_dir))
    return _publish("enriched", enriched_df, output).drop(*OPTIONAL_COLUMNS)


def opening_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write term-opening rows, excluding zero-length terms and policies cancelled on their start date."""
    openings_df = preparation.get_opening_rows(read_transactions(spark, data_dir))
    return _publish("openings", openings_df, output).drop(*OPTIONAL_COLUMNS)


def prepare_policies(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the prepared table: opening rows with labels, tiers, buckets, counts and premium."""
    raw_df = read_transactions(spark, data_dir)
    prepared_df, _ = run_concurrently(
        spark,
        lambda: _publish("prepared", preparation.prepare(raw_df), output),
        lambda: transactions.report_invalid_dates(raw_df),
    )
    return prepared_df.drop(*DETAIL_COLUMNS)


def prepare_policies_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    days: date | Sequence[date] = YEAR_ENDS,
    output: str | None = None,
) -> DataFrame:
    """Write a snapshot of the prepared table for each as-of date to avoid look-ahead bias in backtests."""
    raw_df = read_transactions(spark, data_dir)
    with Store(spark, output or new_scratch_path(spark, "prepared")).load() as load:

        def write_snapshot(as_of: date) -> DataFrame:
            prepared_df = load.replace(
                f"prepared_as_of_{as_of}", preparation.prepare_as_of(raw_df, as_of)
            )
            return prepared_df.select(lit(as_of).alias("as_of"), "*")

        as_of_dates = [days] if isinstance(days, date) else sorted(set(days))
        snapshots = run_concurrently(
            spark, *(partial(write_snapshot, as_of) for as_of in as_of_dates)
        )
    return reduce(DataFrame.union, snapshots).drop(*DETAIL_COLUMNS)


def sorted_policy_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all cleaned transactions sorted by policy and booking date, with per-policy sequence numbers."""
    sorted_df = transactions.sorted_history(read_transactions(spark, data_dir))
    published_df = _publish("sorted_history", sorted_df, output)
    return published_df.select(
        POLICY_ID, "seq_no", "policy_transaction_date", "transaction_type"
    )


def event_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day offsets of endorsements and losses relative to their term, plus loss booking lag."""
    return transactions.compute_event_day_offsets(read_transactions(spark, data_dir))


def driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each policy's ages, prior insurers and cities to the models' fixed buckets."""
    return transactions.get_driver_segments(read_transactions(spark, data_dir))


def policy_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag policies with an endorsement in the first 7 days, a claim in the first 14, or claims only in the last 14."""
    return history.compute_policy_facts(read_transactions(spark, data_dir)).select(
        POLICY_ID, *rules.FLAGS
    )


def claim_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each policy's addresses and its endorsement dates up to the first and last loss."""
    summary_df = history.summarize_policies(read_transactions(spark, data_dir))
    return summary_df.select(POLICY_ID, *rules.HISTORY_COUNTS)


def territory_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank territories into five tiers by their share of all policies."""
    return tiers.build_tier_table(read_transactions(spark, data_dir), "territory_code")


def agency_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agencies into five tiers by their share of all policies."""
    return tiers.build_tier_table(read_transactions(spark, data_dir), "agency_code")


def policy_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unencoded row per policy with the first non-null value of each model column."""
    return preparation.build_policy_features(read_transactions(spark, data_dir))


def claims_matrix(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the early-claim model's wide one-hot matrix and return it with indicator lists."""
    store = Store(spark, output or new_scratch_path(spark, "matrix"))
    return matrices.CLAIMS_MATRIX.publish(policy_first_values(spark, data_dir), store)


def endorsement_matrix(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the early-endorsement model's wide one-hot matrix and return it with indicator lists."""
    store = Store(spark, output or new_scratch_path(spark, "matrix"))
    return matrices.ENDORSEMENT_MATRIX.publish(
        policy_first_values(spark, data_dir), store
    )


def category_levels(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the one-hot vocabulary so that new data can be encoded into the same columns."""
    return _publish(
        "vocabulary",
        matrices.build_vocabulary(policy_first_values(spark, data_dir)),
        output,
    )


def _publish(table: str, df: DataFrame, output: str | None) -> DataFrame:
    spark = df.sparkSession
    return Store(spark, output or new_scratch_path(spark, table)).publish(table, df)
