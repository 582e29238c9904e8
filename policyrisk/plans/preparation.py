"""Transform raw transactions into the prepared table and per-policy model features.

Full rows are shuffled for the join to the policy summary, and potential duplicates are also shuffled
for deduplication. ``prepare`` scans full rows only once, so it shuffles every retained row twice.
Row-level filters are pushed down to the scan, so only retained rows are shuffled. The summary, which
also identifies skewed policy keys, and the tiers come from separate column-pruned scans of all rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from policyrisk import rules
from policyrisk.functions.parsing import parse_date
from policyrisk.operators.encoding import get_earliest_values
from policyrisk.operators.joins import merge_join, salted_join
from policyrisk.plans import history
from policyrisk.plans.tiers import Tiers
from policyrisk.plans.transactions import (
    clean,
    day_offsets,
    opens_term,
    standardize,
    with_segments,
    with_term_values,
)
from policyrisk.schema import (
    POLICY_ID,
    REQUIRED_COLUMNS,
    TRANSACTION_COLUMNS,
    conform_to_schema,
    require_columns,
)
from policyrisk.session import estimate_sort_partitions
from policyrisk.sources.scratch import materialize

ENRICHED_COLUMNS = (
    *TRANSACTION_COLUMNS,
    "diff_effective_date_policy_start",
    *rules.FLAGS,
    "territory_group",
    "age_bucket",
    "prior_insurance_group",
    "agency_code_group",
    "garaging_city_bucket",
    "has_garaging_address_2",
)
PREPARED_COLUMNS = (
    *ENRICHED_COLUMNS,
    *rules.HISTORY_COUNTS,
    "written_premium_amt",
    "policy_start_dow",
    "policy_start_month",
)


def join_policies(
    df: DataFrame, policies: DataFrame, raw: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows derived from ``raw`` to a table with one row per policy, salting skewed keys."""
    return salted_join(
        df, policies, [POLICY_ID], how, census=standardize(raw, POLICY_ID)
    )


def drop_start_day_cancels(df: DataFrame, raw: DataFrame) -> DataFrame:
    """Remove from ``df`` every policy with a start-day cancellation in ``raw``."""
    cancelled_ids = (
        history.compute_row_facts(raw)
        .filter("cancelled_at_start")
        .select(POLICY_ID)
        .distinct()
    )
    return join_policies(df, cancelled_ids, raw, "left_anti")


def get_opening_rows(raw: DataFrame) -> DataFrame:
    """Return cleaned term-opening rows with premium and calendar columns, excluding policies cancelled at start."""
    return with_term_values(
        drop_start_day_cancels(clean(raw).filter(opens_term()), raw)
    )


def enrich(raw: DataFrame, tiers: Tiers | None = None) -> DataFrame:
    """Return all cleaned rows with policy-level flags and row-level tiers and buckets."""
    summary = history.summarize_policies(raw).select(
        POLICY_ID, *rules.FLAGS, "has_garaging_address_2", "n_rows"
    )
    joined = _join_summary(clean(raw), summary)
    return with_row_features(joined, tiers or Tiers.learn(raw)).selectExpr(
        *ENRICHED_COLUMNS
    )


def prepare(raw: DataFrame, tiers: Tiers | None = None) -> DataFrame:
    """Build the prepared table: opening rows with labels, tiers, buckets, history counts and premium.

    Tiers are fitted on ``raw`` unless precomputed ``tiers`` are provided.
    """
    cleaned = clean(raw, one_scan=True)
    return _prepare(cleaned, raw, tiers or Tiers.learn(raw)).selectExpr(
        *PREPARED_COLUMNS
    )


def prepare_as_of(raw: DataFrame, as_of_date: date) -> DataFrame:
    """Build a point-in-time snapshot of the prepared table, including its tiers."""
    return prepare(filter_booked_as_of(raw, as_of_date))


def filter_booked_as_of(raw: DataFrame, as_of_date: date) -> DataFrame:
    """Keep rows booked on or before ``as_of_date``. Rows without a valid booking date are dropped."""
    return raw.filter(parse_date("policy_transaction_date") <= as_of_date)


def prepare_distinct(raw: DataFrame, tiers: Tiers) -> DataFrame:
    """Build the prepared table from rows known to have no exact duplicates, which saves a shuffle."""
    return _prepare(standardize(conform_to_schema(raw)), raw, tiers).selectExpr(
        *PREPARED_COLUMNS
    )


def prepare_and_join(raw: DataFrame, policies: DataFrame) -> DataFrame:
    """Build the prepared table and left-join a table with one row per policy, without an extra shuffle."""
    opening_candidates = conform_to_schema(raw).filter(
        lower("transaction_type").isin(*rules.OPENING_TYPES)
    )
    prepared = _prepare(clean(opening_candidates), raw, Tiers.learn(raw), policies)
    return prepared.selectExpr(*PREPARED_COLUMNS, *policies.drop(POLICY_ID).columns)


def _prepare(
    cleaned: DataFrame,
    raw: DataFrame,
    tiers: Tiers,
    policy_attributes: DataFrame | None = None,
) -> DataFrame:
    summary = history.summarize_policies(raw)
    if policy_attributes is not None:
        summary = merge_join(summary, policy_attributes, POLICY_ID, "left")
    joined = _join_summary(
        cleaned.filter(opens_term()), summary.filter("NOT cancelled_at_start")
    )
    return with_row_features(joined, tiers)


def _join_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    summary = materialize(summary)
    n_tasks = estimate_sort_partitions(
        df.sparkSession, summary.agg(F.sum("n_rows")).first()[0] or 0
    )
    return salted_join(
        df,
        summary.drop("n_rows"),
        [POLICY_ID],
        census=summary,
        census_rows=col("n_rows"),
        min_tasks=n_tasks,
    )


def with_row_features(df: DataFrame, tiers: Tiers) -> DataFrame:
    """Add the prepared table's row-level features to cleaned rows."""
    endorsement_offset = day_offsets()["endorsement_after_start"]
    df = with_term_values(with_segments(tiers.attach(df)))
    return df.withColumn("diff_effective_date_policy_start", endorsement_offset)


def aggregate_by_policy(prepared: DataFrame) -> DataFrame:
    """Return one row per policy with the earliest non-null value of each available model column."""
    available_columns = set(prepared.columns)
    model_columns = [name for name in rules.MODEL_COLUMNS if name in available_columns]
    return get_earliest_values(
        prepared, POLICY_ID, "policy_transaction_date", model_columns
    )


def build_policy_features(raw: DataFrame, tiers: Tiers | None = None) -> DataFrame:
    """Compute the equivalent of ``aggregate_by_policy(prepare(raw, tiers))`` without shuffling full rows.

    Duplicates cannot change the earliest value, and the summary is joined after aggregation.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    opening_rows = standardize(raw, *REQUIRED_COLUMNS).filter(opens_term())
    earliest_values = aggregate_by_policy(
        with_row_features(opening_rows, tiers or Tiers.learn(raw))
    )
    summary = history.summarize_policies(raw).filter("NOT cancelled_at_start")
    return merge_join(earliest_values, summary, POLICY_ID).selectExpr(
        POLICY_ID, *rules.MODEL_COLUMNS
    )
