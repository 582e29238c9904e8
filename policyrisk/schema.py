"""Schemas for the policy system's transaction extract and feed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

POLICY_ID = "policy_id"

TRANSACTION_TYPES = {
    "policy_id": "bigint",
    "transaction_type": "string",
    "policy_transaction_date": "string",
    "policy_start_date": "string",
    "policy_end_date": "string",
    "effective_date_endorsement": "string",
    "claim_date_of_loss": "string",
    "original_inception_date": "string",
    "term_inception_date": "string",
    "expiration_date": "string",
    "effective_date_new_business": "string",
    "effective_date_renewal": "string",
    "effective_date_cancel": "string",
    "territory_code": "int",
    "agency_code": "string",
    "driver_one_age": "int",
    "prior_insurance_company": "string",
    "garaging_city": "string",
    "garaging_address": "string",
    "garaging_address_2": "string",
    "written_premium_total": "double",
    "written_premium_incr": "double",
    "policy_coverages_desc": "string",
    "rating_program": "string",
    "term": "int",
    "term_length": "int",
    "prior_insurance_limits": "string",
    "payplan_description": "string",
    "agency_type": "string",
    "commission_type": "string",
    "signing_method": "string",
    "driver_one_gender": "string",
    "driver_one_marital_status": "string",
    "non_renewal_reason": "string",
    "policy_coverages_count": "int",
    "flag_transfer_discount": "int",
    "is_renewal": "int",
    "was_reinstated": "int",
    "flagged_for_non_renewal": "int",
    "payplan_autopay_required": "int",
    "autopay_enrolled": "int",
    "policy_drivers": "int",
    "policy_drivers_excluded": "int",
    "policy_drivers_unlicensed": "int",
    "policy_drivers_minor": "int",
    "flag_excluded_driver": "int",
    "flag_unlicensed": "int",
    "flag_minor": "int",
    "policy_vehicles": "int",
    "usage_index_min": "double",
    "usage_index_max": "double",
    "usage_index_avg": "double",
    "incurred_loss_dcc_total": "double",
    "claim_coverage": "string",
    "claim_status": "string",
    "claim_with_payment": "int",
    "feature_status": "string",
    "feature_with_payment": "int",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)

# Dates arrive as month/day/year strings.
EVENT_DATES = (
    "policy_transaction_date",
    "policy_start_date",
    "policy_end_date",
    "effective_date_endorsement",
    "claim_date_of_loss",
)
OPTIONAL_DATES = (
    "original_inception_date",
    "term_inception_date",
    "expiration_date",
    "effective_date_new_business",
    "effective_date_renewal",
    "effective_date_cancel",
)
DATE_COLUMNS = EVENT_DATES + OPTIONAL_DATES

OPTIONAL_COLUMNS = OPTIONAL_DATES + (
    "incurred_loss_dcc_total",
    "claim_coverage",
    "claim_status",
    "claim_with_payment",
    "feature_status",
    "feature_with_payment",
)
REQUIRED_COLUMNS = tuple(
    name for name in TRANSACTION_COLUMNS if name not in OPTIONAL_COLUMNS
)

TRANSACTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TRANSACTION_TYPES.items()
)
FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {TRANSACTION_SCHEMA}"
RECORD_SCHEMA = "file_id bigint, record_no bigint, record_text string"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the transaction columns in order, then ``extra_columns``. Missing optional columns are null."""
    require_columns(df, REQUIRED_COLUMNS)
    existing_columns = set(df.columns)
    select_exprs = (
        name if name in existing_columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in TRANSACTION_TYPES.items()
    )
    return df.selectExpr(*select_exprs, *extra_columns)
