"""Transaction cleaning and row-level derived columns."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_format,
    datediff,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from policyrisk import rules
from policyrisk.functions.values import (
    assign_band,
    row_fingerprint,
    flag,
    map_to_group,
    written_premium,
)
from policyrisk.operators import cleaning
from policyrisk.operators.copies import drop_duplicate_rows
from policyrisk.operators.ranking import number_rows
from policyrisk.schema import (
    DATE_COLUMNS,
    POLICY_ID,
    TRANSACTION_TYPES,
    conform_to_schema,
)

log = logging.getLogger(__name__)

ROW_KEY = "row_key"
SEGMENT_INPUTS = ("driver_one_age", "prior_insurance_company", "garaging_city")
SEGMENTS = ("age_bucket", "prior_insurance_group", "garaging_city_bucket")


def with_row_key(raw_df: DataFrame) -> DataFrame:
    """Add ``ROW_KEY``, a fingerprint of the raw values of all transaction columns."""
    return raw_df.withColumn(ROW_KEY, row_fingerprint(TRANSACTION_TYPES))


def relabel_claims(df: DataFrame) -> DataFrame:
    """Set the type to 'claim' on rows with a loss date; the policy system books them under other types."""
    transaction_type = when(isnotnull("claim_date_of_loss"), "claim").otherwise(
        col("transaction_type")
    )
    return df.withColumn("transaction_type", transaction_type)


def standardize(raw_df: DataFrame, *columns: str, strict: bool = False) -> DataFrame:
    """Select and standardize the given columns (all by default) without deduplicating.

    Numeric nulls become 0, so rows with a null policy ID fall under policy 0. Jobs unaffected by
    duplicates call this directly to avoid shuffling full rows.
    """
    df = raw_df.selectExpr(*columns) if columns else raw_df
    df = cleaning.parse_dates(df, DATE_COLUMNS, strict)
    df = cleaning.lowercase_strings(cleaning.fill_numeric_nulls(df))
    return relabel_claims(df) if "transaction_type" in df.columns else df


def clean(raw_df: DataFrame, strict: bool = False, one_scan: bool = False) -> DataFrame:
    """Drop exact duplicates, then standardize. Rows that match only after standardization are kept.

    Only candidate duplicates are shuffled. With ``one_scan``, ``raw_df`` is scanned once instead of
    three times, and all rows that pass the caller's filters are shuffled.
    """
    df = conform_to_schema(raw_df)
    return standardize(
        df.distinct() if one_scan else drop_duplicate_rows(df), strict=strict
    )


def report_invalid_dates(raw_df: DataFrame) -> dict[str, int]:
    """Log and return per-column counts of invalid date strings, which cleaning converts to null."""
    invalid_counts = {
        c: n for c, n in cleaning.count_invalid_dates(raw_df, DATE_COLUMNS).items() if n
    }
    level = logging.WARNING if invalid_counts else logging.INFO
    log.log(
        level,
        "%d date texts are invalid: %s",
        sum(invalid_counts.values()),
        invalid_counts,
    )
    return invalid_counts


def has_opening_type() -> Column:
    """Return a predicate matching cleaned new business and renewal rows."""
    return col("transaction_type").isin(*rules.OPENING_TYPES)


def has_real_term() -> Column:
    """Return a predicate that excludes zero-length terms. Terms with a null date pass."""
    return expr("(policy_start_date = policy_end_date) IS NOT TRUE")


def opens_term() -> Column:
    """Return a predicate matching cleaned rows that open a term, excluding zero-length terms."""
    return has_opening_type() & has_real_term()


def with_segments(df: DataFrame) -> DataFrame:
    """Add fixed buckets for the primary driver's age, prior insurer and garaging city."""
    age, insurer, city = map(col, SEGMENT_INPUTS)
    insurer_groups = {name.replace(" ", "_"): (name,) for name in rules.NAMED_INSURERS}
    return df.withColumns(
        {
            "age_bucket": assign_band(age, rules.AGE_BANDS, rules.LAST_AGE_BAND),
            "prior_insurance_group": map_to_group(
                insurer, insurer_groups, rules.OTHER_INSURERS
            ),
            "garaging_city_bucket": map_to_group(
                city, rules.CITY_BUCKETS, rules.OTHER_CITIES
            ),
        }
    )


def with_term_values(df: DataFrame) -> DataFrame:
    """Add the written premium and the English weekday and month names of the term start date."""
    premium = written_premium(col("written_premium_total"), col("written_premium_incr"))
    return df.withColumns(
        {
            "written_premium_amt": premium,
            "policy_start_dow": date_format("policy_start_date", "EEEE"),
            "policy_start_month": date_format("policy_start_date", "MMMM"),
        }
    )


def get_driver_segments(raw_df: DataFrame) -> DataFrame:
    """Return each policy's distinct age, prior insurer and city combinations, with their buckets."""
    return with_segments(standardize(raw_df, POLICY_ID, *SEGMENT_INPUTS).distinct())


def day_offsets() -> dict[str, Column]:
    """Return expressions for signed day offsets between a cleaned row's dates; null if either is null."""
    return {
        "endorsement_after_start": datediff(
            "effective_date_endorsement", "policy_start_date"
        ),
        "loss_after_start": datediff("claim_date_of_loss", "policy_start_date"),
        "loss_before_end": datediff("policy_end_date", "claim_date_of_loss"),
        "booked_after_loss": datediff("policy_transaction_date", "claim_date_of_loss"),
    }


def compute_event_day_offsets(raw_df: DataFrame) -> DataFrame:
    """Compute day offsets of endorsements and losses relative to their term, plus loss booking lag."""
    date_columns = [
        "policy_start_date",
        "effective_date_endorsement",
        "claim_date_of_loss",
    ]
    return (
        clean(raw_df)
        .filter(
            "effective_date_endorsement IS NOT NULL OR claim_date_of_loss IS NOT NULL"
        )
        .select(
            POLICY_ID,
            *date_columns,
            *(offset.alias(name) for name, offset in day_offsets().items())
        )
        .withColumn(
            "loss_in_term", flag(expr("loss_after_start >= 0 AND loss_before_end >= 0"))
        )
    )


def sorted_history(raw_df: DataFrame) -> DataFrame:
    """Return all cleaned rows sorted by policy and ``seq_no`` (booking date, then type, nulls last)."""
    df = standardize(
        drop_duplicate_rows(conform_to_schema(raw_df)).withColumn("_tie", xxhash64("*"))
    )
    sort_columns = ["policy_transaction_date", "transaction_type"]
    order_by = [*map(asc_nulls_last, sort_columns), "_tie"]
    sort_key = struct(
        POLICY_ID,
        *(field for name in sort_columns for field in (isnull(name), name)),
        "_tie"
    )
    return number_rows(df, [POLICY_ID], order_by, "seq_no", sort_key).drop("_tie")
