"""Standalone queries for each preparation and training step, used to trace data lineage."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, xxhash64

from policyrisk import rules
from policyrisk.functions.values import threshold_flag
from policyrisk.operators import cleaning, encoding
from policyrisk.operators.copies import drop_duplicate_rows
from policyrisk.operators.joins import Lookup
from policyrisk.plans import history, matrices, preparation, tiers, transactions
from policyrisk.plans.training import TrainingSet
from policyrisk.schema import DATE_COLUMNS, POLICY_ID, conform_to_schema
from policyrisk.session import estimate_sort_partitions
from policyrisk.sources.csv_files import read_csv, write_csv
from policyrisk.sources.scratch import materialize, new_scratch_path
from policyrisk.sources.tables import read_feed, read_transactions


def csv_sink(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the transactions as CSV to a new directory and read them back."""
    raw_df = read_transactions(spark, data_dir)
    path = output or new_scratch_path(spark, "export")
    write_csv(raw_df, path)
    return read_csv(spark, path, raw_df.schema)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the transactions."""
    return drop_duplicate_rows(read_transactions(spark, data_dir))


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace numeric nulls in the transactions with 0."""
    return cleaning.fill_numeric_nulls(read_transactions(spark, data_dir))


def lowercase_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase all string columns in the transactions."""
    return cleaning.lowercase_strings(read_transactions(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the transactions' month/day/year strings into dates."""
    return cleaning.parse_dates(read_transactions(spark, data_dir), DATE_COLUMNS)


def relabel_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates, then set the type to 'claim' on every transaction with a loss date."""
    return transactions.relabel_claims(parse_dates(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform feed messages to the extract schema so that batch jobs can process them."""
    return conform_to_schema(read_feed(spark, data_dir))


def drop_start_day_cancels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned transactions, excluding policies cancelled on their start date."""
    raw_df = read_transactions(spark, data_dir)
    return preparation.drop_start_day_cancels(transactions.clean(raw_df), raw_df)


def keep_opening_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned term-opening rows, excluding zero-length terms but keeping cancelled policies."""
    return _read_cleaned_transactions(spark, data_dir).filter(transactions.opens_term())


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort cleaned transactions by policy and booking date, with null dates last."""
    order_by = [POLICY_ID, asc_nulls_last("policy_transaction_date"), "_tie"]
    df = materialize(_read_cleaned_transactions(spark, data_dir)).withColumn(
        "_tie", xxhash64("*")
    )
    partitioned_df = df.repartitionByRange(
        estimate_sort_partitions(spark, df.count()), *order_by
    )
    return partitioned_df.sortWithinPartitions(*order_by).drop("_tie")


def day_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed day offsets between the dates of each cleaned transaction."""
    offsets = transactions.day_offsets()
    return (
        _read_cleaned_transactions(spark, data_dir)
        .withColumns(offsets)
        .select(POLICY_ID, *offsets)
    )


def non_negative_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each cleaned transaction with 1 if its loss date is on or after the term start date."""
    loss_flag = threshold_flag(col("loss_after_start"), 0).alias(
        "loss_not_before_start"
    )
    return day_difference(spark, data_dir).select(
        POLICY_ID, "loss_after_start", loss_flag
    )


def written_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned transaction's written premium and the amounts it is derived from."""
    df = transactions.with_term_values(_read_cleaned_transactions(spark, data_dir))
    return df.select(
        POLICY_ID,
        "written_premium_total",
        "written_premium_incr",
        "written_premium_amt",
    )


def calendar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday and month names of each cleaned transaction's term start date."""
    df = transactions.with_term_values(_read_cleaned_transactions(spark, data_dir))
    return df.select(
        POLICY_ID, "policy_start_date", "policy_start_dow", "policy_start_month"
    )


def volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact share of all policies for each territory and agency."""
    raw_df = read_transactions(spark, data_dir)
    territories_df, agencies_df = (
        tiers.build_tier_table(raw_df, code).selectExpr(
            f"'{code}' AS column_name",
            f"string({code}) AS code",
            "policies",
            "volume_share",
        )
        for code in tiers.TIER_COLUMNS
    )
    return territories_df.unionByName(agencies_df)


def territory_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume tier for each distinct policy and territory pair."""
    return _get_policy_tiers(spark, data_dir, "territory_code")


def agency_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume tier for each distinct policy and agency pair."""
    return _get_policy_tiers(spark, data_dir, "agency_code")


def age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct age with its band and row count."""
    return _count_segment_values(spark, data_dir, "driver_one_age", "age_bucket")


def city_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct city spelling with its bucket and row count."""
    return _count_segment_values(
        spark, data_dir, "garaging_city", "garaging_city_bucket"
    )


def prior_insurer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prior insurer spelling with its group and row count."""
    return _count_segment_values(
        spark, data_dir, "prior_insurance_company", "prior_insurance_group"
    )


def early_endorsement_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's early-endorsement flag and the day offset it is derived from."""
    return _get_flag_with_day_offset(spark, data_dir, rules.EARLY_ENDORSEMENT)


def early_claim_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's early-claim flag and the day offset it is derived from."""
    return _get_flag_with_day_offset(spark, data_dir, rules.EARLY_CLAIM)


def late_claim_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's late-claim flag and the day offset it is derived from."""
    return _get_flag_with_day_offset(spark, data_dir, rules.LATE_CLAIM)


def endorsements_before_first_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count endorsement dates up to the first loss for policies with an early claim."""
    summary_df = history.summarize_policies(read_transactions(spark, data_dir))
    return summary_df.select(POLICY_ID, rules.EARLY_CLAIM, "min_endorse_count")


def endorsements_before_last_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count endorsement dates up to the last loss for policies with only late claims."""
    summary_df = history.summarize_policies(read_transactions(spark, data_dir))
    return summary_df.select(POLICY_ID, rules.LATE_CLAIM, "max_endorse_count")


def second_address_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each policy with 1 if it ever had a second address line, otherwise null."""
    return history.summarize_policies(read_transactions(spark, data_dir)).select(
        POLICY_ID, "has_garaging_address_2"
    )


def distinct_address_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct garaging addresses per policy."""
    return history.summarize_policies(read_transactions(spark, data_dir)).select(
        POLICY_ID, "garaging_address_count"
    )


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prepared table to each policy's first non-null values."""
    return _read_policy_features(spark, data_dir)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims matrix in wide format, with a named 0/1 column for each observed level."""
    return matrices.CLAIMS_MATRIX.wide(
        materialize(_read_policy_features(spark, data_dir))
    )


def fill_and_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in each policy's numeric features and truncate them to integers for the models."""
    numeric_df = _read_policy_features(spark, data_dir).select(
        POLICY_ID, *rules.NUMERIC_COLUMNS
    )
    return encoding.fill_and_truncate(numeric_df, rules.NUMERIC_COLUMNS)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's label, holdout flag and feature vector for the claim model."""
    training_set = TrainingSet.of(read_transactions(spark, data_dir), rules.CLAIM_MODEL)
    features = vector_to_array(encoding.FEATURES).alias("features")
    return training_set.encoding.assemble(training_set.policies).select(
        POLICY_ID, rules.EARLY_CLAIM, "is_holdout", features
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models with default hyperparameters and return one row per tree."""
    return (
        TrainingSet.of(read_transactions(spark, data_dir), *rules.MODELS)
        .fit()
        .tree_table(spark)
    )


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' probability and prediction for every policy, using default hyperparameters."""
    training_set = TrainingSet.of(read_transactions(spark, data_dir), *rules.MODELS)
    return training_set.fit().score(training_set.policies, POLICY_ID)


def _read_cleaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.clean(read_transactions(spark, data_dir))


def _read_policy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.build_policy_features(read_transactions(spark, data_dir))


def _get_policy_tiers(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    raw_df = read_transactions(spark, data_dir)
    policy_codes_df = transactions.standardize(raw_df, POLICY_ID, code).distinct()
    return Lookup(
        tiers.build_tier_table(raw_df, code).drop("policies", "volume_share"), [code]
    ).attach(policy_codes_df)


def _count_segment_values(
    spark: SparkSession, data_dir: str, column: str, segment: str
) -> DataFrame:
    df = transactions.standardize(
        read_transactions(spark, data_dir), *transactions.SEGMENT_INPUTS
    )
    return (
        transactions.with_segments(df)
        .groupBy(column, segment)
        .agg(count("*").alias("n_rows"))
    )


def _get_flag_with_day_offset(
    spark: SparkSession, data_dir: str, flag: str
) -> DataFrame:
    offset_column, _ = history.FLAG_THRESHOLDS[flag]
    return history.compute_policy_facts(read_transactions(spark, data_dir)).select(
        POLICY_ID, offset_column, flag
    )
