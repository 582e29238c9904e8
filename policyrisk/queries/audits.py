"""Data quality queries for the model inputs."""

from pyspark.sql import DataFrame, SparkSession

from policyrisk.operators.profiling import profile_columns
from policyrisk.plans import audits
from policyrisk.plans.preparation import build_policy_features
from policyrisk.sources.tables import read_feed, read_transactions


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column before cleaning masks missing values."""
    return profile_columns(read_transactions(spark, data_dir))


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per policy, the exact duplicates that cleaning removes and the near-duplicates it keeps."""
    return audits.duplicate_rows(read_transactions(spark, data_dir))


def date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid and out-of-term dates that silently change the labels."""
    return audits.date_anomalies(read_transactions(spark, data_dir))


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and policies left after each filter to reconcile the extract with the report."""
    return audits.filter_funnel(read_transactions(spark, data_dir))


def dominant_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.0005
) -> DataFrame:
    """Find skewed keys: fleets, missing IDs and placeholder addresses with a large share of rows."""
    return audits.dominant_keys(read_transactions(spark, data_dir), share)


def label_leak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each claim model feature's association with the label and flag target leakage."""
    return audits.label_leaks(build_policy_features(read_transactions(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the history and the feed to decide when to retrain."""
    return audits.feature_drift(
        read_transactions(spark, data_dir), read_feed(spark, data_dir)
    )


def late_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training labels changed by late-arriving transactions."""
    return audits.late_label_changes(
        read_transactions(spark, data_dir), read_feed(spark, data_dir)
    )
