"""Queries on logged scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policyrisk.operators.metrics import confusion_by_threshold
from policyrisk.plans import report, score_log
from policyrisk.queries.preparation import DETAIL_COLUMNS
from policyrisk.schema import conform_to_schema
from policyrisk.sources.scratch import new_scratch_path
from policyrisk.sources.tables import read_feed, read_score_log, read_transactions


def attach_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the CSV report from the latest logged scores, without retraining."""
    raw_df = read_transactions(spark, data_dir)
    log_df = read_score_log(spark, data_dir)
    published_df = report.publish_logged_scores(
        raw_df, log_df, output or new_scratch_path(spark, "report")
    )
    return published_df.drop(*DETAIL_COLUMNS)


def publish_report_editions(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_start: date = date(2025, 1, 1),
    output: str | None = None
) -> DataFrame:
    """Publish report versions before and after applying the feed, and show which policies changed."""
    output = output or new_scratch_path(spark, "report")
    raw_df = read_transactions(spark, data_dir)
    log_df = read_score_log(spark, data_dir)
    report.publish_logged_scores(
        raw_df, log_df.filter(log_df["scored_at"].cast("date") < feed_start), output
    )
    previous_report_df = report.read_report(spark, output)
    report.publish_logged_scores(
        conform_to_schema(raw_df).union(conform_to_schema(read_feed(spark, data_dir))),
        log_df,
        output,
    )
    return report.compare_report_versions(
        previous_report_df, report.read_report(spark, output)
    )


def apply_threshold(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Convert logged probabilities to binary predictions at the given threshold."""
    return score_log.apply_decision_threshold(
        read_score_log(spark, data_dir), threshold
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version's predictions against the observed early events."""
    return score_log.compute_quality_metrics(_read_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at every threshold to choose one for each model version."""
    return confusion_by_threshold(
        _read_labelled_scores(spark, data_dir), score_log.VERSION_KEY
    )


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the share of early events captured by the top score deciles."""
    return score_log.gains(_read_labelled_scores(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic calibration from each model version's scores to the observed event rates."""
    return score_log.fit_calibration(_read_labelled_scores(spark, data_dir))


def score_version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions, probabilities and rankings across versions of a model."""
    return score_log.compare_model_versions(read_score_log(spark, data_dir))


def agency_review_queue(
    spark: SparkSession, data_dir: str, *, length: int = 20
) -> DataFrame:
    """Return each agency's top policies by early-claim score for underwriter review."""
    raw_df = read_transactions(spark, data_dir)
    log_df = read_score_log(spark, data_dir)
    return score_log.build_review_queue(log_df, raw_df, length)


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_transactions(spark, data_dir)
    log_df = read_score_log(spark, data_dir)
    return score_log.labelled_scores(log_df, raw_df)
