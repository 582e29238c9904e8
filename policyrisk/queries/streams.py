"""Queries that run a streaming job over all available input and return its output table.

Reruns with the same ``output`` resume from the checkpoint and process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from policyrisk.plans.extracts import MANIFEST
from policyrisk.sources.scratch import new_scratch_path
from policyrisk.sources.store import Store
from policyrisk.sources.tables import read_transactions
from policyrisk.streaming import feed
from policyrisk.streaming.extracts import start_record_loading
from policyrisk.streaming.runtime import read_feed_stream, read_record_stream


def stream_extract_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest each extract file exactly once and return the load manifest."""
    output = output or new_scratch_path(spark, "extracts")
    records_df = read_record_stream(spark, data_dir)
    start_record_loading(records_df, output).awaitTermination()
    return Store(spark, output).read(MANIFEST)


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the cleaned feed to a table, deduplicating resent transactions however late they arrive."""
    output = output or new_scratch_path(spark, "cleaning")
    feed.start_cleaning(read_feed_stream(spark, data_dir), output).awaitTermination()
    return spark.read.parquet(f"{output}/{feed.CLEANED}")


def stream_policy_flags(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update event flags for policies in the feed, bootstrapping from their stored history."""
    output = output or new_scratch_path(spark, "flags")
    history_df = read_transactions(spark, data_dir)
    feed.start_policy_flags(
        read_feed_stream(spark, data_dir), history_df, output
    ).awaitTermination()
    return Store(spark, output).read(feed.POLICY_FLAGS)


def stream_endorsement_claim_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit one alert when a loss follows an endorsement within a week, regardless of arrival order."""
    output = output or new_scratch_path(spark, "alerts")
    feed.start_alerts(read_feed_stream(spark, data_dir), output).awaitTermination()
    return spark.read.parquet(f"{output}/{feed.ALERTS}")


def stream_agency_daily_activity(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count incoming openings, endorsements, claims, cancellations and late rows per agency and day."""
    output = output or new_scratch_path(spark, "activity")
    feed.start_daily_activity(
        read_feed_stream(spark, data_dir), output
    ).awaitTermination()
    return Store(spark, output).read(feed.DAILY_ACTIVITY)


def stream_score_new_business(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score each new policy for early-endorsement risk on arrival, using a saved model."""
    output = output or new_scratch_path(spark, "scoring")
    models = feed.load_or_fit_endorsement_model(
        read_transactions(spark, data_dir), f"{output}/model"
    )
    feed.start_scoring(
        read_feed_stream(spark, data_dir), models, output
    ).awaitTermination()
    return spark.read.parquet(f"{output}/{feed.SCORES}")
