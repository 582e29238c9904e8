"""Queries on incoming CSV extracts."""

from pyspark.sql import DataFrame, SparkSession

from policyrisk.plans import extracts, report
from policyrisk.queries.preparation import DETAIL_COLUMNS
from policyrisk.sources.scratch import new_scratch_path
from policyrisk.sources.tables import read_extract_records


def score_policies(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the full pipeline: load extracts, prepare policies, tune both models and publish the report."""
    records_df = read_extract_records(spark, data_dir)
    return report.score_records(
        records_df, output or new_scratch_path(spark, "run")
    ).drop(*DETAIL_COLUMNS)


def ingest_csv_extracts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write valid records to a typed table and quarantine the rest with a rejection reason."""
    records_df = read_extract_records(spark, data_dir)
    return extracts.ingest(records_df, output or new_scratch_path(spark, "ingest"))


def check_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file can be loaded, along with any missing or duplicate columns."""
    return extracts.check_headers(read_extract_records(spark, data_dir))


def infer_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect schema drift."""
    return extracts.infer_schemas(read_extract_records(spark, data_dir))


def rejected_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that fail validation, with the reason, so the sender can correct them."""
    return extracts.get_rejected_records(
        extracts.check_records(read_extract_records(spark, data_dir))
    )
