"""Readers for the four input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the policy system's raw extract, with one row per transaction or claimed coverage."""
    return spark.read.parquet(table_path(data_dir, "policy_transactions"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions received after the extract, with their message ID and arrival timestamp."""
    return spark.read.parquet(table_path(data_dir, "transaction_feed"))


def read_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV extracts, with one row per record. Record 0 of each file is its header."""
    return spark.read.parquet(table_path(data_dir, "extract_records"))


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the probabilities logged by the scoring service, by policy, model and version."""
    return spark.read.parquet(table_path(data_dir, "score_log"))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
