"""Tests for bounded hash sampling, using a full sort of the key hashes as the reference."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from policyrisk.llm.samples import OVERSAMPLING_FACTOR, hash_sample
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "n_rows, key, n",
    [
        (0, "id", 5),
        (5, "id", 5),
        (3000, "id", 20),
        (3000, "nullif(id % 30, 7)", 20),
        (3000, "id % 3", 20),
    ],
)
def test_sample_contains_all_rows_for_keys_with_lowest_hashes(spark, n_rows, key, n):
    input_df = spark.range(n_rows, numPartitions=3).selectExpr("id", f"{key} AS key")
    hashed_rows = input_df.withColumn("draw", xxhash64(lit(9), "key")).collect()
    lowest_hashes = sorted({row.draw for row in hashed_rows})[:n]
    assert_same_rows(
        hash_sample(input_df, "key", n, 9).collect(),
        [row for row in hashed_rows if row.draw in lowest_hashes],
    )


def test_sorts_only_a_small_multiple_of_sample_size(spark, monkeypatch):
    input_df = spark.range(200_000, numPartitions=40)
    sorted_row_counts = []
    original_order_by = type(input_df).orderBy

    def order_by_spy(df, *sort_columns):
        sorted_row_counts.append(df.count())
        return original_order_by(df, *sort_columns)

    monkeypatch.setattr(type(input_df), "orderBy", order_by_spy)
    assert hash_sample(input_df, "id", 50, 0).count() == 50
    assert 50 <= sum(sorted_row_counts) < 2 * OVERSAMPLING_FACTOR * 50
