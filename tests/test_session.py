"""Test the codegen method size limit that keeps the code for intermediate tables JIT-compilable."""

from pyspark.sql import DataFrameWriter

from policyrisk.session import METHOD_LIMIT_SETTING, compiled_stages
from policyrisk.sources.scratch import materialize


def test_materialize_sets_method_limit_unless_already_configured(
    spark, settings, monkeypatch
):
    limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        limits.append(spark.conf.get(METHOD_LIMIT_SETTING))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    materialize(spark.range(1))
    settings({METHOD_LIMIT_SETTING: 20_000})
    materialize(spark.range(1))
    assert (
        limits == ["8000", "20000"] and spark.conf.get(METHOD_LIMIT_SETTING) == "20000"
    )


def test_method_limit_stays_set_until_last_overlapping_context_exits(spark):
    first_context = compiled_stages(spark)
    first_context.__enter__()
    with compiled_stages(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(METHOD_LIMIT_SETTING) == "8000"
    assert spark.conf.get(METHOD_LIMIT_SETTING, None) is None
