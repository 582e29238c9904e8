"""Volume tiers for codes, such as territories or agencies, based on distinct key counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, expr, lit, struct

N_TIERS = 5
TIER_PREFIX = "decile_"


def count_keys_by_code(
    df: DataFrame, key: str, code_col: str, output_col: str
) -> DataFrame:
    """Return one row per non-null code, with its distinct key count in ``output_col``."""
    return (
        df.filter(col(code_col).isNotNull())
        .groupBy(code_col)
        .agg(count_distinct(key).alias(output_col))
    )


def volume_share(df: DataFrame, key: str, volume_col: str) -> Column:
    """Return volume as a share of all distinct keys. A key can have several codes, so shares overlap."""
    return col(volume_col) / df.agg(count_distinct(key)).scalar()


def with_tier(codes: DataFrame, volume_col: str, output_col: str) -> DataFrame:
    """Add each code's tier using equal-width, right-closed volume bins; tier 1 has the highest volume.

    Integer arithmetic ensures that a volume on a bin edge falls in the correct bin. If all volumes
    are equal, all codes are in the middle tier.
    """
    bounds = codes.agg(
        struct(F.min(volume_col).alias("lo"), F.max(volume_col).alias("hi"))
    ).scalar()
    tier_index = expr(
        f"""CASE WHEN _all.hi = _all.lo THEN {N_TIERS // 2}
            ELSE least({N_TIERS} * (_all.hi - {volume_col}) DIV (_all.hi - _all.lo), {N_TIERS - 1}) END"""
    )
    tier = concat(lit(TIER_PREFIX), (tier_index + 1).cast("string"))
    return codes.withColumn("_all", bounds).withColumn(output_col, tier).drop("_all")
