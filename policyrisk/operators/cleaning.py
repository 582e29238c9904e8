"""Row-level cleaning. The transformations do not shuffle, so they also work on streaming DataFrames."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when

from policyrisk.functions.names import normalize_name, quoted
from policyrisk.functions.parsing import parse_date
from policyrisk.operators.profiling import unpivot_columns


def normalize_headers(df: DataFrame) -> DataFrame:
    """Convert column names to snake_case, e.g. ``Non-Renewal Reason`` to ``non_renewal_reason``."""
    names = [normalize_name(header) for header in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"Several columns would be named: {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in all numeric columns."""
    return df.fillna(0)


def lowercase_strings(df: DataFrame) -> DataFrame:
    """Lowercase all string columns without trimming them."""
    return df.withColumns(
        {name: expr(f"lower({quoted(name)})") for name in _text_columns(df)}
    )


def parse_dates(
    df: DataFrame, columns: Iterable[str], strict: bool = False
) -> DataFrame:
    """Parse month/day/year strings as dates, skipping columns that are missing or not strings.

    Invalid values become null or, if ``strict``, fail the job with the column name and value.
    """
    parse = _parse_date_or_fail if strict else parse_date
    return df.withColumns({name: parse(name) for name in _text_columns(df, columns)})


def count_invalid_dates(df: DataFrame, columns: Iterable[str]) -> dict[str, int]:
    """Count the values per column that ``parse_dates`` cannot parse. Each distinct value is parsed once."""
    names = _text_columns(df, columns)
    if not names:
        return {}
    counts_df = (
        unpivot_columns(df, names)
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
    )
    invalid_count = when(parse_date("value").isNull(), col("count")).otherwise(0)
    return dict.fromkeys(names, 0) | dict(
        counts_df.groupBy("column_name").agg(F.sum(invalid_count)).collect()
    )


def _parse_date_or_fail(name: str) -> Column:
    raw_value = col(quoted(name))
    error = raise_error(concat(lit(f"Invalid date in {name}: "), raw_value))
    return when(raw_value.isNotNull(), coalesce(parse_date(name), error))


def _text_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    candidates = set(df.columns if subset is None else subset)
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name in candidates
    ]
