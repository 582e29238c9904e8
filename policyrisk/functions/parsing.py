"""Strict parsers for raw string columns. Each returns null for invalid input.

Spark's casts trim whitespace and accept values such as ``1d`` or ``Infinity``, so a regex guards
every cast. The parsers are applied to dozens of columns at a time, and are written as SQL strings
because those are much faster to build than a tree of ``Column`` calls.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from policyrisk.functions.names import quoted

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

# Strings that represent a missing value in source files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")


def build_parse_sql(expr: str, data_type: str) -> str:
    """Build SQL that parses the string expression ``expr`` as a ``date``, ``int``, ``bigint`` or ``double``."""
    parsed = f"try_cast({expr} AS {data_type})"
    if data_type == "date":
        month_and_day = f"replace(substring_index({expr}, '/', 2), '/', '-')"
        parsed = (
            f"try_cast(concat(substring({expr}, -4), '-', {month_and_day}) AS date)"
        )
        is_valid = f"{expr} RLIKE r'{DATE_PATTERN}'"
    elif data_type == "double":
        is_valid = (
            f"{expr} RLIKE r'{DECIMAL_PATTERN}' AND abs({parsed}) < double('Infinity')"
        )
    else:
        is_valid = f"{expr} RLIKE r'{INTEGER}'"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def parse_date(name: str) -> Column:
    """Parse a month/day/year string column as a date. Zero padding is optional."""
    return F.expr(build_parse_sql(quoted(name), "date"))


def parse_number(name: str, data_type: str) -> Column:
    """Parse a string column as an ``int``, ``bigint`` or ``double``; null if non-finite or out of range."""
    return F.expr(build_parse_sql(quoted(name), data_type))


def has_invalid_date(columns: Sequence[str]) -> Column:
    """Check whether any column has a non-null value that is not a valid date. Duplicates are parsed once."""
    values = f"array_distinct(array({', '.join(map(quoted, columns))}))"
    return F.expr(
        f"exists({values}, text -> text IS NOT NULL AND {build_parse_sql('text', 'date')} IS NULL)"
    )


def null_if_missing(value: Column) -> Column:
    """Replace values in ``MISSING_TOKENS`` with null."""
    return when(~value.isin(*MISSING_TOKENS), value)
