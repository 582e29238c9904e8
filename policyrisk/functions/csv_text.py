"""Column expressions for parsing raw CSV records.

``from_csv`` requires a fixed schema and silently repairs malformed quoting. Source files vary in layout
and their errors must be reported, so records are split with regexes instead. All quantifiers are
possessive, so fields of any length match without backtracking.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_VALID_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# When detecting record boundaries, a quote that does not start a field is treated as a literal.
_ANY_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_VALID_RECORD), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def ends_in_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field; null if a closing quote is malformed."""
    is_complete = line.rlike(rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD})*+\z")
    return when(is_complete, False).when(
        line.rlike(rf'\A(?:{_ANY_FIELD},)*+"{_QUOTED_TEXT}\z'), True
    )


def closes_quote(line: Column) -> Column:
    """Check whether a line's first unescaped quote could close a field; null if it has no such quote."""
    first_quote_pattern = rf'\A{_QUOTED_TEXT}"'
    return when(
        line.rlike(first_quote_pattern), line.rlike(rf"{first_quote_pattern}(?:,|\z)")
    )
