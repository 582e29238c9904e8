"""Helpers for escaping SQL identifiers and literals and for normalizing headers to column names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, transform

# Matches the word separators in a header such as "Incurred Loss + DCC Total".
WORD_SEPARATOR = "[ +-]+"


def quoted(name: str) -> str:
    """Quote a name as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build an SQL string literal, hex-encoded so the parser cannot interpret its contents."""
    return f"string(X'{text.encode().hex()}')"


def to_sql_array(values: Iterable[str]) -> str:
    """Build an SQL ``array<string>`` expression from the values."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def normalize_name(header: str) -> str:
    """Convert a header to a lowercase, underscore-separated column name."""
    return re.sub(WORD_SEPARATOR, "_", header.lower())


def normalize_names(headers: Column) -> Column:
    """Normalize each header in an array column, using the same rules as ``normalize_name``."""
    return transform(
        headers, lambda header: regexp_replace(lower(header), WORD_SEPARATOR, "_")
    )
