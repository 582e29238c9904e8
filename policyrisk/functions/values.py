"""Flags, bands, groups and other values derived from typed columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, isnan, lit, when

from policyrisk.functions.names import to_sql_array, quoted


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def threshold_flag(value: Column, threshold: float) -> Column:
    """Flag values at or above the threshold. NaN, which Spark sorts highest, returns 0."""
    return flag(~isnan(value) & (value >= threshold))


def assign_band(
    value: Column, upper_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first band whose upper bound exceeds the value, or ``default`` if unmatched or null."""
    band = when(lit(False), default)
    for label, upper_bound in upper_bounds.items():
        band = band.when(value < upper_bound, label)
    return band.otherwise(default)


def map_to_group(
    value: Column, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first group containing the value, or ``default`` if unmatched or null.

    A map lookup generates far less code than a comparison per name, so wide stages keep whole-stage codegen.
    """
    labels = {
        name: label for label, names in reversed(list(groups.items())) for name in names
    }
    lookup = expr(
        f"map_from_arrays({to_sql_array(labels)}, {to_sql_array(labels.values())})"
    )
    return coalesce(lookup[value], lit(default))


def written_premium(total: Column, change: Column) -> Column:
    """Return a transaction's written premium, or null for a partial refund."""
    return when((change == 0) | (change == total), total).when(change > 0, change)


def whole_number(name: str) -> Column:
    """Truncate a column towards zero to a bigint. Null becomes 0 and out-of-range values are clamped."""
    column = quoted(name)
    fallback = f"CASE WHEN {column} > 0 THEN {2**63 - 1} WHEN {column} < 0 THEN {-(2**63)} ELSE 0 END"
    return expr(f"coalesce(try_cast({column} AS bigint), {fallback})")


def row_fingerprint(column_types: Mapping[str, str]) -> Column:
    """Compute a 128-bit hash of the given columns with the same equality semantics as GROUP BY.

    Rows can be matched on the hash without shuffling their columns. Adding 0 normalizes -0.0 to 0.0.
    """
    fields = ", ".join(
        (
            f"{quoted(name)} + 0 AS {quoted(name)}"
            if data_type == "double"
            else quoted(name)
        )
        for name, data_type in column_types.items()
    )
    return expr(f"unhex(substring(sha2(to_json(struct({fields})), 256), 1, 32))")
