"""Tests for earliest string and integer values, which are packed with their date into one sort key."""

from datetime import date

from policyrisk.operators.encoding import get_earliest_values
from policyrisk.sources.tables import create_small_dataframe

LOWEST, HIGHEST = -(2**31), 2**31 - 1


def test_extreme_dates_and_values_are_ordered_without_structs(spark, nodes):
    early = date(1969, 12, 31)
    late = date(9999, 12, 31)
    rows = [
        (1, early, "é", HIGHEST),
        (1, date(1970, 1, 1), "a", LOWEST),
        (1, None, "", 0),
    ]
    rows += [
        (2, late, "b", 1),
        (2, late, "", -1),
        (2, early, None, None),
        (2, None, "a", LOWEST),
    ]
    rows += [
        (3, None, " x ", HIGHEST),
        (4, early, None, None),
        (None, early, "ab", LOWEST),
    ]
    df = create_small_dataframe(
        spark, rows, "id long, day date, text string, number int"
    )
    earliest_df = get_earliest_values(df, "id", "day", ["text", "number"])
    assert not any("struct(" in node for node in nodes(earliest_df, r"\w+Aggregate"))
    expected = {
        (1, "é", HIGHEST),
        (2, "", -1),
        (3, " x ", HIGHEST),
        (4, None, None),
        (None, "ab", LOWEST),
    }
    assert (
        set(earliest_df.collect()) == expected
        and earliest_df.dtypes == df.drop("day").dtypes
    )
