"""Edge case tests for row-level expressions."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from policyrisk.functions.csv_text import split_record
from policyrisk.functions.parsing import parse_date, parse_number
from policyrisk.functions.values import (
    row_fingerprint,
    threshold_flag,
    whole_number,
    written_premium,
)
from policyrisk.operators import cleaning
from policyrisk.plans.transactions import with_segments
from policyrisk.sources.tables import create_small_dataframe

NAN, INFINITY = float("nan"), float("inf")


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that ``expression`` over column ``x`` maps each input in ``cases`` to its expected value."""
    rows = (
        create_small_dataframe(spark, [(x,) for x in cases], f"x {data_type}")
        .select(expression)
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in rows))) == cases


def test_parse_date_requires_month_day_year_format(spark):
    valid = {
        "1/5/2019": date(2019, 1, 5),
        "01/05/2019": date(2019, 1, 5),
        "2/29/2020": date(2020, 2, 29),
    }
    invalid = [
        None,
        "",
        "2019-01-05",
        "2/30/2019",
        "1/5/19",
        " 1/5/2019",
        "1/5/2019\n",
        "1/1/0000",
    ]
    assert_expression_results(
        spark, "string", parse_date("x"), valid | dict.fromkeys(invalid)
    )


def test_integers_must_be_well_formed_and_in_range(spark):
    invalid = ["2.5", " 3", "2147483648", "1e3", "$4", "3\n", "+"]
    cases = {"+3": 3, "-007": -7, "2147483647": 2**31 - 1} | dict.fromkeys(invalid)
    assert_expression_results(spark, "string", parse_number("x", "int"), cases)


def test_doubles_must_be_finite_decimals(spark):
    invalid = ["1e999", "Infinity", "1d", "0x1p3", "1,204.50", ".", "1 "]
    cases = {"1e3": 1000.0, ".5": 0.5, "5.": 5.0, "-2": -2.0} | dict.fromkeys(invalid)
    assert_expression_results(spark, "string", parse_number("x", "double"), cases)


def test_records_split_into_unquoted_fields(spark):
    long_field = 'a ""b"", c\n' * 20_000
    cases = {
        "": [""],
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","say ""hi""","",c\\': ["a,b", 'say "hi"', "", "c\\"],
        f'1,"{long_field}"': ["1", long_field.replace('""', '"')],
    }
    assert_expression_results(
        spark,
        "string",
        split_record(col("x")),
        cases | dict.fromkeys(['a,"b', '"a"b,c', 'a"b']),
    )


def test_threshold_is_inclusive_and_excludes_nan(spark):
    assert_expression_results(
        spark,
        "double",
        threshold_flag(col("x"), 0.5),
        {0.5: 1, 0.49: 0, 7.0: 1, None: 0, NAN: 0},
    )


def test_whole_number_truncates_toward_zero(spark):
    cases = {2.9: 2, -2.9: -2, None: 0, INFINITY: 2**63 - 1, -1e300: -(2**63)}
    assert_expression_results(spark, "double", whole_number("x"), cases)


def test_written_premium(spark):
    cases = {
        (500, 0): 500,
        (500, 500): 500,
        (500, 120): 120,
        (-40, -40): -40,
        (500, -40): None,
    }
    assert_expression_results(
        spark, "array<int>", written_premium(col("x")[0], col("x")[1]), cases
    )


def test_segments_use_exact_string_matches_and_inclusive_lower_bounds(spark):
    df = create_small_dataframe(
        spark,
        [
            (29, "united auto", "miami"),
            (30, "acme", "opa locka"),
            (70, None, "opa-locka"),
        ],
        "driver_one_age int, prior_insurance_company string, garaging_city string",
    )
    assert [row[3:] for row in with_segments(df).collect()] == [
        ("less_than_30", "united_auto", "miami"),
        ("30_to_40", "other", "medium_vol_city"),
        ("greater_than_70", "other", "low_vol_city"),
    ]


def test_distinct_fingerprint_count_matches_distinct_row_count(spark):
    string_pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("A", None)]
    rows = [
        (*pair, number) for pair in string_pairs for number in (None, NAN, 0.0, -0.0)
    ]
    df = create_small_dataframe(spark, rows, "a string, b string, n double")
    assert df.select(row_fingerprint(dict(df.dtypes))).distinct().count() == 15
    assert df.distinct().count() == 15


def test_normalize_headers_converts_to_snake_case_and_rejects_collisions(spark):
    df = spark.range(1).selectExpr(
        "1 AS `Flagged For Non-Renewal`", "2 AS `Loss + DCC Total`"
    )
    assert cleaning.normalize_headers(df).columns == [
        "flagged_for_non_renewal",
        "loss_dcc_total",
    ]
    with pytest.raises(ValueError, match="policy_id"):
        cleaning.normalize_headers(df.toDF("Policy ID", "policy-id"))


def test_invalid_dates_are_counted_and_fail_in_strict_mode(spark):
    rows = [("TBD", "1/5/2019"), ("TBD", None), ("1/5/2019", None)]
    df = create_small_dataframe(spark, rows, "a string, b string")
    assert cleaning.count_invalid_dates(df, ["a", "b", "absent"]) == {"a": 2, "b": 0}
    assert cleaning.parse_dates(df, ["b"], strict=True).first().b == date(2019, 1, 5)
    with pytest.raises(PySparkException, match="Invalid date in a: TBD"):
        cleaning.parse_dates(df, ["a"], strict=True).collect()
