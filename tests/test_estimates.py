"""Compare queries that have no SQL equivalent against exact brute-force results."""

import numpy as np
import pytest

from policyrisk.plans.portfolio import QUANTILES
from policyrisk.queries import portfolio, scores
from tests.brute_force import isotonic_fit
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_volume_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = {
        (row["column_name"].removesuffix("_code"), row["code"]): row["policies"]
        for row in fetch_sql_rows(data_dir, "volume_share")
    }
    total = len(fetch_sql_rows(data_dir, "policy_event_flags"))
    rows = portfolio.approx_volume_shares(spark, data_dir).collect()
    assert {row[:2]: row.approx_policies for row in rows} == pytest.approx(
        exact_counts, rel=0.05
    )
    assert all(row.approx_total == pytest.approx(total, rel=0.05) for row in rows)
    assert all(
        row.approx_share == row.approx_policies / row.approx_total for row in rows
    )


def test_premium_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    groups = {}
    for row in fetch_sql_rows(data_dir, "prepared_rows"):
        if (premium := row["written_premium_amt"]) is not None:
            groups.setdefault(
                (row["territory_code"], row["has_claim_first_14"]), []
            ).append(premium)
    rows = portfolio.approx_premium_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_values for row in rows} == {
        key: len(premiums) for key, premiums in groups.items()
    }
    for row in rows:
        values = np.array(groups[row[:2]])
        for name, q in QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= q + 0.005 and (
                values <= row[name]
            ).mean() >= q - 0.005


def test_calibration_matches_isotonic_regression(spark, awkward_dir):
    points_by_version = {}
    for row in fetch_sql_rows(awkward_dir, "labelled_scores"):
        points = points_by_version.setdefault(
            (row["model_name"], row["model_version"]), {}
        )
        points.setdefault(row["probability"], []).append(row["y"])
    expected = []
    for version, points in sorted(points_by_version.items()):
        counts = [(len(points[p]), sum(points[p])) for p in sorted(points)]
        for p, point_counts, rate in zip(sorted(points), counts, isotonic_fit(counts)):
            expected.append((*version, p, *point_counts, pytest.approx(rate)))
    assert sorted(scores.recalibrate_scores(spark, awkward_dir).collect()) == expected
