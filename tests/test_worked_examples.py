"""Test reports and audits on small synthetic datasets against hand-calculated expected rows."""

from datetime import date
from math import log, sqrt

import pytest

from policyrisk.plans import audits, investigations, preparation, score_log, timing
from policyrisk.queries import steps
from policyrisk.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.tables import make_dataframe, make_transaction, write_tables


def january_date(day):
    return date(2019, 1, day)


def test_label_maturity_counts_only_terms_observed_for_the_longest_window(spark):
    rows = [
        make_transaction(1, booked=5, loss=2),
        make_transaction(1, booked=90, loss=3),
        make_transaction(2, booked=30, loss=14),
        make_transaction(3, booked=100, loss=0),
        make_transaction(4, booked=16, loss=15),
        make_transaction(5, "Endorsement", start=70, booked=77, endorsed=77),
        make_transaction(6, start=71, booked=72, loss=72),
    ]
    assert_same_rows(
        timing.compute_label_maturity(
            make_dataframe(spark, rows), waits=(7, 30)
        ).collect(),
        [
            ("has_claim_first_14", 7, 3, 1, 1 / 3),
            ("has_claim_first_14", 30, 3, 2, 2 / 3),
            ("has_endorsement_first_7", 7, 1, 1, 1.0),
            ("has_endorsement_first_7", 30, 1, 1, 1.0),
        ],
    )


def test_first_claim_hazard_has_a_row_for_every_week(spark):
    rows = [
        *(make_transaction(policy_id) for policy_id in range(1, 5)),
        make_transaction(1, booked=8, loss=6),
        make_transaction(1, booked=20, loss=15),
        make_transaction(2, "Cancel", booked=14),
        make_transaction(3, booked=35, loss=27),
    ]
    assert sorted(
        timing.compute_first_claim_hazard(make_dataframe(spark, rows)).collect()
    ) == [
        ("new business", 1, 4, 1, 0.25, 0.75),
        ("new business", 2, 3, 0, 0.0, 0.75),
        ("new business", 3, 3, 0, 0.0, 0.75),
        ("new business", 4, 2, 1, 0.5, 0.375),
        ("new business", 5, 1, 0, 0.0, 0.375),
        ("new business", 6, 1, 0, 0.0, 0.375),
    ]


def test_feature_drift_computes_psi_from_smoothed_proportions(spark):
    baseline_df, current_df = (
        make_dataframe(
            spark,
            [
                make_transaction(policy_id, signing_method=method)
                for policy_id, method in enumerate(methods, 1)
            ],
        )
        for methods in (["Paper", "Paper", "Paper", "ESign"], ["Paper", "App"])
    )
    proportions = [
        (1.5 / 3.5, 3.5 / 5.5),
        (0.5 / 3.5, 1.5 / 5.5),
        (1.5 / 3.5, 0.5 / 5.5),
    ]
    drift = {
        row.column_name: row[1:]
        for row in audits.feature_drift(baseline_df, current_df).collect()
    }
    assert drift.pop("signing_method") == pytest.approx(
        (3, 1, sum((a - b) * log(a / b) for a, b in proportions))
    )
    assert list(drift.values()) == [pytest.approx((1, 0, 0.0))] * 8


def test_label_leakage_flags_features_set_only_for_positive_labels(spark):
    rows = [
        make_transaction(policy_id, signing_method="Paper" if policy_id % 2 else "App")
        for policy_id in range(1, 7)
    ]
    rows += [make_transaction(policy_id, loss=5) for policy_id in (1, 2, 3)]
    rows += [
        make_transaction(policy_id, "Endorsement", endorsed=2)
        for policy_id in (1, 2, 4)
    ]
    leakage_df = audits.label_leaks(
        preparation.build_policy_features(make_dataframe(spark, rows)), min_policies=2
    )
    stats_by_feature = {row.feature: row[1:] for row in leakage_df.collect()}
    assert stats_by_feature["min_endorse_count"] == pytest.approx(
        (2, 2, sqrt(0.5), True)
    )
    assert stats_by_feature["signing_method_paper"] == pytest.approx(
        (3, 2, 1 / 3, False)
    )
    assert stats_by_feature["policy_vehicles"] == (6, 3, None, False)


def test_coverage_increase_must_precede_an_early_claim(spark):
    def make_term_transactions(
        policy_id, initial_coverages, endorsement_day, new_coverages, loss_day
    ):
        return [
            make_transaction(policy_id, policy_coverages_count=initial_coverages),
            make_transaction(
                policy_id,
                "Endorsement",
                endorsed=endorsement_day,
                policy_coverages_count=new_coverages,
            ),
            make_transaction(policy_id, loss=loss_day),
        ]

    cases = [(1, 2, 3, 4, 14), (2, 2, 5, 3, 5)]
    cases += [(3, 2, 3, 4, 15), (4, 2, 6, 4, 5), (5, 2, 3, 2, 5), (6, None, 3, 4, 5)]
    increases_df = investigations.find_coverage_increases_before_early_claim(
        make_dataframe(spark, [r for c in cases for r in make_term_transactions(*c)])
    )
    assert sorted(increases_df.collect()) == [
        (1, january_date(1), 2, january_date(4), january_date(15), 11),
        (2, january_date(1), 2, january_date(6), january_date(6), 0),
    ]


def test_gains_rank_by_descending_score_and_break_ties_by_policy_id(spark):
    scores = [(1, 0.9, 1), (3, 0.5, 1), (2, 0.5, 0), (4, 0.2, 0), (5, 0.1, 1)]
    schema = "model_name string, model_version int, policy_id long, probability double, label int"
    gains_df = score_log.gains(
        create_small_dataframe(
            spark, [("claim", 1, *score) for score in scores], schema
        )
    )
    assert [row[2:] for row in sorted(gains_df.collect())] == [
        (2, 1, 1, 0.9, 1.0, 1 / 3),
        (4, 1, 0, 0.5, 0.0, 1 / 3),
        (6, 1, 1, 0.5, 1.0, 2 / 3),
        (8, 1, 0, 0.2, 0.0, 2 / 3),
        (10, 1, 1, 0.1, 1.0, 1.0),
    ]


def test_endorsements_are_compared_with_the_last_known_state(spark):
    rows = [
        make_transaction(1),
        make_transaction(
            1,
            "Endorsement",
            booked=8,
            endorsed=7,
            policy_vehicles=10,
            agency_code="PLAIN",
        ),
        make_transaction(1, "Endorsement", booked=8, endorsed=7, policy_vehicles=9),
        make_transaction(1, "Endorsement", booked=None, endorsed=7, policy_vehicles=2),
        make_transaction(
            1, "Endorsement", endorsed=8, policy_vehicles=None, agency_code="Plain "
        ),
        make_transaction(
            1, "Endorsement", endorsed=20, policy_vehicles=3, agency_code=None
        ),
        make_transaction(1, loss=4, policy_vehicles=7),
        make_transaction(2, "Endorsement", endorsed=1),
    ]
    assert sorted(
        investigations.find_endorsement_changes(make_dataframe(spark, rows)).collect()
    ) == [
        (1, january_date(1), january_date(8), "policy_vehicles", "1", "9", True),
        (1, january_date(1), january_date(9), "agency_code", "plain", "plain ", False),
        (1, january_date(1), january_date(21), "policy_vehicles", "9", "3", False),
    ]


def test_history_is_sorted_by_policy_and_transaction_date_with_nulls_last(
    spark, tmp_path, like_a_cluster
):
    bookings = [(10, 9), (2, None), (2, 10), (None, 3), (2, 1), (10, 0)]
    rows = [
        make_transaction(policy_id, booked=booking_day)
        for policy_id, booking_day in bookings
    ]
    history_df = steps.sort_history(
        spark, write_tables(tmp_path, n_parts=3, policy_transactions=rows)
    )
    assert [
        (row.policy_id, row.policy_transaction_date) for row in history_df.collect()
    ] == [
        (0, january_date(4)),
        (2, january_date(2)),
        (2, january_date(11)),
        (2, None),
        (10, january_date(1)),
        (10, january_date(10)),
    ]
