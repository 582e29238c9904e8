"""Test the prepared table and feature matrices on policy histories with hand-computed results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from policyrisk import rules
from policyrisk.operators.encoding import (
    MAX_LEVELS,
    MAX_LEVELS_SETTING,
    Encoding,
    TooManyLevels,
)
from policyrisk.plans import history, preparation, transactions
from policyrisk.plans.matrices import CLAIMS_MATRIX, MatrixSpec
from policyrisk.queries import preparation as queries
from policyrisk.queries import steps
from policyrisk.schema import OPTIONAL_COLUMNS, POLICY_ID
from policyrisk.sources.store import Store
from tests.comparing import fetch_sql_rows
from tests.tables import make_dataframe, make_transaction

# Policy ID -> inputs (end day, endorsement days, loss days, extra transaction) and expected values
# (three flags, two endorsement counts, prepared row count). Days are offsets from the policy start date.
POLICY_HISTORY_CASES = {
    1: ((181, [], [], None), (0, 0, 0, None, None, 1)),
    2: ((181, [7], [14], None), (1, 1, 0, 1, None, 1)),
    3: ((181, [8], [15], None), (0, 0, 0, None, None, 1)),
    4: ((181, [-2], [-1], None), (1, 1, 0, 1, None, 1)),
    5: ((181, [], [100, 175], None), (0, 0, 0, None, None, 1)),
    6: ((181, [20, 20, 170, 180], [167, 175], None), (0, 0, 1, None, 2, 1)),
    7: ((181, [10], [5], None), (0, 1, 0, 0, None, 1)),
    8: ((181, [5], [5], None), (1, 1, 0, 1, None, 1)),
    9: ((181, [], [5], None), (0, 1, 0, None, None, 1)),
    10: ((181, [], [], ("Cancel", 0)), (0, 0, 0, None, None, 0)),
    11: ((181, [], [], ("Cancel", 30)), (0, 0, 0, None, None, 1)),
    12: ((0, [], [], None), (0, 0, 0, None, None, 0)),
    13: ((None, [], [175], None), (0, 0, 0, None, None, 1)),
    14: ((181, [], [], ("Renewal", 1)), (0, 0, 0, None, None, 2)),
    15: ((181, [], [190], None), (0, 0, 1, None, None, 1)),
}


def test_policy_histories_match_hand_computed_results(spark):
    rows = []
    for policy, (
        (end, endorsements, losses, extra_transaction),
        _,
    ) in POLICY_HISTORY_CASES.items():
        rows.append(make_transaction(policy, end=end))
        rows += [
            make_transaction(policy, "Endorsement", d, end=end, endorsed=d)
            for d in endorsements
        ]
        rows += [make_transaction(policy, booked=d, end=end, loss=d) for d in losses]
        rows += (
            [make_transaction(policy, *extra_transaction, end=end)]
            if extra_transaction
            else []
        )
    raw_df = make_dataframe(spark, rows)

    summary_df = history.summarize_policies(raw_df).select(
        POLICY_ID, *rules.FLAGS, *rules.HISTORY_COUNTS[:2]
    )
    prepared_ids = [row.policy_id for row in preparation.prepare(raw_df).collect()]
    actual = {
        policy: (*values, prepared_ids.count(policy))
        for policy, *values in summary_df.collect()
    }
    assert actual == {
        policy: expected for policy, (_, expected) in POLICY_HISTORY_CASES.items()
    }


def test_clean_drops_only_exact_duplicates(spark):
    city_rows = [
        make_transaction(1, garaging_city=city) for city in ("Miami", "Miami", "MIAMI")
    ]
    cleaned_df = transactions.clean(
        make_dataframe(
            spark, [*city_rows, make_transaction(None), make_transaction(None)]
        )
    )
    actual = sorted(cleaned_df.select(POLICY_ID, "garaging_city").collect())
    assert actual == [(0, "plain"), (1, "miami"), (1, "miami")]


def test_features_take_first_non_null_per_column_with_null_dates_last(spark):
    rows = [
        make_transaction(
            1,
            booked=0,
            written_premium_incr=-40.0,
            rating_program="B",
            agency_type=None,
        ),
        make_transaction(
            1,
            booked=0,
            written_premium_incr=-40.0,
            rating_program="A",
            agency_type=None,
        ),
        make_transaction(
            1, booked=9, written_premium_incr=80.5, rating_program="0", agency_type=None
        ),
        make_transaction(
            1, booked=None, written_premium_incr=1.0, agency_type="Online"
        ),
    ]
    (policy,) = preparation.build_policy_features(make_dataframe(spark, rows)).collect()
    assert (policy.written_premium_amt, policy.rating_program) == (80.5, "a")
    assert (policy.agency_type, policy.policy_start_dow) == ("online", "Tuesday")


def test_prepare_validates_required_columns_and_fills_optional_columns(spark):
    raw_df = make_dataframe(spark, [make_transaction(1)])
    assert len(preparation.prepare(raw_df.drop(*OPTIONAL_COLUMNS)).first()) == 74
    with pytest.raises(ValueError, match="missing: agency_code, term"):
        preparation.prepare(raw_df.drop("term", "agency_code"))


def test_invalid_dates_are_logged_or_raise_in_strict_mode(spark, awkward_dir, caplog):
    queries.clean_transactions(spark, awkward_dir)
    assert "date texts are invalid" in caplog.text
    with pytest.raises(PySparkException, match="Invalid date in"):
        queries.clean_transactions(spark, awkward_dir, strict=True).collect()


@pytest.mark.parametrize(
    "query, table, width",
    [
        (queries.enrich_transactions, "enriched", 68),
        (queries.opening_transactions, "openings", 61),
        (queries.prepare_policies, "prepared", 74),
    ],
)
def test_stored_tables_keep_all_columns(
    spark, awkward_dir, tmp_path, query, table, width
):
    result_df = query(spark, awkward_dir, output=str(tmp_path))
    stored_df = Store(spark, tmp_path).read(table)
    assert (len(stored_df.columns), stored_df.count()) == (width, result_df.count())


def test_history_files_are_globally_sorted(
    spark, awkward_dir, tmp_path, like_a_cluster
):
    queries.sorted_policy_history(spark, awkward_dir, output=str(tmp_path))
    (folder,) = Store(spark, tmp_path).folders("sorted_history")
    parts = [
        pq.read_table(path).to_pylist() for path in sorted(Path(folder).glob("part-*"))
    ]
    sort_keys = [(row[POLICY_ID], row["seq_no"]) for part in parts for row in part]
    assert sort_keys == sorted(sort_keys)
    assert sum(any(row[POLICY_ID] == 1 for row in part) for part in parts) > 1


def test_one_hot_matrices_and_feature_vectors_match_indicator_lists(
    spark, awkward_dir, tmp_path
):
    reference_rows = {
        row[POLICY_ID]: row for row in fetch_sql_rows(awkward_dir, "claims_matrix")
    }
    indicators = {name for row in reference_rows.values() for name in row["indicators"]}
    expected = {
        policy: {name: row[name] for name in (POLICY_ID, *rules.NUMERIC_COLUMNS)}
        | {name: int(name in row["indicators"]) for name in indicators}
        for policy, row in reference_rows.items()
    }
    queries.claims_matrix(spark, awkward_dir, output=str(tmp_path))
    for wide_df in (
        Store(spark, tmp_path).read("claims_matrix"),
        steps.one_hot(spark, awkward_dir),
    ):
        assert {row[POLICY_ID]: row.asDict() for row in wide_df.collect()} == expected

    excluded_columns = (
        POLICY_ID,
        rules.EARLY_CLAIM,
        rules.LATE_CLAIM,
        "max_endorse_count",
    )
    feature_columns = [name for name in wide_df.columns if name not in excluded_columns]
    vectors = {
        row[POLICY_ID]: row.features
        for row in steps.assemble_features(spark, awkward_dir).collect()
    }
    assert vectors == {
        policy: [row[name] for name in feature_columns]
        for policy, row in expected.items()
    }


def test_matrix_has_one_named_column_per_level_at_any_cardinality(spark, tmp_path):
    n_levels = MAX_LEVELS + 1
    matrix = MatrixSpec("notes", (), ("note",))
    store = Store(spark, tmp_path)
    policies_df = spark.range(n_levels, numPartitions=1).selectExpr(
        "id AS policy_id", "string(id) AS note"
    )
    matrix.publish(policies_df, store)

    ids_by_indicator = {}
    for part_df in matrix.read_parts(store):
        files = [path.removeprefix("file://") for path in part_df.inputFiles()]
        table = pq.read_table(files, columns=part_df.columns)
        ids = table[POLICY_ID].to_numpy()
        assert len(ids) == n_levels
        ids_by_indicator |= {
            name: ids.repeat(table[name].to_numpy()).tolist()
            for name in part_df.columns[1:]
        }
    assert ids_by_indicator == {
        f"note_{policy}": [policy] for policy in range(n_levels)
    }

    matrix.publish(policies_df.limit(2), store)
    assert [part_df.columns for part_df in matrix.read_parts(store)] == [
        [POLICY_ID, "note_0", "note_1"]
    ]


def test_encoding_max_levels_is_configurable(spark, settings):
    df = spark.range(5)
    settings({MAX_LEVELS_SETTING: 4})
    with pytest.raises(TooManyLevels, match=MAX_LEVELS_SETTING):
        Encoding.learn(df, [], ["id"])
    assert len(Encoding.learn(df, [], ["id"], max_levels=5).levels) == 5


def test_prepare_as_of_ignores_rows_booked_after_cutoff(spark):
    past_rows = [
        make_transaction(1),
        make_transaction(2, booked=10, start=40, territory_code=2),
        make_transaction(3),
    ]
    excluded_rows = [
        make_transaction(1, booked=11, loss=2, garaging_address_2="Rear"),
        make_transaction(2, "Cancel", booked=40, start=40),
        make_transaction(3, booked=None, loss=1),
        *(
            make_transaction(policy, booked=11, territory_code=2)
            for policy in range(4, 9)
        ),
    ]
    snapshot_df = preparation.prepare_as_of(
        make_dataframe(spark, past_rows + excluded_rows), date(2019, 1, 11)
    )
    assert sorted(snapshot_df.collect()) == sorted(
        preparation.prepare(make_dataframe(spark, past_rows)).collect()
    )


def test_new_policies_are_encoded_with_stored_vocabulary(spark, awkward_dir, tmp_path):
    queries.category_levels(spark, awkward_dir, output=str(tmp_path))
    vocabulary_df = Store(spark, tmp_path).read("vocabulary")
    new_df = preparation.build_policy_features(
        make_dataframe(spark, [make_transaction(1, rating_program="Never seen")])
    )
    row = CLAIMS_MATRIX.wide_like(new_df, vocabulary_df).first().asDict()
    assert set(row) == {
        POLICY_ID,
        *rules.NUMERIC_COLUMNS,
        *(level.indicator for level in vocabulary_df.collect()),
    }
    assert row["agency_type_plain"] == 1
    assert not any(
        value for name, value in row.items() if name.startswith("rating_program_")
    )
