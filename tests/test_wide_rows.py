"""Test that wide rows are deduplicated, joined and sorted with few shuffles. All transactions are synthetic."""

import pytest

from policyrisk import session
from policyrisk.catalog import QUERIES
from policyrisk.operators import copies, sorting
from policyrisk.plans import audits, incremental, preparation, transactions
from policyrisk.sources.store import Store
from policyrisk.sources.tables import read_transactions, create_small_dataframe
from tests.comparing import assert_same_rows
from tests.tables import make_dataframe, make_transaction, write_tables
from tests.test_plans import width

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [make_transaction(policy) for policy in [*range(1, 41), 7, 7]]
    return write_tables(tmp_path_factory.mktemp("copied"), policy_transactions=rows)


@pytest.fixture
def compared(monkeypatch):
    """Record how many duplicate candidates each detector call selects for full-row comparison."""
    candidate_counts = []
    original_suspects = copies.DuplicateDetector.suspects

    def spy_suspects(detector, df):
        candidates_df = original_suspects(detector, df)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(copies.DuplicateDetector, "suspects", spy_suspects)
    return candidate_counts


@pytest.mark.parametrize("n_words", [1, copies.BITMAP_WORDS])
def test_drop_duplicate_rows_matches_distinct_regardless_of_bitmap_saturation(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(copies, "BITMAP_WORDS", n_words)
    edge_cases = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("b", "b", -0.0),
        ("c", "c", 0.0),
        ("c", "c", -0.0),
    ]
    edge_cases += [(None, None, None), ("n", "n", float("nan"))] * 2
    regular_rows = [("p", "q", float(i % 150)) for i in range(200)]
    df = create_small_dataframe(
        spark, edge_cases + regular_rows, "`a.b` string, count string, x double"
    )
    actual_df = copies.drop_duplicate_rows(df)
    expected_df = df.distinct()
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_enrich_compares_only_duplicates_and_bounds_join_partition_size(
    spark, data_dir, nodes, compared, monkeypatch
):
    raw_df = read_transactions(spark, data_dir)
    expected = preparation.enrich(raw_df).collect()
    assert len(expected) == 40 and compared == [3]
    monkeypatch.setattr(session, "MAX_SORTED_ROWS_PER_TASK", 3)
    enriched_df = preparation.enrich(raw_df)
    (shuffle,) = [
        node
        for node in nodes(enriched_df, "Exchange")
        if width(node) > 20 and "_slice" in node
    ]
    assert ", 14)" in shuffle
    assert_same_rows(enriched_df.collect(), expected)


def test_sort_in_runs_sorts_locally_without_shuffle(
    spark, nodes, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    monkeypatch.setattr(sorting, "RUN_BYTES", 40 * 8)
    sorted_runs_df = sorting.sort_in_runs(spark.range(99, -1, -1, 1), "id")
    assert [row.id for row in sorted_runs_df.collect()] == [
        *range(60, 100),
        *range(20, 60),
        *range(20),
    ]
    assert not nodes(sorted_runs_df, "Exchange|Sort")


def test_initial_refresh_compares_only_duplicates(spark, data_dir, compared):
    assert QUERIES["refresh_prepared_policies"](spark, data_dir).count() == 40
    assert sum(compared) == 3


def test_policy_rows_are_numbered_across_partitions_without_extra_shuffle(
    spark, nodes, written, monkeypatch
):
    monkeypatch.setattr(session, "MAX_SORTED_ROWS_PER_TASK", 10)
    rows = [
        make_transaction(policy)
        | {
            "policy_transaction_date": txn_date,
            "transaction_type": txn_type,
            "term": term,
        }
        for policy, n_terms in ((3, 1), (None, 1), (2, 10))
        for txn_date in (None, "2/1/2023", "12/1/2022")
        for txn_type in ("Renewal", None, "cancel")
        for term in range(n_terms)
    ]
    numbered = transactions.sorted_history(make_dataframe(spark, rows)).collect()
    assert not any(
        "rangepartitioning" in node for df in written for node in nodes(df, "Exchange")
    )
    expected = [
        (policy, i + 1)
        for policy, n_rows in ((0, 9), (2, 90), (3, 9))
        for i in range(n_rows)
    ]
    assert [(row.policy_id, row.seq_no) for row in numbered] == expected
    sort_keys = [
        (r.policy_id, str(r.policy_transaction_date or "~"), r.transaction_type or "~")
        for r in numbered
    ]
    assert sort_keys == sorted(sort_keys)


def test_building_compacted_history_compares_only_duplicates(spark, data_dir, compared):
    assert QUERIES["compact_stored_history"](spark, data_dir).count() == 40
    assert sum(compared) == 3


def test_history_sort_partition_count_scales_with_row_count(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(session, "MAX_SORTED_ROWS_PER_TASK", 4)
    sorted_df = QUERIES["sort_history"](spark, data_dir)
    assert [row.policy_id for row in sorted_df.collect()] == list(range(1, 41))
    assert sorted_df.rdd.getNumPartitions() == 10


def test_audit_compares_only_exact_and_near_duplicates(spark, compared):
    cities = ["Miami", "Miami", "MIAMI", "Tampa", "Ocala"]
    rows = [make_transaction(1, garaging_city=city) for city in cities] + [
        make_transaction(2),
        make_transaction(3),
    ]
    assert audits.duplicate_rows(make_dataframe(spark, rows)).collect() == [
        (1, 5, 4, 3, 1, 1)
    ]
    assert compared == [3]


def test_initial_merge_avoids_full_partition_sort(
    spark, data_dir, nodes, written, tmp_path
):
    store = Store(spark, tmp_path)
    incremental.merge_transactions(store, read_transactions(spark, data_dir))
    assert not any(nodes(df, "Sort") for df in written)
    assert incremental.read_history(store).count() == 40


@pytest.mark.parametrize(
    "name", ["dedup_rows", "clean_transactions", "day_difference", "calendar_names"]
)
def test_queries_compare_only_duplicates(spark, data_dir, compared, name):
    assert QUERIES[name](spark, data_dir).count() == 40
    assert compared == [3]


def test_prepare_and_join_compares_only_duplicates(spark, data_dir, compared):
    scores_df = create_small_dataframe(
        spark, [(7, 0.5)], "policy_id long, chance double"
    )
    rows = preparation.prepare_and_join(
        read_transactions(spark, data_dir), scores_df
    ).collect()
    assert len(rows) == 40 and [row.policy_id for row in rows if row.chance] == [7]
    assert compared == [3]


def test_prepare_and_join_deduplicates_only_opening_transaction_types(spark, compared):
    endorsement = make_transaction(1) | {"transaction_type": "Endorsement"}
    raw_df = make_dataframe(spark, [make_transaction(1), endorsement] * 2)
    scores_df = create_small_dataframe(
        spark, [(1, 0.5)], "policy_id long, chance double"
    )
    assert preparation.prepare_and_join(raw_df, scores_df).count() == 1
    assert compared == [2]
