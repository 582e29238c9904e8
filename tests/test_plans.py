"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from policyrisk.catalog import QUERIES
from policyrisk.plans import incremental, preparation, transactions
from policyrisk.plans.promotion import ModelRegistry
from policyrisk.plans.tiers import Tiers
from policyrisk.sources.store import Store
from policyrisk.sources.tables import read_feed, read_transactions
from tests.tables import make_dataframe, make_transaction

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def width(node):
    return int(re.search(r"(?:Input|Output) \[(\d+)\]", node)[1])


def test_flags_read_five_columns_and_shuffle_once(spark, sample_dir, nodes):
    flags_df = QUERIES["policy_event_flags"](spark, sample_dir)
    assert [width(scan) for scan in nodes(flags_df, "Scan")] == [5]
    assert len(nodes(flags_df, "Exchange")) == 1


def test_preparation_shuffles_wide_rows_only_twice(spark, sample_dir, nodes):
    prepared_df = preparation.prepare(read_transactions(spark, sample_dir))
    assert sum(width(scan) > 10 for scan in nodes(prepared_df, "Scan")) == 1
    assert sum(width(shuffle) > 20 for shuffle in nodes(prepared_df, "Exchange")) == 2
    assert not nodes(
        prepared_df, r"Window|\w*Python|CartesianProduct|BroadcastNestedLoopJoin"
    )


def test_preparation_uses_one_full_and_one_column_pruned_transaction_scan(
    spark, sample_dir, nodes, written
):
    dfs = [preparation.prepare(read_transactions(spark, sample_dir)), *written]
    scans = [
        scan for df in dfs for scan in nodes(df, "Scan") if "transaction_type" in scan
    ]
    assert sorted(map(width, scans)) == [9, 58]


def test_first_non_null_does_not_shuffle_wide_rows(spark, sample_dir, nodes):
    shuffles = nodes(QUERIES["first_non_null"](spark, sample_dir), "Exchange")
    assert not any("prior_insurance_company" in shuffle for shuffle in shuffles)


def test_incremental_load_does_not_shuffle_stored_history(
    spark, awkward_dir, tmp_path, nodes, written
):
    store = Store(spark, tmp_path)
    incremental.merge_transactions(store, read_feed(spark, awkward_dir))
    incremental.merge_transactions(store, read_transactions(spark, awkward_dir))
    assert any(
        folder.endswith(".retired") for folder in store.folders(incremental.HISTORY)
    )
    assert all(
        width(shuffle) == 2
        for shuffle in nodes(incremental.read_history(store), "Exchange")
    )

    (lookup_df,) = [
        df for df in written if any("/history/" in path for path in df.inputFiles())
    ]
    history_scan = nodes(lookup_df, "Scan")[0]
    assert width(history_scan) == 3 and "In(booking_month" in history_scan
    operators = [
        node.split()[1] for node in nodes(lookup_df, "Exchange|BroadcastHashJoin")
    ]
    assert operators[0] == "BroadcastHashJoin"


def test_refresh_pushes_down_key_range_and_does_not_scan_prepared_table(
    spark, tmp_path, nodes, written
):
    store = Store(spark, tmp_path)
    incremental.refresh_prepared(
        store,
        make_dataframe(spark, [make_transaction(policy) for policy in range(1, 9)]),
    )
    (applied_dir,), (prepared_dir,) = store.folders(incremental.APPLIED), store.folders(
        incremental.PREPARED
    )
    written.clear()
    incremental.refresh_prepared(
        store, make_dataframe(spark, [make_transaction(7, loss=3)])
    )

    def find_dfs_reading(folder):
        return [df for df in written if any(folder in path for path in df.inputFiles())]

    (lookup_df,) = find_dfs_reading(applied_dir)
    assert "GreaterThanOrEqual(owner,7)" in nodes(lookup_df, "Scan")[0] and not nodes(
        lookup_df, "Exchange"
    )
    assert not find_dfs_reading(prepared_dir)


def test_row_numbering_adds_no_extra_shuffle(spark, sample_dir, nodes):
    numbered_df = transactions.sorted_history(read_transactions(spark, sample_dir))
    assert sum(width(shuffle) > 20 for shuffle in nodes(numbered_df, "Exchange")) == 1


def test_review_queue_applies_group_limit_before_shuffle(spark, sample_dir, nodes):
    limits = nodes(
        QUERIES["agency_review_queue"](spark, sample_dir), "WindowGroupLimit"
    )
    assert any("Partial" in limit for limit in limits)


def test_records_are_parsed_once_for_all_validation_checks(spark, sample_dir, nodes):
    rejected_df = QUERIES["rejected_extract_records"](spark, sample_dir)
    assert (
        sum(node.count("regexp_extract_all") for node in nodes(rejected_df, r"\w+"))
        == 1
    )
    assert not any(
        "hashpartitioning" in shuffle for shuffle in nodes(rejected_df, "Exchange")
    )


def test_registry_reuses_prepared_policies_for_identical_tiers(spark, tmp_path):
    raw_df = make_dataframe(
        spark,
        [
            make_transaction(policy, territory_code=min(policy, 2))
            for policy in range(1, 5)
        ],
    )
    registry = ModelRegistry(spark, tmp_path)
    cached_df = registry.policies(raw_df, Tiers.learn(raw_df))
    assert registry.policies(raw_df, Tiers.learn(raw_df)) is cached_df
    other_tiers_df = registry.policies(
        raw_df, Tiers.learn(raw_df.filter("policy_id < 3"))
    )
    assert {row.territory_group for row in cached_df.collect()} == {
        "decile_1",
        "decile_5",
    }
    assert {row.territory_group for row in other_tiers_df.collect()} == {"decile_3"}
