"""Test that loads into stored tables are atomic, idempotent and order-independent."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from policyrisk.plans import incremental, preparation
from policyrisk.queries import incremental as queries
from policyrisk.session import run_concurrently
from policyrisk.sources.scratch import materialize, scratch_scope, get_scratch_root
from policyrisk.sources.store import Load, Store
from policyrisk.sources.tables import (
    read_feed,
    read_score_log,
    read_transactions,
    create_small_dataframe,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import write_part_file, make_dataframe, make_transaction, write_tables


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "k string, v int")


def test_keys_are_inserted_replaced_and_deleted(spark, store):
    store.publish(
        "t", pairs(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("kept", 5))
    )
    snapshot_df = store.read("t")
    with store.load("2025/01: first") as load:
        load.upsert("t", pairs(spark, ("a", 6), (None, 7)), ["k"])
    with store.load() as load:
        load.replace_keys(
            "t", pairs(spark, ("b", 0)).select("k"), pairs(spark, ("c", 8))
        )

    expected = [("a", 6), (None, 7), ("c", 8), ("kept", 5)]
    assert_same_rows(store.read("t").collect(), expected)
    store.compact("t")
    assert_same_rows(store.read("t").collect(), expected)
    assert (len(store.folders("t")), len(store.unused_folders("t"))) == (1, 5)
    assert store.holds("2025/01: first") and snapshot_df.count() == 5


def test_failed_load_leaves_tables_unchanged(spark, store):
    store.publish("t", pairs(spark, ("a", 1)))
    with pytest.raises(SimulatedJobFailure), store.load("second") as load:
        load.upsert("t", pairs(spark, ("a", 2)), ["k"])
        load.append("u", pairs(spark, ("b", 3)))
        raise SimulatedJobFailure
    assert store.read("t").collect() == [("a", 1)]
    assert not store.holds("second") and not store.has_table("u")


def test_concurrent_writer_is_detected(spark, store):
    with pytest.raises(RuntimeError, match="Another writer"), store.load():
        Store(spark, store.path).publish("t", pairs(spark, ("a", 1)))
    assert not store.has_table("t") and store.unused_folders("t") == []


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_tombstones_are_written_only_for_replaced_keys(spark, store):
    store.publish("t", pairs(spark, ("a", 1), ("b", 5)))
    with store.load() as load:
        load.upsert("t", pairs(spark, ("c", 1)), ["k"])
    with store.load() as load:
        load.merge("t", pairs(spark, ("b", 4), ("d", 1)), ["k"], col("v"))
    assert not any(folder.endswith(".retired") for folder in store.folders("t"))

    with store.load() as load:
        load.merge("t", pairs(spark, ("a", 2), ("e", 1)), ["k"], col("v"))
    assert [
        row.k for row in spark.read.parquet(load.folder("t", ".retired")).collect()
    ] == ["a"]
    assert dict(store.read("t").collect()) == {"a": 2, "b": 5, "c": 1, "d": 1, "e": 1}


def test_tombstones_over_broadcast_limit_are_applied_and_trigger_compaction(
    spark, store, monkeypatch
):
    store.publish("t", pairs(spark, ("a", 1), ("a", 2), (None, 3), ("b", 4)))
    with store.load() as load:
        load.upsert("t", pairs(spark, ("a", 5), (None, 6)), ["k"])
    store.tidy("t")
    assert len(store.folders("t")) == 3

    monkeypatch.setattr("policyrisk.sources.store.MAX_BROADCAST_BYTES", 10)
    uncompacted_df = store.read("t")
    store.tidy("t")
    assert len(store.folders("t")) == 1
    for df in (uncompacted_df, store.read("t")):
        assert_same_rows(df.collect(), [("a", 5), (None, 6), ("b", 4)])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        paths = [Path(path.removeprefix("file://")) for path in scoped_df.inputFiles()]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths) and outer_df.count() == 3


def test_history_is_the_same_for_reversed_repeated_and_compacted_loads(
    spark, awkward_dir, store
):
    loads = incremental.split_loads_by_time(
        read_feed(spark, awkward_dir), "received_at", 2
    )
    assert len(loads) == 2
    for batch_df in reversed([read_transactions(spark, awkward_dir), *loads]):
        incremental.merge_transactions(store, batch_df)
        store.compact(incremental.HISTORY)
        incremental.merge_transactions(store, batch_df.repartition(3))
        assert len(store.folders(incremental.HISTORY)) == 1
    incremental.merge_transactions(store, read_feed(spark, awkward_dir))
    assert_matches_sql(
        incremental.read_history(store), awkward_dir, "merge_feed_into_history"
    )


def test_older_scores_never_replace_newer_ones(spark, awkward_dir, store):
    for batch_df in reversed(
        incremental.split_loads_by_time(
            read_score_log(spark, awkward_dir), "scored_at", 3
        )
    ):
        incremental.upsert_latest_scores(store, batch_df)
    assert_matches_sql(
        incremental.read_latest_scores(store), awkward_dir, "upsert_latest_scores"
    )


def test_distinct_loads_with_same_row_count_and_time_range_are_all_applied(
    spark, tmp_path
):
    for name in ("claim", "endorsement"):
        score = dict(
            model_name=name,
            model_version=1,
            scored_at=datetime(2019, 3, 1),
            probability=0.5,
        )
        score_log = [
            score | {"score_id": policy, "policy_id": policy} for policy in range(10)
        ]
        data_dir = write_tables(tmp_path / name, score_log=score_log)
        latest_df = queries.upsert_latest_scores(
            spark, data_dir, output=str(tmp_path / "out"), n_loads=1
        )
    assert latest_df.count() == 20


@pytest.mark.parametrize(
    "query", [queries.merge_feed_into_history, queries.refresh_prepared_policies]
)
def test_extract_is_reprocessed_after_rows_are_appended(spark, tmp_path, query):
    data_dir = write_tables(tmp_path / "in")
    for policy in (1, 2):
        write_part_file(data_dir, "policy_transactions", [make_transaction(policy)])
        assert query(spark, data_dir, output=str(tmp_path / "out")).count() == policy
    assert not list((tmp_path / "out").glob("*/*.retired"))


def test_incremental_refresh_matches_full_rebuild_after_failure(
    spark, store, monkeypatch
):
    territories = {1: 10, 2: 10, 3: 20, 4: 20, 5: 20, None: 30}
    existing_rows = [
        make_transaction(policy, territory_code=code)
        for policy, code in territories.items()
    ]
    incoming_rows = [
        existing_rows[2],
        make_transaction(3, loss=5, territory_code=20),
        make_transaction(4, "Cancel", territory_code=20),
        make_transaction(0, "Endorsement", endorsed=1, territory_code=30),
        *(make_transaction(policy, territory_code=10) for policy in range(6, 12)),
    ]
    incremental.refresh_prepared(store, make_dataframe(spark, existing_rows))
    before = store.read(incremental.PREPARED).collect()

    def fail_job(*_):
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Load, "replace_keys", fail_job)
        incremental.refresh_prepared(store, make_dataframe(spark, incoming_rows))
    assert_same_rows(store.read(incremental.PREPARED).collect(), before)

    incremental.refresh_prepared(store, make_dataframe(spark, incoming_rows))
    incremental.refresh_prepared(store, make_dataframe(spark, incoming_rows))
    after = store.read(incremental.PREPARED).collect()
    assert_same_rows(
        after,
        preparation.prepare(
            make_dataframe(spark, existing_rows + incoming_rows)
        ).collect(),
    )
    first_policy_tiers = [
        r.territory_group for rows in (before, after) for r in rows if r.policy_id == 1
    ]
    assert first_policy_tiers == ["decile_3", "decile_1"]
