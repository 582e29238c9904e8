"""Test streaming jobs across restarts with late, duplicate and out-of-order rows."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from policyrisk import rules
from policyrisk.ml.boosting import Settings
from policyrisk.operators import joins
from policyrisk.plans import extracts
from policyrisk.plans.training import TrainingSet
from policyrisk.queries import streams
from policyrisk.sources.store import Store
from policyrisk.sources.tables import read_transactions
from policyrisk.streaming import runtime
from policyrisk.streaming.extracts import start_file_loading
from tests.comparing import assert_matches_sql
from tests.tables import (
    write_part_file,
    make_csv_file,
    make_extract_records,
    make_message,
    make_transaction,
    write_tables,
)


def read_table_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def remove_last_batch_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(output_dir, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restart(spark, query, data_dir, output_dir, table, input_batches):
    """Run the query after each input batch. The second is backdated a year and follows a micro-batch replay."""
    for run_index, rows in enumerate(input_batches):
        if run_index:
            remove_last_batch_commit(output_dir)
        os.utime(
            write_part_file(data_dir, table, rows),
            (time.time() - run_index * 365 * 86_400,) * 2,
        )
        result_df = query(spark, data_dir, output=str(output_dir))
    return result_df


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_clean_transactions,
        streams.stream_policy_flags,
        streams.stream_endorsement_claim_alerts,
        streams.stream_agency_daily_activity,
    ],
)
def test_feed_streams_match_batch_results_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr("policyrisk.sources.store.MAX_FOLDERS", 2)
    history = read_table_rows(awkward_dir, "policy_transactions")
    feed = read_table_rows(awkward_dir, "transaction_feed")
    random.Random(7).shuffle(feed)
    data_dir = write_tables(tmp_path / "in", policy_transactions=history)
    input_batches = [feed[:200], feed[170:]]
    result_df = run_with_restart(
        spark, query, data_dir, tmp_path / "out", "transaction_feed", input_batches
    )
    assert_matches_sql(result_df, data_dir, query.__name__)


def test_stream_is_partially_deduplicated_before_single_state_store(spark, tmp_path):
    feed = [make_message(1, make_transaction(1))] * 500 + [
        make_message(2, make_transaction(None))
    ]
    stream_df = runtime.read_feed_stream(
        spark, write_tables(tmp_path / "in", n_parts=2, transaction_feed=feed)
    )
    query = runtime.append_to_files(
        runtime.deduplicate_stream(stream_df, ["policy_id"]), str(tmp_path), "out", None
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (2, 1)


def test_stream_joins_lookup_over_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    lookup = joins.Lookup(
        spark.range(3).selectExpr("id AS policy_id", "id * 2 AS twice"), ["policy_id"]
    )
    feed = [
        make_message(i, make_transaction(policy))
        for i, policy in enumerate([1, 1, 2, 7])
    ]
    stream_df = runtime.read_feed_stream(
        spark, write_tables(tmp_path / "in", n_parts=2, transaction_feed=feed)
    )
    joined_df = lookup.attach(stream_df.select("policy_id"))
    runtime.append_to_files(joined_df, str(tmp_path), "out", None).awaitTermination()
    assert sorted(spark.read.parquet(str(tmp_path / "out")).collect()) == [
        (1, 2),
        (1, 2),
        (2, 4),
        (7, None),
    ]


def test_redelivered_files_are_loaded_exactly_once(spark, awkward_dir, tmp_path):
    records = read_table_rows(awkward_dir, "extract_records")
    input_batches = [
        [r for r in records if r["file_id"] >= 2],
        [r for r in records if r["file_id"] <= 2],
    ]
    data_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    query = streams.stream_extract_files
    manifest_df = run_with_restart(
        spark, query, data_dir, output_dir, "extract_records", input_batches
    )

    assert_matches_sql(manifest_df, awkward_dir, "stream_extract_files")
    stored_counts = (
        Store(spark, output_dir).read(t).count()
        for t in (extracts.TRANSACTIONS, extracts.QUARANTINE)
    )
    assert (
        tuple(stored_counts)
        == manifest_df.groupBy().sum("n_accepted", "n_rejected").first()
    )

    write_part_file(
        data_dir,
        "extract_records",
        make_extract_records(2, ["a straggler"], first_no=999),
    )
    with pytest.raises(StreamingQueryException, match="File 2 was loaded before"):
        query(spark, data_dir, output=str(output_dir))


def test_new_files_are_ingested_from_landing_dir(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    rows = [
        make_transaction(1, garaging_address_2="two\nlines"),
        make_transaction(2, booked=9, term="unk"),
    ]
    (landing_dir / "first [a] 50%.csv").write_text("\n".join(make_csv_file(rows)))
    start_file_loading(spark, str(landing_dir), output_dir).awaitTermination()
    remove_last_batch_commit(output_dir)
    (landing_dir / "second.csv").write_text(
        "\n".join(make_csv_file(rows, ["policy_id"]))
    )
    start_file_loading(spark, str(landing_dir), output_dir).awaitTermination()

    store = Store(spark, output_dir)
    manifest_rows = sorted(store.read(extracts.MANIFEST).collect())
    assert [row[1:4] for row in manifest_rows] == [(True, 1, 1), (False, 0, 2)]
    assert [
        row.garaging_address_2 for row in store.read(extracts.TRANSACTIONS).collect()
    ] == ["two\nlines"]


def test_new_business_is_scored_once_with_the_saved_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    training_set = TrainingSet.of(
        read_transactions(spark, awkward_dir), rules.ENDORSEMENT_MODEL
    )
    training_set.fit(Settings(n_estimators=5)).save(spark, str(output_dir / "model"))
    monkeypatch.delattr(TrainingSet, "fit")

    new_business = make_transaction(
        None, "NEW BUSINESS", agency_code="never seen", rating_program="never seen"
    )
    ineligible_rows = [
        make_transaction(5, "Renewal"),
        make_transaction(6, loss=3),
        make_transaction(7, end=0),
    ]
    first_batch = [
        make_message(1, new_business),
        *(make_message(i, row) for i, row in enumerate(ineligible_rows, 2)),
    ]
    second_batch = [
        make_message(1, new_business),
        make_message(8, new_business),
        make_message(9, make_transaction(9, start=None, end=None)),
    ]
    query = streams.stream_score_new_business
    data_dir = write_tables(tmp_path / "in")
    result_df = run_with_restart(
        spark,
        query,
        data_dir,
        output_dir,
        "transaction_feed",
        [first_batch, second_batch],
    )

    scores = sorted(result_df.collect())
    assert [row[:2] for row in scores] == [(1, 0), (8, 0), (9, 9)]
    assert scores[0][2:] == scores[1][2:] and 0 < scores[2].endorsement_probability < 1
