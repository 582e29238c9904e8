"""Tests for reading and writing CSV files on disk."""

import csv
import gzip
import random
from pathlib import Path

import pytest

from policyrisk.plans import extracts, report
from policyrisk.sources import csv_records
from policyrisk.sources.csv_files import read_csv, write_csv
from policyrisk.sources.csv_records import read_csv_records
from policyrisk.sources.store import Store
from policyrisk.sources.tables import (
    read_score_log,
    read_transactions,
    create_small_dataframe,
)
from tests import brute_force
from tests.tables import (
    EDGE_CASE_VALUES,
    make_csv_file,
    make_csv_record,
    make_transaction,
)


def read_records_by_file(spark, directory):
    records_by_file = {}
    for path, record_no, text in sorted(
        read_csv_records(spark, str(directory)).collect()
    ):
        file_records = records_by_file.setdefault(path.rsplit("/", 1)[1], [])
        assert record_no == len(file_records)
        file_records.append(text)
    return records_by_file


@pytest.mark.parametrize("block_bytes", [97, 10**6])
def test_reads_records_across_block_boundaries(spark, settings, tmp_path, block_bytes):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    rng = random.Random(5)
    values = [*EDGE_CASE_VALUES["string"], '"\n"', ',"\n\n",', "\n", "long line\n" * 30]
    records = [make_csv_record(rng.choices(values, k=3)) for _ in range(120)]
    (tmp_path / "unix.csv").write_bytes("\n".join(records).encode())
    (tmp_path / "windows.csv").write_bytes(
        ("\r\n".join(records) + "\r\n").encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(records).encode()))
    assert read_records_by_file(spark, tmp_path) == {
        path.name: records for path in tmp_path.iterdir()
    }


def test_unescaped_quote_does_not_affect_other_records(spark, tmp_path):
    # The unescaped quote (inch mark) in the second record is a synthetic error.
    records = ["a,b", '1,5" nail', '2,"two\nlines"', "3,x"]
    (tmp_path / "f.csv").write_text("\n".join(records))
    assert read_records_by_file(spark, tmp_path) == {"f.csv": records}


@pytest.mark.parametrize("block_bytes", [3000, 50_000, 10**7])
def test_unclosed_quote_quarantines_only_one_record(
    spark, settings, tmp_path, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    header, *records = make_csv_file(
        [make_transaction(policy_id) for policy_id in range(1000)]
    )
    # The unclosed quote and the blank lines are synthetic errors.
    records[3] = records[3].replace("Plain", '"Plain', 1)
    (tmp_path / "f.csv").write_text("\n".join(["", header, " \t", *records, "", ""]))
    assert (
        extracts.ingest_files(
            spark, str(tmp_path / "f.csv"), str(tmp_path / "out")
        ).count()
        == 999
    )
    (rejected,) = Store(spark, tmp_path / "out").read(extracts.QUARANTINE).collect()
    assert (rejected.record_no, rejected.reason, rejected.record_text) == (
        4,
        "bad_shape",
        records[3],
    )


@pytest.mark.parametrize("block_bytes", [61, 10**6])
def test_records_match_reference_parser_on_random_text(
    spark, settings, monkeypatch, tmp_path, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", block_bytes)
    monkeypatch.setattr(csv_records, "BEGINNING_BYTES", 4)
    rng = random.Random(8)
    # Synthetic fuzz input covering every kind of line ending and malformed quoting.
    tokens = [*'",aé \n\n\r', ',"', '",', '""', "\r\n", '\n"', '"\n', "plain\n" * 25]
    prefixes = {
        "unix.csv": "a\n",
        "blank.csv": "\n\r\n",
        "mac.csv": "a\rb\r",
        "quoted.csv": '"',
    }
    contents = {
        name: prefix + "".join(rng.choices(tokens, k=150))
        for name, prefix in prefixes.items()
    }
    for name, text in (contents | {"empty.csv": ""}).items():
        (tmp_path / name).write_bytes(text.encode())

    recovered = csv_records.recover_records(spark, str(tmp_path)).collect()
    actual = [(Path(path).name, *rest) for path, *rest in recovered]
    records = {
        name: brute_force.parse_csv_records(text) for name, text in contents.items()
    }
    expected = [
        (name, i, *record)
        for name in contents
        for i, record in enumerate(records[name])
    ]
    assert sorted(actual) == sorted(expected)


def test_csv_is_read_in_parallel_when_multiline_is_disabled(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    (tmp_path / "t.csv").write_text("\n".join(["n", *map(str, range(1000))]))
    df = read_csv(spark, str(tmp_path), "n int", multi_line=False)
    assert df.rdd.getNumPartitions() > 1 and sorted(
        row.n for row in df.collect()
    ) == list(range(1000))


def test_ingest_directory_loads_valid_records_and_quarantines_invalid(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    rows = [
        make_transaction(1, garaging_address_2='Lot "B",\nrear\\'),
        make_transaction(2, term="unk"),
    ]
    (landing_dir / "good.csv").write_text("\n".join(make_csv_file(rows)))
    (landing_dir / "short.csv").write_text(
        "\n".join(make_csv_file(rows[1:], ["policy_id"]))
    )

    accepted_df = extracts.ingest_files(spark, str(landing_dir), output_dir)
    assert accepted_df.select("policy_id", "garaging_address_2").collect() == [
        (1, 'Lot "B",\nrear\\')
    ]
    quarantined_rows = sorted(
        Store(spark, output_dir).read(extracts.QUARANTINE).collect()
    )
    assert [(Path(row.file_id).name, *row[1:4]) for row in quarantined_rows] == [
        ("good.csv", 2, "bad_number", "term"),
        ("short.csv", 1, "bad_header", None),
    ]


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text('n,x.y,code,none\n1,2,7,\nN/A,2.5,"7, b",NULL\n')
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("n", "bigint"),
        ("x.y", "double"),
        ("code", "string"),
        ("none", "string"),
    ]
    assert df.collect() == [(1, 2.0, "7", None), (None, 2.5, "7, b", None)]


def test_strings_round_trip_through_spark_and_python_csv_readers(spark, tmp_path):
    rows = list(enumerate(text for text in EDGE_CASE_VALUES["string"] if text))
    df = create_small_dataframe(spark, rows, "n int, text string")
    write_csv(df.coalesce(1), str(tmp_path / "t"))
    assert sorted(read_csv(spark, str(tmp_path / "t"), df.schema).collect()) == rows
    (part_file,) = (tmp_path / "t").glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        assert [
            (int(row["n"]), row["text"]) for row in csv.DictReader(csv_file)
        ] == rows


def test_rerun_replaces_report(spark, awkward_dir, tmp_path):
    raw_df = read_transactions(spark, awkward_dir)
    score_log_df = read_score_log(spark, awkward_dir)
    first_df = report.publish_logged_scores(raw_df, score_log_df, str(tmp_path))
    second_df = report.publish_logged_scores(
        raw_df, score_log_df.filter("policy_id < 50"), str(tmp_path)
    )
    current_df = read_csv(
        spark, report.report_folder(spark, str(tmp_path)), first_df.schema
    )
    assert 0 < current_df.count() == second_df.count() < first_df.count()
    assert (
        len(current_df.columns) == 78 and current_df.columns[74] == "claim_probability"
    )


def test_interrupted_publish_keeps_pointer_on_complete_version(
    spark, awkward_dir, tmp_path, monkeypatch
):
    raw_df = read_transactions(spark, awkward_dir)
    score_log_df = read_score_log(spark, awkward_dir)
    n_rows = report.publish_logged_scores(raw_df, score_log_df, str(tmp_path)).count()

    def write_partial_and_interrupt(df, path):
        write_csv(df.limit(1), path)
        raise KeyboardInterrupt

    monkeypatch.setattr(report, "write_csv", write_partial_and_interrupt)
    with pytest.raises(KeyboardInterrupt):
        report.publish_logged_scores(raw_df, score_log_df, str(tmp_path))

    csv_rows = []
    for part_file in (
        tmp_path / (tmp_path / report.REPORT_POINTER).read_text().strip()
    ).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            csv_rows += csv.DictReader(csv_file)
    assert len(csv_rows) == report.read_report(spark, tmp_path).count() == n_rows
