"""End-to-end CLI tests, from CSV input to the published report."""

from functools import partial
from pathlib import Path

from policyrisk import cli
from policyrisk.catalog import QUERIES
from policyrisk.ml.search import SearchConfig
from policyrisk.plans import report
from policyrisk.sources.csv_files import read_csv
from policyrisk.sources.scratch import get_scratch_root
from policyrisk.sources.store import Store
from tests.tables import make_csv_file, make_transaction


def list_scratch_files(spark):
    return {path for path in Path(get_scratch_root(spark)).rglob("*") if path.is_file()}


def test_score_command_reads_csv_files_and_writes_csv_report(
    spark, tmp_path, capsys, monkeypatch
):
    short_search = SearchConfig(
        n_estimators=(8,), learning_rate=(0.3,), max_depth=(1, 2)
    )
    monkeypatch.setattr(
        report, "score_files", partial(report.score_files, search=short_search)
    )
    rows = [
        make_transaction(p, signing_method="Paper" if p % 2 else "ESign")
        for p in range(1, 101)
    ]
    rows += [make_transaction(p, "Endorsement", endorsed=3) for p in range(1, 101, 2)]
    (tmp_path / "book.csv").write_text("\n".join([*make_csv_file(rows), "too,short"]))

    scratch_files_before = list_scratch_files(spark)
    cli.main(["score", str(tmp_path / "*.csv"), str(tmp_path / "out")])
    assert list_scratch_files(spark) == scratch_files_before
    ingest_summary, report_line = capsys.readouterr().out.splitlines()
    assert ingest_summary == "Records: 150 accepted, 1 in quarantine"
    report_df = read_csv(spark, report_line.removeprefix("Report: "))
    predictions = dict(
        report_df.select("policy_id", "endorsement_prediction").collect()
    )
    assert predictions == {policy_id: policy_id % 2 for policy_id in range(1, 101)}


def test_query_can_be_listed_run_and_stored(spark, awkward_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    cli.main(["query", "filter_funnel", awkward_dir, "--output", str(tmp_path)])
    assert "deduplicated" in capsys.readouterr().out
    assert Store(spark, tmp_path).read("filter_funnel").count() == 5
