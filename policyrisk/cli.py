"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from policyrisk.catalog import QUERIES
from policyrisk.plans import extracts, report
from policyrisk.session import build_session
from policyrisk.sources.scratch import scratch_scope
from policyrisk.sources.store import Store
from policyrisk.streaming.extracts import start_file_loading


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("policyrisk").setLevel(logging.INFO)
    args = vars(_build_parser().parse_args(argv))
    args.pop("command")(**args)


def score(csv: str, output: str) -> None:
    """Tune both models on CSV extracts and publish the scoring report."""
    spark = build_session()
    with scratch_scope(spark):
        report.score_files(spark, csv, output)
    _print_ingestion_summary(Store(spark, output))
    print(f"Report: {report.report_folder(spark, output)}")


def ingest(csv: str, output: str) -> None:
    """Load CSV extracts into a typed table and quarantine invalid records."""
    spark = build_session()
    with scratch_scope(spark):
        extracts.ingest_files(spark, csv, output)
    _print_ingestion_summary(Store(spark, output))


def watch(csv: str, output: str, every: str | None) -> None:
    """Incrementally load the CSV files added to a folder since the last run."""
    start_file_loading(build_session(), csv, output, every).awaitTermination()


def queries() -> None:
    """List the available queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def query(name: str, data_dir: str, output: str | None) -> None:
    """Run a query on a folder of input tables and show the first result rows."""
    spark, query_fn = build_session(), QUERIES[name]
    with scratch_scope(spark):
        if "output" in inspect.signature(query_fn).parameters:
            result = query_fn(spark, data_dir, output=output)
        elif output:
            result = Store(spark, output).publish(name, query_fn(spark, data_dir))
        else:
            result = query_fn(spark, data_dir)
        result.show()


def compact(output: str, table: str) -> None:
    """Compact a stored table into a single version and list the unused folders."""
    store = Store(build_session(), output)
    store.compact(table)
    print(*store.unused_folders(table), sep="\n")


def _print_ingestion_summary(store: Store) -> None:
    n_accepted, n_rejected = (
        store.read(t).count() for t in (extracts.TRANSACTIONS, extracts.QUARANTINE)
    )
    print(f"Records: {n_accepted} accepted, {n_rejected} in quarantine")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="policyrisk", description="Early-event risk for policies."
    )
    subparsers = parser.add_subparsers(required=True)
    command_parsers = {}
    for command in (score, ingest, watch, queries, query, compact):
        command_parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__
        )
        command_parsers[command].set_defaults(command=command)

    for command in (score, ingest, watch):
        command_parsers[command].add_argument(
            "csv", help="folder or pattern of CSV files"
        )
    for command in (score, ingest, watch, compact):
        command_parsers[command].add_argument(
            "output", help="folder of the stored results"
        )
    command_parsers[watch].add_argument(
        "--every", help="keep running at this interval, e.g. '5 minutes'"
    )
    command_parsers[compact].add_argument("table")
    command_parsers[query].add_argument(
        "name", choices=QUERIES, metavar="name", help="see 'queries'"
    )
    command_parsers[query].add_argument("data_dir", help="folder of the input tables")
    command_parsers[query].add_argument(
        "--output", help="folder in which to store the results"
    )
    return parser
