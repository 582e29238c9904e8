"""The scoring report: every prepared row with its policy's two scores, published as CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when, zeroifnull

from policyrisk import rules
from policyrisk.functions.values import row_fingerprint
from policyrisk.ml.search import SearchConfig
from policyrisk.plans import extracts, score_log
from policyrisk.plans.models import score_columns, with_predictions
from policyrisk.plans.preparation import (
    PREPARED_COLUMNS,
    aggregate_by_policy,
    join_policies,
    prepare,
    prepare_and_join,
)
from policyrisk.plans.tiers import Tiers
from policyrisk.plans.training import TrainingSet
from policyrisk.schema import POLICY_ID, TRANSACTION_TYPES
from policyrisk.sources.csv_files import read_csv, write_csv
from policyrisk.sources.csv_records import read_csv_records
from policyrisk.sources.files import HadoopFileSystem
from policyrisk.sources.store import Load, Store

REPORT = "report"
# Single-line file in the output directory that holds the relative path of the current report version.
REPORT_POINTER = "report.current"
MODEL_NAMES = tuple(model.name for model in rules.MODELS)
REPORT_COLUMNS = (*PREPARED_COLUMNS, *score_columns(*MODEL_NAMES))


def score_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    output: str,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Run the full pipeline on a directory, glob or list of CSV files, writing to the store at ``output``."""
    return score_records(read_csv_records(spark, paths), output, search)


def score_records(
    records: DataFrame, output: str, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Load CSV records, prepare the policies, tune both models, and score every policy.

    Writes the accepted transactions, quarantined records, prepared table, trials, models, scores and
    report to the store at ``output``. On success, they atomically replace the previous run's outputs.
    Returns the report rows with ``is_holdout``.
    """
    with Store(records.sparkSession, output).load() as load:
        raw, _ = extracts.load_records(records, load)
        tiers = Tiers.learn(raw)
        prepared = load.replace("prepared", prepare(raw, tiers))

        training_set = TrainingSet(aggregate_by_policy(prepared), tiers, rules.MODELS)
        models, trials = training_set.tune(search)
        models.write(load)
        load.replace("trials", trials)

        scores = load.replace(
            "scores", models.score(training_set.policies, POLICY_ID, "is_holdout")
        )
        report = join_policies(prepared, scores, prepared)
        _write_report(report, load)
    _update_report_pointer(load)
    return report.selectExpr(*REPORT_COLUMNS, "is_holdout")


def publish_logged_scores(raw: DataFrame, log: DataFrame, output: str) -> DataFrame:
    """Publish the report from the latest logged scores, and return it as read back from the CSV.

    Policies missing a valid score for either model are excluded. A rerun replaces the report.
    """
    probabilities = (
        F.max(when(col("model_name") == name, col("probability"))).alias(
            f"{name}_probability"
        )
        for name in MODEL_NAMES
    )
    latest_scores = score_log.get_latest_scores(
        log.filter(col("model_name").isin(*MODEL_NAMES))
    )
    scores = with_predictions(
        latest_scores.groupBy(POLICY_ID).agg(*probabilities), *MODEL_NAMES
    )
    report = prepare_and_join(raw, scores).dropna(subset=score_columns(*MODEL_NAMES))
    with Store(raw.sparkSession, output).load() as load:
        published_report = _write_report(report, load)
    _update_report_pointer(load)
    return published_report


def report_folder(spark: SparkSession, output: str) -> str:
    """Return the CSV directory of the current report version at ``output``."""
    output = str(output).rstrip("/")
    fs = HadoopFileSystem(spark, output)
    if not fs.exists(f"{output}/{REPORT_POINTER}"):
        raise FileNotFoundError(f"No report has been published in {output}")
    return f"{output}/{fs.head(f'{output}/{REPORT_POINTER}', 4096).decode().strip()}"


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the current report via the pointer file, as external tools do. Dates and derived columns stay strings."""
    schema = ", ".join(
        f"{name} {TRANSACTION_TYPES.get(name, 'string')}" for name in REPORT_COLUMNS
    )
    return read_csv(spark, report_folder(spark, output), schema)


def compare_report_versions(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Diff two report versions, returning each policy's row counts, predictions and change ``status``.

    A policy is unchanged if both versions have the same multiset of rows, compared by fingerprint.
    """
    fingerprint = row_fingerprint(dict(old_report.dtypes)).alias("content")
    prediction_columns = [f"{name}_prediction" for name in MODEL_NAMES]
    prefixed_reports = (
        report.select(
            POLICY_ID, fingerprint, lit(1).alias(f"{side}_rows"), *prediction_columns
        ).withColumnsRenamed({name: f"{side}_{name}" for name in prediction_columns})
        for side, report in (("old", old_report), ("new", new_report))
    )
    row_counts = [
        zeroifnull(F.sum(name)).alias(name) for name in ("old_rows", "new_rows")
    ]
    prefixed_predictions = [
        f"{side}_{name}" for name in prediction_columns for side in ("old", "new")
    ]
    aggregations = [
        *row_counts,
        *(F.max(col(name).cast("int")).alias(name) for name in prefixed_predictions),
    ]
    status = """CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
        WHEN same_rows THEN 'unchanged' ELSE 'changed' END AS status"""
    return (
        DataFrame.unionByName(*prefixed_reports, allowMissingColumns=True)
        .groupBy(POLICY_ID, "content")
        .agg(*aggregations)
        .groupBy(POLICY_ID)
        .agg(
            *aggregations, every(col("old_rows") == col("new_rows")).alias("same_rows")
        )
        .selectExpr(POLICY_ID, status, "old_rows", "new_rows", *prefixed_predictions)
    )


def _update_report_pointer(committed_load: Load) -> None:
    """Atomically point to a fully written report version. Older versions are retained for in-flight readers."""
    store = committed_load.store
    relative_path = committed_load.folder(REPORT).removeprefix(f"{store.path}/")
    store.files.set_text(f"{store.path}/{REPORT_POINTER}", f"{relative_path}\n")


def _write_report(df: DataFrame, load: Load) -> DataFrame:
    report = df.selectExpr(*REPORT_COLUMNS)
    write_csv(report, load.folder(REPORT))
    return read_csv(df.sparkSession, load.folder(REPORT), report.schema)
