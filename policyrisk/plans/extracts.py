"""CSV extract ingestion: validate headers, cast records to the schema, and quarantine invalid ones.

The input has one row per record (``file_id``, ``record_no``, ``record_text``), as stored in the
``extract_records`` table or produced by ``read_csv_records``. Each record is validated independently
against a small lookup of file layouts, so validation scales to files of any size.
"""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from policyrisk.functions.csv_text import split_record
from policyrisk.functions.names import to_sql_array, normalize_names
from policyrisk.functions.parsing import null_if_missing, parse_date, build_parse_sql
from policyrisk.operators.joins import Lookup
from policyrisk.operators.profiling import inferred_type
from policyrisk.schema import (
    DATE_COLUMNS,
    REQUIRED_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_TYPES,
)
from policyrisk.sources.csv_records import read_csv_records
from policyrisk.sources.store import Load, Store

TRANSACTIONS = "transactions"
QUARANTINE = "quarantine"
MANIFEST = "manifest"
QUARANTINE_COLUMNS = ("file_id", "record_no", "reason", "column_name", "record_text")


def check_headers(records: DataFrame) -> DataFrame:
    """Return each file's column names, missing and duplicate columns, ``usable`` flag and record count."""
    counts = records.groupBy("file_id").agg(
        count_if(col("record_no") != 0).alias("n_records")
    )
    files = _with_header_errors(counts.join(_parse_headers(records), "file_id", "left"))
    return files.select(
        "file_id",
        "column_names",
        "missing_columns",
        "colliding_columns",
        "usable",
        "n_records",
    )


def _parse_headers(records: DataFrame) -> DataFrame:
    names = normalize_names(split_record(col("record_text")))
    return records.filter("record_no = 0").select(
        "file_id", _prevent_inlining(names).alias("column_names")
    )


def _get_data_records(records: DataFrame) -> DataFrame:
    """Return the non-header records.

    Validation costs far more than a shuffle, so inputs with fewer files than cores are repartitioned.
    """
    data_records = records.filter("record_no <> 0")
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    return (
        data_records.repartition(parallelism)
        if len(records.inputFiles()) < parallelism
        else data_records
    )


def _with_header_errors(files: DataFrame) -> DataFrame:
    names = col("column_names")
    missing = array_except(F.expr(to_sql_array(REQUIRED_COLUMNS)), names)
    duplicates = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return (
        files.withColumn("column_names", coalesce(names, array()))
        .withColumn("missing_columns", sort_array(missing))
        .withColumn("colliding_columns", sort_array(array_distinct(duplicates)))
        .withColumn("usable", size("missing_columns") + size("colliding_columns") == 0)
    )


def _prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a generator so that Catalyst cannot inline it into downstream filters."""
    return explode(array(expr))


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer each file's column types from the records whose field count matches the header."""
    headers = _parse_headers(records)
    field_counts = Lookup(
        headers.select("file_id", array_size("column_names").alias("width")),
        ["file_id"],
    )
    field_values = (
        field_counts.attach(_get_data_records(records))
        .withColumn("fields", _prevent_inlining(split_record(col("record_text"))))
        .filter(array_size("fields") == col("width"))
        .select("file_id", posexplode("fields"))
        .withColumn("value", null_if_missing(col("col")))
    )
    header_columns = headers.select(
        "file_id", posexplode("column_names").alias("pos", "column_name")
    )
    return (
        field_values.unionByName(header_columns, allowMissingColumns=True)
        .groupBy("file_id", (col("pos") + 1).alias("column_no"))
        .agg(
            count("value").alias("n_values"),
            (count("col") - count("value")).alias("n_missing"),
            inferred_type("value").alias("inferred_type"),
        )
        .join(
            header_columns.withColumn("column_no", col("pos") + 1),
            ["file_id", "column_no"],
        )
        .select(
            "file_id",
            "column_no",
            "column_name",
            "n_values",
            "n_missing",
            "inferred_type",
        )
    )


def check_records(records: DataFrame) -> DataFrame:
    """Validate each non-header record and append its values as typed transaction columns.

    ``reason`` is the record's first validation error; the typed values are meaningful only when it is
    null. For an unparseable value, ``column_name`` identifies the column.
    """
    cells = transform("places", lambda index: null_if_missing(get("fields", index)))
    reason_sql = """CASE
        WHEN width IS NULL THEN 'bad_header'
        WHEN NOT array_size(fields) <=> width THEN 'bad_shape'
        WHEN array_contains(faults, 'bad_number') THEN 'bad_number'
        WHEN array_contains(faults, 'bad_date') THEN 'bad_date'
    END"""
    error_column_sql = f"get({to_sql_array(TRANSACTION_COLUMNS)}, int(array_position(faults, reason)) - 1)"
    cast_exprs = (
        f"try_cast(cells[{i}] AS {dtype}) AS {name}"
        for i, (name, dtype) in enumerate(TRANSACTION_TYPES.items())
    )
    return (
        _build_layout_lookup(records)
        .attach(_get_data_records(records))
        .withColumn("fields", _prevent_inlining(split_record(col("record_text"))))
        .withColumn("cells", _prevent_inlining(cells))
        .withColumn("faults", _prevent_inlining(_cell_errors()))
        .withColumn("reason", F.expr(reason_sql))
        .withColumn("column_name", F.expr(error_column_sql))
        .selectExpr(*QUARANTINE_COLUMNS, *cast_exprs)
    )


def _build_layout_lookup(records: DataFrame) -> Lookup:
    """Map each usable file to its field count and the index of each transaction column (-1 if absent)."""
    names_sql = to_sql_array(TRANSACTION_COLUMNS)
    indices_sql = f"transform({names_sql}, name -> int(array_position(column_names, name)) - 1) AS places"
    valid_headers = _with_header_errors(_parse_headers(records)).filter("usable")
    return Lookup(
        valid_headers.selectExpr("file_id", "size(column_names) AS width", indices_sql),
        ["file_id"],
    )


def _cell_errors() -> Column:
    """Return an array with the parse error for each element of ``cells``, or null where there is none."""
    dtypes = (
        "date" if name in DATE_COLUMNS else dtype
        for name, dtype in TRANSACTION_TYPES.items()
    )
    reasons = {
        "int": "bad_number",
        "bigint": "bad_number",
        "double": "bad_number",
        "date": "bad_date",
    }
    when_clauses = " ".join(
        f"WHEN kind = '{dtype}' THEN nvl2({build_parse_sql('cell', dtype)}, NULL, '{reason}')"
        for dtype, reason in reasons.items()
    )
    error_sql = (
        f"CASE WHEN cell IS NULL OR kind = 'string' THEN NULL {when_clauses} END"
    )
    return F.expr(
        f"zip_with(cells, {to_sql_array(dtypes)}, (cell, kind) -> {error_sql})"
    )


def get_accepted_records(checked: DataFrame) -> DataFrame:
    """Return the valid records as transactions, with ``file_id`` and ``record_no`` for lineage."""
    return checked.filter("reason IS NULL").selectExpr(
        *TRANSACTION_COLUMNS, "file_id", "record_no"
    )


def get_rejected_records(checked: DataFrame) -> DataFrame:
    """Return the invalid records with their raw text and rejection reason."""
    return checked.filter("reason IS NOT NULL").selectExpr(*QUARANTINE_COLUMNS)


def load_records(
    records: DataFrame, load: Load, append: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write and return the transactions and quarantine tables, validating each record only once."""
    write = load.append if append else load.replace
    rejected_text = when(isnotnull("reason"), col("record_text"))
    checked = check_records(records).withColumn("record_text", rejected_text)
    checked.persist(StorageLevel.DISK_ONLY)
    try:
        return write(TRANSACTIONS, get_accepted_records(checked)), write(
            QUARANTINE, get_rejected_records(checked)
        )
    finally:
        checked.unpersist()


def ingest(records: DataFrame, output_path: str) -> DataFrame:
    """Load the records into the store at ``output_path`` and return the accepted transactions."""
    with Store(records.sparkSession, output_path).load() as load:
        transactions, _ = load_records(records, load)
    return transactions.selectExpr(*TRANSACTION_COLUMNS)


def ingest_files(
    spark: SparkSession, paths: str | Sequence[str], output_path: str
) -> DataFrame:
    """Run ``ingest`` on a directory, glob pattern or list of CSV files."""
    return ingest(read_csv_records(spark, paths), output_path)


def build_manifest(
    headers: DataFrame, transactions: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return accepted and rejected counts and the booking date range per file in ``check_headers``."""
    booking_date = parse_date("policy_transaction_date")
    accepted_stats = transactions.groupBy("file_id").agg(
        count("*").alias("n_accepted"),
        F.min(booking_date).alias("first_booked"),
        F.max(booking_date).alias("last_booked"),
    )
    rejected_counts = quarantine.groupBy("file_id").agg(count("*").alias("n_rejected"))
    return (
        headers.join(accepted_stats, "file_id", "left")
        .join(rejected_counts, "file_id", "left")
        .fillna(0, ["n_accepted", "n_rejected"])
        .select(
            "file_id",
            "usable",
            "n_accepted",
            "n_rejected",
            "first_booked",
            "last_booked",
        )
    )
