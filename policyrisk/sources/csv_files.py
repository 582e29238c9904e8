"""Read and write CSV tables whose files share a header, such as the published report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from policyrisk.functions.names import quoted
from policyrisk.functions.parsing import null_if_missing
from policyrisk.operators.profiling import unpivot_columns, inferred_type

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep output files small, since a multiline CSV file is not splittable and is read by a single task.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as UTF-8 CSV files with headers. Fails if the directory exists."""
    df.write.options(**CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share a header, failing on malformed records.

    With a schema, only empty fields are null. Without one, tokens such as ``N/A`` are null too,
    and each column is inferred as the narrowest of bigint, double and string that fits all its values.

    With ``multi_line``, each file is read by a single task. Disable it when no field contains a line
    break to read large files in parallel. ``read_csv_records`` can read multiline files in parallel.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.csv(path)
    df = df.withColumns(
        {name: null_if_missing(col(quoted(name))) for name in df.columns}
    )
    types_df = (
        unpivot_columns(df, df.columns)
        .groupBy("column_name")
        .agg(inferred_type("value"))
    )
    numeric_types = {
        name: dtype
        for name, dtype in types_df.collect()
        if dtype in ("bigint", "double")
    }
    return df.withColumns(
        {name: col(quoted(name)).cast(dtype) for name, dtype in numeric_types.items()}
    )
