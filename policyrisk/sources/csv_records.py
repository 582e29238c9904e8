"""Read CSV files as numbered records, independent of file size and input split boundaries.

Lines end at LF, CRLF or CR, which also terminate a record outside quoted fields. A quote at the start
of a field opens a quoted field. The next unescaped (not doubled) quote must close it and be followed
by a comma or the end of a line. Otherwise the opening quote is *unclosed*: its record ends with that
line, and the next line starts a new record. Blank lines between records are skipped.

Spark's CSV source only supports multiline fields by reading each file in a single task. This module
reads files as text, in blocks that are Spark's usual input splits, and classifies lines in two scans.
The backward scan determines whether a quote left open after a line would be closed. The forward scan
then determines whether one is open. Each scan runs within blocks, then across per-block summaries.

In the forward scan, each line or block is a transition on the quote state (1 inside quotes, 0 outside):
it ``sets`` the state to a constant, ``flips`` it, or leaves it unchanged.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    split,
    struct,
    when,
)

from policyrisk.functions.csv_text import closes_quote, ends_in_quotes
from policyrisk.sources.files import HadoopFileSystem
from policyrisk.sources.scratch import materialize

BLOCK_KEY = ["file_id", "block"]

# Files are split on LF. Files above this size with CR but no LF in their first bytes are split on CR.
LARGE_FILE_BYTES = 256 * 2**20
BEGINNING_BYTES = 2**16


def read_csv_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return one row per record: ``file_id`` (the file path), 0-based ``record_no`` and ``record_text``."""
    return recover_records(spark, paths).select("file_id", "record_no", "record_text")


def recover_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read records like ``read_csv_records``, adding the 1-based first ``line_no`` and an ``unclosed`` flag.

    The result is materialized because loading reads headers and data records separately.
    """
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("line")
    lines = _with_cumulative_transitions(
        _with_quote_transitions(materialize(_read_lines(spark, paths))), block_window
    )
    lines = lines.join(_compute_block_start_states(lines), BLOCK_KEY)

    starts_in_quotes = _state_before(col("entry_state")) == 1
    has_open_quote = when(starts_in_quotes, col("open_from_inside")).otherwise(
        col("open_from_outside")
    )
    record_continues = coalesce(has_open_quote, lit(False)) & col("would_close")
    running_record_count = count_if(~starts_in_quotes & ~col("is_blank")).over(
        block_window
    )
    lines = lines.select(
        "file_id",
        (col("earlier_records") + running_record_count - 1).alias("record_no"),
        (col("earlier_lines") + row_number().over(block_window)).alias("line_no"),
        "text",
        (coalesce(has_open_quote, lit(True)) & ~record_continues).alias("unclosed"),
        (starts_in_quotes | record_continues).alias("is_piece"),
        "is_blank",
    )
    sorted_lines = array_sort(collect_list(struct("line_no", "text")))
    multiline_records = (
        lines.filter("is_piece")
        .groupBy("file_id", "record_no")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["text"], "").alias("text"),
            bool_or("unclosed").alias("unclosed"),
        )
    )
    records = (
        lines.filter("NOT is_piece AND NOT is_blank")
        .select(multiline_records.columns)
        .unionByName(multiline_records)
    )
    record_text = _strip_line_endings("text").alias("record_text")
    return materialize(
        records.select("file_id", "record_no", "line_no", record_text, "unclosed")
    )


def _strip_line_endings(text: str) -> Column:
    return btrim(text, lit("\r\n"))


def _read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each line with its position in the file and its effect on the quote state.

    ``text`` retains the trailing line terminator, or the preceding one in files split on CR.
    """
    file_id = col("_metadata.file_path")
    value = col("value")
    block_columns = [
        file_id.alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
    ]
    cr_delimited_files = _find_large_files_without_lf(spark, paths)

    terminated = concat(value, lit("\n"))
    split_lines = when(
        value.contains("\r"), split(terminated, r"(?<=\r)(?!\n)")
    ).otherwise(array(terminated))
    lines = spark.read.text(paths, lineSep="\n").filter(
        ~file_id.isin(cr_delimited_files)
    )
    lines = lines.select(*block_columns, explode(split_lines).alias("text"))
    if cr_delimited_files:
        split_lines = regexp_extract_all(
            concat(lit("\r"), value), lit(r"(?:\r\n?|\n)[^\r\n]*+"), 0
        )
        cr_lines = spark.read.text(paths, lineSep="\r").filter(
            file_id.isin(cr_delimited_files)
        )
        lines = lines.union(cr_lines.select(*block_columns, explode(split_lines)))

    text = col("bare")
    has_quote = text.contains('"')
    return lines.withColumn("bare", _strip_line_endings("text")).select(
        *BLOCK_KEY,
        monotonically_increasing_id().alias("line"),
        "text",
        (btrim(text, lit(" \t")) == "").alias("is_blank"),
        (has_quote & ends_in_quotes(text)).alias("open_from_outside"),
        (~has_quote | ends_in_quotes(concat(lit('"'), text))).alias("open_from_inside"),
        when(has_quote, closes_quote(text)).alias("closes"),
    )


def _find_large_files_without_lf(
    spark: SparkSession, paths: str | Sequence[str]
) -> list[str]:
    listing = (
        spark.read.format("binaryFile")
        .load(paths)
        .filter(col("length") > LARGE_FILE_BYTES)
    )
    large_files = listing.select("path", "_metadata.file_path").collect()

    def is_cr_delimited(file) -> bool:
        sample = HadoopFileSystem(spark, file.path).head(file.path, BEGINNING_BYTES)
        return b"\r" in sample and b"\n" not in sample

    with ThreadPoolExecutor() as pool:
        return [
            file.file_path
            for file, uses_cr in zip(
                large_files, pool.map(is_cr_delimited, large_files)
            )
            if uses_cr
        ]


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Run the backward scan, adding ``would_close`` and the derived ``sets`` and ``flips`` columns."""

    def next_quote_closes(partition_columns: list[str], order: str) -> Column:
        lookahead_window = (
            Window.partitionBy(*partition_columns)
            .orderBy(desc(order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("closes", ignorenulls=True).over(lookahead_window)

    first_quote_closes = min_by("closes", when(isnotnull("closes"), col("line")))
    blocks = lines.groupBy(*BLOCK_KEY).agg(first_quote_closes.alias("closes"))
    closes_later = next_quote_closes(["file_id"], "block").alias("closes_later")
    blocks = materialize(blocks.select(*BLOCK_KEY, closes_later))

    would_close = coalesce(
        next_quote_closes(BLOCK_KEY, "line"), "closes_later", lit(False)
    )
    from_outside, from_inside = (
        expr(f"int(open_from_{side} IS TRUE AND would_close)")
        for side in ("outside", "inside")
    )
    lines = lines.join(blocks, BLOCK_KEY).withColumn("would_close", would_close)
    return lines.select("*", *_state_transition(from_outside, from_inside))


def _state_transition(from_outside: Column, from_inside: Column) -> list[Column]:
    return [
        when(from_outside == from_inside, from_outside).alias("sets"),
        (from_outside > from_inside).cast("int").alias("flips"),
    ]


def _with_cumulative_transitions(
    transitions: DataFrame, order: WindowSpec
) -> DataFrame:
    """Add the cumulative effect of all preceding transitions, for use by ``_state_before``."""
    preceding_window = order.rowsBetween(Window.unboundedPreceding, -1)
    transitions = transitions.withColumn(
        "flipped", coalesce(F.sum("flips").over(preceding_window), lit(0))
    )
    anchor = last(col("sets") + col("flipped"), ignorenulls=True).over(preceding_window)
    return transitions.withColumn("anchor", anchor)


def _state_before(initial: Column) -> Column:
    return (coalesce("anchor", initial) + col("flipped")) % 2


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and its record and line offsets within the file."""

    def compute_exit_state(initial_state: int) -> Column:
        state_after = coalesce(
            "sets", (_state_before(lit(initial_state)) + col("flips")) % 2
        )
        return max_by(state_after, "line")

    def count_record_starts(initial_state: int) -> Column:
        return count_if((_state_before(lit(initial_state)) == 0) & ~col("is_blank"))

    blocks = lines.groupBy(*BLOCK_KEY).agg(
        *_state_transition(compute_exit_state(0), compute_exit_state(1)),
        array(count_record_starts(0), count_record_starts(1)).alias("records"),
        count("*").alias("n_lines"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    entry_state = _state_before(lit(0)).cast("int")
    record_count = get("records", entry_state)
    start_states = _with_cumulative_transitions(blocks, file_window).select(
        *BLOCK_KEY,
        entry_state.alias("entry_state"),
        (F.sum(record_count).over(file_window) - record_count).alias("earlier_records"),
        (F.sum("n_lines").over(file_window) - col("n_lines")).alias("earlier_lines"),
    )
    return materialize(start_states)
