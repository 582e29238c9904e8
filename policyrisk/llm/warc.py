"""Read and write WARC archives as a table of chunks, keeping row size bounded for any payload.

Each row is one chunk of a record, keyed by ``record_id`` and ``chunk_no``. Reads and writes are
streamed, so archives can be read, filtered and rewritten without loading a full record into memory.
Tasks open files directly through PyArrow, so the folder must be accessible from all executors:
``hdfs://``, ``s3://``, ``gs://`` or a mounted path.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    expr,
    greatest,
    lit,
    lpad,
    posexplode,
    regexp_extract,
    sequence,
    sha1,
    sha2,
    substring,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policyrisk.llm.rows import column
from policyrisk.llm.warc_format import FIELDS, read_chunks, write_records
from policyrisk.operators.joins import Lookup, salted_join
from policyrisk.sources.scratch import materialize

CHUNK_BYTES = 2**20
BATCH_BYTES = 2**23
BATCH_ROWS = 2048

WRITE_COLUMNS = [*FIELDS, "http_header", "payload_bytes", "chunk_no", "data"]
CHUNK_SCHEMA = (
    f"archive string, {' string, '.join(FIELDS)} string, http_header binary, payload_bytes long, "
    "chunk_no long, data binary, is_last boolean, bytes_so_far long, digest_so_far string"
)

PAGE_RECORD_PREFIX = "urn:x-page:"
HTTP_RESPONSE = "application/http; msgtype=response"
HTML_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

# The base32 alphabets used by Spark and by RFC 4648.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_page_chunks(
    pages: DataFrame,
    date: str,
    page_id: str = "page_id",
    url: str = "url",
    html: Column | str = "html",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked WARC record per page, with capture date ``date``, for ``write_archives``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes a response, and the others become revisit records that refer to it and store no payload.
    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Duplicate rows are all
    written, and different pages with the same id become separate records. A page with a null id is
    always a response, identified by its payload hash. Other columns are ignored.
    """
    payload = coalesce(column(html).cast("binary"), lit(b""))
    pages = pages.select(
        column(page_id).alias("id"),
        column(url).cast("string").alias("url"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    original_id = F.max(
        when(F.length("payload") >= min_revisit_bytes, col("id"))
    ).alias("original")
    duplicates = materialize(
        pages.groupBy("content").agg(original_id, count("*").alias("n")).where("n > 1")
    )
    pages = Lookup(duplicates.drop("n"), ["content"]).attach(
        pages, census=duplicates, census_rows=col("n")
    )

    is_revisit = col("id") < col("original")
    records = pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        coalesce(
            _build_record_id("id"), concat(lit("urn:sha256:"), F.hex("content"))
        ).alias("record_id"),
        lit(date).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        when(is_revisit, _build_record_id("original")).alias("refers_to"),
        sha1("payload").alias("payload_digest"),
        lit(HTTP_RESPONSE).alias("content_type"),
        lit(HTML_HEADER).alias("http_header"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    length = F.length("payload")
    chunk_starts = sequence(lit(1), greatest(length, lit(1)), lit(chunk_bytes))
    return (
        records.withColumn(
            "payload_digest", concat(lit("sha1:"), _hex_to_base32("payload_digest"))
        )
        .select("*", posexplode(chunk_starts).alias("chunk_no", "start"))
        .withColumns(
            {
                "payload_bytes": length,
                "data": substring("payload", col("start"), chunk_bytes),
            }
        )
        .select(WRITE_COLUMNS)
    )


def _build_record_id(page_id: str) -> Column:
    """Build a record id with a payload hash suffix, so revisits are unambiguous even if page ids repeat."""
    short_hash = F.hex(substring("content", 1, 8))
    return concat(
        lit(PAGE_RECORD_PREFIX), col(page_id).cast("string"), lit(":"), short_hash
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id created by ``build_page_chunks``, or null if there is none."""
    return regexp_extract(record_id, f"^{PAGE_RECORD_PREFIX}([^:]*)", 1).try_cast(
        "long"
    )


def _hex_to_base32(sha1_hex: str) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    groups = (
        conv(substring(sha1_hex, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    return translate(
        concat(*(lpad(group, 8, "0") for group in groups)), SPARK_DIGITS, BASE32_DIGITS
    )


def write_archives(
    chunks: DataFrame, folder: str, n_archives: int | None = None
) -> DataFrame:
    """Write a table of chunks to an empty folder and return each ``archive`` with its ``n_records``.

    Each partition becomes one ``.warc.gz`` file and must contain complete records in chunk order, as
    produced by ``build_page_chunks`` and ``read_archives``. If ``n_archives`` is set, chunks are first
    repartitioned by record id, which must then be unique per record. Files are renamed into place only
    when complete, and task retries use the same name, so executor loss cannot leave a partial or
    duplicate archive.
    """
    fs, path = _resolve_location(folder)
    fs.create_dir(path)
    if fs.get_file_info(FileSelector(path)):
        raise FileExistsError(f"{folder} is not empty.")
    if n_archives:
        chunks = chunks.repartition(n_archives, "record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_location(folder)
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/_{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            n_records = write_records(stream, chain([first_row], rows))
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"archive": [f"{folder.rstrip('/')}/{filename}"], "n_records": [n_records]}
        )

    return materialize(
        chunks.select(WRITE_COLUMNS).mapInArrow(
            write_partition, "archive string, n_records long"
        )
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a folder as chunks with ``CHUNK_SCHEMA``.

    ``data`` is a slice of the payload. Any HTTP header preceding it is in ``http_header`` of chunk 0.
    ``bytes_so_far`` and ``digest_so_far`` (an unprefixed base32 SHA-1) are cumulative, and cover the full
    payload where ``is_last`` is true. ``payload_digest`` is the unverified value from the record header.
    Each task streams whole files. A corrupt file fails the job, and an empty folder returns no rows.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_archive_chunks(archive: str) -> Iterator[dict]:
        fs, path = _resolve_location(archive)
        with io.BufferedReader(
            fs.open_input_stream(path, compression=None), CHUNK_BYTES
        ) as stream:
            try:
                yield from (
                    chunk | {"archive": archive}
                    for chunk in read_chunks(stream, chunk_bytes)
                )
            except Exception as error:
                error.add_note(f"While reading {archive}")
                raise

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        for rows in _batch_chunks(
            chain.from_iterable(map(iter_archive_chunks, archives))
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.format("binaryFile")
        .load(folder)
        .select("path")
        .mapInArrow(read_partition, schema)
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the length and base32 SHA-1 of its full payload.

    Revisits take these values from the record they refer to, or get nulls if it is not in ``chunks``.
    """
    fields = ["archive", "record_id", "record_type", "target_uri", "date", "refers_to"]
    payload = expr(
        "struct(bytes_so_far AS payload_bytes, digest_so_far AS payload_digest)"
    )
    records = materialize(
        chunks.where("is_last").select(*fields, payload.alias("payload"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    payloads = originals.groupBy(col("record_id").alias("refers_to")).agg(
        F.max("payload").alias("payload")
    )
    revisits = salted_join(
        records.where(is_revisit).drop("payload"), payloads, ["refers_to"], "left"
    )
    return originals.unionByName(revisits).select(*fields, "payload.*")


def _batch_chunks(chunks: Iterable[dict]) -> Iterator[list[dict]]:
    rows, n_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        n_bytes += len(chunk["data"])
        if n_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
            yield rows
            rows, n_bytes = [], 0
    if rows:
        yield rows


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style location, which is not percent-encoded, to a file system and path."""
    scheme, _, rest = location.rstrip("/").partition(":/")
    if not rest:
        return LocalFileSystem(), scheme
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = (
        rest[1:].partition("/") if rest.startswith("/") else ("", "", rest)
    )
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, f"{root.rstrip('/')}/{path}"
