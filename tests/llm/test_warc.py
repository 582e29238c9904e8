"""Tests for WARC archives: lossless round trips, third-party files and multi-chunk payloads."""

import gzip
import io
import random
import tracemalloc
from base64 import b32encode
from hashlib import sha1, sha256

import pytest
from pyspark import TaskContext

from policyrisk.llm import queries, warc
from policyrisk.llm.warc_format import FIELDS, read_chunks, write_records
from policyrisk.operators import joins
from policyrisk.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import read_sample_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
DATE = "2024-05-06T07:08:09Z"

# Two synthetic records that mimic the output of an older WARC/1.0 writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\n"
    b"WARC-Target-URI: <http://example.com/>\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: 24\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nhello\r\n\r\n"
)


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def read_archive_chunks(archive, chunk_bytes=100):
    return list(read_chunks(io.BufferedReader(io.BytesIO(archive)), chunk_bytes))


def make_chunk(chunk_no, data, payload_bytes):
    record = dict.fromkeys([*FIELDS, "http_header"]) | {
        "record_id": "urn:a",
        "record_type": "resource",
    }
    return record | {"chunk_no": chunk_no, "data": data, "payload_bytes": payload_bytes}


def test_sample_pages_round_trip_with_matching_digests(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_sample_rows(sample_dir, "pages")
    }
    expected = [
        (page_id, len(payload), digest(payload), "response", None)
        for page_id, payload in payloads.items()
    ]
    assert sorted(queries.archived_pages(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_edge_case_duplicates_become_revisits_of_highest_page_id(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    large_html = "é" * 1_500_000
    # The URL containing a line break and the page containing WARC records are synthetic test data.
    rows = [
        (1, "u", "same"),
        (1, "u", "same"),
        (5, None, "same"),
        (3, "a\r\nContent-Length: 0", "same"),
    ]
    rows += [(2, "ü", None), (4, "", ""), (None, None, "same")]
    rows += [
        (6, "u", THIRD_PARTY_WARC.decode()),
        (7, "u", large_html),
        (-8, "u", large_html),
    ]
    with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), "original"
    ).write.parquet(str(tmp_path / "pages.parquet"))

    original_ids = {1: 5, 3: 5, 2: 4, -8: 7}
    expected = [
        (
            i,
            len(payload),
            digest(payload),
            "revisit" if i in original_ids else "response",
            original_ids.get(i),
        )
        for i, _, html in rows
        for payload in [(html or "").encode()]
    ]
    archived_df = queries.archived_pages(
        spark, str(tmp_path), str(tmp_path / "out 100%")
    )
    assert_same_rows(archived_df.collect(), expected)


def test_revisit_resolves_to_matching_payload_with_duplicate_page_ids(spark, tmp_path):
    rows = [
        (1, "u", "old"),
        (2, "u", "a later version"),
        (3, "u", "old"),
        (3, "u", "a later version"),
    ]
    create_small_dataframe(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [
        (
            i,
            len(html),
            digest(html.encode()),
            *(("response", None) if i == 3 else ("revisit", 3)),
        )
        for i, _, html in rows
    ]
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).collect(), expected)


def test_pages_are_scanned_only_twice_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    pages_df = create_small_dataframe(
        spark, [(i, "u", str(i % 5)) for i in range(20)], PAGE_SCHEMA
    ).mapInArrow(count_rows, PAGE_SCHEMA)
    assert [
        row.record_type for row in warc.build_page_chunks(pages_df, DATE).collect()
    ].count("revisit") == 15
    assert rows_read.value == 2 * 20


def test_written_records_conform_to_warc_spec(spark, tmp_path):
    rows = [
        (1, "u", "hello"),
        (2, "http://example.org/", "hello"),
        (3, "u", "x"),
        (4, "u", "x"),
    ]
    chunks_df = warc.build_page_chunks(
        create_small_dataframe(spark, rows, PAGE_SCHEMA),
        DATE,
        min_revisit_bytes=2,
        chunk_bytes=2,
    )
    ((archive, n_records),) = warc.write_archives(
        chunks_df, str(tmp_path), n_archives=1
    ).collect()
    with gzip.open(archive) as stream:
        _, revisit, response, *small_records = (
            stream.read().decode().split("WARC/1.1\r\n")
        )

    http = warc.HTML_HEADER.decode()
    record_id = f"urn:x-page:2:{sha256(b'hello').hexdigest()[:16].upper()}"
    assert response == (
        f"WARC-Type: response\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: {DATE}\r\n"
        f"WARC-Target-URI: http://example.org/\r\nWARC-Payload-Digest: sha1:{digest(b'hello')}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http) + 5}\r\n\r\n"
        f"{http}hello\r\n\r\n"
    )
    assert f"WARC-Refers-To: <{record_id}>" in revisit
    assert revisit.endswith(f"Content-Length: {len(http)}\r\n\r\n{http}\r\n\r\n")
    assert n_records == 4 and all(
        record.startswith("WARC-Type: response") for record in small_records
    )
    assert [path.name for path in tmp_path.iterdir()] == ["part-000000.warc.gz"]
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path))


def test_chunks_have_running_digests_and_can_be_rewritten(spark, tmp_path):
    payload = "".join(random.Random(7).choices("aä€\r\n", k=3000)).encode()
    pages_df = create_small_dataframe(spark, [(1, "u", payload.decode())], PAGE_SCHEMA)
    warc.write_archives(
        warc.build_page_chunks(pages_df, DATE, chunk_bytes=333), str(tmp_path / "first")
    )
    shuffled_df = warc.read_archives(
        spark, str(tmp_path / "first"), chunk_bytes=77
    ).repartition(4)
    warc.write_archives(shuffled_df, str(tmp_path / "second"), n_archives=2)

    chunks_df = warc.read_archives(spark, str(tmp_path / "second"), chunk_bytes=1000)
    assert chunks_df.select(
        "chunk_no", "data", "is_last", "bytes_so_far", "digest_so_far"
    ).collect() == [
        (
            start // 1000,
            payload[start:end],
            end == len(payload),
            end,
            digest(payload[:end]),
        )
        for start in range(0, len(payload), 1000)
        for end in [min(start + 1000, len(payload))]
    ]


def test_task_retry_after_partial_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    def fail_first_attempt(stream, chunks):
        if TaskContext.get().attemptNumber() == 0:
            write_records(stream, [next(chunks)])
            raise OSError("A failure made up for the test.")
        return write_records(stream, chunks)

    monkeypatch.setattr(warc, "write_records", fail_first_attempt)
    pages_df = create_small_dataframe(
        spark, [(i, "u", f"page {i}") for i in range(20)], PAGE_SCHEMA
    )
    warc.write_archives(
        warc.build_page_chunks(pages_df, DATE), str(tmp_path), n_archives=2
    )
    actual = [
        row.data.decode() for row in warc.read_archives(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == sorted(f"page {i}" for i in range(20))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_third_party_archives(pack):
    fields = ("record_id", "record_type", "target_uri", "data")
    assert [
        tuple(map(chunk.get, fields))
        for chunk in read_archive_chunks(pack(THIRD_PARTY_WARC))
    ] == [
        ("urn:a", "warcinfo", None, b"info"),
        ("urn:b", "response", "http://example.com/", b"hello"),
    ]


def test_large_payload_is_streamed_with_bounded_memory(tmp_path):
    data, n_chunks = bytes(2**16), 2**10
    tracemalloc.start()
    with open(tmp_path / "big.warc.gz", "wb") as stream:
        write_records(
            stream, (make_chunk(i, data, len(data) * n_chunks) for i in range(n_chunks))
        )
    with open(tmp_path / "big.warc.gz", "rb") as stream:
        n_bytes = sum(len(chunk["data"]) for chunk in read_chunks(stream, len(data)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 2**26 and peak < 2**21


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:-7],
        b"junk" + THIRD_PARTY_WARC,
        THIRD_PARTY_WARC.replace(b": 4", b": x"),
    ],
)
def test_rejects_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        read_archive_chunks(damaged)


@pytest.mark.parametrize("numbers", [[1, 0], [0], [0, 2], [0, 1, 2]])
def test_rejects_invalid_chunk_sequence(numbers):
    with pytest.raises(ValueError):
        write_records(
            io.BytesIO(), [make_chunk(chunk_no, b"ab", 4) for chunk_no in numbers]
        )


def test_empty_input_returns_no_records(spark, tmp_path):
    create_small_dataframe(spark, [], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
