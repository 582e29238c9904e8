"""Tests for pre-tokenization, token counting, encoding and decoding against the reference libraries."""

import base64
import json
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from policyrisk.llm import bpe, merging, queries
from policyrisk.llm.token_counts import TokenCounter, count_tokens
from policyrisk.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    make_documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}

FRAGMENTS = [*"''' strevmld \n\t\u00a01²é中!\x1c\x85😀", "'ll", "'re"]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
TEXTS = st.lists(
    st.one_of(EDGE_CASE_TEXT, st.text(), st.text("ab", min_size=40)), min_size=1
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(queries.vocabulary_path("json"))


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec.from_file(queries.vocabulary_path("tiktoken"))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(queries.vocabulary_path("json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, Path(queries.vocabulary_path("tiktoken")).read_bytes().splitlines()
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def write_modified_tokenizer(output_dir, modify_fn):
    config = json.loads(Path(queries.vocabulary_path("json")).read_text())
    modify_fn(config)
    (output_dir / "changed.json").write_text(json.dumps(config))
    return str(output_dir / "changed.json")


@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1))
def test_pretokenizer_matches_reference_regex(codec, texts):
    ((pieces, offsets),) = codec.pretokenizer.split(pa.array(texts))
    actual = [
        [piece.decode() for piece in pieces[start:end].to_pylist()]
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


@settings(deadline=None, database=None)
@given(texts=TEXTS, stretch=st.sampled_from([3, 20, 10**6]))
def test_tokenization_matches_reference_libraries(
    counter, codec, library_count, library, texts, stretch
):
    with patch("policyrisk.llm.pretokens.STRETCH_BYTES", stretch):
        counts = counter.count(pa.array(texts))
        ids = codec.encode(pa.array(texts)).field("token_ids")
    assert counts.to_pylist() == list(map(library_count, texts))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_full_cache_does_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr(merging, "CACHED_PIECES", 70)
    codec = bpe.Codec.from_file(queries.vocabulary_path("tiktoken"))
    for text in map(prose, [1, 2, 1, 3]):
        assert codec.encode(pa.array([text]))[0][
            "token_ids"
        ].as_py() == library.encode_ordinary(text)
    assert len(codec.merger.cached_pieces) == 70


def test_vocab_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    path = write_modified_tokenizer(
        tmp_path, lambda config: config["model"]["vocab"].update(qzxq=50257)
    )
    counter = TokenCounter(path)
    assert b"qzxq" not in counter.whole.to_pylist()
    n_tokens = len(Tokenizer.from_file(path).encode("qzxq").ids)
    assert counter.count(pa.array(["qzxq"]))[0].as_py() == n_tokens > 1


def test_whole_piece_lookups_and_out_of_order_merges_match_tiktoken():
    ranks = SINGLE_BYTES | {b"abc": 256, b"bc": 258, b"xyz": 259}
    texts = ["abcd", "xyz", "xyzz", "abc" * 40]
    actual = bpe.Codec(ranks).encode(pa.array(texts)).field("token_ids").to_pylist()
    assert actual == list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))


def test_rejects_unsupported_vocabularies(tmp_path):
    path = write_modified_tokenizer(
        tmp_path, lambda config: config.update(normalizer={"type": "Lowercase"})
    )
    with pytest.raises(ValueError, match="normalizer"):
        TokenCounter(path)
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Codec({b"a": 0})


def test_count_tokens_handles_edge_case_rows(spark, counter, library_count):
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, make_edge_case_rows(), DOCUMENT_SCHEMA),
        "n_tokens",
    )
    counts_df = count_tokens(docs_df, counter)
    assert counts_df.columns == docs_df.columns
    expected = [
        (doc_id, library_count(text)) for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens").collect(), expected)


def test_encode_decode_round_trips_edge_case_rows(spark, codec, library):
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, make_edge_case_rows(), DOCUMENT_SCHEMA),
        "token_ids",
        "decoded",
    )
    for result_df in (
        bpe.decode(bpe.encode(docs_df, codec), codec),
        bpe.round_trip(docs_df, codec),
    ):
        assert sorted(result_df.columns) == sorted([*docs_df.columns, "token_offsets"])
        rows = (
            result_df.select("text", "token_ids", "token_offsets", "decoded")
            .toArrow()
            .to_pylist()
        )
        assert len(rows) == len(make_edge_case_rows())
        for text, ids, offsets, decoded in map(dict.values, rows):
            assert (
                ids == library.encode_ordinary(text or "")
                and decoded == (text or "").encode()
            )
            assert (
                offsets
                == [0, *accumulate(map(len, library.decode_tokens_bytes(ids)))][:-1]
            )


def test_unknown_ids_decode_to_null(spark, codec):
    id_lists = [None, [], [64, 65], [64, None], [-1], [50256]]
    decoded_df = bpe.decode(
        create_small_dataframe(
            spark, [(ids,) for ids in id_lists], "token_ids array<long>"
        ),
        codec,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_invalid_utf8_bytes_are_replaced(spark, codec):
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert bpe.round_trip(invalid_df, codec).first().decoded == "a\ufffdb".encode()


def test_empty_input_returns_no_rows(spark, counter, codec):
    assert (
        bpe.round_trip(
            count_tokens(make_documents(spark, []), counter), codec
        ).collect()
        == []
    )


def test_operators_do_not_shuffle(spark, sample_dir, counter, codec, nodes):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assert not nodes(bpe.round_trip(count_tokens(docs_df, counter), codec), "Exchange")


def test_sample_token_counts_are_computed_in_one_pass(
    spark, sample_dir, library_count, nodes
):
    counts_df = queries.token_counts(spark, sample_dir)
    assert len(nodes(counts_df, "ArrowEvalPython")) == 1
    assert sorted(counts_df.collect()) == [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 1024)
        for doc in read_sample_rows(sample_dir, "documents")
        for n in [library_count(doc["text"])]
    ]


def test_sample_digests_are_computed_in_one_pass(spark, sample_dir, library, nodes):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    encoded_df = queries.encoded_documents(spark, sample_dir)
    (udf_node,) = nodes(encoded_df, "ArrowEvalPython")
    assert udf_node.count("over_slices") == 1
    assert sorted(encoded_df.collect()) == [
        (doc["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(doc["text"]))
        for doc in read_sample_rows(sample_dir, "documents")
        for ids in [library.encode_ordinary(doc["text"])]
    ]
