"""Byte-level BPE encoding and decoding from a ranks file, with ``tiktoken``-compatible token ids.

All three operators are row-wise and require no shuffle. They preserve all rows, including duplicates,
and their output columns overwrite existing columns with the same names.
"""

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tiktoken import Encoding

from policyrisk.llm.merging import PairMerger
from policyrisk.llm.pretokens import Pretokenizer
from policyrisk.llm.rows import with_struct_fields
from policyrisk.llm.texts import (
    SLICE_BYTES,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    slice_by_size,
)

ENCODED_FIELDS = {"token_ids": "array<int>", "token_offsets": "array<int>"}


class Codec:
    """BPE tokenizer in which each token's id is also its merge rank. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        ids = range(max(id_to_token) + 1)
        merges = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.tokens = pa.array(map(id_to_token.get, ids), pa.large_binary())
        self.token_bytes = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self.merger = PairMerger(
            [ranks[bytes([byte])] for byte in range(256)], merges, ids
        )
        self.pretokenizer = Pretokenizer(_extract_matching_chars)

    @classmethod
    def from_file(cls, path: str) -> "Codec":
        """Load a ranks file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as ranks_file:
            entries = [line.split() for line in ranks_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode an in-memory batch of texts into a struct array of ``ENCODED_FIELDS``."""
        id_chunks, row_offsets = [], 0
        for pieces, text_offsets in self.pretokenizer.split(texts):
            pieces = pieces.dictionary_encode()
            ids_by_piece = self._encode_pieces(pieces.dictionary).take(pieces.indices)
            id_chunks.append(ids_by_piece.flatten())
            row_offsets += ids_by_piece.offsets.to_numpy()[text_offsets]
        ids = pa.concat_arrays(id_chunks)
        byte_starts = lengths_to_offsets(self.token_bytes[ids.to_numpy()])
        token_offsets = byte_starts[:-1] - np.repeat(
            byte_starts[row_offsets[:-1]], np.diff(row_offsets)
        )
        fields = [
            pa.ListArray.from_arrays(row_offsets, flat)
            for flat in (ids, token_offsets.astype(np.int32))
        ]
        return pa.StructArray.from_arrays(fields, list(ENCODED_FIELDS))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. An in-vocabulary piece maps to its token even if merging would not produce it."""
        ids = pc.index_in(pieces, value_set=self.tokens)
        known_idx = np.flatnonzero(ids.is_valid())
        unknown_idx = np.flatnonzero(ids.is_null())
        single_tokens = pa.ListArray.from_arrays(
            np.arange(len(known_idx) + 1), ids.take(known_idx)
        )
        tokens = pa.concat_arrays(
            [single_tokens, self.merger.merge(pieces.take(unknown_idx))]
        )
        return tokens.take(
            np.argsort(np.concatenate([known_idx, unknown_idx]), kind="stable")
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = token_ids.flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(is_in_range, ids, None))
        row_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        data, offsets = flatten_bytes(tokens.fill_null(b""))
        n_unknown = np.diff(
            lengths_to_offsets(np.asarray(tokens.is_null()))[row_offsets]
        )
        return pc.if_else(
            n_unknown == 0,
            unflatten_bytes(data, offsets[row_offsets]).cast(pa.binary()),
            None,
        )


def encode(docs: DataFrame, codec: Codec, text: Column | str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting byte offset of each token in the UTF-8 text.

    Texts are never truncated. Null and empty texts produce empty arrays.
    """
    return with_struct_fields(
        docs,
        map_texts(text, codec.encode, _to_ddl_schema(ENCODED_FIELDS)),
        list(ENCODED_FIELDS),
    )


def decode(
    df: DataFrame, codec: Codec, token_ids: Column | str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column, which is binary because a token sequence can end mid-character.

    A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = 4 * batch.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            yield from map(codec.decode, slice_by_size(batch, sizes, SLICE_BYTES))

    return df.withColumn("decoded", arrow_udf(decode_batches, "binary")(token_ids))


def round_trip(docs: DataFrame, codec: Codec, text: Column | str = "text") -> DataFrame:
    """Apply ``encode`` and then ``decode`` in one Python UDF pass instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids, offsets = codec.encode(texts).flatten()
        return pa.StructArray.from_arrays(
            [ids, offsets, codec.decode(ids)], list(fields)
        )

    fields = ENCODED_FIELDS | {"decoded": "binary"}
    return with_struct_fields(
        docs, map_texts(text, encode_and_decode, _to_ddl_schema(fields)), list(fields)
    )


def _to_ddl_schema(fields: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def _extract_matching_chars(pattern: str, text: str) -> str:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = Encoding(
        "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(matcher.encode_ordinary(text)).decode()
