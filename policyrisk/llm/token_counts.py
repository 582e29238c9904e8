"""Token counting without materializing the full token sequences.

When the vocabulary is loaded, BPE merges are applied once to each entry to find those that encode to
a single token. Vocabulary membership alone is not enough, as an entry may be unreachable by the merges.
When counting, these known pre-tokens count as one token each, and only the rest go through BPE.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Replace

from policyrisk.llm.merging import PairMerger
from policyrisk.llm.pretokens import Pretokenizer
from policyrisk.llm.texts import map_texts, lengths_to_offsets


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer from the ``tokenizers`` library would produce.

    No special tokens are added, and no truncation or padding is applied. A special token that
    appears in a text counts as one token, matching the library's default behaviour.
    """

    def __init__(self, path: str):
        config = json.loads(Tokenizer.from_file(path).to_str())
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        alphabet = _byte_alphabet()
        merge_tables = (
            [vocab[char] for char in alphabet],
            {
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            [vocab[left + right] for left, right in merges],
        )
        decodable_entries = (
            entry for entry in vocab if entry and set(entry) <= alphabet.keys()
        )
        entry_bytes = [bytes(map(alphabet.get, entry)) for entry in decodable_entries]
        entries = pa.array(entry_bytes, pa.large_binary())
        self.whole = entries.filter(
            pc.equal(PairMerger(*merge_tables).merge(entries).value_lengths(), 1)
        )
        self.merger = PairMerger(*merge_tables)
        self.pretokenizer = Pretokenizer(_extract_matching_chars)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile(
            "|".join(map(re.escape, special_tokens)).encode() or rb"\A(?!)"
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in an in-memory array."""
        split_texts = [
            self.special.split(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        segments = pa.array(
            [segment for text in split_texts for segment in text], pa.large_binary()
        )
        n_segments = np.array([len(text) for text in split_texts], np.int64)

        totals = n_segments - 1
        for pretokens, segment_offsets in self.pretokenizer.split(segments):
            cumulative_counts = lengths_to_offsets(
                self._count_pieces(pretokens.dictionary_encode())
            )
            totals += np.diff(
                cumulative_counts[segment_offsets[lengths_to_offsets(n_segments)]]
            )
        return pa.array(totals)

    def _count_pieces(self, pretokens: pa.DictionaryArray) -> np.ndarray:
        merge_indices = np.flatnonzero(
            pc.invert(pc.is_in(pretokens.dictionary, value_set=self.whole))
        )
        counts = np.ones(len(pretokens.dictionary), np.int64)
        counts[merge_indices] = self.merger.merge(
            pretokens.dictionary.take(merge_indices)
        ).value_lengths()
        return counts[pretokens.indices.to_numpy()]


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text: Column | str = "text"
) -> DataFrame:
    """Add or replace the ``n_tokens`` column without a shuffle.

    All rows are kept, including duplicates. Texts are never truncated; null and empty texts have
    a count of zero.
    """
    return docs.withColumn("n_tokens", map_texts(text, counter.count, "long"))


def _byte_alphabet() -> dict[str, int]:
    """Map each byte-level vocabulary character to the byte it represents, in byte order."""
    fallback_chars = map(chr, range(256, 512))
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return {
        chr(byte) if is_visible[byte] else next(fallback_chars): byte
        for byte in range(256)
    }


def _extract_matching_chars(pattern: str, text: str) -> str:
    return Replace(Regex(f"[^{pattern}]+"), "").normalize_str(text)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    if (model["type"], pretokenizer.get("type"), pretokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers with the usual split pattern can be counted."
        )
    unsupported_options = [
        (config, ["normalizer"]),
        (pretokenizer, ["add_prefix_space"]),
        (
            model,
            [
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ],
        ),
        *(
            (token, ["single_word", "lstrip", "rstrip"])
            for token in config["added_tokens"]
        ),
    ]
    if enabled := sorted(
        {
            name
            for section, names in unsupported_options
            for name in names
            if section.get(name)
        }
    ):
        raise ValueError(f"Tokenizers that use {', '.join(enabled)} cannot be counted.")
