"""Word-level features for a batch of texts, stored as flat arrays for the quality labellers and scorer."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from policyrisk.llm.texts import decode_code_points, flatten_bytes, lengths_to_offsets

# Character class bit flags. Letters in caseless scripts are treated as lowercase.
LOWER, UPPER, DIGIT, STOP, PUNCTUATION, SYMBOL = (1 << bit for bit in range(6))
KIND_BITS = 6

# Sentence-ending punctuation, and the other punctuation used in prose.
SENTENCE_TERMINATORS = ".!?…。！？؟।"
PUNCTUATION_MARKS = ",;:'\"()-–—‘’‚“”„«»¿¡、，；：「」（）،"


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    return (
        STOP
        if character in SENTENCE_TERMINATORS
        else PUNCTUATION if character in PUNCTUATION_MARKS else SYMBOL
    )


class Words:
    """Parallel feature arrays with one entry per whitespace-delimited word.

    ``text`` is the index of the word's text and ``length`` is its character count. ``kinds`` is a bitmask
    of its character classes; ``first`` and ``last`` are the classes of its first and last characters.
    ``is_echo`` flags a repeat of the previous word, and ``is_stale`` flags the last word of a trigram
    already seen in the text. Bigrams are unsuitable because most bigrams in a long book are repeats.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.utf8_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = np.asarray(pc.not_equal(words, ""))
        words = words.filter(is_word).dictionary_encode()
        self.distinct = words.dictionary
        self.number = words.indices.to_numpy().astype(np.int64)
        self.text = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )[is_word]
        self.per_text = np.bincount(self.text, minlength=len(texts))

        lengths = pc.utf8_length(self.distinct).to_numpy()
        code_points = decode_code_points(flatten_bytes(self.distinct)[0])
        offsets = lengths_to_offsets(lengths)
        class_lookup = np.bincount(code_points)
        unique_code_points = np.flatnonzero(class_lookup)
        class_lookup[unique_code_points] = [
            _classify_character(chr(code_point)) for code_point in unique_code_points
        ]
        char_classes = class_lookup.astype(np.uint8)[code_points]
        self.length = lengths[self.number]
        self.kinds = np.bitwise_or.reduceat(char_classes, offsets[:-1])[self.number]
        self.first, self.last = (
            char_classes[offsets[:-1]][self.number],
            char_classes[offsets[1:] - 1][self.number],
        )

        # Assign a separate id to each distinct (text, word) pair.
        self.own_number, self.is_new = _factorize(
            self.text * len(self.distinct) + self.number
        )
        prev_ids = np.append(-1, self.own_number)[:-1]
        self.is_echo = self.own_number == prev_ids
        bigram_ids, _ = _factorize(prev_ids * len(prev_ids) + self.own_number)
        self.is_stale = ~_factorize(
            np.append(-1, bigram_ids)[:-1] * len(bigram_ids) + self.own_number
        )[1]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.text[mask], minlength=len(self.per_text))

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of words selected by ``mask`` in each text."""
        return self.count(mask) / self.per_text.clip(1)

    def top_share(self) -> np.ndarray:
        """Return the relative frequency of the most common word in each text."""
        max_counts = np.zeros(len(self.per_text), np.int64)
        np.maximum.at(max_counts, self.text[self.is_new], np.bincount(self.own_number))
        return max_counts / self.per_text.clip(1)

    def hashes(self) -> np.ndarray:
        """Return the hash of each lowercased word."""
        lowercased = pc.utf8_lower(self.distinct).cast(pa.large_binary()).to_pylist()
        return np.fromiter(map(xxh32_intdigest, lowercased), np.int64, len(lowercased))[
            self.number
        ]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes assigned in order of first occurrence, and a mask of first occurrences."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, codes > np.append(-1, np.maximum.accumulate(codes))[:-1]
