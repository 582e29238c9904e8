r"""Vectorised pre-tokenization for byte-level BPE, which only merges within a pre-token.

The boundaries match those of the standard split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but no regular expression runs over the texts. A lookup table maps each character to a class, and each
class to a transition function of a small finite automaton. Function composition is associative, so a
prefix scan yields the state before every character in a few array operations. The state and the class
together determine whether the character starts a pre-token.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from policyrisk.llm.texts import (
    SLICE_BYTES,
    decode_code_points,
    unflatten_bytes,
    flatten_bytes,
)

# Character classes. The last four need lookahead: a space or other whitespace before a non-whitespace
# character, and the apostrophe of a one- or two-letter contraction.
CLASSES = (
    OTHER,
    LETTER,
    NUMBER,
    WHITE,
    LAST_BLANK,
    LAST_WHITE,
    SHORT_APOSTROPHE,
    LONG_APOSTROPHE,
) = range(8)

# Automaton states: inside a run of one of the first four classes, after a completed pre-token, after a
# leading space, and with one or two letters of a contraction remaining.
STATES = (
    IN_OTHERS,
    IN_LETTERS,
    IN_NUMBERS,
    IN_WHITE,
    CLOSED,
    AFTER_BLANK,
    ONE_TO_GO,
    TWO_TO_GO,
) = range(8)

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE = ord(" ")
STRETCH_BYTES = 2 * SLICE_BYTES


def _next_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character of this class, and whether the character starts a pre-token."""
    if char_class == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (CLOSED if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class == WHITE:
        return IN_WHITE, state != IN_WHITE
    if char_class in (LAST_BLANK, LAST_WHITE):
        return (AFTER_BLANK if char_class == LAST_BLANK else CLOSED), True
    if char_class in (SHORT_APOSTROPHE, LONG_APOSTROPHE) and state not in (
        IN_OTHERS,
        AFTER_BLANK,
    ):
        return (ONE_TO_GO if char_class == SHORT_APOSTROPHE else TWO_TO_GO), True
    run_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(char_class, IN_OTHERS)
    return run_state, state not in (run_state, AFTER_BLANK)


class Transitions:
    """Lookup tables of all transition functions that sequences of character classes can produce."""

    def __init__(self):
        per_class = [
            tuple(_next_state(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        initial = [(function[CLOSED],) * len(STATES) for function in per_class]
        functions = list(dict.fromkeys(per_class + initial))
        for function in functions:
            composed = dict.fromkeys(self._chain(function, step) for step in per_class)
            functions.extend(
                [candidate for candidate in composed if candidate not in functions]
            )
        ids = {function: i for i, function in enumerate(functions)}

        self.of_class = np.array([ids[function] for function in per_class], np.uint16)
        self.of_opening = np.array([ids[function] for function in initial], np.uint16)
        self.chained = np.array(
            [ids[self._chain(f, g)] for f in functions for g in functions], np.uint16
        )
        self.is_constant = np.array([len(set(function)) == 1 for function in functions])
        self.result = np.array([function[CLOSED] for function in functions], np.uint8)
        self.starts_piece = np.array(
            [
                _next_state(state, char_class)[1]
                for state in STATES
                for char_class in CLASSES
            ]
        )

    @staticmethod
    def _chain(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    def piece_starts(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token.

        The prefix scan doubles the span of each function until all are constant, at which point
        earlier characters cannot affect the state. The first function of a text is always constant.
        """
        functions = self.of_class.take(classes)
        functions[text_starts] = self.of_opening[classes[text_starts]]
        span = 1
        while not self.is_constant.take(functions).all():
            functions[span:] = self.chained.take(
                functions[:-span] * len(self.result) + functions[span:]
            )
            span *= 2
        prev_states = np.roll(self.result.take(functions), 1)
        prev_states[text_starts] = CLOSED
        return self.starts_piece.take(prev_states * len(CLASSES) + classes)


class Pretokenizer:
    """Splits texts into pre-tokens.

    Libraries use different Unicode versions, so the character class table is built once from
    ``match_chars(pattern, text)``, which returns the characters that the reference library matches.
    """

    def __init__(self, match_chars: Callable[[str, str], str]):
        characters = "".join(
            map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
        )
        self.class_of = np.full(sys.maxunicode + 1, OTHER, np.uint8)
        for char_class, pattern in {
            LETTER: r"\p{L}",
            NUMBER: r"\p{N}",
            WHITE: r"\s",
        }.items():
            self.class_of[list(map(ord, match_chars(pattern, characters)))] = char_class
        self.transitions = Transitions()

    def split(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the pre-tokens of all texts as a flat binary array, with each text's offset into it.

        Very long input is yielded in several chunks, whose offsets sum to the overall offsets.
        """
        data, byte_offsets = flatten_bytes(texts)
        for start, end in pairwise([0, *_find_safe_boundaries(data), len(data)]):
            yield self._split_stretch(
                data[start:end], byte_offsets.clip(start, end) - start
            )

    def _split_stretch(
        self, data: np.ndarray, byte_offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_boundaries = np.unique(np.searchsorted(char_starts, byte_offsets))
        classes = self._classify(
            decode_code_points(data), text_ends=text_boundaries[1:] - 1
        )
        starts = char_starts[
            self.transitions.piece_starts(classes, text_starts=text_boundaries[:-1])
        ]
        return unflatten_bytes(data, np.append(starts, len(data))), np.searchsorted(
            starts, byte_offsets
        )

    def _classify(self, code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        def lookahead(values: np.ndarray, fill_value: int) -> np.ndarray:
            shifted = np.roll(values, -1)
            shifted[text_ends] = fill_value
            return shifted

        classes = self.class_of.take(code_points)
        last_whitespace = np.flatnonzero(
            (classes == WHITE) & (lookahead(classes, WHITE) != WHITE)
        )
        classes[last_whitespace] = np.where(
            code_points[last_whitespace] == SPACE, LAST_BLANK, LAST_WHITE
        )

        second_chars = lookahead(code_points, SPACE)
        third_chars = lookahead(second_chars, SPACE)
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for letter, next_chars in zip(suffix, (second_chars, third_chars)):
                matches = matches[next_chars[matches] == ord(letter)]
            classes[matches] = SHORT_APOSTROPHE if len(suffix) == 1 else LONG_APOSTROPHE
        return classes


def _find_safe_boundaries(data: np.ndarray) -> list[int]:
    """Find guaranteed pre-token starts (whitespace after visible ASCII) about ``STRETCH_BYTES`` apart."""
    if len(data) <= STRETCH_BYTES:
        return []
    is_visible = (data[:-1] > SPACE) & (data[:-1] <= ord("~"))
    candidates = (
        np.flatnonzero(is_visible & ((data[1:] == SPACE) | (data[1:] == ord("\n")))) + 1
    )
    indices = np.unique(
        np.searchsorted(candidates, np.arange(STRETCH_BYTES, len(data), STRETCH_BYTES))
    )
    return candidates[indices[indices < len(candidates)]].tolist()
