"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE merges independently.

A piece is an English contraction ('s, 't, 're, 've, 'm, 'll, 'd); a run of letters, digits or other symbols,
with at most one leading space; or a run of whitespace, whose last character is split off unless the run ends
the text.

Pieces are recognised by a small finite automaton over character classes. Each character maps to a state transition
function. Function composition is associative, so one parallel prefix scan yields the state at every character.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.arrays import (
    iter_slices_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from rooftally.llm.texts import to_binary_array

# Whole texts are scanned in chunks of about this size so that the working arrays fit in the CPU cache.
_SCAN_CHUNK_BYTES = 1 << 17

# EDGE marks a text boundary, BLANK is whitespace other than a space, and STMD to L are letters used in contractions.
CharClass = IntEnum(
    "Kind", "EDGE SPACE BLANK DIGIT SYMBOL APOSTROPHE LETTER STMD RV E L", start=0
)
State = IntEnum(
    "State", "CLOSED SPACE BLANK DIGITS SYMBOLS LETTERS QUOTE QUOTE_RV QUOTE_L", start=0
)

# Characters with the Unicode White_Space property, excluding the space itself.
_WHITESPACE_CODEPOINTS = [
    *range(0x09, 0x0E),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_CHAR_CLASS_OVERRIDES = {
    " ": CharClass.SPACE,
    "'": CharClass.APOSTROPHE,
    "stmd": CharClass.STMD,
    "rv": CharClass.RV,
    "e": CharClass.E,
    "l": CharClass.L,
}

_STATE_BY_CHAR_CLASS = {
    CharClass.EDGE: State.CLOSED,
    CharClass.SPACE: State.SPACE,
    CharClass.BLANK: State.BLANK,
    CharClass.DIGIT: State.DIGITS,
    CharClass.SYMBOL: State.SYMBOLS,
}
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, CharClass.STMD): State.CLOSED,
    (State.QUOTE, CharClass.RV): State.QUOTE_RV,
    (State.QUOTE, CharClass.L): State.QUOTE_L,
    (State.QUOTE_RV, CharClass.E): State.CLOSED,
    (State.QUOTE_L, CharClass.L): State.CLOSED,
}


def piece_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the pieces in a ragged array of UTF-8 texts. Invalid bytes count as symbols."""
    chunk_offsets = (
        offsets[rows.start : rows.stop + 1]
        for rows in iter_slices_by_size(np.diff(offsets), _SCAN_CHUNK_BYTES)
    )
    starts = (
        chunk[0] + _find_piece_starts(data[chunk[0] : chunk[-1]], chunk - chunk[0])
        for chunk in chunk_offsets
    )
    return np.concatenate([*starts, [len(data)]])


def _find_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    class_table, width_table = _build_character_tables()
    delimited_text = (
        np.insert(data, offsets, 0).tobytes().decode("utf-8", "surrogateescape")
    )
    codepoints = np.frombuffer(
        delimited_text.encode("utf-32-le", "surrogatepass"), np.uint32
    ).astype(np.intp)
    char_classes = class_table.take(codepoints)
    char_offsets = lengths_to_offsets(width_table.take(codepoints))
    delimiter_indices = np.searchsorted(char_offsets, offsets + np.arange(len(offsets)))
    char_classes[delimiter_indices] = CharClass.EDGE
    start_indices = _get_automaton().openers(char_classes)
    n_preceding_delimiters = (
        offsets_to_row_indices(np.searchsorted(start_indices, delimiter_indices)) + 1
    )
    return char_offsets[start_indices] - n_preceding_delimiters


def _next_state(state: State, char_class: CharClass) -> State:
    if char_class == CharClass.APOSTROPHE:
        return (
            State.SYMBOLS
            if state in (State.SPACE, State.SYMBOLS, State.QUOTE)
            else State.QUOTE
        )
    return _STATE_BY_CHAR_CLASS.get(
        char_class, _CONTRACTION_TRANSITIONS.get((state, char_class), State.LETTERS)
    )


def _is_piece_start(state: State, char_class: CharClass, next_class: CharClass) -> bool:
    if char_class in (CharClass.SPACE, CharClass.BLANK):
        return state not in (State.SPACE, State.BLANK) or next_class not in (
            CharClass.EDGE,
            CharClass.SPACE,
            CharClass.BLANK,
        )
    if char_class == CharClass.EDGE or state == State.SPACE:
        return False
    if char_class == CharClass.DIGIT:
        return state != State.DIGITS
    if char_class in (CharClass.SYMBOL, CharClass.APOSTROPHE):
        return state not in (State.SYMBOLS, State.QUOTE)
    if state == State.QUOTE:
        next_state = _next_state(state, char_class)
        return (
            next_state != State.CLOSED
            and (next_state, next_class) not in _CONTRACTION_TRANSITIONS
        )
    return state not in (State.LETTERS, State.QUOTE_RV, State.QUOTE_L)


class _Automaton:
    """Finite automaton that enumerates its few reachable transition functions, making composition a table lookup."""

    def __init__(self) -> None:
        class_transitions = [
            tuple(_next_state(state, char_class) for state in State)
            for char_class in CharClass
        ]
        transitions = list(class_transitions)
        for first in transitions:
            compositions = {
                tuple(second[state] for state in first) for second in class_transitions
            }
            transitions.extend(sorted(compositions.difference(transitions)))
        self._composed = np.array(
            [
                [
                    transitions.index(tuple(second[state] for state in first))
                    for second in transitions
                ]
                for first in transitions
            ],
            np.uint16,
        )
        self._from_start = np.array(
            [transition[State.CLOSED] for transition in transitions], np.uint16
        )
        self._opens = np.array(
            [
                _is_piece_start(state, char_class, next_class)
                for state in State
                for char_class in CharClass
                for next_class in CharClass
            ]
        )

    def openers(self, char_classes: np.ndarray) -> np.ndarray:
        """Return the character indices at which pieces start. The input must begin and end with ``EDGE``."""
        states = self._from_start.take(self._scan(char_classes.astype(np.uint16)))
        return (
            np.flatnonzero(
                self._opens.take(
                    (states[:-2] * len(CharClass) + char_classes[1:-1]) * len(CharClass)
                    + char_classes[2:]
                )
            )
            + 1
        )

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Run an in-place inclusive prefix scan, composing each transition with all preceding ones."""
        if len(transitions) > 1:
            transitions[1::2] = self._scan(
                self._compose(transitions[:-1:2], transitions[1::2])
            )
            transitions[2::2] = self._compose(transitions[1:-1:2], transitions[2::2])
        return transitions

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


@cache
def _get_automaton() -> _Automaton:
    return _Automaton()


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each codepoint's class and UTF-8 length. A surrogate represents one undecodable byte."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    codepoints[0xD800:0xE000] = 0
    widths = np.digitize(codepoints, [0, 0x80, 0x800, 0x10000]).astype(np.uint8)
    encoded = np.frombuffer(codepoints.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(encoded, lengths_to_offsets(widths)).view(pa.string())

    char_classes = np.full(len(codepoints), CharClass.SYMBOL, np.uint8)
    char_classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = (
        CharClass.LETTER
    )
    char_classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
        CharClass.DIGIT
    )
    char_classes[_WHITESPACE_CODEPOINTS] = CharClass.BLANK
    for override_chars, char_class in _CHAR_CLASS_OVERRIDES.items():
        char_classes[list(override_chars.encode())] = char_class
    return char_classes, widths
