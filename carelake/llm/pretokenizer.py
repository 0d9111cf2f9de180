r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Matches are found by a small finite automaton over character classes. Each class defines a state
transition function, and function composition is associative, so a parallel prefix scan computes the
state at every code point in a logarithmic number of array operations.
"""

import sys
from enum import IntEnum
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.arrays import (
    get_string_buffers,
    code_points,
    to_binary_array,
    utf8_start_mask,
)

# Character classes. END marks a text boundary. The last four are the letters used in contractions.
Kind = IntEnum(
    "Kind", "END SPACE BLANK NUMBER APOSTROPHE OTHER LETTER STMD RV E L", start=0
)
# Automaton states, describing the input just consumed. APOSTROPHE means an apostrophe at the start
# of a piece, which may begin a contraction.
State = IntEnum(
    "State", "START SPACE BLANK NUMBER APOSTROPHE SYMBOLS WORD NEEDS_E NEEDS_L", start=0
)

_SPECIAL_CHAR_KINDS = {
    " ": Kind.SPACE,
    "'": Kind.APOSTROPHE,
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
    # Arrow treats these four separators as whitespace, but Unicode does not.
    "\x1c\x1d\x1e\x1f": Kind.OTHER,
}
_CONTRACTION_TRANSITIONS = {
    (State.APOSTROPHE, Kind.STMD): State.START,
    (State.APOSTROPHE, Kind.RV): State.NEEDS_E,
    (State.APOSTROPHE, Kind.L): State.NEEDS_L,
    (State.NEEDS_E, Kind.E): State.START,
    (State.NEEDS_L, Kind.L): State.START,
}
_RUN_STATE_BY_KIND = {
    Kind.END: State.START,
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
    Kind.NUMBER: State.NUMBER,
    Kind.APOSTROPHE: State.SYMBOLS,
    Kind.OTHER: State.SYMBOLS,
}
# Run state to fall back to when a partially matched contraction does not complete.
_FALLBACK_RUN_STATES = {
    State.APOSTROPHE: State.SYMBOLS,
    State.NEEDS_E: State.WORD,
    State.NEEDS_L: State.WORD,
}


class Pretokenizer:
    """Split texts using precomputed lookup tables for character classes and state transitions."""

    def __init__(self):
        self._kinds = _classify_code_points()
        transitions = _enumerate_compositions()
        transition_ids = {transition: i for i, transition in enumerate(transitions)}
        composed = [
            [
                transition_ids[_compose_transitions(first, second)]
                for second in transitions
            ]
            for first in transitions
        ]
        self._composed = np.array(composed, np.uint8)
        cases = product(
            (transition[State.START] for transition in transitions), Kind, Kind
        )
        is_piece_start = np.array([_starts_piece(*case) for case in cases])
        self._opens = is_piece_start.reshape(len(transitions), len(Kind), len(Kind))

    def piece_offsets(self, texts: pa.Array) -> np.ndarray:
        """Return piece byte offsets into the concatenated texts. No piece spans two texts."""
        data, text_offsets = get_string_buffers(texts)
        char_offsets = np.flatnonzero(utf8_start_mask(data))
        kinds = self._kinds.take(code_points(data))
        kinds = np.insert(kinds, np.searchsorted(char_offsets, text_offsets), Kind.END)
        prefix = self._scan(kinds)[:-2]
        kind = kinds[1:-1]
        next_kind = kinds[2:]
        is_piece_start = self._opens[prefix, kind, next_kind]
        return np.append(char_offsets[is_piece_start[kind != Kind.END]], len(data))

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, recurse, then fill in the rest."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._composed[transitions[:-1:2], transitions[1::2]]
        )
        prefixes[2::2] = self._composed[prefixes[1:-1:2], transitions[2::2]]
        return prefixes


def _next_state(state: State, kind: Kind) -> State:
    if kind == Kind.APOSTROPHE and state not in (
        State.SPACE,
        State.SYMBOLS,
        State.APOSTROPHE,
    ):
        return State.APOSTROPHE
    return _CONTRACTION_TRANSITIONS.get(
        (state, kind), _RUN_STATE_BY_KIND.get(kind, State.WORD)
    )


def _starts_piece(state: State, kind: Kind, next_kind: Kind) -> bool:
    """Return whether a code point read in `state` starts a piece, using one-character lookahead."""
    if kind in (Kind.SPACE, Kind.BLANK):
        precedes_text = next_kind not in (Kind.SPACE, Kind.BLANK, Kind.END)
        return precedes_text or state not in (State.SPACE, State.BLANK)
    new_state = _next_state(state, kind)
    if (state, kind) in _CONTRACTION_TRANSITIONS:
        return (
            new_state != State.START
            and (new_state, next_kind) not in _CONTRACTION_TRANSITIONS
        )
    return state != State.SPACE and new_state != _FALLBACK_RUN_STATES.get(state, state)


def _compose_transitions(
    first: tuple[State, ...], second: tuple[State, ...]
) -> tuple[State, ...]:
    return tuple(second[state] for state in first)


def _enumerate_compositions() -> list[tuple[State, ...]]:
    """List every transition function a text can produce, starting with the one for each `Kind`."""
    steps = [tuple(_next_state(state, kind) for state in State) for kind in Kind]
    transitions = list(steps)
    for transition in transitions:
        transitions += sorted(
            {_compose_transitions(transition, step) for step in steps}.difference(
                transitions
            )
        )
    return transitions


def _classify_code_points() -> np.ndarray:
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    data = np.frombuffer(
        all_code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    offsets = np.flatnonzero(np.append(utf8_start_mask(data), True))
    characters = to_binary_array(data, offsets).cast(pa.large_string())
    kinds = np.full(len(all_code_points), Kind.OTHER, np.uint8)
    kinds[np.asarray(pc.utf8_is_alpha(characters))] = Kind.LETTER
    kinds[np.asarray(pc.utf8_is_numeric(characters))] = Kind.NUMBER
    kinds[np.asarray(pc.utf8_is_space(characters))] = Kind.BLANK
    for special_chars, kind in _SPECIAL_CHAR_KINDS.items():
        kinds[list(special_chars.encode())] = kind
    return kinds
