"""Pre-tokenize text into the slices that byte-level BPE encodes separately, without a regex engine.

The slices are the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point is assigned a class, which encodes the limited lookahead that the pattern needs.
Each class defines a transition function of a finite-state machine. Function composition is
associative, so a vectorized prefix scan computes all states, and from them all slice boundaries.
"""

import sys
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The code points with Unicode's White_Space property.
WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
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
# Contraction suffixes that, together with the preceding apostrophe, form their own slice.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
SURROGATES = range(0xD800, 0xE000)

# Character classes. LAST_SPACE (U+0020) and LAST_BLANK (other whitespace) end a whitespace run
# inside a text. QUOTE_1 and QUOTE_2 are apostrophes before a one- or two-letter contraction suffix.
LETTER, NUMBER, OTHER, BLANK, LAST_BLANK, LAST_SPACE, QUOTE_1, QUOTE_2 = CLASSES = (
    range(8)
)
# States. The first four continue a run of the class with the same value, and OWES_n is inside a
# contraction with n letters remaining.
STATES = range(8)
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, BETWEEN, AFTER_SPACE, OWES_1, OWES_2 = (
    STATES
)


class TransitionTable(NamedTuple):
    """Lookup tables for every state transition function that a text can produce, indexed by id.

    The constant functions come first, and the id of each equals its target state.
    """

    of_class: np.ndarray
    composed: np.ndarray
    next_state: np.ndarray
    cuts: np.ndarray


def find_slice_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the slice boundaries in a buffer of concatenated UTF-8 texts."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    is_text_start = np.zeros(len(code_points) + 2, bool)
    is_text_start[byte_offsets.searchsorted(text_offsets)] = True
    classes = _classify_code_points(code_points, is_text_start)
    text_starts = np.flatnonzero(is_text_start[: len(code_points)])

    tables = _build_transition_table()
    transition_ids = tables.of_class.take(classes)
    transition_ids[text_starts] = tables.next_state[BETWEEN, classes[text_starts]]
    stride = 1
    while transition_ids.max(initial=0) >= len(STATES):
        transition_ids[stride:] = _look_up(
            tables.composed, transition_ids[:-stride], transition_ids[stride:]
        )
        stride *= 2
    prev_states = np.roll(transition_ids, 1)
    prev_states[text_starts] = BETWEEN
    return np.append(
        byte_offsets[_look_up(tables.cuts, prev_states, classes)], len(data)
    )


@cache
def code_point_classes() -> np.ndarray:
    """Return a lookup table mapping every code point to LETTER, NUMBER, BLANK or OTHER."""
    code_points = range(sys.maxunicode + 1)
    characters = pa.array(
        (" " if n in SURROGATES else chr(n) for n in code_points), pa.string()
    )
    classes = np.full(len(code_points), OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    classes[WHITESPACE_CODE_POINTS] = BLANK
    return classes


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return the class of each code point. Lookahead never crosses a text boundary."""
    classes = code_point_classes().take(code_points)
    is_blank = classes == BLANK
    run_ends = np.flatnonzero(
        is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1 : len(code_points)]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), LAST_SPACE, LAST_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
    return classes


def _advance_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a code point of ``char_class``, and whether it starts a slice."""
    if char_class in (QUOTE_1, QUOTE_2):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (OWES_1 if char_class == QUOTE_1 else OWES_2), True
    if char_class in (LAST_BLANK, LAST_SPACE):
        return (AFTER_SPACE if char_class == LAST_SPACE else BETWEEN), True
    if char_class == LETTER and state in (OWES_1, OWES_2):
        return (BETWEEN if state == OWES_1 else OWES_1), False
    continues_slice = state == char_class or (
        state == AFTER_SPACE and char_class != BLANK
    )
    return char_class, not continues_slice


@cache
def _build_transition_table() -> TransitionTable:
    steps = np.array(
        [
            [_advance_state(state, char_class) for char_class in CLASSES]
            for state in STATES
        ],
        np.uint8,
    )
    next_state = steps[:, :, 0]
    is_boundary = steps[:, :, 1].astype(bool)
    class_transitions = [tuple(column) for column in next_state.T.tolist()]

    def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    transitions = list(
        dict.fromkeys(
            [*((state,) * len(STATES) for state in STATES), *class_transitions]
        )
    )
    while new_transitions := {
        compose(*pair) for pair in product(transitions, repeat=2)
    } - set(transitions):
        transitions += sorted(new_transitions)
    composed = [
        [transitions.index(compose(f, g)) for g in transitions] for f in transitions
    ]
    id_by_class = [transitions.index(transition) for transition in class_transitions]
    return TransitionTable(
        np.array(id_by_class, np.uint8),
        np.array(composed, np.uint8),
        next_state,
        is_boundary,
    )


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``table[rows, columns]`` via a flat uint16 index, several times faster than 2-D."""
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)
