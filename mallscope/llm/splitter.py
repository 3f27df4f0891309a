"""Byte-level BPE pre-tokenization as a deterministic finite-state transducer, run with a parallel prefix scan.

The split pattern divides a text into contractions ('s, 't, 're, 've, 'm, 'll, 'd), runs of letters, numbers or
other symbols with an optional leading space, and whitespace. The transducer reads character classes and reports
where each piece starts, with a delay of at most one character.
"""

from __future__ import annotations

import numpy as np

# Character classes. Letters that can be part of a contraction have their own classes.
LETTER, FINAL, BEFORE_E, E, L, NUMBER, SIGN, APOSTROPHE, SPACE, BLANK, END = range(11)
SPECIAL_CLASSES = dict.fromkeys("stmd", FINAL) | dict.fromkeys("rv", BEFORE_E)
SPECIAL_CLASSES |= {"e": E, "l": L, "'": APOSTROPHE, " ": SPACE}

(
    START,
    IN_WORD,
    IN_NUMBER,
    IN_SIGNS,
    AFTER_SPACE,
    AFTER_BLANK,
    AFTER_APOSTROPHE,
    WANTS_E,
    WANTS_L,
) = range(9)
# Output bit flags: a piece starts at the current character (HERE) or the previous one (BEFORE).
HERE, BEFORE = 1, 2
CHUNK_SIZE = 64


def _step(state: int, symbol: int) -> tuple[int, int]:
    """Return the next state and the output flags for one transition."""
    run_states = {
        NUMBER: IN_NUMBER,
        SIGN: IN_SIGNS,
        APOSTROPHE: IN_SIGNS,
        SPACE: AFTER_SPACE,
        BLANK: AFTER_BLANK,
        END: START,
    }
    run_state = run_states.get(symbol, IN_WORD)
    new_piece_state = AFTER_APOSTROPHE if symbol == APOSTROPHE else run_state
    if state in (WANTS_E, WANTS_L):
        if symbol == (E if state == WANTS_E else L):
            return START, 0
        next_state, output = _step(IN_WORD, symbol)
        return next_state, output | BEFORE
    if state == AFTER_APOSTROPHE:
        contraction_states = {FINAL: START, BEFORE_E: WANTS_E, L: WANTS_L}
        return (
            (contraction_states[symbol], 0)
            if symbol in contraction_states
            else _step(IN_SIGNS, symbol)
        )
    if state in (AFTER_SPACE, AFTER_BLANK) and symbol != END:
        if symbol in (SPACE, BLANK):
            return run_state, 0
        return (
            (run_state, BEFORE)
            if state == AFTER_SPACE
            else (new_piece_state, BEFORE | HERE)
        )
    return (state, 0) if state == run_state else (new_piece_state, HERE)


# The transition and output tables are indexed by symbol * _NUM_STATES + state.
_NUM_STATES = WANTS_L + 1
_NEXT, _OUTPUT = np.array(
    [_step(state, symbol) for symbol in range(END + 1) for state in range(_NUM_STATES)],
    np.uint8,
).T


def piece_start_mask(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the symbols that start a piece. Every text must be terminated by ``END``.

    The symbols are split into chunks regardless of text boundaries. All chunks are run in parallel from every
    state, giving each a map from entry state to exit state. A prefix scan composes the maps to find each chunk's
    actual entry state, and a second pass from those states produces the outputs.
    """
    padded = np.append(
        symbols, np.full(CHUNK_SIZE - len(symbols) % CHUNK_SIZE, END, np.uint8)
    )
    columns = np.ascontiguousarray(padded.reshape(-1, CHUNK_SIZE).T) * np.uint8(
        _NUM_STATES
    )
    state_maps = np.arange(_NUM_STATES, dtype=np.uint8)[:, None]
    for column in columns:
        state_maps = _NEXT.take(column + state_maps)

    states = np.append(np.uint8(START), prefix_scan_state_maps(state_maps)[START, :-1])
    outputs = np.empty_like(columns)
    for position, column in enumerate(columns):
        outputs[position], states = _OUTPUT.take(column + states), _NEXT.take(
            column + states
        )
    outputs = outputs.T.ravel()
    return ((outputs[:-1] & HERE | outputs[1:] & BEFORE) > 0)[: len(symbols)]


def prefix_scan_state_maps(state_maps: np.ndarray) -> np.ndarray:
    """Compute the inclusive prefix scan of state maps (one per column) by recursive pairwise composition."""
    if state_maps.shape[1] > 1:
        state_maps = state_maps.copy()
        pairs = prefix_scan_state_maps(
            np.take_along_axis(state_maps[:, 1::2], state_maps[:, :-1:2], axis=0)
        )
        state_maps[:, 1::2] = pairs
        state_maps[:, 2::2] = np.take_along_axis(
            state_maps[:, 2::2], pairs[:, : (state_maps.shape[1] - 1) // 2], axis=0
        )
    return state_maps
