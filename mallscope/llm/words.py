"""Word tokenisation and hashing for the texts in a slab."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np

from mallscope.llm.arrays import run_start_mask, mix64
from mallscope.llm.slabs import Slab, build_code_point_table

SEPARATOR, LETTER, DIGIT, IDEOGRAPH = range(4)


class TokenizedTexts(NamedTuple):
    """The words of all texts, flattened in order. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def tokenize_on_whitespace(slab: Slab) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lower-casing A-Z before hashing."""
    is_word_byte = (slab.data != 0x20) & ((slab.data < 0x09) | (slab.data > 0x0D))
    lowercase_table = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    return _hash_token_runs(
        is_word_byte.view(np.uint8),
        mix64(lowercase_table).take(slab.data),
        slab.offsets,
    )


def tokenize_unicode(slab: Slab) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into case-folded words, numbers such as 1,250.5 and single ideographs; also return code points."""
    code_points, byte_offsets = slab.characters()
    offsets = np.searchsorted(byte_offsets, slab.offsets)
    char_classes = (
        build_code_point_table(code_points, _classify_character)
        .astype(np.uint8)
        .take(code_points)
    )
    between_digits = (
        np.flatnonzero((char_classes[:-2] == DIGIT) & (char_classes[2:] == DIGIT)) + 1
    )
    in_same_text = ~np.isin(between_digits, offsets) & ~np.isin(
        between_digits + 1, offsets
    )
    char_classes[
        between_digits[
            in_same_text & np.isin(code_points[between_digits], [ord("."), ord(",")])
        ]
    ] = DIGIT
    casefold_table = build_code_point_table(
        code_points, lambda character: ord(character.casefold()[0])
    )
    return (
        _hash_token_runs(
            char_classes, mix64(casefold_table).take(code_points), offsets
        ),
        code_points,
    )


def _classify_character(character: str) -> int:
    if character.isdecimal():
        return DIGIT
    if unicodedata.category(character)[0] not in "LM":
        return SEPARATOR
    return IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else LETTER


def _hash_token_runs(
    char_classes: np.ndarray, symbol_hashes: np.ndarray, offsets: np.ndarray
) -> TokenizedTexts:
    """Split into runs of one character class and hash each as a position-weighted sum of its symbol hashes."""
    is_start = run_start_mask(char_classes) | (char_classes == IDEOGRAPH)
    is_start[offsets[offsets < len(char_classes)]] = True
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(char_classes))
    weights = mix64(~np.arange(lengths.max(initial=0))) | np.uint64(1)
    sums = np.add.reduceat(
        symbol_hashes
        * weights.take(np.arange(len(char_classes)) - np.repeat(starts, lengths)),
        starts,
    )
    token_runs = np.flatnonzero(char_classes[starts])
    starts = starts[token_runs]
    return TokenizedTexts(
        mix64(sums[token_runs]),
        starts,
        starts + lengths[token_runs],
        np.searchsorted(starts, offsets),
    )
