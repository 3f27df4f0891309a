"""Normalize texts into templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mallscope.llm.arrays import mix64, concat_ranges
from mallscope.llm.slabs import Slab, build_code_point_table
from mallscope.llm.words import TokenizedTexts, tokenize_unicode

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, money and other measures. Matched only after a number, singular or plural.
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch ft foot yd yard mi mile acre hectare
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gal gallon
    ms sec second min minute h hr hour day week month year
    cent dollar euro yen yuan rupee usd eur gbp
    percent degree celsius fahrenheit kelvin mph kph calorie joule watt kw kwh volt newton hz byte kb mb gb tb
"""
IRREGULAR_PLURALS = {"inch": "inches", "foot": "feet"}


def _hash_words(words: Iterable[str]) -> np.ndarray:
    return tokenize_unicode(Slab.of(pa.array([" ".join(words)])))[0].hashes


_NUMBER_WORD_HASHES = np.sort(_hash_words(NUMBER_WORDS.split()))
_UNIT_SINGULARS = {
    form: unit
    for unit in UNIT_WORDS.split()
    for form in (unit, IRREGULAR_PLURALS.get(unit, f"{unit}s"))
}
_UNITS, _UNIT_ORDER = np.unique(_hash_words(_UNIT_SINGULARS), return_index=True)
_UNIT_VALUES = _hash_words(_UNIT_SINGULARS.values())[_UNIT_ORDER]
_PLACEHOLDER_HASHES = mix64(np.arange(4))


class TokenView(NamedTuple):
    """A tokenized slab with each token's type (``kinds``), match key (``canonical``) and value hash (``values``)."""

    kinds: np.ndarray
    canonical: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def build_token_views(slab: Slab) -> tuple[TokenView, TokenView]:
    """Return the literal and template token views of a slab. Both ignore case and punctuation.

    Names are detected by capitalization, so only the literal view can match a copy whose case was changed.
    """
    words, code_points = tokenize_unicode(slab)
    literal_view = TokenView(
        np.zeros(len(words.hashes), np.int64), words.hashes, words.hashes, words.offsets
    )

    has_previous = np.ones(len(words.hashes) + 1, bool)
    has_previous[words.offsets] = False
    kinds = _classify_tokens(words, code_points, has_previous[:-1])
    # Merge multi-word names and numbers ("Mary Ann", "twenty-five") into one token with an order-sensitive hash.
    candidates = np.flatnonzero(
        ((kinds == NAME) | (kinds == NUMBER)) & has_previous[1:]
    )
    separator = code_points[words.ends[candidates]]
    is_adjacent = (words.starts[candidates + 1] == words.ends[candidates] + 1) & (
        (separator == ord(" ")) | (separator == ord("-"))
    )
    merge_indices = candidates[
        is_adjacent & (kinds[candidates] == kinds[candidates + 1])
    ]
    token_starts = np.delete(np.arange(len(kinds)), merge_indices + 1)
    word_counts = np.diff(token_starts, append=len(kinds))
    kinds = kinds[token_starts]
    values = words.hashes[token_starts]
    multiword_indices = np.flatnonzero(word_counts > 1)
    word_offsets = concat_ranges(
        np.ones_like(multiword_indices), word_counts[multiword_indices] - 1
    )
    token_indices = np.repeat(multiword_indices, word_counts[multiword_indices] - 1)
    np.add.at(
        values,
        token_indices,
        mix64(
            words.hashes[token_starts[token_indices] + word_offsets]
            + word_offsets.astype(np.uint64)
        ),
    )
    unit_indices = np.flatnonzero(kinds == UNIT)
    values[unit_indices] = _UNIT_VALUES[_UNITS.searchsorted(values[unit_indices])]
    canonical = np.where(kinds == LITERAL, values, _PLACEHOLDER_HASHES[kinds])
    return literal_view, TokenView(
        kinds,
        canonical,
        values,
        words.offsets - merge_indices.searchsorted(words.offsets),
    )


def _classify_tokens(
    words: TokenizedTexts, code_points: np.ndarray, has_previous: np.ndarray
) -> np.ndarray:
    boundary_chars = code_points[np.stack([words.starts, words.ends - 1])]
    first_kind, last_kind = build_code_point_table(
        boundary_chars,
        lambda char: NUMBER if char.isdecimal() else NAME * char.isupper(),
    )[boundary_chars]
    kinds = np.where((first_kind == NAME) & (last_kind == NAME), LITERAL, first_kind)
    kinds[_isin_sorted(words.hashes, _NUMBER_WORD_HASHES)] = NUMBER
    unit_candidates = np.flatnonzero((kinds[:-1] == NUMBER) & has_previous[1:]) + 1
    kinds[unit_candidates[_isin_sorted(words.hashes[unit_candidates], _UNITS)]] = UNIT
    return kinds


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    return sorted_hashes.take(sorted_hashes.searchsorted(hashes), mode="clip") == hashes
