"""Detect documents that contain benchmark items, including variants with different numbers, names or units.

Documents and items are tokenised into templates (see ``templates``), and their token windows are joined by hash.
An alignment is the set of matching windows that place an item at the same offset in a document. It counts only if
its slots are substituted consistently: "Tom has 3 more than Ann. How many has Tom?" may appear with Raj, 8 and Lee,
but the question must then ask about Raj.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.llm.arrays import hash_windows
from mallscope.llm.frames import ROW_KEY, AliasedInput, settle
from mallscope.llm.slabs import Slab, to_list_array, map_slabs
from mallscope.llm.templates import LITERAL, NAME, UNIT, TokenView, build_token_views
from mallscope.operators.joins import LookupTable

log = logging.getLogger(__name__)

# A window with fewer literal tokens, such as a row of numbers, would match any text with the same structure.
MIN_LITERALS = 3
# Caps the Bloom filter of benchmark windows at 2**22 64-bit words (32 MB).
BLOOM_FILTER_BITS = 22
_WINDOW_SCHEMA = "window long, reading long, position long, length long, kinds array<long>, values array<long>"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_match: int = 13,
    min_item: int = 5,
) -> DataFrame:
    """Flag documents whose consistent alignments cover ``min_match`` tokens of an item, or all of a shorter item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item with fewer than ``window`` tokens is treated as
    a single window. Null items and items with fewer than ``min_item`` tokens, which are indistinguishable from
    ordinary language, never match. Their count is logged as a warning, and ``find_unmatchable_items`` lists them.

    Adds ``contaminated``, ``n_items``, ``item_ids`` (sorted; items with a null id are counted but not listed),
    ``matched_tokens`` (the maximum over items) and ``reparameterised`` (an item matched with different slot
    values). Each row is evaluated on its own text, so duplicate rows and null ids need no special handling.
    """
    if not 1 <= min_item <= window:
        raise ValueError("min_item must be between 1 and window")
    source = AliasedInput(docs)
    item_windows = settle(_build_item_windows(benchmark, window, min_item))
    if n_skipped := _find_items_without_windows(benchmark, item_windows).count():
        log.warning(
            "%s benchmark items have fewer than %s tokens and are not searched for",
            n_skipped,
            min_item,
        )
    widths = [
        row[0] for row in item_windows.select(F.size("values")).distinct().collect()
    ]
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_windows))

    candidates = map_slabs(
        source.keyed().select(_normalise_text(source.text), F.struct(*ROW_KEY)),
        partial(_extract_windows, widths=widths, bloom=bloom),
        f"owner struct<seniority: long, text_key: long>, {_WINDOW_SCHEMA}",
    ).select(
        "owner.*",
        "window",
        "reading",
        F.col("position").alias("found_at"),
        F.col("values").alias("found"),
    )
    matches = _aggregate_matches_by_document(
        _find_consistent_alignments(
            LookupTable(item_windows, ["window", "reading"]).join(candidates)
        ),
        min_match,
    )
    return source.finish(
        LookupTable(matches, ROW_KEY, salted=False).join(source.keyed(), "left"),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_ids=F.coalesce("item_ids", F.array()),
        matched_tokens=F.coalesce("matched_tokens", F.lit(0)),
        reparameterised=F.coalesce("reparameterised", F.lit(False)),
    )


def find_unmatchable_items(benchmark: DataFrame, min_item: int = 5) -> DataFrame:
    """Return the ``item_id`` and ``text`` of items that ``flag_contamination`` skips as too short."""
    return _find_items_without_windows(
        benchmark, _build_item_windows(benchmark, min_item, min_item)
    )


def _find_items_without_windows(
    benchmark: DataFrame, item_windows: DataFrame
) -> DataFrame:
    items = benchmark.select(
        "item_id", "text", F.xxhash64("text").alias("wording")
    ).distinct()
    return items.join(
        item_windows.select("item.wording").distinct(), "wording", "left_anti"
    ).drop("wording")


def _normalise_text(text: Column) -> Column:
    """Return the text as valid UTF-8 bytes, replacing ß with "ss" to match its uppercase spelling."""
    return F.replace(F.make_valid_utf8(text), F.lit("ß"), F.lit("ss")).cast("binary")


def _build_item_windows(benchmark: DataFrame, window: int, min_item: int) -> DataFrame:
    items = (
        benchmark.filter(F.col("text").isNotNull()).select("item_id", "text").distinct()
    )
    items = items.select(
        _normalise_text(F.col("text")),
        F.struct("item_id", F.xxhash64("text").alias("wording")),
    )
    extract_windows = partial(
        _extract_windows, widths=range(min_item, window + 1), bloom=None
    )
    windows = map_slabs(
        items,
        extract_windows,
        f"owner {items.schema[1].dataType.simpleString()}, {_WINDOW_SCHEMA}",
    )
    has_enough_literals = F.size(
        F.filter("kinds", lambda kind: kind == LITERAL)
    ) >= F.least(F.lit(MIN_LITERALS), F.size("kinds"))
    is_full_width = F.size("kinds") == F.least("length", F.lit(window))
    return windows.filter(has_enough_literals & is_full_width).withColumnRenamed(
        "owner", "item"
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets three bits in one word per window. It is only a prefilter for the join."""
    index_bits = min((8 * item_windows.count() + 1).bit_length(), BLOOM_FILTER_BITS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))" for shift in (0, 6, 12)
    )
    word_masks = (
        item_windows.groupBy(F.shiftrightunsigned("window", 64 - index_bits))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    words = np.zeros(2**index_bits, np.int64)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    words = bloom.take((hashes >> (65 - len(bloom).bit_length())).view(np.int64))
    return np.flatnonzero(
        (words >> (hashes & 63))
        & (words >> (hashes >> 6 & 63))
        & (words >> (hashes >> 12 & 63))
        & 1
    )


def _extract_windows(
    slab: Slab, owners: pa.Array, widths: Sequence[int], bloom: Broadcast | None
) -> pa.RecordBatch:
    """Return the windows of both token views that pass the optional Bloom filter, with token kinds and values."""

    def iter_view_windows(view_index: int, token_view: TokenView) -> Iterator[dict]:
        for width in widths or [1]:
            hashes = hash_windows(token_view.canonical, width)
            starts = (
                np.arange(len(hashes))
                if bloom is None
                else _probe_bloom_filter(hashes, bloom.value)
            )
            row_indices = token_view.offsets.searchsorted(starts, side="right") - 1
            in_bounds = starts + width <= token_view.offsets[row_indices + 1]
            starts = starts[in_bounds]
            row_indices = row_indices[in_bounds]
            token_indices = (starts[:, None] + np.arange(width)).ravel()
            sizes = np.full(len(starts), width)
            yield {
                "owner": owners.take(row_indices),
                "window": hashes[starts].view(np.int64),
                "reading": np.full(len(starts), view_index),
                "position": starts - token_view.offsets[row_indices],
                "length": np.diff(token_view.offsets)[row_indices],
                "kinds": to_list_array(token_view.kinds[token_indices], sizes),
                "values": to_list_array(
                    token_view.values[token_indices].view(np.int64), sizes
                ),
            }

    return pa.concat_batches(
        [
            pa.record_batch(columns)
            for indexed_view in enumerate(build_token_views(slab))
            for columns in iter_view_windows(*indexed_view)
        ]
    )


def _find_consistent_alignments(window_matches: DataFrame) -> DataFrame:
    """Return the alignments with consistent slot substitutions, and the item token positions they cover.

    Each name or unit in the item must map to the same replacement throughout, and distinct names must stay distinct.
    Numbers may be equal by coincidence, so each can vary independently.
    """
    group_keys = [*ROW_KEY, "item", "reading", "length"]
    tokens = window_matches.select(
        *group_keys,
        "position",
        (F.col("found_at") - F.col("position")).alias("shift"),
        F.posexplode(F.arrays_zip("kinds", "values", "found")),
    )
    kind, item_value, doc_value = (
        F.col(f"col.{name}") for name in ("kinds", "values", "found")
    )
    substitution = F.struct(item_value.alias("asked"), doc_value.alias("found"))
    alignments = tokens.groupBy(*group_keys, "shift").agg(
        F.collect_set(F.col("position") + F.col("pos")).alias("covered"),
        F.collect_set(F.when(kind.isin(NAME, UNIT), substitution)).alias("slots"),
        F.collect_set(F.when(kind == NAME, substitution)).alias("names"),
        F.bool_or(item_value != doc_value).alias("changed"),
    )

    def all_distinct(array_col: str) -> Column:
        return F.size(F.array_distinct(array_col)) == F.size(array_col)

    return alignments.filter(all_distinct("slots.asked") & all_distinct("names.found"))


def _aggregate_matches_by_document(alignments: DataFrame, min_match: int) -> DataFrame:
    coverage = alignments.withColumn("token", F.explode("covered")).groupBy(
        *ROW_KEY, "item", "reading", "length"
    )
    coverage = coverage.agg(
        F.size(F.collect_set("token")).alias("tokens"),
        F.bool_or("changed").alias("changed"),
    )
    matches = coverage.filter(F.col("tokens") >= F.least("length", F.lit(min_match)))
    return matches.groupBy(*ROW_KEY).agg(
        F.size(F.collect_set("item")).cast("long").alias("n_items"),
        F.sort_array(F.collect_set("item.item_id")).alias("item_ids"),
        F.max("tokens").cast("long").alias("matched_tokens"),
        F.bool_or("changed").alias("reparameterised"),
    )
