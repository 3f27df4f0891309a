"""Build shingle sets and find the shingles that are relevant to a similarity join."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.llm.arrays import run_start_mask, hash_windows
from mallscope.llm.frames import settle
from mallscope.llm.slabs import Slab, to_list_array, with_slab_columns
from mallscope.llm.words import tokenize_on_whitespace


def with_shingles(
    df: DataFrame, text: Column, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Add the ``size``, digest (``set_key``) and hashes (``shingles``) of each text's set of ``width``-word shingles.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width`` words forms a
    single shingle, and a text with no words has none. ``shingles`` contains only the 64-bit hashes in the lowest
    ``sample_fraction`` of the hash range, so sampling is consistent across texts.
    """
    build_sets = partial(
        _build_shingle_sets,
        width=width,
        highest=min(int(sample_fraction * 2**64), 2**64 - 1),
    )
    return with_slab_columns(
        df,
        build_sets,
        "size long, set_key long, shingles array<long>",
        text.cast("binary"),
    )


def count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count each set's sampled shingles that occur in no other set, as ``set_key, private``. Zeros are omitted."""
    key_bounds = (
        _listed(shingle_sets)
        .groupBy("shingle")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
    )
    return (
        key_bounds.filter("set_key = other")
        .groupBy("set_key")
        .agg(F.count("*").alias("private"))
    )


def rank_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """List each set's shingles that also occur in other sets, rarest first.

    Returns ``set_key`` and ``shared``, an array of (``frequency``, ``shingle``) structs. The input must contain
    each set only once.
    """
    counts = settle(
        _listed(shingle_sets)
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    ranked_shingles = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))
    return (
        _listed(shingle_sets)
        .join(counts, "shingle")
        .groupBy("set_key")
        .agg(ranked_shingles.alias("shared"))
    )


def _listed(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.select("set_key", F.explode("shingles").alias("shingle"))


def _build_shingle_sets(slab: Slab, width: int, highest: int) -> dict:
    words = tokenize_on_whitespace(slab)
    window_hashes = hash_windows(words.hashes, width)
    offsets = words.offsets.tolist()
    sizes, set_keys, samples = [], [], []
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= width:
            hashes = np.sort(window_hashes[start : end - width + 1])
            hashes = hashes[run_start_mask(hashes)]
        else:
            hashes = hash_windows(words.hashes[start:end], max(end - start, 1))
        sizes.append(len(hashes))
        set_keys.append(hashes.sum())
        samples.append(hashes[: hashes.searchsorted(np.uint64(highest), side="right")])
    return {
        "size": np.array(sizes, np.int64),
        "set_key": np.array(set_keys, np.uint64).view(np.int64),
        "shingles": to_list_array(
            np.concatenate(samples).view(np.int64), [len(hashes) for hashes in samples]
        ),
    }
