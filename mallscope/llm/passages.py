"""Split texts into passages and extract a fixed-length feature vector for each."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mallscope.llm.arrays import run_start_mask, concat_ranges, hash_windows
from mallscope.llm.slabs import Slab
from mallscope.llm.words import tokenize_on_whitespace

PASSAGE_BYTES = 512
WORD_BUCKETS = 128
# ASCII byte classes. Unlisted ASCII bytes map to class 0, and non-ASCII bytes map to an extra final class.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
)
_NUM_BYTE_CLASSES = len(BYTE_CLASSES) + 2
_NUM_SHAPE_FEATURES = 5
NUM_FEATURES = 256 + _NUM_BYTE_CLASSES**2 + WORD_BUCKETS + _NUM_SHAPE_FEATURES

_BYTE_TO_CLASS = np.repeat([0, _NUM_BYTE_CLASSES - 1], 128)
for _kind, _members in enumerate(BYTE_CLASSES, 1):
    _BYTE_TO_CLASS[list(_members)] = _kind


class PassageBags(NamedTuple):
    """Concatenated passage features for a batch of texts, with each text's passage count (at least one)."""

    features: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def take(self, text_indices: np.ndarray) -> PassageBags:
        return PassageBags(
            self.features[
                concat_ranges(self.starts[text_indices], self.sizes[text_indices])
            ],
            self.sizes[text_indices],
        )


def extract_passage_features(slab: Slab) -> PassageBags:
    """Split each full text evenly into passages of at most ``PASSAGE_BYTES`` and extract their features.

    The features are the square roots of the relative frequencies of bytes, byte-class bigrams and hashed words,
    plus length, diversity and repetition statistics. A word belongs to the passage in which it starts. An empty
    text produces one empty passage.
    """
    lengths = np.diff(slab.offsets)
    bag_sizes = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    text_indices = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
    n_passages = int(bag_sizes.sum())
    starts = (
        slab.offsets[text_indices]
        + concat_ranges(np.zeros_like(bag_sizes), bag_sizes)
        * lengths[text_indices]
        // bag_sizes[text_indices]
    )
    n_bytes = np.diff(starts, append=len(slab.data))
    byte_to_passage = np.repeat(np.arange(n_passages), n_bytes)

    byte_classes = _BYTE_TO_CLASS.take(slab.data)
    prev_classes = np.append(0, byte_classes)
    prev_classes[slab.offsets] = _BYTE_TO_CLASS[ord("\n")]
    words = tokenize_on_whitespace(slab)
    word_to_passage = byte_to_passage[words.starts]
    n_words = np.maximum(np.bincount(word_to_passage, minlength=n_passages), 1)

    def compute_sqrt_frequencies(
        passage_indices: np.ndarray, values: np.ndarray, n_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(
            passage_indices * n_bins + values, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return np.sqrt(counts / np.maximum(totals, 1)[:, None], dtype=np.float32)

    def compute_duplicate_ratio(
        passage_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        keys = np.sort(passage_indices << 32 | (hashes >> np.uint64(32)).view(np.int64))
        return (
            np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=n_passages)
            / n_words
        )

    in_same_passage = word_to_passage[:-1] == word_to_passage[1:]
    word_lengths = words.ends - words.starts
    shape_features = [
        np.log1p(n_bytes) / np.log1p(PASSAGE_BYTES),
        np.bincount(word_to_passage, np.log(word_lengths), n_passages) / n_words,
        np.bincount(word_to_passage, word_lengths <= 3, n_passages) / n_words,
        compute_duplicate_ratio(word_to_passage, words.hashes),
        compute_duplicate_ratio(
            word_to_passage[1:][in_same_passage],
            hash_windows(words.hashes, 2)[in_same_passage],
        ),
    ]
    feature_blocks = [
        compute_sqrt_frequencies(byte_to_passage, slab.data, 256, n_bytes),
        compute_sqrt_frequencies(
            byte_to_passage,
            prev_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes,
            _NUM_BYTE_CLASSES**2,
            n_bytes,
        ),
        compute_sqrt_frequencies(
            word_to_passage,
            (words.hashes % np.uint64(WORD_BUCKETS)).view(np.int64),
            WORD_BUCKETS,
            n_words,
        ),
        np.array(shape_features, np.float32).T,
    ]
    return PassageBags(np.hstack(feature_blocks), bag_sizes)
