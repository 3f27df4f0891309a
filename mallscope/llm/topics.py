"""Topic clustering for an unlabelled corpus, using spherical k-means on hashed TF-IDF vectors.

Term counts are checkpointed once. Document frequencies and each k-means iteration then scan the full corpus, with
each task emitting only a fixed-size partial sum. The sums are integers, so the topics do not depend on how the corpus
is partitioned. Only the initial centroids come from a sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.llm.frames import AliasedInput, checkpoint, sample_by_hash
from mallscope.llm.slabs import Slab, map_slabs, iter_slabs, with_slab_columns
from mallscope.llm.words import tokenize_unicode

BUCKET_BITS = 14
NUM_BUCKETS = 2**BUCKET_BITS
SEED_TEXTS = 512
SEED_ATTEMPTS = 20
SEED_STEPS = 10
# Number of tasks that combine the partial sums before the final aggregation on the driver.
NUM_REDUCERS = 4
_FIXED_POINT_SCALE = 2**20


class SparseTermCounts(NamedTuple):
    """The sparse term counts of ``size`` texts, ordered by text."""

    size: int
    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, slab: Slab) -> SparseTermCounts:
        words, _ = tokenize_unicode(slab)
        rows = np.repeat(np.arange(len(slab.offsets) - 1), np.diff(words.offsets))
        keys, counts = np.unique(
            rows << BUCKET_BITS | words.hashes.view(np.int64) & NUM_BUCKETS - 1,
            return_counts=True,
        )
        return cls(
            len(slab.offsets) - 1, keys >> BUCKET_BITS, keys & NUM_BUCKETS - 1, counts
        )

    @classmethod
    def unpack(cls, packed: Slab) -> SparseTermCounts:
        entries = packed.data.view("<u4").astype(np.int64)
        sizes = np.diff(packed.offsets) // 4
        return cls(
            len(sizes),
            np.repeat(np.arange(len(sizes)), sizes),
            entries & NUM_BUCKETS - 1,
            entries >> BUCKET_BITS,
        )

    def pack(self) -> pa.Array:
        entries = (
            np.minimum(self.counts, 2 ** (32 - BUCKET_BITS) - 1) << BUCKET_BITS
            | self.buckets
        )
        return Slab(
            entries.astype("<u4").view(np.uint8),
            4 * self.rows.searchsorted(range(self.size + 1)),
        ).to_arrow()

    def weights(self, rarity: np.ndarray) -> np.ndarray:
        """Return the TF-IDF weights, L2-normalised per text. ``rarity`` holds the IDF of each bucket."""
        weights = np.sqrt(self.counts) * rarity[self.buckets]
        return weights / np.sqrt(np.bincount(self.rows, weights**2))[self.rows]

    def nearest(self, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmax(
            [
                np.bincount(self.rows, weights * centre[self.buckets], self.size)
                for centre in centres
            ],
            0,
        )


def profile_documents(
    docs: DataFrame, topics: int = 8, n_iterations: int = 3
) -> DataFrame:
    """Add ``n_tokens`` (the count of words and numbers) and, unless the column already exists, ``topic``.

    A derived topic is one of at most ``topics`` clusters after ``n_iterations`` k-means passes over the corpus. It is
    null for a text without words. Languages share few words, so a derived topic is usually confined to one language.
    """
    source = AliasedInput(docs)
    text_bytes = F.make_valid_utf8(source.text).cast("binary")
    if "topic" in source:
        return source.finish(
            with_slab_columns(source.rows, _count_words, "n_tokens long", text_bytes),
            "n_tokens",
        )
    term_counts = checkpoint(
        map_slabs(source.rows.select(text_bytes), _pack_terms, "terms binary").filter(
            "length(terms) > 0"
        )
    )
    *doc_frequencies, n_docs = _sum_over_slabs(
        term_counts.rows, _count_document_frequencies, NUM_BUCKETS + 1
    )
    idf = np.log((n_docs + 2) / (np.array(doc_frequencies) + 1))
    centroids = _init_centroids(term_counts.rows, idf, topics)
    for _ in range(n_iterations):
        cluster_sums = _sum_over_slabs(
            term_counts.rows,
            partial(_sum_cluster_vectors, rarity=idf, centres=centroids),
            centroids.size,
        )
        centroids = _l2_normalise(cluster_sums.reshape(centroids.shape))
    term_counts.folder.discard()
    assign_fn = partial(_assign_topics, rarity=idf, centres=centroids)
    labelled = with_slab_columns(
        source.rows, assign_fn, "n_tokens long, topic int", text_bytes
    )
    return source.finish(labelled, "n_tokens", "topic")


def _init_centroids(
    term_counts: DataFrame, rarity: np.ndarray, topics: int
) -> np.ndarray:
    """Return the centroids of the best of several k-means runs on a sample, each seeded with dissimilar texts."""
    sample = sample_by_hash(term_counts, SEED_TEXTS)
    if not sample:
        return np.zeros((1, NUM_BUCKETS), np.float32)
    terms = SparseTermCounts.unpack(
        Slab.of(pa.array([bytes(row.terms) for row in sample]))
    )
    vectors = np.zeros((terms.size, NUM_BUCKETS), np.float32)
    vectors[terms.rows, terms.buckets] = terms.weights(rarity)
    similarity = (vectors @ vectors.T).astype(float)
    rng = np.random.default_rng(0)
    attempts = []
    # Exclude self-similarity, which would keep each text in its initial cluster.
    off_diagonal = similarity * (1 - np.eye(terms.size))
    for _ in range(SEED_ATTEMPTS):
        seeds = [rng.integers(terms.size)]
        while len(seeds) < min(topics, terms.size):
            seeds.append(
                np.argmin(
                    (similarity[seeds].max(axis=0) + 0.01)
                    * rng.uniform(1, 2, terms.size)
                )
            )
        labels = similarity[seeds].argmax(axis=0)
        for _ in range(SEED_STEPS):
            membership = np.eye(len(seeds))[labels]
            norms = np.sqrt(np.sum(membership * (similarity @ membership), axis=0))
            labels = (
                (off_diagonal @ membership + 1e-6 * membership) / np.maximum(norms, 1)
            ).argmax(axis=1)
        attempts.append((norms.sum(), membership))
    return _l2_normalise(
        max(attempts, key=lambda attempt: attempt[0])[1].T.astype(np.float32) @ vectors
    )


def _sum_over_slabs(
    term_counts: DataFrame, map_fn: Callable[[SparseTermCounts], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``map_fn`` to each slab of term counts and sum the resulting integer arrays element-wise."""

    def sum_arrays(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"total": [sum(arrays, np.zeros(size, np.int64)).tobytes()]}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_arrays(
            map_fn(SparseTermCounts.unpack(slab))
            for batch in batches
            for (slab,) in iter_slabs(batch[0], size=2**20)
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_arrays(
            np.frombuffer(total.as_py(), np.int64)
            for batch in batches
            for total in batch[0]
        )

    n_partitions = 2 * term_counts.sparkSession.sparkContext.defaultParallelism
    partial_sums = term_counts.coalesce(n_partitions).mapInArrow(
        sum_partition, "total binary"
    )
    totals = (
        partial_sums.repartition(NUM_REDUCERS)
        .mapInArrow(merge_partial_sums, "total binary")
        .collect()
    )
    return sum(
        (np.frombuffer(row.total, np.int64) for row in totals), np.zeros(size, np.int64)
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    ).astype(np.float32)


def _count_words(slab: Slab) -> dict:
    return {"n_tokens": np.diff(tokenize_unicode(slab)[0].offsets)}


def _pack_terms(slab: Slab) -> dict:
    return {"terms": SparseTermCounts.of(slab).pack()}


def _count_document_frequencies(terms: SparseTermCounts) -> np.ndarray:
    """Return the document frequency of each bucket, followed by the total document count."""
    return np.append(np.bincount(terms.buckets, minlength=NUM_BUCKETS), terms.size)


def _sum_cluster_vectors(
    terms: SparseTermCounts, rarity: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    weights = terms.weights(rarity)
    flat_indices = (
        terms.nearest(weights, centres)[terms.rows] * NUM_BUCKETS + terms.buckets
    )
    return np.bincount(
        flat_indices, np.rint(weights * _FIXED_POINT_SCALE), centres.size
    ).astype(np.int64)


def _assign_topics(slab: Slab, rarity: np.ndarray, centres: np.ndarray) -> dict:
    terms = SparseTermCounts.of(slab)
    n_tokens = np.bincount(terms.rows, terms.counts, terms.size).astype(np.int64)
    topics = terms.nearest(terms.weights(rarity), centres).astype(np.int32)
    return {"n_tokens": n_tokens, "topic": pa.array(topics, mask=n_tokens == 0)}
