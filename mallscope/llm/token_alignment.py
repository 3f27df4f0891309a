"""Token alignment between two tokenizers, for model distillation or vocabulary replacement.

Both tokenizers encode the same bytes. Their shared token boundaries split a text into *groups*, and two tokens with
overlapping byte ranges form a *link*. Corpus-wide link counts per id pair are computed with an external merge
(see ``pair_runs``). Each text is tokenised once, word by word, and each worker keeps an LRU cache of tokenised words.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mallscope.llm.arrays import run_start_mask, concat_ranges
from mallscope.llm.frames import ROW_KEY, AliasedInput, settle
from mallscope.llm.pair_runs import (
    PLACE_BITS,
    compute_link_statistics,
    encode_pairs,
    compute_pair_totals,
    build_spill_runs,
)
from mallscope.llm.slabs import Slab, to_list_array, iter_slabs
from mallscope.llm.vocabularies import (
    load_byte_level_vocabulary,
    concat_pieces,
    load_sentencepiece_vocabulary,
)
from mallscope.operators.joins import join_summary
from mallscope.sources.files import Location

SPILL_BYTES = 2**22
# Maximum total size of the words cached per worker. Their tokens take about four times as much on top of that.
MAX_CACHE_BYTES = 2**23
# Words per block. Intermediate arrays take roughly a hundred bytes per token, so they are built block by block.
BLOCK_WORDS = 2**13
METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
# Each spill emits one row per document (with a non-null ``place``) and one row per run.
_SPILL_SCHEMA = pa.schema(
    dict.fromkeys(["spill", "place", *ROW_KEY, *METRIC_COLUMNS, "digit"], pa.int64())
    | {"groups": pa.string(), "counts": pa.binary(), "records": pa.binary()}
)
# The second-to-last byte of every non-ASCII whitespace character. Some other characters match too.
_WHITESPACE_CANDIDATE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    transform_groups: Callable[[Column], Column] = lambda groups: groups,
    fan_in: int = 256,
) -> DataFrame:
    """Align tokenizer A (byte-level, in JSON) with tokenizer B (SentencePiece) on each text, prefixed with a space.

    Adds ``n_a`` and ``n_b`` (token counts), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most
    frequent in the corpus for its B id, ties included), ``count_sum`` (the sum of the links' corpus counts) and
    ``groups``, the ids formatted as ``a1,a2|b1;a3|b2,b3``. That column is four times the size of the text, so
    ``transform_groups`` can shrink it before it is stored. ``fan_in`` is the number of runs per merge.

    Special tokens are not added, and their strings are treated as plain text. Texts that are null, empty, invalid
    UTF-8 or do not round-trip through both tokenizers get zeros and empty ``groups``. Duplicate rows are all counted.
    """
    source = AliasedInput(docs)
    spills = _build_alignment_spills(
        source, byte_level_path, sentencepiece_path, fan_in
    )
    spills = settle(spills.withColumn("groups", transform_groups(F.col("groups"))))

    link_stats = compute_link_statistics(
        spills.where("place IS NULL").select("spill", "digit", "counts", "records"),
        fan_in,
    )
    aligned = (
        spills.where("place IS NOT NULL")
        .join(link_stats, ["spill", "place"], "left")
        .fillna(0)
    )
    output_cols = [*METRIC_COLUMNS, "n_best", "count_sum", "groups"]
    return source.finish(
        join_summary(
            source.keyed(), aligned.select(*ROW_KEY, *output_cols).distinct(), ROW_KEY
        ),
        *output_cols,
    )


def build_token_mapping(
    docs: DataFrame, byte_level_path: str, sentencepiece_path: str, fan_in: int = 256
) -> DataFrame:
    """Build the mapping from B's vocabulary to A's, used to transfer embeddings or logits between them.

    Each linked ``b_id, a_id`` pair has its corpus-wide ``n_links``, its ``share`` of the B id's links, and a ``best``
    flag marking the most frequent pairs for that id, ties included. Texts are counted as in ``align_tokenizers``.
    The result is empty if the corpus has no tokens.
    """
    spills = _build_alignment_spills(
        AliasedInput(docs), byte_level_path, sentencepiece_path, fan_in
    )
    return compute_pair_totals(
        settle(spills.where("place IS NULL").select("spill", "digit", "counts")), fan_in
    )


def _build_alignment_spills(
    source: AliasedInput, byte_level_path: str, sentencepiece_path: str, fan_in: int
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    spark = source.rows.sparkSession
    # Safe to broadcast: the file sizes depend on the vocabularies, not on the corpus.
    tokenizer_files = [
        Location(spark, path).read_bytes()
        for path in (byte_level_path, sentencepiece_path)
    ]
    spill_fn = partial(
        _align_and_spill,
        shared=spark.sparkContext.broadcast({"files": tokenizer_files}),
        size=SPILL_BYTES,
    )

    prefixed_text = F.when(
        (source.text != "") & F.is_valid_utf8(source.text),
        F.concat(F.lit(" "), source.text),
    )
    texts = source.keyed().select(prefixed_text.otherwise("").cast("binary"), *ROW_KEY)
    return texts.mapInArrow(spill_fn, from_arrow_schema(_SPILL_SCHEMA))


class TokenizedWords(NamedTuple):
    """One tokenizer's output for a sequence of words: token ids, token end offsets and token counts per word."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class Aligner:
    """Aligns the two tokenisations of each text in a slab. Texts must be empty or start with a space."""

    def __init__(self, byte_level_file: bytes, sentencepiece_file: bytes):
        self._both = load_byte_level_vocabulary(
            byte_level_file
        ), load_sentencepiece_vocabulary(sentencepiece_file)
        ids = range(max(len(vocabulary.lengths) for vocabulary in self._both))
        self._written = pa.array(
            [f"{token_id}{delimiter}" for token_id in ids for delimiter in ",|;"],
            pa.binary(),
        )
        self._remembered = self._tokenised(pa.array([], pa.binary()))

    def align(self, slab: Slab) -> tuple[dict, dict]:
        """Align a slab and return the columns of its document rows and of its run rows."""
        word_starts = self._word_starts(slab)
        words = (
            Slab(slab.data, np.append(word_starts, len(slab.data)))
            .to_arrow()
            .dictionary_encode()
        )
        metrics, groups, pair_codes, link_to_pair = self._align_words(words.dictionary)
        n_links = metrics[METRIC_COLUMNS.index("n_links")]

        word_ids, doc_indices = words.indices.to_numpy(), slab.rows_at(word_starts)
        in_valid_doc = ~np.isin(doc_indices, doc_indices[(n_links == 0)[word_ids]])
        word_ids, doc_indices = word_ids[in_valid_doc], doc_indices[in_valid_doc]
        doc_offsets = doc_indices.searchsorted(np.arange(len(slab.offsets)))
        doc_cols = {
            name: np.diff(np.append(0, np.cumsum(metric[word_ids]))[doc_offsets])
            for name, metric in zip(METRIC_COLUMNS, metrics)
        }
        doc_cols["groups"] = pc.ascii_rtrim(
            concat_pieces(groups.take(word_ids), doc_offsets).cast(pa.string()), ";"
        )

        links = np.empty(doc_cols["n_links"].sum(), np.int64)
        write_pos = 0
        link_offsets = np.cumsum(n_links) - n_links
        for block in _iter_block_slices(len(word_ids)):
            link_counts = n_links[word_ids[block]]
            pairs = link_to_pair[
                concat_ranges(link_offsets[word_ids[block]], link_counts)
            ]
            links[write_pos : write_pos + len(pairs)] = pairs << PLACE_BITS | np.repeat(
                doc_indices[block], link_counts
            )
            write_pos += len(pairs)
        return doc_cols, build_spill_runs(pair_codes, links)

    def _word_starts(self, slab: Slab) -> np.ndarray:
        """Return the offsets of text starts and of interior spaces known to follow a non-whitespace character."""
        data = slab.data
        is_start = np.zeros(len(slab.data) + 1, bool)
        is_start[slab.offsets] = True
        if all(vocabulary.by_word for vocabulary in self._both):
            spaces = np.flatnonzero((data == 0x20) & ~is_start[:-1] & ~is_start[1:])
            prev_bytes = data[spaces - 1]
            is_start[spaces] = np.where(
                prev_bytes < 0x80,
                prev_bytes > 0x20,
                ~np.isin(data[spaces - 2], _WHITESPACE_CANDIDATE_BYTES),
            )
        return np.flatnonzero(is_start[:-1])

    def _align_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Return per-word ``METRIC_COLUMNS`` and groups, the sorted distinct pair codes, and each link's pair index."""
        tokens = self._encode(words)
        metrics, groups, link_codes = zip(
            *(
                self._align_block(tokens[block])
                for block in _iter_block_slices(len(words))
            )
        )
        return (
            np.hstack(metrics),
            pa.concat_arrays(groups),
            *np.unique(np.concatenate(link_codes), return_inverse=True),
        )

    def _align_block(
        self, tokens: pa.RecordBatch
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        encodings = []
        for vocabulary, id_lists in zip(self._both, tokens.columns[1:]):
            ids = id_lists.flatten().to_numpy().astype(np.int64)
            encodings.append(
                TokenizedWords(
                    ids,
                    np.cumsum(vocabulary.lengths[ids]),
                    id_lists.value_lengths().to_numpy(),
                )
            )
        a, b = encodings
        word_ends = np.cumsum(np.diff(Slab.of(tokens["word"]).offsets) * (a.counts > 0))

        # Each interval between consecutive token boundaries, from either tokenizer, is exactly one link.
        token_ends = np.sort(np.append(a.ends, b.ends), kind="stable")
        link_ends = token_ends[run_start_mask(token_ends)]
        group_ends = token_ends[~run_start_mask(token_ends)]
        link_codes = encode_pairs(
            a.ids[a.ends.searchsorted(link_ends)], b.ids[b.ends.searchsorted(link_ends)]
        )
        counts_per_word = (
            np.diff(ends.searchsorted(word_ends, "right"), prepend=0)
            for ends in (group_ends, link_ends)
        )
        return (
            np.stack([a.counts, b.counts, *counts_per_word]),
            self._groups(a, b, group_ends),
            link_codes,
        )

    def _encode(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words with both tokenizers via the cache. A word that fails either round trip gets no ids."""
        cache_indices = (
            pc.index_in(words, self._remembered["word"]).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._remembered) + np.arange(len(misses))
        entries = pa.concat_batches(
            [self._remembered, self._tokenised(words.take(misses))]
        )
        entries = entries.take(
            np.append(cache_indices, np.delete(np.arange(len(entries)), cache_indices))
        )
        self._remembered = entries[
            : Slab.of(entries["word"]).offsets[1:].searchsorted(MAX_CACHE_BYTES)
        ]
        return entries[: len(words)]

    def _tokenised(self, words: pa.Array) -> pa.RecordBatch:
        a, b = (vocabulary.tokens(words) for vocabulary in self._both)
        is_lossless = a.faithful & b.faithful
        id_lists = (
            to_list_array(
                enc.ids[np.repeat(is_lossless, enc.counts)].astype(np.int32),
                enc.counts * is_lossless,
            )
            for enc in (a, b)
        )
        return pa.record_batch([words, *id_lists], ["word", "a", "b"])

    def _groups(
        self, a: TokenizedWords, b: TokenizedWords, group_ends: np.ndarray
    ) -> pa.Array:
        """Serialise each word's groups as text, including a trailing semicolon."""
        a_groups = group_ends.searchsorted(a.ends)
        b_groups = group_ends.searchsorted(b.ends)
        delimiter_indices = np.append(
            a.ends == group_ends[a_groups], 2 * (b.ends == group_ends[b_groups])
        )
        lookup_indices = 3 * np.append(a.ids, b.ids) + delimiter_indices
        ordered_indices = lookup_indices[
            np.argsort(np.append(a_groups, b_groups), kind="stable")
        ]
        return concat_pieces(
            self._written.take(ordered_indices),
            np.append(0, np.cumsum(a.counts + b.counts)),
        )


def _iter_block_slices(n_words: int) -> Iterator[slice]:
    """Yield slices of size ``BLOCK_WORDS`` covering ``n_words`` words, with one slice even for empty input."""
    return (
        slice(start, start + BLOCK_WORDS)
        for start in range(0, max(n_words, 1), BLOCK_WORDS)
    )


def _align_and_spill(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, size: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse a broadcast value across tasks, so cache the loaded tokenizers in it.
    if "aligner" not in shared.value:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shared.value["aligner"] = Aligner(*shared.value["files"])
    chunks = (
        chunk for batch in batches for chunk in iter_slabs(*batch.columns, size=size)
    )
    for spill_id, (slab, *keys) in enumerate(
        chunks, TaskContext.get().partitionId() << 32
    ):
        doc_cols, run_cols = shared.value["aligner"].align(slab)
        doc_cols |= dict(zip(ROW_KEY, keys), place=np.arange(len(keys[0])))
        for columns, n_rows in (
            (doc_cols, len(keys[0])),
            (run_cols, len(run_cols["digit"])),
        ):
            columns["spill"] = np.full(n_rows, spill_id)
            arrays = [
                columns.get(field.name, pa.nulls(n_rows, field.type))
                for field in _SPILL_SCHEMA
            ]
            yield pa.record_batch(arrays, _SPILL_SCHEMA)
    # Release memory: the worker is reused for the merges, which need far less.
    pa.default_memory_pool().release_unused()
