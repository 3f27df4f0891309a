"""Queries that run each operator with its production parameters on a folder of corpus tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.llm.chunk_dedup import remove_repeated_chunks
from mallscope.llm.decontamination import flag_contamination
from mallscope.llm.jaccard_join import find_jaccard_components
from mallscope.llm.line_dedup import remove_repeated_lines
from mallscope.llm.main_text import extract_main_text
from mallscope.llm.prefix_trie import build_conversation_trie
from mallscope.llm.quality_classifier import fit_quality_classifier, score_quality
from mallscope.llm.sharding import assign_shards, stored_size
from mallscope.llm.stages import (
    NUM_SHARDS,
    fit_and_evaluate_quality,
    apply_production_mixture,
    read_table,
)
from mallscope.llm.suffix_dedup import remove_repeated_substrings
from mallscope.llm.token_alignment import METRIC_COLUMNS, align_tokenizers
from mallscope.llm.token_counts import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def texts_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicate chunks removed, along with the removed byte ranges."""
    result = remove_repeated_chunks(read_table(spark, folder, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", _n_spans(), "spans", "text")


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen groups of lines removed."""
    result = remove_repeated_lines(read_table(spark, folder, "documents"))
    metric_columns = [
        "n_removed_chunks",
        "n_removed_lines",
        "n_lines_in_chunks",
        "n_lines_in_remnants",
    ]
    return result.select("doc_id", "n_lines", "n_chunks", *metric_columns, "text")


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report removal counts and a hash of the remainder."""
    result = remove_repeated_substrings(
        read_table(spark, folder, "documents"), min_length=50
    )
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _n_spans(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item IDs."""
    result = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return result.select(
        "doc_id",
        "contaminated",
        "n_items",
        "matched_tokens",
        "reparameterised",
        "item_ids",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents into connected components at 90% Jaccard similarity of three-word shingles."""
    result = find_jaccard_components(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )
    return result.select("doc_id", "n_shingles", "component_id")


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag those with more than 512.

    ``tokenizer_dir`` is a local directory and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    result = count_tokens(
        read_table(spark, folder, "documents"),
        _resolve_tokenizer_uri(tokenizer_dir, TOKENIZER_FILE),
        limit=512,
    )
    return result.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's stratum, its calibrated sampling rate and whether it was sampled."""
    result = apply_production_mixture(read_table(spark, folder, "documents"))
    return result.select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        "rate",
        (F.col("n_copies") > 0).alias("kept"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    result = extract_main_text(read_table(spark, folder, "pages"))
    return result.select("page_id", "url", "text", "n_chars", "n_template_blocks")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base quality metrics, its similarity to trusted documents and whether it is kept."""
    result = fit_and_evaluate_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return result.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "score",
        "n_shunned",
        "shunned_score",
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in 16 shards of nearly equal byte size, with a checksum of its text.

    Adding a shard would move every shard boundary, so ``grown_shard`` is always null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id", stored_size(F.col("text")).alias("size"), checksum
    )
    result = assign_shards(
        doc_metadata, NUM_SHARDS, order=("doc_id", "text_crc32"), size_column="size"
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return result.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and return metrics and a hash of the groups."""
    paths = (
        _resolve_tokenizer_uri(tokenizer_dir, name)
        for name in (TOKENIZER_FILE, SENTENCEPIECE_FILE)
    )
    docs = read_table(spark, folder, "documents")
    result = align_tokenizers(
        docs,
        *paths,
        lambda groups: F.when(groups != "", F.sha2(groups, 256)).otherwise(""),
    )
    return result.select(
        "doc_id",
        *METRIC_COLUMNS,
        "n_best",
        "count_sum",
        F.col("groups").alias("groups_sha256"),
    )


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every distinct conversation prefix with the number of words saved by storing it once."""
    return build_trie_report(read_table(spark, folder, "conversations"))


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each trie node with a hash of the comma-joined IDs of the conversations that end at it."""
    trie = build_conversation_trie(turns, conversations)
    id_chunks = trie.ends.repartition("node").sortWithinPartitions("node", "shard")
    id_chunks = id_chunks.select(
        "node",
        F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast("binary"),
    )
    nodes = trie.nodes.join(
        id_chunks.mapInArrow(_hash_node_pieces, "node binary, ends_sha256 string"),
        "node",
        "left",
    )
    node_columns = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    return nodes.select(
        *node_columns,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_classifier(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _resolve_tokenizer_uri(tokenizer_dir: str | None, filename: str) -> str:
    return f"file://{Path(tokenizer_dir or os.environ['TOKENIZER_DIR'], filename).absolute()}"


def _hash_node_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's conversation IDs without holding the full list in memory.

    Partial SHA-256 digests cannot be merged, so a node's ID chunks are streamed through a single hasher.
    """

    def hash_id_chunks(id_chunks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(id_chunks)[1])
        for _, ids in id_chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    digests = (
        {"node": node, "ends_sha256": hash_id_chunks(id_chunks)}
        for node, id_chunks in groupby(rows, key=itemgetter(0))
    )
    while output_rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(output_rows)


def _n_spans() -> Column:
    return F.size("spans").cast("long").alias("n_spans")
