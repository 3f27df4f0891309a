"""Deduplicate repeated blocks of lines using only built-in DataFrame functions.

Texts are split by content-defined chunking: each line is hashed, a rolling hash runs over the line hashes, and a
chunk starts at every local minimum of the rolling hash. Chunks therefore average three lines and, except for the last
in a text, have at least two. Inserting a line shifts only the adjacent boundaries.

The first pass removes chunks that duplicate an earlier one. This leaves residual duplicates (``remnants``): a short
duplicate, or the end of a long one, is chunked according to the surrounding lines and rarely yields the same chunk
twice. A second pass therefore compares the shortest removable blocks that start and that end at each line, except
those within a removed chunk. These fully cover any duplicate: if the block starting at a line extends past the
duplicate, the block ending where the duplicate ends contains that line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.llm.frames import (
    ROW_KEY,
    AliasedInput,
    checkpoint,
    with_columns_evaluated_once,
    settle,
)
from mallscope.operators.joins import join_summary

# The base and the prime modulus of the polynomial rolling hash.
BASE, MODULUS = 1_000_003, 2**31 - 1
SIZE_BITS = 32


def remove_repeated_lines(
    docs: DataFrame, window: int = 2, min_lines: int = 2, min_bytes: int = 40
) -> DataFrame:
    """Remove blocks of lines that also start earlier in the same text or in a document with a smaller ``doc_id``.

    Lines are split on ``\\n``, and the rolling hash spans ``window`` lines. A block has at least ``min_bytes`` bytes
    and, unless it is an entire text that duplicates another, ``min_lines`` lines. Blocks match only if they are
    byte-identical. The first occurrence of every line is kept.

    Returns the deduplicated ``text``, ``n_lines``, ``n_chunks``, ``n_removed_chunks`` (chunks with no lines left)
    and ``n_removed_lines``, the sum of ``n_lines_in_chunks`` (first pass) and ``n_lines_in_remnants`` (second pass).
    Null text stays null and, like empty text, has no lines. Rows with a null id sort last. Duplicate rows are
    treated as one document and get the same result; different texts with the same id are ordered by their hash.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    source = AliasedInput(docs)
    blocks = _with_blocks(
        with_line_chunks(source.keyed(), source.text, window),
        max(min_lines, 1),
        min_bytes,
    )
    digests = checkpoint(_hash_blocks(blocks))
    duplicate_chunks = _repeats(source, digests.rows.filter("is_chunk"))
    removed_chunks = duplicate_chunks.select(
        *ROW_KEY, F.explode("repeats").alias("chunk")
    ).hint("merge")
    residual_duplicates = _repeats(
        source,
        digests.rows.filter("NOT is_chunk").join(
            removed_chunks, [*ROW_KEY, "chunk"], "left_anti"
        ),
    )
    digests.folder.discard()

    def get_covered_lines(blocks_col: str) -> Column:
        return F.flatten(F.transform(F.coalesce(blocks_col, F.array()), _line_numbers))

    duplicates = duplicate_chunks.join(
        residual_duplicates.withColumnRenamed("repeats", "remnants"), ROW_KEY, "full"
    )
    df = with_line_chunks(
        _join_block_lists(source, duplicates, "left"), source.text, window
    )
    df = with_columns_evaluated_once(
        df,
        left=F.array_except(
            F.transform("lines", lambda _, line_index: line_index),
            get_covered_lines("repeats"),
        ),
    )
    df = with_columns_evaluated_once(
        df, kept=F.array_except("left", get_covered_lines("remnants"))
    )
    remaining_chunks = F.array_distinct(
        F.transform("kept", lambda line_index: F.get("chunk_of", line_index))
    )
    return source.finish(
        df,
        text=F.when(source["text"].isNotNull(), _concat_lines(F.col("kept"))),
        n_lines=F.size("lines").cast("long"),
        n_chunks=F.size("chunks").cast("long"),
        n_removed_chunks=(F.size("chunks") - F.size(remaining_chunks)).cast("long"),
        n_removed_lines=(F.size("lines") - F.size("kept")).cast("long"),
        n_lines_in_chunks=(F.size("lines") - F.size("left")).cast("long"),
        n_lines_in_remnants=(F.size("left") - F.size("kept")).cast("long"),
    )


def with_line_chunks(df: DataFrame, text: Column, window: int) -> DataFrame:
    """Add ``lines``, ``chunks`` (0-based start ``line``, ``size``, ``content``) and ``chunk_of`` (chunk per line)."""
    df = with_columns_evaluated_once(
        df, lines=F.when(text != "", F.split(text, "\n")).otherwise(F.array())
    )
    df = with_columns_evaluated_once(
        df,
        line_hashes=F.transform(
            "lines", lambda line: F.pmod(F.xxhash64(line), MODULUS)
        ),
    )

    def rolling_hash(_: Column, line_index: Column) -> Column:
        window_hashes = F.slice("line_hashes", line_index + 1, window)
        return F.aggregate(
            window_hashes,
            F.lit(0).cast("long"),
            lambda acc, x: (acc * BASE + x) % MODULUS,
        )

    def mark_boundary(hash_value: Column, line_index: Column) -> Column:
        is_local_min = (
            (line_index >= 2)
            & (hash_value < F.get("rolling", line_index - 1))
            & (hash_value <= F.get("rolling", line_index + 1))
        )
        return F.when((line_index == 0) | is_local_min, line_index)

    def build_chunk(start_line: Column, chunk_index: Column) -> Column:
        size = (
            F.coalesce(F.get("boundaries", chunk_index + 1), F.size("lines"))
            - start_line
        )
        content = F.array_join(F.slice("lines", start_line + 1, size), "\n")
        return F.struct(
            start_line.alias("line"), size.alias("size"), content.alias("content")
        )

    df = with_columns_evaluated_once(
        df, rolling=F.transform("line_hashes", rolling_hash)
    )
    df = with_columns_evaluated_once(
        df, boundaries=F.array_compact(F.transform("rolling", mark_boundary))
    )
    df = with_columns_evaluated_once(df, chunks=F.transform("boundaries", build_chunk))
    chunk_indices = F.transform(
        "chunks", lambda chunk, chunk_index: F.array_repeat(chunk_index, chunk["size"])
    )
    return with_columns_evaluated_once(df, chunk_of=F.flatten(chunk_indices))


def _with_blocks(df: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Add ``chunk_blocks`` (removable chunks) and ``blocks`` (the shortest removable blocks from and to each line)."""
    n_lines = F.size("lines")

    def is_removable(chunk: Column) -> Column:
        return (chunk["size"] >= min_lines) & (
            F.octet_length(chunk["content"]) >= min_bytes
        )

    def find_min_block_size(lengths_col: str, start_line: Column) -> Column:
        """Return the line count of the shortest removable block at ``start_line``, or null if the text ends first."""

        def meets_min_size(acc: Column) -> Column:
            return (acc["size"] >= min_lines) & (acc["bytes"] >= min_bytes)

        def add_line(acc: Column, line_index: Column) -> Column:
            size = acc["size"] + 1
            n_bytes = acc["bytes"] + 1 + F.get(lengths_col, line_index)
            return F.when(meets_min_size(acc), acc).otherwise(
                F.struct(size.alias("size"), n_bytes.alias("bytes"))
            )

        def scan_lines(max_lines: int) -> Column:
            line_indices = F.sequence(
                start_line, F.least(start_line + max_lines, n_lines) - 1
            )
            initial = F.struct(F.lit(0).alias("size"), F.lit(-1).alias("bytes"))
            return F.aggregate(
                line_indices,
                initial,
                add_line,
                lambda acc: F.when(meets_min_size(acc), acc["size"]),
            )

        # Scanning min_lines lines is usually enough. In the worst case, the newlines alone add up to min_bytes.
        return F.coalesce(
            scan_lines(min_lines), scan_lines(max(min_lines, min_bytes + 1))
        )

    def build_forward_block(_: Column, start_line: Column) -> Column:
        return _block(start_line, find_min_block_size("lengths", start_line))

    df = with_columns_evaluated_once(
        df, lengths=F.transform("lines", lambda line: F.octet_length(line))
    )
    df = with_columns_evaluated_once(df, backwards=F.reverse("lengths"))
    backward_sizes = F.transform(
        "backwards",
        lambda _, reverse_index: find_min_block_size("backwards", reverse_index),
    )
    is_whole_text_block = (
        (n_lines > 0)
        & (n_lines < min_lines)
        & (F.octet_length(F.array_join("lines", "\n")) >= min_bytes)
    )
    blocks = F.concat(
        F.transform("lengths", build_forward_block),
        F.transform(
            backward_sizes,
            lambda size, reverse_index: _block(n_lines - reverse_index - size, size),
        ),
        F.array(F.when(is_whole_text_block, _block(F.lit(0), n_lines))),
    )
    chunk_blocks = F.transform(
        F.filter("chunks", is_removable),
        lambda chunk: _block(chunk["line"], chunk["size"]),
    )
    return with_columns_evaluated_once(
        df, chunk_blocks=chunk_blocks, blocks=F.array_distinct(F.array_compact(blocks))
    )


def _hash_blocks(df: DataFrame) -> DataFrame:
    """Return each ``block`` of both passes with its ``digest`` and the ``chunk`` that fully contains it, if any."""

    def build_block_record(block: Column, block_index: Column) -> Column:
        line_indices = _line_numbers(block)
        chunk = F.get("chunks", F.get("chunk_of", line_indices[0]))
        enclosing_chunk = F.when(
            F.array_max(line_indices) < chunk["line"] + chunk["size"],
            _block(chunk["line"], chunk["size"]),
        )
        fields = {
            "block": block,
            "digest": _digest(block),
            "chunk": enclosing_chunk,
            "is_chunk": block_index < F.size("chunk_blocks"),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return df.select(
        *ROW_KEY,
        F.inline(F.transform(F.concat("chunk_blocks", "blocks"), build_block_record)),
    )


def _repeats(source: AliasedInput, digests: DataFrame) -> DataFrame:
    """Return each document's blocks that duplicate an earlier one. Bytes are compared only when digests match."""
    duplicate_digests = (
        digests.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    per_document = join_summary(digests, duplicate_digests, "digest").groupBy(*ROW_KEY)
    candidate_lists = checkpoint(
        per_document.agg(F.collect_set("block").alias("suspects"))
    )

    def with_content(block: Column) -> Column:
        return F.struct(
            block.alias("block"),
            _concat_lines(_line_numbers(block)).cast("binary").alias("content"),
        )

    texts = with_columns_evaluated_once(
        _join_block_lists(source, candidate_lists.rows, "inner"),
        lines=F.split(source.text, "\n"),
    )
    candidates = texts.select(*ROW_KEY, F.inline(F.transform("suspects", with_content)))
    # The digest resolves almost every comparison; the bytes in the grouping key guard against hash collisions.
    by_content = candidates.groupBy(F.xxhash64("content"), "content")
    first_occurrences = by_content.agg(
        F.min(F.struct(*ROW_KEY, "block")).alias("first")
    ).select("first.*")
    originals = first_occurrences.groupBy(*ROW_KEY).agg(
        F.collect_list("block").alias("originals")
    )
    duplicate_blocks = F.array_except("suspects", F.coalesce("originals", F.array()))
    duplicates = settle(
        candidate_lists.rows.join(originals, ROW_KEY, "left").select(
            *ROW_KEY, duplicate_blocks.alias("repeats")
        )
    )
    candidate_lists.folder.discard()
    return duplicates


def _join_block_lists(
    source: AliasedInput, block_lists: DataFrame, how: str
) -> DataFrame:
    """Join block lists to their input rows with a sort-merge join.

    The lists must not be broadcast: they grow with the corpus and are larger in memory than on disk.
    """
    return source.keyed().join(block_lists.hint("merge"), ROW_KEY, how)


def _block(start_line: Column, size: Column) -> Column:
    """Pack a block into a long that sorts by start line. Set functions are linear on numbers, quadratic on structs."""
    return F.shiftleft(start_line.cast("long"), SIZE_BITS) + size


def _line_numbers(block: Column) -> Column:
    start_line = F.shiftright(block, SIZE_BITS).cast("int")
    return F.sequence(start_line, start_line + (block % 2**SIZE_BITS).cast("int") - 1)


def _concat_lines(line_indices: Column) -> Column:
    return F.array_join(
        F.transform(line_indices, lambda line_index: F.get("lines", line_index)), "\n"
    )


def _digest(block: Column) -> Column:
    return F.xxhash64(_concat_lines(_line_numbers(block)))
