"""Exact token counts from a byte-level BPE tokenizer compiled into two transducers.

The first (see ``splitter``) pre-tokenises texts into pieces, composing per-chunk state maps with a prefix scan. The
second (see ``merger``) reads each piece and sums the token counts on its transitions. Tokens are never materialised,
and the job needs no shuffle.
"""

from __future__ import annotations

import json
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from mallscope.llm.frames import AliasedInput
from mallscope.llm.merger import MergeTransducer
from mallscope.llm.slabs import Slab, build_code_point_table, with_slab_columns
from mallscope.llm.splitter import (
    BLANK,
    END,
    LETTER,
    NUMBER,
    SIGN,
    SPECIAL_CLASSES,
    piece_start_mask,
)
from mallscope.sources.files import Location

SLAB_BYTES = 2**20


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for texts with more than ``limit`` tokens.

    ``tokenizer_path`` points to a byte-level BPE in the ``tokenizers`` JSON format, on any file system Spark supports.
    Counts match that library's, excluding BOS and EOS tokens; each occurrence of an added token counts as one.
    Invalid UTF-8 bytes are treated as U+FFFD. Each row is counted independently.
    """
    spark = docs.sparkSession
    source = AliasedInput(docs)
    # Safe to broadcast: the size depends on the vocabulary, not on the corpus.
    tokenizer = spark.sparkContext.broadcast(
        parse_tokenizer(Location(spark, tokenizer_path).read_text())
    )
    text_bytes = F.make_valid_utf8(source.text).cast("binary")
    counted = with_slab_columns(
        source.rows,
        partial(_count_slab_tokens, shared=tokenizer),
        "n_tokens long",
        text_bytes,
        size=SLAB_BYTES,
    )
    n_bytes = F.octet_length(source.text).cast("long")
    n_tokens = F.col("n_tokens")
    return source.finish(
        counted, n_bytes=n_bytes, n_tokens=n_tokens, over_limit=n_tokens > limit
    )


def parse_tokenizer(tokenizer_json: str) -> dict:
    """Parse tokenizer JSON into its ``merges`` (pairs of byte strings) and its ``added`` token strings."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token.get(option)
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only a plain byte-level BPE tokenizer can be compiled")

    # The file stores printable bytes as themselves and maps the rest, in order, to code points from U+0100.
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=0x100))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "merges": [
            tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
            for pair in pairs
        ],
        "added": sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        ),
    }


class CompiledTokenizer:
    """Counts the tokens of each text in a slab."""

    def __init__(self, merges: list[tuple[bytes, bytes]], added: list[bytes]):
        self._merger = MergeTransducer(merges)
        self._added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)")
        self._classes = dict(SPECIAL_CLASSES)

    def counts(self, slab: Slab) -> np.ndarray:
        segments_per_text = [
            self._added.split(text) for text in slab.to_arrow().to_pylist()
        ]
        segments = Slab.of(
            pa.array(
                [segment for parts in segments_per_text for segment in parts],
                pa.binary(),
            )
        )
        first_segment = np.cumsum([0, *map(len, segments_per_text)])

        code_points, byte_offsets = segments.characters()
        char_classes = (
            build_code_point_table(code_points, self._class_of)
            .astype(np.uint8)
            .take(code_points)
        )
        symbols = np.insert(
            char_classes, byte_offsets.searchsorted(segments.offsets[1:]), END
        )
        piece_starts = byte_offsets[piece_start_mask(symbols)[symbols != END]]
        pieces = (
            Slab(segments.data, np.append(piece_starts, len(segments.data)))
            .to_arrow()
            .dictionary_encode()
        )
        tokens_per_piece = np.array(
            self._merger.counts(pieces.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        prefix_sums = np.append(
            0, np.cumsum(tokens_per_piece[pieces.indices.to_numpy()])
        )
        return (
            np.diff(
                prefix_sums[piece_starts.searchsorted(segments.offsets[first_segment])]
            )
            + np.diff(first_segment)
            - 1
        )

    def _class_of(self, character: str) -> int:
        """Classify a character with the library's own regex, since Unicode versions differ on recent characters."""
        if character not in self._classes:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            probes = {"a": LETTER, "1": NUMBER, "!": SIGN}
            matches = (
                char_class
                for probe, char_class in probes.items()
                if len(pre_tokenize(probe + character)) == 1
            )
            self._classes[character] = next(matches, BLANK)
        return self._classes[character]


def _count_slab_tokens(slab: Slab, shared: Broadcast) -> dict:
    # Workers reuse a broadcast value across tasks, so cache the lazily compiled transitions in it.
    tokenizer = shared.value
    if "compiled" not in tokenizer:
        tokenizer["compiled"] = CompiledTokenizer(**tokenizer)
    return {"n_tokens": tokenizer["compiled"].counts(slab)}
