"""A common interface for byte-level and SentencePiece tokenizers: batch encoding and the bytes of each token id."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mallscope.llm.slabs import Slab

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"
STRINGS_PER_CALL = 4096


class EncodedBatch(NamedTuple):
    """Flattened token ids for a batch of strings, with each string's token count and whether it round-trips."""

    ids: np.ndarray
    counts: np.ndarray
    faithful: np.ndarray


class Vocabulary:
    """Wraps a tokenizer. With ``by_word``, no token spans a word and the next space, so words encode independently."""

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        token_bytes: list[bytes],
        by_word: bool,
    ):
        self._encode, self.by_word = encode, by_word
        self._spellings = pa.array(token_bytes, pa.binary())
        self.lengths = np.array([len(token) for token in token_bytes])

    def tokens(self, strings: pa.Array) -> EncodedBatch:
        """Encode UTF-8 strings that each begin with a space."""
        id_chunks, counts = [np.zeros(0, np.int64)], []
        for start in range(0, len(strings), STRINGS_PER_CALL):
            encoded = self._encode(
                strings[start : start + STRINGS_PER_CALL].cast(pa.string()).to_pylist()
            )
            id_chunks.append(np.fromiter(chain.from_iterable(encoded), np.int64))
            counts += map(len, encoded)
        ids = np.concatenate(id_chunks)
        decoded = concat_pieces(self._spellings.take(ids), np.cumsum([0, *counts]))
        return EncodedBatch(
            ids,
            np.array(counts, np.int64),
            pc.equal(decoded, strings).to_numpy(zero_copy_only=False),
        )


def concat_pieces(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the pieces between each pair of consecutive offsets into one byte string."""
    slab = Slab.of(pieces)
    return Slab(slab.data, slab.offsets[offsets]).to_arrow()


def load_byte_level_vocabulary(tokenizer_json: bytes) -> Vocabulary:
    """Load a vocabulary in the ``tokenizers`` JSON format. Special token strings are encoded as plain text."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    if not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        raise ValueError("the first tokenizer must be byte-level")
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    # The file stores printable bytes as themselves and maps the rest, in order, to code points from U+0100.
    byte_decoder = dict(
        enumerate(
            (
                byte
                for byte in range(256)
                if byte == 0x20 or not chr(byte).isprintable()
            ),
            0x100,
        )
    )
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    token_bytes = [
        (
            token.encode()
            if token_id in added_tokens
            else token.translate(byte_decoder).encode("latin-1", "replace")
        )
        for token_id, token in enumerate(tokens)
    ]
    is_plain = tokenizer.normalizer is None and all(
        added_token.special for added_token in added_tokens.values()
    )

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    return Vocabulary(
        encode, token_bytes, by_word=is_plain and tokenizer.pre_tokenizer.use_regex
    )


def load_sentencepiece_vocabulary(model_proto: bytes) -> Vocabulary:
    """Load a SentencePiece vocabulary. Each string's leading space is dropped because the model adds its own."""
    model = SentencePieceProcessor(model_proto=model_proto)
    pieces = model.id_to_piece(list(range(len(model))))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    by_word = not any(re.search(rb"[^ ] ", token) for token in token_bytes)
    return Vocabulary(
        lambda strings: model.encode([text[1:] for text in strings], num_threads=1),
        token_bytes,
        by_word,
    )
