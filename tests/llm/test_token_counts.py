import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mallscope.llm import merger
from mallscope.llm.slabs import Slab
from mallscope.llm.splitter import prefix_scan_state_maps
from mallscope.llm.token_counts import CompiledTokenizer, count_tokens, parse_tokenizer
from tests.llm.corpus import make_documents_df, collect_sorted, generate_text

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_FILE = TOKENIZER_DIR / "byte_bpe_50k.json"
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_FILE))
COMPILED_TOKENIZER = CompiledTokenizer(
    **parse_tokenizer(TOKENIZER_FILE.read_text(encoding="utf-8"))
)
EDGE_CASE_CHARS = [*"'stremvldAx 1!\n\t\r\x1c\x85\xa0\u3000é好🙂½\0"]
EDGE_CASE_CHARS += ["  ", "'ll", "'re", "<|endoftext|>", "<|end", "aaaa", "===="]


def expected_counts(texts):
    return [
        len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


def compiled_counts(texts):
    return COMPILED_TOKENIZER.counts(Slab.of(pa.array(texts))).tolist()


@pytest.mark.parametrize("count", [1, 2, 7, 64])
def test_prefix_scan_matches_sequential_composition(count):
    state_maps = np.random.default_rng(count).permuted(
        np.tile(np.arange(9), (count, 1)), axis=1
    )
    composed_maps = [np.arange(9)]
    for state_map in state_maps:
        composed_maps.append(state_map[composed_maps[-1]])
    assert np.array_equal(prefix_scan_state_maps(state_maps.T).T, composed_maps[1:])


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=90).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference_tokenizer_on_arbitrary_text(texts):
    assert compiled_counts(texts) == expected_counts(texts)


def test_counts_match_reference_on_shuffled_vocabulary_with_small_table_limit(
    monkeypatch,
):
    monkeypatch.setattr(merger, "TABLE_LIMIT", 1000)
    token_ids = (
        np.random.default_rng(0)
        .permutation(REFERENCE_TOKENIZER.get_vocab_size())
        .tolist()
    )
    texts = [
        REFERENCE_TOKENIZER.decode(token_ids[start : start + 20])
        for start in range(0, len(token_ids), 20)
    ]
    texts += [text.replace(" ", "") for text in texts[:500]]
    assert compiled_counts(texts) == expected_counts(texts)


def test_counts_full_texts_and_flags_those_over_token_limit(spark):
    texts = [
        None,
        "",
        " a" * 512,
        " a" * 513,
        "x<|endoftext|> y",
        generate_text(1, 200_000),
        "z" * 100_000,
        " " * 5000,
    ]
    rows = collect_sorted(
        count_tokens(make_documents_df(spark, texts), str(TOKENIZER_FILE))
    )
    assert [row.n_tokens for row in rows] == expected_counts(texts)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert [row.over_limit for row in rows[:5]] == [False, False, False, True, False]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        parse_tokenizer(
            (TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8")
        )
