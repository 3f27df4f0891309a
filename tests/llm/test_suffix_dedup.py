import random
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mallscope.llm import suffix_dedup
from mallscope.llm.anchors import find_shared_segments, compute_anchor_segments
from mallscope.llm.bwt import (
    compute_bounded_lcp,
    build_suffix_array,
    encode_with_sentinels,
)
from mallscope.llm.slabs import Slab
from mallscope.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    collect_sorted,
    generate_text,
    remove_spans,
)
from tests.support import make_df, values


def brute_force(texts, length):
    """Remove byte windows seen in earlier texts and return each text's retained bytes and removed span count."""
    seen, result = set(), []
    for text in texts:
        content = (text or "").encode()
        windows = [
            content[start : start + length]
            for start in range(len(content) - length + 1)
        ]
        removal_mask = [False] * len(content)
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = [True] * length
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        result.append(
            (retained_bytes, sum(is_removed for is_removed, _ in groupby(removal_mask)))
        )
    return result


def generate_overlapping_texts(count):
    """Concatenate random substrings of a few sources to generate texts whose repeats overlap in varied ways."""
    rng = random.Random(1)
    sources = [
        generate_text(1, 60),
        generate_text(2, 30),
        "ab" * 80,
        "a" * 120,
        "好" * 40,
    ]

    def sample_substring():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 110)] + rng.choice(
            ["", "", "x", "é", "\0"]
        )

    return [
        "".join(sample_substring() for _ in range(rng.randint(1, 6)))
        for _ in range(count)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=8), st.integers(1, 12)
)
def test_suffix_array_and_bounded_lcp_match_brute_force(strings, limit):
    symbols = encode_with_sentinels(Slab.of(pa.array(strings)))
    suffix_array = build_suffix_array(symbols)
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    suffixes.sort()
    expected = [0] + [
        min(len(commonprefix(pair)), limit) for pair in zip(suffixes, suffixes[1:])
    ]
    assert compute_bounded_lcp(symbols[suffix_array - 1], limit).tolist() == expected


def test_each_window_belongs_to_one_segment_and_equal_windows_share_an_anchor():
    texts = generate_overlapping_texts(200)
    slab = Slab.of(pa.array(texts))
    anchor_by_window = {}
    window_count = 0
    for start, size, anchor in zip(*compute_anchor_segments(slab, 50)):
        for offset in range(start, start + size - 49):
            assert (
                anchor_by_window.setdefault(
                    slab.data[offset : offset + 50].tobytes(), anchor
                )
                == anchor
            )
            window_count += 1
    assert window_count == sum(max(len(text.encode()) - 49, 0) for text in texts)


@pytest.mark.parametrize(
    ("length", "group_bytes"), [(50, 2**17), (50, 400), (16, 2000)]
)
def test_dedup_matches_brute_force_including_split_anchor_groups(
    spark, monkeypatch, length, group_bytes
):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 20 * group_bytes)
    long_text = generate_text(3, 30_000)
    texts = [
        *generate_overlapping_texts(300),
        None,
        "",
        "q" * 49,
        "q" * 49,
        "r" * 50,
        "r" * 50,
        long_text,
        long_text[9000:9900],
    ]
    texts += texts[:3]
    rows = collect_sorted(
        remove_repeated_substrings(
            make_documents_df(spark, texts).repartition(3), length
        )
    )
    assert [(row.kept, len(row.spans)) for row in rows] == brute_force(texts, length)
    for text, row in zip(texts, rows):
        assert row.kept == remove_spans(
            text, row.spans
        ) and row.n_bytes - row.n_removed == len(row.kept)


def test_dedup_ignores_repeats_within_same_doc_id_and_orders_null_ids_last(spark):
    text = "x" * 60
    result_df = remove_repeated_substrings(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(None, text), (7, text), (7, text), (7, text + "y")],
        )
    )
    assert values(result_df, "doc_id", "n_removed") == [
        (None, 60),
        (7, 0),
        (7, 0),
        (7, 0),
    ]


@pytest.mark.parametrize("length", [16, 50])
def test_dedup_matches_brute_force_on_long_periodic_runs(spark, length):
    rng = random.Random(3)
    patterns = [
        "-",
        "ab",
        "aab",
        "é好",
        generate_text(1, 2),
        "x" * 15 + "y",
        generate_text(2, 20)[:45],
    ]

    def generate_periodic_run(long_run_length):
        pattern = rng.choice(patterns) * 900
        return pattern[rng.randrange(50) :][
            : rng.choice([length - 1, length, length + 2, long_run_length])
        ]

    texts = [generate_periodic_run(length) for _ in range(8)]
    texts += [
        rng.choice(["", "z"]).join(
            generate_periodic_run(rng.randint(400, 700)) for _ in range(3)
        )
        for _ in range(40)
    ]
    rows = collect_sorted(
        remove_repeated_substrings(make_documents_df(spark, texts), length)
    )
    assert [(row.kept, len(row.spans)) for row in rows] == brute_force(texts, length)


def test_ten_megabyte_single_byte_run_produces_few_segments(spark):
    texts = [f"first{'-' * 10**7}", f"second{'-' * 10**7}end"]
    binary_df = make_documents_df(spark, texts).selectExpr(
        "binary(text)", "doc_id AS text_key"
    )
    assert find_shared_segments(binary_df, 50, 2 * 10**7).count() < 500
    result_df = remove_repeated_substrings(make_documents_df(spark, texts))
    assert values(result_df.filter("n_removed > 0"), "doc_id", "n_removed", "kept") == [
        (1, 10**7, b"secondend")
    ]
