from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest

from mallscope.llm.chunk_dedup import (
    GEAR_TABLE,
    find_chunk_boundaries,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from mallscope.llm.slabs import Slab
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    collect_sorted,
    generate_text,
    remove_spans,
)
from tests.support import make_df, values


def chunk_texts(*texts):
    slab = Slab.of(pa.array(texts))
    return Slab(slab.data, find_chunk_boundaries(slab, 40)).to_arrow().to_pylist()


def reference_chunks(content, radius=20, max_chunk_size=320):
    """Chunk a single text using a byte-by-byte rolling hash, as a reference implementation."""
    hashes = list(
        accumulate(
            content,
            lambda acc, byte: (2 * acc + int(GEAR_TABLE[byte])) % 2**16,
            initial=0,
        )
    )[1:]
    offsets = range(radius + 16, len(content) - radius)
    minima = [
        offset
        for offset in offsets
        if hashes[offset] == min(hashes[offset - radius : offset + radius + 1])
    ]
    boundaries, tie_count = [0], 0
    for offset, prev_offset in zip(minima, [-radius - 1, *minima]):
        tie_count = tie_count + 1 if offset - prev_offset <= radius else 0
        boundaries += [offset] * (
            tie_count % (radius // (offset - prev_offset) + 1) == 0
        )
    starts = {
        start
        for boundary, end in pairwise([*boundaries, len(content)])
        for start in range(boundary, end, max_chunk_size)
    }
    aligned_starts = {
        next(
            offset for offset in range(start, -1, -1) if content[offset] & 0xC0 != 0x80
        )
        for start in starts
    }
    return [
        content[start:end]
        for start, end in pairwise([*sorted(aligned_starts), len(content)])
    ]


def brute_force_dedup(texts, min_span=64):
    seen, result = set(), []
    for text in texts:
        spans, offset = [], 0
        for chunk in reference_chunks((text or "").encode()):
            if chunk in seen:
                start = spans.pop()[0] if spans and spans[-1][1] == offset else offset
                spans.append((start, offset + len(chunk)))
            seen.add(chunk)
            offset += len(chunk)
        result.append([span for span in spans if span[1] - span[0] >= min_span])
    return result


def test_vectorized_gear_hash_matches_rolling_hash():
    data = np.frombuffer(generate_text(0, 40).encode(), np.uint8)
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append((2 * rolling_hashes[-1] + int(GEAR_TABLE[byte])) % 2**16)
    assert compute_gear_hashes(data).tolist() == rolling_hashes[1:]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 600)
    before = chunk_texts(text)
    after = chunk_texts("new start " + text[:2000] + "x" + text[2000:])
    assert len(before) > 80 and len(set(before) - set(after)) <= 5


def test_chunking_respects_utf8_and_document_boundaries():
    texts = [
        generate_text(2, 90),
        "",
        "好" * 500,
        "a",
        generate_text(3, 70) + "🙂" * 200,
    ]
    batched_chunks = chunk_texts(*texts)
    assert batched_chunks == [chunk for text in texts for chunk in chunk_texts(text)]
    assert "".join(chunk.decode() for chunk in batched_chunks) == "".join(texts)
    assert max(map(len, batched_chunks)) < 330


def test_dedup_matches_sequential_reference(spark):
    passage = generate_text(4, 51)
    texts_with_passage = [
        f"{generate_text(10 + shift, 20 + shift)} {passage} {generate_text(60 + shift, 30)}"
        for shift in range(25)
    ]
    texts = [
        *texts_with_passage,
        generate_text(5, 300),
        texts_with_passage[3],
        None,
        "",
        "tiny",
        "tiny",
        f"{generate_text(6, 80)} " * 3,
        generate_text(7, 60_000),
    ]
    rows = collect_sorted(remove_repeated_chunks(make_documents_df(spark, texts)))
    assert [[tuple(span) for span in row.spans] for row in rows] == brute_force_dedup(
        texts
    )
    assert all(row.n_removed > len(passage) / 3 for row in rows[1:25])
    assert [rows[i].text for i in (0, 25, 26, 27, 28, 30)] == [
        texts[0],
        texts[25],
        "",
        None,
        "",
        "tiny",
    ]
    for text, row in zip(texts, rows):
        assert (row.text or "").encode() == remove_spans(text, row.spans)
        assert row.n_bytes - row.n_removed == len((row.text or "").encode())


@pytest.mark.parametrize("words", [51, 200, 1000])
def test_removes_shifted_duplicate_except_two_chunks_at_each_end(
    spark, words, record_property
):
    passages = [generate_text(1000 + i, words) for i in range(200)]
    prefixes = [f"{generate_text(2000 + i, 10 + i % 37)} " for i in range(400)]
    texts = [
        f"{prefix}{passages[i % 200]} {generate_text(3000 + i, 20)}"
        for i, prefix in enumerate(prefixes)
    ]
    rows = collect_sorted(remove_repeated_chunks(make_documents_df(spark, texts)))
    assert not any(row.n_removed for row in rows[:200])
    duplicate_bytes = removed_bytes = 0
    for prefix, passage, row in zip(prefixes[200:], passages, rows[200:]):
        start, end = len(prefix.encode()), len((prefix + passage).encode())
        duplicate_bytes += end - start
        removed_bytes += sum(
            max(min(span.end, end) - max(span.start, start), 0) for span in row.spans
        )
        assert row.n_removed
    record_property("recall", removed_bytes / duplicate_bytes)
    assert (duplicate_bytes - removed_bytes) / len(passages) < 4 * 40


def test_removes_repeated_word_run_from_second_document(spark):
    runs = [
        f"{word} " * 51
        for word in ("ha", "buy", "spam", "ñandú", "好好", "abcdefghijklmnopqrs")
    ]
    texts = [
        f"{generate_text(100 + i, 20 + i)} {run}{generate_text(200 + i, 20)}"
        for i, run in enumerate(runs * 2)
    ]
    rows = collect_sorted(remove_repeated_chunks(make_documents_df(spark, texts)))
    assert [[tuple(span) for span in row.spans] for row in rows] == brute_force_dedup(
        texts
    )
    for run, text, row in zip(runs, texts[len(runs) :], rows[len(runs) :]):
        prefix, suffix = text.split(run)
        assert row.n_removed > len(run.encode()) / 2
        assert row.text.startswith(prefix) and row.text.endswith(suffix)


def test_treats_duplicate_rows_as_one_document_and_orders_null_ids_last(spark):
    text = generate_text(8, 100)
    result_df = remove_repeated_chunks(
        make_df(spark, DOCUMENTS_SCHEMA, [(None, text), (7, text), (7, text)])
    )
    assert values(result_df, "doc_id", "text") == [(None, ""), (7, text), (7, text)]
