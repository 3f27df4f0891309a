import random

import pytest
from pyspark.sql import functions as F

from mallscope.llm import line_dedup
from mallscope.llm.line_dedup import remove_repeated_lines, with_line_chunks
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    collect_sorted,
    generate_text,
)
from tests.support import get_executed_plan, make_df, values


def generate_lines(seed, count):
    return "\n".join(generate_text(seed * 100_000 + line, 6) for line in range(count))


def chunk_texts(spark, texts):
    rows = collect_sorted(
        with_line_chunks(make_documents_df(spark, texts), F.col("text"), 2)
    )
    return [[chunk.content for chunk in row.chunks] for row in rows]


def brute_force_duplicate_lines(texts, min_lines=2, min_bytes=40, longest=None):
    """Return the line numbers to remove from each text by checking every block of up to ``longest`` lines."""
    seen, result = set(), []
    for text in texts:
        lines = text.split("\n") if text else []
        result.append(set())
        for start in range(len(lines)):
            for end in range(
                start + 1, min(start + (longest or len(lines)), len(lines)) + 1
            ):
                block = "\n".join(lines[start:end])
                if (
                    end - start >= min(min_lines, len(lines))
                    and len(block.encode()) >= min_bytes
                ):
                    if block in seen:
                        result[-1].update(range(start, end))
                    seen.add(block)
    return result


def without_lines(text, numbers):
    return text and "\n".join(
        line
        for line_number, line in enumerate(text.split("\n"))
        if line_number not in numbers
    )


def test_chunks_are_multiline_and_shift_resistant(spark):
    text = generate_lines(1, 90)
    original, shifted = chunk_texts(spark, [text, "one more line\n" + text])
    assert "\n".join(original) == text and all("\n" in chunk for chunk in original)
    assert len(original) > 20 and len(set(original) - set(shifted)) <= 2


def test_deduplication_matches_sequential_reference(spark):
    block = generate_lines(2, 15)
    texts = [
        f"{generate_lines(10 + shift, 1 + shift)}\n{block}\n{generate_lines(40 + shift, 3)}"
        for shift in range(12)
    ]
    texts += [
        texts[0],
        texts[0].upper(),
        None,
        "",
        "\n\n\n\n",
        "\n\n\n\n",
        generate_text(3, 50),
        generate_text(3, 50),
    ]
    texts += [
        generate_lines(4, 30_000),
        generate_lines(4, 30_000) + "\nthe end",
        f"{generate_lines(5, 12)}\n" * 3,
    ]
    removed = brute_force_duplicate_lines(texts, longest=20)
    remaining_chunks = []
    for chunks, removed_lines in zip(chunk_texts(spark, texts), removed):
        chunk_by_line = [
            chunk_index
            for chunk_index, chunk in enumerate(chunks)
            for _ in chunk.split("\n")
        ]
        remaining_chunks.append(
            {
                chunk_index
                for line_number, chunk_index in enumerate(chunk_by_line)
                if line_number not in removed_lines
            }
        )

    rows = collect_sorted(remove_repeated_lines(make_documents_df(spark, texts)))
    assert [row.text for row in rows] == list(map(without_lines, texts, removed))
    assert [row.n_chunks - row.n_removed_chunks for row in rows] == [
        len(chunks) for chunks in remaining_chunks
    ]
    assert (
        all(row.n_removed_lines == 15 for row in rows[1:12])
        and rows[12].n_removed_lines == rows[12].n_lines == 19
    )
    assert [row.text for row in rows[13:21]] == [*texts[13:19], "", texts[20]]


def test_removes_short_duplicate_blocks_in_any_context_and_single_line_duplicates(
    spark,
):
    blocks = [generate_lines(size, size) for size in range(2, 6)]
    blocks += ["\n".join("abcdefghijklmnopqrstu"), generate_lines(7, 2) + "\nx\ny"]
    embedded_blocks = [
        (generate_text(100 + i, 8), block, generate_text(200 + i, 8))
        for i, block in enumerate(blocks * 4)
    ]
    texts = [*blocks, generate_text(9, 60), "tiny", "tiny"]
    rows = collect_sorted(
        remove_repeated_lines(
            make_documents_df(
                spark, [*texts, generate_text(9, 60), *map("\n".join, embedded_blocks)]
            )
        )
    )
    assert [row.text for row in rows] == [
        *texts,
        "",
        *(f"{before}\n{after}" for before, _, after in embedded_blocks),
    ]


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(2, 40), (3, 12), (1, 25)])
def test_matches_all_blocks_by_content_despite_hash_collisions(
    spark, monkeypatch, min_lines, min_bytes
):
    monkeypatch.setattr(line_dedup, "_digest", lambda block: block * 0)
    rng = random.Random(0)
    line_pool = ["", "a", "好好", *(generate_text(seed, seed) for seed in range(1, 8))]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(150)
    ] + ["\n" * 60]
    rows = collect_sorted(
        remove_repeated_lines(
            make_documents_df(spark, texts), min_lines=min_lines, min_bytes=min_bytes
        )
    )
    assert [row.text for row in rows] == list(
        map(
            without_lines,
            texts,
            brute_force_duplicate_lines(texts, min_lines, min_bytes),
        )
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_lines(6, 8)
    result_df = remove_repeated_lines(
        make_df(spark, DOCUMENTS_SCHEMA, [(None, text), (7, text), (7, text)])
    )
    assert values(result_df, "doc_id", "text") == [(None, ""), (7, text), (7, text)]
    assert "Python" not in get_executed_plan(result_df)


def test_chunk_pass_removes_interior_of_shifted_duplicate_and_second_pass_gets_only_remainder(
    spark, monkeypatch
):
    candidate_counts = []
    original_repeats = line_dedup._repeats

    def repeats_spy(source_df, digests_df):
        candidate_counts.append(digests_df.filter("seniority > 0").count())
        return original_repeats(source_df, digests_df)

    monkeypatch.setattr(line_dedup, "_repeats", repeats_spy)
    texts = [
        f"{generate_lines(10 + shift, 1 + shift)}\n{generate_lines(8, 200)}\n{generate_lines(20 + shift, 2)}"
        for shift in range(4)
    ]
    seen, expected = set(), []
    for chunks in chunk_texts(spark, texts):
        expected.append(sum(chunk.count("\n") + 1 for chunk in chunks if chunk in seen))
        seen.update(chunks)
    rows = collect_sorted(remove_repeated_lines(make_documents_df(spark, texts)))
    assert [row.n_lines_in_chunks for row in rows] == expected and min(
        expected[1:]
    ) > 185
    assert [row.n_lines_in_chunks + row.n_lines_in_remnants for row in rows] == [
        0,
        200,
        200,
        200,
    ]
    assert candidate_counts[1] < 3 * 200 / 2
