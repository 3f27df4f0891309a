"""Test the queries and the end-to-end pipeline against the sample tables."""

import hashlib
import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mallscope.llm import queries
from tests.llm import (
    test_chunk_dedup,
    test_jaccard_join,
    test_quality,
    test_suffix_dedup,
    test_token_counts,
)
from tests.llm.corpus import collect_sorted
from tests.support import data_dir

DATA_DIR = data_dir("sf0.001")


def column(table_name, column_name):
    table = pq.read_table(f"{DATA_DIR}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.fixture(scope="module")
def texts():
    return column("documents", "text")


def test_texts_without_repeated_chunks(spark, texts):
    rows = collect_sorted(queries.texts_without_repeated_chunks(spark, DATA_DIR))
    assert [
        [tuple(span) for span in row.spans] for row in rows
    ] == test_chunk_dedup.brute_force_dedup(texts)


def test_texts_without_repeated_lines(spark, texts):
    rows = collect_sorted(queries.texts_without_repeated_lines(spark, DATA_DIR))
    assert {line for row in rows if row.text for line in row.text.split("\n")} == set(
        "\n".join(texts).split("\n")
    )
    assert any(row.n_removed_lines for row in rows)


def test_repeated_substring_report(spark, texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            num_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for text, (retained_bytes, num_spans) in zip(
            texts, test_suffix_dedup.brute_force(texts, 50)
        )
    ]
    assert [
        row[1:]
        for row in collect_sorted(queries.repeated_substring_report(spark, DATA_DIR))
    ] == expected


def test_benchmark_contamination(spark, texts):
    items = list(zip(column("benchmark", "item_id"), column("benchmark", "text")))
    expected = [
        [item_id for item_id, item in items if item.casefold() in text.casefold()]
        for text in texts
    ]
    rows = collect_sorted(queries.benchmark_contamination(spark, DATA_DIR))
    assert any(expected) and [row.item_ids for row in rows] == expected


def test_near_duplicate_components(spark, texts):
    rows = collect_sorted(queries.near_duplicate_components(spark, DATA_DIR))
    assert [row[1:] for row in rows] == [
        expected[:2]
        for expected in test_jaccard_join.brute_force_jaccard_join(texts, 3, 90)
    ]


def test_document_token_counts(spark, texts):
    rows = collect_sorted(queries.document_token_counts(spark, DATA_DIR))
    assert [row.n_tokens for row in rows] == test_token_counts.expected_counts(texts)


def test_source_mixture(spark, sample_dir):
    rows = queries.source_mixture(spark, sample_dir).collect()
    expected_tokens = sum(row.rate * row.n_tokens for row in rows)
    total_tokens = sum(row.n_tokens for row in rows)
    assert expected_tokens == pytest.approx(total_tokens / 2, abs=1)


def test_page_articles(spark):
    articles = [
        re.search("<article>(.*)</article>", page, re.S)[1]
        for page in column("pages", "html")
    ]
    blocks = [
        [" ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", text)]
        for text in articles
    ]
    rows = collect_sorted(queries.page_articles(spark, DATA_DIR), "page_id")
    assert [row.text for row in rows] == [
        "\n\n".join(filter(None, page)) for page in blocks
    ]


def test_quality_verdicts(spark, texts):
    rows = collect_sorted(queries.quality_verdicts(spark, DATA_DIR))
    assert [row[1:7] for row in rows] == [
        test_quality.brute_force_quality_metrics(text) for text in texts
    ]


def test_shard_manifest(spark, texts):
    rows = collect_sorted(queries.shard_manifest(spark, DATA_DIR))
    assert [row[1:4] for row in rows] == [
        (len(text) + 1, zlib.crc32(text), "bytes") for text in map(str.encode, texts)
    ]
    assert (
        sorted(rows, key=lambda row: (row.shard, row.slot)) == rows
        and rows[-1].shard == 15
    )


def test_pipeline_applies_all_filters_before_sharding(spark, texts):
    rows = collect_sorted(corpus_pipeline.run(spark, DATA_DIR))
    retained_texts = [row.text for row in rows]
    assert len(texts) / 5 < len(rows) < len(texts) * 0.6 and retained_texts == [
        texts[row.doc_id] for row in rows
    ]
    assert not any(
        test_quality.brute_force_quality_metrics(text)[-1] or "$$$" in text
        for text in retained_texts
    )
    assert not any(
        links
        for _, _, links in test_jaccard_join.brute_force_jaccard_join(
            retained_texts, 5, 80
        )
    )
    assert not any(
        item in text for item in column("benchmark", "text") for text in retained_texts
    )
    assert sorted(rows, key=lambda row: (row.shard, row.slot)) == rows
