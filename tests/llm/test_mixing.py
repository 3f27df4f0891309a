import math
import random
import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from mallscope.llm import mixing, stages
from mallscope.llm.mixing import (
    NestedTarget,
    explode_sampled_copies,
    mix_to_targets,
    build_mixture_report,
)
from mallscope.llm.topics import profile_documents
from tests.llm.corpus import make_documents_df, collect_sorted, generate_text
from tests.support import assert_same_rows, make_df, values

PROFILED_DOCS_SCHEMA = (
    "doc_id long, text string, source string, lang string, topic int, n_tokens long"
)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus where one source has two thirds of the rows and language depends on source."""
    rng, rows = random.Random(4), []
    for doc_id in range(12_000):
        source = rng.choice(["web"] * 4 + ["books", None])
        lang = rng.choice(["en", "en", "de"] if source == "web" else ["en", "de"])
        rows.append((doc_id, "", source, lang, rng.randrange(3), rng.randint(1, 200)))
    return make_df(spark, PROFILED_DOCS_SCHEMA, rows)


def compute_token_shares(rows, column, weight_column):
    """Return the weighted token count for each value of ``column`` as a fraction of the unweighted corpus total."""
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * row[weight_column]
    return {
        value: tokens / sum(row.n_tokens for row in rows)
        for value, tokens in totals.items()
    }


def test_all_marginals_match_targets_in_expectation_and_approximately_in_sample(corpus):
    targets = {
        "source": {"web": 2, "books": 1, None: 1, "absent": 5},
        "lang": {"en": 0.4, "de": 0.6},
        "topic": 0.0,
    }
    rows = mix_to_targets(corpus, targets, budget=0.4).collect()
    expected_shares = {
        "source": {"web": 0.2, "books": 0.1, None: 0.1},
        "lang": {"en": 0.16, "de": 0.24},
        "topic": dict.fromkeys(range(3), 0.4 / 3),
    }
    for column, expected in expected_shares.items():
        assert compute_token_shares(rows, column, "rate") == pytest.approx(
            expected, abs=1e-6
        )
        assert compute_token_shares(rows, column, "n_copies") == pytest.approx(
            expected, abs=0.012
        )


def test_underrepresented_source_is_fully_sampled_or_upsampled_if_allowed(corpus):
    targets = {"source": {"web": 1, "books": 1}}
    rows_without_repeats = mix_to_targets(corpus, targets, budget=0.8).collect()
    assert {(row.source, row.n_copies) for row in rows_without_repeats} == {
        ("books", 1),
        (None, 0),
        ("web", 0),
        ("web", 1),
    }
    upsampled_df = mix_to_targets(corpus, targets, budget=0.8, max_repeats=4)
    rows = upsampled_df.collect()
    assert {row.n_copies for row in rows if row.source == "books"} == {2, 3}
    assert compute_token_shares(rows, "source", "rate") == pytest.approx(
        {"web": 0.4, "books": 0.4, None: 0}
    )
    assert explode_sampled_copies(upsampled_df).count() == sum(
        row.n_copies for row in rows
    )


def test_distributed_raking_on_repartitioned_input_matches_in_memory_sample(
    corpus, monkeypatch
):
    options = {"targets": {"lang": 0.0, "source": 0.5}, "budget": 0.7, "sweeps": 3}
    in_memory_df = mix_to_targets(corpus, **options)
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    assert_same_rows(mix_to_targets(corpus.repartition(5), **options), in_memory_df)


def test_cells_without_tokens_are_not_sampled(spark):
    docs_df = make_df(
        spark,
        PROFILED_DOCS_SCHEMA,
        [
            (1, "", "a", "en", 0, None),
            (2, "", "b", "en", 0, -5),
            (3, "", "c", "en", 0, 9),
        ],
    )
    assert values(
        mix_to_targets(docs_df, {"source": 1.0}, budget=1.0), "doc_id", "n_copies"
    ) == [(1, 0), (2, 0), (3, 1)]


def test_rates_and_copy_counts_match_reference_raking_per_row(corpus):
    exponents = {"topic": 0.0, "lang": 0.3, "source": 0.1}
    budget = 0.9
    max_repeats = 1.5
    rows = mix_to_targets(
        corpus, exponents, budget, max_repeats, seed=5, sweeps=6, tolerance=0
    ).collect()

    def sum_tokens_by(column, rates):
        totals = Counter()
        for row, rate in zip(rows, rates):
            totals[row[column]] += row.n_tokens * min(rate, max_repeats)
        return totals

    weights = [1.0] * len(rows)
    for column in [*exponents] * 6:
        available, expected = sum_tokens_by(column, [1] * len(rows)), sum_tokens_by(
            column, weights
        )
        scale = (
            budget
            * available.total()
            / sum(tokens ** exponents[column] for tokens in available.values())
        )
        factors = {
            value: scale * tokens ** exponents[column] / expected[value]
            for value, tokens in available.items()
        }
        weights = [weight * factors[row[column]] for row, weight in zip(rows, weights)]
    assert [row.rate for row in rows] == pytest.approx(
        [min(weight, max_repeats) for weight in weights], abs=1e-8
    )

    for row in rows:
        row_hash = 42
        for field_bytes in (
            struct.pack("<i", 5),
            struct.pack("<q", row.doc_id),
            row.text.encode(),
        ):
            row_hash = xxh64_intdigest(field_bytes, row_hash)
        assert row.n_copies == math.floor(row.rate) + (
            (row_hash >> 11) / 2**53 < row.rate % 1
        )


def test_reports_missed_targets_and_meets_nested_targets(spark, caplog):
    sizes = [("en", 0, 100), ("en", 1, 900), ("de", 2, 40)]
    docs_df = make_df(
        spark,
        PROFILED_DOCS_SCHEMA,
        [(topic, "", "web", lang, topic, tokens) for lang, topic, tokens in sizes],
    )
    targets = {"topic": NestedTarget("lang", 0.5), "lang": {"en": 4, "de": 1}}
    report_df = build_mixture_report(
        mix_to_targets(docs_df, targets, 250 / 1040, sweeps=1), targets, 250 / 1040
    )
    actual = {
        row.value: (round(row.wanted), round(row.expected))
        for row in report_df.collect()
    }
    assert actual == {
        "en": (200, 200),
        "0": (50, 50),
        "1": (150, 150),
        "de": (50, 40),
        "2": (50, 40),
    }
    assert "not settled" in caplog.text
    assert "1 values of lang fall short of their targets; one gets 80.0%" in caplog.text


def test_inferred_topics_match_ground_truth_regardless_of_partitioning(spark):
    rng = random.Random(1)
    common_words = generate_text(99, 60).split()
    topic_words = [generate_text(topic, 150).split() for topic in range(5)]
    true_topics = rng.choices(range(5), [8, 4, 2, 1, 1], k=900)
    texts = [
        " ".join(
            rng.choices(common_words, k=50) + rng.choices(topic_words[topic], k=25)
        )
        for topic in true_topics
    ]
    docs_df = make_documents_df(
        spark, [*texts, " ".join([texts[0]] * 4000), None, "?!"]
    )
    rows = collect_sorted(profile_documents(docs_df, topics=5))
    assert (
        len({(true_topic, row.topic) for true_topic, row in zip(true_topics, rows)})
        == len({row.topic for row in rows[:900]})
        == 5
    )
    assert [(row.n_tokens, row.topic) for row in rows[900:]] == [
        (300_000, rows[0].topic),
        (0, None),
        (0, None),
    ]
    assert collect_sorted(profile_documents(docs_df.repartition(3), topics=5)) == rows
    assert profile_documents(docs_df.limit(0)).collect() == []


def test_mixture_stage_uses_existing_topic_column_and_handles_long_text(spark):
    rows = [
        (doc_id, "the same words", "web", "en", int(doc_id < 100))
        for doc_id in range(2600)
    ]
    rows.append((2600, generate_text(1, 20_000), "web", "en", 0))
    sampled_df = stages.keep_mixture(
        spark, make_df(spark, PROFILED_DOCS_SCHEMA, rows), "unused"
    )
    (_, common_count), (_, rare_count) = values(
        sampled_df.groupBy("topic").count(), "topic", "count"
    )
    assert rare_count == 100 and common_count < 1400
