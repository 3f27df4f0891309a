import math
import random
from collections import Counter
from itertools import pairwise, product
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from mallscope.llm import quality
from mallscope.llm.frames import settle
from mallscope.llm.quality import (
    fit_likelihood_ratio,
    evaluate_quality,
    select_trusted_documents,
)
from mallscope.llm.stages import fit_and_evaluate_quality, read_table
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    generate_text,
    split_words,
)
from tests.support import data_dir, get_executed_plan, make_df, values

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_brute_force_and_are_sole_filter_without_trusted_documents(
    spark,
):
    phrase = generate_text(1, 9)
    texts = [
        None,
        "",
        " \n \n\t",
        generate_text(2, 19),
        generate_text(2, 20),
        "a " * 8,
        "a " * 9,
        "#*$%&|<>! 🙂\xa0é\x0b\x1cx",
    ]
    texts += [
        "one\none \none\n\n\n \n \none\r\n",
        f"{phrase} {generate_text(3, 42)} {phrase}",
        f"{phrase} {generate_text(3, 41)} {phrase}",
    ]
    texts += [
        f"{generate_text(4, 100_000)}\n{generate_text(4, 50)}",
        "again\n" * 50_000,
    ]
    docs_df = make_documents_df(spark, texts)
    result_df = evaluate_quality(
        docs_df, fit_likelihood_ratio(docs_df.limit(0), docs_df)
    )
    rows = collect_sorted(result_df)
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == [
        brute_force_quality_metrics(text) for text in texts
    ]
    assert (
        all(row.score == 0 and row.kept != row.base_failed for row in rows)
        and rows[9].kept
        and not rows[10].kept
    )
    assert "Python" not in get_executed_plan(result_df)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    raw_df = make_documents_df(spark, ["good fine", "good junk"])
    model = fit_likelihood_ratio(
        make_documents_df(spark, ["good fine"]), raw_df, prior=1.0
    )
    # The raw corpus has twice as many n-grams, so "good" is equally likely in both and other raw counts scale to 0.5.
    expected = [2 * math.log(2 / 1.5) / 3, 2 * math.log(1 / 1.5) / 3]
    assert [
        row.score for row in collect_sorted(evaluate_quality(raw_df, model))
    ] == pytest.approx(expected)


def test_terms_absent_from_trusted_corpus_reject_document_despite_passing_mean_score(
    spark,
):
    # "grr" is a placeholder toxic term. "Quill" is as frequent and also absent from the trusted corpus, but occurs in only one distinct text.
    common = generate_text(0, 200)
    clean = [f"{common} {generate_text(seed, 5)}" for seed in range(1, 61)]
    toxic = [f"grr {common} {generate_text(seed, 5)} grr grr" for seed in range(61, 81)]
    single_hit = f"grr {generate_text(0, 30)}"
    low_density = f"grr {generate_text(0, 2000)} grr"
    with_name = " Quill ".join(common.split(" ", 20))
    docs_df = make_documents_df(
        spark,
        [single_hit, low_density, with_name, with_name, with_name, *toxic, *clean],
    )
    model = fit_likelihood_ratio(make_documents_df(spark, clean), docs_df)
    rows = collect_sorted(
        evaluate_quality(docs_df.union(docs_df.filter("doc_id = 5")), model)
    )
    assert [row.n_shunned for row in rows] == [1, 2, 0, 0, 0] + [3] * 21 + [0] * 60
    assert [row.kept for row in rows] == [True] * 5 + [False] * 21 + [True] * 60
    assert min(row.score for row in rows) > -0.1

    def count_ngrams(texts):
        return sum(2 * len(text.split()) - 1 for text in texts)

    expected = 63 * count_ngrams(clean) / count_ngrams(values(docs_df, "text"))
    assert rows[5].shunned_score == pytest.approx(
        3 * math.log(1 / (expected + 1)) / 208
    )


def test_model_is_not_serialised_into_fitting_or_scoring_tasks(spark, monkeypatch):
    plans = []

    def settle_spy(df):
        plans.append(get_executed_plan(df))
        return settle(df)

    monkeypatch.setattr(quality, "settle", settle_spy)
    # "grr" is a placeholder toxic term.
    clean = [
        f"{generate_text(0, 30)} {generate_text(seed, 2)}" for seed in range(1, 21)
    ]
    docs_df = make_documents_df(spark, [*clean, *(f"grr {text} grr" for text in clean)])
    result_df = evaluate_quality(
        docs_df, fit_likelihood_ratio(make_documents_df(spark, clean), docs_df)
    )
    assert [row.n_shunned for row in collect_sorted(result_df)] == [0] * 20 + [2] * 20
    # Subquery results are serialised with the tasks, and a single flagged term yields an array of up to a million entries.
    assert plans and not [
        plan for plan in [*plans, get_executed_plan(result_df)] if "Subquery" in plan
    ]


def test_trusts_only_documents_labelled_high_quality_and_non_toxic(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (2, 0, 0),
        (3, None, 0),
        (4, 1, None),
        (None, 1, 0),
        (9, 1, 0),
    ]
    labels_df = make_df(spark, "doc_id long, quality int, toxic int", labels)
    assert values(
        select_trusted_documents(make_documents_df(spark, list("abcdef")), labels_df),
        "text",
    ) == ["a", "e"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predictions_agree_with_held_out_labels(spark, scale):
    labels_df = read_table(spark, data_dir(scale), "labels")
    is_held_out = F.col("doc_id") % 2 == 1
    predictions_df = fit_and_evaluate_quality(
        read_table(spark, data_dir(scale), "documents"), labels_df.filter(~is_held_out)
    )
    rows = (
        predictions_df.filter("NOT base_failed")
        .join(labels_df.filter(is_held_out), "doc_id")
        .collect()
    )
    clean = [row.kept for row in rows if row.quality and not row.toxic]
    low_quality = [row.kept for row in rows if not row.quality]
    assert (
        sum(clean) >= 0.98 * len(clean) > 100
        and sum(low_quality) <= 0.1 * len(low_quality)
        and len(low_quality) > 10
    )
    # At the smaller scale, half the labels are too few to show that a term is underrepresented in trusted documents.
    if scale == "sf0.1":
        toxic = [row.kept for row in rows if row.quality and row.toxic]
        assert sum(toxic) <= 0.35 * len(toxic) and len(toxic) > 100


def test_scores_match_reference_multinomial_counts(spark):
    rng = random.Random(1)
    vocabulary = [*generate_text(1, 40).split(), ",", "?!"]
    clean = [rng.choices(vocabulary, k=60) for _ in range(40)]
    # "grobnik" is a placeholder toxic term.
    corpus = clean + [
        rng.choices([*vocabulary[:9], "grobnik"], k=60) for _ in range(20)
    ]
    pairs_df = make_df(
        spark,
        "one string, two string",
        list(product([*vocabulary, "grobnik"], repeat=2)),
    )
    hashed = pairs_df.select(
        "one", "two", F.hash("one"), F.hash("one", "two")
    ).collect()
    bucket_by_ngram = {
        ngram: value % 2**16
        for first, second, *hashes in hashed
        for ngram, value in zip([first, (first, second)], hashes)
    }

    def hash_ngrams(terms):
        return [bucket_by_ngram[ngram] for ngram in [*terms, *pairwise(terms)]]

    trusted, raw = (
        Counter(bucket for terms in texts for bucket in hash_ngrams(terms))
        for texts in (clean, corpus)
    )
    scale = trusted.total() / raw.total()
    expected = [
        fmean(
            math.log((trusted[bucket] + 20) / (raw[bucket] * scale + 20))
            for bucket in hash_ngrams(terms)
        )
        for terms in corpus
    ]
    toxic_log_ratio = -math.log(
        sum(terms.count("grobnik") for terms in corpus) * scale + 1
    )

    docs_df = make_documents_df(spark, [" ".join(terms) for terms in corpus])
    rows = collect_sorted(
        evaluate_quality(
            docs_df, fit_likelihood_ratio(docs_df.filter("doc_id < 40"), docs_df)
        )
    )
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-8)
    assert [row.shunned_score for row in rows] == pytest.approx(
        [toxic_log_ratio * terms.count("grobnik") / 60 for terms in corpus]
    )
