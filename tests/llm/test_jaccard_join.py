import random

import pytest

from mallscope.llm import jaccard_join
from mallscope.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    collect_sorted,
    generate_text,
    split_words,
)
from tests.support import make_df, values


def brute_force_jaccard_join(texts, width, threshold_percent):
    """Return each text's shingle count, component ID (lowest reachable index) and link count."""
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width, 0) + bool(words))
            }
        )

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    adjacency = [
        [
            i
            for i, right in enumerate(shingle_sets)
            if right is not left and is_similar(left, right)
        ]
        for left in shingle_sets
    ]
    labels, prev_labels = list(range(len(shingle_sets))), None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min([label, *(labels[i] for i in neighbours)])
            for label, neighbours in zip(labels, adjacency)
        ]
    return [
        (len(shingles), label, len(neighbours))
        for shingles, label, neighbours in zip(shingle_sets, labels, adjacency)
    ]


def make_near_duplicate_corpus():
    """Build clusters and chains of edited texts above and below the thresholds, with shared edits and boilerplate."""
    rng = random.Random(2)
    replacements = generate_text(1, 12).split()
    footer = generate_text(2, 25)
    texts = [
        generate_text(10 + seed, rng.choice([6, 20, 60, 200])) for seed in range(12)
    ]
    for step in range(400):
        words = rng.choice(texts).split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [
            rng.choice([*replacements, f"once{step}"])
        ]
        texts.append(" ".join(words[rng.randint(0, min(2, len(words) - 1)) :]))
    texts += [f"{generate_text(100 + seed, seed % 9)} {footer}" for seed in range(60)]
    texts += [f"{generate_text(3, 40)} letter{i}" for i in range(40)]
    texts += [generate_text(4, 30_000), generate_text(4, 29_000), *texts[:30]]
    texts += [None, "", " \t\n", " ", "One", "oNE", "one two", "É", "é"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "family_members"), [(3, 90, 256), (5, 80, 4), (1, 50, 16)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, family_members
):
    monkeypatch.setattr(jaccard_join, "FAMILY_MEMBERS", family_members)
    monkeypatch.setattr(jaccard_join, "BLOCK_ENTRIES", family_members // 4)
    monkeypatch.setattr(jaccard_join, "LANE_ENTRIES", family_members)
    texts = make_near_duplicate_corpus()
    rows = collect_sorted(
        find_jaccard_components(
            make_documents_df(spark, texts), width, percent / 100, count_links=True
        )
    )
    assert [
        (row.n_shingles, row.component_id, row.n_links) for row in rows
    ] == brute_force_jaccard_join(texts, width, percent)


def test_threshold_is_inclusive_and_null_and_duplicate_rows_are_included(spark):
    ten_shingles = generate_text(5, 12)
    nine_shingles = generate_text(5, 11)
    eight_shingles = generate_text(5, 10)
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (4, ten_shingles),
            (4, ten_shingles),
            (None, nine_shingles),
            (2, eight_shingles),
            (None, "alone"),
            (9, None),
        ],
    )
    actual = values(
        find_jaccard_components(docs_df, 3, 0.9, True),
        "n_shingles",
        "doc_id",
        "component_id",
        "n_links",
    )
    assert actual == [
        (0, 9, 9, 0),
        (1, None, None, 0),
        (8, 2, 2, 0),
        (9, None, 4, 2),
        (10, 4, 4, 2),
        (10, 4, 4, 2),
    ]
    deduplicated = values(drop_near_duplicates(docs_df, 3, 0.9), "doc_id", "text")
    assert deduplicated == [
        (None, "alone"),
        (2, eight_shingles),
        (4, ten_shingles),
        (9, None),
    ]


def test_tie_break_on_equal_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "one text", "en", source) for source in ("a", "b", "c", None)]
    forward, backward = (
        values(
            drop_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, input_rows)), "source"
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward and len(forward) == 1


def generate_variants(seed, count, edit_counts):
    """Generate copies of one text with a few words replaced by "x" or "y", so variants also share edits."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = generate_text(seed, 120).split()
        for pos in rng.sample(range(len(words)), rng.choice(edit_counts)):
            words[pos] = rng.choice("xy")
        texts.append(" ".join(words))
    return texts


def test_pruning_tiles_within_dense_clusters_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FAMILY_MEMBERS", 8)
    # A dense cluster with outliers attached by single links, a sparse cluster, and a chain of sliding windows.
    texts = (
        generate_variants(1, 200, [1, 1, 3, 4, 5, 6])
        + generate_variants(2, 120, [2, 3])
        + [None, "", generate_text(3, 50)]
    )
    chain_words = f"{generate_text(1, 120)} {generate_text(4, 120)}".split()
    texts += [" ".join(chain_words[start : start + 120]) for start in range(6, 120, 6)]
    expected = [component for _, component, _ in brute_force_jaccard_join(texts, 3, 80)]
    rows = collect_sorted(
        find_jaccard_components(make_documents_df(spark, texts), width=3)
    )
    assert [row.component_id for row in rows] == expected and len(set(expected)) > 10


def test_tile_count_is_linear_in_dense_cluster_size(spark, monkeypatch):
    tile_counts = []
    original_compare = jaccard_join._compare

    def compare_spy(families, candidates, threshold):
        tile_counts.append(candidates.count())
        return original_compare(families, candidates, threshold)

    monkeypatch.setattr(jaccard_join, "FAMILY_MEMBERS", 10)
    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    assert values(
        drop_near_duplicates(
            make_documents_df(spark, generate_variants(5, 3000, [2])), width=3
        ),
        "doc_id",
    ) == [0]
    # An all-pairs comparison of the cluster's 300 families would need 45,000 tiles.
    assert sum(tile_counts) < 1500
