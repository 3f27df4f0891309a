import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mallscope.llm import quality_classifier, queries
from mallscope.llm.gated_attention import GatedAttentionNetwork
from mallscope.llm.passages import (
    NUM_FEATURES,
    PASSAGE_BYTES,
    PassageBags,
    extract_passage_features,
)
from mallscope.llm.quality_classifier import fit_quality_classifier, score_quality
from mallscope.llm.slabs import Slab
from tests.llm.corpus import make_documents_df, collect_sorted, generate_text
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic low-quality text.
SPAM_TEXT = "BUY!! NOW!! $$$ " * 30


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = GatedAttentionNetwork(
        *(
            rng.normal(0, 0.3, weights.shape)
            for weights in GatedAttentionNetwork.untrained(rng)
        )
    )
    bags = PassageBags(rng.normal(0, 0.2, (9, NUM_FEATURES)), np.array([1, 5, 3]))
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(layer, delta):
        scores = (
            network._replace(**{layer: getattr(network, layer) + delta})
            .forward(bags)
            .scores
        )
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for layer, gradient in network.gradient(bags, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert compute_loss(layer, step) - compute_loss(layer, -step) == pytest.approx(
            2 * np.sum(gradient * step), rel=1e-4
        )


def test_passages_cover_full_text_and_are_independent_of_batching():
    texts = ["", "a a a", "x" * PASSAGE_BYTES, "", generate_text(1, 400), " ", ""]
    batched = extract_passage_features(Slab.of(pa.array(texts)))
    per_text_features = [
        extract_passage_features(Slab.of(pa.array([text]))).features for text in texts
    ]
    assert batched.sizes.tolist() == [
        max(-(-len(text.encode()) // PASSAGE_BYTES), 1) for text in texts
    ]
    assert np.array_equal(batched.features, np.vstack(per_text_features))


def test_attention_locates_spam_passage_using_only_document_labels(spark):
    rng, texts, distances = random.Random(2), [], []
    for doc_id in range(300):
        parts = [
            generate_text(doc_id * 100 + part, 60) for part in range(rng.randint(2, 25))
        ]
        parts.insert(rng.randint(0, len(parts)), SPAM_TEXT * (doc_id % 3 == 0))
        texts.append(" ".join(parts))
    texts += [f"{generate_text(1, 30_000)} {SPAM_TEXT}", generate_text(1, 30_000)]
    docs_df = make_documents_df(spark, texts)
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n % 3 > 0)) for n in range(200)])
    held_out_rows = collect_sorted(
        score_quality(docs_df, fit_quality_classifier(docs_df, labels_df, steps=300))
    )[200:]
    assert [row.predicted for row in held_out_rows] == [
        int(row.doc_id % 3 > 0) for row in held_out_rows
    ]
    for row in held_out_rows:
        assert sum(row.attention) == pytest.approx(1, abs=1e-4)
        if not row.predicted:
            content = row.text.encode()
            peak_offset = (
                (np.argmax(row.attention) + 0.5) / len(row.attention) * len(content)
            )
            distances.append(
                abs(
                    peak_offset - content.index(SPAM_TEXT.encode()) - len(SPAM_TEXT) / 2
                )
            )
    assert max(distances) < PASSAGE_BYTES


def test_training_sample_is_bounded_and_ignores_invalid_or_conflicting_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality_classifier, "train", lambda bags, labels, *_: labels.tolist()
    )
    docs_df = make_documents_df(spark, ["ten bytes."] * 50)
    noisy_labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(0, 1), (0, 1), (1, 0), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (99, 1)],
    )
    assert fit_quality_classifier(docs_df.union(docs_df), noisy_labels_df) == [1, 0]
    labels_df = make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(50)])
    assert len(fit_quality_classifier(docs_df, labels_df, max_documents=20)) == 20
    assert len(fit_quality_classifier(docs_df, labels_df, max_bytes=75)) == 7


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, [None, "", "text"])
    scored_df = score_quality(
        docs_df, fit_quality_classifier(docs_df, make_df(spark, LABELS_SCHEMA, []))
    )
    assert values(scored_df, "score", "predicted", "attention") == [(0.5, 1, [1.0])] * 3


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, sample_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = collect_sorted(queries.quality_scores(spark, sample_dir))
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) / len(correct) > 0.93

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    make_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_rows = collect_sorted(queries.quality_scores(spark, str(tmp_path)))
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows], abs=1e-8
    )


def test_reloaded_classifier_assigns_attention_to_contiguous_passages(spark, tmp_path):
    rng = np.random.default_rng(1)
    network = GatedAttentionNetwork(
        *(
            rng.normal(0, 0.3, weights.shape)
            for weights in GatedAttentionNetwork.untrained(rng)
        )
    )
    quality_classifier.save_classifier(spark, network, f"{tmp_path}/network.json")
    loaded = quality_classifier.load_classifier(spark, f"{tmp_path}/network.json")
    assert all(map(np.array_equal, network, loaded))

    texts = [None, "", SPAM_TEXT, generate_text(1, 20_000)]
    docs_df = (
        make_documents_df(spark, texts).withColumn("pos", F.create_map()).coalesce(1)
    )
    rows = sorted(
        quality_classifier.explode_passage_attention(docs_df, loaded).collect()
    )
    for doc_id, text in enumerate(texts):
        doc_rows, bags = [
            row for row in rows if row.doc_id == doc_id
        ], extract_passage_features(Slab.of(pa.array([text or ""])))
        assert [*(row.start for row in doc_rows), len((text or "").encode())] == [
            0,
            *(row.end for row in doc_rows),
        ]
        assert [row.attention for row in doc_rows] == pytest.approx(
            network.forward(bags).attention.tolist(), abs=1e-6
        )

    quality_classifier.save_classifier(
        spark, network._replace(encoder=network.encoder[1:]), f"{tmp_path}/other.json"
    )
    with pytest.raises(ValueError, match="features"):
        quality_classifier.load_classifier(spark, f"{tmp_path}/other.json")
