"""Score document quality using attention over passages.

Labels say whether a document is good, but not which passages are responsible. A gated attention network (see
``gated_attention``) learns this from the labels alone, so one bad passage need not be averaged out in a long text.
It is fitted on a bounded sample and then applied to every passage of every document without a shuffle.
"""

from __future__ import annotations

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.llm.frames import ROW_KEY, AliasedInput
from mallscope.llm.gated_attention import GatedAttentionNetwork, train
from mallscope.llm.passages import NUM_FEATURES, PassageBags, extract_passage_features
from mallscope.llm.slabs import Slab, to_list_array, map_slabs, with_slab_columns
from mallscope.sources.files import Location


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 2**25,
    steps: int = 1000,
    seed: int = 0,
) -> GatedAttentionNetwork:
    """Train a classifier to predict ``labels.quality`` (0 or 1 per ``doc_id``) from the text alone.

    Documents are sampled by id hash, up to ``max_documents`` complete texts and ``max_bytes`` in total. Their feature
    vectors, about twice that size, are computed on executors, and the network is trained on the driver. Null, invalid
    and conflicting labels are ignored, as are rows without an id. Duplicate rows count once. With no labelled
    documents, every score is 0.5.
    """
    source = AliasedInput(docs)
    label_source = AliasedInput(labels)
    doc_labels = label_source.rows.select(
        label_source["doc_id"].cast("long").alias("seniority"),
        label_source["quality"].alias("label"),
    )
    doc_labels = (
        doc_labels.filter(F.col("label").isin(0, 1))
        .groupBy("seniority")
        .agg(F.avg("label").alias("label"))
    )
    texts = (
        source.keyed()
        .filter(source["doc_id"].isNotNull())
        .select(*ROW_KEY, source.text.alias("text"))
    )
    labelled_docs = texts.select(
        *ROW_KEY, F.octet_length("text").alias("size")
    ).distinct()
    labelled_docs = labelled_docs.join(
        doc_labels.filter(F.col("label").isin(0, 1)), "seniority"
    )

    label_by_key, remaining_bytes = {}, max_bytes
    for row in (
        labelled_docs.orderBy(F.xxhash64(F.lit(seed), "seniority"), *ROW_KEY)
        .limit(max_documents)
        .collect()
    ):
        if row.size <= remaining_bytes:
            label_by_key[row.seniority, row.text_key], remaining_bytes = (
                row.label,
                remaining_bytes - row.size,
            )
    keys = pa.table(
        list(np.array(list(label_by_key), np.int64).reshape(-1, 2).T.copy()), ROW_KEY
    )
    sample = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(keys)), ROW_KEY
    ).distinct()
    schema = "seniority long, text_key long, vectors binary"
    feature_table = map_slabs(
        sample.select(F.col("text").cast("binary"), *ROW_KEY), _extract_features, schema
    ).toArrow()
    feature_table = feature_table.sort_by([(name, "ascending") for name in ROW_KEY])

    vectors = Slab.of(feature_table["vectors"].combine_chunks())
    bags = PassageBags(
        vectors.data.view(np.float16).reshape(-1, NUM_FEATURES),
        np.diff(vectors.offsets) // (2 * NUM_FEATURES),
    )
    bag_labels = [
        label_by_key[key]
        for key in zip(*(feature_table[name].to_pylist() for name in ROW_KEY))
    ]
    return train(bags, np.array(bag_labels), steps, seed)


def score_quality(docs: DataFrame, network: GatedAttentionNetwork) -> DataFrame:
    """Add ``score`` (the probability of label 1), ``predicted`` (1 if score >= 0.5) and per-passage ``attention``.

    Passages are of equal length and cover the whole text in order, and their attention weights sum to 1. A null or
    empty text is treated as one empty passage and scored normally. Each row's score depends only on its own text.
    """
    source = AliasedInput(docs)
    schema = "score double, attention array<float>"
    rows = with_slab_columns(
        source.rows,
        partial(_score, network=network),
        schema,
        source.text.cast("binary"),
    )
    rows = rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return source.finish(rows, "score", "predicted", "attention")


def explode_passage_attention(
    docs: DataFrame, network: GatedAttentionNetwork
) -> DataFrame:
    """Return one row per passage, for reviewing why a text was rejected or removing its low-quality passages.

    Each row has the ``doc_id``, the document's ``score``, the passage's UTF-8 byte range ``[start, end)`` and its
    ``attention`` weight. A null or empty text has one empty passage. Duplicate rows each produce their own passages.
    """
    source = AliasedInput(docs)
    scored_docs = score_quality(
        source.rows.select(source["doc_id"].alias("doc_id"), source.text.alias("text")),
        network,
    )
    size_columns = F.octet_length("text").cast("long").alias("n_bytes"), F.size(
        "attention"
    ).alias("n_passages")
    passages = scored_docs.select("doc_id", "score", "attention", *size_columns).select(
        "*", F.posexplode("attention")
    )
    bounds = (
        "pos * n_bytes div n_passages AS start",
        "(pos + 1) * n_bytes div n_passages AS `end`",
    )
    return passages.selectExpr("doc_id", "score", *bounds, "col AS attention")


def save_classifier(
    spark: SparkSession, network: GatedAttentionNetwork, path: str
) -> None:
    """Write the network's weights to one JSON file, so later crawls can be scored consistently without the labels."""
    Location(spark, path).write_text(
        json.dumps({name: layer.tolist() for name, layer in network._asdict().items()})
    )


def load_classifier(spark: SparkSession, path: str) -> GatedAttentionNetwork:
    """Load a saved network, raising ``ValueError`` if its layer names or feature dimension do not match."""
    layers = json.loads(Location(spark, path).read_text())
    if (
        set(layers) != set(GatedAttentionNetwork._fields)
        or len(layers["encoder"]) != NUM_FEATURES
    ):
        raise ValueError(
            f"{path} is not a quality classifier for passages of {NUM_FEATURES} features"
        )
    return GatedAttentionNetwork(
        **{name: np.array(layer) for name, layer in layers.items()}
    )


def _extract_features(slab: Slab, *keys: pa.Array) -> dict:
    bags = extract_passage_features(slab)
    feature_bytes = bags.features.astype(np.float16).view(np.uint8).ravel()
    return dict(
        zip(ROW_KEY, keys),
        vectors=Slab(
            feature_bytes, np.append(0, np.cumsum(bags.sizes)) * 2 * NUM_FEATURES
        ).to_arrow(),
    )


def _score(slab: Slab, network: GatedAttentionNetwork) -> dict:
    bags = extract_passage_features(slab)
    outputs = network.forward(bags)
    # Round the scores: a matrix product's floating-point error depends on its shape, and so on the rest of the batch.
    return {
        "score": outputs.scores.round(9),
        "attention": to_list_array(outputs.attention.astype(np.float32), bags.sizes),
    }
