"""Text quality filters implemented with DataFrame functions only.

Two base rules reject very short or repetitive texts. The rest are scored by a log-likelihood ratio between two
multinomials over hashed n-grams, one estimated from trusted texts and one from the full raw corpus, as in
Xie et al., "Data selection for language models via importance resampling" (2023), but with a fixed threshold in
place of resampling.

A few insults barely affect the mean score of an otherwise good text. The ratio is therefore also summed over only
the *shunned* terms, those strongly underrepresented in the trusted texts, and checked against a separate threshold.
This requires no blocklist.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.llm.frames import (
    ROW_KEY,
    AliasedInput,
    with_columns_evaluated_once,
    settle,
)
from mallscope.operators.joins import LookupTable, join_summary

# In Java regexes, whitespace is the space character plus the range from tab to carriage return.
WORD_PATTERN = r"\S+"
# N-gram terms are runs of punctuation or runs of other non-whitespace characters. Java matches explicitly listed
# characters with a single table lookup, which is faster than a union of named classes.
_PUNCTUATION = re.escape(string.punctuation)
TERM_PATTERN = rf"[^{_PUNCTUATION} \t\n\x0B\f\r]+|[{_PUNCTUATION}]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Number of unigram hash buckets, large enough that collisions do not mask an informative term.
TERM_BUCKETS = 2**20
# Maximum log ratio and minimum document frequency of a shunned term. The latter excludes idiosyncratic words.
SHUNNED_LOG_RATIO, SHUNNED_IN_TEXTS = -2.0, 8
_SCORE_COLUMNS = ["score", "n_shunned", "shunned_score"]


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` of documents that are labelled as good ``quality`` and not labelled ``toxic``."""
    trusted_ids = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return (
        LookupTable(trusted_ids, ["doc_id"], salted=False)
        .join(docs.select("doc_id", "text"), "left_semi")
        .select("text")
    )


def fit_likelihood_ratio(
    trusted: DataFrame, raw: DataFrame, buckets: int = 2**16, prior: float = 20.0
) -> DataFrame:
    """Fit per-bucket log ratios ln(p_trusted / p_raw) on all ``text`` in both tables and return a single-row model.

    ``weights`` holds the ratios for all n-grams. Both multinomials are smoothed with ``prior`` pseudocounts per
    bucket, on the scale of the trusted counts, so a bucket with little evidence has a weight near 0. ``shunned`` holds
    the ratios for shunned terms, smoothed with one pseudocount, and null for all others. The number of buckets limits
    the row to 12 MB. With no trusted text, all weights are 0 and there are no shunned terms.
    """
    if buckets < 1 or TERM_BUCKETS % buckets or prior <= 0:
        raise ValueError(
            f"buckets must be a power of two up to {TERM_BUCKETS}, and prior positive"
        )

    trusted_counts = _count_ngrams(trusted, buckets).select(
        "bucket", F.col("count").alias("trusted")
    )
    raw_counts = _count_ngrams(raw, buckets).withColumnRenamed("count", "raw")
    counts = settle(raw_counts.join(trusted_counts, "bucket", "full").fillna(0))
    scale = counts.agg(F.try_divide(F.sum("trusted"), F.sum("raw"))).first()[0] or 0.0

    def log_ratio(smoothing: float) -> Column:
        return F.ln(
            (F.col("trusted") + smoothing) / (F.col("raw") * scale + smoothing)
        ).alias("weight")

    ngrams = counts.groupBy((F.col("bucket") % buckets).alias("bucket"))
    ngrams = ngrams.agg(
        F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw")
    ).select("bucket", log_ratio(prior))
    terms = counts.filter(
        (F.col("bucket") < TERM_BUCKETS) & (F.col("texts") >= SHUNNED_IN_TEXTS)
    )
    shunned_weights = terms.select("bucket", log_ratio(1.0).cast("float")).filter(
        F.col("weight") <= SHUNNED_LOG_RATIO
    )
    all_weights = ngrams.toDF("bucket", "weights").unionByName(
        shunned_weights.toDF("bucket", "shunned"), allowMissingColumns=True
    )
    sparse_weights = all_weights.agg(_listed("weights"), _listed("shunned"))
    return settle(
        sparse_weights.select(
            _to_dense_weights("weights"),
            F.lit(buckets).alias("buckets"),
            _to_dense_weights("shunned"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    model: DataFrame,
    threshold: float = -0.1,
    shunned_threshold: float = -0.02,
) -> DataFrame:
    """Add the base metrics, the fitted model's ``score``, ``n_shunned`` and ``shunned_score``, and a ``kept`` flag.

    ``n_words`` and ``word_chars`` count the words delimited by ASCII whitespace and their code points. ``n_symbols``
    counts ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    the words in eight-word windows that occur at least twice. ``base_failed`` means fewer than 20 words or over 30%
    repeated words. ``score`` is the mean weight of a text's unigrams and bigrams. ``shunned_score`` is the total
    weight of its ``n_shunned`` shunned terms divided by its total term count. Both are 0 for a text with no terms.

    A row is kept if it passes the base rules and both scores meet their thresholds; a single shunned term is always
    allowed. ``threshold`` is negative because good texts score around 0 when the raw corpus is as good as the
    trusted one. The default ``shunned_threshold`` allows at most one shunned term in a hundred. Each row is evaluated
    on its own text.
    """
    source = AliasedInput(docs)
    text = source.text
    rows = _with_repeat_starts(
        with_columns_evaluated_once(
            source.keyed(), words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        )
    )
    rows = with_columns_evaluated_once(
        rows, lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )

    def count_non_overlapping_words(start: Column, index: Column) -> Column:
        return F.least(F.lit(REPEAT_WINDOW), F.get("repeat_starts", index + 1) - start)

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": sum(
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit(symbol)))
            for symbol in SYMBOLS
        ),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(
            F.transform("repeat_starts", count_non_overlapping_words),
            F.lit(0),
            lambda acc, x: acc + x,
        ),
    }
    rows = with_columns_evaluated_once(
        rows, **{name: count.cast("long") for name, count in counts.items()}
    )
    rows = join_summary(rows, _score_texts(source, model), ROW_KEY, "left").fillna(
        0, _SCORE_COLUMNS
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    shunned_failed = (F.col("n_shunned") > 1) & (
        F.col("shunned_score") < shunned_threshold
    )
    rows = rows.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & ~shunned_failed & (F.col("score") >= threshold),
        }
    )
    return source.finish(rows, *counts, "base_failed", "kept", *_SCORE_COLUMNS)


def _explode_terms(rows: DataFrame, text: Column) -> DataFrame:
    """Return one row per term, with its position ``place`` and the ``unigram`` and ``bigram`` hashes ending there.

    Exploded rows use Spark's code generation, which is several times faster than a lambda over an array, and they
    are partially aggregated before any shuffle.
    """
    terms = with_columns_evaluated_once(
        rows, terms=F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)
    )
    terms = terms.select("*", F.posexplode("terms").alias("place", "term"))
    bigram = F.when(
        F.col("place") > 0, F.hash(F.get("terms", F.col("place") - 1), "term")
    )
    return terms.select(
        *rows.columns, "place", F.hash("term").alias("unigram"), bigram.alias("bigram")
    )


def _count_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """Return each ``bucket`` with its n-gram ``count`` and a lower bound on its number of distinct ``texts``.

    Bigram buckets are numbered after unigram buckets.
    """
    text_hash_bit = F.expr("shiftleft(1L, hash(text) & 63)")
    terms = _explode_terms(
        with_columns_evaluated_once(docs.select("text"), mark=text_hash_bit),
        F.col("text"),
    )
    ngram_buckets = F.array(
        F.pmod("unigram", F.lit(TERM_BUCKETS)),
        TERM_BUCKETS + F.pmod("bigram", F.lit(buckets)),
    )
    ngrams = terms.select("mark", F.explode(ngram_buckets).alias("bucket")).filter(
        F.col("bucket").isNotNull()
    )
    return ngrams.groupBy("bucket").agg(
        F.count("*").alias("count"), F.bit_count(F.bit_or("mark")).alias("texts")
    )


def _listed(column_name: str) -> Column:
    """Aggregate a column's non-null values into an array of ``bucket, weight`` structs, sorted by bucket."""
    entry = F.when(
        F.col(column_name).isNotNull(),
        F.struct("bucket", F.col(column_name).alias("weight")),
    )
    return F.sort_array(F.collect_list(entry)).alias(column_name)


def _to_dense_weights(column_name: str) -> Column:
    """Convert sparse ``bucket, weight`` entries to a dense array indexed by bucket, filling gaps with nulls."""

    def pad_entry(entry: Column, index: Column) -> Column:
        gap = entry["bucket"] - F.coalesce(
            F.get(column_name, index - 1)["bucket"] + 1, F.lit(0)
        )
        return F.concat(F.array_repeat(F.lit(None), gap), F.array(entry["weight"]))

    return F.flatten(F.transform(column_name, pad_entry)).alias(column_name)


def _with_weight(
    terms: DataFrame, column_name: str, weights: DataFrame, bucket: Column
) -> DataFrame:
    """Look up ``bucket`` in the single array in ``weights`` and add the value as ``column_name`` (null if missing).

    The non-null entries, bounded by the number of buckets, are broadcast once. As a scalar subquery, the whole array
    would be serialised on the driver with the tasks of every later stage, once per reference.
    """
    weight_lookup = weights.select(
        F.posexplode(*weights.columns).alias("bucket", column_name)
    ).filter(F.col(column_name).isNotNull())
    return (
        terms.withColumn("bucket", bucket)
        .join(F.broadcast(weight_lookup), "bucket", "left")
        .drop("bucket")
    )


def _score_texts(source: AliasedInput, model: DataFrame) -> DataFrame:
    """Compute ``score``, ``n_shunned`` and ``shunned_score`` for each text."""
    buckets = model.select("buckets").first()[0]

    def get_weight(ngram_column: str) -> Column:
        return F.coalesce(f"{ngram_column}_weight", F.lit(0.0))

    terms = _explode_terms(source.keyed(), source.text)
    for ngram_column in ("unigram", "bigram"):
        terms = _with_weight(
            terms,
            f"{ngram_column}_weight",
            model.select("weights"),
            F.pmod(ngram_column, F.lit(buckets)),
        )
    terms = _with_weight(
        terms,
        "shunned",
        model.select("shunned"),
        F.pmod("unigram", F.lit(TERM_BUCKETS)),
    )
    # Duplicate rows aggregate into one group; counting the terms at position 0 gives the number of copies.
    return terms.groupBy(*ROW_KEY).agg(
        F.round(
            F.sum(get_weight("unigram") + get_weight("bigram"))
            / (F.count("*") + F.count("bigram")),
            9,
        ).alias("score"),
        F.expr("count(shunned) div count_if(place = 0)").alias("n_shunned"),
        F.round(F.sum("shunned") / F.count("*"), 9).alias("shunned_score"),
    )


def _with_repeat_starts(rows: DataFrame) -> DataFrame:
    """Add ``repeat_starts``, the sorted start positions of the windows of ``words`` with a duplicate 64-bit hash."""
    # Each iteration doubles the window size. Windows at the end of the text are truncated to distinct lengths,
    # so they never match another window.
    windows_column, window_size = "words", 1
    while window_size < REPEAT_WINDOW:
        step = min(window_size, REPEAT_WINDOW - window_size)
        window_size += step
        rows = with_columns_evaluated_once(
            rows, later=F.slice(windows_column, step + 1, F.size(windows_column))
        )
        window_hashes = F.zip_with(
            windows_column, "later", lambda left, right: F.xxhash64(left, right)
        )
        windows_column = f"windows_of_{window_size}"
        rows = with_columns_evaluated_once(
            rows, **{windows_column: window_hashes}
        ).drop("later")

    # Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    indexed_windows = F.arrays_zip(
        F.col(windows_column).alias("window"),
        F.sequence(F.lit(1), F.size(windows_column)).alias("start"),
    )
    has_duplicates = F.size(F.array_distinct(windows_column)) < F.size(windows_column)
    rows = with_columns_evaluated_once(
        rows,
        ranked=F.when(has_duplicates, F.sort_array(indexed_windows)).otherwise(
            F.array()
        ),
    )
    rows = with_columns_evaluated_once(rows, in_order=F.col("ranked.window"))

    def is_duplicate(_: Column, index: Column) -> Column:
        return F.get("in_order", index).isin(
            F.get("in_order", index - 1), F.get("in_order", index + 1)
        )

    return with_columns_evaluated_once(
        rows, repeat_starts=F.sort_array(F.filter("ranked.start", is_duplicate))
    )
