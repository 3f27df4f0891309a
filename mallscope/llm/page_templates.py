"""Infer each host's page template from token equivalence classes.

Follows Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). A token's occurrence vector
holds its count in each page of its host. Tokens with the same vector form an equivalence class. A large, frequent
class is unlikely to arise by chance, so its tokens are assumed to come from the same part of the template. A class
is valid if its tokens always appear in the same order and it nests properly with the other classes. Elements whose
text varies between pages are the template's slots.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Set
from types import MappingProxyType
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.llm.frames import settle
from mallscope.operators.joins import LookupTable

TEMPLATE_COLUMNS = [
    "token",
    "class",
    "parent_class",
    "is_text",
    "repeats",
    "slot_chars",
    "named",
    "rotating",
]
# A slot is considered rotating if its distinct texts appear on at least this many pages on average.
ROTATION_PAGES = 3


class Template(NamedTuple):
    """A host's page template, represented as sets of tokens.

    ``fixed`` holds the fixed text tokens, and ``slots`` maps each slot to its mean prose character count. ``records``
    holds the tokens of classes that repeat within a page and contain fixed text, such as comments that each end in
    "Reply", and of the classes nested in them. ``main_slot`` is the non-rotating slot with the most prose, preferring
    slots whose class or id does not mark them as boilerplate.
    """

    fixed: Set[int] = frozenset()
    slots: Mapping[int, float] = MappingProxyType({})
    rotating: Set[int] = frozenset()
    records: Set[int] = frozenset()
    main_slot: int | None = None

    @classmethod
    def parse(cls, template_json: str | None) -> Template:
        """Parse a template from a JSON array of one host's rows, with null fields omitted."""
        rows = json.loads(template_json or "[]")
        members = [row for row in rows if "class" in row]
        slots = [row for row in rows if "slot_chars" in row]
        record_classes, frontier = set(), {
            row["class"] for row in members if row["is_text"] and row["repeats"]
        }
        while not frontier <= record_classes:
            record_classes |= frontier
            frontier = {
                row["class"] for row in members if row.get("parent_class") in frontier
            }
        content_slots = [
            row for row in slots if row["slot_chars"] and not row["rotating"]
        ]
        return cls(
            {row["token"] for row in members if row["is_text"]},
            {
                row["token"]: 0.0 if row["rotating"] else row["slot_chars"]
                for row in slots
            },
            {row["token"] for row in slots if row["rotating"]},
            {row["token"] for row in members if row["class"] in record_classes},
            max(
                (
                    (not row["named"], row["slot_chars"], row["token"])
                    for row in content_slots
                ),
                default=[None],
            )[-1],
        )


def infer_templates(
    pages: DataFrame, min_pages: int, min_share: float, min_confident_pages: int
) -> DataFrame:
    """Return ``host`` and ``TEMPLATE_COLUMNS`` for each token in a valid class and for each slot.

    Class token rows have ``class``, ``parent_class``, ``is_text`` and ``repeats`` (repeats within a page). Slot rows
    have the mean ``slot_chars``, ``named`` (marked as boilerplate by a class or id) and ``rotating``.

    ``pages`` must have one row per distinct ``host`` and ``page``, with its ``tokens`` in document order. Each entry
    has a ``token`` and, for text, the parent ``element`` token, prose ``chars`` and ``named``. A class or slot must
    appear on at least ``min_pages`` pages and ``min_share`` of its host's pages. This bounds a template at
    1 / ``min_share`` times the host's mean tokens per page, regardless of the page count.
    """
    tokens_df = settle(_aggregate_token_stats(pages))
    page_counts_df = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent_df = tokens_df.filter(F.col("support") >= min_pages).join(
        page_counts_df, "host"
    )
    frequent_df = frequent_df.filter(
        F.col("support") >= min_share * F.col("host_pages")
    )

    members_df = settle(
        _find_class_members(tokens_df, frequent_df, min_pages, min_confident_pages)
    )
    host_members_df = members_df.groupBy("host").agg(
        F.collect_list(F.struct("token", "class", "support")).alias("members")
    )
    sequences_df = LookupTable(host_members_df, ["host"], salted=False).join(
        pages.selectExpr("host", "tokens.token AS sequence")
    )
    nesting_df = sequences_df.select(
        "host", "sequence", "members.token", "members.class", "members.support"
    )
    nesting_df = nesting_df.mapInArrow(
        _nest_pages, "host string, class long, order long, parent_class long"
    )
    validity_df = nesting_df.groupBy("host", "class").agg(
        (
            F.every(F.col("order").isNotNull()) & (F.min("order") == F.max("order"))
        ).alias("valid"),
        F.min("parent_class").alias("parent_class"),
    )
    valid_members_df = settle(
        members_df.join(validity_df.filter("valid"), ["host", "class"])
    )
    templates_df = valid_members_df.unionByName(
        _find_slots(tokens_df, frequent_df, valid_members_df), allowMissingColumns=True
    )
    return templates_df.select("host", *TEMPLATE_COLUMNS)


def _aggregate_token_stats(pages: DataFrame) -> DataFrame:
    """Compute the equivalence ``class``, ``support`` (page count) and totals for each host and token."""
    group_keys = ["host", "token", "element"]
    agg_exprs = [F.sum("chars").alias("chars"), F.min("named").alias("named")]
    per_page = pages.select("host", "page", F.inline("tokens")).groupBy(
        *group_keys, "page"
    )
    per_page = per_page.agg(F.count("*").alias("times"), *agg_exprs)
    # Use an order-independent hash of the occurrence vector so that no task needs all of a host's pages.
    vector_hash = F.bit_xor(F.xxhash64("page", "times")).alias("class")
    repeats = (F.max("times") > 1).alias("repeats")
    return per_page.groupBy(*group_keys).agg(
        vector_hash, F.count("*").alias("support"), repeats, *agg_exprs
    )


def _find_class_members(
    tokens_df: DataFrame,
    frequent_df: DataFrame,
    min_pages: int,
    min_confident_pages: int,
) -> DataFrame:
    """Return the tokens that belong to large, frequent equivalence classes."""
    is_text = F.col("element").isNotNull()
    # Exclude text-only classes, which are passages quoted by several articles.
    classes_df = frequent_df.groupBy("host", "class", "support", "repeats").agg(
        F.every(is_text).alias("only_text"),
        F.collect_list(F.struct("token", "element")).alias("members"),
    )
    members_df = classes_df.filter(
        ~F.col("only_text") & (F.size("members") > 1)
    ).select("*", F.inline("members"))
    # At low support, text in an element that also holds variable text can share an occurrence vector by chance.
    elements_df = tokens_df.groupBy("host", "element").agg(
        (F.min("support") >= min_pages).alias("unchanging")
    )
    members_df = members_df.join(elements_df, ["host", "element"], "left")
    members_df = members_df.filter(
        ~is_text | F.col("unchanging") | (F.col("support") >= min_confident_pages)
    )
    return members_df.select(
        "host", "class", "support", "repeats", "token", is_text.alias("is_text")
    )


def _find_slots(
    tokens_df: DataFrame, frequent_df: DataFrame, valid_members_df: DataFrame
) -> DataFrame:
    """Return the frequent elements containing text that is not in any valid class."""
    variable_text_df = tokens_df.filter("element IS NOT NULL").join(
        valid_members_df, ["host", "token"], "left_anti"
    )
    slots_df = variable_text_df.groupBy("host", F.col("element").alias("token")).agg(
        F.sum("chars").alias("chars"),
        F.min("named").alias("named"),
        (F.avg("support") >= ROTATION_PAGES).alias("rotating"),
    )
    slots_df = slots_df.join(
        frequent_df.select("host", "token", "support"), ["host", "token"]
    )
    return slots_df.withColumn("slot_chars", F.col("chars") / F.col("support"))


def nest_classes(
    sequence: list[int],
    class_by_token: dict[int, int],
    support_by_class: dict[int, int],
) -> dict[int, tuple]:
    """Map each class in a page to its token order hash and parent class.

    The hash is None if the class has an inconsistent token order or partially overlaps a class with higher support.
    """
    tokens = [token for token in sequence if token in class_by_token]
    tokens_by_class = defaultdict(list)
    for token in tokens:
        tokens_by_class[class_by_token[token]].append(token)
    orders = {
        class_id: list(dict.fromkeys(seq)) for class_id, seq in tokens_by_class.items()
    }
    invalid_classes = {
        class_id
        for class_id, seq in tokens_by_class.items()
        if seq != orders[class_id] * (len(seq) // len(orders[class_id]))
    }

    parents, stack = {}, []
    for token in tokens:
        class_id = class_by_token[token]
        if token == orders[class_id][0] and class_id not in invalid_classes:
            parents.setdefault(class_id, stack[-1] if stack else None)
            stack.append(class_id)
        while class_id not in invalid_classes and stack[-1] != class_id:
            rejected_class = min(stack[-1], class_id, key=support_by_class.get)
            invalid_classes.add(rejected_class)
            stack.remove(rejected_class)
        if token == orders[class_id][-1] and class_id not in invalid_classes:
            stack.pop()
    return {
        class_id: (
            None if class_id in invalid_classes else hash(tuple(order)),
            parents.get(class_id),
        )
        for class_id, order in orders.items()
    }


def _nest_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "host": pa.string(),
            "class": pa.int64(),
            "order": pa.int64(),
            "parent_class": pa.int64(),
        }
    )
    for batch in batches:
        distinct_rows = set()
        for host, *arrays in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            sequence, tokens, classes, support = (values.tolist() for values in arrays)
            nesting = nest_classes(
                sequence, dict(zip(tokens, classes)), dict(zip(classes, support))
            )
            distinct_rows.update(
                (host, class_id, *order_and_parent)
                for class_id, order_and_parent in nesting.items()
            )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in distinct_rows], schema
        )
