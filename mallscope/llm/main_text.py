"""Extract the main text of web pages using per-host templates.

A template (see ``page_templates``) separates a page's fixed text from its slots and holds host-level statistics for
each slot. The slot with the most page-specific text is the *main slot*, and the element enclosing it and the headline
is the *article root*. Slots inside the root are kept unless their markup identifies them as boilerplate. Slots outside
it are also kept, unless the template identifies them as repeated records, rotating notices or isolated lines separated
from the article by fixed text. Slots are never filtered by length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mallscope.llm.frames import AliasedInput, settle
from mallscope.llm.markup import BOILERPLATE_WORDS, NAMED_PREFIX, Node, parse_page
from mallscope.llm.page_templates import TEMPLATE_COLUMNS, Template, infer_templates
from mallscope.llm.slabs import Slab, map_slabs, with_slab_columns
from mallscope.operators.joins import LookupTable

HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that give no semantic meaning to the text directly inside them.
GENERIC_CONTAINER_TAGS = frozenset("body div center".split())
_TOKEN_FIELDS = "token: long, element: long, chars: long, named: boolean"
_TOKEN_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "token": pa.int64(),
            "element": pa.int64(),
            "chars": pa.int64(),
            "named": pa.bool_(),
        }
    )
)


def infer_host_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.1,
    min_confident_pages: int = 8,
) -> DataFrame:
    """Return the template tokens and slots for each host, in the schema of ``infer_templates``.

    Pages are deduplicated by content within each host. Text that shares its element with other text, such as a
    closing line in the last paragraph, must appear on at least ``min_confident_pages`` pages to count as template text.
    """
    source = AliasedInput(pages)
    html_df = (
        _with_host(source)
        .filter(F.col("host") != "")
        .select(_html_bytes(source), "host")
    )
    tokenised_df = map_slabs(
        html_df,
        _tokenise,
        f"host string, page long, tokens array<struct<{_TOKEN_FIELDS}>>",
    )
    deduplicated_df = tokenised_df.groupBy("host", "page").agg(
        F.min("tokens").alias("tokens")
    )
    return infer_templates(
        settle(deduplicated_df), min_pages, min_share, min_confident_pages
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's article as ``text``, its length in code points as ``n_chars``, and ``n_template_blocks``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. ``n_template_blocks`` counts the blocks recognised as the host's fixed text. If ``templates`` is
    omitted, it is inferred from ``pages``. If a page's URL is null or has no host, or its host has too few pages,
    extraction uses only the page's own markup. A null or empty page produces an empty string.
    """
    source = AliasedInput(pages)
    templates = infer_host_templates(pages) if templates is None else templates
    template_json = F.to_json(F.collect_list(F.struct(*TEMPLATE_COLUMNS))).alias(
        "template"
    )
    # The template table grows with the host count. If it is too large to broadcast, Spark replicates only the
    # templates of hosts whose partitions it has to split.
    df = LookupTable(
        templates.groupBy("host").agg(template_json), ["host"], salted=False
    ).join(_with_host(source), "left")
    df = with_slab_columns(
        df,
        _extract_articles,
        "text string, n_template_blocks long",
        _html_bytes(source),
        F.col("template"),
    )
    df = df.withColumn("n_chars", F.length("text").cast("long"))
    return source.finish(df, "text", "n_chars", "n_template_blocks")


def extract_article_blocks(nodes: list[Node], template: Template) -> list[str]:
    """Return the text blocks of a page's article in document order."""

    def filter_slot_blocks(blocks: list[Node]) -> list[Node]:
        return [
            block
            for block in blocks
            if block.token not in template.fixed or _is_article_title(block)
        ]

    blocks = _filter_boilerplate_blocks(nodes)
    if not any(map(_count_prose_chars, filter_slot_blocks(blocks))):
        # The main slot is inferred from the whole host, so it overrides a boilerplate keyword in a class or id.
        main_slot_ancestors = _collect_ancestors(
            node for node in nodes if node.token == template.main_slot
        )
        blocks = _filter_boilerplate_blocks(
            nodes,
            [
                node
                for node in main_slot_ancestors
                if node.furniture.startswith(NAMED_PREFIX)
            ],
        )
    if not (slot_blocks := filter_slot_blocks(blocks)):
        return []

    record_nodes = _collect_subtree_nodes(
        nodes, {node for node in nodes if node.token in template.records}
    )
    main_block = _find_main_block(slot_blocks, template, record_nodes)
    article_root = _find_article_root(slot_blocks, main_block)
    article_nodes = _collect_subtree_nodes(
        nodes, {node for node in nodes if node.token == article_root.token}
    )
    ambiguous_nodes = _collect_subtree_nodes(
        nodes,
        {node for node in nodes if node.doubtful}.difference(
            _collect_ancestors([main_block, article_root])
        ),
    )
    contiguous_blocks = _find_contiguous_blocks(blocks, article_nodes, template)

    def is_article_block(block: Node) -> bool:
        element = block.parent
        is_link_dense = (
            block.link_chars > 0.8 * len(block.text) and element.tag not in HEADING_TAGS
        )
        if block in article_nodes:
            return not (
                block in ambiguous_nodes
                and element.tag in GENERIC_CONTAINER_TAGS
                or is_link_dense
                and article_root.tag != "article"
            )
        if (
            article_root.tag in ("article", "main")
            or is_link_dense
            or block in ambiguous_nodes
            or block in record_nodes
        ):
            return False
        return element.token not in template.rotating and (
            block in contiguous_blocks or element.tag not in GENERIC_CONTAINER_TAGS
        )

    selected_blocks = set(filter(is_article_block, slot_blocks))
    # Keep a fixed subheading, such as "Ingredients", if it directly precedes article content.
    selected_blocks.update(
        [
            block
            for block, next_block in pairwise(blocks)
            if next_block in selected_blocks
            and block in article_nodes
            and _is_subheading(block)
        ]
    )
    if not any(block.parent.tag == "h1" for block in selected_blocks):
        selected_blocks.update(
            node
            for node in nodes
            if node.text and _is_page_specific_headline(node, template)
        )
    return [node.text for node in nodes if node in selected_blocks]


def _find_main_block(
    slot_blocks: list[Node], template: Template, record_nodes: set[Node]
) -> Node:
    """Return a block from the slot with the most prose.

    Slots are ranked by their host-level mean where available, so a longer adjacent slot does not outrank a short article.
    """
    chars_by_slot = Counter()
    for block in slot_blocks:
        chars_by_slot[block.parent.token] += _count_prose_chars(block)
    weights = {
        token: template.slots.get(token, chars)
        for token, chars in chars_by_slot.items()
    }
    return max(
        slot_blocks,
        key=lambda block: (
            _count_prose_chars(block) > 0,
            block not in record_nodes,
            weights[block.parent.token],
        ),
    )


def _find_article_root(slot_blocks: list[Node], main_block: Node) -> Node:
    """Return the ``article`` or ``main`` element, or else the lowest common ancestor of the headline and main block."""
    headlines = [block for block in slot_blocks if block.parent.tag == "h1"]
    headline_ancestors = set(_collect_ancestors(headlines))
    prose_ancestors = _collect_ancestors(
        filter(_count_prose_chars, [main_block, *slot_blocks])
    )
    main_ancestors = [
        node
        for node in _collect_ancestors([main_block])
        if node.tag and (node in headline_ancestors or not headlines)
    ]
    common_ancestors = [node for node in prose_ancestors if node in headline_ancestors]
    for tag, candidates in (
        ("article", common_ancestors),
        ("article", main_ancestors),
        ("main", main_ancestors),
    ):
        if matches := [node for node in candidates if node.tag == tag]:
            return matches[0]
    return (
        main_ancestors[0].parent if main_ancestors[0].tag == "p" else main_ancestors[0]
    )


def _find_contiguous_blocks(
    blocks: list[Node], article_nodes: set[Node], template: Template
) -> set[Node]:
    """Return the blocks not separated from a slot in the article root by fixed text."""
    runs: list[list[Node]] = [[]]
    for block in blocks:
        if block.token in template.fixed and not _is_subheading(block):
            runs.append([])
        else:
            runs[-1].append(block)
    return {block for run in runs if not article_nodes.isdisjoint(run) for block in run}


def _filter_boilerplate_blocks(
    nodes: list[Node], exempt_nodes: Iterable[Node] = ()
) -> list[Node]:
    """Return the text blocks outside boilerplate such as menus and adverts, keeping headings in an article's header."""
    # An article wrapper is not boilerplate, even if it is a form or is named "sidebar-layout".
    wrappers = set(_collect_ancestors(node for node in nodes if node.tag == "main"))
    headline_ancestors = _collect_ancestors(node for node in nodes if node.tag == "h1")
    wrappers.update(
        _collect_ancestors(node for node in headline_ancestors if node.tag == "article")
    )
    if not wrappers and any(node.furniture for node in headline_ancestors):
        subtree_chars = Counter()
        for node in reversed(nodes):
            subtree_chars[node.parent] += (
                subtree_chars[node] + len(node.text) - node.link_chars
            )
        wrappers.update(
            node
            for node in headline_ancestors
            if "header" not in node.furniture
            and 2 * subtree_chars[node] > subtree_chars[None]
        )
    wrappers.update(exempt_nodes)

    blocks, region_by_node = [], {nodes[0]: "page"}
    for node in nodes[1:]:
        region = region_by_node[node.parent]
        if node.furniture and node not in wrappers:
            region = (
                "header"
                if region == "article" and "header" in node.furniture
                else "furniture"
            )
        elif region == "page" and node.tag in ("article", "main"):
            region = "article"
        if region == "header" and node.tag in HEADING_TAGS:
            region = "article"
        region_by_node[node] = region
        if node.text and region in ("page", "article"):
            blocks.append(node)
    return blocks


def _is_article_title(block: Node) -> bool:
    """Check whether a block is an ``h1`` in an ``article``. A title shared by a series of articles is not template text."""
    return block.parent.tag == "h1" and any(
        node.tag == "article" for node in _collect_ancestors([block])
    )


def _is_page_specific_headline(block: Node, template: Template) -> bool:
    """Check whether a block is a headline that varies by page, which makes it article content even inside a header."""
    slot = block.parent
    if (
        slot.tag != "h1"
        or block.token in template.fixed
        or slot.token in template.rotating
    ):
        return False
    reasons = (node.furniture for node in _collect_ancestors([slot]) if node.furniture)
    return slot.token in template.slots and all(
        "header" in reason for reason in reasons
    )


def _is_subheading(block: Node) -> bool:
    return (
        block.parent.tag in HEADING_TAGS
        and block.parent.tag != "h1"
        and block.text.lower() not in BOILERPLATE_WORDS
    )


def _count_prose_chars(block: Node) -> int:
    """Count a block's non-link characters, returning 0 for headings."""
    return 0 if block.parent.tag in HEADING_TAGS else len(block.text) - block.link_chars


def _collect_ancestors(nodes: Iterable[Node]) -> list[Node]:
    """Return each node followed by its ancestors, innermost first, without duplicates."""
    ancestors: dict[Node, None] = {}
    for node in nodes:
        while node is not None and node not in ancestors:
            ancestors[node], node = None, node.parent
    return list(ancestors)


def _collect_subtree_nodes(nodes: list[Node], roots: set[Node]) -> set[Node]:
    """Return ``roots`` and all their descendants."""
    subtree_nodes = set(roots)
    for node in nodes if roots else ():
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def _html_bytes(source: AliasedInput) -> Column:
    return F.coalesce(source["html"], F.lit("")).cast("binary")


def _with_host(source: AliasedInput) -> DataFrame:
    return source.rows.withColumn(
        "host", F.lower(F.regexp_extract(source["url"], HOST_PATTERN, 1))
    )


def _parse_pages(slab: Slab) -> list[list[Node]]:
    return [
        parse_page(html.decode("utf-8-sig", errors="replace"))
        for html in slab.to_arrow().to_pylist()
    ]


def _tokenise(slab: Slab, hosts: pa.Array) -> dict:
    page_hashes, sequences = [], []
    for nodes in _parse_pages(slab):
        clean_blocks = dict.fromkeys(_filter_boilerplate_blocks(nodes))
        candidate_blocks = _filter_boilerplate_blocks(
            nodes, [node for node in nodes if node.furniture.startswith(NAMED_PREFIX)]
        )
        content_blocks = (
            clean_blocks
            if any(map(_count_prose_chars, clean_blocks))
            else candidate_blocks
        )
        page_hashes.append(
            xxh3_64_intdigest(np.array([block.token for block in content_blocks])) >> 1
        )
        prose_chars = {block: _count_prose_chars(block) for block in candidate_blocks}
        sequences.append(
            [
                (
                    n.token,
                    n.parent.token if n.text else None,
                    prose_chars.get(n, 0),
                    n not in clean_blocks,
                )
                for n in nodes
            ]
        )
    return {
        "host": hosts,
        "page": pa.array(page_hashes, pa.int64()),
        "tokens": pa.array(sequences, _TOKEN_LIST_TYPE),
    }


def _extract_articles(slab: Slab, packed: pa.Array) -> dict:
    templates = {
        template_json: Template.parse(template_json)
        for template_json in packed.unique().to_pylist()
    }
    texts = []
    fixed_counts = []
    for nodes, template in zip(
        _parse_pages(slab), map(templates.get, packed.to_pylist())
    ):
        texts.append("\n\n".join(extract_article_blocks(nodes, template)))
        fixed_counts.append(sum(node.token in template.fixed for node in nodes))
    return {
        "text": pa.array(texts, pa.string()),
        "n_template_blocks": pa.array(fixed_counts, pa.int64()),
    }
