"""Tests for article text extraction. All sites are synthetic test data."""

from collections import Counter, defaultdict

import pytest

from mallscope.llm.main_text import (
    extract_article_blocks,
    extract_main_text,
    infer_host_templates,
)
from mallscope.llm.markup import parse_page
from mallscope.llm.page_templates import Template, nest_classes
from mallscope.operators import joins
from tests.llm.corpus import collect_sorted, generate_text
from tests.support import make_df, values

PAGES_SCHEMA = "page_id long, url string, html string"


def generate_text_blocks(page_id):
    return [
        generate_text(page_id * 100 + block, 5 if block == 0 else 40)
        for block in range(2 + page_id % 4)
    ]


def make_non_semantic_page(page_id):
    """Build a page with no semantic markup, so boilerplate is only detectable by comparing the site's pages."""
    title, *paragraphs = generate_text_blocks(page_id)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    promo = (
        '<div class="x5"><div>Back issues</div><div>are for sale</div></div>'
        if page_id % 2
        else ""
    )
    return (
        f'<div class="x1">{generate_text(1, 150)}</div><div class="x2" id="n{page_id}"><h1>{title}</h1>{promo}'
        f'<div class="x3">{body}<p>Thank you for reading.</p></div><div class="x4">Print this page</div></div>'
        f'<div class="x6">{generate_text(900 + page_id, 12)}</div><div class="x7">{generate_text(2, 30)}</div>'
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", []),
        ("just  text", ["just text"]),
        (
            "<p>a &amp;lt; b&#33;&nbsp; c\n<b>d</b>e<br>f<p>1 < 2 &copy;",
            ["a &lt; b! c de f", "1 < 2 ©"],
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script><!-- <p>z --><P title="a>b">text</P><style>p{}',
            ["text"],
        ),
        (
            "<ul><li>a<li>b</ul></div><table><tr><td>c<td>d<tr><td>e</table>f<hr>g",
            list("abcdefg"),
        ),
        (
            "<header><h1>Site</h1></header><nav>menu</nav><div id='cookieBar'>cookies</div><main><article>"
            "<header><h1><a href=/>Title</a></h1><p>by someone</p></header><p>one <a href=/x>link</a></p>"
            "<div class='ad'><div>buy</div>now</div><p><a href=/y>only link</a></p><form>mail</form><p hidden>no</p>"
            "<section class='comments'><article>first!</article></section></article><aside>side</aside></main>"
            "<footer>end</footer>",
            ["Title", "one link", "only link"],
        ),
        (
            "<form><div class='with-sidebar'><h1>Title</h1><p>text</p><p class=promo>x</div></form>",
            ["Title", "text"],
        ),
        ("<div><a href=/a>one</a> <a href=/b>two</a></div><p>text</p>", ["text"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(9),
)
def test_extracts_article_blocks_without_template(html, expected):
    assert extract_article_blocks(parse_page(html), Template()) == expected


def test_nests_classes_and_rejects_crossing_or_out_of_order_classes():
    classes = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20, 6: 30, 7: 30, 8: 40, 9: 40}
    nested = nest_classes(
        [1, 4, 5, 4, 5, 6, 2, 7, 8, 9, 9, 8, 3], classes, {10: 9, 20: 8, 30: 5, 40: 5}
    )
    assert {
        class_id: parent
        for class_id, (order, parent) in nested.items()
        if order is not None
    } == {10: None, 20: 10}


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_template_detects_boilerplate_without_semantic_markup(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    urls = ["https://Site.example/a", "http://user@site.example:80/b?c"]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, urls[page_id % 2], make_non_semantic_page(page_id))
            for page_id in range(12)
        ],
    )
    templates_df = infer_host_templates(pages_df)
    rows = collect_sorted(extract_main_text(pages_df, templates_df), "page_id")
    assert [row.text for row in rows] == [
        "\n\n".join(generate_text_blocks(page_id)) for page_id in range(12)
    ]
    assert [row.n_template_blocks for row in rows] == [4, 6] * 6 and all(
        row.n_chars == len(row.text) for row in rows
    )
    classes_df = templates_df.filter("class IS NOT NULL").select(
        "parent_class", "class"
    )
    (_, outer), (parent, _) = values(classes_df.distinct(), "parent_class", "class")
    assert parent == outer


def test_keeps_title_shared_by_all_articles():
    nodes = parse_page(
        "<h1>Site</h1><article><h1>Daily notes</h1><p>fixed</p></article>"
    )
    assert extract_article_blocks(nodes, Template({node.token for node in nodes})) == [
        "Daily notes"
    ]


def test_duplicate_or_quoted_article_text_is_not_treated_as_boilerplate(spark):
    texts = [generate_text_blocks(1)] * 10 + [
        [*generate_text_blocks(i), "A line", "that many quote"] for i in range(4)
    ]
    hosts = ["//copies.example"] * 10 + ["//small.example"] * 4
    texts += [
        [*generate_text_blocks(i), *["A line", "that many quote"] * (i % 3 > 0)]
        for i in range(30)
    ]
    hosts += ["//large.example"] * 30 + [None, "no host", "//long.example"]
    texts += [
        generate_text_blocks(2),
        generate_text_blocks(3),
        [generate_text(block, 50) for block in range(5000)],
    ]
    html = [
        f"<nav>{i}</nav><article><p>{'<p>'.join(text)}</article>"
        for i, text in enumerate(texts)
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [*zip(range(99), hosts, html), (99, "//large.example", None)],
    )
    rows = collect_sorted(extract_main_text(pages_df), "page_id")
    assert [row.text for row in rows] == ["\n\n".join(text) for text in [*texts, []]]


def wrap_in_boilerplate(content):
    return f'<div class="a1">{generate_text(1, 9)}</div>{content}<p class="a2">{generate_text(2, 9)}</p>'


# Maps each host to a layout or a (layout, expected article) pair. The article defaults to the four numbered blocks.
SITE_TEMPLATES = {
    "lead": "<main><div class=lead><h1>{0}</h1><p>{1}</p></div><div class=body><p>{2}</p><p>{3}</p></div></main>",
    "plain": "<div class=lead><h1>{0}</h1><p>{1}</p></div><div>{2}</div><div>Read on</div><div class=b><p>{3}</div>",
    "state": "<article><h1>{0}</h1><div class='entry-content has-comments'><p>{1}<p>{2}<p>{3}</div></article>",
    "subject": "<article class='post tag-social'><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>",
    "named": "<h1>{0}</h1><div class=widget><p>{1}<p>{2}<p>{3}</div><div class=ad>{other}</div>",
    "blog": "<div class=post><div class=post-header><h1>{0}</h1></div><div class=entry><p>{1}<p>{2}<p>{3}</div></div>",
    "talk": "<h1>{0}</h1><p>{1}<p>{2}<p>{3}<div class=comments>"
    + "<p>{other}" * 40
    + "</div>",
    "records": "<div><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><div class=q1>{replies}</div><p class=q4>{notice}",
    "paper": (
        "<article><h1>{0}</h1><p>{1}<section id=related-work><h2>Related work</h2><p>{2}</section>"
        "<div class=ad-leaderboard>{other}</div><p>{3}</article>",
        "{0}|{1}|Related work|{2}|{3}",
    ),
}


def generate_site_pages():
    """Yield (host, HTML, expected article) for twelve pages per site."""
    for host, site in SITE_TEMPLATES.items():
        layout, article = (site, "{0}|{1}|{2}|{3}") if isinstance(site, str) else site
        for page_index in range(12):
            blocks = [
                generate_text(1000 + 10 * page_index + block, n_words)
                for block, n_words in enumerate([5, 90, 8, 12, 14])
            ]
            replies = (
                generate_text(5000 + 10 * page_index + reply, 70)
                for reply in range(1 + page_index % 3)
            )
            replies_html = "".join(
                f"<div class=q2><p>{reply}</p><div class=q3>Answer</div></div>"
                for reply in replies
            )
            html = wrap_in_boilerplate(
                layout.format(
                    *blocks,
                    other=blocks[4],
                    replies=replies_html,
                    notice=generate_text(page_index % 3, 20),
                )
            )
            yield host, html, article.format(*blocks).replace("|", "\n\n")


def brute_force_classes(pages):
    """Group tokens by explicit occurrence vector and return the frequent multi-token classes that contain markup."""
    nodes = [parse_page(html) for html in pages]
    counts = [Counter(node.token for node in page) for page in nodes]
    classes = defaultdict(set)
    for node in sum(nodes, []):
        classes[tuple(page[node.token] for page in counts)].add(
            (node.token, bool(node.text))
        )
    frequent = (
        members
        for vector, members in classes.items()
        if sum(map(bool, vector)) >= 3 and len(members) > 1
    )
    return sorted(
        sorted(members)
        for members in frequent
        if not all(is_text for _, is_text in members)
    )


def test_extracts_common_layouts_and_requires_templates_for_non_semantic_layouts(spark):
    hosts, html, articles = zip(*generate_site_pages())
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"//{host}", page)
            for page_id, (host, page) in enumerate(zip(hosts, html))
        ],
    )
    templates_df = infer_host_templates(pages_df)
    assert (
        tuple(
            row.text
            for row in collect_sorted(
                extract_main_text(pages_df, templates_df), "page_id"
            )
        )
        == articles
    )
    rows_without_templates = collect_sorted(
        extract_main_text(pages_df, templates_df.limit(0)), "page_id"
    )
    mismatches = Counter(
        host
        for host, row, article in zip(hosts, rows_without_templates, articles)
        if row.text != article
    )
    assert mismatches == dict.fromkeys(
        ["plain", "named", "blog", "talk", "records"], 12
    )

    inferred_classes = defaultdict(lambda: defaultdict(list))
    for host, class_id, *member in values(
        templates_df.filter("class IS NOT NULL"), "host", "class", "token", "is_text"
    ):
        inferred_classes[host][class_id].append(tuple(member))
    for site in SITE_TEMPLATES:
        site_pages = [page for host, page in zip(hosts, html) if host == site]
        assert sorted(inferred_classes[site].values()) == brute_force_classes(
            site_pages
        )
