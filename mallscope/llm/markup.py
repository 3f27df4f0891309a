"""A lenient HTML parser that keeps only block elements and the text between them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# Paragraph tags hold a single text block; container tags also mark block boundaries.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre caption figcaption summary address".split()
)
CONTAINER_TAGS = frozenset(
    "main article section div center blockquote figure details fieldset hgroup ul ol dl table tr".split()
)
# Tags, ARIA roles and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation menu banner contentinfo complementary search form dialog alert".split()
)
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar footer copyright
    sidebar aside widget related recommended share sharing social notice cookie cookies consent banner popup modal
    newsletter subscribe signup login ad ads advert adverts advertisement sponsor sponsored promo
    comment comments reply replies
    """.split())
# Words that only describe the position or structure of boilerplate, as in "cookie-bar" or "related-posts".
LAYOUT_WORDS = frozenset("""
    top bottom left right primary secondary main inner outer inline sticky mobile desktop small large
    area bar block body box button buttons column container content form group holder icons item items layout link links
    list message module panel placeholder region row section slot text thread title tools unit wrap wrapper zone
    articles news posts products stories
    """.split())
# A class with one of these before its last word describes a state or topic, e.g. "has-comments" or "tag-social".
STATE_WORDS = frozenset(
    "has have is no not with without show allow tag category topic".split()
)
# Prefix for boilerplate reasons based only on a class or id keyword.
NAMED_PREFIX = "named "
# Elements whose content is skipped entirely, and void elements, which have no content.
SKIPPED_TAGS = "script style title textarea select button noscript template iframe svg object canvas video audio".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d{2,}|\d{3,}")
_SKIPPED_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.I) for name in SKIPPED_TAGS
}


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text block if ``tag`` is empty.

    ``token`` hashes the path from the root, including class and id names and, for text blocks, the text itself. The
    same word or tag therefore gets different tokens in different contexts. ``furniture`` is the reason the element is
    classified as boilerplate, if any. ``doubtful`` is set when a boilerplate keyword only modifies another word in
    the class or id, as in "related-work".
    """

    token: int
    tag: str
    parent: Node | None
    furniture: str = ""
    doubtful: bool = False
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into the root, elements and text blocks in document order.

    Missing end tags are inferred and unmatched end tags are ignored.
    """
    builder = _PageBuilder()
    position = 0
    unclosed_tags = set()
    while tag_match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : tag_match.start()])
        position = tag_match.end()
        closing_slash, tag, attributes = tag_match.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag not in _SKIPPED_TAG_END_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/") and tag not in unclosed_tags:
            if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(html, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.nodes


class _PageBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, "body", None)]
        self._open = self.nodes.copy()
        self._open_count: dict[str, int] = {}
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            self._pieces.append(unescape(raw_text))
            if self._in_link:
                self._link_chars += len(" ".join(self._pieces[-1].split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._add(text, "", text=text, link_chars=min(self._link_chars, len(text)))
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in VOID_TAGS and tag not in ("", "html", "body"):
            label, boilerplate_reason, is_ambiguous = _classify_element(tag, attributes)
            if tag in _BLOCK_TAGS:
                self.end_block()
                while self._open[-1].tag == "p" or self._open[
                    -1
                ].tag in IMPLIED_END_TAGS.get(tag, ()):
                    self._pop()
            # Non-block elements only matter as boilerplate between paragraphs, or when nested in such boilerplate.
            if (
                tag in _BLOCK_TAGS
                or self._open_count.get(tag)
                or boilerplate_reason
                and self._open[-1].tag not in PARAGRAPH_TAGS
            ):
                self.end_block()
                self._open.append(
                    self._add(
                        f"<{tag} {label}>",
                        tag,
                        furniture=boilerplate_reason,
                        doubtful=is_ambiguous,
                    )
                )
                self._open_count[tag] = self._open_count.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in CONTAINER_TAGS
        if self._open_count.get(tag):
            self.end_block()
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_count[tag] -= 1
        return tag

    def _add(self, hash_input: str, tag: str, **node_fields: str | int) -> Node:
        parent = self._open[-1]
        self.nodes.append(
            Node(
                xxh3_64_intdigest(hash_input.encode(), parent.token) >> 1,
                tag,
                parent,
                **node_fields,
            )
        )
        return self.nodes[-1]


def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's label, boilerplate reason (``furniture``) and ambiguity flag (``doubtful``).

    The label combines the role, classes and id, excluding state names and serial numbers.
    """
    if tag in BOILERPLATE_TAGS or not attributes:
        return "", tag if tag in BOILERPLATE_TAGS else "", False
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attr_values.get("role", "").lower()
    reasons = [role] * (role in BOILERPLATE_ROLES)
    labels = [role]
    is_ambiguous = False
    if (
        "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "").lower()
    ):
        reasons.append("hidden")
    for name in [
        *attr_values.get("class", "").split(),
        "-".join(_NAME_PART_PATTERN.findall(attr_values.get("id", ""))),
    ]:
        words = [
            word
            for word in map(str.lower, _NAME_PART_PATTERN.findall(name))
            if word not in LAYOUT_WORDS
        ] or [""]
        if STATE_WORDS.isdisjoint(words[:-1]):
            labels.append(_SERIAL_NUMBER_PATTERN.sub("", name))
            reasons += [NAMED_PREFIX + words[-1]] * (words[-1] in BOILERPLATE_WORDS)
            is_ambiguous |= not BOILERPLATE_WORDS.isdisjoint(words[:-1])
    return " ".join(labels), reasons[0] if reasons else "", is_ambiguous
