"""Extract the visible text of an HTML page as one line per block, with markup metadata."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|xmp"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark"
    " nobr q rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_CONTAINER_TAGS = set("article div main section td".split())
_TAGS_CLOSED_BY_SIBLING = set("dd dt li option td th tr".split())

# Tokens in a class, id or ARIA role that mark boilerplate, and full names that mark the article.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar social"
    " sponsor sponsored subscribe widget".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"main|article|(article|entry|main|post|story)[-_]?(body|content|text)"
)
_STATE_NAME_PATTERN = re.compile(r"(.*[-_])?(has|no|with|tag|category)[-_]")

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)\b[^>]*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Box:
    """A container element and its offsets in the HTML. Similar containers share a ``kind``."""

    parent: "Box | None" = None
    kind: str = ""
    is_article: bool = False
    start: int = 0
    end: float = math.inf


class Line(NamedTuple):
    """A block's text, its position in the HTML, and flags derived from the markup."""

    text: str
    start: int
    box: Box
    in_article: bool
    is_headline: bool
    is_links: bool


class _Element(NamedTuple):
    """An open element and the context flags that apply to the text inside it."""

    box: Box
    tag: str = ""
    in_furniture: bool = False
    in_form: bool = False
    in_article: bool = False
    in_headline: bool = False
    in_link: bool = False


class _OpenElements:
    """A stack of open elements that tolerates unclosed tags and unmatched end tags."""

    def __init__(self) -> None:
        self.stack = [_Element(Box())]
        self.depth_of: Counter[str] = Counter()
        self.position = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS and tag != "br":
            self.close("p")
        if tag in _TAGS_CLOSED_BY_SIBLING and self.stack[-1].tag == tag or tag == "a":
            self.close(tag)
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self.stack.append(
                _build_element(tag, attributes, self.stack[-1], self.position)
            )
            self.depth_of[tag] += 1

    def close(self, tag: str) -> None:
        depth = self.depth_of[tag]
        while depth and self.depth_of[tag] == depth:
            closed = self.stack.pop()
            self.depth_of[closed.tag] -= 1
            if closed.box is not self.stack[-1].box:
                closed.box.end = self.position


def extract_page_lines(html: str | None) -> list[Line]:
    """Return candidate article lines, with character references decoded and whitespace collapsed.

    Content marked up as boilerplate is dropped. If the markup identifies an article, everything
    outside it is dropped too; otherwise, lines that consist mostly of links are dropped.
    """
    lines = _extract_visible_lines(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html or ""))
    return [line for line in lines if line.in_article] or [
        line for line in lines if not line.is_links
    ]


def select_main_container_lines(lines: list[Line]) -> list[Line]:
    """Return the lines in the smallest container that encloses the headline and the body.

    The body is the container with the most text plus all containers of the same kind. Without a
    headline, that largest container must hold two thirds of the text, or all lines are returned.
    """
    text_lengths: Counter[Box] = Counter()
    for line in lines:
        text_lengths[line.box] += (
            0 if line.is_headline or line.is_links else len(line.text)
        )
    if len(text_lengths) < 2:
        return lines
    ((box, max_length),) = text_lengths.most_common(1)
    headline = [line for line in lines if line.is_headline][:1]
    body = [
        line for line in lines if line.box is box or line.box.kind == box.kind != ""
    ]
    if not headline and (len(body) < 2 or 3 * max_length < 2 * text_lengths.total()):
        return lines
    first, *_, last = sorted(line.start for line in headline + body)
    while not box.start <= first <= last < box.end:
        box = box.parent
    return [line for line in lines if box.start <= line.start < box.end]


def _extract_visible_lines(html: str) -> list[Line]:
    blocks: dict[int, list[tuple[str, _Element]]] = {}
    elements, block_start = _OpenElements(), 0
    for markup in _MARKUP_PATTERN.finditer(f"{html}<br>"):
        fragment = html[elements.position : markup.start()]
        parent = elements.stack[-1]
        if fragment and not (parent.in_furniture or parent.in_form):
            blocks.setdefault(block_start, []).append((unescape(fragment), parent))
        elements.position = markup.end()
        if tag := (markup["tag"] or "").lower():
            if tag not in _INLINE_TAGS:
                block_start = elements.position
            if markup["end"]:
                elements.close(tag)
            else:
                elements.open(tag, markup["attributes"])
    return [
        line
        for start, block in blocks.items()
        if (line := _build_line(start, block)).text
    ]


def _build_line(start: int, block: list[tuple[str, _Element]]) -> Line:
    text = " ".join("".join(fragment for fragment, _ in block).split())
    first = block[0][1]
    link_chars = sum(
        len(fragment.strip()) for fragment, element in block if element.in_link
    )
    in_article = any(element.in_article for _, element in block)
    return Line(
        text,
        start,
        first.box,
        in_article,
        first.in_headline,
        2 * link_chars > len(text),
    )


def _build_element(
    tag: str, attributes: str, parent: _Element, position: int
) -> _Element:
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    if tag in ("html", "body", "main"):
        names = []
    non_state_names = (name for name in names if not _STATE_NAME_PATTERN.match(name))
    tokens = {token for name in non_state_names for token in re.split("[-_]", name)}
    is_article = tag in ("article", "main") or any(
        map(_ARTICLE_NAME_PATTERN.fullmatch, names)
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not tokens.isdisjoint(_BOILERPLATE_NAMES)
        or ("header" in (tag, *names) and not parent.in_article)
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    box = parent.box
    if tag in _CONTAINER_TAGS and not box.is_article:
        kind = attrs.get("class", tag if tag == "section" else "")
        box = Box(box, kind, tag == "article", position)
    # Some sites wrap the whole page in a form, or in an element that is named after its sidebar.
    return _Element(
        box,
        tag,
        is_boilerplate or (parent.in_furniture and tag != "main"),
        tag == "form" or (parent.in_form and not is_article),
        parent.in_article or is_article,
        parent.in_headline or tag == "h1",
        parent.in_link or "href" in attrs,
    )
