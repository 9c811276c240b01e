"""Parse a web page into text blocks and the hashes of the DOM subtrees that contain them.

Boilerplate that can be identified from the markup alone is removed here. Boilerplate that is only recognisable
because it repeats across a site is handled by ``site_templates.detect_site_templates``.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
# Maps a start tag to (open elements it implicitly closes, containers that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}
# Elements and ARIA roles whose text is never part of an article.
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
_NON_CONTENT_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Boilerplate keywords in a class or id. Short keywords must match a whole word; longer ones also match as substrings.
_BOILERPLATE_PATTERN = re.compile(
    r"\b(?:ads?|aside|gdpr|modal|nav|notices?|promo|related|replies|reply|share|side|social|widget)\b|advert"
    r"|banner|breadcrumb|comment(?!ary)|consent|cookie|disqus|footer|masthead|menu|navbar|navigation|newsletter"
    r"|pagination|popup|sidebar|sponsor|subscribe\b|topbar|adsbygoogle"
)
# Class or id keywords that mark an element, such as a header, as part of the article.
_ARTICLE_PATTERN = re.compile(r"\b(?:article|entry|post|story)\b")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
# Maximum open elements searched for an inline or implied end tag, so unmatched tags cannot cause quadratic time.
_MAX_END_TAG_SEARCH_DEPTH = 64
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Subtree(NamedTuple):
    """An element or standalone text block spanning the page's blocks ``first`` to ``last``, inclusive."""

    hash: int
    first: int
    last: int


class ParsedPage(NamedTuple):
    """A page's text blocks and subtrees. ``is_marked`` is true if the markup labels the blocks as an article."""

    blocks: list[str]
    subtrees: list[Subtree]
    is_marked: bool


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    is_dropped: bool = False
    is_suspect: bool = False
    has_headline: bool = False
    has_article: bool = False
    in_link: bool = False
    characters: int = 0
    path: int = 0
    article: "_Element | None" = None
    main: "_Element | None" = None
    parts: list[Subtree] = field(default_factory=list)


class _TextRun(NamedTuple):
    block: int
    element: _Element
    text: str


def parse_page(html: str) -> ParsedPage:
    """Split ``html`` into candidate main-text blocks, tolerating malformed or deeply nested markup."""
    tree = _DomTree()
    # The trailing tag flushes buffered text. Calling close() instead would retry every unclosed tag in quadratic time.
    tree.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html) + "<br>")
    _drop_boilerplate(tree.elements)
    runs = [run for run in tree.runs if not run.element.is_dropped]
    article_runs = _select_article_runs(runs)
    blocks = []
    for text, element in _iter_blocks(
        article_runs or _select_headline_runs(_select_main_runs(runs), tree.elements),
        keep_links=bool(article_runs),
    ):
        element.parts.append(
            Subtree(_hash(text, element.path), len(blocks), len(blocks))
        )
        blocks.append(text)
    return ParsedPage(blocks, _hash_subtrees(tree.elements), bool(article_runs))


class _DomTree(HTMLParser):
    """HTML parser that collects a page's elements and text runs in document order."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("", None)]
        self.runs: list[_TextRun] = []
        self._open = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._block += 1
            if tag != "br":
                self._close("p")
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        if tag not in _VOID_TAGS:
            self._open = _create_child(
                self._open, tag, {name: value or "" for name, value in attrs}
            )
            self._open_tags[tag] += 1
            self.elements.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block += 1
        if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS:
            self._close(tag)
        else:
            self._close_implied({tag}, _BLOCK_TAGS)

    def handle_data(self, data: str) -> None:
        if not self._open.is_dropped:
            self.runs.append(_TextRun(self._block, self._open, data))
            self._open.characters += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def _close(self, tag: str) -> None:
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def _close_implied(self, tags: set[str], containers: set[str]) -> None:
        element = self._open if any(self._open_tags[tag] for tag in tags) else None
        for _ in range(_MAX_END_TAG_SEARCH_DEPTH):
            if element is None or element.tag in containers:
                return
            if element.tag in tags:
                self._close(element.tag)
                return
            element = element.parent


def _create_child(parent: _Element, tag: str, attributes: dict[str, str]) -> _Element:
    in_link = tag != "h1" and (parent.in_link or (tag == "a" and parent.tag != "h1"))
    child = _Element(
        tag, parent, parent.is_dropped or tag in _NON_CONTENT_TAGS, in_link=in_link
    )
    role = attributes.get("role", "").lower()
    name_tokens = ""
    if attributes:
        name_tokens = " ".join(
            _NAME_TOKEN_PATTERN.findall(
                f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
        ).lower()
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        child.is_dropped |= bool(is_hidden) or role in _NON_CONTENT_ROLES
    is_article = (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    is_main = tag == "main" or role == "main"
    is_page_header = "header" in f"{tag} {name_tokens}" and not (
        parent.article or parent.main or _ARTICLE_PATTERN.search(name_tokens)
    )
    has_boilerplate_name = tag not in ("html", "body") and (
        is_page_header or bool(_BOILERPLATE_PATTERN.search(name_tokens))
    )
    child.is_suspect = has_boilerplate_name or tag == "form"
    child.has_headline, child.has_article = tag == "h1", is_article or is_main
    child.article = parent.article or (child if is_article else None)
    child.main = parent.main or (child if is_main else None)
    child.path = _hash(tag, parent.path) if tag in _BLOCK_TAGS else parent.path
    return child


def _drop_boilerplate(elements: list[_Element]) -> None:
    """Mark likely boilerplate as dropped, except for page-level wrappers such as ``<div class="with-sidebar">``."""
    for element in reversed(elements[1:]):
        if not element.is_dropped:
            element.parent.characters += element.characters
            element.parent.has_headline |= element.has_headline
            element.parent.has_article |= element.has_article
    total_chars = elements[0].characters
    for element in elements[1:]:
        contains_article = element.has_headline and (
            element.has_article or 2 * element.characters > total_chars
        )
        is_wrapper = contains_article or (
            element.has_article and element.characters == total_chars
        )
        element.is_dropped |= element.parent.is_dropped or (
            element.is_suspect and not is_wrapper
        )


def _select_article_runs(runs: list[_TextRun]) -> list[_TextRun]:
    """Return the runs in articles with a headline, falling back to all articles. Empty if no article has text."""
    articles = {
        run.element.article
        for run in runs
        if run.element.article and not run.text.isspace()
    }
    selected_articles = {
        article for article in articles if article.has_headline
    } or articles
    return [run for run in runs if run.element.article in selected_articles]


def _select_main_runs(runs: list[_TextRun]) -> list[_TextRun]:
    main_runs = [run for run in runs if run.element.main]
    return main_runs if any(not run.text.isspace() for run in main_runs) else runs


def _select_headline_runs(
    runs: list[_TextRun], elements: list[_Element]
) -> list[_TextRun]:
    """Return the runs in the innermost element with a headline and most of the body text, falling back to all runs."""
    char_counts: Counter[_Element] = Counter()
    for run in runs:
        char_counts[run.element] += 0 if run.element.in_link else len(run.text.strip())
    for element in reversed(elements[1:]):
        char_counts[element.parent] += (
            0 if element.tag == "h1" else char_counts[element]
        )
    threshold = char_counts[elements[0]] / 2
    candidates = [
        node
        for node in elements
        if node.has_headline and node.tag != "h1" and char_counts[node] > threshold
    ]
    selected_elements = set(candidates[-1:] or elements[:1])
    for element in elements:
        if element.parent in selected_elements:
            selected_elements.add(element)
    return [run for run in runs if run.element in selected_elements]


def _iter_blocks(
    runs: list[_TextRun], keep_links: bool
) -> Iterator[tuple[str, _Element]]:
    """Yield each block's text and element. Link-only blocks are skipped as navigation unless ``keep_links`` is set."""
    for _, group in groupby(runs, key=lambda run: run.block):
        block_runs = list(group)
        text = " ".join("".join(run.text for run in block_runs).split())
        if text and (
            keep_links
            or any(
                any(map(str.isalnum, run.text))
                for run in block_runs
                if not run.element.in_link
            )
        ):
            yield text, block_runs[0].element


def _hash_subtrees(elements: list[_Element]) -> list[Subtree]:
    """Hash subtrees bottom-up, combining each element's tag path with the hashes of its children."""
    subtrees = [part for element in elements for part in element.parts]
    for element in reversed(elements[1:]):
        parts = sorted(element.parts, key=lambda part: part.first)
        if len(parts) > 1:
            child_hashes = " ".join(str(part.hash) for part in parts)
            parts = [
                Subtree(
                    _hash(child_hashes, element.path), parts[0].first, parts[-1].last
                )
            ]
            subtrees += parts
        element.parent.parts += parts
    return subtrees


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
