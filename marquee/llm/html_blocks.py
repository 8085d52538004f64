"""Parse an HTML page into text blocks with features from the surrounding markup. Blocks are classified elsewhere."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories: void (no end tag), skipped (no readable text), inline, and grouping (wraps related paragraphs).
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s
    samp script small span strike strong style sub sup time tt u var wbr""".split()
)
_GROUPING_TAGS = set("blockquote dd dl figure li ol table tbody thead tr ul".split())
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ROOT_TAGS = {"html", "body"}
# Keywords in tags, roles, class names and ids that indicate article content or boilerplate.
_ARTICLE_KEYWORDS = set("article content entry main post story".split())
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog discussion foot footer form gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Word count multipliers for elements that are marked as article content or are near the headline.
_MARKED_WEIGHT, _HEADLINE_WEIGHT = 100, 8


class Block(NamedTuple):
    """A run of text between two block-level tags.

    ``heading`` is the heading level (1 to 6), or 0 for other text. ``furniture`` and ``article`` indicate whether the
    enclosing markup is marked as boilerplate or article content. ``column`` is 2 inside the main content element,
    1 if that element is the whole page, and 0 otherwise.
    """

    text: str
    words: int
    link_density: float
    heading: int
    furniture: bool
    article: bool
    column: int


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    holder: "_Element | None" = None
    name: str = ""
    unread: bool = False
    link: bool = False
    furniture: bool = False
    names_article: bool = False
    article: bool = False
    has_headline: bool = False
    has_article: bool = False
    runs: int = 0
    prose: float = 0.0
    in_column: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [_Element("html")]
        self.elements[0].holder = self.elements[0]
        self.title = ""
        self.runs: list[tuple[_Element, str, float]] = []
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._pending: list[tuple[_Element, str]] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS and not (
            self._open.unread and tag != self._open.holder.tag
        ):
            self.end_run()
            if (
                self._open.holder.tag == "p"
                or self._open.holder.tag == tag
                and tag in ("li", "td", "dd", "dt")
            ):
                self.handle_endtag(self._open.holder.tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open
        attributes = {name: value or "" for name, value in attrs}
        identifiers = (
            ""
            if tag in _ROOT_TAGS
            else " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        keywords = {tag, *map(str.lower, _NAME_WORD_PATTERN.findall(identifiers))}
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self._open = _Element(tag, parent, parent.holder, identifiers)
        self._open.unread, self._open.link = (
            parent.unread or is_hidden,
            parent.link or "href" in attributes,
        )
        self._open.furniture, self._open.names_article = bool(
            keywords & _BOILERPLATE_KEYWORDS
        ), bool(keywords & _ARTICLE_KEYWORDS)
        if tag not in _INLINE_TAGS:
            self._open.holder = self._open
        self.elements.append(self._open)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag != "br" and not self._open.unread:
            self.end_run()
        while self._open_tags[tag]:
            closed_tag, self._open = self._open.tag, self._open.parent
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open.unread:
            self._pending.append((self._open, data))
        elif self._open.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_run(self) -> None:
        """Flush the buffered text as one run, assigned to the element with the longest fragment."""
        fragments, self._pending = self._pending, []
        if text := " ".join("".join(data for _, data in fragments).split()):
            sizes = [(element, len(data.strip())) for element, data in fragments]
            link_density = sum(size for element, size in sizes if element.link) / sum(
                size for _, size in sizes
            )
            self.runs.append(
                (max(sizes, key=lambda item: item[1])[0], text, link_density)
            )


def _find_headlines(parser: _BlockParser) -> list[_Element]:
    """Return the headings that match more than half of the page title, plus all ``h1`` headings."""
    headings = [
        (element.holder, text)
        for element, text, _ in parser.runs
        if element.holder.tag in _HEADING_TAGS
    ]
    title_matches = [
        heading
        for heading, text in headings
        if 2 * len(text) > len(parser.title) and text in parser.title
    ]
    return title_matches + [heading for heading, _ in headings if heading.tag == "h1"]


def _propagate_flags(elements: list[_Element]) -> None:
    """Aggregate content statistics up the tree, then propagate the boilerplate and article flags down.

    A wrapper around the whole article is not flagged as boilerplate because of its class, id or role.
    """
    root = elements[0]
    for element in reversed(elements[1:]):
        element.has_article |= (
            element.tag == "main" or element.tag == "article" and element.has_headline
        )
        element.parent.has_headline |= element.has_headline
        element.parent.has_article |= element.has_article
        element.parent.runs += element.runs
        element.parent.prose += element.prose
    sibling_counts = Counter(
        (element.parent, element.name) for element in elements if element.names_article
    )
    for element in elements[1:]:
        is_wrapper = (
            element.has_article
            or element.has_headline
            and element.prose > root.prose / 2
        )
        is_title = element.parent.article and element.has_headline
        is_boilerplate = element.furniture and not (
            is_title or is_wrapper and element.tag not in ("header", "aside", "nav")
        )
        element.furniture = element.parent.furniture or is_boilerplate
        element.article = element.names_article or element.parent.article
        # Siblings with the same name are sections of an article rather than the whole article.
        element.names_article &= (
            element.tag == "article"
            or sibling_counts[element.parent, element.name] == 1
        )


def _find_container(element: _Element) -> _Element:
    """Return the block-level container of this element's text and its sibling paragraphs."""
    container = element.holder
    while (
        container.parent
        and (container.runs == 1 or container.tag in _GROUPING_TAGS)
        and not container.names_article
    ):
        container = container.parent.holder
    return container


def _contains_headline(element: _Element | None) -> bool:
    return (
        element is not None and element.has_headline and element.tag not in _ROOT_TAGS
    )


def _find_main_content(root: _Element, word_counts: Counter) -> _Element:
    """Return the element with the highest weighted word count, or the enclosing article if it is part of one."""

    def content_score(element: _Element) -> float:
        headline_proximity = _contains_headline(element) + _contains_headline(
            element.parent
        )
        return (
            word_counts[element]
            * _MARKED_WEIGHT**element.article
            * _HEADLINE_WEIGHT**headline_proximity
        )

    def is_article_part(element: _Element) -> bool:
        is_section = element.tag == "section" and _contains_headline(element.parent)
        return (element.article or is_section) and not (
            element.has_headline or element.names_article
        )

    main_content = max(word_counts, key=content_score, default=root)
    while is_article_part(main_content):
        main_content = main_content.parent
    ancestor = main_content
    while ancestor.parent and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor if ancestor.parent else main_content


def parse_page_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments, form controls and hidden elements are skipped. Unclosed and stray tags are tolerated.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_run()
    runs = [
        (element, text, text.count(" ") + 1, link_density)
        for element, text, link_density in parser.runs
    ]
    for element, _, num_words, link_density in runs:
        element.runs += 1
        element.prose += num_words * (1 - link_density)
    for heading in _find_headlines(parser):
        heading.has_headline = True
    _propagate_flags(parser.elements)

    word_counts = Counter()
    for element, _, num_words, link_density in runs:
        if not element.furniture and element.holder.tag not in _HEADING_TAGS:
            word_counts[_find_container(element)] += num_words * (1 - link_density)
    main_content = _find_main_content(parser.elements[0], word_counts)
    for element in parser.elements:
        element.in_column = element is main_content or bool(
            element.parent and element.parent.in_column
        )
    confidence = 1 if main_content.tag in _ROOT_TAGS else 2

    def build_block(element: _Element, *text_fields) -> Block:
        heading_level = (
            int(element.holder.tag[1]) if element.holder.tag in _HEADING_TAGS else 0
        )
        return Block(
            *text_fields,
            heading_level,
            element.furniture,
            element.article,
            confidence * element.in_column,
        )

    return [build_block(*run) for run in runs]
