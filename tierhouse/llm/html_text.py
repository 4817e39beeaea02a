"""Main content extraction from web pages using text-to-tag ratios.

The standard library's parser streams a page as events, which are grouped into lines, one per
block. Prose has a high text-to-tag ratio and navigation a low one. The ratios are smoothed with a
Gaussian kernel and split into two clusters, and the lines in the dense cluster determine the
page's content region (based on Weninger, Hsu and Han, "CETR", 2010). The whole region is kept,
which preserves its headings and one-word paragraphs.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame

from tierhouse.llm.workers import apply_text_udf

# HTML tags grouped by their role in a page.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = set(
    "audio button canvas datalist dialog iframe math noscript object script select style svg "
    "template textarea title video".split()
)
BOILERPLATE_TAGS = set("aside footer form header menu nav".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
CONTAINER_TAGS = BOILERPLATE_TAGS | set(
    "article body center details div fieldset html main section table tbody td th tr".split()
)
LINE_BREAK_TAGS = PROSE_TAGS | CONTAINER_TAGS | {"br", "hr"}
SIBLING_CLOSED_TAGS = set("a dd dt li option td th tr".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords after one of these describe an element's contents or topic, as in "has-comments".
QUALIFYING_WORDS = set("category has no tag with without".split())
# Headings that start a reader comments or related articles section.
BOILERPLATE_HEADING = re.compile(
    r"(?:(?:\d+ |reader )?(?:comments?|commentaires?|comentarios?|kommentare?)(?: \(\d+\))?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)|related (?:articles|posts|stories)):?",
    re.IGNORECASE,
)

# Score multipliers for a line outside the dense cluster, a region that is marked as an article or
# has a main heading, and a region whose heading is a prefix of the page title.
_SPARSE_WEIGHT = 0.2
_HEADED_WEIGHT = 3
_HEADLINED_WEIGHT = 30

_MAX_BYLINE_LENGTH = 80
_ROOT_TAGS = ("", "html", "body")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_TAG_START = re.compile(r"<[A-Za-z/!?]")


def extract_main_text(
    pages: DataFrame, sigma: float = 1.0, output_col: str = "text"
) -> DataFrame:
    """Add each page's article text as ``output_col``, with one block per line in page order.

    ``sigma`` is the smoothing width, in lines. Rows are processed independently, without a shuffle,
    so duplicates are preserved and empty input returns empty output. Only ``html`` is read, without
    truncation; a null or empty page, or one with no article, yields an empty string. Ties between
    regions go to the first. Other columns pass through, and an existing ``output_col`` is replaced.
    """
    text = apply_text_udf(lambda html: extract_article(html, sigma), "string", "html")
    return pages.withColumn(output_col, text)


def extract_article(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page."""
    parser = _LineParser()
    lines = parser.lines_of(html)
    ratios = np.array([line.ratio for line in lines])
    if not ratios.any():
        return ""
    dense_mask = upper_cluster_mask(np.log1p(gaussian_smooth(ratios, sigma))) & (
        ratios > 0
    )
    dense_mask[ratios.argmax()] = True
    return "\n".join(
        line.text
        for line in _find_content_region(lines, dense_mask.tolist(), parser.title)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel."""
    radius = int(3 * sigma)
    if not radius:
        return values
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the upper of two clusters, split to minimise within-cluster variance."""
    if len(values) < 2:
        return np.ones(len(values), bool)
    sorted_values = np.sort(values)
    lower_counts = np.arange(1, len(values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_counts * lower_counts[::-1]
    )
    return values >= sorted_values[between_variance.argmax() + 1]


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element spanning the page's lines from ``first`` to ``end`` (exclusive)."""

    tag: str
    classes: str = ""
    parent: _Element | None = None
    first: int = 0
    end: int = 0
    is_unseen: bool = False
    is_furniture: bool = False
    holds_title: bool = False
    block: _Element | None = None
    container: _Element | None = None
    article: _Element | None = None


@dataclass(slots=True)
class _Line:
    text: str
    tags: int
    linked_chars: int
    block: _Element

    @property
    def is_furniture(self) -> bool:
        """Whether the line is marked as boilerplate. Headings in an article's header are exempt."""
        if self.block.tag in HEADING_TAGS and (parent := self.block.container.parent):
            is_in_header = (
                "header" in self.block.container.tag + self.block.container.classes
            )
            if is_in_header and parent.tag not in _ROOT_TAGS:
                return parent.is_furniture
        return self.block.is_furniture

    @property
    def is_menu(self) -> bool:
        is_prose = self.block.tag == "p" or self.block.tag in HEADING_TAGS
        return not is_prose and self.linked_chars > 0.7 * len(self.text)

    @property
    def ratio(self) -> float:
        """Characters per tag, excluding link text and boilerplate."""
        content_chars = (
            0
            if self.is_furniture or self.is_menu
            else len(self.text) - self.linked_chars
        )
        return max(content_chars, 0) / max(self.tags, 1)


class _LineParser(HTMLParser):
    """Groups parser events into lines, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = _Element("")
        root.block = root.container = root
        self._open = [root]
        self._blocks = []
        self._open_tags = Counter()
        self._lines: list[_Line] = []
        self._parts: list[str] = []
        self._tags = self._linked_chars = 0
        self.title = ""

    def lines_of(self, html: str) -> list[_Line]:
        # HTMLParser takes quadratic time on unterminated tags and rejects huge numeric references.
        if unterminated_tag := _TAG_START.search(html, html.rfind(">") + 1):
            html = html[: unterminated_tag.start()]
        self.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
        self.close()
        self._end_line()
        while self._open:
            self._pop()
        self._settle_furniture()
        return self._lines

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in LINE_BREAK_TAGS and not self._open[-1].is_unseen:
            self._end_line()
        if tag in LINE_BREAK_TAGS and tag != "br" and self._open[-1].block.tag == "p":
            self._close("p")
        if tag in SIBLING_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block.tag,
        ):
            self._close(tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in LINE_BREAK_TAGS and not self._open[-1].is_unseen:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._linked_chars += len(" ".join(data.split()))

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        classes = attributes.get("class") or ""
        element = _Element(tag, classes, parent, len(self._lines))
        is_block = tag in LINE_BREAK_TAGS
        is_boilerplate = tag in BOILERPLATE_TAGS or _has_boilerplate_attributes(
            attributes
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        element.is_furniture = is_boilerplate and tag not in ("html", "body")
        element.is_unseen = (
            parent.is_unseen
            or tag in NON_CONTENT_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and not is_block)
        )
        element.holds_title = is_main or tag == "h1"
        element.block = element if is_block else parent.block
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.article = element if is_main or tag == "article" else parent.article
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._blocks.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag``. A misnested ``</b>`` does not close the blocks inside it."""
        is_formatting = (
            tag not in LINE_BREAK_TAGS and tag != "a" and not self._open[-1].is_unseen
        )
        while not (is_formatting and self._open[-1].tag in LINE_BREAK_TAGS):
            if self._open[-1].tag in LINE_BREAK_TAGS and not self._open[-1].is_unseen:
                self._end_line()
            if self._pop().tag == tag:
                return

    def _pop(self) -> _Element:
        element = self._open.pop()
        element.end = len(self._lines)
        self._open_tags[element.tag] -= 1
        if element.holds_title and element.parent:
            element.parent.holds_title = True
        return element

    def _end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self._lines.append(
                _Line(text, self._tags, self._linked_chars, self._open[-1].block)
            )
            self._tags = 0
        self._parts, self._linked_chars = [], 0

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags down, except from blocks with the title and most of the text."""
        for index, line in enumerate(self._lines):
            container = line.block.container
            if (
                line.block.tag in HEADING_TAGS
                and container.first == index
                and not container.holds_title
            ):
                has_boilerplate_heading = (
                    container.tag not in _ROOT_TAGS
                    and BOILERPLATE_HEADING.fullmatch(line.text)
                )
                container.is_furniture |= bool(has_boilerplate_heading)
        char_offsets = np.cumsum([0, *(len(line.text) for line in self._lines)])
        for block in self._blocks:
            if (
                block.holds_title
                and 2 * (char_offsets[block.end] - char_offsets[block.first])
                > char_offsets[-1]
            ):
                block.is_furniture &= block.end - block.first < 2
            block.is_furniture |= block.parent.block.is_furniture


def _has_boilerplate_attributes(attributes: dict[str, str | None]) -> bool:
    values = (
        value for name in ("class", "id", "role") if (value := attributes.get(name))
    )
    return bool(attributes) and any(map(_is_boilerplate_name, " ".join(values).split()))


def _is_boilerplate_name(name: str) -> bool:
    words = map(str.lower, _NAME_WORDS.findall(name))
    unqualified_words = takewhile(lambda word: word not in QUALIFYING_WORDS, words)
    return not BOILERPLATE_KEYWORDS.isdisjoint(unqualified_words)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(
        _HIDDEN_STYLE.search(attributes["style"] or "")
    )


def _find_content_region(
    lines: list[_Line], dense_mask: list[bool], title: str
) -> list[_Line]:
    """Return the lines of the element with the most dense text and of siblings with similar markup."""
    weights = Counter()
    dense_elements = set()
    title_matches = set()
    for line, is_dense in zip(lines, dense_mask):
        element = line.block.article or line.block.container
        if line.block.tag in HEADING_TAGS and title.startswith(line.text):
            title_matches.add(element)
            element.holds_title = True
        if line.ratio:
            line_weight = 1 if is_dense else _SPARSE_WEIGHT
            weights[element] += (
                0 if line.block.tag in HEADING_TAGS else line_weight * len(line.text)
            )
        if is_dense:
            dense_elements.add(element)

    def score_element(element: _Element) -> tuple[bool, float]:
        """Return a sort key that ranks an article with a main heading above even longer text."""
        factor = _HEADED_WEIGHT if element.holds_title or element.article else 1
        factor = _HEADLINED_WEIGHT if element in title_matches else factor
        return (
            element.holds_title and element.article is element,
            factor * weights[element],
        )

    best = max(weights, key=score_element)
    if best.tag in _ROOT_TAGS:
        start, end = _find_dense_span(lines, dense_mask, best)
    else:
        sections = [
            section
            for section in weights
            if _is_continuation(section, best, section in dense_elements)
        ]
        start = min(section.first for section in sections)
        end = max(section.end for section in sections)
    region = lines[start:end]
    if not best.holds_title:
        region = (
            _find_trailing_headings(lines[(best.parent or best).first : start]) + region
        )
    return [line for line in region if not line.is_furniture and not line.is_menu]


def _find_trailing_headings(lines: list[_Line]) -> list[_Line]:
    """Return the headings at the end of ``lines``, skipping bylines and stopping at menus or prose."""
    trailing_lines = takewhile(_is_heading_or_byline, reversed(lines))
    return [
        line for line in trailing_lines if line.block.tag in HEADING_TAGS and line.ratio
    ][::-1]


def _is_heading_or_byline(line: _Line) -> bool:
    return line.block.tag in HEADING_TAGS or not (
        line.is_menu or len(line.text) > _MAX_BYLINE_LENGTH
    )


def _is_continuation(candidate: _Element, best: _Element, is_dense: bool) -> bool:
    """Return whether ``candidate`` is a section of the same article as ``best``."""
    if candidate is best:
        return True
    if (candidate.parent, candidate.tag) != (best.parent, best.tag):
        return False
    if (
        best.end - best.first == candidate.end - candidate.first == 1
        and best.parent.tag not in _ROOT_TAGS
    ):
        return True
    if candidate.classes != best.classes:
        return False
    if best.holds_title and best.tag != "section":
        return is_dense and bool(best.classes)
    return is_dense or bool(best.classes)


def _find_dense_span(
    lines: list[_Line], dense_mask: list[bool], body: _Element
) -> tuple[int, int]:
    """Return the range of dense and prose lines for a page whose article has no wrapper element."""
    body_indices = [
        i for i, line in enumerate(lines) if line.block.container is body and line.ratio
    ]
    content_indices = [
        i for i in body_indices if dense_mask[i] or lines[i].block.tag in PROSE_TAGS
    ] or body_indices
    return content_indices[0], content_indices[-1] + 1
