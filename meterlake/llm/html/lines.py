"""Convert the standard library's HTML parser events into lines of text without building a DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by how a browser renders them; all others are inline.
_HEADINGS = _names("h1 h2 h3 h4 h5 h6")
_PARAGRAPHS = _HEADINGS | _names("p pre")
_CONTAINERS = _names(
    "article aside dialog div footer form header main menu nav section td"
)
_OTHER_BLOCKS = _names(
    """address blockquote body br caption center dd details dl dt fieldset figcaption figure hgroup
    hr legend li ol summary table th tr ul"""
)
_BLOCKS = _PARAGRAPHS | _CONTAINERS | _OTHER_BLOCKS
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _names(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video"""
)

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = _names("aside dialog footer form header menu nav")
_BOILERPLATE_WORDS = _names(
    """ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies dialog
    disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget"""
)
# Full subheadings of comment or related-link sections, in English, French, German and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"""(\d+\ )?
    ( (reader\ )?comments? | commentaires? | kommentare? | comentarios?
    | leave\ a\ (comment|reply) | read\ (more|next) | related\ (articles|posts|stories)
    )(\ ?\(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)
# Such a section is wrapped in a synthetic element whose tag is this prefix plus the heading's tag.
_BELOW_PREFIX = "below "
# Tags or roles, and keywords in a class or id, that indicate the main content.
ARTICLE_ROLES = _names("article main")
_ARTICLE_WORDS = _names("article entry post story")
# Names like "has-sidebar" and "tag-cookies" describe an element's context or topic, not its role.
_MODIFIER = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_A-Z]\S*|(?<!\S)(?:category|tag)-\S*"
)
# A nested article is treated as a comment, unless only a title and a byline precede it.
_OPENING_LINES = 2
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and no code point is that large.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class ElementKind(Enum):
    """Classification of an element's text: plain, link, hidden or boilerplate."""

    PLAIN = auto()
    LINK = auto()
    UNSEEN = auto()
    FURNITURE = auto()


class Line(NamedTuple):
    """One block's text, the tag count since the previous line, and its link density."""

    text: str
    tags: int
    link_share: float
    is_paragraph: bool


@dataclass(slots=True)
class Element:
    """An element spanning the lines from `first` (inclusive) to `end` (exclusive).

    `role` defaults to the tag unless the element declares one of `ARTICLE_ROLES`. `look` is a
    (tag, class, depth) signature; elements that share it belong to the same logical region.
    """

    tag: str
    role: str
    kind: ElementKind
    look: tuple
    first: int
    end: int = 0

    def holds(self, other: "Element") -> bool:
        """Return whether this element's line range contains that of `other`."""
        return self.first <= other.first and other.end <= self.end


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the visible lines, and the container, boilerplate and h1 elements in closing order."""
    reader = _LineReader()
    reader.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html))
    reader.close()
    return reader.lines, reader.elements


class _LineReader(HTMLParser):
    """Streaming parser with a stack of open elements. End tags also close unclosed descendants."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._open_counts: Counter[str | ElementKind] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_characters = self._article_start = (
            self._open_articles
        ) = 0
        self._in_paragraph = False

    def handle_starttag(self, tag, attrs):
        if self._open and _is_implicitly_closed(self._open[-1].tag, tag):
            self._close_innermost()
        kind = self._kind_of(tag, attrs)
        if self._breaks_line(tag, kind):
            self._end_line()
            self._in_paragraph = tag in _PARAGRAPHS or (
                tag == "br" and self._in_paragraph
            )
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        role = _get_role(tag, attributes)
        signature = tag, attributes.get("class"), len(self._open)
        if not self._open_counts["article"]:
            self._article_start = len(self.lines)
        self._open_element(tag, role, kind, signature, len(self.lines))

    def handle_endtag(self, tag):
        if self._open_counts[tag]:
            while (element := self._close_innermost()).tag != tag:
                pass
            if self._heads_furniture(element):
                self._open_element(
                    _BELOW_PREFIX + tag,
                    "",
                    ElementKind.FURNITURE,
                    element.look,
                    element.first,
                )
        elif self._breaks_line(tag, ElementKind.PLAIN):
            self._end_line()

    def handle_data(self, data):
        if not self._open_counts[ElementKind.UNSEEN]:
            self._parts.append(data)
            if self._open_counts[ElementKind.LINK]:
                self._link_characters += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Skip `<![...>` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while self._open:
            self._close_innermost()
        self._end_line()

    def _kind_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> ElementKind:
        if tag in _NON_TEXT_TAGS:
            return ElementKind.UNSEEN
        if tag in ("html", "body", "main"):
            return ElementKind.PLAIN
        kind, keywords = ElementKind.PLAIN, set()
        for name, value in attrs:
            if name == "hidden" or (
                name == "style" and _HIDDEN_STYLE.search(value or "")
            ):
                return ElementKind.UNSEEN
            if name == "href" and tag == "a":
                kind = ElementKind.LINK
            elif name == "aria-hidden" and value == "true" and tag in _CONTAINERS:
                kind = ElementKind.FURNITURE
            elif (
                value
                and _is_semantic_attribute(tag, name)
                and not self._open_counts["pre"]
            ):
                keywords.update(map(str.lower, _WORD.findall(_MODIFIER.sub("", value))))
        boilerplate_hints = ({tag} & _BOILERPLATE_TAGS) | (
            keywords & _BOILERPLATE_WORDS
        )
        # Unlike the page header, an article header holds the title and is not boilerplate.
        if self._open_articles or keywords & _ARTICLE_WORDS:
            boilerplate_hints -= {"header"}
        return (
            ElementKind.FURNITURE
            if boilerplate_hints or self._is_comment(tag)
            else kind
        )

    def _is_comment(self, tag: str) -> bool:
        is_nested = tag == "article" and self._open_counts[tag] > 0
        return is_nested and len(self.lines) - self._article_start > _OPENING_LINES

    def _heads_furniture(self, element: Element) -> bool:
        is_subheading = element.tag in _HEADINGS and element.tag != "h1"
        if not is_subheading or element.end != element.first + 1:
            return False
        return bool(_BOILERPLATE_HEADING.fullmatch(self.lines[-1].text))

    def _breaks_line(self, tag: str, kind: ElementKind) -> bool:
        return (
            tag in _BLOCKS or kind is ElementKind.FURNITURE
        ) and not self._open_counts[ElementKind.UNSEEN]

    def _open_element(
        self, tag: str, role: str, kind: ElementKind, signature: tuple, first_line: int
    ) -> None:
        self._open.append(Element(tag, role, kind, signature, first_line))
        self._open_articles += role in ARTICLE_ROLES
        self._open_counts[tag] += 1
        self._open_counts[kind] += 1

    def _close_innermost(self) -> Element:
        element = self._open.pop()
        if self._breaks_line(element.tag, element.kind):
            self._end_line()
            self._in_paragraph = False
        self._open_counts[element.tag] -= 1
        self._open_counts[element.kind] -= 1
        self._open_articles -= element.role in ARTICLE_ROLES
        element.end = len(self.lines)
        is_landmark = element.tag in _CONTAINERS or element.tag == "h1"
        if (
            is_landmark or element.kind is ElementKind.FURNITURE
        ) and element.end > element.first:
            self.elements.append(element)
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = min(self._link_characters / len(text), 1.0)
            self.lines.append(Line(text, self._tags, link_density, self._in_paragraph))
            self._tags = 0
        self._parts, self._link_characters = [], 0


def _get_role(tag: str, attributes: dict[str, str | None]) -> str:
    if attributes.get("itemprop") == "articleBody":
        return "article"
    return attributes["role"] if attributes.get("role") in ARTICLE_ROLES else tag


def _is_semantic_attribute(tag: str, attribute: str) -> bool:
    """Return whether an attribute describes an element's purpose. Heading ids just repeat text."""
    if attribute == "id":
        return tag != "a" and tag not in _HEADINGS
    return attribute in ("class", "role") or (
        attribute == "aria-label" and tag == "div"
    )


def _is_implicitly_closed(open_tag: str, next_tag: str) -> bool:
    """Return whether HTML allows omitting the end tag of `open_tag` before `next_tag`."""
    if open_tag == "p":
        return next_tag in _BLOCKS and next_tag != "br"
    if open_tag.startswith(_BELOW_PREFIX):
        return next_tag in _HEADINGS and next_tag <= open_tag.removeprefix(
            _BELOW_PREFIX
        )
    return open_tag == next_tag and open_tag in ("a", "dd", "dt", "li", "td", "th")
