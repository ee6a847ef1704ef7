"""Parse HTML into text lines, each linked to its containing block element."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements that are inline, void (no end tag), or have no visible text.
INLINE_TAGS = _parse_name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr"
)
VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INVISIBLE_TAGS = _parse_name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _parse_name_set("blockquote li p pre")
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer foot footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo rail recommended related "
    "replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget"
)
# A leading heading such as "3 Comments" also marks its parent element as boilerplate.
_BOILERPLATE_HEADING_RE = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|related posts)[\W\d]*",
    re.IGNORECASE,
)
_MARKUP_START_RE = re.compile("<[A-Za-z!/?]")
_LONG_CHARREF_RE = re.compile("&#([0-9]{9,})")
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+")
# Avoid false positives: "has-sidebar" describes a wrapper, and "post-header" is part of the post.
_DESCRIPTIVE_CLASS_RE = re.compile(
    r"\b(?:(?:has|with|no|tag|category)[-_]\S*|(?:article|entry|post|story)[-_]+header)"
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, including the state inherited from its ancestors."""

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    unseen: bool = False
    linked: bool = False
    # For an inline element, its containing block.
    runs_in: "Element | None" = None
    # The nearest ancestors (including this element) marked as article and as boilerplate.
    article: "Element | None" = None
    furniture: "Element | None" = None
    # Document-order indices of this element and of its last descendant.
    number: int = 0
    last: float = math.inf

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last


@dataclass(eq=False, slots=True)
class Line:
    """The text of a block element, or a segment of it delimited by line breaks."""

    text: str
    block: Element
    mostly_links: bool


def extract_text_lines(html: str) -> list[Line]:
    """Return the visible lines in document order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_LONG_CHARREF_RE.sub(_truncate_charref, html))
    # Browsers drop an unterminated tag or comment. The parser would retry it in quadratic time.
    if not _MARKUP_START_RE.match(parser.rawdata):
        parser.close()
    parser.end_line()
    return parser.lines


def _truncate_charref(match: re.Match) -> str:
    """Truncate a numeric character reference to eight significant digits.

    Python rejects integers with thousands of digits, and eight digits are still outside the
    Unicode range.
    """
    return f"&#0{match[1].lstrip('0')[:8]}"


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("")
        self.n_open: Counter[str] = Counter()
        self.lines: list[Line] = []
        self.pieces: list[str] = []
        self.n_linked = self.n_elements = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS
        if is_block and not self.current.unseen:
            self.end_line()
            if tag != "br":
                self.handle_endtag("p")
        while tag in IMPLICITLY_CLOSED_BY.get(self.current.tag, ()):
            self.handle_endtag(self.current.tag)
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self.current = _create_child_element(
                self.current, tag, dict(attrs), is_block
            )
            self.current.number = self.n_elements = self.n_elements + 1
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self.n_open[tag] and closed_tag != tag:
            closed_tag = self.current.tag
            if closed_tag not in INLINE_TAGS and not self.current.unseen:
                self.end_line()
            self.n_open[closed_tag] -= 1
            self.current.last = self.n_elements
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.pieces.append(data)
            self.n_linked += len(data.strip()) if self.current.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat "<![...]>" as a comment, whereas the base class may raise an error.
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            block = self.current.runs_in or self.current
            if block.tag in HEADING_TAGS and _BOILERPLATE_HEADING_RE.fullmatch(text):
                if self.lines and not block.parent.holds(self.lines[-1].block):
                    block.furniture = block.parent.furniture = block.parent
            if text:
                self.lines.append(Line(text, block, 2 * self.n_linked > len(text)))
            self.pieces, self.n_linked = [], 0


def _create_child_element(
    parent: Element, tag: str, attrs: dict[str, str | None], is_block: bool
) -> Element:
    element = Element(
        tag,
        attrs.get("class") or "",
        parent,
        unseen=parent.unseen or tag in INVISIBLE_TAGS,
        linked=parent.linked or (tag == "a" and "href" in attrs),
        runs_in=(parent.runs_in or parent) if tag in INLINE_TAGS else None,
        article=parent.article,
        furniture=parent.furniture,
    )
    boilerplate_markers = {tag} & BOILERPLATE_TAGS
    if attrs:
        names = _DESCRIPTIVE_CLASS_RE.sub(
            "", f"{element.classes} {attrs.get('id') or ''}"
        )
        boilerplate_markers |= BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_PART_RE.findall(names))
        )
        boilerplate_markers |= BOILERPLATE_ROLES & {attrs.get("role")}
        style = (attrs.get("style") or "").replace(" ", "").lower()
        element.unseen |= "hidden" in attrs or "display:none" in style
    if parent.article:
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate_markers.discard("header")

    if boilerplate_markers and is_block and tag not in HEADING_TAGS:
        element.furniture = element
    if tag in ("article", "main") or attrs.get("role") in ("article", "main"):
        element.article = element
    return element
