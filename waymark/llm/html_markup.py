"""Markup heuristics for identifying article text where diffing alone is not enough."""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Sequence

from waymark.llm.html_lines import PROSE_TAGS, Element, Line

_WRAPPER_TAGS = ("article", "div", "form", "main", "section")
_PROSE_CONTAINER_TAGS = ("blockquote", "ol", "ul")


def drop_boilerplate_lines(lines: Sequence[Line]) -> list[Line]:
    """Drop lines that the markup identifies as boilerplate, such as menus, adverts and comments.

    Boilerplate markers are ignored on elements that wrap the whole article, such as a page-level
    form. A wrapper contains either a declared article with its headline, or most of the prose plus
    the headline or all other boilerplate elements.
    """
    prose_sizes = _count_prose_by(lines, lambda block: block.furniture)
    half_total = prose_sizes.total() / 2
    wrappers = {
        element
        for element, size in prose_sizes.items()
        if size > half_total
        and len(prose_sizes) > 1
        and all(prose_sizes)
        and all(map(element.holds, prose_sizes))
    }
    for headline in (line.block for line in lines if line.block.tag == "h1"):
        element = headline.furniture
        if element and (
            prose_sizes[element] > half_total
            or (headline.article and element.holds(headline.article))
        ):
            wrappers.add(element)
    allowed_wrappers = {
        None,
        *(element for element in wrappers if element.tag in _WRAPPER_TAGS),
    }
    return [line for line in lines if line.block.furniture in allowed_wrappers]


def select_article_lines(
    content: Sequence[Line], unshared_lines: Sequence[Line]
) -> list[Line]:
    """Select the article lines, using markup to refine the ``unshared_lines`` left by diffing.

    The body is the element with the most unshared prose. Other lines are kept only if they are in
    the article root or a continuation of the body, and are not mostly links. In a declared article,
    the headline and the body's regular paragraphs are kept even if shared, as are plain
    subheadings, list items and blockquotes before the last unshared paragraph.
    """
    headline_articles = {
        line.block.article for line in content if line.block.tag == "h1"
    } - {None}
    declared_lines = [
        line for line in content if line.block.article in headline_articles
    ]
    unshared_set = set(unshared_lines)
    candidates = (
        [line for line in declared_lines if line in unshared_set]
        or declared_lines
        or unshared_lines
    )
    prose_sizes = _count_prose_by(candidates, _get_container)
    if not prose_sizes:
        return []
    body = max(prose_sizes, key=prose_sizes.get)
    paragraphs = [
        line.block for line in unshared_lines if _get_container(line.block) is body
    ]
    paragraph_styles = {
        ("p", ""),
        *(
            (block.tag, block.classes)
            for block in paragraphs
            if block.tag in PROSE_TAGS
        ),
    }
    is_standalone = len(paragraphs) > 1 and 2 * prose_sizes[body] > prose_sizes.total()
    root = _find_article_root(
        body,
        [line.block for line in unshared_lines if line.block.tag == "h1"],
        is_standalone,
    )
    last_paragraph_index = max(
        (paragraph.number for paragraph in paragraphs), default=0
    )

    def is_article_line(line: Line) -> bool:
        block = line.block
        if block.tag == "h1" and block.article and block.article.holds(body):
            return True
        if (block.tag, block.classes) in paragraph_styles and _is_body_or_continuation(
            block.parent, body
        ):
            return line in unshared_set or body.article is not None
        # A nested article is a comment or a teaser.
        in_article = root.holds(block) and block.article is body.article
        in_body_text = (
            body.article
            and block.number < last_paragraph_index
            and _is_plain_prose(block, body)
        )
        return (
            in_article
            and not line.mostly_links
            and (line in unshared_set or bool(in_body_text))
        )

    return [line for line in content if is_article_line(line)]


def _get_container(block: Element) -> Element:
    return block if block is block.article else block.parent or block


def _count_prose_by(
    lines: Sequence[Line], key_func: Callable[[Element], Element | None]
) -> Counter:
    prose_sizes = Counter()
    for line in lines:
        prose_sizes[key_func(line.block)] += 0 if line.mostly_links else len(line.text)
    return prose_sizes


def _is_body_or_continuation(element: Element, body: Element) -> bool:
    """Return whether an element is the body or a sibling with the same tag and non-empty class."""
    matches_body = (element.parent, element.tag, element.classes) == (
        body.parent,
        body.tag,
        body.classes,
    )
    return element is body or (matches_body and bool(body.classes))


def _is_plain_prose(block: Element, body: Element) -> bool:
    """Return whether a block is classless prose in the body or in a plain list or quote there."""
    if block.tag not in PROSE_TAGS or block.classes:
        return False
    in_plain_container = (
        block.parent.tag in _PROSE_CONTAINER_TAGS and not block.parent.classes
    )
    return _is_body_or_continuation(block.parent, body) or (
        in_plain_container and _is_body_or_continuation(block.parent.parent, body)
    )


def _find_article_root(
    body: Element, headlines: Sequence[Element], is_standalone: bool
) -> Element:
    """Return the enclosing ``<article>``, or the smallest element with the body and a headline."""
    if body.article and body.article.tag == "article":
        return body.article
    if not headlines and is_standalone:
        return body.article or body
    headline_indices = sorted(headline.number for headline in headlines)
    root = body
    while root.parent and bisect_left(headline_indices, root.number) == bisect_right(
        headline_indices, root.last
    ):
        root = root.parent
    return root
