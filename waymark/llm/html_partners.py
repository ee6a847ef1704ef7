"""Detect duplicate web pages and select the partner page to diff each page against."""

import statistics
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from os.path import commonprefix

# Minimum text length to count as a separate article, however short the surrounding lines are.
_PARAGRAPH_CHARS = 100


@dataclass(eq=False)
class Outline:
    """A page's line hashes and line sizes in characters. Boilerplate lines have size zero."""

    page_id: int | None
    host: str
    path: str
    hashes: list[int]
    sizes: list[int]

    @cached_property
    def known(self) -> set[int]:
        return set(self.hashes)

    def left_by(self, other: "Outline") -> int:
        """Return the total size of the lines that do not appear in ``other``."""
        return sum(
            size
            for line_hash, size in zip(self.hashes, self.sizes)
            if line_hash not in other.known
        )

    def longest_shared(self, other: "Outline") -> int:
        """Return the size of the longest line that also appears in ``other``."""
        shared_sizes = (
            size
            for line_hash, size in zip(self.hashes, self.sizes)
            if line_hash in other.known
        )
        return max(shared_sizes, default=0)


def are_exact_duplicates(page: Outline, other: Outline) -> bool:
    """Return whether two pages are exact duplicates: neither has content that the other lacks."""
    return not (page.left_by(other) or other.left_by(page))


def are_near_duplicates(page: Outline, other: Outline) -> bool:
    """Return whether two pages are exact or near duplicates, based on this pair alone.

    Near duplicates share most of their text, and one of them has very little unique text: less than
    a third of the shared size, and less than a paragraph.
    """
    unique_sizes = page.left_by(other), other.left_by(page)
    shared_size = min(
        sum(page.sizes) - unique_sizes[0], sum(other.sizes) - unique_sizes[1]
    )
    threshold = min(shared_size / 3, max(_PARAGRAPH_CHARS, page.longest_shared(other)))
    return not any(unique_sizes) or (
        max(unique_sizes) < shared_size and min(unique_sizes) < threshold
    )


def find_nearest_partner(
    page: Outline, candidates: Sequence[Outline]
) -> Outline | None:
    """Return the nearest candidate by path, skipping any that reproduce this page, such as listings.

    Diffing against those leaves no text, or far less than the other candidates do.
    """
    candidates = _sort_by_path_similarity(page, candidates)
    unique_sizes = [page.left_by(other) for other in candidates]
    median_size = statistics.median_high([size for size in unique_sizes if size] or [0])
    return next(
        (
            other
            for other, size in zip(candidates, unique_sizes)
            if 2 * size > median_size
        ),
        None,
    )


def find_partner_for_duplicate(
    page: Outline, outside_run: Sequence[Outline], inside_run: Sequence[Outline]
) -> Outline | None:
    """Find a partner for a duplicate page, preferring one outside its run that shares its template.

    If there is none, the run may consist of short articles in a template of short lines. Fall back
    to a page inside the run, unless that would remove a line far longer than all remaining text.
    """
    overlapping = [
        other for other in outside_run if not page.known.isdisjoint(other.known)
    ]
    safe_fallbacks = [
        other
        for other in inside_run
        if 0 < page.longest_shared(other) < 4 * page.left_by(other)
    ]
    partners = (
        find_nearest_partner(page, candidates)
        for candidates in (overlapping, safe_fallbacks, outside_run)
    )
    return next(filter(None, partners), None)


def _sort_by_path_similarity(
    page: Outline, candidates: Sequence[Outline]
) -> list[Outline]:
    return sorted(
        candidates, key=lambda other: -len(commonprefix([page.path, other.path]))
    )
