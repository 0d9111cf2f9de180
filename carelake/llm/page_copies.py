"""Find the nearest non-duplicate of a given page in a sorted list of pages.

A duplicate is a page on the same host that contains all of the page's text, or most of it with the
same headline. The relation is not transitive, so each page needs its own search. The search skips
a whole range of pages in one step when the range's summary proves that all of them are duplicates.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

BACK, AHEAD = -1, 1


class PageSummary(NamedTuple):
    """Features shared by a group of pages. `host` and `headline` are empty if the pages differ."""

    host: str
    headline: str
    # Hashes of the lines found in every page (`certain`), and in most but not all (`usual`).
    certain: frozenset[int]
    usual: frozenset[int]
    # The maximum number of `usual` lines missing from any one page.
    most_missing: int


def summarize_pages(pages: Sequence[dict]) -> PageSummary:
    def get_common_value(field: str) -> str:
        return pages[0][field] if len({page[field] for page in pages}) == 1 else ""

    counts = Counter(
        line_hash for page in pages for line_hash in set(_unpack_hashes(page))
    )
    common_hashes = frozenset(
        line_hash for line_hash, n in counts.items() if n == len(pages)
    )
    majority_hashes = frozenset(
        line_hash for line_hash, n in counts.items() if n < len(pages) < 2 * n
    )
    max_missing = max(
        len(majority_hashes.difference(_unpack_hashes(page))) for page in pages
    )
    return PageSummary(
        get_common_value("host"),
        get_common_value("headline"),
        common_hashes,
        majority_hashes,
        max_missing,
    )


class ReferencePage:
    """A page that other pages are compared against to detect duplicates."""

    def __init__(self, page: dict):
        self._host = page["host"]
        self._headline = page["headline"]
        self._sizes = Counter()
        for line_hash, size in zip(
            _unpack_hashes(page), np.frombuffer(page["sizes"], np.uint32).tolist()
        ):
            if size:
                self._sizes[line_hash] += size
        self.size = self._sizes.total()

    def is_copied_by(self, summary: PageSummary) -> bool:
        """Return whether all summarized pages are guaranteed duplicates. Exact for a single page."""
        if summary.host != self._host:
            return False
        min_overlap = sum(
            size
            for line_hash, size in self._sizes.items()
            if line_hash in summary.certain
        )
        majority_sizes = (
            self._sizes[line_hash]
            for line_hash in summary.usual.intersection(self._sizes)
        )
        min_overlap += sum(sorted(majority_sizes, reverse=True)[summary.most_missing :])
        same_headline = self._headline == summary.headline != ""
        return min_overlap == self.size or (
            same_headline and 2 * min_overlap > self.size
        )


class SortedPages:
    """Pages in key order. Rows with the same key are identical and are deduplicated."""

    def __init__(self, pages: Iterable[dict]):
        self.pages = list({page["key"]: page for page in pages}.values())
        self._places = {page["key"]: index for index, page in enumerate(self.pages)}
        self._stretches: dict[tuple[int, int], PageSummary] = {}

    def __getitem__(self, key: str) -> dict:
        return self.pages[self._places[key]]

    def beyond_copies(self, page: dict) -> dict[int, dict | None]:
        """Map each direction to the nearest non-duplicate page, or None if the list ends first.

        Returns an empty dict if the page has no host or no text.
        """
        reference = ReferencePage(page)
        index = self._places[page["key"]]
        directions = (BACK, AHEAD) if page["host"] and reference.size else ()
        return {
            direction: self._search(reference, index + direction, direction)
            for direction in directions
        }

    def _search(
        self, reference: ReferencePage, index: int, direction: int
    ) -> dict | None:
        width = 1
        while 0 <= index < len(self.pages):
            start = index - index % width
            if reference.is_copied_by(self._stretch(start, width)):
                index = start + width if direction == AHEAD else start - 1
                width *= 2
            elif width > 1:
                width //= 2
            else:
                return self.pages[index]
        return None

    def _stretch(self, start: int, width: int) -> PageSummary:
        if (start, width) not in self._stretches:
            self._stretches[start, width] = summarize_pages(
                self.pages[start : start + width]
            )
        return self._stretches[start, width]


def _unpack_hashes(page: dict) -> list[int]:
    return np.frombuffer(page["hashes"], np.int64).tolist()
