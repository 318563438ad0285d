"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """The indices of a segment's first and last positive items, and the cumulative sums before and after it."""

    first: int
    last: int
    before: float
    after: float
    lower: int

    @property
    def score(self) -> float:
        """The sum of the segment's items."""
        return self.after - self.before


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those to its left and right, ordered by position.

    Only items with a positive score can start or end a segment, so the input is the cumulative sum
    before and after each positive item. ``lower`` points from a segment to the nearest earlier one
    that starts at a lower cumulative sum. Following these pointers keeps the scan linear.
    """
    segments: list[Segment] = []
    for last, (start_sum, end_sum) in enumerate(zip(sums_before, sums_after)):
        first, lower = last, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].before >= start_sum:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].after >= end_sum:
                break
            to_merge = segments[lower]
            del segments[lower:]
            first = to_merge.first
            start_sum = to_merge.before
            lower = to_merge.lower
        segments.append(Segment(first, last, start_sum, end_sum, lower))
    return segments
