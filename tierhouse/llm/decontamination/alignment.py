"""Verify candidate matches by longest common subsequence (LCS) and exact answer matching."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence

# Maximum length of a paraphrase, as a multiple of the item's word count.
_MAX_SPAN_RATIO = 1.5


class LcsMatcher:
    """Bit-parallel LCS matcher for a word sequence from a benchmark item."""

    def __init__(self, words: Sequence[int]) -> None:
        self.words = words
        self.length = len(words)
        self.reach = int(_MAX_SPAN_RATIO * len(words))
        self._places: dict[int, int] = {}
        for pos, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << pos

    def common_words(self, words: Sequence[int], min_length: int = 1) -> int:
        """Return the maximum LCS length over all windows of ``reach`` consecutive ``words``.

        Return 0 if it is below ``min_length``. Limiting the window size prevents false positives
        from frequent words scattered across a long span.
        """
        masks = list(filter(None, map(self._places.get, words)))
        if (
            len(masks) < min_length
            or (upper_bound := self._subsequence(masks)) < min_length
        ):
            return 0
        positions = [pos for pos, word in enumerate(words) if word in self._places]
        ends = [bisect_left(positions, pos + self.reach) for pos in positions]
        best = min_length - 1
        for start in sorted(
            range(len(positions)), key=lambda start: start - ends[start]
        ):
            if best >= min(upper_bound, ends[start] - start):
                break
            best = max(best, self._subsequence(masks[start : ends[start]]))
        return best if best >= min_length else 0

    def _subsequence(self, masks: Iterable[int]) -> int:
        """Compute the LCS length, storing the DP table row as a bit vector (Hyyrö, 2004)."""
        row = full_mask = (1 << self.length) - 1
        for mask in masks:
            matches = row & mask
            row = (row + matches) | (row - matches)
        return self.length - (row & full_mask).bit_count()


def contains_phrase(words: list[int], phrase: list[int]) -> bool:
    """Return whether ``phrase`` is non-empty and occurs contiguously in ``words``."""
    if not phrase or not all(word in words for word in phrase):
        return False
    starts = (pos for pos, word in enumerate(words) if word == phrase[0])
    return any(words[start : start + len(phrase)] == phrase for start in starts)
