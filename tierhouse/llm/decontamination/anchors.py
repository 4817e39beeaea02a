"""Find candidate text windows for a phrase using an inverted index of its rarer words.

A window with n of a phrase's words still has at least n - k if the k most frequent are ignored.
The remaining words are the phrase's anchors. Counting them is cheap because they are rare, and
produces no false negatives, regardless of the window's other content.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Performance tuning only: these trade counting time against time spent on false positives.
_FEWEST_ANCHORS, _WORDS_PER_ANCHOR = 6, 3
_HITS_AT_A_TIME = 250_000


class ProximityFilter(NamedTuple):
    """Requires at least ``needed`` of ``words``, in any order, in a window of ``reach`` words."""

    words: Sequence[int]
    needed: int
    reach: int


@dataclass(frozen=True)
class AnchorIndex:
    """Inverted index from anchor word n to the filter IDs ``clue_nos[bounds[n]:bounds[n + 1]]``."""

    bounds: np.ndarray
    clue_nos: np.ndarray
    needed: np.ndarray
    reaches: np.ndarray

    @classmethod
    def of(cls, filters: Sequence[ProximityFilter], rarity: np.ndarray) -> AnchorIndex:
        """Build the index, selecting each filter's rarest words as its anchors."""
        words, filter_ids, min_hits = [], [], []
        for filter_id, spec in enumerate(filters):
            min_hits.append(
                min(spec.needed, max(_FEWEST_ANCHORS, spec.needed // _WORDS_PER_ANCHOR))
            )
            if spec.needed == len(spec.words):
                min_hits[-1] = min(min_hits[-1], spec.needed // 2 + 1)
            anchors = sorted(spec.words, key=rarity.__getitem__)[
                spec.needed - min_hits[-1] :
            ]
            words += anchors
            filter_ids += [filter_id] * len(anchors)
        bounds = np.concatenate(
            [[0], np.cumsum(np.bincount(words, minlength=len(rarity)))]
        )
        window_sizes = np.array([spec.reach for spec in filters])
        return cls(
            bounds,
            np.array(filter_ids)[np.argsort(words)],
            np.array(min_hits),
            window_sizes,
        )

    def found_in(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield a filter ID and a position in each matching window. May yield false positives."""
        hits = np.diff(self.bounds)[words]
        batch_thresholds = np.arange(_HITS_AT_A_TIME, hits.sum(), _HITS_AT_A_TIME)
        batch_bounds = {
            0,
            *np.searchsorted(np.cumsum(hits), batch_thresholds).tolist(),
            len(words),
        }
        for start, end in pairwise(sorted(batch_bounds)):
            padded_batch = slice(start, end + self.reaches.max())
            filter_ids, positions = self._crowded(
                words[padded_batch], hits[padded_batch]
            )
            in_batch = positions < end - start
            yield from zip(
                filter_ids[in_batch].tolist(), (start + positions[in_batch]).tolist()
            )

    def _crowded(
        self, words: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter ID and position of each anchor starting a window with enough anchors.

        Each anchor counts towards an interval of window starts: those within ``reach`` before it
        but after the word's previous occurrence, so repeated words count only once. A position
        matches when enough of these intervals overlap. Intervals are offset by filter ID onto a
        single axis so that they can all be sorted together.
        """
        positions = np.flatnonzero(hits)
        anchors, positions = np.divmod(
            np.sort(words[positions] * len(words) + positions), len(words)
        )
        min_starts = np.zeros_like(positions)
        min_starts[1:] = np.where(anchors[1:] == anchors[:-1], positions[:-1] + 1, 0)
        hit_counts = hits[positions]
        index_offsets = np.repeat(
            self.bounds[anchors + 1] - np.cumsum(hit_counts), hit_counts
        )
        filter_ids = self.clue_nos[index_offsets + np.arange(len(index_offsets))]
        positions = np.repeat(positions, hit_counts)
        min_starts = np.repeat(min_starts, hit_counts)
        offsets = filter_ids * len(words)
        starts = np.sort(
            offsets + np.maximum(min_starts, positions + 1 - self.reaches[filter_ids])
        )
        ends = np.sort(offsets + positions)
        threshold_idx = np.arange(len(ends)) + self.needed[ends // len(words)] - 1
        is_match = (threshold_idx < len(ends)) & (
            starts.take(threshold_idx, mode="clip") <= ends
        )
        return np.divmod(np.unique(ends[is_match]), len(words))
