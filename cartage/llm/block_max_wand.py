"""An inverted index that uses block-max WAND to retrieve all items meeting a score threshold.

See Ding and Suel (2011). Each term has a score upper bound for its whole posting list and one for
each block. Items whose upper bounds sum to less than the threshold are skipped without being
scored, with no false negatives.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np

from cartage.llm.batches import run_start_mask, sizes_to_offsets, parent_indices

BLOCK_POSTINGS = 64


class InvertedIndex:
    """Maps 64-bit terms to postings, each an item id and its impact (score contribution)."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
    ):
        order = np.lexsort((items, terms))
        self.items = items[order]
        self.impacts = impacts[order]
        starts = np.flatnonzero(run_start_mask(terms[order]))
        self.terms = terms[order][starts]
        self.offsets = np.append(starts, len(order))
        self.ceilings = np.maximum.reduceat(self.impacts, starts)

        is_block_start = (
            np.arange(len(order)) - starts[parent_indices(self.offsets)]
        ) % block_size == 0
        block_starts = np.flatnonzero(is_block_start)
        self.block_offsets = sizes_to_offsets(is_block_start)[self.offsets]
        self.block_ceilings = np.maximum.reduceat(self.impacts, block_starts)
        self.block_last_items = np.maximum.reduceat(self.items, block_starts)

    def look_up(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id in the index, or -1 if it is absent."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        positions = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[positions] == terms, positions, -1)

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for each item scoring at least ``threshold``.

        ``term_ids`` must be distinct.
        """
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        while pivot_cursors := _find_pivot_cursors(cursors, threshold):
            pivot = pivot_cursors[-1].item
            blocks = [cursor.block_of(pivot) for cursor in pivot_cursors]
            if sum(block_max for block_max, _ in blocks) < threshold:
                # No item can qualify until one of these blocks ends or the next cursor is reached.
                next_item = (
                    cursors[len(pivot_cursors)].item
                    if len(pivot_cursors) < len(cursors)
                    else math.inf
                )
                target = min(next_item, min(last_item for _, last_item in blocks) + 1)
            elif pivot_cursors[0].item == pivot:
                score = math.fsum(self.impacts[cursor.at] for cursor in pivot_cursors)
                if score >= threshold:
                    yield pivot, score
                target = pivot + 1
            else:
                target = pivot
            for cursor in pivot_cursors:
                cursor.skip_to(target)


class _PostingCursor:
    """A cursor over one term's posting list. ``item`` is infinity once the list is exhausted."""

    def __init__(self, index: InvertedIndex, term: int):
        self._index = index
        self.ceiling = index.ceilings[term]
        self.at, self._end = index.offsets[term : term + 2].tolist()
        self._block, self._blocks_end = index.block_offsets[term : term + 2].tolist()
        self.item = int(index.items[self.at])

    def skip_to(self, item: float) -> None:
        self.at = bisect_left(self._index.items, item, self.at, self._end)
        self.item = int(self._index.items[self.at]) if self.at < self._end else math.inf

    def block_of(self, item: int) -> tuple[float, float]:
        """Advance to the block that would contain ``item``; return its max impact and last item."""
        last_items = self._index.block_last_items
        self._block = bisect_left(last_items, item, self._block, self._blocks_end)
        if self._block == self._blocks_end:
            return 0.0, math.inf
        return self._index.block_ceilings[self._block], int(last_items[self._block])


def _find_pivot_cursors(
    cursors: list[_PostingCursor], threshold: float
) -> list[_PostingCursor]:
    """Sort the cursors in place and return those at or before the pivot.

    The pivot is the first item whose score could reach ``threshold``.
    """
    cursors.sort(key=lambda cursor: cursor.item)
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.ceiling
        if upper_bound >= threshold and cursor.item < math.inf:
            return [other for other in cursors if other.item <= cursor.item]
    return []
