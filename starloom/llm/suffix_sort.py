"""Bucketed suffix sorting using a difference cover (Kärkkäinen, 2007).

For any two positions, there is a common shift smaller than `PERIOD` that maps both to sampled
positions. Once the sampled suffixes are ranked, two suffixes that share their first `PERIOD` bytes
can therefore be ordered with one rank comparison, regardless of their common prefix length.
"""

from collections.abc import Callable

import numpy as np

from starloom.llm.arrays import mark_run_starts

PERIOD = 32
# Every remainder modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
WORD_BYTES = 8

_REMAINDERS = np.arange(PERIOD)
_SAMPLED_AFTER = np.isin(
    (_REMAINDERS[:, None] + _REMAINDERS) % PERIOD, DIFFERENCE_COVER
)
_COMMON_SHIFT = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _REMAINDERS)


class SuffixSorter:
    """Suffix sorter for one block of text, implicitly terminated by the sentinel byte 0xFF."""

    def __init__(self, text: np.ndarray):
        padded = np.concatenate(
            (text, [0xFF], np.zeros(2 * PERIOD)), dtype="u1", casting="unsafe"
        )
        self._words = np.ndarray(
            len(padded) - WORD_BYTES + 1, ">u8", padded, strides=(1,)
        )
        self._ranks = self._rank_sample(len(text) + 1)

    def sort(self, suffixes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Sort suffixes within each bucket. Each bucket must be contiguous in the input."""
        order = suffixes.copy()
        is_group_start = mark_run_starts(buckets)
        self._sort_by_prefix(order, is_group_start)
        while not is_group_start.all():
            _break_ties(order, is_group_start, self._side_of_pivot)
        return order

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes shares a prefix of `length` bytes (`length` >= 8)."""
        matches = np.arange(len(left))
        for offset in (length - WORD_BYTES, *range(0, length - WORD_BYTES, WORD_BYTES)):
            matches = matches[
                self._words[left[matches] + offset]
                == self._words[right[matches] + offset]
            ]
        return np.bincount(matches, minlength=len(left)) > 0

    def _sort_by_prefix(self, order: np.ndarray, is_group_start: np.ndarray) -> None:
        for offset in range(0, PERIOD, WORD_BYTES):
            words = self._words[offset:]
            _break_ties(
                order,
                is_group_start,
                lambda suffixes, _, words=words: words[suffixes].astype(np.uint64),
            )

    def _rank_sample(self, length: int) -> np.ndarray:
        """Rank sampled suffixes by prefix doubling, starting at 1. Positions past the end get 0."""
        sample = (
            np.arange(0, length + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        ranks = np.zeros(len(sample), np.int32)
        order = sample[sample < length]
        is_group_start = mark_run_starts(np.zeros(len(order)))
        self._sort_by_prefix(order, is_group_start)
        prefix_length = PERIOD

        def get_ranks_after_prefix(suffixes: np.ndarray, _: np.ndarray) -> np.ndarray:
            return ranks.take(_sample_index(suffixes + prefix_length), mode="clip")

        while True:
            ranks[_sample_index(order)] = np.cumsum(is_group_start)
            if is_group_start.all():
                return ranks
            _break_ties(order, is_group_start, get_ranks_after_prefix)
            prefix_length *= 2

    def _side_of_pivot(
        self, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Compare each tied suffix to its group's middle element, returning -1, 0 or 1.

        The result drives one quicksort partition step across all groups.
        """
        starts = np.flatnonzero(is_group_start)
        sizes = np.diff(starts, append=len(suffixes))
        pivots = np.repeat(suffixes[starts + sizes // 2], sizes)
        shift = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
        suffix_indices = _sample_index(suffixes + shift)
        pivot_indices = _sample_index(pivots + shift)
        return np.sign(self._ranks[suffix_indices] - self._ranks[pivot_indices])


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )


def _break_ties(
    order: np.ndarray, is_group_start: np.ndarray, key_func: Callable
) -> None:
    """Sort each group of ties by `key_func`, updating `order` and `is_group_start` in place."""
    tied_indices = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
    suffixes = order[tied_indices]
    is_tie_start = is_group_start[tied_indices]
    keys = key_func(suffixes, is_tie_start)
    # With long common prefixes, most groups are already sorted and can be skipped.
    group_ids = np.cumsum(is_tie_start)
    needs_sort = np.zeros(len(suffixes) + 1, bool)
    needs_sort[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_tie_start[1:]]] = True
    unsorted_indices = np.flatnonzero(needs_sort[group_ids])
    by_key = unsorted_indices[np.argsort(keys[unsorted_indices])]
    sorted_indices = by_key[
        np.sort(group_ids[by_key] << 32 | np.arange(len(unsorted_indices)))
        & (2**32 - 1)
    ]
    order[tied_indices[unsorted_indices]], keys[unsorted_indices] = (
        suffixes[sorted_indices],
        keys[sorted_indices],
    )
    is_group_start[tied_indices] = is_tie_start | mark_run_starts(keys)
