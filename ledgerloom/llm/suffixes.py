"""Task-local suffix sampling with minimizers, and comparison of suffix contexts.

A window is a substring of `length` bytes. Its anchor (minimizer) is the position, among the first
`reach`, whose next eight bytes have the lowest hash. The anchor depends only on the window's
content, so equal windows have anchors at the same offset, and the suffixes starting there share a
prefix of at least `depth` bytes. Indexing only those suffixes is therefore enough to find every
repeat. Consecutive windows usually share an anchor, and the bytes they span form that suffix's
context.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import flatten, is_duplicated, find_true_runs

_WINDOWS_PER_BATCH = 2**16
_RANK_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)

# This byte never occurs in valid UTF-8.
_SENTINEL_BYTE = 0xFF


@dataclass(frozen=True)
class WindowShape:
    """Window dimensions derived from the minimum repeat length."""

    length: int

    def __post_init__(self) -> None:
        if self.length <= 8:
            raise ValueError("Repeats must be longer than 8 bytes")

    @property
    def depth(self) -> int:
        """Length in bytes of the prefix used to compare suffixes."""
        return max(self.length // 5, 8)

    @property
    def reach(self) -> int:
        """Number of candidate anchor positions in a window."""
        return self.length - self.depth + 1


def uint64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding view that reads the eight bytes at each offset as one integer."""
    return np.ndarray(max(len(data) - 7, 0), dtype, data, strides=1)


def sample_suffixes(
    data: np.ndarray, offsets: np.ndarray, shape: WindowShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group windows by anchor and return each anchor, its first window and its window count."""
    n_windows = len(data) - shape.length + 1
    change_points = [np.empty(0, int)]
    anchors = [np.empty(0, int)]
    prev_anchor = -1
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        end = min(start + _WINDOWS_PER_BATCH, n_windows) + shape.reach - 1
        ranks = uint64_view(data, "<u8")[start:end] * _RANK_FACTOR & ~_POSITION_MASK
        minimizers = _sliding_minimum(
            ranks | np.arange(start, end, dtype=np.uint64), shape.reach
        )
        batch_anchors = (minimizers & _POSITION_MASK).view(np.int64)
        change_idx = np.flatnonzero(np.diff(batch_anchors, prepend=prev_anchor))
        change_points.append(start + change_idx)
        anchors.append(batch_anchors[change_idx])
        prev_anchor = batch_anchors[-1]
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    limits = np.maximum(offsets[1:] - shape.length + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([change_points, offsets, limits]))
    within_text = (
        bounds[:-1] < limits[np.searchsorted(offsets, bounds[:-1], side="right") - 1]
    )
    starts = bounds[:-1][within_text]
    run_anchors = anchors[np.searchsorted(change_points, starts, side="right") - 1]
    return run_anchors, starts, np.diff(bounds)[within_text]


def unique_window_runs(
    contexts: pa.Array, leads: np.ndarray, shape: WindowShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context index, offset and length of each run of windows unique to one context.

    `leads` gives the number of bytes before the anchor in each context. Contexts are sorted twice:
    by the bytes from the anchor onward, and by the bytes before it in reverse. Two windows that
    start `lead` bytes before their anchors are equal if, in both orders, their longest common
    prefix (LCP) covers the part of the window on that side of the anchor.
    """
    data, offsets = flatten(contexts)
    n_contexts = len(leads)
    sizes = np.diff(offsets)
    anchor_col = shape.reach - 1
    aligned = np.full(
        (n_contexts, anchor_col + shape.length), _SENTINEL_BYTE, dtype=np.uint8
    )
    for row, padding, start, end in zip(
        aligned, anchor_col - leads, offsets, offsets[1:]
    ):
        row[padding : padding + end - start] = data[start:end]
    right_rank, right_lcp = _suffix_array(aligned[:, anchor_col:])
    left_rank, left_lcp = _suffix_array(aligned[:, anchor_col - 1 :: -1])

    # The extra column prevents runs in adjacent rows from merging when the mask is flattened.
    is_unique = np.zeros((n_contexts, shape.reach + 1), dtype=bool)
    for lead in range(shape.reach):
        rows = np.flatnonzero((lead <= leads) & (leads - lead + shape.length <= sizes))
        right_key = np.cumsum(right_lcp < shape.length - lead)[right_rank[rows]]
        left_key = np.cumsum(left_lcp < lead)[left_rank[rows]]
        is_unique[rows, anchor_col - lead] = ~is_duplicated(
            right_key * (n_contexts + 1) + left_key
        )
    starts, ends = find_true_runs(is_unique.ravel())
    context_idx, start_col = np.divmod(starts, shape.reach + 1)
    return context_idx, start_col - anchor_col + leads[context_idx], ends - starts


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges. Both `starts` and `ends` must be sorted ascending."""
    has_gap = starts[1:] > ends[:-1]
    sentinel = np.ones(min(len(starts), 1), dtype=bool)
    return (
        starts[np.concatenate([sentinel, has_gap])],
        ends[np.concatenate([has_gap, sentinel])],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _suffix_array(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lexicographic rank and the longest common prefix array, indexed by rank."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
    mismatches = rows[order[1:]] != rows[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    return np.argsort(order), np.append(0, lcp)
