"""Index arithmetic on flat arrays. Bounding boxes are arrays of shape (4, n): xmin, ymin, xmax, ymax."""

from collections.abc import Iterator

import numpy as np

# Expansions whose output can exceed their input size are processed in slices of about this many elements.
SLICE_SIZE = 1_000_000


def ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``[start, start + count)``; return each element's range index and value."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - (np.cumsum(counts) - counts))[range_idx],
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def iter_slices(counts: np.ndarray) -> Iterator[slice]:
    """Split the indices of ``counts`` into slices whose counts sum to roughly ``SLICE_SIZE``."""
    starts = np.flatnonzero(run_starts(np.cumsum(counts) // SLICE_SIZE)).tolist()
    return map(slice, starts, starts[1:] + [len(counts)])


def boxes_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Check element-wise whether boxes overlap, boundaries included. A box of NaNs never overlaps."""
    return (a[0] <= b[2]) & (b[0] <= a[2]) & (a[1] <= b[3]) & (b[1] <= a[3])


def find_overlapping_pairs(
    group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return index pairs ``(i, j)`` of boxes in ``a`` and ``b`` that overlap within a group, using a sweep along x."""
    return _concat_pairs(iter_overlapping_pairs(group_a, a, group_b, b))


def iter_overlapping_pairs(
    group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the pairs of :func:`find_overlapping_pairs` in chunks of bounded size."""
    if not len(group_a) or not len(group_b):
        return
    start, end = _sweep_keys(
        np.concatenate([group_a, group_b]), np.hstack([a[::2], b[::2]])
    )
    start_a, start_b = np.split(start, [len(group_a)])
    end_a, end_b = np.split(end, [len(group_a)])
    order_a = np.argsort(start_a)
    order_b = np.argsort(start_b)
    start_a = start_a[order_a]
    end_a = end_a[order_a]
    start_b = start_b[order_b]
    end_b = end_b[order_b]
    candidate_ranges_b = start_b.searchsorted(start_a, "left"), start_b.searchsorted(
        end_a, "right"
    )
    candidate_ranges_a = start_a.searchsorted(start_b, "right"), start_a.searchsorted(
        end_b, "right"
    )
    yield from _filter_candidate_pairs(a, order_a, b, order_b, *candidate_ranges_b)
    yield from (
        pairs[::-1]
        for pairs in _filter_candidate_pairs(
            b, order_b, a, order_a, *candidate_ranges_a
        )
    )


def find_self_overlapping_pairs(
    group: np.ndarray, boxes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j`` of boxes that overlap within a group."""
    start, end = _sweep_keys(group, boxes[::2])
    order = np.argsort(start)
    last = start[order].searchsorted(end[order], "right")
    i, j = _concat_pairs(
        _filter_candidate_pairs(
            boxes, order, boxes, order, np.arange(1, len(order) + 1), last
        )
    )
    return np.minimum(i, j), np.maximum(i, j)


def _concat_pairs(pairs: Iterator[np.ndarray]) -> np.ndarray:
    return np.hstack([np.empty((2, 0), dtype=np.int64), *pairs])


def _sweep_keys(group, x_ranges):
    """Map groups to disjoint intervals on one axis. Rounding can cause false positives but no false negatives."""
    scale = np.abs(x_ranges).max(initial=1.0)
    return 4.0 * group + x_ranges / scale


def _filter_candidate_pairs(
    a, order_a, b, order_b, first, last
) -> Iterator[np.ndarray]:
    """Yield overlapping pairs, testing box ``order_a[k]`` of ``a`` against ``order_b[first[k]:last[k]]`` of ``b``."""
    for chunk in iter_slices(last - first):
        range_idx, sorted_idx = ranges(first[chunk], last[chunk] - first[chunk])
        i = order_a[chunk][range_idx]
        j = order_b[sorted_idx]
        for low, high in ((1, 3), (0, 2)):
            overlaps = (a[low][i] <= b[high][j]) & (b[low][j] <= a[high][i])
            i, j = i[overlaps], j[overlaps]
        yield np.stack([i, j])


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component.

    The graph has nodes ``0 .. num_nodes - 1`` and undirected edges ``(a[k], b[k])``.
    """
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels
