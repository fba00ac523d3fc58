"""Balanced partitioning of items into windows by multiway differencing (Karmarkar and Karp, 1982)."""

import math
from collections.abc import Sequence
from heapq import heappop, heappush, heappushpop

_MAX_SPLIT_ROUNDS = 7


def partition_into_windows(sizes: Sequence[int], num_windows: int) -> list[list[int]]:
    """Partition items into at most ``num_windows`` balanced windows and return the item indices in each.

    Each item starts in its own partition. The two most imbalanced partitions are merged, pairing the lightest windows
    of each with the heaviest of the other, until one remains. A partition stores only its non-empty windows, as a
    heap of (load, items), so the work per merge is bounded by the number of windows in the smaller partition.
    """
    if not sizes:
        return []
    # Heap entries are (negated imbalance, tiebreaker, max load, windows).
    partitions = sorted(
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    )
    _, tiebreaker, max_load, windows = heappop(partitions)
    while partitions:
        _, _, other_max_load, other_windows = heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        other_windows.sort()
        # Empty windows are the lightest, so non-empty ones are combined only if there are more than ``num_windows``.
        for i in reversed(range(len(windows) + len(other_windows) - num_windows)):
            (load, items), (other_load, other_items) = (
                heappop(windows),
                other_windows[i],
            )
            items += other_items
            other_windows[i] = (load + other_load, items)
        for window in other_windows:
            heappush(windows, window)
        max_load = max(max_load, other_max_load, max(other_windows)[0])
        min_load = windows[0][0] if len(windows) == num_windows else 0
        _, tiebreaker, max_load, windows = heappushpop(
            partitions, (min_load - max_load, tiebreaker, max_load, windows)
        )
    return [items for _, items in windows]


def partition_within_capacity(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Partition items into balanced windows with a load of at most ``capacity``. No item may exceed ``capacity``.

    The window count starts at its lower bound and increases until no window overflows.
    """
    num_windows = math.ceil(sum(sizes) / capacity)
    while True:
        windows = partition_into_windows(sizes, num_windows)
        overflow = sum(
            max(sum(sizes[item] for item in items) - capacity, 0) for items in windows
        )
        if not overflow:
            return windows
        num_windows += max(math.ceil(overflow / capacity), num_windows // 500)


def split_to_balance(
    sizes: Sequence[int], capacity: int, num_windows: int
) -> list[tuple[int, int, int]]:
    """Split items into (item, start, size) parts that differencing can pack into about ``num_windows`` windows.

    Each round splits the overflow off the largest part of every window over capacity, then repartitions all parts.
    """
    parts = [(item, 0, size) for item, size in enumerate(sizes)]
    for _ in range(_MAX_SPLIT_ROUNDS):
        sizes = [size for _, _, size in parts]
        for window in partition_into_windows(sizes, num_windows):
            largest_idx = max(window, key=sizes.__getitem__)
            item, start, size = parts[largest_idx]
            if (
                split_size := min(
                    sum(sizes[part_idx] for part_idx in window) - capacity, size // 2
                )
            ) > 0:
                parts[largest_idx] = (item, start, size - split_size)
                parts.append((item, start + size - split_size, split_size))
        if len(parts) == len(sizes):
            break
    return parts
