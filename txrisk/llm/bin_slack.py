"""Bin packing with the minimum bin slack heuristic (Gupta and Ho, 1999) on a histogram of lengths.

The packing plan depends only on the item count per length, not on individual items. Its size and
cost are therefore bounded by the bin capacity, regardless of corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (item counts by length), each with the number of bins that use it.

    Each bin is seeded with the longest remaining item, following Fleszar and Hindi (2002), and
    filled with the subset of other items that minimises slack. A pattern stays optimal while enough
    items of its lengths remain, so all its repetitions are allocated at once.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        seed = Counter([next(iter(remaining))])
        pattern = seed + best_subset_sum(remaining - seed, capacity - sum(seed))
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * num_bins for length, count in pattern.items()}
        )
        yield pattern, num_bins


def best_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Return the items with the largest sum within `capacity`, preferring earlier lengths in `histogram`.

    `reachable_sums` is a bitset in which bit `s` is set if a subset of the items seen so far sums to `s`.
    """
    capacity_mask = (2 << capacity) - 1
    reachable_sums, steps = 1, []
    for length, count in histogram.items():
        for _ in range(min(count, capacity // length)):
            steps.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break
    selected = Counter()
    remaining_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not previous_sums >> remaining_sum & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected
