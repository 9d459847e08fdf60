"""Count the vehicles required using first-fit decreasing bin packing over a weight histogram."""

from array import array
from bisect import bisect_right
from collections.abc import Iterable, MutableSequence, Sequence
from itertools import chain, groupby
from operator import itemgetter


def pack_pools(
    entries: Iterable[tuple[int, int, int, int]],
) -> tuple[Sequence[int], Sequence[int]]:
    """Return pool IDs and their vehicle counts, given ``(pool, capacity, weight, count)`` sorted by pool and weight."""
    pool_ids, vehicle_counts = array("q"), array("q")
    for (pool_id, capacity), histogram in groupby(entries, itemgetter(0, 1)):
        weights = _compact_int_array((), capacity)
        counts = array("q")
        for _, _, weight, count in histogram:
            weights.append(weight)
            counts.append(count)
        pool_ids.append(pool_id)
        vehicle_counts.append(vehicles_needed(capacity, weights, counts))
    return pool_ids, vehicle_counts


def vehicles_needed(
    capacity: int, weights: Sequence[int], counts: Sequence[int]
) -> int:
    """Return the number of vehicles needed to pack ``counts[i]`` loads of each weight ``weights[i]``.

    Weights must be ascending, positive and at most ``capacity``. First-fit decreasing is equivalent to filling one
    vehicle at a time with the heaviest loads that still fit. Each packing pattern repeats until one of its weights
    has too few loads left, so runtime depends on the number of distinct weights rather than the number of loads.
    """
    # Index 0 is a sentinel for "no load fits". An exhausted weight points to a lighter one, as in union-find.
    weights, remaining = _compact_int_array(chain([0], weights), capacity), array(
        "q", chain([0], counts)
    )
    parent = array("q", range(len(weights)))

    def find_heaviest_fit(free_capacity: int, end_idx: int) -> int:
        idx = bisect_right(weights, free_capacity, hi=end_idx) - 1
        while parent[idx] != idx:
            parent[idx] = parent[parent[idx]]
            idx = parent[idx]
        return idx

    vehicle_count = 0
    while idx := find_heaviest_fit(capacity, len(weights)):
        pattern, free_capacity = {}, capacity
        while idx:
            pattern[idx] = min(remaining[idx], free_capacity // weights[idx])
            free_capacity -= pattern[idx] * weights[idx]
            idx = find_heaviest_fit(free_capacity, idx)
        repeats = min(
            remaining[idx] // load_count for idx, load_count in pattern.items()
        )
        vehicle_count += repeats
        for idx, load_count in pattern.items():
            remaining[idx] -= repeats * load_count
            if not remaining[idx]:
                parent[idx] = idx - 1
    return vehicle_count


def _compact_int_array(values: Iterable[int], max_value: int) -> MutableSequence[int]:
    """Store the values in an int64 array, or in a list if ``max_value`` would overflow."""
    return array("q", values) if max_value < 2**63 else list(values)
