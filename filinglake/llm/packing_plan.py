"""Plan sequence packing from the histogram of chunk lengths alone.

A configuration is a multiset of lengths that fits in one sequence. The configuration LP minimises
the fractional number of sequences needed to cover the histogram (Gilmore and Gomory, 1961). It is
solved by multiplicative weights (Young, "Sequential and Parallel Algorithms for Mixed Packing and
Covering", 2001): a length's price decays exponentially as its demand is covered, and a knapsack
finds the highest-value configurations. Time and memory scale with capacity, not corpus size.
"""

import bisect
import math
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# The chunk lengths in one sequence, in descending order.
Configuration = tuple[int, ...]

# Maximum fraction of any length's demand that one step may cover.
STEP_SIZE = 0.5

# A length's price decays by a factor of exp(PRICE_DECAY) by the time it is fully covered.
PRICE_DECAY = 0.1

# Accept a configuration if its value is at least this fraction of the last knapsack optimum.
GOOD_ENOUGH_RATIO = 0.9

# Rounding leaves chunks unassigned, so the LP is solved this many times on the remaining demand.
MAX_LP_SOLVES = 3


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, covering the histogram exactly."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    plan: Counter[Configuration] = Counter()
    for _ in range(MAX_LP_SOLVES):
        plan += _round_solution(solve_lp_relaxation(remaining), remaining)
    return _best_fit_remaining(plan, remaining)


def solve_lp_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return a fractional packing. ``demand[n]`` counts chunks of length ``n``, up to capacity."""
    capacity = len(demand) - 1
    demand_counts = demand.tolist()
    uncovered = (demand > 0).astype(float).tolist()
    prices = [length * fraction for length, fraction in enumerate(uncovered)]
    solution: dict[Configuration, float] = defaultdict(float)
    while any(uncovered):
        price_array = np.array(prices)
        best_value, last_item = _solve_knapsack(price_array)
        min_value = GOOD_ENOUGH_RATIO * best_value[capacity]
        # Reuse one DP table: pair each length with the best packing of the remaining space.
        for first in np.flatnonzero(
            (price_array > 0) & (price_array + best_value[::-1] >= min_value)
        )[::-1].tolist():
            lengths, space = [first], capacity - first
            while uncovered[last_item[space]]:
                lengths.append(last_item[space])
                space -= last_item[space]
            if (
                last_item[space]
                or not uncovered[first]
                or sum(prices[n] for n in lengths) < min_value
            ):
                continue
            length_counts = Counter(lengths)
            increment = min(
                min(STEP_SIZE, uncovered[size]) * demand_counts[size] / n
                for size, n in length_counts.items()
            )
            solution[tuple(sorted(lengths, reverse=True))] += increment
            for length, n in length_counts.items():
                covered = increment * n / demand_counts[length]
                uncovered[length] -= covered
                prices[length] *= math.exp(-PRICE_DECAY * covered)
                if uncovered[length] < 1e-12:
                    uncovered[length] = prices[length] = 0.0
    return solution


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the optimal value and last length added for each capacity, or 0 if nothing fits."""
    best_value = np.zeros(len(prices))
    last_item = [0] * len(prices)
    reversed_prices = np.where(prices > 0, prices, -np.inf)[::-1].copy()
    for space in range(int(np.flatnonzero(prices)[0]), len(prices)):
        values = best_value[:space] + reversed_prices[-space - 1 : -1]
        remainder = int(values.argmax())
        best_value[space], last_item[space] = values[remainder], space - remainder
    return best_value, last_item


def _round_solution(
    solution: Mapping[Configuration, float], remaining: np.ndarray
) -> Counter[Configuration]:
    """Round to integer counts, capped by the available chunks. Updates ``remaining`` in place."""
    plan: Counter[Configuration] = Counter()
    for configuration in sorted(solution, reverse=True):
        length_counts = Counter(configuration)
        max_count = min(
            int(remaining[length]) // n for length, n in length_counts.items()
        )
        if count := min(max_count, math.floor(solution[configuration] + 0.5)):
            plan[configuration] = count
            for length, n in length_counts.items():
                remaining[length] -= count * n
    return plan


def _best_fit_remaining(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Pack the chunks left over after rounding, using best-fit decreasing."""
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan.items()
    )
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_chunks = int(remaining[length])
        while n_chunks:
            idx = bisect.bisect_left(groups, (length,))
            space, lengths, count = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), n_chunks)
            )
            per_sequence = min(space // length, n_chunks)
            n_filled = min(count, n_chunks // per_sequence)
            n_chunks -= n_filled * per_sequence
            new_lengths = tuple(
                sorted(lengths + (length,) * per_sequence, reverse=True)
            )
            bisect.insort(
                groups, (space - per_sequence * length, new_lengths, n_filled)
            )
            if lengths and n_filled < count:
                bisect.insort(groups, (space, lengths, count - n_filled))
    merged: Counter[Configuration] = Counter()
    for _, lengths, count in groups:
        merged[lengths] += count
    return merged
