"""Bin packing on a histogram of lengths, by solving and then rounding a configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimizes the number of bins needed to cover
the histogram, allowing fractional configurations. The multiplicative weights method maintains a price per length.
Each step solves a knapsack to find the highest-value configurations, uses them, and lowers the prices of the
lengths they cover. The running time depends only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import chain

import numpy as np

from tracemill.llm.arrays import lengths_to_offsets

Configuration = tuple[int, ...]

# Optimality tolerance for a configuration, as a fraction of a bin's value. It shrinks as the prices converge.
_FIRST_TOLERANCE, _LAST_TOLERANCE = 0.1, 0.001


def plan_bins(demand: np.ndarray, steps: int = 160) -> Counter[Configuration]:
    """Return the number of bins per configuration needed to pack exactly ``demand[length]`` items of each length.

    The capacity is the last index of ``demand``. The fractional solution is rounded to whole bins, and
    the remaining items are packed by best-fit decreasing. The best of three roundings is returned:
    all configurations, only those that fill a bin, and only the integer parts of the bin counts.
    """
    lp_solution = solve_configuration_lp(demand, steps)
    full_bins = {
        lengths: fraction
        for lengths, fraction in lp_solution.items()
        if sum(lengths) == len(demand) - 1
    }
    floored = {
        lengths: int(fraction)
        for lengths, fraction in lp_solution.items()
        if fraction >= 1
    }
    return min(
        (
            _round_lp_solution(solution, demand)
            for solution in (lp_solution, full_bins, floored)
        ),
        key=Counter.total,
    )


def _round_lp_solution(
    lp_solution: Mapping[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round to whole bins, carrying any rounding error or shortfall over to the next, similar configuration."""
    remaining = demand.tolist()
    bins = Counter()
    carry = 0.0
    for configuration, fraction in sorted(lp_solution.items(), reverse=True):
        carry += fraction
        count = min(
            round(carry),
            *(
                remaining[length] // configuration.count(length)
                for length in set(configuration)
            )
        )
        if count > 0:
            carry -= count
            bins[configuration] = count
            for length in configuration:
                remaining[length] -= count
    return add_by_best_fit(bins, remaining)


def solve_configuration_lp(
    demand: np.ndarray, steps: int
) -> dict[Configuration, float]:
    """Return fractional bin counts that approximately cover the demand.

    The first half of the steps is a warm-up for the prices to converge, and the rest are averaged.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return {}
    prices = np.arange(capacity + 1) * (demand > 0) / capacity
    inverse_demand = 1 / np.maximum(demand, 1)
    rng = np.random.default_rng(0)
    total_amounts = defaultdict(float)
    total_coverage = np.zeros(capacity + 1)
    warmup_tolerances = np.geomspace(
        _FIRST_TOLERANCE, _LAST_TOLERANCE, steps // 2, endpoint=False
    )
    for tolerance in [
        *warmup_tolerances,
        *[_LAST_TOLERANCE] * (steps - len(warmup_tolerances)),
    ]:
        knapsack_solutions = _solve_unbounded_knapsack(
            prices, demand, tolerance / 4, rng
        )
        configurations = [
            (length, *knapsack_solutions[capacity - length])
            for length in lengths.tolist()
        ]
        sizes = np.array([len(configuration) for configuration in configurations])
        item_lengths = np.fromiter(chain.from_iterable(configurations), np.int64)
        offsets = lengths_to_offsets(sizes)[:-1]
        values = np.add.reduceat(prices[item_lengths], offsets)

        # Weight configurations by how close they are to the best value, without exceeding any length's demand.
        amounts = demand[lengths] / sizes * np.exp((values - values.max()) / tolerance)
        coverage = (
            np.bincount(item_lengths, np.repeat(amounts, sizes), capacity + 1)
            * inverse_demand
        )
        amounts /= np.maximum.reduceat(coverage[item_lengths], offsets).clip(min=1)
        coverage = (
            np.bincount(item_lengths, np.repeat(amounts, sizes), capacity + 1)
            * inverse_demand
        )
        prices *= np.exp(-tolerance * coverage) / values.max()
        if tolerance == _LAST_TOLERANCE:
            total_coverage += coverage
            for configuration, amount in zip(configurations, amounts.tolist()):
                total_amounts[tuple(sorted(configuration, reverse=True))] += amount
    mean_coverage = np.average(total_coverage, weights=prices * demand)
    return {
        configuration: amount / mean_coverage
        for configuration, amount in total_amounts.items()
    }


def _solve_unbounded_knapsack(
    prices: np.ndarray, demand: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[Configuration]:
    """Solve the unbounded knapsack by dynamic programming, returning the best configuration for each capacity.

    Near-ties, within about ``tolerance``, are sampled in proportion to demand so that each step uses many lengths.
    """
    capacity = len(prices) - 1
    biased_prices = prices + tolerance * np.log(demand + 1e-9)
    noise = tolerance * rng.gumbel(size=8 * capacity)
    # A length with zero demand represents unused space.
    items = [(length,) if count else () for length, count in enumerate(demand.tolist())]
    best_values = np.zeros(capacity + 1)
    solutions = [()]
    for size, shift in enumerate(rng.integers(7 * capacity, size=capacity).tolist(), 1):
        length = 1 + int(
            (
                biased_prices[1 : size + 1]
                + best_values[size - 1 :: -1]
                + noise[shift : shift + size]
            ).argmax()
        )
        best_values[size] = prices[length] + best_values[size - length]
        solutions.append(solutions[size - length] + items[length])
    return solutions


def add_by_best_fit(
    bins: Counter[Configuration], demand: list[int]
) -> Counter[Configuration]:
    """Return the bins after packing ``demand`` by best-fit decreasing. Identical bins are filled in one step."""
    capacity = len(demand) - 1
    bins_by_gap = defaultdict(Counter)
    for configuration, count in bins.items():
        bins_by_gap[capacity - sum(configuration)][configuration] = count
    bins_by_gap[capacity][()] = sum(demand)
    gaps = sorted(bins_by_gap)

    def add_bins(configuration: Configuration, count: int) -> None:
        gap = capacity - sum(configuration)
        if count and not bins_by_gap[gap]:
            insort(gaps, gap)
        if count:
            bins_by_gap[gap][configuration] += count

    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            gap = gaps[bisect_left(gaps, length)]
            configuration, count = bins_by_gap[gap].popitem()
            if not bins_by_gap[gap]:
                gaps.remove(gap)
            items_per_bin = min(gap // length, remaining)
            filled_count = min(count, remaining // items_per_bin)
            add_bins(configuration, count - filled_count)
            add_bins(configuration + (length,) * items_per_bin, filled_count)
            remaining -= filled_count * items_per_bin
    return Counter(
        {
            lengths: count
            for group in bins_by_gap.values()
            for lengths, count in group.items()
            if lengths
        }
    )
