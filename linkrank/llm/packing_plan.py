"""Compute a bin packing plan that aims for the fewest sequences, using only the histogram of chunk lengths.

A configuration is a multiset of lengths that fits in one sequence. The linear program (LP) chooses a usage count for
each configuration, minimizing the total while covering the demand for every length. Its size depends on the capacity,
not on the corpus. A histogram has an entry for each length from 0 to the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain

import numpy as np

Configuration = tuple[int, ...]
Plan = Counter[Configuration]
Usage = dict[Configuration, float]

_OPENING_PASSES = 8
_PRICING_PASSES = 32
_CLOSING_PASSES = 6
_UPDATES_PER_PASS = 50
_NUM_PARTNER_CANDIDATES = 8
_PRICE_STEP, _USAGE_STEP = 0.002, 20.0
_MIN_USAGE = 1e-3

# A usage count is rounded up if its fractional part reaches the threshold. Every threshold is tried, and the plan with
# the fewest sequences is kept.
_ROUNDING_THRESHOLDS = (0.02, 0.1, 0.3, 0.5, 0.75, 1.0)


def plan_packing(histogram: np.ndarray) -> Plan:
    """Return the number of sequences to build per configuration. The plan covers the histogram exactly."""
    usage = solve_relaxation(histogram)
    return min(
        (
            _round_usage(usage, histogram, threshold)
            for threshold in _ROUNDING_THRESHOLDS
        ),
        key=Counter.total,
    )


def solve_relaxation(histogram: np.ndarray) -> Usage:
    """Approximate the LP relaxation with multiplicative weights and return the fractional usage per configuration.

    Each length has a dual price, which rises when the length is under-covered and falls when it is over-covered. A
    configuration's usage rises while its total price exceeds the cost of one sequence. Between rounds of updates,
    column generation solves a knapsack problem to add the highest-value configurations, and unused ones are pruned.
    """
    if not histogram.any():
        return {}
    prices = np.where(histogram > 0, np.linspace(0, 1, len(histogram)), 0.0)
    rng = np.random.default_rng(0)
    counts = histogram.tolist()
    usage = {}
    for iteration in range(1, _PRICING_PASSES + _CLOSING_PASSES + 1):
        if iteration <= _PRICING_PASSES:
            for configuration in _find_best_configurations(prices, histogram, rng):
                max_usage = min(
                    counts[length] / n_per_sequence
                    for length, n_per_sequence in Counter(configuration).items()
                )
                usage.setdefault(configuration, max_usage / (3 * iteration))
        # Wait until there are enough configurations to choose from; earlier price updates would have to be undone.
        if iteration > _OPENING_PASSES:
            usage = _update_weights(usage, prices, histogram)
    return usage


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[Configuration]]:
    """Return the maximum total price for each capacity and the lengths that achieve it. Ties prefer longer lengths."""
    best_values = np.zeros(len(prices))
    solutions = [()]
    for capacity in range(1, len(prices)):
        candidate_values = best_values[:capacity] + prices[capacity:0:-1]
        remainder = int(np.argmax(candidate_values >= candidate_values.max() - 1e-12))
        best_values[capacity] = candidate_values[remainder]
        solutions.append(
            (capacity - remainder, *solutions[remainder])
            if prices[capacity - remainder]
            else solutions[remainder]
        )
    return best_values, solutions


def _find_best_configurations(
    prices: np.ndarray, histogram: np.ndarray, rng: np.random.Generator
) -> list[Configuration]:
    """Generate one configuration per length: that length, a partner length, and the knapsack solution for the rest.

    The knapsack alone would fill every configuration with the same few lengths, so the partner is the best candidate
    from a small random sample.
    """
    best_values, solutions = solve_knapsack(prices)
    lengths = np.flatnonzero(histogram)
    free_space = len(histogram) - 1 - lengths
    cumulative_tokens = np.cumsum(histogram * np.arange(len(histogram), dtype=float))
    partners = np.searchsorted(
        cumulative_tokens,
        rng.random((_NUM_PARTNER_CANDIDATES, len(lengths)))
        * cumulative_tokens[free_space],
    )
    partners = partners[
        np.argmax(prices[partners] + best_values[free_space - partners], axis=0),
        np.arange(len(lengths)),
    ]
    partners[rng.random(len(lengths)) < 1 / _NUM_PARTNER_CANDIDATES] = 0
    return [
        tuple(
            sorted(filter(None, (length, partner, *solutions[remainder])), reverse=True)
        )
        for length, partner, remainder in zip(
            lengths.tolist(), partners.tolist(), (free_space - partners).tolist()
        )
    ]


def _update_weights(usage: Usage, prices: np.ndarray, histogram: np.ndarray) -> Usage:
    """Update ``prices`` in place and return the new usage counts."""
    configuration_indices = np.repeat(np.arange(len(usage)), list(map(len, usage)))
    lengths = np.fromiter(chain.from_iterable(usage), np.int64)
    usage_counts, capacity_fractions = np.fromiter(usage.values(), float), np.arange(
        len(histogram)
    ) / (len(histogram) - 1)
    for _ in range(_UPDATES_PER_PASS):
        coverage = np.bincount(
            lengths, usage_counts[configuration_indices], len(histogram)
        )
        shortage = np.clip(np.log((histogram + 1e-9) / (coverage + 1e-9)), -2, 2)
        prices *= np.exp(_PRICE_STEP * shortage)
        gain = (
            np.bincount(
                configuration_indices,
                (_USAGE_STEP * prices + capacity_fractions * shortage)[lengths],
            )
            - _USAGE_STEP
        )
        usage_counts = np.maximum(usage_counts * np.exp(np.minimum(gain, 2)), 1e-12)
    return {
        configuration: count
        for configuration, count in zip(usage, usage_counts.tolist())
        if count > _MIN_USAGE
    }


def _round_usage(usage: Usage, histogram: np.ndarray, threshold: float) -> Plan:
    """Floor usage counts, add one where the fractional part reaches ``threshold``, and pack the rest with best fit."""
    remaining, plan = histogram.tolist(), Counter()
    floored_usage = [
        (configuration, int(count))
        for configuration, count in usage.items()
        if count >= 1
    ]
    by_fraction = sorted(usage, key=lambda configuration: -(usage[configuration] % 1))
    for configuration, n_requested in [
        *floored_usage,
        *(
            (candidate, 1)
            for candidate in by_fraction
            if usage[candidate] % 1 >= threshold
        ),
    ]:
        if n_allocated := min(
            n_requested,
            *(
                remaining[length] // configuration.count(length)
                for length in set(configuration)
            ),
        ):
            plan[configuration] += n_allocated
            for length in configuration:
                remaining[length] -= n_allocated
    return pack_best_fit(remaining, plan)


def pack_best_fit(histogram: list[int], plan: Plan) -> Plan:
    """Add chunks to a plan using best-fit decreasing. Identical sequences are processed as a group."""
    capacity = len(histogram) - 1
    groups = sorted(
        (capacity - sum(configuration), configuration, count)
        for configuration, count in plan.items()
    )
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_index = bisect_left(groups, (length,))
            free_space, configuration, count = (
                groups.pop(best_index)
                if best_index < len(groups)
                else (capacity, (), remaining)
            )
            n_per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // n_per_sequence)
            insort(
                groups,
                (
                    free_space - n_per_sequence * length,
                    configuration + (length,) * n_per_sequence,
                    n_filled,
                ),
            )
            if configuration and n_filled < count:
                insort(groups, (free_space, configuration, count - n_filled))
            remaining -= n_per_sequence * n_filled
    updated_plan = Counter()
    for _, configuration, count in groups:
        updated_plan[tuple(sorted(configuration, reverse=True))] += count
    return updated_plan
