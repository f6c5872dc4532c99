"""Plan sequence packing from the length histogram alone, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of sequences that
cover the demand for each length (Gilmore and Gomory, 1961). Its size depends on the capacity, not on the corpus.
"""

from collections import Counter

import numpy as np

# (length, count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# The cost of a pricing pass is proportional to the number of distinct lengths, so fewer lengths get more passes.
_FEWEST_PASSES = 12
_MOST_PASSES = 60
_LENGTH_PASSES = 25_000
_UPDATES_PER_PASS = 100
_WEIGHT_STEP = 0.0005
_COMPANION_DRAWS = 8
_ROUNDING_SHARES = (1.0, 0.97, 0.85)


def _add_pieces(config: Configuration, *lengths: int) -> Configuration:
    """Return ``config`` with one piece added for each of ``lengths``, ignoring zeros."""
    counts = dict(config)
    for length in filter(None, lengths):
        counts[length] = counts.get(length, 0) + 1
    return tuple(sorted(counts.items(), reverse=True))


def _knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[Configuration]]:
    """Solve the unbounded knapsack, returning the maximum total price and its configuration for every capacity."""
    best_values = np.zeros(len(prices))
    best_configs = [()]
    for capacity in range(1, len(prices)):
        candidate_values = prices[1 : capacity + 1] + best_values[capacity - 1 :: -1]
        best_length = int(candidate_values.argmax()) + 1
        best_values[capacity] = candidate_values[best_length - 1]
        best_configs.append(
            _add_pieces(
                best_configs[capacity - best_length],
                best_length if prices[best_length] else 0,
            )
        )
    return best_values, best_configs


def _best_single_piece(prices: np.ndarray) -> tuple[np.ndarray, list[Configuration]]:
    """Solve the same problem as :func:`_knapsack`, limited to at most one piece."""
    best_values = np.maximum.accumulate(prices)
    best_lengths = np.maximum.accumulate(
        np.arange(len(prices)) * (prices == best_values) * (prices > 0)
    )
    return best_values, [_add_pieces((), length) for length in best_lengths.tolist()]


def _find_profitable_configurations(
    prices: np.ndarray, demand: np.ndarray, rng: np.random.Generator
) -> set[Configuration]:
    """Run the pricing step: extend each length by knapsack and keep configurations with a total price of at least 1.

    The highest-priced configurations rely on the same few lengths, whose demand is soon exhausted. So each length is
    also tried with pieces sampled from the demand (the last being the best of several) and a single-piece completion.
    """
    capacity = len(prices) - 1
    cumulative_demand = np.cumsum(demand)
    configs = set()
    mean_length = demand @ np.arange(capacity + 1) / cumulative_demand[-1]

    def remaining_capacity(pieces: np.ndarray) -> np.ndarray:
        return capacity - pieces.sum(1, keepdims=True)

    def sample_lengths(pieces: np.ndarray, num_samples: int) -> np.ndarray:
        return np.searchsorted(
            cumulative_demand,
            rng.random((len(pieces), num_samples))
            * cumulative_demand[remaining_capacity(pieces)],
        )

    singletons = sampled_pieces = np.flatnonzero(demand)[:, None]
    while (has_capacity := remaining_capacity(sampled_pieces) > 3 * mean_length).any():
        sampled_pieces = np.hstack(
            [sampled_pieces, sample_lengths(sampled_pieces, 1) * has_capacity]
        )
    for best_values, best_configs in (_knapsack(prices), _best_single_piece(prices)):
        for pieces, candidates in (
            (singletons, 0 * singletons),
            (sampled_pieces, sample_lengths(sampled_pieces, _COMPANION_DRAWS)),
        ):
            total_prices = (
                prices[pieces].sum(1, keepdims=True)
                + prices[candidates]
                + best_values[remaining_capacity(pieces) - candidates]
            )
            prefixes = np.column_stack(
                [pieces, candidates[np.arange(len(candidates)), total_prices.argmax(1)]]
            )
            configs.update(
                _add_pieces(best_configs[-1 - sum(prefix)], *prefix)
                for prefix in prefixes[total_prices.max(1) > 1 - 1e-9].tolist()
            )
    return configs


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return the fractional usage of each configuration, where ``demand[length]`` is the piece count per length.

    Uses multiplicative weights: a length's weight rises while it is under-covered and falls while it is over-covered.
    Its price is the weight times its demand-to-coverage ratio. Each configuration's usage is multiplied by its total
    price, so those priced below 1 decay. Between updates, pricing adds configurations that the current prices favour.
    """
    capacity = len(demand) - 1
    rng = np.random.default_rng(0)
    prices = weights = np.arange(capacity + 1) / capacity * (demand > 0)
    solution = {
        _add_pieces((), length): 1e-6 * demand[length]
        for length in np.flatnonzero(demand).tolist()
    }
    for _ in range(
        np.clip(_LENGTH_PASSES // len(solution), _FEWEST_PASSES, _MOST_PASSES)
        if solution
        else 0
    ):
        new_configs = sorted(
            _find_profitable_configurations(prices, demand, rng).difference(solution)
        )
        solution |= {
            config: 0.003 * min(demand.item(length) / count for length, count in config)
            for config in new_configs
        }
        usages = np.array(list(solution.values()))
        config_indices = np.repeat(
            np.arange(len(solution)), [len(config) for config in solution]
        )
        lengths, counts = (
            np.array(
                [value for config in solution for pair in config for value in pair]
            )
            .reshape(-1, 2)
            .T.copy()
        )
        for _ in range(_UPDATES_PER_PASS):
            demand_ratio = demand / np.maximum(
                np.bincount(lengths, usages[config_indices] * counts, capacity + 1),
                1e-12,
            )
            prices = weights * demand_ratio
            usages *= np.bincount(config_indices, prices[lengths] * counts)
            weights = weights * np.clip(demand_ratio, 0.5, 2) ** _WEIGHT_STEP
        keep_mask = (
            np.bincount(
                config_indices, usages[config_indices] * counts / demand[lengths]
            )
            > 1e-3
        )
        solution = {
            config: usage
            for config, usage, keep in zip(solution, usages.tolist(), keep_mask)
            if keep
        }
    return solution


def _best_fit_for_longest(remaining_demand: np.ndarray) -> Configuration:
    """Pack the longest remaining piece with the pieces that best fill its sequence, trying longer ones first."""
    longest = int(np.flatnonzero(remaining_demand)[-1])
    remaining_capacity = len(remaining_demand) - 1 - longest
    # Subset-sum bitsets: bit n is set if a subset of the candidates so far sums to n.
    candidates, subset_sums = [], [1]
    for length in np.flatnonzero(remaining_demand[: remaining_capacity + 1])[
        ::-1
    ].tolist():
        for _ in range(
            min(
                remaining_demand[length] - (length == longest),
                remaining_capacity // length,
            )
        ):
            candidates.append(length)
            subset_sums.append(
                (subset_sums[-1] | subset_sums[-1] << length)
                & (2 << remaining_capacity) - 1
            )
        if subset_sums[-1] >> remaining_capacity:
            break
    selected = []
    total = subset_sums.pop().bit_length() - 1
    for length, previous_sums in zip(reversed(candidates), reversed(subset_sums)):
        if not previous_sums >> total & 1:
            selected.append(length)
            total -= length
    return _add_pieces((), longest, *selected)


def _round_solution(
    solution: dict[Configuration, float], scale: float, demand: np.ndarray
) -> Counter[Configuration]:
    remaining_demand = demand.astype(np.int64)
    plan = Counter()

    def allocate(config: Configuration, max_sequences: int) -> None:
        if num_sequences := min(
            max_sequences,
            *(remaining_demand.item(length) // count for length, count in config),
        ):
            plan[config] += num_sequences
            for length, count in config:
                remaining_demand[length] -= num_sequences * count

    for config, usage in sorted(solution.items(), key=lambda item: -item[1]):
        allocate(config, int(scale * usage))
    while remaining_demand.any():
        allocate(_best_fit_for_longest(remaining_demand), int(remaining_demand.max()))
    return plan


def plan_sequences(demand: np.ndarray) -> dict[Configuration, int]:
    """Return the number of sequences per configuration needed to meet ``demand`` exactly.

    The fractional solution is rounded down, and the residual demand is packed best fit, longest piece first. A larger
    residual is easier to pack without waste, so slightly scaled-down solutions are also tried.
    """
    solution = solve_relaxation(demand)
    return min(
        (_round_solution(solution, scale, demand) for scale in _ROUNDING_SHARES),
        key=Counter.total,
    )
