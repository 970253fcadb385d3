"""Compute per-source token quotas and allocate them across document pools.

A *pool* is the set of documents that belong to the same sources. This module works only on
per-source and per-pool totals, never on individual documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

Source = str | None

# Number of times a pool's per-token cost increases within each pass over the pool.
_COST_TIERS = 8


class Pool(NamedTuple):
    """The documents that belong to exactly these sources, and their total size."""

    sources: tuple[Source, ...]
    size: int


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_repeats * size``."""
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        filter(exact_weights.get, sizes), key=lambda s: sizes[s] / exact_weights[s]
    ):
        target = min(
            remaining_budget * exact_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def min_cost_max_flow(
    pools: Sequence[Pool], quotas: Mapping[Source, int], max_repeats: int
) -> list[dict[Source, int]]:
    """Return the tokens each pool supplies to each of its sources in a min-cost max-flow solution.

    A pool's supply is split into tiers of increasing cost, so its cost is convex in the number of
    repeats. All other edges have zero cost, so an augmenting path costs the same as its first edge.
    Successive shortest paths therefore reduces to enabling the tiers in order and augmenting until
    no path remains. A path may reroute a source's flow from one pool to another.
    """
    network = _FlowNetwork(pools, quotas)
    for tier in range(1, max_repeats * _COST_TIERS + 1):
        for index, pool in enumerate(pools):
            residual_supply = pool.size * tier // _COST_TIERS - sum(
                network.flows[index].values()
            )
            while residual_supply and (
                pushed := network.augment(index, residual_supply)
            ):
                residual_supply -= pushed
    return network.flows


class _FlowNetwork:
    """Tracks the flow from pools to sources and each source's unmet demand."""

    def __init__(self, pools: Sequence[Pool], quotas: Mapping[Source, int]):
        self.flows = [dict.fromkeys(pool.sources, 0) for pool in pools]
        self._lacking = defaultdict(int, quotas)
        self._dead_ends: set[Source] = set()
        self._pools_of = defaultdict(list)
        for index, pool in enumerate(pools):
            for source in pool.sources:
                self._pools_of[source].append(index)

    def augment(self, start_pool: int, limit: int) -> int:
        """Push up to ``limit`` from a pool along one augmenting path and return the amount pushed."""
        path = self._path_from(start_pool)
        if not path:
            return 0
        end_source = path[-1][1]
        reverse_edges = [
            (pool, source) for (_, source), (pool, _) in zip(path, path[1:])
        ]
        amount = min(
            limit,
            self._lacking[end_source],
            *(self.flows[p][s] for p, s in reverse_edges),
        )
        for pool, source in path:
            self.flows[pool][source] += amount
        for pool, source in reverse_edges:
            self.flows[pool][source] -= amount
        self._lacking[end_source] -= amount
        return amount

    def _path_from(self, start_pool: int) -> list[tuple[int, Source]]:
        """Return the forward edges of a shortest path from a pool to a source with unmet demand."""
        queue = deque([(start_pool, [])])
        seen_pools = {start_pool}
        seen_sources = set()
        while queue:
            pool, path = queue.popleft()
            for source in self.flows[pool]:
                if self._lacking[source]:
                    return [*path, (pool, source)]
                if source in seen_sources or source in self._dead_ends:
                    continue
                seen_sources.add(source)
                for next_pool in self._pools_of[source]:
                    if self.flows[next_pool][source] and next_pool not in seen_pools:
                        seen_pools.add(next_pool)
                        queue.append((next_pool, [*path, (pool, source)]))
        self._dead_ends |= seen_sources
        return []
