"""Minimum-cost flow solver for moving bytes from source shards to target shards with fixed capacities."""

import numpy as np

# The (source shard, target shard) transfers of an augmenting path, in reverse order.
Route = list[tuple[int, int]]


def solve_min_cost_transfers(
    sizes: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the bytes to move from each source shard (row) to each target shard (column) at minimum total cost.

    ``costs`` are non-negative integers per byte. Uses successive shortest paths: each iteration runs Bellman-Ford to
    find the cheapest augmenting path from a shard with remaining supply to one with spare capacity, which may reverse
    earlier transfers, and pushes as much flow along it as possible.
    """
    supply = np.array(sizes, np.int64)
    spare_capacity = np.array(capacities, np.int64)
    if supply.sum() > spare_capacity.sum():
        raise ValueError(
            f"The new shards hold {spare_capacity.sum()} bytes, but there are {supply.sum()}"
        )
    flow = np.zeros(costs.shape, np.int64)

    def augment_flow(route: Route) -> None:
        """Push flow along ``route``; each transfer after the first diverts bytes from the previous one's target."""
        (_, last_dst), (first_src, _) = route[0], route[-1]
        reverse_edges = [
            (src, prev_dst) for (src, _), (_, prev_dst) in zip(route, route[1:])
        ]
        bottleneck = min(
            supply[first_src],
            spare_capacity[last_dst],
            *(flow[edge] for edge in reverse_edges),
        )
        supply[first_src] -= bottleneck
        spare_capacity[last_dst] -= bottleneck
        for edges, delta in ((route, bottleneck), (reverse_edges, -bottleneck)):
            for edge in edges:
                flow[edge] += delta

    while supply.any():
        route, route_cost = _find_min_cost_route(
            supply > 0, spare_capacity > 0, flow > 0, costs
        )
        augment_flow(route)
        # Path costs never decrease, so every direct transfer with this cost is also a shortest path.
        for src in np.flatnonzero(supply):
            for dst in np.flatnonzero(
                (costs[src] == route_cost) & (spare_capacity > 0)
            ):
                augment_flow([(src, dst)])
                if not supply[src]:
                    break
    return flow


def _find_min_cost_route(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    has_flow: np.ndarray,
    costs: np.ndarray,
) -> tuple[Route, float]:
    src_dist = np.where(has_supply, 0.0, np.inf)
    dst_dist = np.full(len(has_capacity), np.inf)
    src_parent = np.full(len(has_supply), -1)
    dst_parent = np.full(len(has_capacity), -1)
    frontier = np.flatnonzero(has_supply)
    while len(frontier):
        forward = src_dist[frontier, None] + costs[frontier]
        improved = forward.min(axis=0) < dst_dist
        dst_dist[improved], dst_parent[improved] = (
            forward.min(axis=0)[improved],
            frontier[forward.argmin(axis=0)][improved],
        )
        backward = np.where(has_flow, dst_dist - costs, np.inf)
        frontier = np.flatnonzero(backward.min(axis=1) < src_dist)
        src_dist[frontier], src_parent[frontier] = backward[frontier].min(
            axis=1
        ), backward[frontier].argmin(axis=1)
    dst = np.where(has_capacity, dst_dist, np.inf).argmin()
    route, route_cost = [], dst_dist[dst]
    while dst >= 0:
        route.append((dst_parent[dst], dst))
        dst = src_parent[dst_parent[dst]]
    return route, route_cost
