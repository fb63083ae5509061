"""Solve the transportation problem on a sparse network using successive shortest paths.

Only routes with an explicit cost get a direct edge. All others pass through a single hub, so the network grows with
the sum of the source and sink shard counts rather than their product.
"""

import math
from collections import Counter, deque
from collections.abc import Mapping, Sequence

Route = tuple[int, int]


class _ResidualNetwork:
    """A residual network in which edge ``e ^ 1`` is the reverse of edge ``e``, with the negated cost.

    ``leaving`` is the adjacency list. ``head``, ``room`` and ``price`` hold each edge's target node, residual capacity
    and unit cost.
    """

    def __init__(self, num_nodes: int):
        self.leaving: list[list[int]] = [[] for _ in range(num_nodes)]
        self.head, self.room, self.price = [], [], []

    def add(self, tail: int, head: int, capacity: int, cost: int = 0) -> int:
        """Add an edge and its reverse, and return the index of the forward edge."""
        edge = len(self.head)
        self.leaving[tail].append(edge)
        self.leaving[head].append(edge + 1)
        self.head += head, tail
        self.room += capacity, 0
        self.price += cost, -cost
        return edge

    def flow(self, edge: int) -> int:
        """Return the current flow on an edge."""
        return self.room[edge ^ 1]

    def distances(self, start: int) -> list[float]:
        """Return the shortest-path cost to each node, using queue-based Bellman-Ford."""
        distance = [math.inf] * len(self.leaving)
        in_queue = {start}
        queue = deque([start])
        distance[start] = 0
        while queue:
            in_queue.remove(node := queue.popleft())
            for edge in self.leaving[node]:
                if (
                    self.room[edge]
                    and distance[node] + self.price[edge]
                    < distance[head := self.head[edge]]
                ):
                    distance[head] = distance[node] + self.price[edge]
                    if head not in in_queue:
                        in_queue.add(head)
                        queue.append(head)
        return distance

    def fill_cheapest_paths(self, start: int, end: int) -> int:
        """Augment along shortest paths, reusing each edge until it is blocked, and return the flow added."""
        distance = self.distances(start)
        remaining_edges = [edges[::-1] for edges in self.leaving]
        path, on_path, total_flow = [], {start}, 0
        while remaining_edges[start]:
            node = self.head[path[-1]] if path else start
            if node == end:
                total_flow += (bottleneck := min(self.room[edge] for edge in path))
                for edge in path:
                    self.room[edge] -= bottleneck
                    self.room[edge ^ 1] += bottleneck
                path, on_path = [], {start}
            elif not remaining_edges[node]:
                on_path.remove(node)
                remaining_edges[self.head[path.pop() ^ 1]].pop()
            else:
                head = self.head[edge := remaining_edges[node][-1]]
                if (
                    self.room[edge]
                    and head not in on_path
                    and distance[node] + self.price[edge] == distance[head]
                ):
                    path.append(edge)
                    on_path.add(head)
                else:
                    remaining_edges[node].pop()
        return total_flow


def min_cost_flow(
    supplies: Sequence[int],
    capacities: Sequence[int],
    costs: Mapping[Route, int],
    default_cost: int,
) -> Counter[Route]:
    """Return the flow on each (source, sink) route that assigns all supply at minimum total cost.

    ``costs`` gives the unit cost of specific routes. All other routes cost ``default_cost``, which no route may exceed.
    All inputs must be non-negative integers. Runs roughly one shortest-path search per cost tier.
    """
    unassigned = int(sum(supplies))
    if unassigned > sum(capacities):
        raise ValueError(
            f"The capacities hold {sum(capacities)} in all, but {unassigned} must be placed."
        )
    if not all(0 <= cost <= default_cost for cost in costs.values()):
        raise ValueError(
            f"Each price must lie between 0 and that of the other routes, {default_cost}."
        )
    sources = range(len(supplies))
    sinks = range(len(supplies), len(supplies) + len(capacities))
    super_source, hub, super_sink = range(sinks.stop, sinks.stop + 3)
    network = _ResidualNetwork(super_sink + 1)
    for source, supply in zip(sources, supplies):
        network.add(super_source, source, int(supply))
    for sink, capacity in zip(sinks, capacities):
        network.add(sink, super_sink, int(capacity))
    valid_costs = {
        route: cost
        for route, cost in costs.items()
        if route[0] < len(sources) and route[1] < len(sinks)
    }
    direct_edges = {
        route: network.add(route[0], sinks[route[1]], unassigned, cost)
        for route, cost in valid_costs.items()
    }
    hub_in_edges = [
        network.add(source, hub, unassigned, default_cost) for source in sources
    ]
    hub_out_edges = [network.add(hub, sink, unassigned) for sink in sinks]
    while unassigned:
        unassigned -= network.fill_cheapest_paths(super_source, super_sink)

    flow = Counter({route: network.flow(edge) for route, edge in direct_edges.items()})
    demand, sink = list(map(network.flow, hub_out_edges)), 0
    for source, remaining in enumerate(map(network.flow, hub_in_edges)):
        while remaining:
            amount = min(remaining, demand[sink])
            flow[source, sink] += amount
            remaining, demand[sink] = remaining - amount, demand[sink] - amount
            sink += not demand[sink]
    return +flow
