"""Minimum-cost flow on small graphs, by shortest augmenting paths."""

from __future__ import annotations


class FlowNetwork:
    """A directed graph with integer capacities and costs per unit of flow."""

    def __init__(self, nodes: int):
        self.leaving: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[int] = []
        self.cost: list[float] = []

    def edge(self, a: int, b: int, capacity: int, cost: float = 0) -> int:
        """Add an edge (and its reverse, the next index) and return its index."""
        for start, end, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            self.leaving[start].append(len(self.to))
            self.to.append(end)
            self.room.append(room)
            self.cost.append(price)
        return len(self.to) - 2

    def flow(self, edge: int) -> int:
        return self.room[edge ^ 1]

    def solve(self, source: int, sink: int) -> int:
        """Send as much as possible from source to sink at the least total cost."""
        total = 0
        while True:
            far = [float("inf")] * len(self.leaving)
            by = [-1] * len(self.leaving)
            far[source], queue = 0, [source]
            for node in queue:  # grows while nodes get nearer
                for e in self.leaving[node]:
                    if self.room[e] and far[node] + self.cost[e] < far[self.to[e]] - 1e-9:
                        far[self.to[e]], by[self.to[e]] = far[node] + self.cost[e], e
                        queue.append(self.to[e])
            if by[sink] < 0:
                return total
            path, node = [], sink
            while node != source:
                path.append(by[node])
                node = self.to[by[node] ^ 1]
            sent = min(self.room[e] for e in path)
            for e in path:
                self.room[e] -= sent
                self.room[e ^ 1] += sent
            total += sent
