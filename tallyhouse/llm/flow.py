"""Minimum-cost flow solver for the small network that models byte transfers between shards."""

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow. Costs must be non-negative.

    Each phase labels the nodes with their minimum ``(cost, hops)`` distance in the residual network and
    saturates all shortest paths to the sink, which keeps the number of phases low regardless of node count.
    """
    # Edge 2n is arc n. Edge 2n + 1 is its reverse, whose residual capacity equals the arc's current flow.
    edges = [
        edge for arc in arcs for edge in (arc, Arc(arc.head, arc.tail, 0, -arc.cost))
    ]
    residual = [edge.capacity for edge in edges]
    out_edges = defaultdict(list)
    for edge_id, edge in enumerate(edges):
        out_edges[edge.tail].append(edge_id)

    def extend_distance(distance: tuple[int, int], edge_id: int) -> tuple[int, int]:
        return distance[0] + edges[edge_id].cost, distance[1] + 1

    def compute_distances() -> dict[Hashable, tuple[int, int]]:
        distances = {source: (0, 0)}
        queue = deque([(source, (0, 0))])
        while queue:
            node, distance = queue.popleft()
            for edge_id in out_edges[node] if distances[node] == distance else ():
                head = edges[edge_id].head
                new_distance = extend_distance(distance, edge_id)
                if residual[edge_id] and (
                    head not in distances or new_distance < distances[head]
                ):
                    distances[head] = new_distance
                    queue.append((head, new_distance))
        return distances

    while sink in (distances := compute_distances()):
        admissible_edges = {
            node: [
                i
                for i in out_edges[node]
                if residual[i]
                and distances[edges[i].head] == extend_distance(distance, i)
            ]
            for node, distance in distances.items()
        }
        path = []
        while admissible_edges[source]:
            node = edges[path[-1]].head if path else source
            if node == sink:
                bottleneck = min(residual[edge_id] for edge_id in path)
                for edge_id in path:
                    residual[edge_id] -= bottleneck
                    residual[edge_id ^ 1] += bottleneck
                path = []
            elif not admissible_edges[node]:
                admissible_edges[edges[path.pop()].tail].pop()
            elif residual[admissible_edges[node][-1]]:
                path.append(admissible_edges[node][-1])
            else:
                admissible_edges[node].pop()
    return residual[1::2]
