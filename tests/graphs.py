"""Brute-force graph search for the cluster tests."""

from collections import defaultdict
from collections.abc import Iterable


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its component, ignoring self-loops and edges with nulls."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_ids:
                component_ids[node] = start
                frontier.extend(neighbours[node])
    return component_ids
