"""Dependency graphs as tables of edges from ``src`` to ``dst``. Nodes may be of any sortable type.

Each algorithm iterates joins and aggregations until convergence, so path length is unbounded. No
step collects a node's neighbors in one place, which avoids skew from high-degree nodes. Each
iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from tierhouse.operators.graph.components import connected_components, cycle_edges
from tierhouse.operators.graph.ordering import levels, levels_by_group, levels_within
from tierhouse.operators.graph.search import distances, reach_estimates

__all__ = [
    "connected_components",
    "cycle_edges",
    "distances",
    "levels",
    "levels_by_group",
    "levels_within",
    "reach_estimates",
]
