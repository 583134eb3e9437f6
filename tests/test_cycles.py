import random

from tablewright.operators.cycles import strongly_connected_components
from tests.support import to_multiset


def find_reachable_nodes(edges: list[tuple[int, int]], start: int) -> set[int]:
    visited, previous_size = {start}, 0
    while previous_size < len(visited):
        previous_size = len(visited)
        visited |= {target for source, target in edges if source in visited}
    return visited


def test_strongly_connected_components_match_brute_force(frame, any_task_size):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(45, 25), (7, 7)]
    edges += [
        (source, source - rng.randint(1, 3)) for source in rng.sample(range(3, 60), 8)
    ]
    reachable = {vertex: find_reachable_nodes(edges, vertex) for vertex in range(61)}
    components = {
        vertex: {other for other in reachable[vertex] if vertex in reachable[other]}
        for vertex in reachable
    }
    expected = [
        (vertex, min(component), len(component))
        for vertex, component in components.items()
        if len(component) > 1
    ]
    assert to_multiset(
        strongly_connected_components(frame("from_id bigint, to_id bigint", edges))
    ) == to_multiset(expected)
