"""Brute-force reference implementations of the string matching and graph algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from fractions import Fraction
from os.path import commonprefix


def jaro_winkler(first: str, second: str) -> float:
    match_window = max(max(len(first), len(second)) // 2 - 1, 0)
    matched_indices, matched_chars = [], []
    for i, character in enumerate(first):
        j = second.find(character, max(i - match_window, 0), i + match_window + 1)
        while j in matched_indices:
            j = second.find(character, j + 1, i + match_window + 1)
        if j >= 0:
            matched_indices.append(j)
            matched_chars.append(character)
    if not matched_chars:
        return 0.0
    matches = len(matched_chars)
    transpositions = (
        sum(a != second[b] for a, b in zip(matched_chars, sorted(matched_indices))) // 2
    )
    length_product = len(first) * len(second)
    score = Fraction(
        matches**2 * (len(first) + len(second))
        + (matches - transpositions) * length_product,
        3 * matches * length_product,
    )
    if score * 10 > 7:
        score += len(commonprefix([first, second])[:4]) * (1 - score) / 10
    return (
        (score.numerator * 2_000_000 + score.denominator)
        // (2 * score.denominator)
        / 1e6
    )


def compute_all_pairs_distances(
    edges: Iterable[tuple],
) -> dict[Hashable, dict[Hashable, int]]:
    """Return the shortest distance from each node to every reachable node, including itself."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
        successors.setdefault(dst, set())
    distances = {}
    for origin in successors:
        depths, queue = {origin: 0}, [origin]
        for node in queue:
            for neighbor in successors[node] - depths.keys():
                depths[neighbor] = depths[node] + 1
                queue.append(neighbor)
        distances[origin] = depths
    return distances


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, ignoring edge direction."""
    undirected_edges = [edge for a, b in edges for edge in ((a, b), (b, a))]
    return {
        node: min(reachable)
        for node, reachable in compute_all_pairs_distances(undirected_edges).items()
    }


def compute_impacts(jobs: Iterable[str], edges: Iterable[tuple]) -> list[tuple]:
    distances = compute_all_pairs_distances(edges)
    rows = []
    for job in jobs:
        downstream = {
            node: distance
            for node, distance in distances.get(job, {}).items()
            if node != job
        }
        direct_count = sum(distance == 1 for distance in downstream.values())
        domains = {node.split("/")[0] for node in downstream}
        rows.append(
            (
                job,
                direct_count,
                len(downstream),
                len(domains),
                max(downstream.values(), default=0),
            )
        )
    return rows


def compute_waves(jobs: Iterable[str], edges: list[tuple]) -> list[tuple]:
    reachable = compute_all_pairs_distances(edges)
    components = {
        job: {job, *(k for k in reachable.get(job, ()) if job in reachable[k])}
        for job in jobs
    }
    component_ids = {job: min(members) for job, members in components.items()}
    component_edges = {
        (component_ids[a], component_ids[b])
        for a, b in edges
        if component_ids[a] != component_ids[b]
    }
    waves = dict.fromkeys(component_ids.values(), 1)
    while out_of_order := {b for a, b in component_edges if waves[b] <= waves[a]}:
        waves.update(
            {component_id: waves[component_id] + 1 for component_id in out_of_order}
        )
    return [
        (job, component_ids[job], len(members), waves[component_ids[job]])
        for job, members in components.items()
    ]
