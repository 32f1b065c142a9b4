"""Brute-force reference implementations of the search algorithms that the jobs run at scale."""

from collections import defaultdict
from collections.abc import Hashable, Iterable

from tests.support import fold, read_input_rows


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def is_one_edit_apart(left: str, right: str) -> bool:
    is_candidate = abs(len(left) - len(right)) <= 1 and len(set(left) ^ set(right)) <= 2
    return is_candidate and edit_distance(left, right) == 1


def build_adjacency(edges: Iterable[tuple]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def shortest_distances(
    source: Hashable, adjacency: dict[Hashable, set]
) -> dict[Hashable, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def connected_components(
    nodes: Iterable[Hashable], adjacency: dict[Hashable, set]
) -> dict[Hashable, frozenset]:
    components = {}
    for node in nodes:
        if node not in components:
            component = frozenset(shortest_distances(node, adjacency))
            components.update(dict.fromkeys(component, component))
    return components


def find_nearest_sources(
    sources: Iterable[int], adjacency: dict[Hashable, set]
) -> dict[Hashable, tuple[int, int]]:
    """Map each reachable node to ``(distance, source)`` for its nearest source, breaking ties by lowest source id."""
    candidates = defaultdict(list)
    for source in sources:
        for node, distance in shortest_distances(source, adjacency).items():
            candidates[node].append((distance, source))
    return {node: min(node_candidates) for node, node_candidates in candidates.items()}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def raw_tag_sets(data_dir: str) -> dict[int, set[str]]:
    """Return the normalized, non-blank raw tags per ticket, omitting tickets that have none."""
    tags_by_ticket = defaultdict(set)
    for row in read_input_rows(data_dir, "issue_rows"):
        for tag in filter(None, map(fold, row["raw_discovery_tags"] or [])):
            tags_by_ticket[row["ticket_id"]].add(tag)
    return tags_by_ticket


def assert_valid_matches(
    matches: list[tuple],
    queries: dict[int, set],
    candidates: dict[int, set],
    threshold: float,
):
    """Assert one row per query, with a match and its exact similarity iff a candidate meets the threshold."""
    assert [query_id for query_id, _, _ in matches] == sorted(queries)
    for query_id, match_id, similarity in matches:
        if any(
            jaccard(queries[query_id], candidate) >= threshold
            for candidate in candidates.values()
        ):
            assert (
                similarity
                == jaccard(queries[query_id], candidates[match_id])
                >= threshold
            )
        else:
            assert (match_id, similarity) == (None, None)
