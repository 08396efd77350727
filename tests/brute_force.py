"""Brute-force reference implementations used to verify the distributed graph algorithms."""

import random
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Sequence
from itertools import pairwise
from math import asin, cos, radians, sin, sqrt

AdjacencyMap = dict[str, set[str]]


def make_mixed_topology_routes(seed: int = 3) -> list[list[str]]:
    """Generate routes forming a mesh, spurs, a hub, cycles, a ladder and isolated components."""
    rng = random.Random(seed)
    core = [f"core {n:02}" for n in range(30)]
    return [
        *[rng.sample(core, rng.randrange(2, 6)) for _ in range(16)],
        *[["hub", f"leaf {n:02}"] for n in range(14)],
        ["leaf 00", "leaf 01", "leaf 02", "hub", "core 03", "core 04", "hub"],
        ["core 07", *[f"spur {n:02}" for n in range(19)]],
        ["spur 09", "lasso a", "lasso b", "lasso c", "spur 09"],
        [f"ring {n % 20:02}" for n in range(21)],
        ["ladder 1", "ladder 2", "ladder 4", "ladder 5", "ladder 7"],
        ["ladder 1", "ladder 3", "ladder 4", "ladder 6", "ladder 7", "ladder 6"],
        ["pair a", "pair b", "pair a"],
        ["loner", "loner"],
        ["\U0001f689", "\uff48", "zenith"],
    ]


def build_adjacency(
    routes: Iterable[Sequence[str]], directed: bool = False
) -> AdjacencyMap:
    """Map each station to its neighbours, or only to its successors if ``directed``."""
    graph = {station: set() for route in routes for station in route}
    for src, dst in (
        hop for route in routes for hop in pairwise(route) if hop[0] != hop[1]
    ):
        graph[src].add(dst)
        if not directed:
            graph[dst].add(src)
    return graph


def find_top_hubs(graph: AdjacencyMap, k: int) -> list[str]:
    """Return the ``k`` stations with the highest degree, breaking ties by name."""
    return sorted(graph, key=lambda station: (-len(graph[station]), station))[:k]


def bfs_distances(
    graph: AdjacencyMap, source: str, closed: Collection[str] = ()
) -> dict[str, int]:
    """Return the hop distance from ``source`` to each reachable station, nearest first."""
    distances, queue = {source: 0}, [source]
    for station in queue:
        for neighbour in graph[station].difference(distances, closed):
            distances[neighbour] = distances[station] + 1
            queue.append(neighbour)
    return distances


def pieces(
    graph: AdjacencyMap, stations: Iterable[str], closed: Collection[str] = ()
) -> set[frozenset]:
    """Return the connected components containing ``stations`` after removing ``closed`` ones."""
    return {
        frozenset(bfs_distances(graph, s, closed)) for s in stations if s not in closed
    }


def betweenness(graph: AdjacencyMap) -> dict[str, float]:
    """Compute betweenness centrality, normalized by the number of ordered station pairs."""
    centrality = dict.fromkeys(graph, 0.0)
    for source in graph:
        depth = bfs_distances(graph, source)
        predecessors = {
            s: [t for t in graph[s] if depth[t] == depth[s] - 1] for s in depth
        }
        n_paths, dependency = {}, defaultdict(float)
        for station in depth:
            n_paths[station] = sum(n_paths[pred] for pred in predecessors[station]) or 1
        for station in reversed(list(depth)[1:]):
            centrality[station] += dependency[station] / (len(graph) * (len(graph) - 1))
            for pred in predecessors[station]:
                dependency[pred] += (
                    n_paths[pred] / n_paths[station] * (1 + dependency[station])
                )
    return centrality


def power_iteration(
    stations: Collection, weights: dict[tuple, int], n_iterations: int
) -> dict:
    """Compute PageRank with a damping factor of 0.9 over a fixed number of iterations."""
    out_weights = Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    ranks = dict.fromkeys(stations, 1 / len(stations))
    for _ in range(n_iterations):
        contributions = dict.fromkeys(stations, 0.0)
        for (src, dst), weight in weights.items():
            contributions[dst] += 0.9 * ranks[src] * weight / out_weights[src]
        teleport = (1 - sum(contributions.values())) / len(stations)
        ranks = {
            station: amount + teleport for station, amount in contributions.items()
        }
    return ranks


def great_circle_km(
    origin: tuple[float, float], destination: tuple[float, float]
) -> float:
    """Return the haversine distance in kilometres between two (latitude, longitude) points."""
    lat1, lon1, lat2, lon2 = map(radians, (*origin, *destination))
    haversine = (
        sin((lat2 - lat1) / 2) ** 2
        + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * asin(sqrt(haversine))
