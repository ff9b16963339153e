"""Pure-Python reference implementations of operators whose results can't be expressed in SQL."""

import heapq
from collections import Counter, defaultdict
from itertools import permutations


def brute_force_top_pairs(basket_items, k, min_support):
    """Yield each item's top ``k`` co-occurring items by counting every pair in every basket."""
    baskets = defaultdict(set)
    pair_counts = defaultdict(Counter)
    for basket, item in basket_items:
        if None not in (basket, item):
            baskets[basket].add(item)
    for items in baskets.values():
        for item, other_item in permutations(items, 2):
            pair_counts[item][other_item] += 1
    for item, counts in pair_counts.items():
        top_k = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
        for rank, (other_item, count) in enumerate(top_k, start=1):
            if count >= min_support:
                yield item, other_item, count, rank


def dijkstra(edges, source):
    """Return the minimum ``(cost, hops)`` from ``source`` to each reachable node."""
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    distances, queue = {}, [(0, 0, source)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost, hops
            for neighbor, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, neighbor))
    return distances
