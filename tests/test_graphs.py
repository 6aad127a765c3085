"""Tests comparing the graph and basket operators, which avoid enumerating pairs, with brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tests.support import create_df, collect_rows
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.components import connected_components


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((-5, leaf) for leaf in range(500, 600)),
        (900, 900),
        (None, 1),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    component_by_node = {}
    for src, dst in edges:
        if src not in (None, dst):
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )
    assert (
        collect_rows(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert (
        collect_rows(
            connected_components(create_df(spark, "a bigint, b bigint", [(1, 1)]))
        )
        == []
    )


def _make_basket_items() -> list[tuple[int, int]]:
    rng = random.Random(4)
    sizes = [1, 1, 2, 2, 3, 4] * 8 + [6, 7, 8, 9, 12, 15, 15, 20, 25, 30, 30, 34]
    basket_items = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.sample(range(40), size)
    ]
    return basket_items + basket_items[:10] + [(-1, 99), (len(sizes) - 1, 98)]


def _count_cooccurrences() -> Counter:
    items_by_basket = defaultdict(set)
    for basket, item in _make_basket_items():
        items_by_basket[basket].add(item)
    return Counter(
        pair for items in items_by_basket.values() for pair in permutations(items, 2)
    )


@pytest.fixture(scope="module", params=[5, 1000], ids=["with large baskets", "without"])
def baskets(request, spark):
    return Baskets(
        create_df(spark, "basket bigint, item bigint", _make_basket_items()),
        large=request.param,
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs(baskets, min_shared):
    support = Counter(item for _, item in set(_make_basket_items()))
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in _count_cooccurrences().items()
        if a < b and n >= min_shared
    ]
    actual = collect_rows(
        baskets.frequent_pairs(min_shared),
        "item_a",
        "item_b",
        "shared",
        "support_a",
        "support_b",
    )
    assert actual == sorted(expected)
    assert baskets.count == len({basket for basket, _ in _make_basket_items()})


def test_partner_counts(baskets):
    assert dict(collect_rows(baskets.partner_counts())) == Counter(
        item for item, _ in _count_cooccurrences()
    )


def test_centrality(baskets):
    cooccurrences = _count_cooccurrences()
    weights = Counter()
    for (item, _), count in cooccurrences.items():
        weights[item] += count
    scores = dict.fromkeys(weights, 1.0)
    for _ in range(5):
        contributions = Counter()
        for (item, neighbor), count in cooccurrences.items():
            contributions[item] += scores[neighbor] * count / weights[neighbor]
        scores = {item: 0.15 + 0.85 * contributions[item] for item in weights}
    actual = collect_rows(
        baskets.centrality(iterations=5), "item", "total_weight", "score"
    )
    assert actual == [
        (item, weights[item], pytest.approx(scores[item])) for item in sorted(weights)
    ]
