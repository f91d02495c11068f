"""Tests for connected components and pair tiling against plain Python reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from gapfit.llm.components import connected_components
from gapfit.llm.tiles import pair_blocks
from gapfit.sources.workspace import store
from tests.helpers import rows, table
from tests.llm.corpus import groups_of


@pytest.mark.parametrize("task_links", [40, 10_000], ids=["contracted", "direct"])
def test_connected_components_handles_chains_hubs_and_duplicate_edges(
    spark, task_links
):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(200)] + [(i, 300) for i in range(301, 500)]
    edges += [tuple(rng.sample(range(500, 560), 2)) for _ in range(30)] * 2 + [
        (599, 599)
    ]
    actual = defaultdict(set)
    edges_df = table(spark, "id long, other long", edges)
    for node, component in rows(connected_components(edges_df, store, task_links)):
        actual[component].add(node)
    expected = {frozenset(group) for group in groups_of(600, edges) if len(group) > 1}
    assert set(map(frozenset, actual.values())) == expected
    assert all(component in nodes for component, nodes in actual.items())


def test_tiles_are_bounded_and_cover_each_pair_once_unless_both_settled(spark):
    members = [(1, i, 0.1, i >= 25) for i in range(300)] + [(2, 900, 0.1, False)]
    schema = "bucket int, id int, load double, settled boolean"
    tiled_df = pair_blocks(table(spark, schema, members), store)
    tiles = defaultdict(list)
    for tile, *member in rows(tiled_df.select("tile", "id", "side")):
        tiles[tile].append(member)
    pair_counts = Counter(
        (a, b)
        for tile in tiles.values()
        for (a, a_side), (b, b_side) in combinations(sorted(tile), 2)
        if a_side + b_side == 0
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(300), 2) if pair[0] < 25
    )
    assert max(map(len, tiles.values())) < 40
