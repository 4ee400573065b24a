"""Tests for graph traversals on long chains, hubs and cycles."""

import random
from itertools import pairwise

from tests.support import assert_rows_equal, create_df_from_columns
from tillstone.operators.graphs import find_ancestors, label_components


def test_label_components_handles_long_chains_and_hubs(spark):
    nodes = list(range(-50, 550))
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:580]
    cycle = nodes[580:590]
    isolated = nodes[590:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle + cycle),
    ]
    labelled_df = label_components(
        create_df_from_columns(spark, node=nodes),
        create_df_from_columns(
            spark, node=[src for src, _ in edges], neighbour=[dst for _, dst in edges]
        ),
    )
    components = [chain, star, cycle, *([node] for node in isolated)]
    assert_rows_equal(
        labelled_df,
        [
            (node, min(members), len(members))
            for members in components
            for node in members
        ],
    )


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {
        **{n: n - 1 for n in range(40)},
        **{n: 100 + (n + 1) % 5 for n in range(100, 105)},
        105: 100,
        7: None,
    }

    def get_expected_ancestors(node):
        visited = []
        while node in parents and node not in visited:
            visited.append(node)
            node = parents[node]
        return visited

    ancestors_df = find_ancestors(
        create_df_from_columns(spark, node=list(parents), parent=list(parents.values()))
    )
    assert_rows_equal(
        ancestors_df,
        [
            (node, ancestor)
            for node in parents
            for ancestor in get_expected_ancestors(node)
        ],
    )
