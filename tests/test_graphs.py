"""Test hierarchies, connected components and fuzzy matching against brute-force Python implementations."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from loadstead.operators.components import connected_components
from loadstead.operators.frames import create_small_df
from loadstead.operators.fuzzy import find_closest_owners
from loadstead.operators.hierarchy import resolve_chains, roll_up_totals
from tests.support import assert_same_rows


def make_chain(start, length, last_parent):
    return {node: node + 1 for node in range(start, start + length - 1)} | {
        start + length - 1: last_parent
    }


def generate_random_parents(num_nodes):
    rng = random.Random(num_nodes)
    return {
        node: rng.choice([None, *range(node), *range(node + 1, num_nodes)])
        for node in range(num_nodes)
    }


HIERARCHIES = {
    "deep chain": make_chain(0, 257, None),
    "chain as long as a stride": make_chain(0, 8, None) | make_chain(10, 16, None),
    "loops of many lengths": make_chain(0, 2, 0)
    | make_chain(10, 8, 10)
    | make_chain(20, 33, 20)
    | make_chain(100, 3, None),
    "long tail below a loop": make_chain(0, 3, 0) | make_chain(10, 70, 1),
    "random": generate_random_parents(300),
}


def walk_ancestors(parents, node):
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_resolves_chains_and_rolls_up_totals(spark, shape):
    parents = HIERARCHIES[shape]
    nodes_df = create_small_df(spark, parents.items(), "node bigint, parent bigint")
    expected_chains, expected_totals = [], Counter()
    for node, parent in parents.items():
        path, cycle_start = walk_ancestors(parents, node)
        status = (
            "rooted"
            if cycle_start is None
            else "in_loop" if cycle_start == node else "below_loop"
        )
        expected_chains.append(
            (
                node,
                parent,
                status,
                *((path[-1], len(path) - 1) if cycle_start is None else (None, None)),
            )
        )
        expected_totals.update(dict.fromkeys(path, node - 5))

    assert_same_rows(resolve_chains(nodes_df), expected_chains)
    totals_df = roll_up_totals(
        nodes_df.withColumn("own", F.col("node") - 5), {"team": "own"}
    )
    assert_same_rows(totals_df.select("node", "team"), expected_totals.items())


@pytest.mark.parametrize("shape", ["shuffled path", "sparse"])
def test_connected_components(spark, shape):
    rng = random.Random(5)
    nodes = rng.sample(range(-150, 150), 300)
    edges = (
        list(zip(nodes, nodes[1:]))
        if shape == "shuffled path"
        else [rng.choices(nodes, k=2) for _ in range(170)]
    )
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_small_df(spark, edges, "a bigint, b bigint")),
        expected,
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_fuzzy_matching_on_all_short_words(spark):
    rng = random.Random(2)
    words = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product("ab😀", repeat=length)
    ]
    known_words = [*rng.sample(words, 90), "a"]
    owners = {
        (word, owner)
        for word in known_words
        for owner in rng.sample(range(9), rng.randint(1, 3))
    }
    expected = []
    for word in words:
        distances = [
            (edit_distance(word, candidate), owner) for candidate, owner in owners
        ]
        min_distance = min(distances)[0]
        closest = {owner for distance, owner in distances if distance == min_distance}
        if min_distance <= 1:
            expected.append(
                (
                    word,
                    min_distance,
                    len(closest),
                    min(closest) if len(closest) == 1 else None,
                )
            )
    words_df = create_small_df(spark, zip(words), "form string")
    matches_df = find_closest_owners(
        words_df, create_small_df(spark, owners, "form string, owner int")
    )
    assert_same_rows(matches_df, expected)
