import random
from itertools import pairwise

from tests.support import create_df
from tillhouse.operators.graphs import ancestor_chains, connected_components


def expected_ancestor_chain(parents: dict, node: int) -> tuple[list[int], str]:
    chain = [node]
    while (parent := parents[chain[-1]]) in parents and parent not in chain:
        chain.append(parent)
    return chain, (
        "rooted" if parent is None else "loop" if parent in chain else "orphaned"
    )


def expected_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: list[set] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


def test_ancestor_chains_terminate_at_root_missing_parent_or_cycle(spark, either_size):
    deep_tree = {0: None} | {node: node - 1 for node in range(1, 21)}
    wide_tree = dict.fromkeys(range(100, 140), 3)
    orphans = {30: 999, 31: 30}
    self_loop = {40: 40, 41: 40}
    cycle_with_descendants = {50: 51, 51: 52, 52: 53, 53: 54, 54: 50, 55: 52, 56: 55}
    parents = deep_tree | wide_tree | orphans | self_loop | cycle_with_descendants
    chains = ancestor_chains(
        create_df(spark, "id bigint, parent bigint", parents.items())
    ).collect()
    assert sorted(chains) == [
        (node, *expected_ancestor_chain(parents, node)) for node in sorted(parents)
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark, either_size):
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(60), 60)))
    star_edges = [(150, leaf) for leaf in range(100, 149)]
    random_edges = [(rng.randint(200, 280), rng.randint(200, 280)) for _ in range(50)]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        (300, 301),
        (301, 302),
        (302, 300),
        (301, 300),
        (400, 400),
    ]
    actual = connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect()
    assert sorted(actual) == sorted(expected_roots(edges).items())


def test_empty_graphs_return_no_rows(spark):
    assert connected_components(create_df(spark, "a bigint, b bigint", [])).isEmpty()
    assert ancestor_chains(create_df(spark, "id bigint, parent bigint", [])).isEmpty()
