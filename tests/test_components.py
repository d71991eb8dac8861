"""Connected components against a brute-force search."""

import random

from chatfunnel.operators.components import component_labels


def brute(edges):
    label = {x: x for e in edges for x in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {(x, c) for x, c in label.items() if x != c}


def check(spark, edges):
    got = component_labels(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute([e for e in edges if None not in e])


def test_random_graphs(spark):
    random.seed(1)
    check(spark, [(random.randrange(80), random.randrange(80)) for _ in range(60)] + [(5, 5), (5, None)])


def test_long_chain_with_its_smallest_node_beside_the_largest(spark):
    order = [1, *range(400, 1, -1)]
    check(spark, list(zip(order, order[1:])))


def test_no_edges(spark):
    check(spark, [])
