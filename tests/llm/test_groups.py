"""Connected components and groups of alike rows, against plain Python."""

import numpy as np

from tessera.llm.groups import connected_components, group_alike


def components(edges):
    low = {x: x for edge in edges for x in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_chains_stars_and_loose_pairs(spark):
    draw = np.random.default_rng(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(1, 60)] + [(7000, 7001), (9, 9)]
    edges += [(int(a), int(b)) for a, b in draw.integers(10_000, 10_300, (200, 2))]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: v for k, v in components(edges).items() if k in got}
    assert set(got) == {x for a, b in edges if a != b for x in (a, b)}


def test_links_that_miss_the_smallest_node_of_a_key_are_found(spark):
    values = {1: 0, 2: 50, 3: 51, 4: 52, 5: 100, 6: 1}  # alike: at most 1 apart
    members = spark.createDataFrame([(9, n, v) for n, v in values.items()], "key long, node long, value long")
    got = dict(map(tuple, group_alike(members, lambda a, b: (a - b).between(-1, 1)).collect()))
    assert got == {1: 1, 6: 1, 2: 2, 3: 2, 4: 2}
