"""Test distributed connected components against naive label propagation."""

import random

import pytest

from sortroom.llm.components import connected_components
from tests.llm.corpus import smallest_reachable
from tests.support import values


@pytest.mark.parametrize("links_per_task", [100, 10**6])
def test_handles_chains_hubs_self_loops_and_duplicate_edges(spark, links_per_task):
    rng = random.Random(4)
    chain = rng.sample(range(-60, 60), 120)
    edges = [*zip(chain, chain[1:]), *((2**62, i) for i in range(100, 200)), (300, 300)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(40)] * 2
    rng.shuffle(edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert values(result_df, "id", "component") == sorted(
        (i, c) for i, c in expected.items() if i != c
    )
