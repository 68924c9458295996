"""Components of graphs against a plain search."""

from __future__ import annotations

import random

from deskline.llm.groups import LEAST_TASKS, components


def test_components_of_chains_stars_and_repeated_links(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (8, 9), (9, 8)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(80)]
    rng.shuffle(links)
    least = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = components(spark.createDataFrame(links, "a long, b long"))
        assert sorted(map(tuple, found.collect())) == sorted(least.items())
        assert len(found.inputFiles()) <= LEAST_TASKS  # a small graph is not spread over all partitions
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
