"""Components of chains and random graphs."""

from __future__ import annotations

import random

from carepoints.llm import graph


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds, real = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, name: rounds.append(name) or real(df, name))
    found = graph.components(spark.range(9_999).selectExpr("id AS a", "id + 1 AS b"))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, 10_000)}
    assert rounds.count("contraction") < 30


def test_random_graph(spark):
    rng = random.Random(2)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    group = list(range(200))
    for a, b in links * 200:
        group[a] = group[b] = min(group[a], group[b])
    got = dict(graph.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {n: group[n] for a, b in links if a != b for n in (a, b)}
    assert graph.components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
