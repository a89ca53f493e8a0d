"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from carepoints.llm import search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter:
    return Counter(_TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def _ranked(docs: list[tuple], items: list[tuple], results: int) -> list[tuple]:
    counted = [(i, _terms(t)) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding, out = Counter(t for _, c in counted for t in c), []
    for item, text in items:
        scores = []
        for i, c in counted:
            damping = 12 * (75 + 25 * c.total() * n // max(1, total))
            score = sum(
                k * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + damping))
                for t, k in _terms(text).items()
                if c[t]
            )
            scores += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:results], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, block", [(2048, 128), (16, 3)])
def test_equals_scoring_every_document(spark, monkeypatch, shard, block):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(search, "BLOCK", block)
    rng = random.Random(6)
    words = [f"w{k}" for k in range(300)]
    often = [1 / (k + 1) for k in range(300)]
    docs = [(i, " ".join(rng.choices(words, often, k=rng.choice([1, 5, 40, 200])))) for i in range(300)]
    docs += [(300 + i, docs[i][1]) for i in range(60)] + [(900, None), (901, ""), (902, "... !"), (903, "W1 é W1 " * 4000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(15)] + [(50, "w0 w0 w1 É é"), (51, None), (52, "absent")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS item", "'y' AS score").repartition(3)
    got = search.top_documents(table, spark.createDataFrame(items, "item_id int, text string"), results=7)
    assert sorted(map(tuple, got.collect())) == _ranked(docs, items, 7)


def test_odd_tables(spark, odd_documents):
    items = spark.createDataFrame([("a", "one word1"), ("a", "two"), (None, "two")], "item_id string, text string")
    got = search.top_documents(odd_documents, items).collect()
    assert {r.item_id for r in got} == {"a"} and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert {3, 4, 5, 6, 7, 11} == {r.doc_id for r in got}
    assert search.top_documents(odd_documents.where("false"), items).count() == 0
    assert search.top_documents(odd_documents, items.where("false")).count() == 0


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 1 << 30])
    data, sizes = search.pack(values)
    assert search.unpack(data).tolist() == values.tolist() and sizes.tolist() == [1, 1, 1, 2, 2, 3, 5]
