"""Exact and near duplicates and repeated lines, against brute force over small tables."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from carepoints.llm.exact_dedup import exact_groups
from carepoints.llm.graph import components
from carepoints.llm.line_dedup import drop_boilerplate
from carepoints.llm.near_dedup import near_groups


def test_exact_groups_of_odd_documents(odd_documents):
    rows = {r.doc_id: r for r in exact_groups(odd_documents, keep="max").collect()}
    assert [rows[i].keep_id for i in (0, 1, 2, 3, 4)] == [1, 1, 2, 4, 4]
    assert (rows[5].keep_id, rows[5].group_size, rows[5].kept, rows[11].kept) == (11, 4, False, True)
    assert rows[0].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_groups(odd_documents).where("doc_id = 11").first().keep_id == 5


def _linked(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    """Components by comparing every pair."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    texts: dict[int, str | None] = {}
    for family in range(12):
        base = [rng.choice(words) for _ in range(150)]
        for copy in range(12):
            edited = list(base)
            for _ in range(copy % 7):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts[family * 100 + copy] = " ".join(edited)
    texts |= {5000: None, 5001: "", 5002: "a b", 5003: "A  b", 5004: "a b c"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.component_id, r.kept) for r in near_groups(docs).collect()}
    assert got == {i: (g, g == i) for i, g in _linked(texts, 85).items()}


def test_near_groups_of_odd_and_no_documents(odd_documents):
    rows = near_groups(odd_documents.withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))).collect()
    assert len(rows) == 13
    got = {r.doc_id: r.component_id for r in rows}
    assert (got[5], got[6], got[7], got[11], got[0], got[None]) == (5, 5, 5, 5, 0, 4)
    assert near_groups(odd_documents.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components(chain.unionByName(spark.createDataFrame([(900, 800), (5, 5)], "a long, b long"))).collect()
    assert {r.node: r.component for r in got} == {i: 1 for i in range(1, 61)} | {800: 800, 900: 800}


def test_boilerplate_lines_equal_counting_pages(spark):
    rng = random.Random(5)
    shared = [f"menu item {k}" for k in range(12)]
    rows = []
    for i in range(240):
        own = [" ".join(rng.choices([f"w{k}" for k in range(400)], k=30)) for _ in range(2)]
        rows.append((i, f"site{i % 2}", "\r\n".join([*rng.choices(shared, [2**-k for k in range(12)], k=3), "", *own])))
    rows += [(1000 + i, "site0", rows[0][2]) for i in range(80)]  # copies of one page count once
    pages = {i: {line.strip() for line in t.split("\n") if line.strip()} for i, _, t in rows}
    gone = {
        host: {line for line in shared if (n := sum(line in pages[i] for i, h, _ in rows[:240] if h == host)) >= 3 and n > 0.05 * 120}
        for host in ("site0", "site1")
    }
    assert any(gone.values()) and not all(line in gone["site0"] for line in shared)
    got = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"), max_ratio=0.05)
    assert {r.doc_id: r.text for r in got.collect()} == {
        i: "\n".join(line for line in text.split("\n") if line.strip() not in gone[host]) for i, host, text in rows
    }


def test_boilerplate_lines_go_and_rows_stay(spark, odd_documents):
    rows = [(i, f"text {i}\n menu \n\nlast {i}", "a") for i in range(40)] + [(40, "menu", "a"), (41, "menu", "b"), (42, "menu", None), (43, None, "a")]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[3] == "text 3\n\nlast 3"
    assert (got[40], got[41], got[42], got[43]) == ("", "menu", "menu", None)
    out = drop_boilerplate(odd_documents)
    assert out.columns == odd_documents.columns and out.count() == 13


def test_copies_of_one_text_are_no_boilerplate(spark):
    rng = random.Random(2)
    own = ["\n".join(" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(8)) for _ in range(41)]
    rows = [(i, own[i] + "\nmenu", "a") for i in range(40)]
    rows += [(100 + i, own[40] + "\nmenu", "a") for i in range(20)]
    # Near copies: each has a last line of its own.
    rows += [(200 + i, f"{own[40]}\nmenu\nseen {i}", "a") for i in range(5)]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: text.replace("\nmenu", "") for i, text, _ in rows}


def test_lines_on_a_small_share_of_a_large_host_are_boilerplate(spark):
    rows = [(i, f"text {i}\nlast {i}" + "\nnotice" * (i < 8) + "\nthanks" * (i in (20, 21)), "a") for i in range(400)]
    got = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert got.where("text LIKE '%notice%'").count() == 0 and got.where("text LIKE '%thanks%'").count() == 2


@pytest.mark.parametrize("operator", [exact_groups, drop_boilerplate])
def test_no_documents(odd_documents, operator):
    assert operator(odd_documents.where("false")).count() == 0
