"""URL, quality and language classifiers on small made-up tables, scored on rows that they did not learn from."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from carepoints.llm import language, quality
from carepoints.llm.url_filter import judge_urls
from carepoints.llm.url_labels import url_labels

RULES = (("block", "net/"), ("allow", "example.net/en/"))


def test_rules_and_classifier_judge_urls(spark):
    urls = [
        "http://shop.example.net/de/1", "https://WWW.Example.net/en/2?x=/de/", "https://badexample.net", None, "no scheme",
        "http://best-casino-bonus.example.org/en/3", "http://city-library.example.org/en/3",
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [tuple(r)[1:5] for r in judge_urls(pages, url_labels(spark), RULES).orderBy("page_id").collect()]
    assert got == [
        ("shop.example.net", "/de/1", "net/", "block"),
        ("www.example.net", "/en/2", "example.net/en/", "allow"),
        ("badexample.net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("best-casino-bonus.example.org", "/en/3", None, "block"),
        ("city-library.example.org", "/en/3", None, "allow"),
    ]


def test_classifier_finds_unseen_sites(spark):
    """Sites of one third of the table are held out. An empty table and repeated rows are judged too."""
    labels = url_labels(spark).where("url > ''").withColumn("held_out", F.crc32(F.split("url", r"\.example")[0]) % 3 == 0).cache()
    held_out = labels.where("held_out")
    judged = judge_urls(held_out.unionByName(held_out), labels.where("NOT held_out"), id_col="blocked")
    right = {r.blocked: r.right for r in judged.groupBy("blocked").agg(F.avg(((F.col("verdict") == "block") == (F.col("blocked") == 1)).cast("int")).alias("right")).collect()}
    assert right[1] > 0.8 and right[0] > 0.95 and judged.count() == 2 * held_out.count()
    assert judge_urls(held_out.where("false"), labels, id_col="blocked").count() == 0


def test_quality_scores_separate_unseen_documents(spark, odd_documents):
    rng = random.Random(4)
    words = "river stone morning letter garden window paper silver quiet table".split()

    def text(good: bool) -> str:
        chosen = rng.choices(words, k=60)
        return " ".join(chosen).capitalize() + "." if good else "!! ".join(w.upper() for w in chosen[:6] * 10)

    rows = [(i, text(i % 3 > 0), 100, int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    model = quality.train(docs.drop("quality"), docs.where("doc_id < 300").select("doc_id", "quality"))
    scored = quality.score_documents(docs, model).join(docs, "doc_id").where("doc_id >= 300")
    assert scored.where((F.col("score") >= 0.7) != (F.col("quality") == 1)).count() <= 2
    assert quality.score_documents(odd_documents, model).where("score BETWEEN 0 AND 1").count() == 13
    assert quality.score_documents(odd_documents.where("false"), model).count() == 0
    assert quality.keep_good(docs, model).columns == docs.columns
    assert quality.keep_good(odd_documents, model, threshold=0.0).count() == 13
    assert quality.train(docs, docs.where("false")) is None


def test_interactions_equal_a_sum_over_all_pairs():
    rng = np.random.default_rng(7)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=12), rng.normal(size=(12, 4)))
    x = rng.normal(size=(5, 12)) * (rng.random((5, 12)) < 0.5)
    pairs = [sum(machine.vectors[i] @ machine.vectors[j] * r[i] * r[j] for i in range(12) for j in range(i)) for r in x]
    assert np.allclose(machine.raw(x), 0.3 + x @ machine.weights + pairs)


def test_languages_of_unseen_documents(spark, odd_documents):
    rng = random.Random(5)
    syllables = {"aa": "ba be bi bo bu".split(), "bb": "ster ling holm gard vik".split()}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40)), lang)
        for i, lang in enumerate(rng.choices(["aa", "bb"], k=200))
    ]
    rows += [(900, None, "aa"), (901, "12 !? ½ ² ① Ⅷ", "aa"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(docs, F.col("doc_id") < 100).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:200])
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0.0, True) for i in (900, 901, 902))
    assert language.identify(docs, F.lit(False)).where("lang_pred = 'und'").count() == 203
    assert language.identify(odd_documents, F.lit(True)).count() == 13
    assert language.identify(docs.where("false"), F.lit(True)).count() == 0


def test_model_equals_the_formula(spark):
    words = ["banana", "band", "ban", "bandana", "nab"]
    docs = spark.createDataFrame([("xx", " ".join(words * 2))], "lang string, text string")
    model = language.train(docs)["xx"]
    framed = [f"\2\2\2{w}\3" for w in words * 2]
    counts = {4: Counter(w[i : i + 4] for w in framed for i in range(len(w) - 3))}
    for k in (3, 2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    symbols = len({g[-1] for g in counts[4]})

    def chance(gram: str) -> float:
        """A discounted share, and what the discount leaves goes to the gram without its first symbol."""
        if not gram:
            return 1 / (symbols + 1)
        alike = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not alike:
            return chance(gram[1:])
        share, total = max(alike.get(gram, 0) - language.DISCOUNT, 0), sum(alike.values())
        return share / total + language.DISCOUNT * len(alike) / total * chance(gram[1:])

    for word in ["banana", "nanny", "zed", "b"]:
        grams, _ = language.word_grams([word])
        framed_word = f"\2\2\2{word}\3"
        want = [math.log2(chance(framed_word[i : i + 4])) for i in range(len(word) + 1)]
        assert np.allclose(model.log2(grams), want)
