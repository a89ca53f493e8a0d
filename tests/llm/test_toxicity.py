"""Toxicity scores on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carepoints.llm import toxicity

_PLAIN = "river stone morning letter garden window paper silver quiet table market bridge".split()


def _documents(spark, insult_words: list[str], count: int = 400):
    """Every fourth text is made toxic with some of the given words."""
    rng, rows = random.Random(8), []
    for i in range(count):
        words = rng.choices(_PLAIN, k=40)
        if i % 4 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(insult_words))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_learned_words_mark_unseen_documents(spark, odd_documents):
    # "Grublings" and "snarfers" are made up for this test: no list of insults has them.
    docs = _documents(spark, ["grubling", "grublings", "snarfer", "snarfers"])
    model = toxicity.train(docs, docs.where("doc_id < 300"))
    scored = toxicity.score_documents(docs, model).join(docs, "doc_id").where("doc_id >= 300")
    assert scored.where((F.col("score") >= toxicity.TOXIC) != (F.col("toxic") == 1)).count() <= 1
    assert toxicity.score_documents(odd_documents, model).where("score BETWEEN 0 AND 1").count() == 13
    assert toxicity.score_documents(docs.where("false"), model).count() == 0


def test_without_labels_of_both_kinds_the_score_is_their_share(spark):
    docs = _documents(spark, ["idiot"], count=8)
    assert {r.score for r in toxicity.score_documents(docs, toxicity.train(docs, docs.where("false"))).collect()} == {0.0}
    assert {r.score for r in toxicity.score_documents(docs, toxicity.train(docs, docs.where("toxic = 1"))).collect()} == {1.0}


def test_features_find_disguised_words_and_whom_they_address():
    words = toxicity._Words(toxicity.insults())
    plain, *others = (
        dict(zip(toxicity.FEATURES, toxicity.features(t, words), strict=True))
        for t in ("a calm day", "you are an idiot", "an 1d1ot, a LOOOSER and a s.c.u.m!", "idiot " + "word " * 20 + "you")
    )
    assert not any(plain[f] for f in toxicity.FEATURES if f != "length")
    assert [round(x["near second person"], 2) for x in others] == [0.25, 0, 0]
    assert [round(x["disguised words"], 2) for x in others] == [0, 0.43, 0]
    assert [round(x["number of lexicon words"], 2) for x in others] == [0.69, 1.39, 0.69]
    assert toxicity.features(None, words) == toxicity.features(" \n", words) == [0.0] * len(toxicity.FEATURES)
