"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon starts from common insults. Further entries are word beginnings that
labelled toxic documents hold far more often than others, so inflected forms
count too. Features are densities of lexicon words, how near they stand to
"you", disguised spellings, capitals and punctuation.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepoints.session import stored

# Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 12_000
# Score from which a document counts as toxic.
TOXIC = 0.3

# Insults in English, German, French and Spanish.
INSULTS = """
    coward disgusting dumb fool garbage idiot jerk liar loser moron pathetic scum stupid trash ugly worthless
    abschaum arschloch dumm erbärmlich idiot lügner trottel versager widerlich wertlos
    connard crétin débile dégoûtant idiot imbécile menteur minable ordure stupide
    asqueroso basura cobarde escoria estúpido idiota imbécil inútil mentiroso patético
"""
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros os"

# Beginnings of words that may enter the lexicon have these lengths; "$" marks a whole word.
_BEGINNINGS = range(3, 9)
# A learned entry needs this many toxic documents, this share of them, and to be this many times as frequent there.
_LEAST_DOCUMENTS, _LEAST_SHARE, _LEAST_RATIO = 5, 0.01, 8
_NEAR_WORDS = 5
_CACHED_WORDS = 400_000
_DISGUISES = str.maketrans("013457@$!|", "oieastasil")
_SIGNS = "\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~!«»„“”‚‘’…–—¿¡"
_INNER_SIGNS = re.compile(r"[\W_]+")
_STRETCHED = re.compile(r"(.)\1{2,}")
_HIT, _DISGUISED, _SECOND, _CAPITALS = 16, 32, 64, 128
FEATURES = (
    "lexicon words", "their weights", "strongest tenth", "number of lexicon words", "near second person", "disguised words", "second person",
    "capital words", "capitals", "exclamation and question marks", "other punctuation", "length",
)


def _beginnings(word: str) -> list[str]:
    """What a word may be found by, the most exact first."""
    return [f"{word}$", *(word[:k] for k in reversed(_BEGINNINGS) if k <= len(word))]


def insults() -> dict[str, float]:
    """The lexicon before learning: long words count with any ending, short ones only as they are."""
    return {w if len(w) in _BEGINNINGS and len(w) > 4 else f"{w}$": 4.0 for w in INSULTS.split()}


class _Words(dict):
    """What each word counts as: its lexicon weight from 0 to 15 and a few marks. Emptied when full."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        super().__init__()
        self.lexicon, self.second = lexicon, frozenset(SECOND_PERSON.split())
        self.starts = {entry.rstrip("$")[:2] for entry in lexicon}

    def _weight(self, word: str) -> float:
        if word[:2] not in self.starts:
            return 0.0
        return next((self.lexicon[b] for b in _beginnings(word) if b in self.lexicon), 0.0)

    def __missing__(self, token: str) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        word = token.lower().strip(_SIGNS)
        weight, marks = self._weight(word), 0
        if not weight and (not word.isalpha() or token[0] in "$@!|" or _STRETCHED.search(word)):
            plain = _INNER_SIGNS.sub("", token.lower().rstrip(".,;:!?").translate(_DISGUISES))
            if weight := self._weight(_STRETCHED.sub(r"\1", plain)):
                marks = _DISGUISED
        if weight:
            marks |= _HIT | min(15, round(3 * weight))
        self[token] = marks = marks | _SECOND * (word in self.second) | _CAPITALS * (len(word) > 1 and token.isupper())
        return marks


def features(text: str | None, words: _Words) -> list[float]:
    """The values of ``FEATURES``. A text without words has only zeros."""
    tokens = text.split() if text else []
    if not tokens:
        return [0.0] * len(FEATURES)
    marks = np.fromiter(map(words.__getitem__, tokens), np.int64, len(tokens))
    hits, second = np.flatnonzero(marks & _HIT), np.cumsum(np.r_[0, marks & _SECOND > 0])
    near = second[np.minimum(hits + _NEAR_WORDS + 1, len(tokens))] - second[np.maximum(hits - _NEAR_WORDS, 0)]
    # A few insults in a long text stand together in some part of it.
    tenths = np.bincount(hits * 10 // len(tokens), minlength=10).max()
    data = text.encode()
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    loud = text.count("!") + text.count("?")
    signs = len(data) - len(data.translate(None, b"\"#$%&'()*+,-./:;<=>@[\\]^_`{|}~"))
    count = len(tokens)
    return [
        len(hits) / count, float((marks[hits] & 15).sum()) / count, 10 * tenths / count, math.log1p(len(hits)),
        float((near > 0).sum()) / count, float((marks & _DISGUISED > 0).sum()) / count, second[-1] / count,
        float((marks & _CAPITALS > 0).sum()) / count, capitals / len(data), loud / len(data), signs / len(data), math.log1p(count),
    ]


def learned_lexicon(labelled: DataFrame) -> dict[str, float]:
    """The insults, and beginnings of words that are typical of the toxic among the documents (text, label).

    An entry's weight is the logarithm of how many times as frequent it is in toxic documents. A document counts a
    beginning five times at most. Where nearly all words with a beginning go on alike, only the longer entry stays.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, times, words = Counter(), (Counter(), Counter()), [0, 0]
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"], strict=True):
                label, own = int(label > 0), Counter()
                for token, n in Counter((text or "").lower().split()).items():
                    for beginning in _beginnings(token.strip(_SIGNS)):
                        own[beginning] += n
                for beginning, n in own.items():
                    times[label][beginning] += min(n, 5)
                if label:
                    held.update(own.keys())
                words[label] += sum(min(5, n) for n in own.values())
        rows = [(b, held[b], n, times[0][b]) for b, n in times[1].items()] + [(b, 0, 0, n) for b, n in times[0].items() if b not in times[1]]
        yield pd.DataFrame([*rows, ("", 0, words[1], words[0])], columns=["beginning", "held", "toxic", "clean"])

    counts = labelled.select("text", "label").mapInPandas(counted, "beginning string, held long, toxic long, clean long")
    counts = stored(counts.groupBy("beginning").agg(*[F.sum(c).alias(c) for c in ("held", "toxic", "clean")]), "word-beginnings")
    total = counts.where("beginning = ''").first()
    least = max(_LEAST_DOCUMENTS, _LEAST_SHARE * labelled.where("label > 0").count())
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((total["clean"] + 1) / (total["toxic"] + 1) if total else 1)
    typical = (F.col("beginning") != "") & (F.col("held") >= least) & (ratio >= _LEAST_RATIO)
    found = {b: (toxic, min(5.0, math.log(x))) for b, toxic, x in counts.where(typical).select("beginning", "toxic", ratio).collect()}
    covered = {
        shorter for b, (n, _) in found.items() for k in range(_BEGINNINGS.start, len(b)) if (shorter := b[:k]) in found and n >= 0.9 * found[shorter][0]
    }
    return insults() | {b: weight for b, (_, weight) in found.items() if b not in covered}


@dataclass
class ToxicityModel:
    """Trees and calibration; without them every score is ``share``."""

    lexicon: dict[str, float]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``rows`` with the features in place of the column text."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _Words(shared.value)
        for frame in frames:
            yield frame.drop(columns="text").assign(features=[features(t, words) for t in frame["text"]])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInPandas(measured, f"{kept}, features array<double>").withColumn("features", array_to_vector("features"))


def _margins(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("rawPrediction", "probability", "prediction")


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Fit on the labelled documents, or on a sample of them by a hash of the id if there are over ``TRAINING_ROWS``.

    One row in four is kept from the trees and calibrates their scores.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    share = TRAINING_ROWS / max(1, marked.count())
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    marked = marked.where(place < int(1_000_000 * share)).withColumn("calibrates", F.xxhash64("id", F.lit(1)) % 4 == 0)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(texts.join(marked, "id").drop("id"), "labelled-texts")
    kinds = {(r["calibrates"], r["label"] > 0): r["count"] for r in sample.groupBy("calibrates", "label").count().collect()}
    total = sum(kinds.values())
    toxic = sum(n for (_, label), n in kinds.items() if label) / max(1, total)
    if not kinds.get((False, True)) or not kinds.get((False, False)) or not kinds.get((True, True)):
        return ToxicityModel(insults(), toxic)
    lexicon = learned_lexicon(sample.where("NOT calibrates"))
    rows = stored(_with_features(sample, lexicon).withColumn("label", (F.col("label") > 0).cast("double")), "training-features")
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, subsamplingRate=0.8, seed=3).fit(rows.where("NOT calibrates"))
    held = _margins(trees, rows.where("calibrates"))
    return ToxicityModel(lexicon, toxic, trees, IsotonicRegression(featuresCol="margin", predictionCol="score").fit(held))


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and score, from 0 to 1; higher means that the text is likelier to be toxic.

    Texts are read whole. NULL and empty texts are scored like texts without lexicon words. Repeated
    rows score alike, other columns are ignored, and an empty table gives an empty result. Where
    training had too few labels of either kind, every score is the share of toxic ones.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model.trees is None or model.calibration is None:
        return rows.select(F.col("id").alias(id_col), F.lit(float(model.share)).alias("score"))
    scored = model.calibration.transform(_margins(model.trees, _with_features(rows, model.lexicon)))
    return scored.select(F.col("id").alias(id_col), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
