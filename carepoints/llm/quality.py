"""A document quality classifier: a factorisation machine over hashed words, structure and length.

Besides a weight, every feature has a short vector, and two features interact
by the product of their vectors. The sum over all pairs is half of (the square
of the summed vectors less the sum of their squares), so scoring takes time in
proportion to the features and not to their pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 8_000
WORD_FEATURES = 4096
# Score from which a document counts as good.
ACCEPTED = 0.7
FACTORS = 8

_BINS = 12
_CACHED_WORDS = 500_000
_LETTER_CASES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b"\n")
_STATISTICS = len(_LETTER_CASES) + 4
FEATURES = WORD_FEATURES + _STATISTICS * _BINS


class _Buckets(dict):
    """Remembers the feature of each word; emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = bucket = zlib.crc32(word) % WORD_FEATURES
        return bucket


def _statistics(data: bytes, words: list[bytes], declared: float | None) -> list[int]:
    """The bin of each structure statistic: shares of capitals, digits, punctuation and line ends, word length,
    distinct words, length, and the declared length."""
    size, count = max(1, len(data)), max(1, len(words))
    shares = [(size - len(data.translate(None, kind))) / size for kind in _LETTER_CASES]
    bins = [int(min(_BINS - 1, np.ceil(40 * share))) for share in shares]
    bins.append(min(_BINS - 1, size // count))
    bins.append(int((_BINS - 1) * len(set(words)) / count))
    bins.append(min(_BINS - 1, size.bit_length() // 2))
    bins.append(0 if declared is None or declared != declared else min(_BINS - 1, 1 + int(max(0, declared)).bit_length() // 2))
    return bins


def features(texts: list[str | None], lengths: list[float | None], buckets: dict[bytes, int]) -> np.ndarray:
    """A row per text: each word's share of the text by square root, and a one for each statistic's bin."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text, declared in zip(out, texts, lengths, strict=True):
        data = (text or "").encode()
        words = data.lower().split()
        if words:
            counts = np.bincount(np.fromiter(map(buckets.__getitem__, words), np.int64, len(words)), minlength=WORD_FEATURES)
            row[:WORD_FEATURES] = np.sqrt(counts / len(words))
        for k, at in enumerate(_statistics(data, words, declared)):
            row[WORD_FEATURES + k * _BINS + at] = 1
    return out


@dataclass
class SparseRows:
    """Feature rows without their zeros: the places and values of each, as bytes."""

    places: list[bytes]
    values: list[bytes]

    def dense(self, chosen: np.ndarray) -> np.ndarray:
        out = np.zeros((len(chosen), FEATURES), np.float32)
        for row, i in zip(out, chosen.tolist(), strict=True):
            row[np.frombuffer(self.places[i], "<u2")] = np.frombuffer(self.values[i], np.float32)
        return out


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.vectors) ** 2 - (x * x) @ (self.vectors**2)).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x), -30, 30)))

    @classmethod
    def fit(cls, rows: SparseRows, y: np.ndarray, passes: int = 25, batch: int = 250, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
        """Logistic loss, minimised by Adam over small batches. Only one batch at a time is held in full."""
        rng = np.random.default_rng(11)
        model = cls(0.0, np.zeros(FEATURES, np.float32), rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1, np.float32), model.weights, model.vectors)]
        step = 0
        for _ in range(passes):
            order = rng.permutation(len(y))
            for start in range(0, len(y), batch):
                chosen, step = order[start : start + batch], step + 1
                x = rows.dense(chosen)
                error = ((model.score(x) - y[chosen]) / len(chosen)).astype(np.float32)
                slopes = (
                    np.array([error.sum()]),
                    x.T @ error + decay * model.weights,
                    x.T @ (error[:, None] * (x @ model.vectors)) - ((x * x).T @ error)[:, None] * model.vectors + decay * model.vectors,
                )
                moves = []
                for slope, (mean, spread) in zip(slopes, state, strict=True):
                    mean += 0.1 * (slope - mean)
                    spread += 0.01 * (slope * slope - spread)
                    moves.append(rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8))
                model.bias -= float(moves[0][0])
                model.weights -= moves[1]
                model.vectors -= moves[2]
        return model


def _columns(docs: DataFrame, id_col: str, text_col: str, length_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(length_col).cast("double").alias("length"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str = "n_chars",
    label_col: str = "quality",
) -> FactorisationMachine | None:
    """Fit on the labelled documents, or on a sample of them by a hash of the id if there are over ``TRAINING_ROWS``.

    None without any labelled document.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    share = TRAINING_ROWS / max(1, marked.count())
    marked = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share))

    def sparse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = _Buckets()
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                rows = features(part["text"].tolist(), part["length"].tolist(), buckets)
                at = [np.flatnonzero(r) for r in rows]
                yield pd.DataFrame(
                    {
                        "label": part["label"],
                        "at": [a.astype("<u2").tobytes() for a in at],
                        "x": [r[a].tobytes() for r, a in zip(rows, at, strict=True)],
                    }
                )

    rows = _columns(docs, id_col, text_col, length_col).join(marked, "id")
    sample = rows.mapInPandas(sparse, "label double, at binary, x binary").toPandas()
    if sample.empty:
        return None
    rows = SparseRows(sample["at"].tolist(), sample["x"].tolist())
    return FactorisationMachine.fit(rows, sample["label"].to_numpy(np.float32))


def score_documents(
    docs: DataFrame,
    model: FactorisationMachine | None,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str = "n_chars",
) -> DataFrame:
    """One row per input row: id and score, from 0 to 1; higher means that good quality is likelier.

    NULL and empty texts are scored by their structure alone. Texts are read
    whole. Repeated rows score alike, other columns are ignored, and an empty table gives an
    empty result. Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine, buckets = shared.value, _Buckets()
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                x = features(part["text"].tolist(), part["length"].tolist(), buckets)
                yield pd.DataFrame({"id": part["id"], "score": machine.score(x) if machine else 0.5})

    rows = _columns(docs, id_col, text_col, length_col)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double"
    return rows.mapInPandas(scored, schema).withColumnRenamed("id", id_col)


def keep_good(
    docs: DataFrame,
    model: FactorisationMachine | None,
    threshold: float = ACCEPTED,
    text_col: str = "text",
    length_col: str = "n_chars",
) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all columns. Without a model all stay.

    NULL and empty texts are judged by their structure alone, and rows that repeat stay or go together.
    """
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts, lengths = (part.column(part.schema.get_field_index(c)).to_pylist() for c in (text_col, length_col))
                yield part.filter(pa.array(shared.value.score(features(texts, lengths, buckets)) >= threshold))

    return docs.mapInArrow(kept, docs.schema)


def fold(id_col: Column, folds: int) -> Column:
    """The fold that an id belongs to, by the CRC-32 of its text."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds
