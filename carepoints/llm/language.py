"""Language identification by interpolated Kneser-Ney character models.

Each language has a model over four-character grams within words. Counts come
from all labelled documents; the models are sorted arrays of packed grams,
looked up by binary search. The language with the lowest cross-entropy per
character wins, and a text that is unlikely even there is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepoints.session import stored

ORDER = 4
DISCOUNT = 0.75
# Share of a language's own labelled texts of like length that may exceed its rejection limit.
REJECTED_SHARE = 0.001
UNDETERMINED = "und"

_CACHED_WORDS = 400_000
_LENGTHS = 32
_BITS = np.uint64(16)


def _mask(symbols: int) -> np.uint64:
    return np.uint64((1 << (16 * symbols)) - 1)


def _letters(word: str) -> str:
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed grams of the words' letters, and the word that each belongs to.

    A word is framed by start marks and one end mark; every gram predicts its last symbol.
    """
    letters = list(map(_letters, words))
    framed = "".join(["\x02\x02\x02" + w + "\x03" if w else "" for w in letters])
    symbols = np.frombuffer(framed.encode("utf-16-le"), "<u2").astype(np.uint64)
    if not len(symbols):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    packed = symbols[: len(symbols) - 3].copy()
    for k in range(1, ORDER):
        packed |= symbols[k : len(symbols) - 3 + k] << (_BITS * np.uint64(k))
    block = np.cumsum(np.r_[False, (symbols[1:] == 2) & (symbols[:-1] != 2)])
    inside = block[: len(packed)] == block[ORDER - 1 :]
    owners = np.flatnonzero([bool(w) for w in letters])
    return packed[inside], owners[block[: len(packed)][inside]]


class _Words(dict):
    """Numbers words in the order they are first seen."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def gram_counts(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """(lang, gram, n) over all rows. Tasks count distinct words first, so what is shuffled is a few grams per language."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: _Words = _Words()
        seen: dict[str, np.ndarray] = {}

        def close() -> Iterator[pd.DataFrame]:
            grams, owners = word_grams(list(words))
            distinct, at = np.unique(grams, return_inverse=True)
            for lang, n in seen.items():
                n = np.bincount(at, np.r_[n, np.zeros(len(words))][owners], len(distinct)).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "gram": distinct[n > 0].view(np.int64), "n": n[n > 0]})
            words.clear()
            seen.clear()

        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for text in texts:
                    split = text.split()
                    numbers = np.fromiter(map(words.__getitem__, split), np.int64, len(split))
                    if len(seen.get(lang, ())) <= len(words):
                        seen[lang] = np.r_[seen.get(lang, np.zeros(0)), np.zeros(len(words) + 1024)]
                    np.add.at(seen[lang], numbers, 1.0)
                    if len(words) > _CACHED_WORDS:
                        yield from close()
        yield from close()

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    parts = rows.mapInPandas(counted, "lang string, gram long, n long")
    return parts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class CharacterModel:
    """Per order: sorted grams with their discounted shares, and sorted contexts with the share left to shorter ones."""

    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    symbols: int

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray, symbols: int) -> CharacterModel:
        orders = []
        for order in range(ORDER, 0, -1):
            contexts, at = np.unique(grams & _mask(order - 1), return_inverse=True)
            total = np.bincount(at, counts)
            sort = np.argsort(grams)
            orders.append((grams[sort], ((counts - DISCOUNT) / total[at])[sort], contexts, DISCOUNT * np.bincount(at) / total))
            # A shorter gram counts once for each distinct symbol found before it.
            grams, counts = np.unique(grams >> _BITS, return_counts=True)
        return cls(orders[::-1], symbols)

    def log2(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of each gram's last symbol after the others."""
        chance = np.full(len(grams), 1 / (self.symbols + 1))
        for order, (known, share, contexts, left) in enumerate(self.orders, 1):
            part = grams >> (_BITS * np.uint64(ORDER - order))
            at = np.minimum(np.searchsorted(known, part), len(known) - 1)
            context = part & _mask(order - 1)
            before = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            longer = np.where(known[at] == part, share[at], 0) + left[before] * chance
            chance = np.where(contexts[before] == context, longer, chance)
        return np.log2(chance)


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, CharacterModel]:
    """A model per language from all rows with a language and a text.

    It keeps every gram, at some 30 bytes each. Their number follows from the script, not from the number of texts: runs of four letters
    within words soon repeat.
    """
    table = stored(gram_counts(docs, lang_col, text_col), "gram-counts").toPandas()
    symbols = len(np.unique(table["gram"].to_numpy().view(np.uint64) >> (_BITS * np.uint64(ORDER - 1))))
    return {
        lang: CharacterModel.from_counts(rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy(), symbols)
        for lang, rows in sorted(table.groupby("lang"))
    }


def cross_entropies(docs: DataFrame, models: dict[str, CharacterModel], id_col: str, text_col: str, label: Column) -> DataFrame:
    """(id, label, letters, bits): letters and word ends in the text, and the bits per one of them in each language.

    ``label`` is passed on as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(shared.value.values())
        words: _Words = _Words()
        costs = np.zeros((0, len(found) + 1))
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                if len(words) > _CACHED_WORDS:
                    words.clear()
                    costs = costs[:0]
                old, rows = len(words), []
                for text in part["text"]:
                    split = text.split() if text else []
                    rows.append(np.fromiter(map(words.__getitem__, split), np.int64, len(split)))
                grams, owners = word_grams(list(words)[old:])
                distinct, at = np.unique(grams, return_inverse=True)
                fresh = [np.bincount(owners, -m.log2(distinct)[at], len(words) - old) for m in found]
                fresh.append(np.bincount(owners, minlength=len(words) - old))
                costs = np.concatenate([costs, np.column_stack(fresh)])
                sums = np.array([costs[r].sum(axis=0) for r in rows])
                bits = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
                yield pd.DataFrame({"id": part["id"], "label": part["label"], "letters": sums[:, -1].astype(np.int64), "bits": list(bits)})

    rows = docs.select(F.col(id_col).alias("id"), label.cast("string").alias("label"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(scored, f"id {id_type}, label string, letters long, bits array<double>")


def _limits(scored: DataFrame, names: list[str]) -> list[list[float]]:
    """Per language and length of text (its power of two), the bits that nearly all labelled texts stay below.

    Short texts vary more. A length without labelled texts has the limit of the nearest shorter one, else of the nearest longer one.
    """
    length = F.floor(F.log2("letters")).cast("int")
    found = (
        scored.where("label IS NOT NULL AND letters > 0")
        .groupBy("label", length.alias("length"))
        .agg(F.percentile_approx(F.array_min("bits"), 1 - REJECTED_SHARE).alias("limit"))
        .toPandas()
        .pivot(index="label", columns="length", values="limit")
    )
    return found.reindex(index=names, columns=range(_LENGTHS)).ffill(axis=1).bfill(axis=1).fillna(np.inf).to_numpy().tolist()


def identify(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per input row: id, lang_pred, score, rejected.

    Models are learned from the rows where ``training`` holds. ``score`` is the
    share of the best language when all are weighed by their likelihood over up
    to 32 letters. ``rejected`` marks texts whose cross-entropy exceeds what
    nearly all training texts of that language and like length have: another language, or none.

    A text that is NULL or has no letter is ``und`` with score 0 and is
    rejected. Ties go to the first language by name. Repeated rows are judged alike, other columns
    are ignored; without any labelled text every row is ``und``.
    """
    models = train(docs.where(training), lang_col, text_col)
    names = list(models)
    if not names:
        return docs.select(id_col, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    label = F.when(training, F.col(lang_col))
    scored = stored(cross_entropies(docs, models, id_col, text_col, label), "cross-entropies")
    limits = F.array(*[F.array(*map(F.lit, row)) for row in _limits(scored, names)])
    bits = F.col("bits")
    best = F.array_position(bits, F.array_min(bits)).cast("int")
    weights = F.transform(bits, lambda b: F.pow(F.lit(2.0), (F.array_min(bits) - b) * F.least(F.lit(32), "letters")))
    has_letters = F.col("letters") > 0
    length = F.floor(F.log2(F.greatest("letters", F.lit(1)))).cast("int")
    limit = F.get(F.get(limits, best - 1), length)
    return scored.select(
        F.col("id").alias(id_col),
        F.when(has_letters, F.element_at(F.array(*map(F.lit, names)), best)).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letters, 1 / F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)).otherwise(0.0).alias("score"),
        (~has_letters | (F.array_min(bits) > limit)).alias("rejected"),
    )
