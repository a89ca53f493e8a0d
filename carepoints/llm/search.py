"""Ranked lexical search with Block-Max MaxScore.

Every task indexes its documents in shards. A term's postings are cut into
blocks, packed in few bytes, and each block keeps the pairs of frequency and
document length that can give its highest score. So bounds on scores are known
without unpacking.

For a query, the terms of a shard are ordered by their highest score. Those that
even together can't lift a document into the best k are non-essential: only the
other, essential lists are read in full. A candidate found there is dropped as soon as its
score and the bounds of its non-essential blocks stay below the k-th best score.
Only blocks that still hold a candidate are unpacked. The best k of a shard start the next
one's search, and those of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepoints.session import stored

RESULTS = 20
BLOCK = 128
# A shard is closed at this many documents or terms, whichever comes first.
SHARD_DOCUMENTS = 2048
SHARD_TERMS = 4_000_000
# Query texts searched for in one pass over the documents. Bounds the vocabulary that is broadcast.
PASS_BYTES = 16 << 20

_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_ARRAYS = {
    "lengths": "<i8", "terms": "<i4", "counts": "<i4", "first": "<i4", "last": "<i4", "ends": "<i8",
    "pair_ends": "<i4", "pair_counts": "<i4", "pair_lengths": "<i8",
}


def split_terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters. Only A-Z are lower-cased."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values with seven bits a byte, the last byte of each below 128, and each value's number of bytes."""
    sizes = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in range(7, 35, 7))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    more = place < np.repeat(sizes, sizes) - 1
    return (np.repeat(values, sizes) >> 7 * place & 127 | more * 128).astype(np.uint8), sizes


def unpack(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128) + 1
    starts = np.r_[0, ends[:-1]]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def index_shard(lengths: list[int], documents: np.ndarray, terms: np.ndarray) -> dict[str, bytes]:
    """The packed postings of the given occurrences of terms in documents."""
    keys, frequency = np.unique(terms * len(lengths) + documents, return_counts=True)
    term, document = np.divmod(keys, len(lengths))
    found, start, counts = np.unique(term, return_index=True, return_counts=True)
    in_list = np.arange(len(keys)) - np.repeat(start, counts)
    opens = in_list % BLOCK == 0
    block = np.cumsum(opens) - 1
    begins = np.flatnonzero(opens)
    gaps = np.where(opens, document, np.diff(document, prepend=0))
    data, sizes = pack(np.column_stack([gaps, frequency]).ravel())

    # In each block, postings of falling frequency count only while documents get shorter.
    size = np.array(lengths, np.int64)[document]
    order = np.lexsort((size, -frequency, block))
    falling = size[order] - block[order] * (size.max(initial=0) + 1)
    best = np.r_[True, falling[1:] < np.minimum.accumulate(falling)[:-1]][: len(order)]
    pairs = order[best]
    arrays = {
        "lengths": lengths, "terms": found, "counts": counts, "first": document[begins],
        "last": document[np.r_[begins[1:], len(keys)] - 1] if len(keys) else [], "ends": np.cumsum(sizes)[np.r_[begins[1:], len(keys)] * 2 - 1] if len(keys) else [],
        "pair_ends": np.cumsum(np.bincount(block[pairs], minlength=len(begins))), "pair_counts": frequency[pairs], "pair_lengths": size[pairs],
    }
    return {"data": data.tobytes()} | {k: np.asarray(v).astype(_ARRAYS[k]).tobytes() for k, v in arrays.items()}


@dataclass
class _Postings:
    """One term's list in a shard. ``document`` holds the last document of a block until that block is unpacked."""

    blocks: slice
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    document: np.ndarray
    impact: np.ndarray
    unpacked: np.ndarray


class Shard:
    """An indexed shard, scored with the whole corpus's number of documents and of terms."""

    def __init__(self, row: dict[str, bytes], n_documents: int, n_terms: int) -> None:
        a = {k: np.frombuffer(row[k], kind).astype(np.int64) for k, kind in _ARRAYS.items()}
        self.data, self.ends = np.frombuffer(row["data"], np.uint8), np.r_[0, a["ends"]]
        self.damping = 12 * (75 + 25 * a["lengths"] * n_documents // max(1, n_terms))
        damping = 12 * (75 + 25 * a["pair_lengths"] * n_documents // max(1, n_terms))
        impacts = 1_000_000_000 * a["pair_counts"] // (1000 * a["pair_counts"] + damping)
        self.bounds = np.maximum.reduceat(impacts, np.r_[0, a["pair_ends"][:-1]]) if len(impacts) else impacts
        self.first, self.last = a["first"], a["last"]
        blocks = np.r_[0, np.cumsum(-(-a["counts"] // BLOCK))]
        self.lists = {t: (n, slice(*blocks[i : i + 2])) for i, (t, n) in enumerate(zip(a["terms"].tolist(), a["counts"].tolist(), strict=True))}
        self.open: dict[int, _Postings] = {}

    def postings(self, term: int) -> _Postings | None:
        if term not in self.lists:
            return None
        if term not in self.open:
            count, blocks = self.lists[term]
            starts = np.r_[np.arange(0, count, BLOCK), count]
            last = self.last[blocks]
            self.open[term] = _Postings(
                blocks, self.first[blocks], last, self.bounds[blocks], starts,
                np.repeat(last, np.diff(starts)), np.zeros(count, np.int64), np.zeros(len(last), bool),
            )
        return self.open[term]

    def read(self, postings: _Postings, wanted: np.ndarray) -> None:
        """Unpack the wanted blocks, unless an earlier query did."""
        for k in wanted[~postings.unpacked[wanted]].tolist():
            at = postings.blocks.start + k
            gaps, frequency = unpack(self.data[self.ends[at] : self.ends[at + 1]]).reshape(-1, 2).T
            inside = slice(*postings.starts[k : k + 2])
            postings.document[inside] = document = np.cumsum(gaps)
            postings.impact[inside] = 1_000_000_000 * frequency // (1000 * frequency + self.damping[document])
            postings.unpacked[k] = True

    def search(self, terms: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores. ``terms`` has each term's weight."""
        found = [(int(p.bounds.max()) * w, w, p) for t, w in terms.items() if w and (p := self.postings(t))]
        found.sort(key=lambda x: x[0])
        together = np.cumsum([bound for bound, _, _ in found])
        split = int(np.searchsorted(together, least))
        scores = np.zeros(len(self.damping), np.int64)
        for _, weight, postings in found[split:]:
            self.read(postings, np.arange(len(postings.last)))
            scores[postings.document] += weight * postings.impact
        candidates = np.flatnonzero(scores)
        if split:
            candidates = candidates[scores[candidates] + together[split - 1] >= least]
        places, bounds = [], np.zeros(len(candidates), np.int64)
        for _, weight, postings in found[:split]:
            block = np.minimum(np.searchsorted(postings.last, candidates), len(postings.last) - 1)
            inside = (postings.first[block] <= candidates) & (candidates <= postings.last[block])
            own = np.where(inside, weight * postings.bounds[block], 0)
            bounds += own
            places.append((weight, postings, block, own))
        alive = np.flatnonzero(scores[candidates] + bounds >= least)
        for weight, postings, block, own in reversed(places):
            if not len(alive):
                break
            held = alive[own[alive] > 0]
            self.read(postings, np.unique(block[held]))
            at = np.searchsorted(postings.document, candidates[held])
            here = postings.document[at] == candidates[held]
            scores[candidates[held[here]]] += weight * postings.impact[at[here]]
            bounds -= own
            alive = alive[scores[candidates[alive]] + bounds[alive] >= least]
        best = candidates[alive]
        return best, scores[best]


@dataclass
class _Best:
    """The best documents so far, in order. ``least`` is the score that a further one needs."""

    results: int
    rows: list[tuple] = field(default_factory=list)
    least: int = 1

    def add(self, ids: list, scores: np.ndarray) -> None:
        self.rows = sorted([*self.rows, *zip((-scores).tolist(), ids, strict=True)])[: self.results]
        if len(self.rows) == self.results:
            self.least = -self.rows[-1][0]


def _indexed(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per shard: its documents' ids, its totals, and the packed postings of the vocabulary's terms."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, ids, lengths, terms = shared.value, [], [], []

        def closed() -> pd.DataFrame:
            documents = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
            found = np.concatenate(terms)
            row = index_shard(lengths, documents[found >= 0], found[found >= 0])
            counts = [np.frombuffer(row[k], "<i4") for k in ("terms", "counts")]
            totals = {"ids": list(ids), "n_documents": sum(map(bool, lengths)), "n_terms": sum(lengths), "term": counts[0], "holding": counts[1]}
            for x in (ids, lengths, terms):
                x.clear()
            return pd.DataFrame([totals | row])

        for frame in frames:
            for key, text in zip(frame["id"].tolist(), frame["text"], strict=True):
                words = split_terms(text)
                ids.append(key)
                lengths.append(len(words))
                terms.append(np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words)))
                if len(ids) == SHARD_DOCUMENTS or sum(lengths) >= SHARD_TERMS:
                    yield closed()
        if ids:
            yield closed()

    id_type = docs.schema["id"].dataType.simpleString()
    columns = "".join(f", {k} binary" for k in ("data", *_ARRAYS))
    return docs.mapInPandas(shards, f"ids array<{id_type}>, n_documents long, n_terms long, term array<int>, holding array<int>{columns}")


def _searched(docs: DataFrame, queries: dict, item_type: str, results: int) -> DataFrame:
    """(item, id, score): every task's best documents for each query."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    index = stored(_indexed(docs, vocabulary), "search-index")
    n_documents, n_terms = (int(x or 0) for x in index.agg(F.sum("n_documents"), F.sum("n_terms")).first())
    holding = index.select(F.explode(F.arrays_zip("term", "holding")).alias("x")).groupBy("x.term").agg(F.sum("x.holding"))
    weights = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for t, df in holding.collect()}
    wanted = {
        item: {vocabulary[t]: n * weights[vocabulary[t]] for t, n in terms.items() if vocabulary[t] in weights}
        for item, terms in queries.items()
    }
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item: _Best(results) for item in shared.value}
        for frame in frames:
            for row in frame.to_dict("records"):
                shard, ids = Shard(row, n_documents, n_terms), row["ids"]
                for item, terms in shared.value.items():
                    found, scores = shard.search(terms, best[item].least)
                    if len(found):
                        best[item].add([ids[i] for i in found], scores)
        rows = [(item, key, -score) for item, b in best.items() for score, key in b.rows]
        yield pd.DataFrame(rows, columns=["item", "id", "score"])

    id_type = docs.schema["id"].dataType.simpleString()
    return index.drop("n_documents", "n_terms", "term", "holding").mapInPandas(search, f"item {item_type}, id {id_type}, score long")


def top_documents(
    docs: DataFrame,
    items: DataFrame,
    results: int = RESULTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per item and each of its ``results`` best documents: item, rank, id, score. Equal scores rank by id.

    A term's weight is the larger the fewer documents hold it. Its further occurrences in a document add less and
    less, and count less in a document longer than the mean. Only documents with a score above 0 are returned.

    Rows without an id are left out. Rows that repeat a document's id each rank on their own; rows that repeat an item's id are one
    query of all their terms. NULL and empty texts have no terms, and an item without terms, or
    an empty table on either side, gives no rows. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item IS NOT NULL")
    passes = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES)
    item_type = asked.schema["item"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item {item_type}, id {texts.schema['id'].dataType.simpleString()}, score long")
    for k in range(passes):
        queries: dict = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).collect():
            queries.setdefault(item, Counter()).update(split_terms(text))
        if any(queries.values()):
            found = found.unionByName(_searched(texts, queries, item_type, results))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= results)
        .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
    )
