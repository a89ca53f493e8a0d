"""Find benchmark passages in training documents with a positional inverted index.

The index is cut by document into segments of bounded size. For each segment it
stores, per term, the sorted positions at which the term occurs in the
segment's documents, laid end to end. Each passage is filed under the term that
is rarest in the documents, and a segment looks up only the passages filed
under its own terms. It intersects the passage's lists, each moved back by the
term's offset, from the rarest term on, so the work follows the rare words and
not the number of passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepoints.session import stored

WINDOW = 10
# Words a proximity match may spread over, beyond the window's own length.
SLACK = 5
SEGMENT_WORDS = 1_000_000
# Words of benchmark text that are looked up in one pass over the index.
PASS_WORDS = 2_000_000
# Hash slots that tell the words of the benchmark from others. A full table only makes the index larger.
SLOTS = 1 << 22
# Places that are compared at a time within a segment.
PLACES = 1 << 20

# A place in a segment is the number of its term, then its position in the lower bits.
_POSITION_BITS = 40

# Letters, digits and all characters beyond ASCII make words; A-Z are lower-cased.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Passages(NamedTuple):
    """Distinct runs of ``WINDOW`` words (shorter items whole), sorted by their rarest term."""

    terms: np.ndarray  # a row per run: the numbers of its terms, the rarest first; -1 fills up short ones
    offsets: np.ndarray  # where each of these terms stands in the run
    lengths: np.ndarray
    first_owner: np.ndarray  # a run's items are owners[first_owner[run] : first_owner[run + 1]]
    owners: np.ndarray
    names: np.ndarray  # the items' ids


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_TO_WORDS).split() if text else []


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers first, first + 1, ... of every run of ``counts`` numbers, and the run that each belongs to."""
    run = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(run)) + (first - np.cumsum(counts) + counts)[run], run


def _slots(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter((crc32(w) % SLOTS for w in words), np.int32)


def _slots_of_items(texts: DataFrame) -> np.ndarray:
    """Which hash slots the words of all benchmark texts fall into. At most ``SLOTS`` numbers reach the driver."""

    def slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"slot": _slots({w for text in frame["text"] for w in words_of(text)})})

    used = np.zeros(SLOTS, bool)
    used[texts.mapInPandas(slots, "slot int").distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return used


def positional_index(docs: DataFrame, used_slots: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """The stored index: rows (segment, term, places, positions) and, with a NULL term, each segment's documents.

    A document's words are followed by a gap, so no match runs across two. Words
    outside ``used_slots`` are never looked up and not stored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(used_slots)

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = TaskContext.get().partitionId() << 32
        ids, coded, held_words, known = [], [], 0, defaultdict()
        known.default_factory = known.__len__

        def close() -> pd.DataFrame:
            counts = np.array([len(c) for c in coded], np.int64)
            starts = np.cumsum(counts + WINDOW + SLACK) - counts - WINDOW - SLACK
            at, _ = _spread(starts, counts)
            codes = np.concatenate(coded)
            wanted = shared.value[_slots(known)]
            at, codes = at[wanted[codes]], codes[wanted[codes]]
            order = np.argsort(codes, kind="stable")
            stored_codes, first = np.unique(codes[order], return_index=True)
            lists = np.split(at[order].astype("<i4"), first[1:]) if len(first) else []
            terms = list(known)
            rows = [(base, terms[c], len(p), p.tobytes(), None, None) for c, p in zip(stored_codes, lists, strict=True)]
            rows.append((base, None, 0, starts.astype("<i8").tobytes(), list(ids), counts))
            return pd.DataFrame(rows, columns=["segment", "term", "places", "positions", "ids", "n_words"])

        for frame in frames:
            for doc, text in zip(frame["id"], frame["text"], strict=True):
                words = words_of(text)
                ids.append(doc)
                coded.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                held_words += len(words)
                if held_words >= SEGMENT_WORDS:
                    yield close()
                    base, held_words = base + 1, 0
                    for held in (ids, coded, known):
                        held.clear()
        if ids:
            yield close()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"segment long, term binary, places int, positions binary, ids array<{id_type}>, n_words array<long>"
    return stored(rows.mapInPandas(segments, schema), "positional-index")


def _runs(items: pd.DataFrame) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
    """The items' words with their numbers, every run of words as a row of numbers, and the item of each run."""
    known: dict[bytes, int] = {}
    runs, owners = [np.empty((0, WINDOW), np.int32)], [np.empty(0, np.int64)]
    for i, text in enumerate(items["text"]):
        codes = np.array([known.setdefault(w, len(known)) for w in words_of(text)], np.int32)
        if len(codes):
            codes = np.pad(codes, (0, max(0, WINDOW - len(codes))), constant_values=-1)
            runs.append(np.lib.stride_tricks.sliding_window_view(codes, WINDOW))
            owners.append(np.full(len(runs[-1]), i))
    return known, np.concatenate(runs), np.concatenate(owners)


def _file_passages(runs: np.ndarray, owners: np.ndarray, names: np.ndarray, frequency: np.ndarray) -> Passages:
    """File distinct runs under their rarest term. ``frequency`` is each term's in the documents, then one for the filling."""
    order = np.argsort(frequency[runs], axis=1, kind="stable")
    rarest_first = np.take_along_axis(runs, order, 1)
    # A run is told by its terms and their offsets, both part of the sort, so equal runs stand together.
    by_term = np.lexsort([*order.T[::-1], *rarest_first.T[::-1]])
    terms, offsets, owners = rarest_first[by_term], order[by_term], owners[by_term]
    new = np.r_[True, (terms[1:] != terms[:-1]).any(1) | (offsets[1:] != offsets[:-1]).any(1)][: len(terms)]
    lengths = (terms[new] >= 0).sum(axis=1)
    return Passages(terms[new], offsets[new], lengths, np.r_[np.flatnonzero(new), len(terms)], owners, names)


def _search(index: DataFrame, items: pd.DataFrame, id_type: str) -> DataFrame:
    """Per document: its row in the index, words, places hit and items found, in order or only close together."""
    spark = index.sparkSession
    known, runs, owners = _runs(items)
    numbers = pd.DataFrame({"term": list(known), "number": range(len(known))})
    # At most PASS_WORDS terms, so every executor can hold them.
    terms = F.broadcast(spark.createDataFrame(numbers, "term binary, number int"))
    seen = index.join(terms, "term").groupBy("number").agg(F.sum("places").alias("n")).toPandas()
    frequency = np.zeros(len(known) + 1, np.int64)
    frequency[seen["number"].to_numpy(np.int64)] = seen["n"]
    frequency[-1] = np.iinfo(np.int64).max
    shared = spark.sparkContext.broadcast(_file_passages(runs, owners, items["id"].to_numpy(object), frequency))

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        passages = Passages(*shared.value)
        directory = rows[rows["number"].isna()].iloc[0]
        starts = np.frombuffer(directory["positions"], "<i8")
        counts = np.asarray(directory["n_words"], np.int64)
        rows = rows[rows["number"].notna()].sort_values("number")
        numbers = rows["number"].to_numpy(np.int64)
        lists = [np.frombuffer(p, "<i4") for p in rows["positions"]]
        sizes = np.array([len(p) for p in lists], np.int64)
        places = np.repeat(numbers << _POSITION_BITS, sizes) + np.concatenate([np.empty(0, np.int64), *lists]).astype(np.int64)

        # The passages filed under a term of this segment, if it has their other terms too.
        rarest = np.ascontiguousarray(passages.terms[:, 0])
        low = np.searchsorted(rarest, numbers)
        chosen, under = _spread(low, np.searchsorted(rarest, numbers, "right") - low)
        whole = np.isin(passages.terms[chosen], np.r_[-1, numbers]).all(axis=1)
        chosen, under = chosen[whole], under[whole]
        block = np.cumsum(sizes[under]) // PLACES

        hit = np.zeros(int(starts[-1] + counts[-1]) + WINDOW, bool)
        near, exact = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for part in np.split(np.arange(len(chosen)), np.flatnonzero(np.diff(block)) + 1):
            at, of = _spread((np.cumsum(sizes) - sizes)[under[part]], sizes[under[part]])
            run, at = chosen[part][of], places[at] & ((1 << _POSITION_BITS) - 1)
            for k in range(1, WINDOW):
                term, reach = passages.terms[run, k].astype(np.int64), passages.lengths[run] + SLACK - 1
                here = (term << _POSITION_BITS) + at
                after = np.minimum(np.searchsorted(places, here - reach), len(places) - 1)
                close = (term < 0) | ((places[after] >= here - reach) & (places[after] <= here + reach))
                run, at = run[close], at[close]
            doc = np.searchsorted(starts, at, "right") - 1
            near.append(np.unique(doc << 32 | run))
            start = at - passages.offsets[run, 0]
            for k in range(1, WINDOW):
                term = passages.terms[run, k].astype(np.int64)
                here = (term << _POSITION_BITS) + start + passages.offsets[run, k]
                same = (term < 0) | (places[np.minimum(np.searchsorted(places, here), len(places) - 1)] == here)
                run, start, doc = run[same], start[same], doc[same]
            exact.append(np.unique(doc << 32 | run))
            length = passages.lengths[run]
            for k in range(WINDOW):
                hit[start[length > k] + k] = True

        def items_of(found: list[np.ndarray]) -> list[list[str]]:
            """Per document, the ids of the items that own the passages found in it."""
            pairs = np.concatenate(found)
            run = pairs & 0xFFFFFFFF
            owner, of = _spread(passages.first_owner[run], passages.first_owner[run + 1] - passages.first_owner[run])
            named = pd.DataFrame({"doc": pairs[of] >> 32, "item": passages.names[passages.owners[owner]]}).dropna()
            lists = named.drop_duplicates().groupby("doc")["item"].agg(sorted)
            return [lists.get(d, []) for d in range(len(starts))]

        return pd.DataFrame(
            {
                "segment": int(directory["segment"]),
                "row": range(len(starts)),
                "id": directory["ids"],
                "n_words": counts,
                "hits": [np.flatnonzero(hit[s : s + n]) for s, n in zip(starts, counts, strict=True)],
                "items": items_of(exact),
                "near_items": items_of(near),
            }
        )

    schema = f"segment long, row int, id {id_type}, n_words long, hits array<long>, items array<string>, near_items array<string>"
    used = index.join(terms, "term", "left").where("number IS NOT NULL OR term IS NULL").drop("term", "places")
    return used.groupBy("segment").applyInPandas(match, schema)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: id, n_words, hits, items, near_items.

    ``hits`` are the numbers of the words that lie in an occurrence of any
    window of ten consecutive item words; ``items`` the items, as strings, with
    such an occurrence; ``near_items`` those with a window whose words all stand
    close together, in any order.

    Texts that are NULL or without words have no hits. An item without an id is
    searched for but not named; items that repeat an id count once. Repeated
    documents are judged alike, other columns are ignored. An empty documents
    table gives an empty result; an empty benchmark gives no hits. A benchmark of any size is taken in
    passes of bounded size over the one stored index.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text") / 5)).first()[0] or 0
    passes = int(size // PASS_WORDS) + 1
    items = items.withColumn("pass", F.pmod(F.xxhash64("id", "text"), F.lit(passes)))
    index = positional_index(docs, _slots_of_items(items.select("text")), id_col, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()
    found = [_search(index, items.where(F.col("pass") == k).select("id", "text").toPandas(), id_type) for k in range(passes)]
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "near_items")]
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("segment", "row")
        .agg(F.first("id").alias(id_col), F.first("n_words").alias("n_words"), *merged)
        .drop("segment", "row")
    )


def passage_digests(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """:func:`find_passages` in brief: counts, a digest of the items found, and whether the document is contaminated."""
    found = find_passages(docs, benchmark, **columns)
    return found.select(
        columns.get("id_col", "doc_id"),
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
