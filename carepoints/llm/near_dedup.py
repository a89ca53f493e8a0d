"""Near-duplicate detection by MinHash with tensored banding.

A document's set is its distinct five-word shingles. Two small collections of
band hashes, A and B, are computed per document, and every pair (A_i, B_j)
forms one table key. So m + m band hashes serve m * m tables, and the number of
minhashes falls to about a square root of what separate tables would need.

Documents that share a table key are candidates. What follows is exact:

1. Documents with equal sets are combined first, so copies cost one document.
2. Candidates are gathered into clusters by their shared keys.
3. Within a cluster all sets are compared through an inverted index. Only links
   that join two groups are emitted, never all pairs. A large cluster is dealt
   into blocks, and each pair of blocks is one piece of work.
4. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepoints.llm.graph import components
from carepoints.session import stored

SHINGLE_WORDS = 5
BAND_ROWS = 3
# Two sets that are just similar enough to be linked miss each other as candidates with this probability at most.
MISSED = 0.00015
# Sets compared in one piece of work: a block against another.
BLOCK = 2000
# Bits of the filter that keeps other texts out of the comparison's shuffle: 8 MB, whatever the number of documents.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 1 << 15

_WORD_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that sums of word hashes become independent shingle hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles. A text of fewer words is one shingle; one without words has none.

    A-Z are lower-cased, and words are separated by ASCII white space only.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        total = total * _WORD_MIX + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(_mixed(total + np.uint64(size)))


def bands_for(percent: int) -> int:
    """Bands in either collection, so that sets with a similarity of ``percent`` / 100 share a table but for ``MISSED``.

    They miss each other with a probability of 2 * (1 - similarity ** BAND_ROWS) ** bands at most.
    """
    apart = 1 - (min(percent, 99) / 100) ** BAND_ROWS
    return math.ceil(math.log(MISSED / 2) / math.log(apart))


def _band_hashes(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The hash of each band: ``BAND_ROWS`` minhashes combined. Long sets are taken in slices of bounded size."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        np.minimum(least, (part * seeds[:, None] ^ (part >> np.uint64(32))).min(axis=1), out=least)
    bands = least.reshape(-1, BAND_ROWS)
    total = bands[:, 0].copy()
    for k in range(1, BAND_ROWS):
        total = total * _WORD_MIX + bands[:, k]
    return _mixed(total)


def signatures(docs: DataFrame, id_col: str, text_col: str, n_bands: int) -> DataFrame:
    """(id, n_shingles, set_key, a, b): the size and 128-bit hash of each set, and its two collections of band hashes.

    Keys are NULL for a set without shingles.
    """
    seeds = np.random.default_rng(5).integers(1, 1 << 63, 2 * n_bands * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                shingles = shingle_set(text)
                if len(shingles):
                    bands = _band_hashes(shingles, seeds).view(np.int64)
                    rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands[:n_bands], bands[n_bands:]))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "a", "b"], index=frame.index)
            yield pd.concat([frame["id"], out], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, set_key binary, a array<long>, b array<long>"
    return rows.mapInPandas(batches, schema)


def _clusters(sets: DataFrame) -> DataFrame:
    """(id, cluster) of the sets that share a table key with another, directly or through others.

    A pair can share a table only if it shares a band of A and one of B, so
    bands that are unique in the whole table are dropped before pairs are formed.
    """
    bands = sets.select("id", F.lit("a").alias("side"), F.posexplode("a").alias("i", "band")).unionByName(
        sets.select("id", F.lit("b").alias("side"), F.posexplode("b").alias("i", "band"))
    )
    shared = bands.groupBy("side", "i", "band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    kept = bands.join(shared, ["side", "i", "band"]).groupBy("id").agg(
        *[F.collect_list(F.when(F.col("side") == s, F.struct("i", "band"))).alias(s) for s in ("a", "b")]
    )
    keys = kept.select("id", F.explode("a").alias("a"), "b").select("id", "a", F.explode("b").alias("b"))
    keys = stored(keys.select("id", F.xxhash64("a.i", "a.band", "b.i", "b.band").alias("key")), "table-keys")
    firsts = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    links = keys.join(firsts.drop("last"), "key").select(F.col("first").alias("a"), F.col("id").alias("b"))
    return components(links).toDF("id", "cluster")


def _links_within(ids: list, sets: list[np.ndarray], homes: np.ndarray, percent: int) -> list[tuple]:
    """Links that join the sets into their groups: one fewer than members for each group.

    ``homes`` is each set's block. Where two blocks are given, only pairs across them count.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    owner = owner[order]
    starts = np.flatnonzero(np.r_[True, shingles[order][1:] != shingles[order][:-1]])
    ends = np.r_[starts[1:], len(owner)]
    slot = np.empty(len(owner), np.int64)
    slot[order] = np.repeat(np.arange(len(starts)), ends - starts)
    first = np.r_[0, np.cumsum(sizes)]
    across = homes.min() != homes.max()
    group, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        mine = slot[first[i] : first[i + 1]]
        mine = mine[ends[mine] - starts[mine] > 1]
        if not len(mine):
            continue
        common = np.bincount(np.concatenate([owner[starts[k] : ends[k]] for k in mine]), minlength=len(sets))[:i]
        near = 100 * common >= percent * (sizes[:i] + sizes[i] - common)
        if across:
            near &= homes[:i] != homes[i]
        for j in np.flatnonzero(near):
            if group[j] != group[i]:
                links.append((ids[j], ids[i]))
                group[group == group[i]] = group[j]
    return links


def _texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``chosen``, and few others.

    The chosen ids set bits in a bitmap of fixed size, cut into pieces and broadcast. The join that follows
    takes out the others, so a full bitmap costs shuffled texts, not right results.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    piece, bit = F.floor(place / _BITMAP_BITS).alias("piece"), (place % _BITMAP_BITS).alias("bit")
    bitmaps = chosen.select(piece, bit).groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = docs.select("*", piece, bit).join(F.broadcast(bitmaps), "piece")
    return found.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(docs.columns)


def _confirmed(docs: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of one cluster, confirmed on their full sets."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    homes = clusters.join(sizes, "cluster").withColumn("home", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    id_type = clusters.schema["id"].dataType.simpleString()

    def to_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.drop(columns="text").assign(shingles=[shingle_set(t).tobytes() for t in frame["text"]])

    sets = homes.join(_texts_of(docs, clusters), "id").mapInPandas(
        to_sets, f"cluster {id_type}, id {id_type}, blocks int, home int, shingles binary"
    )
    # Every pair of blocks is one group, named by both; a cluster of one block is one group.
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = sets.withColumn("other", F.explode(others)).select(
        F.xxhash64("cluster", F.least("home", "other"), F.greatest("home", "other")).alias("work"), "home", "id", "shingles"
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by ``work``; a group may span batches."""
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = frame["work"] == frame["work"].iloc[-1]
            rest = frame[last]
            yield linked(frame[~last])
        if rest is not None:
            yield linked(rest)

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, rows in frame.groupby("work", sort=False):
            if len(rows) > 1:
                found = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
                links += _links_within(rows["id"].tolist(), found, rows["home"].to_numpy(), percent)
        return pd.DataFrame(links, columns=["a", "b"])

    dealt = pairs.repartition("work").sortWithinPartitions("work")
    return dealt.mapInPandas(compare, f"a {id_type}, b {id_type}")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row per input row: id, n_shingles, component_id, kept.

    Two documents are linked when their sets' similarity is ``percent`` / 100 or
    more; ``component_id`` is the smallest id reachable over links, and the
    document with that id is kept. Texts without words are linked with nothing.

    Rows that repeat an id count as one document, linked by whatever any of their texts is near to. A row
    without an id is kept, with a NULL component.
    Other columns are ignored, and an empty table gives an empty result.
    """
    signed = stored(signatures(docs, id_col, text_col, bands_for(percent)), "signatures")
    classes = signed.where("set_key IS NOT NULL AND id IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("a").alias("a"), F.first("b").alias("b")
    )
    classes = stored(classes, "distinct-sets")
    clusters = stored(_clusters(classes), "clusters")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = components(_confirmed(texts, clusters, percent))
    groups = classes.select("set_key", "id").join(found.toDF("id", "component"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "id")
    return signed.join(groups, "set_key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
