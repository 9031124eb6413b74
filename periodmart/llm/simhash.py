"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other agree on all bits of some
blocks.  Those that share such bits meet in one bucket, where they are sorted
by Gray rank and put under a tree: each node holds the bits that all
fingerprints below it share and its parent does not fix yet.  A search adds
up the differing bits from the root down and leaves a whole group as soon as
the sum is too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodmart.llm.components import components
from periodmart.llm.tables import byte_texts, settled

SEED = 42
FANOUT = 8
SHARED_BLOCKS = 4
CHUNK = 100_000
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    if len(words) > shingle:
        starts = np.concatenate(([0], ends[:-shingle] + 1)).tolist()
        pieces = map(joined.__getitem__, map(slice, starts, ends[shingle - 1 :].tolist()))
    else:
        pieces = [joined]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), pieces), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK, None].view(np.uint8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, a hash of the text, and fingerprint (as a signed long) of each row.

    Letters A-Z count as lower case; words are separated by ASCII white
    space.  Texts with fewer words than a shingle are one shingle; null and
    empty texts have fingerprint 0.
    """

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in byte_texts(texts)], pa.int64())

    column = F.arrow_udf(compute, T.LongType()).asNondeterministic()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), column("text").alias("fingerprint"))


def block_masks(distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` bits agree on
    at least one of them in full."""
    edges = [64 * i // (distance + SHARED_BLOCKS) for i in range(distance + SHARED_BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in Gray code order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Search tree over fingerprints sorted by bucket and Gray rank.

    ``levels[0]`` are the fingerprints; a node above has up to FANOUT
    children of its bucket, and each bucket has one root.
    """

    def __init__(self, buckets: np.ndarray, prints: np.ndarray):
        self.levels = [(prints, np.zeros(len(prints), np.uint64))]
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        differing, values = np.zeros(len(prints), np.uint64), prints
        while True:
            first = np.concatenate(([True], buckets[1:] != buckets[:-1]))
            if first.all():
                break
            at = np.arange(len(buckets)) - np.maximum.accumulate(np.where(first, np.arange(len(buckets)), 0))
            starts = np.flatnonzero(at % FANOUT == 0)
            common = np.bitwise_and.reduceat(values, starts)
            differing = np.bitwise_or.reduceat(differing, starts) | (np.bitwise_or.reduceat(values, starts) ^ common)
            self.children.append((starts, np.diff(np.append(starts, len(values)))))
            buckets, values = buckets[starts], common
            self.levels.append((values, differing))
        self.roots = len(buckets)

    def close(self, queries: np.ndarray, roots: np.ndarray, distance: int, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a fingerprint of its bucket within
        ``distance`` bits, without those already in one component."""
        uniform = [labels]
        for starts, _ in self.children:
            low, high = np.minimum.reduceat(uniform[-1], starts), np.maximum.reduceat(uniform[-1], starts)
            uniform.append(np.where(low == high, low, -1))
        own, prints = labels[queries], self.levels[0][0][queries]
        which, nodes = np.arange(len(queries)), roots
        summed, fixed = np.zeros(len(queries), np.uint8), np.zeros(len(queries), np.uint64)
        for level in range(len(self.levels) - 1, -1, -1):
            values, differing = self.levels[level]
            shared = ~differing[nodes]
            summed = summed + np.bitwise_count((prints[which] ^ values[nodes]) & shared & ~fixed)
            near = (summed <= distance) & (uniform[level][nodes] != own[which])
            which, nodes, summed, fixed = which[near], nodes[near], summed[near], shared[near]
            if level:
                starts, counts = self.children[level - 1]
                counts = counts[nodes]
                offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                which, summed, fixed = (np.repeat(x, counts) for x in (which, summed, fixed))
                nodes = np.repeat(starts[nodes], counts) + offsets
        return queries[which], nodes


def united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the components of ``a`` and ``b`` pairwise; a
    component's label is the index of its first member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (further := labels[labels]).tobytes() != labels.tobytes():
            labels = further


def bucket_links(buckets: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of each bucket into its components:
    at most one for each fingerprint."""
    order = np.lexsort((gray_rank(prints), buckets))
    buckets, prints = buckets[order], prints[order]
    tree = GrayTree(buckets, prints)
    root = np.cumsum(np.concatenate(([0], buckets[1:] != buckets[:-1])))
    work = np.cumsum(np.bincount(root)[root]) // PAIRS_AT_ONCE
    labels = np.arange(len(prints))
    for queries in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(work)) + 1):
        labels = united(labels, *tree.close(queries, root[queries], distance, labels))
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return prints[linked], prints[labels[linked]]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between different fingerprints that join all those within
    ``distance`` bits.

    A bucket fixes at least four of ``distance`` + 4 blocks of bits, so it
    can't hold more than 2^22 fingerprints at a distance of 2.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def found(rows: np.ndarray) -> pa.RecordBatch:
            change = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            bucket = np.cumsum(change)
            several = np.bincount(bucket)[bucket] > 1
            a = b = np.zeros(0, np.uint64)
            if several.any():
                a, b = bucket_links(bucket[several], rows[several, 2].view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            held.append(rows)
            if sum(map(len, held)) >= CHUNK:
                rows = np.concatenate(held)
                last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
                whole = last[-1] + 1 if len(last) else 0
                if whole:
                    yield found(rows[:whole])
                held = [rows[whole:]]
        if held and sum(map(len, held)):
            yield found(np.concatenate(held))

    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(distance)]
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)
    ]))
    rows = prints.select(keys.alias("key"), "fingerprint").select("key.block", "key.bits", "fingerprint")
    sorted_rows = rows.repartition("block", "bits").sortWithinPartitions("block", "bits")
    return sorted_rows.mapInArrow(search, "a long, b long").distinct()


def least_document() -> Column:
    """Aggregate: the least doc_id with its text_hash; null ids come last."""
    document = F.struct("doc_id", "text_hash")
    return F.min_by(document, F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))


def grouped(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` with ``first``: the least doc_id and text_hash of all
    documents that the row's fingerprint reaches."""
    distinct = settled(prints.groupBy("fingerprint").agg(least_document().alias("own_first")))
    roots = components(links(distinct.select("fingerprint"), distance))
    placed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), "own_first", F.coalesce("root", "fingerprint").alias("group")
    )
    firsts = placed.select("group", "own_first.*").groupBy("group").agg(least_document().alias("first"))
    placed = placed.join(firsts, "group").select("of", "first")
    return prints.join(placed, F.col("fingerprint") == F.col("of")).drop("of")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Component of each document under fingerprints that differ in at most
    ``distance`` bits.

    ``docs`` needs doc_id and text; other columns are ignored.  Equal
    fingerprints always link, those of texts without words included.  Returns
    one row per input row: doc_id, fingerprint as a signed long and
    component_id, the smallest doc_id that the document reaches (null if all
    are null).
    """
    found = grouped(settled(fingerprints(docs, shingle)), distance)
    return found.select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each component, the one with the least doc_id, with
    all of its columns.  Of rows that repeat it, one stays."""
    found = grouped(settled(fingerprints(docs, shingle)), distance)
    firsts = found.select(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = rows["id"].eqNullSafe(firsts["id"]) & (rows["hash"] == firsts["hash"])
    return rows.join(firsts, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")


def hexadecimal(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
