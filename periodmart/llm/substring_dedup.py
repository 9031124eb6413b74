"""Remove long strings that occur more than once in a corpus.

Every string of the given length is put in the bucket of its anchor, the
short gram in it with the least hash.  Equal strings have equal anchors, so
each bucket is searched on its own, with a suffix array over the passages
around its anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodmart.llm.suffixes import repeated_starts
from periodmart.llm.tables import byte_texts, settled, stored

GRAM = 64
TILE = 2_000_000
#: Passages of a bucket that are sorted together; a larger bucket is split
#: into its single strings.
MOST_PASSAGES = 5_000
BATCH_BYTES = 1_000_000

BYTE_HASH = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64)
FACTORS = np.random.default_rng(6).integers(1 << 63, size=7, dtype=np.uint64) | np.uint64(1)
PLACE = np.uint64((1 << 24) - 1)


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: first starts, numbers of strings and
    the anchors' hashes.

    ``data`` joins several texts and has under 2^24 bytes; ``ends`` gives for
    each byte where its text ends.  Strings across texts are left out.
    """
    hashes, width = BYTE_HASH[data], 1
    while width < GRAM:
        hashes = hashes[:-width] * FACTORS[width.bit_length() - 1] + hashes[width:]
        width *= 2
    hashes = (hashes ^ hashes >> np.uint64(32)) * FACTORS[6]
    least = hashes & ~PLACE | PLACE - np.arange(len(hashes), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    count = len(data) - length + 1
    least = np.minimum(least[:count], least[span - width : span - width + count])
    anchors = (PLACE - (least & PLACE)).astype(np.int64)
    inside = ends[:count] - np.arange(count) >= length
    anchors[~inside] = -1
    starts = np.flatnonzero(np.diff(anchors, prepend=-2))
    sizes = np.diff(np.append(starts, count))
    real = anchors[starts] >= 0
    starts, sizes = starts[real], sizes[real]
    return starts, sizes, hashes[anchors[starts]].view(np.int64)


PASSAGES = "doc_id long, text_hash long, anchor long, passage long, strings int, starts array<int>"


def passages(docs: DataFrame, length: int) -> DataFrame:
    """For each document and distinct passage around an anchor: hashes of
    both, the number of strings in the passage, and where it starts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in PASSAGES.split(", ")]

        def rows(tile: list[tuple]) -> pa.RecordBatch:
            joined = b"".join(t[3] for t in tile)
            found: dict[tuple, list[int]] = {}
            if len(joined) >= length:
                sizes = np.array([len(t[3]) for t in tile])
                ends = np.cumsum(sizes)
                starts, strings, anchors = anchored_runs(np.frombuffer(joined, np.uint8), np.repeat(ends, sizes), length)
                owners = np.searchsorted(ends, starts, "right").tolist()
                firsts = (ends - sizes).tolist()
                for owner, start, n, anchor in zip(owners, starts.tolist(), strings.tolist(), anchors.tolist(), strict=True):
                    passage = xxhash.xxh3_64_intdigest(joined[start : start + n - 1 + length]) - (1 << 63)
                    doc_id, text_hash, offset, _ = tile[owner]
                    found.setdefault((doc_id, text_hash, anchor, passage, n), []).append(offset + start - firsts[owner])
            columns = list(zip(*found, strict=True)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.int32()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(list(found.values()), pa.list_(pa.int32()))], names)

        tile, held = [], 0
        for batch in batches:
            columns = (batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist(), byte_texts(batch.column("text")))
            for doc_id, text_hash, text in zip(*columns, strict=True):
                for at in range(0, max(1, len(text) - length + 1), TILE):
                    part = text[at : at + TILE + length - 1]
                    tile.append((doc_id, text_hash, at, part))
                    held += len(part)
                    if held >= TILE:
                        yield rows(tile)
                        tile, held = [], 0
        yield rows(tile)

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(find, PASSAGES)


RUNS = "of_anchor long, of_passage long, low int, high int"


def repeated_in_buckets(texts: DataFrame, length: int) -> DataFrame:
    """Runs of strings (from ``low``, before ``high``) of each passage that
    another passage of its anchor, or the passage itself elsewhere, has too.

    ``texts`` has anchor, passage, strings and the passage's bytes."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RUNS.split(", ")]

        def found(rows: list[tuple]) -> pa.RecordBatch:
            data = b"".join(r[3] for r in rows)
            sizes = np.array([len(r[3]) for r in rows])
            firsts = np.cumsum(sizes) - sizes
            wanted = np.zeros(len(data), bool)
            for first, row in zip(firsts.tolist(), rows, strict=True):
                wanted[first : first + row[2]] = True
            # The last bytes of a passage start no wanted string, so no run crosses its end.
            change = np.diff(repeated_starts(data, wanted, length).astype(np.int8), prepend=0, append=0)
            lows, highs = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
            owner = np.searchsorted(firsts, lows, "right") - 1
            columns = [
                pa.array([rows[i][0] for i in owner], pa.int64()), pa.array([rows[i][1] for i in owner], pa.int64()),
                pa.array(lows - firsts[owner], pa.int32()), pa.array(highs - firsts[owner], pa.int32()),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and row[:2] == held[-1][:2]:
                    continue
                if size >= BATCH_BYTES and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield found(held)

    rows = texts.select("anchor", "passage", "strings", "bytes")
    return rows.repartition("anchor").sortWithinPartitions("anchor", "passage").mapInArrow(search, RUNS)


def repeated_singly(texts: DataFrame, length: int) -> DataFrame:
    """The same for buckets of any size, string by string: each string's
    hashes are counted over all passages."""
    each = texts.select("anchor", "passage", "bytes", F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("low"))
    string = F.substring("bytes", F.col("low") + 1, F.lit(length))
    each = each.select("anchor", "passage", "low", F.xxhash64(string).alias("one"), F.xxhash64(F.lit(1), string).alias("two"))
    several = each.groupBy("one", "two").count().where("count > 1").drop("count")
    return each.join(several, ["one", "two"]).select(
        F.col("anchor").alias("of_anchor"), F.col("passage").alias("of_passage"), "low", (F.col("low") + 1).alias("high")
    )


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """For each document with repeats: ``of_id``, ``of_text`` and the byte
    ranges ``spans`` that repeated strings cover."""
    own = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.col("text"))
    places = stored(passages(docs, length), "passages")
    several = places.groupBy("anchor").agg(F.sum(F.size("starts")).alias("n")).where("n > 1").select("anchor")
    places = settled(places.join(several, "anchor"))

    sample = F.min(F.struct("doc_id", "text_hash", F.col("starts")[0].alias("start"))).alias("sample")
    kinds = settled(places.groupBy("anchor", "passage", "strings").agg(F.sum(F.size("starts")).alias("copies"), sample))
    buckets = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")

    # A bucket with one kind of passage repeats it in full; others are searched.
    wanted = kinds.join(buckets, "anchor").groupBy(
        F.col("sample.doc_id").alias("of_id"), F.col("sample.text_hash").alias("of_text")
    ).agg(F.collect_list(F.struct("anchor", "passage", "strings", "kinds", "sample.start")).alias("wanted"))
    texts = own.join(wanted, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_text")))
    texts = texts.select(F.col("text").cast("binary").alias("data"), F.explode("wanted").alias("w")).select(
        "w.*", F.substring("data", F.col("w.start") + 1, F.col("w.strings") + (length - 1)).alias("bytes")
    )
    texts = stored(texts, "passage-texts")
    found = repeated_in_buckets(texts.where(F.col("kinds") <= MOST_PASSAGES), length).unionByName(
        repeated_singly(texts.where(F.col("kinds") > MOST_PASSAGES).dropDuplicates(["anchor", "passage"]), length)
    )
    copied = kinds.where("copies > 1").select(
        F.col("anchor").alias("of_anchor"), F.col("passage").alias("of_passage"), F.lit(0).alias("low"), F.col("strings").alias("high")
    )
    runs = found.unionByName(copied).groupBy("of_anchor", "of_passage").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    hits = places.join(runs, (F.col("anchor") == F.col("of_anchor")) & (F.col("passage") == F.col("of_passage")))
    spans = F.flatten(F.transform("starts", lambda s: F.transform(
        "runs", lambda r: F.struct((s + r["low"]).alias("low"), (s + r["high"] + (length - 1)).alias("high"))
    )))
    return hits.select("doc_id", "text_hash", spans.alias("spans")).groupBy(
        F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text")
    ).agg(F.flatten(F.collect_list("spans")).alias("spans"))


def cut_out(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The text without the spans, and how many separate runs they form."""
    kept, at, runs = [], 0, 0
    for low, high in sorted((s["low"], s["high"]) for s in spans):
        if low > at or not runs:
            kept.append(text[at:low])
            runs += 1
        at = max(at, high)
    return b"".join(kept) + text[at:], runs


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_spans", T.LongType())]))
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remaining bytes of each text and the number of removed runs."""
    rows = [cut_out(t, s or []) for t, s in zip(byte_texts(texts), spans.to_pylist(), strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], ["kept", "n_spans"]
    )


def substring_dedup(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte in a string of ``length`` bytes that also starts
    anywhere else in the corpus.

    ``docs`` needs doc_id and text; other columns are ignored.  Strings lie
    within one document and are judged on the input; overlapping ones count.
    Null texts are empty; repeated rows are copies of each other.  Returns
    doc_id, n_bytes, n_removed, n_spans (separate removed runs), and the
    remaining bytes in ``kept``, which may end within a character.
    """
    spans = repeated_runs(docs, length)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    joined = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_text")), "left")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    found = joined.select("doc_id", size.alias("n_bytes"), without_spans.asNondeterministic()("text", "spans").alias("left"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("left.kept")).alias("n_removed"), "left.n_spans", "left.kept"
    )
