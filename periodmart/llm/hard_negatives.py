"""Hard negatives for contrastive training, from full exact scores.

Vectors are rounded to integers and stored as bit planes: a byte holds one bit
of eight neighbouring dimensions.  For each anchor and group of eight
dimensions, a table holds the sums of all 256 subsets of the anchor's
components.  A candidate's bytes are looked up there, and shifting and adding
the planes gives its exact inner product without a multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodmart.llm.tables import settled

#: Rounded components stay below this, so that scores fit 64 bits.
LARGEST = 1 << 26
#: Most anchors and candidates that meet in one task.
MOST_ANCHORS, MOST_CANDIDATES = 4096, 1 << 16
#: Anchors and candidates that are scored at once.
TILE = 512


def to_planes(rows: list, planes: int, width: int) -> list[bytes]:
    """Integers as two's-complement bit planes, the highest first; each plane
    has a byte for each eight of ``width`` dimensions."""
    values = np.zeros((len(rows), width), np.int64)
    for row, vector in zip(values, rows, strict=True):
        row[: len(vector)] = vector
    bits = [np.packbits((values >> p) & 1 == 1, axis=1, bitorder="little") for p in reversed(range(planes))]
    return [b.tobytes() for b in np.concatenate(bits, axis=1)]


def from_planes(packed: np.ndarray) -> np.ndarray:
    """The integers again, from an array (rows, planes, bytes)."""
    values = np.zeros((len(packed), packed.shape[2] * 8), np.int64)
    for plane in range(packed.shape[1]):
        bits = np.unpackbits(packed[:, plane], axis=1, bitorder="little")
        values = 2 * values + bits if plane else -bits.astype(np.int64)
    return values


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """Tables (groups, 256, anchors): for each eight dimensions, the sums of
    every subset of the anchor's components."""
    parts = anchors.T.reshape(anchors.shape[1] // 8, 8, -1)
    tables = np.zeros((len(parts), 256, len(anchors)), kind)
    for i in range(8):
        tables[:, 1 << i : 2 << i] = tables[:, : 1 << i] + parts[:, i, None]
    return tables


def scores(tables: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products (candidates, anchors) by lookups, shifts and additions."""
    total = np.zeros((len(candidates), tables.shape[2]), tables.dtype)
    found = np.empty_like(total)
    for plane in range(candidates.shape[1]):
        total <<= 1
        for group, table in enumerate(tables):
            np.take(table, candidates[:, plane, group], axis=0, out=found, mode="clip")
            total += found
        if plane == 0:
            np.negative(total, out=total)
    return total


def best(groups: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k highest scores of each group, ties by smaller ids."""
    order = np.lexsort((ids, -score, groups))
    ordered = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def packed(vectors: DataFrame, id_name: str, name: str, label: str, scale: float) -> tuple[DataFrame, type]:
    """One row (id, label, bits) for each id whose vector can be compared, and
    the integer type that holds all scores.  ``everyone`` is one group of all."""
    x = F.col(name)
    usable = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) * scale < LARGEST - 1)
    rounded = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col(id_name).isNotNull() & F.col(label).isNotNull() & x.isNotNull() & F.forall(x, usable))
    rows = rows.select(F.col(id_name).cast("long").alias("id"), F.col(label).alias("label"), rounded.alias("v"))
    peak = F.array_max(F.transform("v", F.abs))
    longest, largest = rows.agg(F.max(F.size("v")), F.max(peak)).first()
    width, largest = max(8, -(-(longest or 0) // 8) * 8), int(largest or 0)
    planes = largest.bit_length() + 1
    pack = F.arrow_udf(lambda v: pa.array(to_planes(v.to_pylist(), planes, width), pa.binary()), "binary")
    bits = rows.select("id", "label", pack("v").alias("bits"), F.lit(planes).alias("planes"))
    one = bits.groupBy("id").agg(F.min(F.struct("label", "bits", "planes")).alias("row")).select("id", "row.*")
    return settled(one.withColumn("everyone", F.lit(0))), np.int32 if 2 * width << 2 * planes < 1 << 31 else np.int64


def meet(anchors: DataFrame, rows: DataFrame, group: str, compare, schema: str) -> DataFrame:
    """Apply ``compare`` to the anchors and rows of each ``group``, in blocks
    of bounded size: a large group is spread over many tasks."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    share = min(MOST_CANDIDATES, max(2 * TILE, rows.count() // (4 * cores)))
    blocks = lambda table, name, size: table.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    sizes = settled(blocks(anchors, "anchor_blocks", MOST_ANCHORS).join(blocks(rows, "row_blocks", share), group))
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    left = anchors.join(sizes, group).select(group, *(c for c in anchors.columns if c != group), own("anchor_blocks").alias("a"), each("row_blocks").alias("r"))
    right = rows.join(sizes, group).select(group, *(c for c in rows.columns if c != group), own("row_blocks").alias("r"), each("anchor_blocks").alias("a"))
    keys = (group, "a", "r")
    left = left.toDF(*left.columns)  # Both sides may come from one table.
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)


def tiles(anchors: pa.Table, rows: pa.Table, kind: type):
    """Scores of all rows (down) with all anchors (across), tile by tile, with
    the places where each tile starts."""
    if not anchors.num_rows or not rows.num_rows:
        return
    cut = lambda table: np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(
        table.num_rows, table["planes"][0].as_py(), -1
    )
    asking, candidates = from_planes(cut(anchors)), cut(rows)
    for a in range(0, len(asking), TILE):
        tables = subset_sums(asking[a : a + TILE], kind)
        for r in range(0, len(candidates), TILE):
            yield a, r, scores(tables, candidates[r : r + TILE])


def joined(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64) for c in columns]


def find_positives(anchors: DataFrame, rows: DataFrame, k: int, kind: type) -> DataFrame:
    """Each anchor's k best other rows of its label."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id") if right.num_rows else right
        asking, ids = left["id"].to_numpy(), right["id"].to_numpy()
        held: list[list[np.ndarray]] = [[], [], []]
        for a, r, score in tiles(left, right, kind):
            score = score.astype(np.int64)
            score[ids[r : r + TILE, None] == asking[a : a + TILE]] = np.iinfo(np.int64).min
            least = np.partition(score, -k, axis=0)[-k] if len(score) > k else score.min(axis=0)
            row, anchor = np.nonzero((score >= least) & (score > np.iinfo(np.int64).min))
            found = score[row, anchor]
            top = best(anchor, found, row, k)
            for column, values in zip(held, (asking[a + anchor[top]], ids[r + row[top]], found[top]), strict=True):
                column.append(values)
        anchor, other, score = joined(held)
        top = best(anchor, score, other, k)
        return pa.table({"anchor_id": anchor[top], "positive_id": other[top], "positive_score": score[top]})

    found = meet(anchors, rows, "label", compare, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def find_negatives(anchors: DataFrame, rows: DataFrame, k: int, least: int, most: int, kind: type) -> DataFrame:
    """For each anchor and each of its ``positives``, the k best rows of other
    labels with a score from ``least`` to ``most`` percent of the positive's."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id") if right.num_rows else right
        asking, ids = left["id"].to_numpy(), right["id"].to_numpy()
        both = pa.chunked_array([*left["label"].chunks, *right["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        own, labels = both[: len(asking)], both[len(asking) :]
        lists = left["positives"].to_pylist()
        width = max(map(len, lists), default=0)
        # Where an anchor has fewer positives, the empty range from 1 to 0 stands in.
        low, high = np.ones((len(lists), width), np.int64), np.zeros((len(lists), width), np.int64)
        positive, their = np.zeros_like(low), np.zeros_like(low)
        for i, found in enumerate(lists):
            for j, p in enumerate(found):
                score = p["positive_score"]
                positive[i, j], their[i, j] = p["positive_id"], score
                low[i, j], high[i, j] = -(-least * score // 100), most * score // 100
        lowest = np.where(low <= high, low, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        highest = np.where(low <= high, high, np.iinfo(np.int64).min).max(axis=1, initial=np.iinfo(np.int64).min)
        limits = np.iinfo(kind)
        lowest, highest = lowest.clip(limits.min, limits.max).astype(kind), highest.clip(limits.min, limits.max).astype(kind)

        held: list[list[np.ndarray]] = [[], [], [], []]
        for a, r, score in tiles(left, right, kind):
            near = (score >= lowest[a : a + TILE]) & (score <= highest[a : a + TILE])
            row, anchor = np.nonzero(near)
            other = labels[r + row] != own[a + anchor]
            row, anchor = row[other], anchor[other]
            found = score[row, anchor].astype(np.int64)
            for j in range(width):
                inside = (found >= low[a + anchor, j]) & (found <= high[a + anchor, j])
                who, which, value = anchor[inside], row[inside], found[inside]
                top = best(who, value, which, k)
                at = np.full(len(top), j)
                for column, values in zip(held, (a + who[top], at, ids[r + which[top]], value[top]), strict=True):
                    column.append(values)
        anchor, at, other, score = joined(held)
        top = best(anchor * max(width, 1) + at, score, other, k)
        anchor, at = anchor[top], at[top]
        return pa.table({
            "anchor_id": asking[anchor] if len(top) else anchor, "positive_id": positive[anchor, at] if len(top) else anchor,
            "negative_id": other[top], "positive_score": their[anchor, at] if len(top) else anchor, "negative_score": score[top],
        })

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = meet(anchors, rows, "everyone", compare, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
    scale: float = 256.0, id_name: str = "vec_id", name: str = "embedding", label: str = "label",
) -> DataFrame:
    """Hard negatives of each anchor and each of its positives.

    ``anchors`` names the anchors by id.  Components count as
    floor(``scale`` * x); a score is the integer inner product with the anchor.
    An anchor's positives are the best other rows of its label.  Its hard
    negatives are the best rows of other labels that score from ``least`` to
    ``most`` percent of the positive's score, so a negative score has none.
    Ties go to the smaller id.

    Rows with a null id, label or vector, or with a component that is null,
    not finite or beyond 2^26 after scaling, take no part.  Of rows with the
    same id the least one counts.  A shorter vector continues with zeros.
    Other columns are ignored, and empty tables give no rows.
    """
    rows, kind = packed(vectors, id_name, name, label, scale)
    ids = anchors.select(F.col(id_name).cast("long").alias("id")).distinct()
    asked = rows.join(ids, "id", "left_semi")
    found = settled(find_positives(asked, rows, positives, kind))
    lists = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = settled(asked.join(lists, "id"))
    return find_negatives(asked, rows, negatives, least, most, kind).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
