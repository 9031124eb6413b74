"""Quality classifier by importance resampling.

Two generative models of hashed word n-grams, one of labelled good text and
one of the whole corpus, give each document the logarithm of their ratio.
Documents are then sampled without replacement by Gumbel top-k on it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodmart.llm.tables import byte_texts, settled

BUCKETS = 1 << 14
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")
#: N-grams of average weight that a text counts in addition, so that a few
#: words cannot decide about a document.
PRIOR = 20
HELD_OUT = 5


def ngrams(text: bytes) -> np.ndarray:
    """Buckets of a text's words, runs of signs and their pairs."""
    tokens = TOKEN.findall(text.lower())
    one = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
    two = (one[:-1] * np.uint64(0x9E3779B1) + one[1:]) * np.uint64(0x85EBCA77C2B2AE63) >> np.uint64(32)
    return (np.concatenate((one, two)) % np.uint64(BUCKETS)).astype(np.int64)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Bucket counts of all texts (row 0) and of those with ``good`` set (row
    1).  Each task sends one vector of a fixed length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(byte_texts(batch.column("text")), batch.column("good").to_pylist(), strict=True):
                found = np.bincount(ngrams(text), minlength=BUCKETS)
                total[0] += found
                if good:
                    total[1] += found
        at = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["bucket", "n"])

    sums = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(2 * BUCKETS)
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts.reshape(2, BUCKETS)


def log_ratio(counts: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's share in good text over that in all text."""
    share = lambda n: (n + 0.5) / (n.sum() + 0.5 * BUCKETS)
    return np.log(share(counts[1])) - np.log(share(counts[0]))


def scorer(model: np.ndarray):
    """Column function: a text's mean log ratio; 0 without words."""

    def score(texts: pa.Array) -> pa.Array:
        values = []
        for text in byte_texts(texts):
            found = model[ngrams(text)]
            values.append(float(found.sum() / (len(found) + PRIOR)))
        return pa.array(values, pa.float64())

    return F.arrow_udf(score, T.DoubleType()).asNondeterministic()


def best_cut(scores: list[float], good: list[bool]) -> float:
    """The cut that tells good from other labelled texts with the least sum
    of both error rates."""
    if not any(good) or all(good):
        return -np.inf
    order = np.argsort(scores)
    is_good = np.array(good)[order]
    lost = np.concatenate(([0], np.cumsum(is_good))) / is_good.sum()
    let_in = 1 - np.concatenate(([0], np.cumsum(~is_good))) / (~is_good).sum()
    at = int(np.argmin(lost + let_in))
    ranked = np.array(scores)[order]
    return float((ranked[max(at - 1, 0)] + ranked[min(at, len(ranked) - 1)]) / 2)


def log_odds_scale(scores: list[float], good: list[bool]) -> float:
    """By how much the log odds of good text rise with the score: the slope of
    a logistic fit in which both kinds weigh alike.  It makes a score the
    logarithm of an importance weight."""
    if not any(good) or all(good):
        return 1.0
    is_good, score = np.array(good), np.array(scores)
    count = np.where(is_good, is_good.sum(), (~is_good).sum())
    # One made-up text of the other kind keeps the slope finite.
    wanted = np.where(is_good, (count + 1) / (count + 2), 1 / (count + 2))
    spread = score.std() or 1.0
    terms = np.column_stack([(score - score.mean()) / spread, np.ones(len(score))])
    fit = np.zeros(2)
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(terms @ fit, -30, 30)))
        slope = terms.T @ ((wanted - likely) / count)
        bend = (terms * (likely * (1 - likely) / count)[:, None]).T @ terms + 1e-9 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        fit += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return float(max(fit[0], 0.0) / spread)


def kth_largest(rows: DataFrame, name: str, k: int) -> float:
    """The k-th largest value of a column, by counts in ever finer bins."""
    low, high = rows.agg(F.min(name), F.max(name)).first()
    above = 0
    for _ in range(60):
        if k <= 0 or low is None or high <= low:
            break
        width = (high - low) / 1024
        if low + width == low:
            break
        spot = F.least(F.floor((F.col(name) - low) / width), F.lit(1023)).alias("spot")
        inside = rows.where(F.col(name).between(low, high)).groupBy(spot)
        found = sorted(inside.agg(F.count("*"), F.min(name), F.max(name)).collect(), reverse=True)
        for _, count, least, most in found:
            if above + count >= k:
                low, high = least, most
                break
            above += count
    return float("inf") if k <= 0 or low is None else low


def gumbel(doc_id: Column, seed: int) -> Column:
    """Gumbel noise that depends on the id and the seed only."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, labels: DataFrame, most_labels: int = 100_000, seed: int = 11) -> DataFrame:
    """The documents that the sampling keeps, with all of their columns and
    ``log_weight``.

    ``docs`` needs doc_id and text; ``labels`` has doc_id, quality and toxic.
    The good model learns from up to ``most_labels`` labelled documents, the
    other from all documents.  A fifth of the labelled ones stay out of the
    model and set the sample's size: as many documents as score above the cut
    that parts good from bad best.  Null and empty texts weigh 0, documents
    tied at the limit all stay, and without labels of both kinds all do.
    """
    known = F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
    good = F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    sample = labels.where(known).groupBy(F.col("doc_id").alias("of")).agg(
        good.alias("is_good"), F.min(F.col("quality") == 1).alias("is_quality")
    )
    sample = settled(sample.orderBy(F.xxhash64(F.lit(seed), "of"), "of").limit(most_labels))
    held_out = F.pmod(F.xxhash64(F.lit(seed + 1), "of"), F.lit(HELD_OUT)) == 0

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("of"), "left")
    model = log_ratio(ngram_counts(rows.select("text", F.coalesce(F.col("is_good") & ~held_out, F.lit(False)).alias("good"))))
    weight = scorer(model)

    scored = settled(docs.select("doc_id", weight("text").alias("log_weight")))
    judged = scored.join(F.broadcast(sample.where(held_out)), F.col("doc_id") == F.col("of"))
    judged = judged.groupBy("of").agg(F.first("log_weight"), F.first("is_quality")).collect()
    known_scores, known_good = [r[1] for r in judged], [r[2] for r in judged]
    cut = best_cut(known_scores, known_good)
    key = log_odds_scale(known_scores, known_good) * F.col("log_weight") + gumbel(F.col("doc_id"), seed)
    size = scored.where(F.col("log_weight") >= cut).count()
    least = kth_largest(scored.select(key.alias("key")), "key", size)

    held = docs.select(F.struct("*").alias("row"), weight("text").alias("log_weight"), F.col("doc_id"))
    return held.where(key >= least).select("row", "log_weight")
