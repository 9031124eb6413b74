"""Line-first cleaning of documents by quality rules.

Every line is judged on its own for punctuation, navigation and boilerplate;
failing lines are removed, and a document that loses too much of its text is
rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodmart.llm.tables import byte_texts

WINDOW = 8
CHUNK_WORDS = 1_000_000
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&*+/:;<=>?@[\\]^_`{|}~"
SEPARATORS = (b"|", "»".encode(), "•".encode(), "›".encode(), "·".encode())
BOILERPLATE = re.compile(
    rb"(?i)\b(enable javascript|cookie policy|privacy policy|terms of (use|service)|all rights reserved"
    rb"|lorem ipsum|click here|sign up for|subscribe to our|log in to)\b"
)
#: A line fails above these shares of its characters or words.
MOST_PUNCTUATION, MOST_SEPARATORS, MOST_REPEATED = 0.12, 0.2, 0.6

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_lines")
MEASURES = T.StructType(
    [T.StructField(n, T.LongType()) for n in COUNTS]
    + [T.StructField("removed_share", T.DoubleType()), T.StructField("cleaned", T.StringType())]
)


def failing(line: bytes) -> str | None:
    """The rule that a line breaks, or None."""
    words = line.split()
    if not words:
        return None
    letters = sum(map(len, words))
    if sum(map(words.count, SEPARATORS)) > MOST_SEPARATORS * len(words):
        return "navigation"
    if letters - len(line.translate(None, PUNCTUATION + b" \t\r\x0b\x0c")) > MOST_PUNCTUATION * letters:
        return "punctuation"
    if len(line) < 400 and BOILERPLATE.search(line):
        return "boilerplate"
    if len(words) >= 12 and len(set(words)) < (1 - MOST_REPEATED) * len(words):
        return "repetition"
    return None


def clean(text: bytes) -> tuple[bytes, int, float]:
    """The text without failing lines, how many were removed, and their share
    of the text's bytes."""
    lines = text.split(b"\n")
    kept = [x for x in lines if failing(x) is None]
    lost = sum(map(len, lines)) - sum(map(len, kept))
    return b"\n".join(kept), len(lines) - len(kept), lost / max(1, sum(map(len, lines)))


def repeated_words(texts: list[list[bytes]]) -> list[int]:
    """Per document, the words that lie in a window of eight words found at
    least twice in that document.  All documents are compared in one go."""
    lengths = np.array([len(t) for t in texts], np.int64)
    total = int(lengths.sum())
    if total < WINDOW:
        return [0] * len(texts)
    hashes = np.fromiter((hash(w) for t in texts for w in t), np.int64, total).view(np.uint64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    for width, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * np.uint64(factor) + hashes[width:]
    inside = owner[: 1 - WINDOW] == owner[WINDOW - 1 :]
    keys = hashes[inside] + owner[: 1 - WINDOW][inside].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    starts = np.flatnonzero(inside)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts[again], 1)
    np.add.at(change, starts[again] + WINDOW, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.bincount(owner[covered], minlength=len(texts)).tolist()


def _measure(texts: list[bytes]) -> list[dict]:
    words = [t.split() for t in texts]
    rows = []
    for text, own, repeats in zip(texts, words, repeated_words(words), strict=True):
        lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
        cleaned, removed, share = clean(text)
        letters = sum(map(len, own))
        rows.append({
            "n_words": len(own),
            "word_chars": letters if text.isascii() else sum(len(w.decode()) for w in own),
            "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeats,
            "removed_lines": removed,
            "removed_share": share,
            "cleaned": cleaned.decode(),
        })
    return rows


@F.arrow_udf(MEASURES)
def measures(column: pa.Array) -> pa.Array:
    """Rule measures and the cleaned text of every document."""
    rows, chunk, held = [], [], 0
    for text in byte_texts(column):
        chunk.append(text)
        held += len(text)
        if held > 4 * CHUNK_WORDS:
            rows += _measure(chunk)
            chunk, held = [], 0
    rows += _measure(chunk)
    kinds = {"removed_share": pa.float64(), "cleaned": pa.string()}
    names = MEASURES.names
    return pa.StructArray.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.int64())) for n in names], names)


def judge(docs: DataFrame, least_words: int = 20, most_repeated: float = 0.3, most_lost: float = 0.5) -> DataFrame:
    """Measures and verdict of each document.

    A document fails outright with under ``least_words`` words or over
    ``most_repeated`` of its words in repeated eight-word windows; the others
    are kept unless the line rules remove more than ``most_lost`` of them.
    Null texts count as empty and fail.  Repeated rows are judged alike;
    columns besides doc_id and text are ignored.
    """
    judged = docs.select("doc_id", measures.asNondeterministic()("text").alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > round(100 * most_repeated) * F.col("n_words")
    )
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("removed_share") <= most_lost)
    )
