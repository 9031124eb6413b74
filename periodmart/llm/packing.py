"""Pack tokenized documents into training sequences of several lengths.

Each document is cut from its start into the largest context sizes that it
fills; such a piece is a sequence without padding.  The tails, shorter than
the smallest size, fill windows of the largest size.  Sequences of one size
form steps of equal token counts.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodmart.llm.tables import byte_texts, settled

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 1 << 19
MOST_CACHED = 400_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, turn long"
)


#: Words of these characters need no Unicode normalization before lookup.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
#: How the vocabulary splits a plain word in lower case.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@[-`{-~]+")
#: Byte-level vocabularies write the bytes that don't print as characters from 256 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTED)}


class Lookup(dict):
    """A dictionary that computes what it lacks."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        found = self[key] = self.compute(key)
        return found


class WordTokenizer:
    """Token ids of whole texts by way of their words.

    The vocabulary splits at white space, so a text's ids are those of its
    words in a row.  Words and their parts are looked up instead of tokenized
    again; only words with rare characters go through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.words, self.parts = Lookup(self._word), Lookup(self._part)

    def ids(self, text: bytes) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        for held in (self.words, self.parts):
            if len(held) > MOST_CACHED:
                held.clear()
        return b"".join(map(self.words.__getitem__, text.split()))

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if "<|" in text or not PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.parts.__getitem__, PARTS.findall(text.lower())))

    def _part(self, part: str) -> bytes:
        named = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_NAMES)
        return array("I", [t.id for t in self.tokenize(named)]).tobytes()


def cuts(tokens: int, tiers: tuple[int, ...]) -> list[int]:
    """Lengths of a document's pieces: full tiers from long to short, then
    the tail."""
    pieces = []
    for tier in tiers:
        pieces += [tier] * (tokens // tier)
        tokens %= tier
    return pieces + [tokens] * (tokens > 0)


def pieces(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...]) -> DataFrame:
    """One row for each piece of each document, numbered by ``turn`` among
    the pieces of its length in its partition ``part``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = WordTokenizer(tokenizer), TaskContext.get().partitionId(), {}
        end = np.array([end_id], "<u4").tobytes()
        names = [x.split()[0] for x in PIECES.split(",")]
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text")), strict=True):
                ids = memoryview(words.ids(text) + end)
                start = 0
                for length in cuts(len(ids) // 4, tiers):
                    turn = seen[length] = seen.get(length, -1) + 1
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    for column, value in zip(columns, (doc_id, start, length, crc, len(ids) // 4, part, turn), strict=True):
                        column.append(value)
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def patterns(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Ways to fill windows of ``size`` with tails: how many windows, and the
    lengths in each.

    Windows open with the longest tail left and take the longest that fits
    until they are full.  The work depends on the number of different
    lengths, not on that of tails.
    """
    left, plan = {k: v for k, v in counts.items() if v}, []
    while left:
        gap, lengths, used = size, [], {}
        while fitting := [x for x in left if x <= gap and left[x] > used.get(x, 0)]:
            longest = max(fitting)
            lengths.append(longest)
            used[longest] = used.get(longest, 0) + 1
            gap -= longest
        times = min(left[x] // n for x, n in used.items())
        plan.append((times, lengths))
        left = {x: n - times * used.get(x, 0) for x, n in left.items() if n > times * used.get(x, 0)}
    return plan


def slots(plan: list[tuple[int, list[int]]], first: int) -> list[tuple[int, int, int, int, int]]:
    """Where the tails of each length go: (length, first rank, windows, first
    sequence, offset) for each place in each pattern."""
    ranks: dict[int, int] = {}
    places = []
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            places.append((length, rank, times, first, offset))
            ranks[length] = rank + times
            offset += length
        first += times
    return places


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 1,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Assign every token of every document to one place in one sequence.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or
    empty text is a document that has only the end token; repeated rows are
    packed one by one.  ``tokenizer`` is the path of a vocabulary file that
    splits at white space, by default word_bpe_49k.json in $TOKENIZER_DIR.
    Returns one row per piece with its sequence, offset, the sequence's
    padded ``context`` and its training ``step``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = docs.sparkSession
    cut = settled(pieces(docs, tokenizer, end_id, tiers))
    by_part = cut.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # Sequences of one context size stand in a row, whole pieces before tails.
    tails = patterns({k: v for k, v in counts.items() if k not in tiers}, tiers[0])
    places, origins, first = [], {}, 0
    for tier in tiers:
        origins[tier] = first
        if counts.get(tier):
            places.append((tier, 0, counts[tier], first, 0))
            first += counts[tier]
        if tier == tiers[0]:
            places += slots(tails, first)
            first += sum(times for times, _ in tails)

    before = F.sum("count").over(_earlier_parts())
    starts = by_part.select(
        F.col("length").alias("of_length"), F.col("part").alias("of_part"), F.coalesce(before, F.lit(0)).alias("before")
    )
    ranked = cut.join(starts, (F.col("length") == F.col("of_length")) & (F.col("part") == F.col("of_part")))
    rank = F.col("before") + F.col("turn")

    fields = ("of", "rank", "windows", "sequence", "offset")
    schema = T.StructType([T.StructField(f, T.LongType()) for f in fields])
    table = spark.createDataFrame(places, schema).groupBy("of").agg(
        F.array_sort(F.collect_list(F.struct("rank", "windows", "sequence", "offset"))).alias("places")
    )
    here = F.filter("places", lambda p: (p["rank"] <= F.col("at")) & (F.col("at") < p["rank"] + p["windows"]))[0]
    placed = (
        ranked.withColumn("at", rank)
        .join(F.broadcast(table), F.col("length") == F.col("of"))
        .withColumn("place", here)
    )
    context = F.when(F.col("length").isin(*tiers), F.col("length")).otherwise(tiers[0])
    sequence = F.col("place.sequence") + F.col("at") - F.col("place.rank")
    origin = F.create_map(*[F.lit(x) for pair in origins.items() for x in pair])
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        sequence.alias("sequence_id"), F.col("place.offset").alias("offset"), context.alias("context"),
        F.floor((sequence - origin[context]) * context / step_tokens).alias("step"),
    )


def _earlier_parts():
    from pyspark.sql import Window

    return Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
