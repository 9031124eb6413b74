"""Token files: tokenized documents as wavelet matrices.

A shard holds the token ids of consecutive documents in one file.  Ids are cut
into bit planes, from the highest bit down; each plane lists the bits in the
order in which the planes above have sorted the ids, zeros before ones.  With
the number of ones before each block, a reader finds any token, counts a token
or lists its places while it unpacks only the blocks on its way.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodmart.llm.tables import byte_texts, stored
from periodmart.session import as_table

MAGIC = b"WAVELET1"
BLOCK = 1 << 15
SHARD_TOKENS = 1 << 22
MOST_CACHED = 500_000

ROWS_AT_ONCE = 1000

#: White space and the characters up to the next one.  Byte-level vocabularies
#: don't count the separators from 1C to 1F as white space.
STRETCHES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def pack_shard(keys: np.ndarray, known: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """File content for documents with these ``keys`` (``known`` is false for
    null ones) and token counts, whose ids follow each other in ``ids``."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    levels = max(1, int(ids.max(initial=0)).bit_length())
    blocks = -(-len(ids) // BLOCK)
    zeros, ones, ends, packed = [], [], [0], []
    for shift in reversed(range(levels)):
        bits = (ids >> shift) & 1 == 1
        counts = np.add.reduceat(bits, np.arange(0, len(bits), BLOCK)) if blocks else np.zeros(0, int)
        ones.append(np.concatenate([[0], np.cumsum(counts)]))
        plane = np.packbits(bits).tobytes()
        for at in range(0, len(plane), BLOCK // 8):
            packed.append(squeeze(plane[at : at + BLOCK // 8]))
            ends.append(ends[-1] + len(packed[-1]))
        ids = np.concatenate([ids[~bits], ids[bits]])
        zeros.append(len(bits) - int(ones[-1][-1]))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    directory = [keys, known, starts, np.array(zeros), np.concatenate(ones), np.array(ends)]
    head = MAGIC + struct.pack("<3Q", len(keys), int(starts[-1]), levels)
    return b"".join([head, *(np.asarray(a).astype("<i8").tobytes() for a in directory), *packed])


class TokenFile:
    """Reads a shard's content.  Token positions count from 0 in the shard."""

    def __init__(self, content: bytes):
        self.content = content
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        documents, self.tokens, self.levels = struct.unpack_from("<3Q", content, 8)
        self.blocks = -(-self.tokens // BLOCK)
        self._at = 32
        self.keys, self.known = self._take(documents), self._take(documents) == 1
        self.starts, self.zeros = self._take(documents + 1), self._take(self.levels)
        self.ones = self._take(self.levels * (self.blocks + 1)).reshape(self.levels, -1)
        self.ends = self._take(self.levels * self.blocks + 1)
        self._open = zstandard.ZstdDecompressor().decompress
        self._block = lru_cache(maxsize=256)(self._unpack)

    def _take(self, count: int) -> np.ndarray:
        found = np.frombuffer(self.content, "<i8", count, self._at)
        self._at += 8 * count
        return found

    def _unpack(self, level: int, block: int) -> np.ndarray:
        number = level * self.blocks + block
        start, end = self._at + self.ends[number], self._at + self.ends[number + 1]
        bits = np.unpackbits(np.frombuffer(self._open(self.content[start:end]), np.uint8))
        return bits[: min(BLOCK, self.tokens - block * BLOCK)]

    def _ones_before(self, level: int, at: int) -> int:
        block, rest = divmod(at, BLOCK)
        return int(self.ones[level, block] + (self._block(level, block)[:rest].sum() if rest else 0))

    def token(self, at: int) -> int:
        """The token at a position."""
        found = 0
        for level in range(self.levels):
            bit = int(self._block(level, at // BLOCK)[at % BLOCK])
            before = self._ones_before(level, at)
            at = int(self.zeros[level]) + before if bit else at - before
            found = 2 * found + bit
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the lowest plane leaves the token's occurrences in a range."""
        if not 0 <= token < 1 << self.levels:
            return 0, 0
        for level in range(self.levels):
            low, high = self._ones_before(level, start), self._ones_before(level, end)
            one = token >> (self.levels - 1 - level) & 1
            zeros = int(self.zeros[level])
            start, end = (zeros + low, zeros + high) if one else (start - low, end - high)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs from ``start`` up to ``end``."""
        low, high = self._range(token, start, self.tokens if end is None else end)
        return high - low

    def places(self, token: int) -> np.ndarray:
        """All positions of a token, ascending."""
        low, high = self._range(token, 0, self.tokens)
        at = np.arange(low, high)
        for level in reversed(range(self.levels)):
            one = token >> (self.levels - 1 - level) & 1
            ranks = at - int(self.zeros[level]) if one else at
            before = self.ones[level] if one else np.minimum(np.arange(self.blocks + 1) * BLOCK, self.tokens) - self.ones[level]
            blocks = np.searchsorted(before, ranks, side="right") - 1
            at = np.empty(len(ranks), np.int64)
            for block in np.unique(blocks):
                here = blocks == block
                at[here] = block * BLOCK + np.flatnonzero(self._block(level, int(block)) == one)[ranks[here] - before[block]]
        return np.sort(at)

    def all_tokens(self) -> np.ndarray:
        """Every token of the shard, in order."""
        ids = np.zeros(self.tokens, "<u4")
        for level in reversed(range(self.levels)):
            bits = np.concatenate([np.zeros(0, np.uint8), *(self._unpack(level, b) for b in range(self.blocks))]) == 1
            above = np.empty_like(ids)
            zeros = int(self.zeros[level])
            above[~bits], above[bits] = ids[:zeros], ids[zeros:] | (1 << (self.levels - 1 - level))
            ids = above
        return ids


class Encoder:
    """Token ids of texts, with the end id behind each.  Where the vocabulary
    never merges over the start of a white space, known stretches between
    such starts are looked up; other vocabularies see whole texts."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        splitter = str(self.tokenizer.pre_tokenizer)
        self.by_stretch = (
            self.tokenizer.normalizer is None and splitter.startswith("ByteLevel(")
            and "add_prefix_space=False" in splitter and "use_regex=True" in splitter
        )
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.kind = "<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        self.end = np.array([end_id], self.kind).tobytes()

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in found]

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned numbers of type ``kind``."""
        cut = [STRETCHES.findall(t) if self.by_stretch and not any(s in t for s in self.special) else None for t in texts]
        if len(self.known) > MOST_CACHED:
            self.known.clear()
        new = list(set().union(*filter(None, cut)).difference(self.known))
        self.known.update(zip(new, self.whole(new), strict=True))
        return [
            (self.whole([text])[0] if parts is None else b"".join(map(self.known.__getitem__, parts))) + self.end
            for text, parts in zip(texts, cut, strict=True)
        ]


@lru_cache(maxsize=1)
def shared_encoder(path: str, end_id: int) -> Encoder:
    """One encoder for all tasks of a Python process."""
    return Encoder(path, end_id)


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and token ids of each document, with the end id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = shared_encoder(tokenizer, end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = encoder.ids([t.decode() for t in byte_texts(part.column("text"))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


SHARDS = "part long, number long, documents long, tokens long, content binary"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Tokenize documents and write them as token files below ``path``.

    ``docs`` needs doc_id and text; other columns are ignored.  Documents
    stand in ascending order of doc_id, null first, and each ends with
    ``end_id``; a null or empty text has only that.  Repeated rows are written
    one by one, and a document of any length stays in one shard.  No documents
    give no shard.  A shard is one Parquet file with one row: the wavelet
    matrix in ``content``, and its place in the order.  ``tokenizer`` is the
    path of a vocabulary file, by default byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = np.dtype(Encoder(tokenizer, end_id).kind)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def shard() -> pa.RecordBatch:
            lengths = np.array([len(ids) // kind.itemsize for ids in held])
            known = np.array([k is not None for k in keys])
            content = pack_shard(np.array([k or 0 for k in keys]), known, lengths, np.frombuffer(b"".join(held), kind))
            row = {"part": part, "number": number, "documents": len(keys), "tokens": int(lengths.sum()), "content": content}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for key, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                keys.append(key)
                held.append(ids.as_py())
                size += len(held[-1]) // kind.itemsize
                if size >= shard_tokens:
                    yield shard()
                    keys, held, size, number = [], [], 0, number + 1
        if keys:
            yield shard()

    ids = stored(encoded(docs, tokenizer, end_id), "token-ids")
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    files = ordered.mapInArrow(shards, SHARDS).write.option("maxRecordsPerFile", 1)
    files.option("compression", "uncompressed").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the token files below ``path``: doc_id, ``start`` (the
    tokens of all documents before it), n_tokens and ``ids``, little-endian
    unsigned 32-bit numbers."""
    files = spark.read.schema(SHARDS).parquet(path)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("of_part"))
    before = F.coalesce(F.sum("of_part").over(earlier(Window.orderBy("part"))), F.lit(0))
    inside = F.coalesce(F.sum("tokens").over(earlier(Window.partitionBy("part").orderBy("number"))), F.lit(0))
    firsts = files.select("part", "number", inside.alias("inside")).join(parts.select("part", before.alias("before")), "part")
    firsts = as_table(firsts.select("part", "number", (F.col("before") + F.col("inside")).alias("first")), "shards")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, content in zip(*(batch.column(c) for c in ("part", "number", "content")), strict=True):
                file = TokenFile(content.as_py())
                keys = pa.array(file.keys.astype(np.int64), mask=~file.known)
                offsets = pa.py_buffer((4 * file.starts).astype("<i4"))
                ids = pa.Array.from_buffers(pa.binary(), len(keys), [None, offsets, pa.py_buffer(file.all_tokens())])
                same = lambda value: pa.array(np.full(len(keys), value.as_py()), pa.int64())
                columns = [same(part), same(number), keys, pa.array(file.starts[:-1].astype(np.int64)), ids]
                yield pa.RecordBatch.from_arrays(columns, ["part", "number", "doc_id", "inside", "ids"])

    schema = "part long, number long, doc_id long, inside long, ids binary"
    found = files.select("part", "number", "content").mapInArrow(unpack, schema)
    tokens = (F.octet_length("ids") / 4).cast("long")
    # One small row per shard, stored, so that Spark can choose the join by its size.
    return found.join(firsts, ["part", "number"]).select(
        "doc_id", (F.col("first") + F.col("inside")).alias("start"), tokens.alias("n_tokens"), "ids"
    )


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every document that holds a token, with the positions in it (from 0)."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_py())
                places = file.places(token)
                documents = np.searchsorted(file.starts, places, side="right") - 1
                keys = pa.array(file.keys[documents].astype(np.int64), mask=~file.known[documents])
                inside = pa.array((places - file.starts[documents]).astype(np.int64))
                yield pa.RecordBatch.from_arrays([keys, inside], ["doc_id", "position"])

    files = spark.read.schema(SHARDS).parquet(path).select("content")
    return files.mapInArrow(look, "doc_id long, position long")


@F.arrow_udf(T.LongType())
def checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each value's bytes."""
    return pa.array([zlib.crc32(i.as_buffer()) for i in ids], pa.int64())
