"""Remove passages of several lines that repeat across documents.

A rolling hash over the hashes of neighbouring lines chooses where chunks of
lines begin, so an inserted or deleted line moves only the boundaries next to
it.  A chunk goes only after its bytes were compared with its first copy's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEAN_LINES = 4


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body
    uses it."""
    return F.transform(F.array(value), body)[0]


def chunks(text: Column) -> Column:
    """The text cut into chunks of whole lines; joined by line feeds they are
    the text again.

    A chunk begins at the first line and wherever the rolling hash of a line
    and its predecessor is divisible by MEAN_LINES.
    """

    def cut(lines: Column, hashes: Column) -> Column:
        begins = lambda i: F.pmod(F.xxhash64(F.get(hashes, i - 1), F.get(hashes, i)), F.lit(MEAN_LINES)) == 0
        later = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i > 0) & begins(i))
        return bound(F.concat(F.array(F.lit(0)), later), lambda starts: F.zip_with(
            starts,
            F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(lines))),
            lambda a, b: F.array_join(F.slice(lines, a + 1, b - a), "\n"),
        ))

    hashed = lambda lines: F.transform(lines, lambda line: F.xxhash64(line))
    return bound(F.split(text, "\n", -1), lambda lines: bound(hashed(lines), lambda hashes: cut(lines, hashes)))


def repeated_chunks(docs: DataFrame, least_chars: int) -> DataFrame:
    """For each document the numbers of its chunks that go: ``of_id``,
    ``of_text`` (a hash of the text) and ``gone``."""
    own = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.col("text"))
    place = F.struct("id", "text_hash", "n").alias("place")
    long_enough = F.col("chunk").contains("\n") & (F.length("chunk") >= least_chars)

    places = own.select("id", "text_hash", F.posexplode(chunks(F.col("text"))).alias("n", "chunk"))
    places = places.where(long_enough).select(F.xxhash64("chunk").alias("hash"), place)
    several = places.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    several = several.where("first != last").select("hash", "first")

    wanted = places.join(several, "hash").groupBy(
        F.col("place.id").alias("of_id"), F.col("place.text_hash").alias("of_text")
    ).agg(F.collect_set(F.struct(F.col("place.n").alias("n"), "hash", "first")).alias("wanted"))
    texts = own.join(wanted, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text")))
    parts = texts.select("id", "text_hash", F.explode(bound(chunks(F.col("text")), lambda all_chunks: F.transform(
        "wanted", lambda w: F.struct(w["n"].alias("n"), w["hash"].alias("hash"), w["first"].alias("first"), F.get(all_chunks, w["n"]).alias("chunk"))
    ))).alias("part"))
    parts = parts.select("id", "text_hash", "part.*").withColumn("place", place)

    firsts = parts.where("place = first").groupBy("hash").agg(F.min("chunk").alias("first_chunk"))
    gone = parts.where("place != first").join(firsts, "hash").where("chunk = first_chunk")
    return gone.groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_text")).agg(F.collect_set("n").alias("gone"))


def line_dedup(docs: DataFrame, least_chars: int = 40) -> DataFrame:
    """Take out each chunk that an earlier document, or an earlier part of the
    same one, already has.

    Only chunks of two or more lines and ``least_chars`` characters count, and
    the first copy by doc_id and place stays.  ``docs`` needs doc_id and text.
    Returns each of its rows in ``row``, the remaining text in ``kept_text``
    and the number of chunks taken out in ``n_removed``.  Null texts stay
    null, empty ones empty.  Rows that repeat both doc_id and text are one
    document and lose the same chunks.
    """
    gone = repeated_chunks(docs, least_chars)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    joined = rows.join(gone, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text")), "left")
    left = F.array_join(F.filter(chunks(F.col("row.text")), lambda _, i: ~F.array_contains("gone", i)), "\n")
    return joined.select(
        "row",
        F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left).alias("kept_text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
