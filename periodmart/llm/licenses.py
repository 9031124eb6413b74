"""Find the licence of every file in a tree.

Licence files and headers are matched to whole notices by the cosine of their
TF-IDF vectors, wherever lines break and whatever marks their comments.  A file without a notice takes the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.llm.notices import NOTICES
from periodmart.llm.tables import byte_texts, settled

LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
TERM = re.compile(rb"[a-z0-9]+(?:[.-][a-z0-9]+)*")
MARK = re.compile(rb"(?i)licen[sc]e|spdx|copyright")
#: A tag that names a file's licence, or an expression of several.
TAG = re.compile(rb"(?i)spdx-license-identifier:[ \t]*([(\w][\w.+()-]*(?:[ \t]+(?:and|or|with)[ \t]+[(\w][\w.+()-]*)*)")
LEAST_COSINE = 0.8


def terms(text: bytes) -> list[bytes]:
    return TERM.findall(text.lower())


def document_frequencies(texts: DataFrame, vocabulary: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """How many texts there are, and how many hold each term of the
    vocabulary.  Each task sends one row per term at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in byte_texts(batch.column("text")):
                total.update(vocabulary.intersection(TERM.findall(text.lower())))
                total[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["term", "n"])

    sums = texts.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n"))
    found = {bytes(term): n for term, n in sums.collect()}
    return found.pop(b"", 0), found


class Notice:
    """A notice's TF-IDF vector, its length in terms, and the numbers in it,
    which tell versions apart."""

    def __init__(self, license: str, numbers: np.ndarray, weights: np.ndarray, versions: set[int]):
        self.license, self.length, self.versions = license, len(numbers), versions
        self.vector = np.bincount(numbers, minlength=len(weights)) * weights
        self.vector /= np.linalg.norm(self.vector)


class Matcher:
    """Finds a text's notice among known ones."""

    def __init__(self, notices: list[tuple[str, str]], texts: int, holding: dict[bytes, int]):
        weigh = lambda term: math.log((1 + texts) / (1 + holding.get(term, 0))) + 1
        split = [terms(notice.encode()) for _, notice in notices]
        self.number = {t: n for n, t in enumerate(sorted({t for own in split for t in own}))}
        self.weights = np.array([weigh(t) for t in self.number])
        self.unknown = math.log(1 + texts) + 1
        self.notices = [
            Notice(license, np.array([self.number[t] for t in own]), self.weights, {self.number[t] for t in own if re.search(rb"[0-9]", t)})
            for (license, _), own in zip(notices, split, strict=True)
        ]

    def best(self, text: bytes) -> tuple[str, float] | None:
        """Licence and cosine of the first notice in the text; of several that
        match there, the closest.  A licence tag is certain.

        A notice is compared with passages of its own length.  Sums over the
        text bound all their cosines from above, so few are computed.
        """
        if not MARK.search(text):
            return None
        if tag := TAG.search(text):
            return tag[1].decode(), 1.0
        extra: dict[bytes, int] = {}
        known = len(self.number)
        numbers = np.array([self.number[t] if t in self.number else known + extra.setdefault(t, len(extra)) for t in terms(text)], np.int64)
        weights = np.concatenate((self.weights, np.full(len(extra), self.unknown)))
        sums = lambda values: np.concatenate(([0.0], np.cumsum(values)))
        squares = sums(weights[numbers] ** 2)
        found: list[tuple[int, int, float, str]] = []
        for notice in self.notices:
            shares = np.where(numbers < known, notice.vector[np.minimum(numbers, known - 1)], 0.0)
            products = sums(shares * weights[numbers])
            length = min(notice.length, len(numbers))
            bound = (products[length:] - products[:-length]) / np.sqrt(squares[length:] - squares[:-length])
            # The most promising passage of each stretch of starts.
            likely = np.flatnonzero(bound >= LEAST_COSINE)
            stretch = likely // max(1, notice.length // 4)
            order = np.lexsort((-bound[likely], stretch))
            for start in likely[order[np.unique(stretch[order], return_index=True)[1]]].tolist():
                own, times = np.unique(numbers[start : start + length], return_counts=True)
                cosine = (products[start + length] - products[start]) / np.linalg.norm(times * weights[own])
                if cosine >= LEAST_COSINE and notice.versions <= set(own.tolist()):
                    found.append((start, start + length, float(cosine), notice.license))
        if not found:
            return None
        end = min(found)[1]
        _, _, cosine, license = max((f for f in found if f[0] < end), key=lambda f: f[2])
        return license, cosine


def scan(files: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence of each file, and how it was found.

    ``files`` needs file_id, path and text; other columns are ignored.
    ``found_in`` is "file" for an own notice, "directory" for an inherited one
    and null, with a null license, without any.  Null texts have no notice, a
    null path inherits nothing.  Of several licence files in a directory the
    closest match counts, then the first by name.  Repeated rows are scanned
    alike, texts of any length as a whole, and an empty table gives an empty
    result.  ``notices`` are pairs of a licence's name and the wording to find.
    """
    vocabulary = {t for _, notice in notices for t in terms(notice.encode())}
    matcher = Matcher(notices, *document_frequencies(files, vocabulary))

    def match(texts: pa.Array) -> pa.Array:
        found = [matcher.best(t) for t in byte_texts(texts)]
        return pa.array([f and {"license": f[0], "cosine": f[1]} for f in found], pa.struct([("license", pa.string()), ("cosine", pa.float64())]))

    column = F.arrow_udf(match, "struct<license: string, cosine: double>").asNondeterministic()
    own = settled(files.select("file_id", "path", column("text").alias("own")).select("file_id", "path", "own.*"))

    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    given = own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy(folder(F.col("path")).alias("folder"))
    given = given.agg(F.min_by(F.struct("license", "cosine"), F.struct(-F.col("cosine"), "path", "license")).alias("given"))

    # Files of one folder inherit alike, so only different folders are joined.
    folders = own.where("license is null and path is not null").select(folder(F.col("path")).alias("of")).distinct()
    parts = F.split("of", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = folders.select("of", F.explode(F.array_distinct(above)).alias("folder")).join(given, "folder")
    nearest = nearest.groupBy("of").agg(F.max_by("given", F.length("folder")).alias("given"))

    lacking = F.when(F.col("license").isNull(), folder(F.col("path")))
    joined = own.withColumn("lacking", lacking).join(nearest, F.col("lacking") == F.col("of"), "left")
    return joined.select(
        "file_id", "path", F.coalesce("license", "given.license").alias("license"), F.coalesce("cosine", "given.cosine").alias("cosine"),
        F.when(F.col("license").isNotNull(), "file").when(F.col("given").isNotNull(), "directory").alias("found_in"),
    )
