"""Helpers shared by the operators: stored intermediate tables, global row
numbers, and access to text columns inside Arrow functions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodmart.session import fresh_folder, work_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps read the same rows even after executors are lost."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with a global row number from 0 in the given order.

    Rows are range-partitioned and sorted in parallel.  The driver sees one
    count per partition, never rows.
    """
    at = F.monotonically_increasing_id()
    rows = settled(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, at))
    part = F.shiftrightunsigned(name, 33)
    counts = sorted((r[0], r[1]) for r in rows.groupBy(part).count().collect())
    starts, total = [], 0
    for number, count in counts:
        starts.append((number, total - (number << 33)))
        total += count
    schema = T.StructType([T.StructField("__part", T.LongType()), T.StructField("__shift", T.LongType())])
    shifts = df.sparkSession.createDataFrame(starts, schema)
    joined = rows.join(F.broadcast(shifts), part == F.col("__part"))
    return joined.withColumn(name, F.col(name) + F.col("__shift")).drop("__part", "__shift")


def byte_texts(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words of each text, separated by ASCII white space; null has none."""
    return pa.array([len(t.split()) for t in byte_texts(texts)], pa.int64())


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a compressed table in the shared work folder; for
    large intermediate tables."""
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
