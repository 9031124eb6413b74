"""Keep the latest row per business key.

``row_number() == 1`` over a window partitioned by the key is planned by
Catalyst as a ``WindowGroupLimit`` on both sides of the shuffle: every map
task first keeps only its best row per key, so a key that holds a large
share of all rows (a shared corporate line, rows without a phone) is reduced
before it is shuffled.  The order ends in a total tie-break, so the result
does not depend on partitioning or task order.

Most keys belong to one row.  ``repeated_keys`` finds the others from narrow
columns, and ``split_by_key`` sets the rows of single keys apart, so that wide
rows are only sorted and shuffled where there is something to choose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULL being one value): the first row in
    ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def repeated_keys(df: DataFrame, key: Column) -> DataFrame:
    """Hashes (``_key``) of the keys that more than one row has.  Store them
    before use: Spark then chooses the joins by their size."""
    return df.groupBy(key.alias("_key")).agg(F.count("*").alias("n")).where("n > 1").select("_key")


def split_by_key(df: DataFrame, key: Column, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that have their key for themselves, and all others.  Keys with equal
    hashes count as repeated, which costs time but no row."""
    hashed = df.withColumn("_key", key)
    return tuple(hashed.join(repeated, "_key", how).drop("_key") for how in ("left_anti", "left_semi"))
