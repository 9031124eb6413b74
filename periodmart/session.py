"""Session-level helpers: the shared work folder and tables in it."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings that hold while a table is written.  Java leaves methods of over
#: 8,000 bytes uncompiled, and wide rows give such methods unless Spark splits
#: them.  Writers that stay open for several partitions need no sorted rows.
#: Layers have many small files beside large ones; counted at Spark's 4 MB each,
#: the small ones would fill most tasks and leave the rows to one or two.
WRITE_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxPartitionBytes": "32m",
}
_writing: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_writing_lock = threading.Lock()


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Hold ``WRITE_SETTINGS`` in the session until the last of the writes that
    run at the same time has ended, then restore what was set before."""
    with _writing_lock:
        writes, before = _writing.get(spark, (0, {}))
        if not writes:
            before = {name: spark.conf.get(name, None) for name in WRITE_SETTINGS}
            for name, value in WRITE_SETTINGS.items():
                spark.conf.set(name, value)
        _writing[spark] = writes + 1, before
    try:
        yield
    finally:
        with _writing_lock:
            writes, before = _writing.pop(spark)
            if writes > 1:
                _writing[spark] = writes - 1, before
            else:
                for name, value in before.items():
                    spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored layers and cut lineage.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    on a local master with neither set, a fresh temporary folder is created
    and registered as the checkpoint folder.  A cluster must name a shared
    folder: machine-local folders are not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="periodmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one job's stored tables."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def as_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the work root and read back.  Spark then knows its
    size, and broadcasts it to a join only where it is small enough."""
    path = fresh_folder(df.sparkSession, name)
    with write_settings(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
