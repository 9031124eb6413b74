"""Stored layers: period-partitioned Parquet tables under one root.

Layout (all derived from one root)::

    <root>/bronze/history/_period=P/_run_id=R/   one copy per load run
    <root>/bronze/snapshot/_period=P/            the period's last load, all records
    <root>/bronze/current/_period=P/             latest row per raw key
    <root>/silver/curated/_period=P/             typed, flagged, one row per key
    <root>/gold/{dim_date,dim_customer,dim_entity,dim_channel,fact}/_period=P/
    <root>/gold/customer_sketch/_period=P/       one small summary of the period's phones
    <root>/control/finished_runs/                ledger of completed runs

Writes replace whole partitions with Spark's dynamic partition overwrite,
set per write (the session is not changed): the new files are staged and
swapped in at job commit, so a job that fails half-way leaves the previous
partition in place, and writing the same partition again is harmless.  A
partition that must become empty is overwritten directly with an empty
table of the same schema.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.session import write_settings
from periodmart.spec import PERIOD, RUN_ID

LAYERS = {
    "history": "bronze/history",
    "snapshot": "bronze/snapshot",
    "current": "bronze/current",
    "curated": "silver/curated",
    "dim_date": "gold/dim_date",
    "dim_customer": "gold/dim_customer",
    "dim_entity": "gold/dim_entity",
    "dim_channel": "gold/dim_channel",
    "fact": "gold/fact",
    "customer_sketch": "gold/customer_sketch",
}
LEDGER = "control/finished_runs"


class WriteHook:
    """Called around every table write; the default does nothing.  Restart
    drills use it to stop a job between or during writes."""

    def before(self, index: int, layer: str) -> None:
        return None

    def wrap(self, index: int, layer: str, df: DataFrame) -> DataFrame:
        return df

    def after(self, index: int, layer: str) -> None:
        return None


class Warehouse:
    """The stored layers of one feed under ``root``."""

    def __init__(self, spark: SparkSession, root: str, hook: WriteHook | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.hook = hook or WriteHook()
        self.writes = 0
        self._lock = threading.Lock()

    def path(self, layer: str) -> str:
        return f"{self.root}/{LAYERS.get(layer, layer)}"

    # ------------------------------------------------------------ reads

    def read(self, layer: str, periods: Iterable[str] | None = None) -> DataFrame | None:
        """A stored layer (all periods, or only ``periods``, pruned to their
        partitions); None when nothing was ever written.  Any other failure to
        read is raised: it must never pass for an empty layer."""
        try:
            df = self.spark.read.parquet(self.path(layer))
        except AnalysisException as error:
            # A write that had no rows leaves a folder without data files.
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None
        df = df.withColumn(PERIOD, F.col(PERIOD).cast("string"))
        if periods is not None:
            df = df.where(F.col(PERIOD).isin(list(periods)))
        return df

    def read_partitions(self, layer: str, like: DataFrame, parts: list[dict[str, object]]) -> DataFrame:
        """Partitions of a layer that were just written from ``like``, without
        a search for all of its files and their types."""
        if not parts:
            return like.limit(0)
        folders = [self.path(layer) + "".join(f"/{name}={value}" for name, value in part.items()) for part in parts]
        stored = self.spark.read.schema(like.schema).option("basePath", self.path(layer)).parquet(*folders)
        return stored.select(*like.columns)

    # ----------------------------------------------------------- writes

    def _write(self, layer: str, df: DataFrame, fn, partitions: int = 1) -> None:
        """Each partition counts as a write, however many are written at once."""
        with self._lock:
            indexes = range(self.writes, self.writes + partitions)
            self.writes += partitions
        for index in indexes:
            self.hook.before(index, layer)
            df = self.hook.wrap(index, layer, df)
        with write_settings(self.spark):
            fn(df)
        for index in indexes:
            self.hook.after(index, layer)

    def replace_partitions(self, layer: str, df: DataFrame, by: tuple[str, ...] = (PERIOD,), partitions: int = 1) -> None:
        """Replace exactly the partitions that ``df`` has rows for, of which
        ``partitions`` are expected."""

        def go(d: DataFrame) -> None:
            (
                d.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", "zstd")
                .partitionBy(*by)
                .parquet(self.path(layer))
            )

        self._write(layer, df, go, partitions)

    def replace_many(self, tables: dict[str, DataFrame], partitions: int = 1) -> None:
        """Replace partitions of several independent tables at once: each
        write is its own Spark job, submitted from its own thread, so small
        jobs share the cluster instead of queueing.  The first failure is
        raised after all writes have finished."""
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = [pool.submit(self.replace_partitions, n, df, partitions=partitions) for n, df in tables.items()]
        errors = [f.exception() for f in futures if f.exception() is not None]
        if errors:
            raise errors[0]

    def empty_partition(self, layer: str, like: DataFrame, period: str) -> None:
        """Make one period of a layer empty (the schema is kept)."""
        target = f"{self.path(layer)}/{PERIOD}={period}"
        empty = like.drop(PERIOD).limit(0)
        self._write(layer, empty, lambda d: d.write.mode("overwrite").parquet(target))

    def replace_history(self, df: DataFrame, partitions: int = 1) -> None:
        """Store each run's copy under its own (period, run) partition, so a
        run that is loaded again after a stop still leaves one copy."""
        self.replace_partitions("history", df, (PERIOD, RUN_ID), partitions)

    def empty_run(self, like: DataFrame, period: str, run_id: int) -> None:
        """Record in history that a run loaded no rows."""
        target = f"{self.path('history')}/{PERIOD}={period}/{RUN_ID}={run_id}"
        self._write("history", like.drop(PERIOD, RUN_ID).limit(0), lambda d: d.write.mode("overwrite").parquet(target))

    # ----------------------------------------------------------- ledger

    def finished_runs(self) -> set[int]:
        """Run ids recorded as finished (a small control table)."""
        try:
            df = self.spark.read.parquet(f"{self.root}/{LEDGER}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()
        return {int(r[0]) for r in df.select("run_id").distinct().collect()}

    def record_finished(self, run_ids: Iterable[int]) -> None:
        ids = sorted(set(int(r) for r in run_ids))
        if not ids:
            return
        rows = self.spark.createDataFrame([(r,) for r in ids], "run_id long").withColumn(
            "finished_at", F.current_timestamp()
        )
        with self._lock:  # Appends to one folder would remove each other's staged files.
            rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{LEDGER}")

    def loaded_files(self) -> DataFrame | None:
        """Files of the feed tables that were loaded; None for a new warehouse."""
        try:
            return self.spark.read.parquet(f"{self.root}/control/loaded_files")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def record_files(self, files: DataFrame) -> None:
        rows = files.collect()
        if rows:
            table = self.spark.createDataFrame(rows, files.schema)
            table.coalesce(1).write.mode("append").parquet(f"{self.root}/control/loaded_files")

    # ---------------------------------------------------------- reports

    def row_counts(self, layers: Iterable[str], periods: DataFrame) -> DataFrame:
        """Stored rows per (layer, period) for every period in ``periods``
        (column ``_period``), 0 where a layer has none."""
        parts = []
        names = list(layers)
        for layer in names:
            df = self.read(layer)
            if df is None:
                continue
            parts.append(df.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("rows")).withColumn("layer", F.lit(layer)))
        grid = periods.select(PERIOD).distinct().select(
            F.explode(F.array(*[F.lit(n) for n in names])).alias("layer"), PERIOD
        )
        if not parts:
            return grid.withColumn("rows", F.lit(0).cast("long"))
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
        out = grid.join(counts, ["layer", PERIOD], "left")
        return out.select("layer", PERIOD, F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))
