"""Apply load runs to the stored layers, resumably.

A load run loads one whole delivery of one period.  Applying it appends the
delivery to Bronze history (one copy per run) and replaces that period's
snapshot, current, curated and Gold tables; no other period changes.  An
empty delivery empties its period everywhere but history.

``Backfill`` applies every run of ``load_runs`` that the ledger does not yet
list as finished.  Runs of different periods are taken through each layer in
one write, as no partition belongs to both: first the first pending run of every
period, then the second of those that have one.  So each period sees its runs
one after the other, in ``run_id`` order.  A stopped backfill resumes at the
first run that isn't recorded; writes replace whole partitions, and those of
finished runs are never touched again.  A run reads only the lines of its own
files.  A run whose files have invalid headers is rejected before any write; the
others go on.

``load_folder`` applies one load straight from a folder of TSV files, and
``load_folders`` those of several periods together.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from periodmart.operators import bronze, cleanse, star
from periodmart.operators.dedup import repeated_keys, split_by_key
from periodmart.operators.sketches import customer_sketches
from periodmart.plans.audits import header_check
from periodmart.session import as_table, fresh_folder
from periodmart.sources import landing
from periodmart.sources.delimited import read_folders
from periodmart.spec import CANCELLATIONS, PERIOD, RUN_ID, FeedSpec
from periodmart.storage.warehouse import Warehouse

#: Most load runs of different periods that share their writes.  A task keeps a
#: file open for each, which ``WRITE_SETTINGS`` allows for 64.
RUNS_AT_ONCE = 48


class HeaderError(ValueError):
    """Landing files whose headers fail validation; raised before any write."""


class Backfill:
    """Applies the load runs of one feed to a warehouse."""

    def __init__(
        self,
        files: DataFrame,
        lines: DataFrame,
        runs: DataFrame,
        warehouse: Warehouse,
        spec: FeedSpec = CANCELLATIONS,
    ):
        self.files = files
        self.lines = lines
        self.runs = runs
        self.wh = warehouse
        self.spec = spec

    def pending(self) -> list[int]:
        """Runs not yet finished, in run order.  ``load_runs`` is a small
        control table, so it is read on the driver."""
        return [r.run_id for r in self._pending()]

    def _pending(self) -> list[Row]:
        done = self.wh.finished_runs()
        runs = self.runs.select(F.col("run_id").cast("long"), "period").orderBy("run_id").collect()
        return [r for r in runs if r.run_id not in done]

    def run(self) -> int:
        """Apply every pending run; returns how many were applied.  Raises a
        HeaderError that names all rejected files once the others are in."""
        todo = self._pending()
        if not todo:
            return 0
        catalog, bad = self._catalog([r.run_id for r in todo])
        # One row per run.  The scan of the lines skips to a run's files by them.
        bounds = {r[0]: (r[1], r[2]) for r in catalog.groupBy("of_run").agg(F.min("file_id"), F.max("file_id")).collect()}
        for group in side_by_side([r for r in todo if r.run_id not in bad]):
            self._apply({r.run_id: r.period for r in group}, catalog, bounds)
            self.wh.record_finished([r.run_id for r in group])
        if bad:
            found = [f"run {run_id}, landing files with invalid headers: {', '.join(p)}" for run_id, p in bad.items()]
            raise HeaderError("; ".join(found))
        return len(todo)

    # ------------------------------------------------------------------

    def _catalog(self, run_ids: list[int]) -> tuple[DataFrame, dict[int, list[str]]]:
        """The header layouts of all files that the runs load, stored by run,
        and the paths of invalid files by run."""
        runs = self.runs.where(F.col("run_id").isin(run_ids))
        files = self.files.join(runs.select("period", "delivery"), ["period", "delivery"], "left_semi")
        layouts = landing.run_files(landing.file_catalog(files, self.lines, self.spec), runs)
        path = fresh_folder(self.wh.spark, "catalog")
        layouts.withColumn("of_run", F.col("run_id")).write.partitionBy("of_run").parquet(path)
        catalog = self.wh.spark.read.schema(layouts.schema.add("of_run", "long")).parquet(path)
        checked = header_check(catalog, self.spec, keep=("run_id",)).where(~F.col("ok"))
        bad: dict[int, list[str]] = {}
        for run_id, file in checked.select("run_id", "path").orderBy("run_id", "path").collect():
            bad.setdefault(run_id, []).append(file)
        return catalog, bad

    def _apply(self, runs: dict[int, str], catalog: DataFrame, bounds: dict[int, tuple[int, int]]) -> None:
        files = catalog.where(F.col("of_run").isin(list(runs))).drop("of_run")
        ranges = [F.col("file_id").between(*bounds[r]) for r in runs if r in bounds]
        lines = self.lines.where(reduce(or_, ranges)) if ranges else self.lines.limit(0)
        records = landing.records(lines, files, self.spec, keep=("run_id", "run_ts"), is_stored=True)
        store_loads(self.wh, bronze.stamp(records, self.spec), runs, self.spec)


def side_by_side(runs: list[Row], most: int = RUNS_AT_ONCE) -> list[list[Row]]:
    """Runs in groups that load different periods and so touch different
    partitions: the first of each period, then the second, and so on."""
    turns: dict[int, list[Row]] = {}
    seen: Counter[str] = Counter()
    for run in runs:
        turns.setdefault(seen[run.period], []).append(run)
        seen[run.period] += 1
    return [turn[i : i + most] for turn in turns.values() for i in range(0, len(turn), most)]


@dataclass(frozen=True)
class FolderLoad:
    """One load run of a period's landing folder, or of the files in ``names``."""

    period: str
    load_time: dt.datetime
    run_id: int
    names: Sequence[str] | None = None


def load_folder(
    wh: Warehouse, root: str, source: str, period: str, load_time: dt.datetime, spec: FeedSpec = CANCELLATIONS,
    names: Sequence[str] | None = None, run_id: int | None = None,
) -> int:
    """Load the TSV files in ``<root>/<source>/YYYY/MM``, or those in ``names``,
    as one load run of ``period``; returns the run's number, by default the
    next one in the warehouse's ledger."""
    run_id = max(wh.finished_runs(), default=0) + 1 if run_id is None else run_id
    load_folders(wh, root, source, [FolderLoad(period, load_time, run_id, names)], spec)
    return run_id


def load_folders(wh: Warehouse, root: str, source: str, loads: Sequence[FolderLoad], spec: FeedSpec = CANCELLATIONS) -> None:
    """Load the TSV files of several periods, each as a load run of its own, with
    one write per layer.  Files may differ in their headers.  Files that lack a
    required field or have colliding names are rejected before any write."""
    runs = {load.run_id: load.period for load in loads}
    if len(set(runs.values())) < len(loads):
        raise ValueError("loads that share their writes need different periods and run numbers")
    files, lines = read_folders(wh.spark, root, source, {load.period: load.names for load in loads})
    catalog = as_table(landing.file_catalog(files, lines, spec), "catalog")
    checked = header_check(catalog, spec, keep=("period",)).select("path", "period", "ok", "missing_required", "collisions").orderBy("path").collect()
    absent = set(runs.values()) - {r.period for r in checked}
    if absent:
        raise FileNotFoundError(f"no landing file with a header for {', '.join(sorted(absent))}")
    bad = [f"{r.path} (missing: {r.missing_required}, twice: {r.collisions})" for r in checked if not r.ok]
    if bad:
        raise HeaderError("landing files with invalid headers: " + ", ".join(bad))
    times = wh.spark.createDataFrame([(r.period, r.run_id, r.load_time) for r in loads], "period string, run_id long, run_ts timestamp")
    run = as_table(catalog.join(times, "period"), "catalog")
    found = landing.records(lines, run, spec, keep=("run_id", "run_ts"), is_stored=True)
    store_loads(wh, bronze.stamp(found, spec), runs, spec)
    wh.record_finished(runs)


def _listed(values: Column) -> Column:
    """The different values as one text, as a metric of a write holds it."""
    return F.array_join(F.collect_set(values.cast("string")), ",")


def store_loads(wh: Warehouse, stamped: DataFrame, runs: dict[int, str], spec: FeedSpec = CANCELLATIONS) -> None:
    """Append the Bronze rows of load runs to history and rebuild their periods
    in all other layers.  ``runs`` gives each run's period, all different."""
    # Dynamic overwrite leaves a period without new rows untouched, so the
    # writes report which periods have rows, and the others are emptied.
    seen, n = Observation(), len(runs)
    wh.replace_history(stamped.observe(seen, _listed(F.col(RUN_ID)).alias("runs")), n)
    filled = {run: runs[run] for run in map(int, filter(None, (seen.get["runs"] or "").split(",")))}
    for run, period in runs.items():
        if run not in filled:
            wh.empty_run(stamped, period, run)
    history = wh.read_partitions("history", stamped, [{PERIOD: p, RUN_ID: r} for r, p in filled.items()])

    def empty_others(layer: str, df: DataFrame, having: set[str]) -> None:
        for period in sorted(set(runs.values()) - having):
            wh.empty_partition(layer, df, period)

    def replace(layer: str, df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict[str, str]]:
        found = Observation()
        wh.replace_partitions(layer, df.observe(found, *metrics) if metrics else df, partitions=n)
        empty_others(layer, df, set(filled.values()))
        return wh.read_partitions(layer, df, [{PERIOD: p} for p in filled.values()]), found.get if metrics else {}

    snapshot, _ = replace("snapshot", history)
    # Only rows that share their customer event with others are compared.
    event = cleanse.event_key(spec)
    repeated = as_table(repeated_keys(snapshot, event), "repeated-keys")
    alone, shared = split_by_key(snapshot, event, repeated)
    current, _ = replace("current", alone.unionByName(bronze.current(shared, spec)))
    dated, phoned = F.when(F.col("event_date").isNotNull(), F.col(PERIOD)), F.when(F.col("phone") != "", F.col(PERIOD))
    alone, shared = split_by_key(current, event, repeated)
    chosen = cleanse.typed(alone.unionByName(cleanse.latest_events(shared, spec)), spec)
    curated, having = replace("curated", chosen, _listed(dated).alias("dated"), _listed(phoned).alias("phoned"))

    tables = {**star.star(curated, spec), "customer_sketch": customer_sketches(curated)}
    wh.replace_many(tables, n)
    need = {"dim_date": "dated", "dim_customer": "phoned", "customer_sketch": "phoned"}
    for name, table in tables.items():
        empty_others(name, table, set((having[need[name]] or "").split(",")) if name in need else set(filled.values()))
