"""The layers as stored tables, for reports.

Reports should not re-derive Bronze, Silver and Gold from raw lines every
time: ``stored_layers`` applies any load runs the feed's warehouse has not
finished yet (nothing when it is up to date: one small ledger read) and
returns the stored tables, so each report scans only the columns and
periods it needs from period-partitioned Parquet.  ``StoredLayers`` offers
the same attributes as ``Layers``, so every report runs on either.
"""

from __future__ import annotations

import hashlib
import inspect
import itertools
import os
import threading
import warnings
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.operators import bronze, cleanse
from periodmart.operators.star import DIM_COLUMNS, fact_columns
from periodmart.plans.layers import Layers
from periodmart.session import work_root
from periodmart.spec import CANCELLATIONS, PERIOD, FeedSpec
from periodmart.storage.backfill import Backfill, HeaderError
from periodmart.storage.warehouse import Warehouse

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


class StoredLayers:
    """Layers read from a warehouse that has applied every load run: of all
    periods, or only those of ``period``."""

    def __init__(self, feed: Layers, warehouse: Warehouse, period: str | None = None):
        self.feed = feed
        self.period = period
        self.wh = warehouse
        self.spec: FeedSpec = feed.spec

    files = property(lambda self: self.feed.files)
    lines = property(lambda self: self.feed.lines)
    runs = property(lambda self: self.feed.runs)
    catalog = property(lambda self: self.feed.catalog)
    last_runs = property(lambda self: self.feed.last_runs)

    @property
    def periods(self) -> DataFrame:
        found = self.feed.periods
        return found if self.period is None else found.where(F.col(PERIOD) == self.period)

    def _read(self, layer: str) -> DataFrame:
        df = self.wh.read(layer, None if self.period is None else [self.period])
        if df is None:
            raise ValueError(f"layer {layer} has never been written")
        return df

    @cached_property
    def history(self) -> DataFrame:
        return self._read("history")

    @cached_property
    def snapshot(self) -> DataFrame:
        return self._read("snapshot")

    @cached_property
    def current(self) -> DataFrame:
        return self._read("current")

    @cached_property
    def typed(self) -> DataFrame:
        return cleanse.typed(self.current, self.spec)

    @cached_property
    def curated(self) -> DataFrame:
        return self._read("curated").select(*cleanse.curated_columns(self.spec))

    @cached_property
    def star(self) -> dict[str, DataFrame]:
        out = {name: self._read(name).select(*cols) for name, cols in DIM_COLUMNS.items()}
        out["fact"] = self._read("fact").select(*fact_columns(self.spec))
        return out

    @property
    def customer_sketches(self) -> DataFrame:
        """One summary per period, written by the load."""
        return self._read("customer_sketch")

    @property
    def fact(self) -> DataFrame:
        return self.star["fact"]

    def dim(self, name: str) -> DataFrame:
        return self.star[name]


@cache
def _layer_code_digest() -> str:
    """Digest of the code that defines the stored layers, so a warehouse
    built by different layer rules is never reused."""
    from periodmart import spec
    from periodmart.functions import columns
    from periodmart.operators import bronze as b
    from periodmart.operators import cleanse as c
    from periodmart.operators import dedup, sketches, star
    from periodmart.sources import landing
    from periodmart.storage import backfill, warehouse

    h = hashlib.sha1()
    for module in (spec, columns, landing, b, dedup, c, star, sketches, backfill, warehouse):
        h.update(inspect.getsource(module).encode("utf-8"))
    return h.hexdigest()[:12]


def warehouse_for(spark: SparkSession, base: str) -> Warehouse:
    """The warehouse of the feed stored in ``base`` under the work root,
    keyed by the feed folder and the layer code."""
    key = hashlib.sha1(os.path.abspath(base).encode("utf-8")).hexdigest()[:16]
    return Warehouse(spark, f"{work_root(spark)}/warehouse-{key}-{_layer_code_digest()}")


def _current_warehouse(spark: SparkSession, root: str, feed: Layers) -> Warehouse:
    """The first warehouse below ``root`` whose loaded feed files all still
    exist unchanged, or a new one.  Added files are loaded into the old one."""
    parts = [t.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time") for t in (feed.files, feed.lines)]
    now = parts[0].union(parts[1]).distinct()
    for number in itertools.count():
        wh = Warehouse(spark, f"{root}/{number}")
        seen = wh.loaded_files()
        if seen is None or seen.join(now, now.columns, "left_anti").isEmpty():
            added = now if seen is None else now.join(seen, now.columns, "left_anti")
            wh.record_files(added)
            return wh


def stored_layers(
    spark: SparkSession, base: str, spec: FeedSpec = CANCELLATIONS, period: str | None = None
) -> StoredLayers:
    """Bring the feed's warehouse up to date with ``load_runs`` and return
    its stored layers.  Concurrent callers for one feed wait for one
    backfill instead of racing."""
    feed = Layers.read(spark, base, spec)
    root = warehouse_for(spark, base).root
    with _LOCKS_GUARD:
        lock = _LOCKS.setdefault(root, threading.Lock())
    with lock:
        wh = _current_warehouse(spark, root, feed)
        try:
            Backfill(feed.files, feed.lines, feed.runs, wh, spec).run()
        except HeaderError as error:
            warnings.warn(f"load runs rejected: {error}", stacklevel=2)
    return StoredLayers(feed, wh, period)


def bronze_view(layers: Layers | StoredLayers) -> DataFrame:
    """Bronze current rows in their published column order."""
    return layers.current.select(*bronze.bronze_columns(layers.spec))



def register_views(layers: Layers | StoredLayers, prefix: str = "") -> list[str]:
    """Register every layer as a temporary view (``<prefix>curated``,
    ``<prefix>fact``, ``<prefix>dim_channel``...) for SQL users; returns the
    view names."""
    views = {
        "snapshot": layers.snapshot,
        "current": layers.current,
        "curated": layers.curated,
        **layers.star,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return [f"{prefix}{n}" for n in views]
