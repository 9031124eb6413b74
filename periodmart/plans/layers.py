"""All layers of the stored loads as one lazy Spark plan.

After every load run has been applied, each period's snapshot, current,
curated and Gold tables hold the result of that period's last run (highest
``run_id``); history holds one copy of every run's delivery.  ``Layers``
states that end state declaratively, for all periods at once, straight from
the feed tables, so reports can be computed in a single job without first
materializing the layers.  The stored pipeline (``storage.backfill``) writes
the same tables run by run; tests check that both agree.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.operators import bronze, cleanse, star
from periodmart.sources import landing
from periodmart.spec import CANCELLATIONS, PERIOD, FeedSpec


@dataclass
class Layers:
    """Lazy DataFrames of every layer, built from the three feed tables."""

    files: DataFrame
    lines: DataFrame
    runs: DataFrame
    spec: FeedSpec = field(default=CANCELLATIONS)

    @classmethod
    def read(cls, spark: SparkSession, base: str, spec: FeedSpec = CANCELLATIONS) -> Layers:
        files, lines, runs = landing.read_feed(spark, base)
        return cls(files, lines, runs, spec)

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per landing file with its header layout."""
        return landing.file_catalog(self.files, self.lines, self.spec)

    @cached_property
    def last_runs(self) -> DataFrame:
        """Each period's last run: period, run_id, delivery, run_ts."""
        return landing.last_runs(self.runs)

    @cached_property
    def periods(self) -> DataFrame:
        """Every period that has a load run."""
        return self.runs.select(F.col("period").alias(PERIOD)).distinct()

    @cached_property
    def history(self) -> DataFrame:
        """Every run's delivery, stamped with that run's load time."""
        per_run = landing.run_files(self.catalog, self.runs)
        recs = landing.records(self.lines, per_run, self.spec, keep=("run_id", "run_ts"))
        return bronze.stamp(recs, self.spec)

    @cached_property
    def snapshot(self) -> DataFrame:
        """Each period's last-run delivery, every record kept."""
        per_run = landing.run_files(self.catalog, self.last_runs)
        recs = landing.records(self.lines, per_run, self.spec, keep=("run_id", "run_ts"))
        return bronze.stamp(recs, self.spec)

    @cached_property
    def current(self) -> DataFrame:
        """Bronze current: latest row per raw phone, date and period."""
        return bronze.current(self.snapshot, self.spec)

    @cached_property
    def typed(self) -> DataFrame:
        """Silver rows before the final deduplication."""
        return cleanse.typed(self.current, self.spec)

    @cached_property
    def curated(self) -> DataFrame:
        """Silver curated rows (business columns)."""
        return cleanse.curated_view(cleanse.curate(self.current, self.spec), self.spec)

    @cached_property
    def star(self) -> dict[str, DataFrame]:
        return star.star(self.curated, self.spec)

    @property
    def fact(self) -> DataFrame:
        return self.star["fact"]

    def dim(self, name: str) -> DataFrame:
        return self.star[name]
