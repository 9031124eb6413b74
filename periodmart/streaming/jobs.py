"""Streaming jobs over arriving landing files, and what they have stored.

* ``FileIngest``: an append-only Bronze table of every record of every
  arrived file, partitioned by period and batch.
* ``CuratedLatest``: the curated layer kept current per period: the newest
  delivery (latest arrival time among its files) replaces the previous one.
* ``LateArrivals``: counts of records whose event date lies before the first
  day of their file's period, per period and event date; partial counts are
  kept per batch, so no record is ever dropped for being late.

Each job owns a state folder with its checkpoint and tables; ``run`` starts
(or resumes) the stream, processes every arrived file and returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.operators import bronze, cleanse
from periodmart.operators.dedup import repeated_keys, split_by_key
from periodmart.session import as_table, write_settings
from periodmart.spec import CANCELLATIONS, INGESTION_TS, PERIOD, FeedSpec
from periodmart.storage.warehouse import Warehouse
from periodmart.streaming.landing import batch_files, batch_records, start


class _StreamJob:
    name = "stream"

    def __init__(self, spark: SparkSession, arrivals: str, root: str, spec: FeedSpec = CANCELLATIONS):
        self.spark = spark
        self.arrivals = arrivals
        self.root = root.rstrip("/")
        self.spec = spec
        self.wh = Warehouse(spark, self.root)

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def run(self, files_per_batch: int | None = None) -> None:
        """Process every file that has arrived, resuming from the checkpoint.
        All of them form one batch unless ``files_per_batch`` is given."""
        q = start(self.spark, self.arrivals, self.table("_checkpoint"), self.process, files_per_batch)
        q.awaitTermination()

    def _replace_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Store a batch's rows; a replayed batch replaces its own."""
        with write_settings(df.sparkSession):
            (
                df.withColumn("_batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", "zstd")
                .partitionBy(PERIOD, "_batch")
                .parquet(self.table(name))
            )

    def _read(self, name: str) -> DataFrame | None:
        return self.wh.read(name)


class FileIngest(_StreamJob):
    """Append-only Bronze table fed by arriving files, each stored once."""

    name = "bronze_stream"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._replace_batch("bronze", batch_records(batch, self.spec), batch_id)

    def summary(self) -> DataFrame:
        """One row per stored file with records: rows and distinct
        fingerprints."""
        b = self._read("bronze")
        if b is None:
            return self.spark.createDataFrame(
                [], "path string, _period string, delivery int, rows long, distinct_hashes long"
            )
        # As bytes, a fingerprint takes half the room.
        return b.groupBy(F.col("_source_file").alias("path"), PERIOD, F.col("_delivery").alias("delivery")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.unhex("_record_hash")).alias("distinct_hashes")
        )


class LateArrivals(_StreamJob):
    """Records whose event date precedes their file's period."""

    name = "late_arrivals"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        recs = batch_records(batch, self.spec)
        first_day = F.to_date(F.concat(F.col(PERIOD), F.lit("-01")))
        late = recs.where(F.col("_event_date").isNotNull() & (F.col("_event_date") < first_day))
        partial = late.groupBy(PERIOD, "_event_date").agg(F.count(F.lit(1)).alias("records"))
        self._replace_batch("late_counts", partial, batch_id)

    def summary(self) -> DataFrame:
        """Late records per (period, event date) over all files so far."""
        p = self._read("late_counts")
        if p is None:
            return self.spark.createDataFrame([], "_period string, event_date date, records long")
        return p.groupBy(PERIOD, F.col("_event_date").alias("event_date")).agg(
            F.sum("records").cast("long").alias("records")
        )


class CuratedLatest(_StreamJob):
    """Curated rows of each period's newest delivery, kept current."""

    name = "curated_latest"

    def _newest(self, periods: list[str]) -> DataFrame:
        """Each period's newest delivery and its latest arrival time."""
        seen = self._read("files").where(F.col(PERIOD).isin(periods))
        per_delivery = seen.groupBy(PERIOD, "delivery").agg(F.max("delivered_ts").alias("arrived"))
        best = F.max_by(F.struct("delivery", "arrived"), F.col("arrived"))
        return per_delivery.groupBy(PERIOD).agg(best.alias("d")).select(
            PERIOD, F.col("d.delivery").alias("_delivery"), F.col("d.arrived").alias("_arrived")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        files = batch_files(batch).select(
            F.col("period").alias(PERIOD), F.col("file_id").alias("_file_id"), "path", "delivery", "delivered_ts"
        )
        # Every file seen, header-only ones included (a small control table).
        self._replace_batch("files", files, batch_id)
        arrived = batch_records(batch, self.spec)
        self._replace_batch("bronze", arrived, batch_id)

        touched = sorted(r[0] for r in files.select(PERIOD).distinct().collect())
        newest = F.broadcast(self._newest(touched))
        stored = self._read("bronze")
        recs = (
            (arrived.limit(0) if stored is None else stored)
            .where(F.col(PERIOD).isin(touched))
            .join(newest, [PERIOD, "_delivery"])
            .withColumn(INGESTION_TS, F.col("_arrived"))
            .drop("_arrived")
        )
        # Only rows that share their customer event with others are compared.
        event = cleanse.event_key(self.spec)
        alone, shared = split_by_key(recs, event, as_table(repeated_keys(recs, event), "repeated-keys"))
        latest = cleanse.latest_events(bronze.current(shared, self.spec), self.spec)
        curated = cleanse.typed(alone.unionByName(latest), self.spec)
        self.wh.replace_partitions("curated", curated)
        filled = {r[0] for r in recs.select(PERIOD).distinct().collect()}
        for p in touched:
            if p not in filled:
                self.wh.empty_partition("curated", curated, p)

    def summary(self) -> DataFrame:
        """Per period seen: current delivery, curated rows and amount."""
        seen = self._read("files")
        per_delivery = seen.groupBy(PERIOD, "delivery").agg(F.max("delivered_ts").alias("arrived"))
        newest = per_delivery.groupBy(PERIOD).agg(
            F.max_by(F.col("delivery"), F.col("arrived")).alias("delivery")
        )
        cur = self._read("curated")
        if cur is None:
            return newest.select(
                PERIOD, "delivery", F.lit(0).cast("long").alias("curated_rows"),
                F.lit(0).cast("decimal(28,2)").alias("amount_total"),
            )
        agg = cur.groupBy(PERIOD).agg(
            F.count(F.lit(1)).alias("curated_rows"),
            F.sum(F.coalesce("amount_total", F.lit(0))).cast("decimal(28,2)").alias("amount_total"),
        )
        out = newest.join(agg, PERIOD, "left")
        return out.select(
            PERIOD,
            "delivery",
            F.coalesce("curated_rows", F.lit(0).cast("long")).alias("curated_rows"),
            F.coalesce("amount_total", F.lit(0).cast("decimal(28,2)")).alias("amount_total"),
        )
