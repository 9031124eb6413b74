"""Continuous ingestion of landing files with Structured Streaming.

Each landing file arrives as one Parquet file of its lines: the file's
metadata (``file_id, path, period, delivery, delivered_ts``) and one row per
line (``line_no, line``).  A file is complete when it arrives, so its header
line and its data lines are always in the same micro-batch.

The file source and its checkpoint decide which files form each batch; on a
restart, an unfinished batch is replayed with the same files.  Every sink
below keeps each batch in partitions of its own, so a replayed batch
overwrites its own output instead of adding to it: each file is stored exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from periodmart.operators import bronze
from periodmart.sources import landing
from periodmart.spec import CANCELLATIONS, FeedSpec

ARRIVAL_SCHEMA = (
    "file_id long, path string, period string, delivery int, delivered_ts timestamp_ntz, "
    "line_no int, line string"
)
FILE_COLUMNS = ("file_id", "path", "period", "delivery", "delivered_ts")


def batch_files(batch: DataFrame) -> DataFrame:
    """The landing files present in a batch."""
    return batch.select(*FILE_COLUMNS).distinct()


def batch_records(batch: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Records of the batch's files, read by their own headers and stamped
    like Bronze, with the file's arrival time as load time and ``_file_id``."""
    lines = batch.select("file_id", "line_no", "line")
    catalog = landing.file_catalog(batch_files(batch), lines, spec)
    recs = landing.records(lines, catalog, spec, keep=("delivered_ts",))
    recs = recs.withColumns({"_file_id": F.col("file_id"), "_delivery": F.col("delivery")})
    return bronze.stamp(recs, spec, load_ts="delivered_ts", extra=("_file_id", "_delivery"))


def start(
    spark: SparkSession,
    arrivals: str,
    checkpoint: str,
    process: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a stream over the arrivals folder that hands each micro-batch
    to ``process`` and stops once every file present has been processed."""
    source = spark.readStream.schema(ARRIVAL_SCHEMA)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    stream = source.parquet(arrivals)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()
