"""Landing folders of TSV files, as the tables that the line reader takes.

Files are read as plain text, so a line of spaces stays a record and a
quotation mark stays text.  The first line of each file is its header; all
others are its records, whatever their order.  The result has the form of the
feed tables, so files go through the same header checks, field rules and
layers as deliveries that arrive as tables.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.session import as_table
from periodmart.sources.landing import file_catalog, records
from periodmart.spec import CANCELLATIONS, FeedSpec


def period_folder(source: str, period: str) -> str:
    """Landing folder of one period, below the root: ``<source>/YYYY/MM``."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", period):
        raise ValueError(f"period must be YYYY-MM, got {period!r}")
    return f"{source}/{period.replace('-', '/')}"


def read_folder(
    spark: SparkSession, root: str, source: str, period: str, names: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Files and lines of a period's folder, or only of the files in ``names``."""
    return read_folders(spark, root, source, {period: names})


def read_folders(
    spark: SparkSession, root: str, source: str, periods: Mapping[str, Sequence[str] | None]
) -> tuple[DataFrame, DataFrame]:
    """Files and lines of the folders of several periods, read together.  For
    each period, None takes all of its files, and names take only those.

    A file's id is its path below ``root``.  Line numbers tell only headers
    (1) from records (2).  Empty files are left out.
    """
    folders = {period: period_folder(source, period) for period in periods}
    try:
        text = spark.read.option("lineSep", "\n").text([f"{root.rstrip('/')}/{folder}" for folder in folders.values()])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no landing folder {' or '.join(folders.values())}") from error
    below = F.url_decode(F.replace(F.substring_index("_metadata.file_path", "/", -3), F.lit("+"), F.lit("%2B")))
    path = F.concat(F.lit(source + "/"), below)
    named = [f"{folders[period]}/{name}" for period, names in periods.items() for name in names or ()]
    whole = [folders[period] for period, names in periods.items() if names is None]
    if named or not whole:
        text = text.where(path.isin(named) | F.substring_index(path, "/", source.count("/") + 3).isin(whole))
    text = text.select(path.alias("file_id"), "value", F.col("_metadata.file_block_start").alias("start"))

    first = F.min(F.struct("at", "value"))["value"]
    heads = text.where("start = 0").withColumn("at", F.monotonically_increasing_id()).groupBy("file_id").agg(first.alias("header"))
    heads = as_table(heads, "headers")
    # A record may repeat the header's text, so exactly one such line is taken out.
    lines = text.join(heads, "file_id")
    same = F.col("value") == F.col("header")
    again = lines.where(same).groupBy("file_id", "value").count()
    again = again.select("file_id", F.explode(F.array_repeat("value", F.col("count").cast("int") - 1)).alias("value"))
    data = lines.where(~same).select("file_id", "value").unionByName(again)
    numbered = lambda df, n: df.select("file_id", F.lit(n).alias("line_no"), F.col(df.columns[1]).alias("line"))
    period = F.translate(F.substring_index(F.substring_index("file_id", "/", -3), "/", 2), "/", "-")
    files = heads.select(
        "file_id", period.alias("period"), F.lit(1).alias("delivery"), F.col("file_id").alias("path"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_ts"),
    )
    return files, numbered(heads, 1).unionByName(numbered(data, 2))


def read_landing_period(
    spark: SparkSession, root: str, source: str, period: str, spec: FeedSpec = CANCELLATIONS
) -> DataFrame:
    """Records of every TSV file in one period's landing folder."""
    files, lines = read_folder(spark, root, source, period)
    return records(lines, file_catalog(files, lines, spec), spec)
