"""Landing files, read by their own headers.

The landing zone is stored as two tables: ``feed_files`` (one row per
delivered file: id, period, delivery, path, arrival time) and ``feed_lines``
(one row per line of each file: file id, 1-based line number, text).  A file
is read as its format defines it: line 1 names the fields (TAB separated);
every later non-empty line is a record whose fields match the header by
position; an empty field or one that is exactly ``""`` is NULL; missing
trailing fields are NULL and extra fields are ignored.

Files of one delivery may order, spell or omit header fields differently, so
each file is mapped through its own header: a small per-file catalog (one row
per file with the position of every canonical field) is joined to
the lines, and each record picks its fields by position.  No row leaves the
JVM, and while the catalog is small enough to broadcast nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.functions.columns import SEPARATOR, canonical_name, header_name
from periodmart.session import as_table
from periodmart.spec import CANCELLATIONS, PERIOD, RECORD_HASH, TAX_ID_SOURCE, FeedSpec

TAB = "\t"
QUOTED_EMPTY = '""'


def blank_quoted_fields(line):
    """Blank every field that is exactly ``""`` (it reads as NULL), so the
    record hash and the field values agree.  Plain string replaces on the
    line padded with a TAB at both ends (fields never contain TABs); two
    passes catch adjacent ``""`` fields, whose separators overlap."""
    padded = F.concat(F.lit(TAB), line, F.lit(TAB))
    pattern, blank = F.lit(TAB + QUOTED_EMPTY + TAB), F.lit(TAB + TAB)
    cleaned = F.replace(F.replace(padded, pattern, blank), pattern, blank)
    return F.when(
        line.contains(QUOTED_EMPTY), F.substring(cleaned, F.lit(2), F.length(cleaned) - 2)
    ).otherwise(line)


def read_feed(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feed tables under ``base``: files, lines and load runs."""
    files = spark.read.parquet(f"{base}/feed_files.parquet")
    lines = spark.read.parquet(f"{base}/feed_lines.parquet")
    runs = spark.read.parquet(f"{base}/load_runs.parquet")
    return files, lines, runs


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per field of line 1 of every file: position, name as written,
    normalized name (case kept) and canonical (upper-case) name."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_id", F.posexplode(F.split(F.col("line"), TAB, -1)).alias("pos", "raw_name")
    )
    return headers.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        header_name("raw_name").alias("name"),
        canonical_name("raw_name").alias("canonical"),
    )


def file_catalog(files: DataFrame, lines: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """One row per landing file with its metadata and header layout.

    Columns: ``file_id, path, period, delivery, delivered_ts, n_fields,
    has_bom, names`` (canonical names in header order), ``pos_<FIELD>`` for
    every canonical field (1-based, 0 when the file lacks it) and
    ``_tax_id_source`` (the first of the spec's tax-ID aliases the file has).
    """
    header = lines.where(F.col("line_no") == 1).select(
        "file_id",
        F.col("line").startswith("\ufeff").alias("has_bom"),
        F.transform(F.split(F.col("line"), TAB, -1), lambda x: canonical_name(x)).alias("names"),
    )
    pos = {f: F.array_position(F.col("names"), f).cast("int") for f in spec.fields}
    tax_source = F.lit(None).cast("string")
    for alias in reversed(spec.tax_id_fields):
        tax_source = F.when(pos[alias] > 0, F.lit(alias)).otherwise(tax_source)
    cat = files.join(header, "file_id", "left").select(
        "file_id",
        "path",
        "period",
        "delivery",
        "delivered_ts",
        F.coalesce(F.size("names"), F.lit(0)).cast("int").alias("n_fields"),
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        "names",
        *[F.coalesce(pos[f], F.lit(0)).alias(f"pos_{f}") for f in spec.fields],
        tax_source.alias(TAX_ID_SOURCE),
    )
    return cat


def records(
    lines: DataFrame,
    catalog: DataFrame,
    spec: FeedSpec = CANCELLATIONS,
    keep: tuple[str, ...] = (),
    is_stored: bool = False,
) -> DataFrame:
    """Records of the files in ``catalog`` (which may be any subset of files,
    e.g. one delivery), each read by its own header.

    The catalog (one row per file, a few hundred bytes each) is stored
    first, unless it ``is_stored``, so Spark knows its size and chooses the
    join to the lines by it.

    Output: ``file_id, line_no, path, period, delivery`` plus ``keep`` columns
    of the catalog, the canonical fields (NULL when the file lacks them),
    ``_record_hash`` (SHA-256 of the file's own fields in header order, NULL
    as ``''``, joined by ``||``) and ``_tax_id_source``.
    """
    cat = catalog if is_stored else as_table(catalog, "catalog")
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_id", "line_no", blank_quoted_fields(F.col("line")).alias("_clean")
    )
    joined = data.join(cat, "file_id")
    fields = F.split(F.col("_clean"), TAB, -1)
    n = F.col("n_fields")
    # Pad with '' and cut to the header's width; the hash sees the file's own
    # fields in its own order.
    own = F.slice(F.concat(fields, F.array_repeat(F.lit(""), n)), 1, n)
    values = [
        F.nullif(F.get(fields, F.col(f"pos_{f}") - 1), F.lit("")).alias(f) for f in spec.fields
    ]
    return joined.select(
        "file_id",
        "line_no",
        "path",
        "period",
        "delivery",
        *keep,
        *values,
        F.sha2(F.array_join(own, SEPARATOR), 256).alias(RECORD_HASH),
        TAX_ID_SOURCE,
    )


def landing_scan(files: DataFrame, lines: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Every record of every landing file of every delivery, with lineage."""
    recs = records(lines, file_catalog(files, lines, spec), spec)
    return recs.select(
        "path",
        "line_no",
        F.col("period").alias(PERIOD),
        "delivery",
        *spec.fields,
    )


def last_runs(runs: DataFrame) -> DataFrame:
    """Each period's last run (highest ``run_id``): period, run_id, delivery,
    run_ts.  ``load_runs`` is a small control table."""
    best = F.max_by(F.struct("run_id", "delivery", "run_ts"), F.col("run_id"))
    return runs.groupBy("period").agg(best.alias("r")).select("period", "r.*")


def run_files(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Catalog rows of the files each run loads (its whole delivery), one row
    per (run, file), with ``run_id`` and ``run_ts``."""
    r = runs.select("run_id", "period", "delivery", "run_ts")
    return catalog.join(r, ["period", "delivery"])
