"""Audits of landing files and loads: headers, malformed lines, re-delivery
differences, parse failures, deduplication loss, file lineage and reloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodmart.functions.columns import money, phone, trim_spaces
from periodmart.operators.cleanse import tax_id_text
from periodmart.session import as_table
from periodmart.sources.landing import TAB, header_fields
from periodmart.spec import CANCELLATIONS, FeedSpec


def header_normalization(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each landing file's header fields: raw, normalized and canonical."""
    known = files.select("file_id")
    return header_fields(lines).join(known, "file_id", "left_semi")


def header_check(catalog: DataFrame, spec: FeedSpec = CANCELLATIONS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per file: missing required fields, unknown fields, colliding names and
    a byte-order mark; ``ok`` when nothing is missing and nothing collides.
    Columns of the catalog named in ``keep`` come first."""
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    known = F.array(*[F.lit(f) for f in spec.fields])
    required = F.array(*[F.lit(f) for f in spec.required])
    missing = F.filter(required, lambda x: ~F.array_contains(names, x))
    unknown = F.array_distinct(F.filter(names, lambda x: ~F.array_contains(known, x)))
    collisions = F.array_sort(
        F.array_distinct(F.filter(names, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1))
    )
    out = catalog.select(
        *keep,
        "file_id",
        "path",
        missing.alias("missing_required"),
        unknown.alias("unknown"),
        collisions.alias("collisions"),
        "has_bom",
    )
    return out.withColumn("ok", (F.size("missing_required") == 0) & (F.size("collisions") == 0))


def malformed_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    widths = as_table(catalog.select("file_id", F.col("n_fields").alias("expected")), "widths")
    tabs = F.length("line") - F.length(F.replace(F.col("line"), F.lit(TAB), F.lit("")))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_id", "line_no", (tabs + 1).cast("int").alias("found")
    )
    return (
        data.join(widths, "file_id")
        .where(F.col("found") != F.col("expected"))
        .select("file_id", "line_no", "expected", "found")
    )


def content_key(spec: FeedSpec = CANCELLATIONS) -> Column:
    """Fingerprint of a record's canonical fields in spec order, NULL as ''.
    Independent of the file and header order the record came in."""
    parts = [F.coalesce(F.col(f), F.lit("")) for f in spec.fields]
    return F.sha2(F.concat_ws(TAB, *parts), 256)


def with_replaced(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``value`` of each key in a delivery (``current``) beside that in the
    delivery it replaces (``previous``); NULL where a delivery lacks the key.
    ``found`` counts in how many of the two it is.  ``rows`` has each key once
    per delivery.

    Each row counts once for its own delivery and once for the next, so the
    deliveries are read once and meet in one grouping."""
    roles = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    both = rows.select("period", "delivery", *keys, value, roles)
    return both.groupBy("period", (F.col("delivery") + F.col("later")).alias("delivery"), *keys).agg(
        F.max(F.when(F.col("later") == 0, F.col(value))).alias("current"),
        F.max(F.when(F.col("later") == 1, F.col(value))).alias("previous"),
        F.count("*").alias("found"),
    )


def delivery_diff(files: DataFrame, recs: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Each re-delivery against the delivery it replaces, as multisets of
    records: kept, added and removed.

    ``recs`` are landing records of all deliveries (``landing.records``)."""
    counts = recs.groupBy("period", "delivery", content_key(spec).alias("content")).agg(
        F.count(F.lit(1)).alias("n")
    )
    both = with_replaced(counts, ["content"], "n").select(
        "period", "delivery", F.coalesce("current", F.lit(0)).alias("c"), F.coalesce("previous", F.lit(0)).alias("p")
    )
    both = both.withColumn("k", F.least("c", "p"))
    diff = both.groupBy("period", "delivery").agg(
        F.sum("k").cast("long").alias("kept"),
        F.sum(F.col("c") - F.col("k")).cast("long").alias("added"),
        F.sum(F.col("p") - F.col("k")).cast("long").alias("removed"),
    )
    redeliveries = files.where(F.col("delivery") > 1).select("period", "delivery").distinct()
    out = redeliveries.join(diff, ["period", "delivery"], "left")
    return out.select(
        F.col("period").alias("_period"),
        "delivery",
        (F.col("delivery") - 1).alias("previous"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("kept", "added", "removed")],
    )


def phone_spellings(current: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Normalized phones written in two or more raw spellings in a period."""
    raw = F.col(spec.phone_field)
    norm = phone(trim_spaces(raw), spec)
    return (
        current.select("_period", raw.alias("raw"), norm.alias("phone"))
        .where(F.col("phone").isNotNull() & (F.col("phone") != ""))
        .groupBy("_period", "phone")
        .agg(F.count_distinct("raw").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") >= 2)
    )


PARSE_FIELDS = (
    "TELF_CLIENTE", "FECHA", "HORA", "RUC", "MONTO_OPERADOR", "MONTO_RP",
    "MONTO_RETAIL", "MONTO_TOTAL", "TOTAL",
)


def parse_failures(periods: DataFrame, snapshot: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Per period and raw field: present values and those failing the load
    rules (phone not 9 digits, invalid date, invalid time on a valid date,
    tax ID not 11 digits, unparsable amount)."""

    def present(c: Column) -> Column:
        t = trim_spaces(c)
        return t.isNotNull() & (t != "")

    tax = tax_id_text(spec)
    date_ok = F.col("_event_date").isNotNull()
    rules: dict[str, tuple[Column, Column]] = {
        spec.phone_field: (
            present(F.col(spec.phone_field)),
            F.length(phone(trim_spaces(spec.phone_field), spec)) != spec.phone_length,
        ),
        spec.date_field: (present(F.col(spec.date_field)), ~date_ok),
        spec.time_field: (present(F.col(spec.time_field)), date_ok & F.col("_event_ts").isNull()),
        "RUC": (present(tax), F.length(F.regexp_replace(tax, "[^0-9]", "")) != spec.tax_id_length),
    }
    for f, _ in spec.money:
        rules[f] = (present(F.col(f)), money(F.col(f), spec.money_scale).isNull())
    aggs = []
    for f in PARSE_FIELDS:
        p, bad = rules[f]
        aggs += [F.count_if(p).alias(f"{f}__present"), F.count_if(p & bad).alias(f"{f}__failed")]
    wide = periods.join(snapshot.groupBy("_period").agg(*aggs), "_period", "left")
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.coalesce(F.col(f"{f}__present"), F.lit(0).cast("long")).alias("present"),
                    F.coalesce(F.col(f"{f}__failed"), F.lit(0).cast("long")).alias("failed"),
                )
                for f in PARSE_FIELDS
            ]
        )
    )
    return wide.select("_period", rows.alias("r")).select("_period", "r.*")


def dedup_loss(periods: DataFrame, snapshot: DataFrame, current: DataFrame, curated: DataFrame) -> DataFrame:
    """Rows per period in snapshot, current and curated layers."""
    out = periods
    for name, df in (("snapshot_rows", snapshot), ("current_rows", current), ("curated_rows", curated)):
        counts = df.groupBy("_period").agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "_period", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return out


def source_file_lineage(
    last_files: DataFrame,
    snapshot: DataFrame,
    current: DataFrame,
    curated: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Rows each file of a period's last-run delivery contributes to every
    layer.  ``last_files`` has one row per such file (period, path)."""
    out = last_files.select(F.col("period").alias("_period"), "path")
    for name, df in (
        ("snapshot_rows", snapshot),
        ("current_rows", current),
        ("curated_rows", curated),
        ("fact_rows", fact),
    ):
        counts = df.groupBy(F.col("_source_file").alias("path")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "path", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return out.select("_period", "path", "snapshot_rows", "current_rows", "curated_rows", "fact_rows")


def history_copies(periods: DataFrame, runs: DataFrame, history: DataFrame) -> DataFrame:
    """Per period: runs, history rows, distinct fingerprints and fingerprints
    loaded by two or more different runs."""
    run_counts = runs.groupBy(F.col("period").alias("_period")).agg(F.count(F.lit(1)).alias("runs"))
    per_hash = history.groupBy("_period", "_record_hash").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("_run_id").alias("r")
    )
    stats = per_hash.groupBy("_period").agg(
        F.sum("n").cast("long").alias("history_rows"),
        F.count(F.lit(1)).alias("distinct_hashes"),
        F.count_if(F.col("r") >= 2).alias("multi_run_hashes"),
    )
    out = periods.join(run_counts, "_period", "left").join(stats, "_period", "left")
    return out.select(
        "_period",
        *[
            F.coalesce(c, F.lit(0).cast("long")).alias(c)
            for c in ("runs", "history_rows", "distinct_hashes", "multi_run_hashes")
        ],
    )


def delivery_timeliness(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per period and delivery: files, records, first and last arrival, and
    days between the period's close (first day of the next month) and the
    last file's arrival.  Lines are counted per file first, so only one row
    per file meets the small file list."""
    per_file = (
        lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    f = files.join(per_file, "file_id", "left")
    out = f.groupBy("period", "delivery").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records"),
        F.min("delivered_ts").cast("timestamp_ntz").alias("first_arrival"),
        F.max("delivered_ts").cast("timestamp_ntz").alias("last_arrival"),
    )
    close = F.add_months(F.to_date(F.concat(F.col("period"), F.lit("-01"))), 1)
    return out.select(
        F.col("period").alias("_period"),
        "delivery",
        "files",
        "records",
        "first_arrival",
        "last_arrival",
        F.datediff(F.to_date("last_arrival"), close).alias("days_after_close"),
    )


IDENTITY = ("TELF_CLIENTE", "FECHA", "HORA", "CLIENTE")


def amount_corrections(recs: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Records whose total amount changed between a delivery and the one it
    replaces, matched on phone, date, time and customer as written.  Amounts are compared as
    numbers, so another spelling of the same amount is no correction.
    Identities that repeat within either delivery are ambiguous and left
    out; ``recs`` are landing records of all deliveries."""
    # One text per identity (fields have no TAB) takes half the memory of four.
    identity = F.concat_ws(TAB, *(F.coalesce(F.col(c), F.lit("")) for c in IDENTITY)).alias("identity")
    rows = recs.select("period", "delivery", identity, money(F.col("MONTO_TOTAL"), spec.money_scale).alias("amount"))
    # All deliveries of an identity meet in one task, which serves both groupings.
    one = (
        rows.repartition("period", "identity")
        .groupBy("period", "delivery", "identity")
        .agg(F.count(F.lit(1)).alias("n"), F.max("amount").alias("amount"))
        .where(F.col("n") == 1)
    )
    both = with_replaced(one, ["identity"], "amount").where("found = 2")
    old, new = F.col("previous"), F.col("current")
    return both.where(~new.eqNullSafe(old)).select(
        F.col("period").alias("_period"),
        "delivery",
        (F.col("delivery") - 1).alias("previous"),
        *[F.nullif(F.get(F.split("identity", TAB, -1), F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(IDENTITY)],
        old.alias("previous_amount"),
        new.alias("amount"),
        (F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast("decimal(19,2)").alias("difference"),
    )
