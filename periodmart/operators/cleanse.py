"""Silver: trimmed, typed, quality-flagged rows, one per normalized key.

Rules flag rows; they never drop or quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodmart.functions.columns import digits, money, phone, trim_spaces
from periodmart.operators.bronze import latest_order
from periodmart.operators.dedup import latest_per_key
from periodmart.spec import (
    CANCELLATIONS,
    EVENT_DATE,
    EVENT_TS,
    INGESTION_TS,
    PERIOD,
    RECORD_HASH,
    RUN_ID,
    SOURCE_FILE,
    TAX_ID_SOURCE,
    FeedSpec,
)

QUALITY = ("dq_phone_present", "dq_phone_length", "dq_date_valid", "dq_key_ok", "dq_score")
KEY = (PERIOD, "phone", "event_date")


def curated_columns(spec: FeedSpec = CANCELLATIONS) -> list[str]:
    """Silver column order."""
    return [
        PERIOD, SOURCE_FILE, INGESTION_TS, RECORD_HASH, "event_date", "event_ts",
        "phone", "tax_id", *spec.money_columns, *spec.text_columns, *QUALITY,
    ]


def raw_name(field: str) -> str:
    """Name under which Silver keeps a trimmed raw field for lineage.  The
    suffix avoids case-insensitive clashes (``TOTAL`` and ``total``)."""
    return f"{field}_raw"


def tax_id_text(spec: FeedSpec = CANCELLATIONS) -> Column:
    """The raw tax ID of the row's own file: the first alias its header has,
    even where that field is empty in this row."""
    out = F.lit(None).cast("string")
    for alias in reversed(spec.tax_id_fields):
        out = F.when(F.col(TAX_ID_SOURCE) == alias, F.col(alias)).otherwise(out)
    return out


def quality_flags(df: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Row-level rules on the normalized phone and the event date.

    ``dq_phone_length`` is NULL for a NULL phone, and so is ``dq_score`` (the
    sum of the three rules as 0/1)."""
    p = F.col("phone")
    present = p.isNotNull() & (p != "")
    length_ok = F.length(p) == spec.phone_length
    date_ok = F.col("event_date").isNotNull()
    df = df.withColumns(
        {
            "dq_phone_present": F.coalesce(present, F.lit(False)),
            "dq_phone_length": length_ok,
            "dq_date_valid": date_ok,
        }
    )
    return df.withColumns(
        {
            "dq_key_ok": F.col("dq_phone_present") & F.col("dq_date_valid"),
            "dq_score": (
                F.col("dq_phone_present").cast("int")
                + F.col("dq_phone_length").cast("int")
                + F.col("dq_date_valid").cast("int")
            ),
        }
    )


def typed(bronze_current: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Bronze current rows trimmed, typed and flagged, before the final
    deduplication.  Keeps the trimmed raw fields as ``<FIELD>_raw``."""
    trimmed = {f: trim_spaces(f) for f in spec.fields}
    cols = [
        F.col(PERIOD),
        F.col(SOURCE_FILE),
        F.col(INGESTION_TS),
        F.col(RECORD_HASH),
        F.col(EVENT_DATE).alias("event_date"),
        F.col(EVENT_TS).alias("event_ts"),
        phone(trimmed[spec.phone_field], spec).alias("phone"),
        digits(trim_spaces(tax_id_text(spec))).alias("tax_id"),
        *[money(trimmed[f], spec.money_scale).alias(c) for f, c in spec.money],
        *[trimmed[f].alias(c) for f, c in spec.text],
        *[trimmed[f].alias(raw_name(f)) for f in spec.fields],
        F.col(TAX_ID_SOURCE),
    ]
    if RUN_ID in bronze_current.columns:
        cols.append(F.col(RUN_ID))
    return quality_flags(bronze_current.select(*cols), spec)


def curated_order() -> list:
    return [
        F.col("event_ts").desc_nulls_last(),
        F.col(RECORD_HASH).desc(),
        F.col(SOURCE_FILE).asc(),
    ]


def event_key(spec: FeedSpec = CANCELLATIONS) -> Column:
    """Hash of a Bronze row's customer event: normalized phone, event date and
    period.  Rows with one raw key have one event."""
    return F.xxhash64(PERIOD, phone(trim_spaces(spec.phone_field), spec), EVENT_DATE)


def latest_events(bronze_current: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """The Bronze rows that Silver keeps: one per (normalized phone, event date,
    period), NULL being one value; the latest event wins, then the greatest
    fingerprint, then the smallest source path.  Spellings of one phone merge
    here."""
    rows = bronze_current.withColumn("_phone", phone(trim_spaces(spec.phone_field), spec))
    return latest_per_key(rows, [PERIOD, "_phone", EVENT_DATE], latest_order()).drop("_phone")


def curate(bronze_current: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Silver rows: the latest of each customer event.  Only the chosen rows are
    typed, so that no row is shuffled with its fields twice."""
    return typed(latest_events(bronze_current, spec), spec)


def curated_view(curated: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """The Silver business columns, without the raw lineage fields."""
    return curated.select(*curated_columns(spec))
