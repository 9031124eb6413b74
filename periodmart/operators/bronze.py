"""Bronze: landing records stamped with lineage, parsed event time and a
record fingerprint, and the current (latest per raw key) view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.functions.columns import event_date, event_ts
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

LINEAGE = (PERIOD, SOURCE_FILE, INGESTION_TS, EVENT_DATE, EVENT_TS, RECORD_HASH)


def bronze_columns(spec: FeedSpec = CANCELLATIONS) -> list[str]:
    """Bronze column order: lineage, then the canonical fields."""
    return [*LINEAGE, *spec.fields]


def stamp(
    recs: DataFrame,
    spec: FeedSpec = CANCELLATIONS,
    load_ts: str = "run_ts",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Stamp landing records for Bronze.

    ``recs`` comes from ``sources.landing.records`` and carries the load time
    in column ``load_ts`` (the run's start, so every row of one load shares
    one value) and, when present, ``run_id``.  Adds ``_period`` (the
    delivery's period, never derived from event dates), ``_source_file``,
    ``_ingestion_ts`` and the strictly parsed ``_event_date`` / ``_event_ts``;
    ``extra`` columns of ``recs`` are kept at the end.
    """
    out = [
        F.col("period").alias(PERIOD),
        F.col("path").alias(SOURCE_FILE),
        F.col(load_ts).cast("timestamp_ntz").alias(INGESTION_TS),
        event_date(spec.date_field, spec).alias(EVENT_DATE),
        event_ts(spec.date_field, spec.time_field, spec).alias(EVENT_TS),
        F.col(RECORD_HASH),
        *spec.fields,
        F.col(TAX_ID_SOURCE),
    ]
    if "run_id" in recs.columns:
        out.append(F.col("run_id").alias(RUN_ID))
    out += [F.col(c) for c in extra]
    return recs.select(*out)


def latest_order() -> list:
    """Latest event first (no time last), then the greatest fingerprint, then
    the smallest source path."""
    return [
        F.col(EVENT_TS).desc_nulls_last(),
        F.col(RECORD_HASH).desc(),
        F.col(SOURCE_FILE).asc(),
    ]


def current(bronze: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Latest row per raw key: the phone exactly as written, the event date
    and the period.  Spellings of one phone stay apart here."""
    # The period comes first, so that rows leave sorted by stored partition.
    keys = [PERIOD, *spec.raw_key, EVENT_DATE]
    return latest_per_key(bronze, keys, latest_order())
