"""Gold: a per-period star schema with deterministic hash keys.

Dimension keys are hashes of the member's values, so the fact computes its
foreign keys by hashing the same columns: building the fact needs no lookup
join and no shuffle.  Dimensions are ``distinct`` projections, which Spark
plans as a partial (map-side) aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.functions.columns import hash_key
from periodmart.spec import CANCELLATIONS, INGESTION_TS, PERIOD, RECORD_HASH, SOURCE_FILE, FeedSpec

REQUIRED = ("phone", "event_date")

DIM_COLUMNS = {
    "dim_date": ["event_date", "sk_date", "year", "month", "day", "year_month", "weekday", "iso_week", PERIOD],
    "dim_customer": ["phone", "sk_customer", PERIOD],
    "dim_entity": ["tax_id", "entity", "sk_entity", PERIOD],
    "dim_channel": ["channel", "sk_channel", PERIOD],
}


def fact_columns(spec: FeedSpec = CANCELLATIONS) -> list[str]:
    return [
        "fact_id", "sk_date", "sk_customer", "sk_entity", "sk_channel",
        "event_date", "phone", "event_ts", *spec.money_columns, "event_count",
        RECORD_HASH, SOURCE_FILE, INGESTION_TS, PERIOD,
    ]


def require_columns(df: DataFrame, names: Sequence[str] = REQUIRED) -> None:
    """Fail before any write when required columns are missing, naming all."""
    have = {c.lower() for c in df.columns}
    missing = [n for n in names if n.lower() not in have]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def _blank_to_null(c):
    return F.when(c != "", c)


def dim_date(curated: DataFrame) -> DataFrame:
    """Distinct valid event dates per period (no gap filling) with calendar
    attributes; the year is the calendar year, the week the ISO week."""
    d = F.col("event_date")
    return (
        curated.select("event_date", PERIOD)
        .where(d.isNotNull())
        .distinct()
        .select(
            "event_date",
            hash_key(d).alias("sk_date"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            F.date_format(d, "yyyy-MM").alias("year_month"),
            F.date_format(d, "EEE").alias("weekday"),
            F.weekofyear(d).alias("iso_week"),
            PERIOD,
        )
    )


def dim_customer(curated: DataFrame) -> DataFrame:
    """Distinct non-blank normalized phones per period, any length."""
    p = F.col("phone")
    return (
        curated.select("phone", PERIOD)
        .where(p.isNotNull() & (p != ""))
        .distinct()
        .select("phone", hash_key(p).alias("sk_customer"), PERIOD)
    )


def dim_entity(curated: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Distinct (tax ID, name) pairs per period, blank as NULL, NULLs kept as
    members; one tax ID with two spellings is two members."""
    tax = _blank_to_null(F.col("tax_id"))
    ent = _blank_to_null(F.col(spec.entity_column))
    return (
        curated.select(tax.alias("tax_id"), ent.alias("entity"), PERIOD)
        .distinct()
        .select("tax_id", "entity", hash_key("tax_id", "entity").alias("sk_entity"), PERIOD)
    )


def dim_channel(curated: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """Distinct channel values per period, case-sensitive, blank as NULL and
    NULL kept as one member."""
    ch = _blank_to_null(F.col(spec.channel_column))
    return (
        curated.select(ch.alias("channel"), PERIOD)
        .distinct()
        .select("channel", hash_key("channel").alias("sk_channel"), PERIOD)
    )


def fact(curated: DataFrame, spec: FeedSpec = CANCELLATIONS) -> DataFrame:
    """One fact per curated row, rows failing quality rules included."""
    require_columns(curated)
    return curated.select(
        hash_key("phone", "event_date", "event_ts", PERIOD).alias("fact_id"),
        hash_key("event_date").alias("sk_date"),
        hash_key("phone").alias("sk_customer"),
        hash_key("tax_id", spec.entity_column).alias("sk_entity"),
        hash_key(spec.channel_column).alias("sk_channel"),
        "event_date",
        "phone",
        "event_ts",
        *spec.money_columns,
        F.lit(1).alias("event_count"),
        RECORD_HASH,
        SOURCE_FILE,
        INGESTION_TS,
        PERIOD,
    )


def star(curated: DataFrame, spec: FeedSpec = CANCELLATIONS) -> dict[str, DataFrame]:
    """The four dimensions and the fact, checked for required columns first."""
    require_columns(curated)
    return {
        "dim_date": dim_date(curated),
        "dim_customer": dim_customer(curated),
        "dim_entity": dim_entity(curated, spec),
        "dim_channel": dim_channel(curated, spec),
        "fact": fact(curated, spec),
    }
