"""Approximate reports for fast dashboards.

* Distinct customers: the load stores one HyperLogLog sketch per period
  (DataSketches, built into Spark); reports merge those and read no rows.
* Amount quantiles: ``percentile_approx`` per period; its rank error is
  1/accuracy of the period's row count.
* Heavy-hitter phones: a frequent-items sketch per period, merged over all
  periods, so that no record is shuffled by its phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.functions.columns import phone, trim_spaces
from periodmart.plans.stored import stored_layers
from periodmart.spec import CANCELLATIONS, FeedSpec

QUANTILE_ACCURACY = 10_000
# Items that a frequent-items sketch tracks.  A count is off by at most about
# 3.5 / TRACKED of all records.
TRACKED = 1 << 14


def approx_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Approximate distinct non-blank phones per period from its sketch, plus
    one row with ``_period`` NULL for all periods together."""
    per_period = sketches.select("_period", F.hll_sketch_estimate("sketch").alias("customers"))
    overall = sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias("_period"), F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0).cast("long")).alias("customers")
    )
    return per_period.unionByName(overall)


def approx_amount_quantiles(curated: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per period."""
    q = F.percentile_approx("amount_total", [0.5, 0.9, 0.99], accuracy)
    return (
        curated.where(F.col("amount_total").isNotNull())
        .groupBy("_period")
        .agg(q.alias("q"))
        .select(
            "_period",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def heavy_hitters(records: DataFrame, key: str, share: float = 0.01, group: str = "_period", tracked: int = TRACKED) -> DataFrame:
    """Keys that hold at least ``share`` of all rows, with approximate counts.

    Each ``group`` has a sketch of its own, and the sketches are merged.  NULL
    and blank keys count towards the total only."""
    text = F.coalesce(F.col(key), F.lit("")).alias(key)
    sketch = F.expr(f"approx_top_k_accumulate(`{key}`, {tracked})").alias("sketch")
    per_group = records.select(group, text).groupBy(group).agg(F.count("*").alias("n"), sketch)
    # One group of all, which an empty table doesn't have.
    merged = per_group.groupBy(F.lit(0).alias("all")).agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    items = merged.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(1 / share) + 2})")).alias("found"))
    found = items.select(F.col("found.item").alias(key), F.col("found.count").alias("records"), "n")
    return found.where((F.col(key) != "") & (F.col("records") >= share * F.col("n"))).drop("n")


def approx_top_customers(snapshot: DataFrame, spec: FeedSpec = CANCELLATIONS, share: float = 0.01) -> DataFrame:
    """Phones (normalized, blank excluded) carrying at least ``share`` of all
    snapshot records."""
    p = phone(trim_spaces(spec.phone_field), spec)
    return heavy_hitters(snapshot.select("_period", p.alias("phone")), "phone", share)


def approx_distinct_customers_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct customers per period and overall."""
    return approx_distinct_customers(stored_layers(spark, base).customer_sketches)


def approx_amount_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate amount quantiles per period."""
    return approx_amount_quantiles(stored_layers(spark, base).curated)


def approx_top_customers_job(spark: SparkSession, base: str) -> DataFrame:
    """Heavy-hitter phones over all stored loads."""
    return approx_top_customers(stored_layers(spark, base).snapshot)
