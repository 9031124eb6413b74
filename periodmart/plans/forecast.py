"""Next-month forecast of cancellations and amount per sales channel.

Channels are grouped by their folded spelling (case and white space
ignored), so spelling variants of one channel form one series.  Each series
is fitted with an ordinary least-squares line over the period index
(built-in ``regr_slope`` / ``regr_intercept`` aggregates, one pass, no
Python) and extended one month past the last loaded period; forecasts are
floored at zero.  Periods where a channel has no events count as zero, so a
channel that stopped sending events trends down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.functions.columns import month_index, period_of_index
from periodmart.plans.stored import stored_layers
from periodmart.plans.reports import _fact_totals, _join_dim, fold_channel


def channel_series(fact: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Events and amount per folded channel and month index ``t``, with
    zeros for months between a channel's first period and the last period
    of the data."""
    t = _join_dim(_fact_totals(fact, ["sk_channel"]), dim_channel, "sk_channel", ["channel"])
    t = t.withColumn("channel", fold_channel(F.col("channel")))
    per = t.groupBy(month_index("_period").alias("t"), "channel").agg(
        F.sum("events").cast("double").alias("events"),
        F.sum("amount_total").cast("double").alias("amount"),
    )
    last_t = per.agg(F.max("t")).first()[0]
    if last_t is None:
        return per
    months = per.groupBy("channel").agg(F.min("t").alias("first_t")).select(
        "channel", F.explode(F.sequence(F.col("first_t"), F.lit(last_t))).alias("t")
    )
    known = per.select(F.col("channel").alias("_channel"), F.col("t").alias("_t"), "events", "amount")
    same = F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("t") == F.col("_t"))
    out = months.join(known, same, "left")
    return out.select(
        "channel",
        "t",
        F.coalesce("events", F.lit(0.0)).alias("events"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def forecast_next(series: DataFrame) -> DataFrame:
    """Least-squares trend per channel, evaluated one month after the last
    month of all series (a scalar read once on the driver)."""
    last_t = series.agg(F.max("t")).first()[0]
    fit = series.groupBy("channel").agg(
        F.count(F.lit(1)).alias("periods_used"),
        F.regr_slope("events", "t").alias("b_events"),
        F.regr_intercept("events", "t").alias("a_events"),
        F.regr_slope("amount", "t").alias("b_amount"),
        F.regr_intercept("amount", "t").alias("a_amount"),
        F.avg("events").alias("mean_events"),
        F.avg("amount").alias("mean_amount"),
    )
    nxt = F.lit((last_t if last_t is not None else 0) + 1)
    events = F.coalesce(F.col("a_events") + F.col("b_events") * nxt, F.col("mean_events"))
    amount = F.coalesce(F.col("a_amount") + F.col("b_amount") * nxt, F.col("mean_amount"))
    return fit.select(
        "channel",
        period_of_index(nxt).alias("forecast_period"),
        "periods_used",
        F.round(F.greatest(events, F.lit(0.0)), 2).alias("events_forecast"),
        F.greatest(amount, F.lit(0.0)).cast("decimal(28,2)").alias("amount_forecast"),
        F.lit("linear_trend").alias("method"),
    )


def forecast_cancellations(fact: DataFrame, dim_channel: DataFrame) -> DataFrame:
    return forecast_next(channel_series(fact, dim_channel))


def forecast_cancellations_job(spark: SparkSession, base: str) -> DataFrame:
    """Forecast of next month's events and amount per channel."""
    lay = stored_layers(spark, base)
    return forecast_cancellations(lay.fact, lay.dim("dim_channel"))
