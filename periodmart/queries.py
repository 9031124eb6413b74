"""Ready-to-run jobs over a folder holding the feed tables.

Each function takes a ``SparkSession`` and the folder with ``feed_files``,
``feed_lines`` and ``load_runs`` (Parquet) and returns a lazy DataFrame.
Layer and report jobs describe the state after every load run has been
applied (each period holds its last run) as one Spark plan; jobs whose point
is storage (history, snapshot, backfill, resume) write the layers and report
what is stored.  Layer and report jobs with a ``period`` argument read only
that period's partitions when it is given.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.operators import bronze
from periodmart.operators.star import DIM_COLUMNS, fact_columns
from periodmart.plans import audits, reports, sharing
from periodmart.plans.layers import Layers
from periodmart.plans.stored import StoredLayers, bronze_view, register_views, stored_layers
from periodmart.functions.columns import pct
from periodmart.session import as_table, fresh_folder
from periodmart.sources import landing
from periodmart.spec import CANCELLATIONS
from periodmart.storage.backfill import Backfill
from periodmart.storage.guarded import guarded_load as load_guarded
from periodmart.storage.warehouse import Warehouse


def _feed(spark: SparkSession, base: str) -> Layers:
    """The feed tables (and the lazy layer plan over them)."""
    return Layers.read(spark, base)


def _layers(spark: SparkSession, base: str, period: str | None = None) -> StoredLayers:
    """The stored layers, after applying any pending load runs."""
    return stored_layers(spark, base, period=period)


# ----------------------------------------------------------- landing


def landing_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every landing file, read by its own header."""
    files, lines, _ = landing.read_feed(spark, base)
    return landing.landing_scan(files, lines)


def header_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Header fields of every landing file, raw and normalized."""
    files, lines, _ = landing.read_feed(spark, base)
    return audits.header_normalization(files, lines)


def header_check(spark: SparkSession, base: str) -> DataFrame:
    """Header validation of every landing file."""
    lay = _feed(spark, base)
    return audits.header_check(lay.catalog)


def malformed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    lay = _feed(spark, base)
    return audits.malformed_lines(lay.lines, lay.catalog)


def delivery_diff(spark: SparkSession, base: str) -> DataFrame:
    """Re-deliveries compared with the delivery they replace."""
    lay = _feed(spark, base)
    recs = landing.records(lay.lines, lay.catalog)
    return audits.delivery_diff(lay.files, recs)


# ------------------------------------------------------------ layers


def ingest_period(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    """Bronze current rows of every period's last run."""
    return bronze_view(_layers(spark, base, period))


def curate_period(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    """Silver curated rows of every period."""
    return _layers(spark, base, period).curated


def model_period(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    """Gold event facts of every period."""
    return _layers(spark, base, period).fact.select(*fact_columns(CANCELLATIONS))


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).dim("dim_date").select(*DIM_COLUMNS["dim_date"])


def dim_customer(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).dim("dim_customer").select(*DIM_COLUMNS["dim_customer"])


def dim_entity(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).dim("dim_entity").select(*DIM_COLUMNS["dim_entity"])


def dim_channel(spark: SparkSession, base: str) -> DataFrame:
    return _layers(spark, base).dim("dim_channel").select(*DIM_COLUMNS["dim_channel"])


# ----------------------------------------------------------- reports


def period_profile(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    return reports.period_profile(_layers(spark, base, period).curated)


def top_customers(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    return reports.top_customers(_layers(spark, base, period).curated)


def daily_totals(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    return reports.daily_totals(_layers(spark, base, period).fact)


def channel_totals(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    lay = _layers(spark, base, period)
    return reports.channel_totals(lay.fact, lay.dim("dim_channel"))


#: Sums facts per channel key before the join, then adds up the levels.
CHANNEL_SUBTOTALS = """
WITH totals AS (
  SELECT _period, sk_channel, count(*) AS events, sum(coalesce(amount_total, 0)) AS amount
  FROM cancellations_fact GROUP BY _period, sk_channel
)
SELECT CASE grouping_id(t._period, c.channel) WHEN 0 THEN 'channel' WHEN 1 THEN 'period' ELSE 'all' END AS level,
       t._period, c.channel, sum(t.events) AS events, CAST(sum(t.amount) AS DECIMAL(28, 2)) AS amount_total
FROM totals t
LEFT JOIN cancellations_dim_channel c ON c.sk_channel = t.sk_channel AND c._period = t._period
GROUP BY ROLLUP (t._period, c.channel)
"""


def channel_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Events and amount per channel with a row for each period and one for all,
    asked in SQL.  The layers stay registered as ``cancellations_*`` views for
    further statements."""
    register_views(_layers(spark, base), prefix="cancellations_")
    return spark.sql(CHANNEL_SUBTOTALS)


def top_entities(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    lay = _layers(spark, base, period)
    return reports.top_entities(lay.fact, lay.dim("dim_entity"))


def period_kpis(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    return reports.period_kpis(_layers(spark, base, period).fact)


def key_quality(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    return reports.key_quality(_layers(spark, base, period).curated)


def duplicate_keys(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    return reports.duplicate_keys(_layers(spark, base, period).typed)


def reconcile_layers(spark: SparkSession, base: str, period: str | None = None) -> DataFrame:
    lay = _layers(spark, base, period)
    return reports.reconcile_layers(lay.periods, lay.curated, lay.fact)


def reconcile_amounts(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    return reports.reconcile_amounts(lay.periods, lay.curated, lay.fact, lay.dim("dim_channel"))


def phone_spellings(spark: SparkSession, base: str) -> DataFrame:
    return audits.phone_spellings(_layers(spark, base).current)


def late_events(spark: SparkSession, base: str) -> DataFrame:
    return reports.late_events(_layers(spark, base).curated)


def parse_failures(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    return audits.parse_failures(lay.periods, lay.snapshot)


def entity_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return reports.entity_name_variants(_layers(spark, base).curated)


def channel_variants(spark: SparkSession, base: str) -> DataFrame:
    return reports.channel_variants(_layers(spark, base).curated)


def dq_score_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.dq_score_distribution(_layers(spark, base).curated)


def rule_failure_rates(spark: SparkSession, base: str) -> DataFrame:
    return reports.rule_failure_rates(_layers(spark, base).curated)


def orphan_fact_keys(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    return reports.orphan_fact_keys(lay.fact, lay.star)


def dimension_key_check(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    return reports.dimension_key_check(lay.curated, lay.star)


def cross_period_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return reports.cross_period_duplicates(_layers(spark, base).curated)


def channel_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    return reports.channel_daily_totals(lay.fact, lay.dim("dim_channel"))


def entity_channel_totals(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    return reports.entity_channel_totals(lay.fact, lay.dim("dim_entity"), lay.dim("dim_channel"))


def weekday_totals(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    return reports.weekday_totals(lay.fact, lay.dim("dim_date"))


def iso_week_totals(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    return reports.iso_week_totals(lay.fact, lay.dim("dim_date"))


def status_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.status_totals(_layers(spark, base).curated)


def new_customers_by_period(spark: SparkSession, base: str) -> DataFrame:
    return reports.new_customers_by_period(_layers(spark, base).dim("dim_customer"))


def repeat_customers(spark: SparkSession, base: str) -> DataFrame:
    return reports.repeat_customers(_layers(spark, base).curated)


def period_kpi_change(spark: SparkSession, base: str) -> DataFrame:
    return reports.period_kpi_change(reports.period_kpis(_layers(spark, base).fact))


def top_customers_all_periods(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_customers_all_periods(_layers(spark, base).curated)


def dealer_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return reports.dealer_scorecard(_layers(spark, base).curated)


def channel_quality(spark: SparkSession, base: str) -> DataFrame:
    return reports.channel_quality(_layers(spark, base).curated)


def dedup_loss(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    return audits.dedup_loss(lay.periods, lay.snapshot, lay.current, lay.curated)


def source_file_lineage(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    last_files = landing.run_files(lay.catalog, lay.last_runs).select("period", "path")
    return audits.source_file_lineage(last_files, lay.snapshot, lay.current, lay.curated, lay.fact)


def history_copies(spark: SparkSession, base: str) -> DataFrame:
    lay = _layers(spark, base)
    return audits.history_copies(lay.periods, lay.runs, lay.history)


def fact_enriched_view(spark: SparkSession, base: str) -> DataFrame:
    """The denormalized star view as a lazy plan (not stored)."""
    lay = _layers(spark, base)
    s = lay.star
    return reports.fact_enriched(s["fact"], s["dim_date"], s["dim_customer"], s["dim_entity"], s["dim_channel"])


# ----------------------------------------------------------- storage

LAYER_NAMES = (
    "history", "snapshot", "current", "curated",
    "dim_date", "dim_customer", "dim_entity", "dim_channel", "fact",
)


def _backfilled(spark: SparkSession, base: str) -> tuple[Warehouse, Layers]:
    """The feed's own warehouse after every load run."""
    stored = stored_layers(spark, base)
    return stored.wh, stored.feed


def replay_load_runs(spark: SparkSession, base: str) -> DataFrame:
    """Apply every load run in run order to stored tables; rows per layer and
    period."""
    wh, lay = _backfilled(spark, base)
    return wh.row_counts(LAYER_NAMES, lay.periods)


def history_append(spark: SparkSession, base: str) -> DataFrame:
    """Stored Bronze history after all runs: rows and distinct fingerprints
    per run."""
    wh, lay = _backfilled(spark, base)
    hist = wh.read("history")
    per_run = hist.groupBy(F.col("_run_id").cast("long").alias("run_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_record_hash").alias("distinct_hashes")
    )
    runs = lay.runs.select(
        "run_id",
        F.col("period").alias("_period"),
        "delivery",
        F.col("run_ts").cast("timestamp_ntz").alias("_ingestion_ts"),
    )
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id", "_period", "delivery", "_ingestion_ts",
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce("distinct_hashes", F.lit(0).cast("long")).alias("distinct_hashes"),
    )


def snapshot_overwrite(spark: SparkSession, base: str) -> DataFrame:
    """Stored Bronze snapshot after all runs: each period's last run, rows
    and distinct fingerprints."""
    wh, lay = _backfilled(spark, base)
    snap = wh.read("snapshot")
    stats = snap.groupBy("_period").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_record_hash").alias("distinct_hashes")
    )
    last = lay.last_runs.select(F.col("period").alias("_period"), "run_id", "delivery")
    out = last.join(stats, "_period", "left")
    return out.select(
        "_period", "run_id", "delivery",
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce("distinct_hashes", F.lit(0).cast("long")).alias("distinct_hashes"),
    )


def monthly_close(spark: SparkSession, base: str) -> DataFrame:
    """Month-end control row per period after all runs: last run, layer
    counts, amount and key quality, from the stored tables."""
    wh, lay = _backfilled(spark, base)
    last = lay.last_runs.select(F.col("period").alias("_period"), "run_id", "delivery")
    raw = wh.read("snapshot").groupBy("_period").agg(F.count(F.lit(1)).alias("raw_rows"))
    cur = wh.read("curated").groupBy("_period").agg(
        F.count(F.lit(1)).alias("curated_rows"), F.count_if(F.col("dq_key_ok")).alias("_ok")
    )
    fact = wh.read("fact").groupBy("_period").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(F.coalesce("amount_total", F.lit(0))).cast("decimal(28,2)").alias("amount_total"),
    )
    out = last.join(raw, "_period", "left").join(cur, "_period", "left").join(fact, "_period", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "_period",
        "run_id",
        "delivery",
        F.coalesce("raw_rows", zero).alias("raw_rows"),
        F.coalesce("curated_rows", zero).alias("curated_rows"),
        F.coalesce("fact_rows", zero).alias("fact_rows"),
        F.coalesce("amount_total", F.lit(0).cast("decimal(28,2)")).alias("amount_total"),
        pct(F.coalesce("_ok", zero), F.coalesce("curated_rows", zero)).alias("key_ok_pct"),
    )


def fact_enriched(spark: SparkSession, base: str) -> DataFrame:
    """The denormalized star view, written as a period-partitioned table."""
    path = fresh_folder(spark, "fact_enriched")
    fact_enriched_view(spark, base).write.partitionBy("_period").parquet(path)
    return spark.read.parquet(path).select(
        "fact_id", F.col("_period").cast("string").alias("_period"), "event_date", "event_ts",
        "year_month", "weekday", "customer_phone", "tax_id", "entity", "channel", "amount_total",
    )


def delivery_timeliness(spark: SparkSession, base: str) -> DataFrame:
    """How late each delivery arrived after its period closed."""
    files, lines, _ = landing.read_feed(spark, base)
    return audits.delivery_timeliness(files, lines)


def amount_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Records whose amount a re-delivery corrected, with old and new amounts."""
    lay = _feed(spark, base)
    recs = landing.records(lay.lines, lay.catalog)
    return audits.amount_corrections(recs)


# ------------------------------------------- dealers and customers


# --------------------------------------------- history and sharing


def shareable_events(spark: SparkSession, base: str, key: bytes | None = None) -> DataFrame:
    """Events without personal data, exported by period.  The secret key is
    taken from $PERIODMART_SHARING_KEY; without one, this export has a key of
    its own, and its tokens match those of no other."""
    if key is None:
        key = os.environ.get("PERIODMART_SHARING_KEY", "").encode() or secrets.token_bytes(32)
    path = fresh_folder(spark, "shareable")
    found = sharing.shareable_events(_layers(spark, base).curated, key)
    found.write.partitionBy("_period").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def period_report_pack(spark: SparkSession, base: str, period: str = "2025-03") -> DataFrame:
    """The monthly reports of one period as one table of figures."""
    keys = {
        top_customers: ("phone",), daily_totals: ("event_date",), channel_totals: ("channel",), top_entities: ("tax_id", "entity"),
        period_kpis: (), key_quality: (), duplicate_keys: ("phone", "event_date"), reconcile_layers: (),
    }
    return reports.figures({report.__name__: (report(spark, base, period), names) for report, names in keys.items()})


def guarded_load(spark: SparkSession, base: str, least_share: float = 0.5) -> DataFrame:
    """Load all deliveries in order but hold back faulty ones; one row each."""
    files, lines, _ = landing.read_feed(spark, base)
    return load_guarded(files, lines, Warehouse(spark, fresh_folder(spark, "guarded")), least_share)
