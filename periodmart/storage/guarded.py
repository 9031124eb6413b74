"""Load deliveries as they arrive, but hold back faulty ones.

A delivery is judged as a whole before anything is written: by its headers,
and by its size against the delivery that it would replace.  One held back
changes no stored row, so an empty re-send never wipes a period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.plans.audits import header_check
from periodmart.plans.restatements import restatement_audit
from periodmart.sources.landing import file_catalog
from periodmart.spec import CANCELLATIONS, PERIOD, FeedSpec
from periodmart.storage.backfill import Backfill
from periodmart.storage.warehouse import Warehouse

VERDICTS = "control/deliveries"
VERDICT = f"{PERIOD} string, delivery int, records long, replaces int, accepted boolean, reasons array<string>, standing int"


def judge(deliveries: list[tuple[str, int, int, bool]], least_share: float) -> list[tuple]:
    """Verdicts on (period, delivery, records, headers fine), in order of
    delivery.  ``standing`` is the delivery that stands afterwards."""
    standing: dict[str, tuple[int, int]] = {}
    found = []
    for period, delivery, records, fine in sorted(deliveries):
        replaces, size = standing.get(period, (None, 0))
        faults = {"header": not fine, "empty": records == 0, "shrunk": 0 < records < least_share * size}
        reasons = [name for name, fault in faults.items() if fault]
        if not reasons:
            standing[period] = (delivery, records)
        found.append((period, delivery, records, replaces, not reasons, reasons, standing.get(period, (None, 0))[0]))
    return found


def guarded_load(
    files: DataFrame, lines: DataFrame, wh: Warehouse, least_share: float = 0.5, spec: FeedSpec = CANCELLATIONS
) -> DataFrame:
    """Take acceptable deliveries through all layers, and record every verdict.

    A delivery is held back if a header is invalid, if it has no records, or
    if it has fewer than ``least_share`` of those it would replace.  Returns a
    row per delivery with the curated rows and amount that stand after it."""
    checked = header_check(file_catalog(files, lines, spec), spec).groupBy("file_id").agg(F.every("ok").alias("ok"))
    sizes = lines.where("line_no > 1 and line != ''").groupBy("file_id").agg(F.count("*").alias("n"))
    each = files.join(checked, "file_id").join(sizes, "file_id", "left").groupBy("period", "delivery").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("records"), F.every("ok").alias("ok"), F.max("delivered_ts").alias("run_ts")
    )
    # One row per delivery: a few a period.
    seen = {(r.period, r.delivery): r for r in each.collect()}
    verdicts = judge([(r.period, r.delivery, r.records, r.ok) for r in seen.values()], least_share)
    spark = wh.spark
    table = spark.createDataFrame(verdicts, VERDICT)
    table.write.mode("overwrite").parquet(wh.path(VERDICTS))

    accepted = sorted((delivery, period) for period, delivery, *_, fine, _, _ in verdicts if fine)
    runs = [(n, period, delivery, seen[period, delivery].run_ts) for n, (delivery, period) in enumerate(accepted, 1)]
    runs = spark.createDataFrame(runs, "run_id long, period string, delivery int, run_ts timestamp_ntz")
    Backfill(files, lines, runs, wh, spec).run()
    history = wh.read("history")
    columns = (PERIOD, "delivery", "records", "replaces", "accepted", "reasons")
    if history is None:
        return table.select(*columns, F.lit(0).cast("long").alias("curated_rows"), F.lit(0).cast("decimal(28,2)").alias("amount_total"))
    states = restatement_audit(runs, history, spec).select(PERIOD, F.col("delivery").alias("standing"), "events", "amount_total")
    out = table.join(states, [PERIOD, "standing"], "left")
    return out.select(
        *columns, F.coalesce("events", F.lit(0).cast("long")).alias("curated_rows"),
        F.coalesce("amount_total", F.lit(0)).cast("decimal(28,2)").alias("amount_total"),
    )
