"""Small feeds built inside tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

FILE_SCHEMA = "file_id long, period string, delivery int, path string, delivered_ts timestamp_ntz"
LINE_SCHEMA = "file_id long, line_no int, line string"
RUN_SCHEMA = "run_id long, period string, delivery int, run_ts timestamp_ntz, trigger string"


def feed(spark: SparkSession, files: list[dict], runs: list[tuple]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feed tables from ``files`` (dicts with id, period, delivery, lines)
    and ``runs`` ((run_id, period, delivery) in order)."""
    base = dt.datetime(2025, 4, 1, 8, 0)
    frows, lrows = [], []
    for f in files:
        y, m = f["period"].split("-")
        path = f.get("path") or f"landing/cancellations/{y}/{m}/file_{f['id']}.tsv"
        frows.append((f["id"], f["period"], f["delivery"], path, base + dt.timedelta(hours=f["id"])))
        for i, line in enumerate(f["lines"], start=1):
            lrows.append((f["id"], i, line))
    rrows = [
        (rid, period, delivery, base + dt.timedelta(days=1, hours=rid), "scheduled")
        for rid, period, delivery in runs
    ]
    return (
        spark.createDataFrame(frows, FILE_SCHEMA).coalesce(1),
        spark.createDataFrame(lrows, LINE_SCHEMA).coalesce(1),
        spark.createDataFrame(rrows, RUN_SCHEMA).coalesce(1),
    )


GOLDEN_HEADER = "TELF_CLIENTE\tFECHA\tHORA\tMONTO_TOTAL\tRUC\tENTIDAD\tCANAL"
# Twelve made-up cancellation records exercising every cleansing and
# deduplication rule (period 2025-03).
GOLDEN_ROWS = [
    "987654321\t05/03/2025\t09:00\t10,50\t20-111\tAlfa\tTienda",
    "987654321\t05/03/2025\t18:30\t20,00\t20-111\tAlfa\tTienda",
    "+51 987 654 321\t05/03/2025\t19:00\t30.00\t20111\tAlfa\t Tienda ",
    "987654321\t06/03/2025\t08:00\t12,345\t20-111\tAlfa\tWeb",
    "912345678\t06/03/2025\t\t5\t20222\tBeta\tWeb",
    "912345678\t06/03/2025\t00:01\t1.234,56\t20222\tBeta\tWeb",
    "4567890\t07/03/2025\t10:00\t-7,25\t20222\tBeta\t",
    "\t07/03/2025\t11:00\t1\t\t\tWeb",
    "\t07/03/2025\t12:00\t2\t\t\tWeb",
    "n/a\t07/03/2025\t13:00\t4\ts/n\t\t ",
    "955555555\t31/02/2025\t10:00\t8\t20111\tAlfa\tTienda",
    "966666666\t28/02/2025\t23:59\t100\t20111\tAlfa SAC\tTienda",
]


def golden(spark: SparkSession):
    files = [{"id": 1, "period": "2025-03", "delivery": 1, "lines": [GOLDEN_HEADER, *GOLDEN_ROWS]}]
    return feed(spark, files, [(1, "2025-03", 1)])
