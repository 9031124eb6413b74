"""Small mergeable summaries that stand in for rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.spec import PERIOD

# 2^16 registers: relative standard error about 0.4%.
HLL_LG_K = 16


def customer_sketches(curated: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One sketch per period of its distinct phones, blank ones excluded."""
    sketch = F.hll_sketch_agg("phone", lg_k).alias("sketch")
    return curated.where(F.col("phone") != "").groupBy(PERIOD).agg(sketch).select("sketch", PERIOD)
