"""Curated events without personal data, for people outside the team."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.spec import PERIOD


def shareable_events(curated: DataFrame, key: bytes) -> DataFrame:
    """Events with tokens in place of phones and tax IDs.

    A token is an HMAC-SHA-256 under ``key``: equal values have equal tokens,
    and without the key nobody can test guesses.  The key travels inside the
    function that tasks run.  As a literal it would show in query plans and
    event logs.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")

    def keyed(kind: bytes):
        def tokens(values: pa.Array) -> pa.Array:
            sign = lambda v: hmac.new(key, kind + v.encode(), hashlib.sha256).hexdigest()
            return pa.array([sign(v) if v else None for v in values.to_pylist()], pa.string())

        return F.arrow_udf(tokens, "string")

    return curated.select(
        PERIOD, "event_date", "channel", "status", "amount_total",
        keyed(b"customer:")("phone").alias("customer_token"), keyed(b"dealer:")("tax_id").alias("dealer_token"),
    )
