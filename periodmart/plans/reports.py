"""Reports over the curated (Silver) rows and the star schema (Gold).

Every report works on all periods at once, grouped by ``_period``; to report
one period, filter its inputs first (the filter reaches the Parquet scan as a
partition filter).  Aggregations run partially on the map side before any
shuffle, fact-to-dimension joins aggregate the facts to (period, key) first,
and top-k per period keeps at most k rows per map task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodmart.functions.columns import month_index, pct, period_of_index

MONEY_SUM = "decimal(28,2)"


def _amount(c: str = "amount_total") -> Column:
    """Sum of an amount with NULL as 0, as decimal(28,2)."""
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast(MONEY_SUM)


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _non_blank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows of each group in ``order`` (which ends in a total
    tie-break).  Planned as a ``WindowGroupLimit`` before and after the
    shuffle, so no task holds more than k rows per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def _with_periods(periods: DataFrame, df: DataFrame, zeros: dict[str, str]) -> DataFrame:
    """Left-join per-period results onto every period, filling zeros."""
    out = periods.join(df, "_period", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(t)) for c, t in zeros.items()})


def _fact_totals(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Facts pre-aggregated to (period, keys): events and amount."""
    return fact.groupBy("_period", *keys).agg(
        F.count(F.lit(1)).alias("events"), _amount().alias("amount_total")
    )


def _totals_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate pre-aggregated totals by dimension attributes."""
    return df.groupBy("_period", *keys).agg(
        F.sum("events").cast("long").alias("events"),
        F.sum("amount_total").cast(MONEY_SUM).alias("amount_total"),
    )


# ---------------------------------------------------------------- Silver


def period_profile(curated: DataFrame) -> DataFrame:
    """Per period: rows, distinct phones ('' counts), first and last date."""
    return curated.groupBy("_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("phone").alias("distinct_phones"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def top_customers(curated: DataFrame, k: int = 50) -> DataFrame:
    """The k phones with most curated events per period; NULL and '' are
    groups; ties by phone ascending, NULL last."""
    counts = curated.groupBy("_period", "phone").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("phone").asc_nulls_last()]
    return top_per_group(counts, ["_period"], order, k).select("_period", "phone", "events")


def key_quality(curated: DataFrame) -> DataFrame:
    """Share of curated rows whose key (phone and date) is valid."""
    agg = curated.groupBy("_period").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("dq_key_ok")).alias("key_ok")
    )
    return agg.withColumn("pct_key_ok", pct(F.col("key_ok"), F.col("total")))


def duplicate_keys(typed: DataFrame, k: int = 100) -> DataFrame:
    """The k most repeated (phone, date) keys per period among rows before
    the final deduplication."""
    groups = (
        typed.groupBy("_period", "phone", "event_date")
        .agg(F.count(F.lit(1)).alias("repeats"))
        .where(F.col("repeats") > 1)
    )
    order = [
        F.col("repeats").desc(),
        F.col("phone").asc_nulls_last(),
        F.col("event_date").asc_nulls_last(),
    ]
    return top_per_group(groups, ["_period"], order, k).select(
        "_period", "phone", "event_date", "repeats"
    )


def late_events(curated: DataFrame) -> DataFrame:
    """Curated events whose event month differs from the load period."""
    month = F.date_format("event_date", "yyyy-MM")
    late = curated.where(F.col("event_date").isNotNull() & (month != F.col("_period")))
    return (
        late.groupBy("_period", month.alias("event_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "_period",
            "event_month",
            (month_index("_period") - month_index("event_month")).cast("int").alias("months_late"),
            "rows",
        )
    )


def entity_name_variants(curated: DataFrame) -> DataFrame:
    """Tax IDs with two or more name spellings in a period."""
    pairs = (
        curated.where(_non_blank("tax_id") & _non_blank("entity"))
        .groupBy("_period", "tax_id", "entity")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("_period", "tax_id")
        .agg(F.array_sort(F.collect_list("entity")).alias("names"), F.sum("n").cast("long").alias("rows"))
        .where(F.size("names") >= 2)
    )


def fold_channel(c: Column) -> Column:
    """Channel folded for comparison: Unicode lower case, runs of white space
    as one space, outer white space removed."""
    folded = F.regexp_replace(F.lower(c), r"(?U)\s+", " ")
    return F.regexp_replace(folded, r"(?U)^\s+|\s+$", "")


def channel_variants(curated: DataFrame) -> DataFrame:
    """Channel spellings that differ only by case or white space."""
    spellings = (
        curated.where(_non_blank("channel"))
        .groupBy("_period", "channel")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded", fold_channel(F.col("channel")))
    )
    return (
        spellings.groupBy("_period", "folded")
        .agg(
            F.array_sort(F.collect_list("channel")).alias("spellings"),
            F.sum("n").cast("long").alias("rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def dq_score_distribution(curated: DataFrame) -> DataFrame:
    """Rows per quality score (NULL included) and their share of the period."""
    counts = curated.groupBy("_period", "dq_score").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("_period"))
    return counts.withColumn("pct", pct(F.col("rows"), total))


QUALITY_RULES = ("dq_phone_present", "dq_phone_length", "dq_date_valid", "dq_key_ok")


def rule_failure_rates(curated: DataFrame) -> DataFrame:
    """Pass, fail and unknown counts of each quality rule per period."""
    aggs = []
    for r in QUALITY_RULES:
        c = F.col(r)
        aggs += [
            F.count_if(c).alias(f"{r}__passed"),
            F.count_if(~c).alias(f"{r}__failed"),
            F.count_if(c.isNull()).alias(f"{r}__unknown"),
        ]
    wide = curated.groupBy("_period").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r).alias("rule"),
                    F.col(f"{r}__passed").alias("passed"),
                    F.col(f"{r}__failed").alias("failed"),
                    F.col(f"{r}__unknown").alias("unknown"),
                )
                for r in QUALITY_RULES
            ]
        )
    )
    return wide.select("_period", rows.alias("r")).select("_period", "r.*")


def status_totals(curated: DataFrame) -> DataFrame:
    """Events and amount per cancellation status (NULL is a value)."""
    return curated.groupBy("_period", "status").agg(
        F.count(F.lit(1)).alias("events"), _amount().alias("amount_total")
    )


def cross_period_duplicates(curated: DataFrame) -> DataFrame:
    """Customer events (phone, date) reported in two or more load periods.
    One shuffle: the set of periods per key is bounded by the number of
    periods and is combined map-side."""
    return (
        curated.where(_non_blank("phone") & F.col("event_date").isNotNull())
        .groupBy("phone", "event_date")
        .agg(F.array_sort(F.collect_set("_period")).alias("periods"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("periods") >= 2)
    )


def repeat_customers(curated: DataFrame) -> DataFrame:
    """Phones with curated events in two or more load periods."""
    return (
        curated.where(_non_blank("phone"))
        .groupBy("phone")
        .agg(
            F.size(F.collect_set("_period")).cast("long").alias("periods"),
            F.count(F.lit(1)).alias("events"),
            F.min("_period").alias("first_period"),
            F.max("_period").alias("last_period"),
        )
        .where(F.col("periods") >= 2)
    )


def top_customers_all_periods(curated: DataFrame, k: int = 50) -> DataFrame:
    """The k phones with most curated events over all periods."""
    totals = curated.groupBy("phone").agg(
        F.count(F.lit(1)).alias("events"), F.size(F.collect_set("_period")).cast("long").alias("periods")
    )
    return totals.orderBy(F.col("events").desc(), F.col("phone").asc_nulls_last()).limit(k)


def dealer_scorecard(curated: DataFrame) -> DataFrame:
    """Per dealer tax ID and period: events, amount, customers, key quality
    and the share of late-reported events."""
    late = F.col("event_date").isNotNull() & (F.date_format("event_date", "yyyy-MM") != F.col("_period"))
    agg = (
        curated.where(_non_blank("tax_id"))
        .groupBy("_period", "tax_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _amount().alias("amount_total"),
            F.count_distinct(_blank_to_null(F.col("phone"))).alias("customers"),
            F.count_if(F.col("dq_key_ok")).alias("_ok"),
            F.count_if(late).alias("_late"),
        )
    )
    return agg.select(
        "_period",
        "tax_id",
        "events",
        "amount_total",
        "customers",
        pct(F.col("_ok"), F.col("events")).alias("key_ok_pct"),
        pct(F.col("_late"), F.col("events")).alias("late_pct"),
    )


def channel_quality(curated: DataFrame) -> DataFrame:
    """Key quality rate per sales channel ('' as NULL) and period."""
    agg = curated.groupBy("_period", _blank_to_null(F.col("channel")).alias("channel")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("dq_key_ok")).alias("key_ok")
    )
    return agg.withColumn("pct_key_ok", pct(F.col("key_ok"), F.col("rows")))


# ------------------------------------------------------------------ Gold


def daily_totals(fact: DataFrame) -> DataFrame:
    """Events and amount per event date (NULL date is a group)."""
    return fact.groupBy("_period", "event_date").agg(
        F.count(F.lit(1)).alias("events"), _amount().alias("amount_total")
    )


def period_kpis(fact: DataFrame) -> DataFrame:
    """Events, total amount and average ticket (NULL amounts count as 0)."""
    amount = F.coalesce(F.col("amount_total"), F.lit(0))
    return fact.groupBy("_period").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(amount).cast(MONEY_SUM).alias("amount_total"),
        F.avg(amount).cast("decimal(22,6)").alias("avg_ticket"),
    )


def _join_dim(totals: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Left-join pre-aggregated fact totals to a dimension on key and period."""
    d = dim.select(key, "_period", *attrs)
    return totals.join(d, [key, "_period"], "left")


def channel_totals(fact: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Events and amount per sales channel, through the channel dimension."""
    t = _join_dim(_fact_totals(fact, ["sk_channel"]), dim_channel, "sk_channel", ["channel"])
    return _totals_by(t, ["channel"])


def top_entities(fact: DataFrame, dim_entity: DataFrame, k: int = 50) -> DataFrame:
    """The k dealers (tax ID and name) with most events per period."""
    t = _join_dim(_fact_totals(fact, ["sk_entity"]), dim_entity, "sk_entity", ["tax_id", "entity"])
    totals = _totals_by(t, ["tax_id", "entity"])
    order = [
        F.col("events").desc(),
        F.col("tax_id").asc_nulls_last(),
        F.col("entity").asc_nulls_last(),
    ]
    return top_per_group(totals, ["_period"], order, k).select(
        "_period", "tax_id", "entity", "events", "amount_total"
    )


def channel_daily_totals(fact: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Events and amount per event date and channel."""
    t = _join_dim(
        _fact_totals(fact, ["event_date", "sk_channel"]), dim_channel, "sk_channel", ["channel"]
    )
    return _totals_by(t, ["event_date", "channel"])


def entity_channel_totals(fact: DataFrame, dim_entity: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Events and amount per dealer and channel, through both dimensions."""
    t = _fact_totals(fact, ["sk_entity", "sk_channel"])
    t = _join_dim(t, dim_entity, "sk_entity", ["tax_id", "entity"])
    t = _join_dim(t, dim_channel, "sk_channel", ["channel"])
    return _totals_by(t, ["tax_id", "entity", "channel"])


def weekday_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Events and amount per weekday of the event date (NULL without a
    date)."""
    t = _join_dim(_fact_totals(fact, ["sk_date"]), dim_date, "sk_date", ["weekday"])
    return _totals_by(t, ["weekday"])


def iso_week_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Events and amount per calendar year and ISO week."""
    t = _join_dim(_fact_totals(fact, ["sk_date"]), dim_date, "sk_date", ["year", "iso_week"])
    return _totals_by(t, ["year", "iso_week"])


def fact_enriched(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_entity: DataFrame,
    dim_channel: DataFrame,
) -> DataFrame:
    """Every fact with its dimension attributes (left joins on key and
    period, one member per key)."""
    out = (
        fact.join(dim_date.select("sk_date", "_period", "year_month", "weekday"), ["sk_date", "_period"], "left")
        .join(
            dim_customer.select("sk_customer", "_period", F.col("phone").alias("customer_phone")),
            ["sk_customer", "_period"],
            "left",
        )
        .join(dim_entity.select("sk_entity", "_period", "tax_id", "entity"), ["sk_entity", "_period"], "left")
        .join(dim_channel.select("sk_channel", "_period", "channel"), ["sk_channel", "_period"], "left")
    )
    return out.select(
        "fact_id", "_period", "event_date", "event_ts", "year_month", "weekday",
        "customer_phone", "tax_id", "entity", "channel", "amount_total",
    )


def orphan_fact_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts whose dimension key has no member in that dimension and period,
    per period with facts and dimension (zeros included)."""
    parts = []
    for name, key in (("date", "sk_date"), ("customer", "sk_customer"), ("entity", "sk_entity"), ("channel", "sk_channel")):
        per_key = fact.groupBy("_period", key).agg(F.count(F.lit(1)).alias("n"))
        members = dims[f"dim_{name}"].select(key, "_period").distinct()
        missing = per_key.join(members, [key, "_period"], "left_anti")
        parts.append(missing.groupBy("_period").agg(F.sum("n").cast("long").alias("orphans")).withColumn("dimension", F.lit(name)))
    orphans = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    names = F.explode(F.array(*[F.lit(n) for n in ("date", "customer", "entity", "channel")]))
    grid = fact.select("_period").distinct().select("_period", names.alias("dimension"))
    out = grid.join(orphans, ["_period", "dimension"], "left")
    return out.select("_period", "dimension", F.coalesce("orphans", F.lit(0).cast("long")).alias("orphans"))


DIM_KEYS = {
    "dim_date": "sk_date",
    "dim_customer": "sk_customer",
    "dim_entity": "sk_entity",
    "dim_channel": "sk_channel",
}


def dimension_key_check(curated: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Members, distinct keys and keys shared by two or more members, per
    period with curated rows and dimension."""
    parts = []
    for name, key in DIM_KEYS.items():
        per_key = dims[name].groupBy("_period", key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.groupBy("_period").agg(
                F.sum("n").cast("long").alias("members"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("n") >= 2).alias("shared_keys"),
            ).withColumn("dimension", F.lit(name))
        )
    stats = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    names = F.explode(F.array(*[F.lit(n) for n in DIM_KEYS]))
    grid = curated.select("_period").distinct().select("_period", names.alias("dimension"))
    out = grid.join(stats, ["_period", "dimension"], "left")
    return out.select(
        "_period",
        "dimension",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("members", "distinct_keys", "shared_keys")],
    )


def new_customers_by_period(dim_customer: DataFrame) -> DataFrame:
    """Per period: customers, those seen for the first time, and returning."""
    first = F.min("_period").over(Window.partitionBy("phone"))
    marked = dim_customer.select("phone", "_period", first.alias("_first"))
    agg = marked.groupBy("_period").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_first") == F.col("_period")).alias("new_customers"),
    )
    return agg.withColumn("returning", F.col("customers") - F.col("new_customers"))


def period_kpi_change(kpis: DataFrame) -> DataFrame:
    """Month-over-month change of events and amount."""
    prev = kpis.select(
        period_of_index(month_index("_period") + 1).alias("_period"),
        F.col("events").alias("prev_events"),
        F.col("amount_total").alias("prev_amount"),
    )
    out = kpis.select("_period", "events", "amount_total").join(prev, "_period", "left")

    def change(cur: Column, before: Column) -> Column:
        # In hundredths and whole numbers, so halves are rounded up exactly.
        whole = lambda x: (F.abs(x).cast("decimal(28,2)") * 100).cast("decimal(32,0)")
        size = F.call_function("div", whole(cur - before) * 20000 + whole(before), whole(before) * 2)
        return F.when(before != 0, F.signum(cur - before) * F.signum(before) * size / F.lit(100.0))

    return out.select(
        "_period",
        "events",
        "amount_total",
        "prev_events",
        "prev_amount",
        change(F.col("events"), F.col("prev_events")).alias("events_change_pct"),
        change(F.col("amount_total"), F.col("prev_amount")).alias("amount_change_pct"),
    )


# ------------------------------------------------------- reconciliation


def reconcile_layers(periods: DataFrame, curated: DataFrame, fact: DataFrame) -> DataFrame:
    """Silver and Gold row counts for every period (zeros when empty)."""
    s = curated.groupBy("_period").agg(F.count(F.lit(1)).alias("silver_rows"))
    g = fact.groupBy("_period").agg(F.count(F.lit(1)).alias("gold_rows"))
    out = _with_periods(periods, s, {"silver_rows": "long"})
    out = _with_periods(out, g, {"gold_rows": "long"})
    return out.select(
        "_period", "silver_rows", "gold_rows", (F.col("silver_rows") - F.col("gold_rows")).alias("diff")
    )


def reconcile_amounts(periods: DataFrame, curated: DataFrame, fact: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Silver, Gold, daily and channel amounts per period and whether they
    balance."""
    parts = {
        "silver_amount": curated.groupBy("_period").agg(_amount().alias("silver_amount")),
        "gold_amount": fact.groupBy("_period").agg(_amount().alias("gold_amount")),
        "daily_amount": daily_totals(fact).groupBy("_period").agg(
            F.sum("amount_total").cast(MONEY_SUM).alias("daily_amount")
        ),
        "channel_amount": channel_totals(fact, dim_channel).groupBy("_period").agg(
            F.sum("amount_total").cast(MONEY_SUM).alias("channel_amount")
        ),
    }
    out = periods
    for name, df in parts.items():
        out = _with_periods(out, df, {name: MONEY_SUM})
    balanced = (
        (F.col("silver_amount") == F.col("gold_amount"))
        & (F.col("gold_amount") == F.col("daily_amount"))
        & (F.col("daily_amount") == F.col("channel_amount"))
    )
    return out.select("_period", *parts, balanced.alias("balanced"))


def figures(found: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Reports with their key columns (two at most) as one long table: report,
    key1, key2, measure and value."""
    parts = []
    for report, (df, keys) in found.items():
        names = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(38,6)").alias("value")) for c in df.columns if c not in (*keys, "_period")]
        rows = df.select(F.lit(report).alias("report"), names[0].alias("key1"), names[1].alias("key2"), F.explode(F.array(*values)).alias("v"))
        parts.append(rows.select("report", "key1", "key2", "v.*"))
    return reduce(DataFrame.unionByName, parts)
