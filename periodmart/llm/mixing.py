"""Mix documents of several sources to target weights.

Words are summed per source, each source's target gives a repetition rate,
and each document is taken floor(rate) times plus one further time with the
probability of the rate's fraction, drawn from a hash of its id and a seed.
Of several seeds, each source uses the one whose draws come nearest its target,
so that a few long documents cannot carry it far away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodmart.llm.tables import numbered, settled, stored, word_count

SEEDS = 32


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights of
    ``cycle`` in turn."""
    turn = numbered(sources, [F.col("source").asc_nulls_last()], "turn")
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.col("turn") % len(cycle) + 1).cast("int"))
    return turn.select("source", "source_size", weight.cast("double").alias("weight"))


def targets(weighted: DataFrame, volume: float, most: float) -> DataFrame:
    """Share ``volume`` times all words among the sources by weight.

    No target exceeds ``most`` times its source; what lies above is shared
    again by weight among the others until none is above.  Only sums reach
    the driver.
    """
    weighted = settled(weighted)
    size, weight = F.col("source_size"), F.col("weight")
    left = volume * (weighted.agg(F.sum(size)).first()[0] or 0)
    total, level, full = left, 0.0, -1
    while True:
        above = F.lit(level) * weight > most * size if full >= 0 else F.lit(False)
        capped, open_weight, count = weighted.agg(
            F.sum(F.when(above, most * size)), F.sum(F.when(~above, weight)), F.count_if(above)
        ).first()
        if count == full or not open_weight:
            break
        full, level = count, (total - (capped or 0.0)) / open_weight
    target = F.least(most * size, F.lit(level) * weight) if open_weight else most * size
    return weighted.withColumn("target", target.cast("double"))


def draw(doc_id: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the id and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(seed, doc_id), 11) / F.lit(float(1 << 53))


def rates(goal: DataFrame, most: float) -> DataFrame:
    """Per source: its target, the whole copies of each document, and the
    fraction that is the probability of one more."""
    size = F.col("source_size")
    rate = F.when(size > 0, F.least(F.lit(most), F.col("target") / size)).otherwise(0.0)
    return goal.select(F.col("source").alias("of_source"), "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"))


def best_seeds(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """The seed for each source, of SEEDS from ``seed`` on, whose further copies
    hold nearest the words that the fraction asks for."""
    taken = [
        F.sum(F.when(draw(F.col("doc_id"), F.lit(seed + n)) < F.col("part"), F.col("size")).otherwise(0)).alias(f"taken_{n}")
        for n in range(SEEDS)
    ]
    tried = sized.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).groupBy("source").agg(
        F.first(F.col("part") * F.col("source_size")).alias("wanted"), *taken
    )
    off = F.array(*[F.struct(F.abs(F.col(f"taken_{n}") - F.col("wanted")), F.lit(seed + n).alias("seed")) for n in range(SEEDS)])
    return tried.select("source", F.array_min(off)["seed"].alias("seed"))


def _plan(
    docs: DataFrame, cycle: tuple[float, ...], volume: float, most: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and the plan of their sources."""
    sized = settled(docs.select("doc_id", "source", word_count.asNondeterministic()("text").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # As tables, the plans have a known size, and Spark can spare the documents
    # a shuffle by source.
    plan = stored(rates(targets(cyclic_weights(sources, cycle), volume, most), most), "mix")
    seeds = best_seeds(sized, plan, seed)
    return sized, stored(plan.join(seeds, F.col("of_source").eqNullSafe(F.col("source"))).drop("source"), "mix")


def _times(doc_id: Column) -> Column:
    return F.col("whole") + (draw(doc_id, F.col("seed")) < F.col("part")).cast("long")


def copies(
    docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), volume: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, text and source; other columns are ignored, so
    their names cannot clash.  A null or empty text has size 0; a null source
    is a source of its own and comes last.  Repeated rows are taken alike, as
    they share a draw.  An empty table gives an empty result.  Returns
    doc_id, source, size, source_size, target and copies.
    """
    sized, plan = _plan(docs, cycle, volume, most, seed)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", "source_size", "target", _times(F.col("doc_id")).alias("copies")
    )


def mix(
    docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), volume: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """The mixed documents: each row of ``docs``, with all of its columns, as
    often as :func:`copies` says."""
    _, plan = _plan(docs, cycle, volume, most, seed)
    rows = docs.select(F.struct("*").alias("row"))
    taken = rows.join(plan, F.col("row.source").eqNullSafe(F.col("of_source"))).select("row", _times(F.col("row.doc_id")).alias("times"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))).select("row.*")
