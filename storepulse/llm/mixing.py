"""Mixing sources to target weights, by word counts.

Every document gets a random key, the hash of its id and text. Keys are spread evenly,
so equal ranges of them hold about equally many documents: each source is cut
into key ranges, the ranges' word counts are summed up in order, and inside
each range a running sum says how many words come before a document. A source
with target ``t`` and ``w`` words is then taken ``t // w`` times in full, and
once more up to the exact word where its target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.words import WORD

# Documents in one key range, on average.
RANGE_ROWS = 4096
MAX_REPEATS = 3


def cycling_weight() -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... over the sources in order."""
    return F.col("place") % 3 + 1


def source_targets(sizes: DataFrame, weight: Column, share: float, max_repeats: float) -> DataFrame:
    """Add each source's ``target`` to (source, source_size, source_rows).

    All targets together are ``share`` of all words. They follow the weights,
    but none is above ``max_repeats`` times its source's size; what such a
    source leaves over goes to the others by weight. In order of size per
    weight, the level that the words would fill if all sources so far were at
    their limits rises up to the right one and then falls, so it is the greatest.
    """
    ordered = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ordered.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "place")
    every = Window.partitionBy()
    level = (
        F.sum("source_size").over(every) * F.lit(float(share))
        - F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return weighted.withColumn("level", level).select(
        "source", "source_size", "source_rows", F.least("most", F.col("weight") * F.max("level").over(every)).alias("target")
    )


def random_key(seed: int) -> Column:
    """A hash of each document from 0 to 2 ** 63; only equal documents share one."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def mix_sources(
    docs: DataFrame, weight: Column | None = None, share: float = 1.0, max_repeats: float = MAX_REPEATS, seed: int = 1
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, key) for every row of ``docs``.

    ``weight`` is an expression over ``source`` and its ``place`` in code-point
    order, null last; it must be positive. ``size`` counts words; a null text
    has none. ``taken`` is how many words the mix takes, repeats counted. The
    taken words of a source add up to its target, rounded to whole words.
    Documents are taken in order of a random ``key``; reruns agree.
    """
    keyed = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        random_key(seed).alias("key"),
    )
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    targets = source_targets(sizes, cycling_weight() if weight is None else weight, share, max_repeats)
    same_source = keyed.source.eqNullSafe(targets.source)
    ranges = F.ceil(F.col("source_rows") / RANGE_ROWS)
    dealt = keyed.join(targets, same_source).select(
        keyed["*"], "source_size", "target", F.floor(F.col("key") / F.lit(2.0**63) * ranges).alias("range")
    )
    sums = dealt.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("of"), F.col("range").alias("in"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))
    )
    budget = F.round("target").cast("bigint")
    times = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    rest = budget - times * F.col("source_size") - F.col("start") - F.col("inside")
    taken = times * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"), "key")


def mixed_documents(docs: DataFrame, seed: int = 1, **options) -> DataFrame:
    """The documents of the mix, as whole rows of ``docs``: as often as ``mix_sources`` takes them.

    A document that the mix takes in part is taken whole if at least half of it
    is wanted, so a source's words differ from its target by half a document
    at most. A document without words is left out. Documents may share an id or
    have none. Rows equal in id and text are all taken equally often.
    """
    taken = mix_sources(docs, seed=seed, **options).where("size > 0")
    times = taken.groupBy("source", "key").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times"))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), random_key(seed).alias("at"))
    return (
        rows.join(times.where("times > 0"), rows["of"].eqNullSafe(times.source) & (rows["at"] == times.key))
        .select("row", F.explode(F.sequence(F.lit(1), "times")))
        .select("row.*")
    )
