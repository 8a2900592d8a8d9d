"""Mix sources to target weights, cut at each source's budget of words.

Every document gets a hash-random key. Within a source the keys order the
documents; the distributed prefix sum of their word counts decides how far the
budget reaches, and whole passes over the source precede the cut when the
budget exceeds it. The outcome per source is one row (passes and last key), so
documents themselves are never sorted or shuffled.

Null and empty texts count no words. Documents without a source form a source
of their own, which comes last. Repeated rows share their key and are taken or
left together. A table without words yields targets of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
KEY_BITS = 63
RANGE_BITS = 12  # key ranges per source: 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_key(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 1)


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give the distinct sources, by code point and null last, the weights of ``cycle`` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(cycle)
    return sources.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, cycle)), place + 1).alias("weight"))


def source_targets(totals: DataFrame, share: float, most_passes: float) -> DataFrame:
    """Words to take from each source (source, source_size, weight).

    ``share`` of all words is dealt out by weight, but no source gives more than
    ``most_passes`` times its words; what it can't give goes to the others by
    weight. With sources ordered by the level at which they run dry, the level
    reached is the largest that any number of dry sources leaves to the rest.
    """
    limit = F.col("source_size") * F.lit(float(most_passes))
    order = Window.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    dry = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    levels = totals.withColumn("level", (F.sum("source_size").over(everything) * F.lit(share) - dry) / rest)
    return levels.withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight"))).drop("level")


def source_cuts(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most_passes: float = 2.0) -> DataFrame:
    """Per source: source_size, target, whole ``passes`` and the ``last_key`` of the final, partial pass.

    ``sizes`` has source, key and size. The last document taken is the one whose
    middle the budget still reaches, so a source misses its target by at most
    half a document.
    """
    ranges = sizes.groupBy("source", F.shiftright("key", KEY_BITS - RANGE_BITS).alias("part")).agg(F.sum("size").alias("part_size"))
    ranges = stored(ranges, "mixing-ranges")
    totals = ranges.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(
        totals.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named"),
        share, most_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("long"))
    targets = stored(targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mixing-targets")

    named = targets.select(F.col("source").alias("named"), "rest")
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    crossed = (ranges.withColumn("before", before).join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
               .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("part_size"))))
    crossed = stored(crossed.select(F.col("source").alias("named"), F.col("part").alias("cut_part"), "before", "rest"), "mixing-crossed")
    upto = F.sum("size").over(Window.partitionBy("source", "cut_part").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0))
    reached = (sizes.join(crossed, F.col("source").eqNullSafe(F.col("named")) & (F.shiftright("key", KEY_BITS - RANGE_BITS) == F.col("cut_part")))
               .withColumn("middle", F.col("before") + upto - F.col("size") / 2))
    # With no document of the crossed range in reach, the cut lies just below that range.
    last = (reached.groupBy(F.col("source").alias("named")).agg(
        F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("reached"), F.min("cut_part").alias("cut_part"))
        .select("named", F.coalesce("reached", F.shiftleft("cut_part", KEY_BITS - RANGE_BITS) - 1).alias("last_key")))
    whole = F.lit(2**KEY_BITS - 1)  # no range was crossed: the rest is the whole source, or there are no words at all
    return targets.join(last, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "source_size", "target", "passes", F.when(F.col("source_size") > 0, F.coalesce("last_key", whole)).otherwise(-1).alias("last_key"))


def with_copies(docs: DataFrame, cuts: DataFrame, key: Column) -> DataFrame:
    """Add source_size, target and ``copies``, the number of times the mix takes a document."""
    cuts = stored(cuts, "mixing-cuts").withColumnRenamed("source", "cut_source")
    return (docs.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
            .withColumn("copies", (F.col("passes") + (key <= F.col("last_key")).cast("long")).cast("int"))
            .drop("cut_source", "passes", "last_key"))


def document_mix(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most_passes: float = 2.0, seed: int = 11) -> DataFrame:
    """One row per document: doc_id, source, size in words, source_size, target and copies taken."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), mixing_key(F.col("doc_id"), seed).alias("key")), "mixing-sizes")
    weights = cycled_weights(sizes) if weights is None else weights
    return with_copies(sizes, source_cuts(sizes, weights, share, most_passes), F.col("key")).drop("key")


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most_passes: float = 2.0, seed: int = 11) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with their own columns."""
    key = mixing_key(F.col("doc_id"), seed)
    sizes = stored(docs.select("source", word_count(F.col("text")).alias("size"), key.alias("key")), "mixing-sizes")
    cuts = source_cuts(sizes, cycled_weights(sizes) if weights is None else weights, share, most_passes)
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    taken = with_copies(docs.select(own, "source", key.alias("key")), cuts, F.col("key"))
    return taken.withColumn("pass", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")
