"""Near-duplicate groups by HyperMinHash, confirmed on full shingle sets.

A document's set holds the hashes of its distinct windows of ``width`` words, five
by default, with A-Z in lower case; fewer words make one window. Documents link if their sets
have a Jaccard similarity of at least 0.8, and the groups are the connected
components of those links.

1. Each set is sketched into 256 registers. A register keeps the smallest hash
   of its bucket as a count of leading zeros and four mantissa bits, one byte in
   all. Registers without a hash borrow from others in a fixed order.
2. Equal sets form one class, and only one member of each class goes on.
3. Bands of six registers bring similar classes into common buckets. Two sets of
   similarity 0.8 miss every common bucket with a chance of about 3 in a million.
4. Of the smallest ids in its buckets, each class is compared with the one that it
   meets most often: first by the similarity that the registers suggest, corrected
   for chance collisions, then on the full sets. Buckets that hold several groups
   compare them with a typical member of the largest one. What remains apart can only
   link if it differs from that member in the same windows, and only pairs that have
   enough of these in common are compared. So no link is lost, and large groups of
   copies don't form all their pairs.

Null and empty texts have no windows and link with nothing. Repeated rows and
equal texts share a group. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shoplens.llm.graph import connected_components
from shoplens.llm.slices import with_sliced
from shoplens.llm.store import stored
from shoplens.llm.words import mixed, span_hashes, text_slices, windows, word_bounds

SIMILAR = 80  # per cent
GAP, SPAN = 100 - SIMILAR, 100 + SIMILAR
REGISTER_BITS = 8
REGISTERS = 1 << REGISTER_BITS
BAND = 6
BANDS = REGISTERS // BAND
CHANCE = 0.03  # that registers of different hashes are equal
LEAST_ESTIMATE = 0.62  # over five standard deviations below 0.8 for 256 registers
BORROW = np.argsort(np.random.default_rng(17).random((REGISTERS, REGISTERS)), axis=1)


def window_sets(texts: pa.Array, width: int):
    """Yield the sorted distinct window hashes of each text."""
    for _, data, offsets in text_slices(texts):
        starts, stops, text = word_bounds(data, offsets)
        words = span_hashes(data, starts, stops, fold_case=True)
        hashes, first = windows(words, text, width)
        ends = np.searchsorted(text[first], np.arange(len(offsets) - 1), "right")
        word_ends = np.searchsorted(text, np.arange(len(offsets) - 1), "right")
        begin = word = 0
        for end, word_end in zip(ends.tolist(), word_ends.tolist(), strict=True):
            if end > begin:
                yield np.unique(hashes[begin:end])
            else:
                few = words[word:word_end]
                yield windows(few, np.zeros(len(few)), len(few))[0] if len(few) else few
            begin, word = end, word_end


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash of a sorted, non-empty set of hashes, one byte per register."""
    bucket = (hashes >> np.uint64(64 - REGISTER_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    # As a floating-point number, the rest of the hash starts with its magnitude and mantissa.
    rest = ((hashes[first] << np.uint64(REGISTER_BITS)) | np.uint64(1)).astype(np.float64).view(np.int64)
    zeros = np.minimum(1023 + 63 - np.minimum(rest >> 52, 1023 + 63), 15)
    out, filled = np.zeros(REGISTERS, np.uint8), np.zeros(REGISTERS, bool)
    out[bucket[first]] = zeros << 4 | (rest >> 48 & 15)
    filled[bucket[first]] = True
    if len(first) < REGISTERS:
        empty = np.flatnonzero(~filled)
        out[empty] = out[BORROW[empty, filled[BORROW[empty]].argmax(1)]]
    return out


SKETCH = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("key1", T.LongType()),
                       T.StructField("key2", T.LongType()), T.StructField("registers", T.BinaryType())])


def sketched(text: str, width: int) -> Column:
    """Size, two check sums and registers of each text's set."""
    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, keys, bits = [], [], []
        for hashes in window_sets(texts, width):
            sizes.append(len(hashes))
            keys.append((hashes.sum(dtype=np.uint64), mixed(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)))
            bits.append(registers(hashes).tobytes() if len(hashes) else None)
        keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(bits, pa.binary())],
                                          SKETCH.names)
    return sketch(text)


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Add ``shingles``, the sorted window hashes of each text."""
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([hashes.view(np.int64) for hashes in window_sets(texts, width)], pa.list_(pa.int64()))

    return with_sliced(docs, "shingles", T.ArrayType(T.LongType()), "text", lambda: shingles)


@F.arrow_udf(T.DoubleType())
def estimated(left: pa.Array, right: pa.Array) -> pa.Array:
    """Similarity suggested by two sketches, without the share of equal registers due to chance."""
    flat = [np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, REGISTERS) for side in (left, right)]
    return pa.array(((flat[0] == flat[1]).mean(1) - CHANCE) / (1 - CHANCE))


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    sketches = classes.select("class_id", "registers")
    likely = (pairs.join(sketches.withColumnsRenamed({"class_id": "a", "registers": "left"}), "a")
              .join(sketches.withColumnsRenamed({"class_id": "b", "registers": "right"}), "b")
              .filter(estimated("left", "right") >= LEAST_ESTIMATE).select("a", "b"))
    likely = stored(likely, "likely-copies")
    ids = stored(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct(), "likely-ids")
    sets = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(with_shingles(sets, width).select("doc_id", "shingles"), "likely-sets")
    both = (likely.join(sets.withColumnsRenamed({"doc_id": "a", "shingles": "left"}), "a")
            .join(sets.withColumnsRenamed({"doc_id": "b", "shingles": "right"}), "b"))
    common = F.size(F.array_intersect("left", "right"))
    return both.filter(100 * common >= SIMILAR * (F.size("left") + F.size("right") - common)).select("a", "b")


def band_keys(sketch: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring(sketch, i * BAND + 1, F.lit(BAND))))


def distinct_pairs(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    return rows.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def first_pairs(members: DataFrame) -> DataFrame:
    """One pair (a, b) for each class: of the smallest ids in its buckets, b is the one met most often."""
    met = members.filter("class_id <> smallest").groupBy("class_id", "smallest").agg((-F.count("*")).alias("n"))
    return met.groupBy(F.col("class_id").alias("a")).agg(F.min(F.struct("n", "smallest")).alias("first")).select("a", F.col("first.smallest").alias("b"))


def divided_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one group, with their ``component``."""
    named = (members.join(groups.withColumnsRenamed({"id": "class_id"}), "class_id", "left")
             .withColumn("component", F.coalesce("component", "class_id")))
    divided = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return stored(named.join(divided.select("bucket"), "bucket"), "divided-buckets")


def with_pivots(named: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Add to each bucket its largest group, ``main``, and that group's most typical class, ``pivot``.

    A typical class shares buckets with many others.
    """
    typical = (members.groupBy("class_id").agg(F.sum("members").alias("shares")).join(groups.withColumnsRenamed({"id": "class_id"}), "class_id", "left")
               .groupBy(F.coalesce("component", "class_id").alias("main")).agg(F.max(F.struct("shares", "class_id")).alias("top")).select("main", F.col("top.class_id").alias("pivot")))
    largest = (named.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"))
               .select("bucket", F.col("top.component").alias("main")))
    return named.join(largest.join(typical, "main"), "bucket")


def meetings(apart: DataFrame) -> DataFrame:
    """Rows in which two sets of different groups share a window, for all that may link although no pivot links their groups.

    Let D be the windows in which a set and its pivot differ. Sets x and m link if
    SPAN * |x ^ m| <= GAP * (|x| + |m|), and |x ^ m| = |Dx| + |Dm| - 2 * |Dx & Dm|.
    So Dm must share with Dx all but GAP / SIMILAR of |m|, and over half of Dm, up to
    a term for the sizes, if x doesn't link with the pivot. Each set therefore looks for
    others only by its rarest windows, leaving out one fewer than it must share: two sets
    that link have one of these in common. Their places in the order from rare to common
    bound |Dx & Dm| at each meeting. So unrelated texts with a passage in common rarely
    meet, and a large group of copies meets only the sets that changed alike.
    """
    each = apart.withColumn("window", F.explode("differing")).drop("differing")
    common = each.groupBy("pivot", "window").agg(F.count("*").alias("n")).filter("n > 1")
    own = Window.partitionBy("pivot", "class_id")
    # Number of shared windows from this one to the most common, and from the rarest to this one.
    ranked = (each.join(common, ["pivot", "window"]).withColumn("onward", F.row_number().over(own.orderBy(F.desc("n"), F.desc("window"))))
              .withColumn("so_far", F.count("*").over(own) - F.col("onward") + 1).withColumn("outside", F.col("component") != F.col("main")))
    from_any = F.col("apart") - F.floor(GAP * F.col("size") / SIMILAR)
    from_outside = F.greatest(from_any, F.floor((GAP * (F.col("base_size") - F.col("size")) + SPAN * F.col("apart")) / (2 * SPAN)) + 1)
    columns = ["class_id", "component", "apart", "size", "onward", "so_far", "must"]
    # Sets outside the main group look for others outside it and for those inside.
    outside = (ranked.filter("outside").withColumn("other_outside", F.explode(F.array(F.lit(True), F.lit(False))))
               .withColumn("must", F.when(F.col("other_outside"), from_outside).otherwise(from_any)).filter("onward >= must").select("pivot", "window", "other_outside", *columns))
    others = (ranked.withColumn("must", from_outside).filter("onward >= must")
              .select("pivot", "window", F.col("outside").alias("other_outside"), *(F.col(c).alias(f"other_{c}") for c in columns)))
    once = ~F.col("other_outside") | (F.col("class_id") < F.col("other_class_id"))
    most = F.least("so_far", "other_so_far") + F.least("onward", "other_onward") - 1
    rows = outside.join(others, ["pivot", "window", "other_outside"]).withColumn("least", SPAN * (F.col("apart") + F.col("other_apart")) - GAP * (F.col("size") + F.col("other_size")))
    return rows.filter((F.col("component") != F.col("other_component")) & once & (2 * SPAN * most >= F.col("least")))


def pairs_by_difference(named: DataFrame, groups: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Pairs (a, b) of different groups that may link, although no pivot links their groups."""
    placed = stored(named.select("pivot", "class_id", "component").distinct(), "unsettled")
    ids = placed.select("class_id").union(placed.select("pivot")).distinct()
    texts = docs.select(F.col("doc_id").alias("class_id"), "text").join(ids, "class_id", "left_semi")
    sets = stored(with_shingles(texts.dropDuplicates(["class_id"]).select("class_id", "text"), width).select("class_id", "shingles"), "unsettled-sets")
    main = groups.select(F.col("id").alias("pivot"), F.col("component").alias("main"))
    apart = (placed.join(main, "pivot", "left").withColumn("main", F.coalesce("main", "pivot")).join(sets, "class_id").join(sets.withColumnsRenamed({"class_id": "pivot", "shingles": "base"}), "pivot")
             .withColumn("differing", F.concat(F.array_except("shingles", "base"), F.array_except("base", "shingles")))
             .select("pivot", "class_id", "component", "main", "differing", F.size("differing").alias("apart"), F.size("shingles").alias("size"), F.size("base").alias("base_size")))
    apart = stored(apart, "differences")
    unseen = F.greatest(F.col("must"), F.col("other_must"), F.lit(1)) - 1
    pairs = (meetings(apart).groupBy("pivot", "class_id", "other_class_id").agg(F.count("*").alias("seen"), F.first(unseen).alias("unseen"), F.first("least").alias("least"))
             .filter(2 * SPAN * (F.col("seen") + F.col("unseen")) >= F.col("least")))
    return distinct_pairs(pairs, F.col("class_id"), F.col("other_class_id"))


def near_copy_groups(docs: DataFrame, width: int = 5) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id of its group."""
    sketches = stored(docs.select("doc_id", sketched("text", width).alias("s")).select("doc_id", "s.*"), "sketches")
    worded = sketches.filter("n_shingles > 0")
    first = F.min(F.struct("doc_id", "registers")).alias("first")
    classes = worded.groupBy("key1", "key2", "n_shingles").agg(first)
    classes = stored(classes.select("key1", "key2", "n_shingles", F.col("first.doc_id").alias("class_id"), "first.registers"), "classes")

    banded = classes.select("class_id", F.explode(band_keys(F.col("registers"))).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("class_id").alias("smallest"), F.count("*").alias("members")).filter("members > 1")
    members = stored(banded.join(shared, "bucket"), "buckets")
    links = stored(confirmed(first_pairs(members), classes, docs, width), "links")
    groups = connected_components(links)

    # Buckets may hide links between members that weren't compared or don't match the smallest.
    # The most typical class of the largest group takes its place, and what then remains apart is compared by differences from it.
    named = divided_buckets(members.select("bucket", "class_id"), groups)
    named = stored(with_pivots(named, members, groups), "pivots")
    pairs = named.filter("component <> main")
    links = stored(links.union(confirmed(distinct_pairs(pairs, F.col("class_id"), F.col("pivot")), classes, docs, width)), "links")
    groups = connected_components(links)
    unsettled = named.filter("class_id <> pivot").groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    named = divided_buckets(named.select("bucket", "class_id", "pivot").join(unsettled, "bucket"), groups)
    more = stored(confirmed(pairs_by_difference(named, groups, docs, width), classes, docs, width), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    of_class = classes.join(groups, F.col("class_id") == F.col("id"), "left").select("key1", "key2", F.coalesce("component", "class_id").alias("component"))
    return (sketches.join(of_class, ["key1", "key2"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))
