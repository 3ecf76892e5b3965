"""Benchmark decontamination by SimHash windows and exact shingle similarity."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episodic.llm.common import NOT_A_WORD, probably_wanted, stored

SHINGLE = 5
BLOCKS, BLOCK_BITS = 8, 8
# Fingerprints that differ in fewer bits than this agree on one block but for two bits.
RADIUS = 23
FLIPS = [sum(1 << bit for bit in bits) for size in range(3) for bits in combinations(range(BLOCK_BITS), size)]

_FIVE_WORDS = ", ".join(f"words[i + {place}]" for place in range(SHINGLE))

FINGERPRINT = """
aggregate(sequence(0, 63), 0L, (bits, b) -> bits |
    if(aggregate(shingles, 0L, (sum, s) -> sum + if((shiftright(s.hash, b) & 1) = 1, s.weight, -s.weight)) > 0,
       shiftleft(1L, b), 0L))
"""

# No filter on the number of words stands before this: Spark would cut each text twice.
SHINGLE_HASHES = (f"if(size(words) >= {SHINGLE}, transform(sequence(0, size(words) - {SHINGLE}), "
                  f"i -> xxhash64({_FIVE_WORDS})), cast(array() AS array<bigint>))")

_WEIGHT = "aggregate({}, 0L, (sum, s) -> sum + s.weight)"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_A_WORD), "")


def _shingle_text(first: str, last: str) -> str:
    """SQL for the distinct 5-word shingles that start at word ``first`` to ``last``; long ones weigh more."""
    return (f"array_distinct(transform(sequence({first}, {last}), i -> "
            f"struct(xxhash64({_FIVE_WORDS}) AS hash, cast(length(concat({_FIVE_WORDS})) AS long) AS weight)))")


def _block_keys() -> Column:
    """The eight blocks of a fingerprint, each with its place."""
    return F.expr(f"transform(sequence(0, {BLOCKS - 1}), k -> struct(k AS place, "
                  f"shiftrightunsigned(fingerprint, k * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1} AS bits))")


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Benchmark items that stand in a document, nearly or word for word.

    ``docs(doc_id, text)`` are searched for ``benchmark(item_id, text)``.  A
    window is as long as an item; it matches when the weighted Jaccard similarity
    of their 5-word shingles, in any case and punctuation, is at least
    ``similarity``.  A shingle weighs as many letters as it has.

    * A matching window shares at least ``similarity`` of its item's weight.  So
      every window is looked at, from start to end of every document, in which
      shared shingles of the item stand close enough together for that.
    * Each gets a 64-bit SimHash.  Items are indexed by the eight blocks of
      theirs, with up to two bits flipped, which finds every fingerprint within
      23 bits.  At the threshold a pair is farther apart 3 times in 100,000.
    * The pairs found are compared exactly.

    NULL texts, and texts and items under five words, match nothing.  Repeated
    items are reported each; rows that repeat a doc_id are one document.

    Returns doc_id, item_id, start_word and similarity of the best window.
    """
    enough = F.size("words") >= SHINGLE
    items = (benchmark.select("item_id", _words(F.col("text")).alias("words")).where(enough)
             .withColumn("length", F.size("words"))
             .withColumn("shingles", F.expr(_shingle_text("0", f"size(words) - {SHINGLE}")))
             .withColumn("fingerprint", F.expr(FINGERPRINT)))
    items = stored(items, "benchmark-items")
    shingles = stored(items.select("item_id", "length", F.expr(_WEIGHT.format("shingles")).alias("total"),
                                   F.inline("shingles")), "benchmark-shingles")
    longest = items.agg(F.max("length")).first()[0] or 0

    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    hits = texts.select("doc_id", F.posexplode(F.expr(SHINGLE_HASHES)).alias("place", "hash")).join(shingles, "hash")
    # A window belongs to the first shared shingle in it.  All that it shares follows within an item's length.
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("place")
    within = in_order.rangeBetween(0, longest)
    close = (hits.withColumn("before", F.lag("place", 1, -1).over(in_order)).withColumn("ahead", F.sum("weight").over(within))
             .withColumn("shared", F.collect_list(F.struct("place", "weight")).over(within))
             .where(F.col("ahead") >= similarity * F.col("total")))
    earliest = F.greatest(F.col("before") + 1, F.col("place") - F.col("length") + SHINGLE, F.lit(0))
    close = close.withColumn("first", F.least(earliest, "place"))
    rich_enough = F.expr(f"""filter(sequence(first, place), start -> {similarity} * total <= aggregate(shared, 0L,
        (sum, hit) -> sum + if(hit.place <= start + length - {SHINGLE}, hit.weight, 0L)))""")
    starts = stored(close.select("doc_id", "item_id", "length", F.explode(rich_enough).alias("start"))
                    .groupBy("doc_id").agg(F.collect_set(F.struct("start", "length", "item_id")).alias("starts")),
                    "contamination-windows")

    # Stored, so that only the texts with a window are cut into words again.  The others stay out of the join's shuffle.
    marked = stored(probably_wanted(docs.select("doc_id", "text"), starts).join(starts, "doc_id"), "contamination-texts")
    windows = (marked.select("doc_id", "starts", _words(F.col("text")).alias("words"))
               .select("doc_id", F.inline(F.expr(
                   "transform(filter(starts, at -> at.start + 5 <= size(words)), at -> struct(at.start AS start, at.item_id AS item_id, "
                   + _shingle_text("at.start", f"least(at.start + at.length, size(words)) - {SHINGLE}") + " AS shingles))")))
               .distinct())
    # Each step is stored, or Spark would work out a fingerprint again wherever it is used.
    windows = stored(stored(windows, "window-shingles").withColumn("fingerprint", F.expr(FINGERPRINT)),
                     "window-fingerprints")
    keyed = windows.withColumn("key", F.explode(_block_keys()))
    flipped = F.explode(F.array(*[F.lit(mask) for mask in FLIPS])).alias("flip")
    index = stored(items.select("item_id", F.col("fingerprint").alias("item_fingerprint"), F.explode(_block_keys()).alias("key"))
                   .select("*", flipped)
                   .select("item_id", "item_fingerprint", F.col("key.place").alias("place"),
                           F.col("key.bits").bitwiseXOR(F.col("flip")).alias("bits")), "benchmark-index")
    # A window is only compared with the item whose shingles it shares.
    near = (keyed.select("doc_id", "start", "item_id", "shingles", "fingerprint", "key.place", "key.bits")
            .join(index, ["item_id", "place", "bits"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
            .select("doc_id", "start", "item_id", "shingles").distinct())
    shared = F.expr(_WEIGHT.format("array_intersect(shingles, item_shingles)"))
    total = F.expr(_WEIGHT.format("array_union(shingles, item_shingles)"))
    return (near.join(items.select("item_id", F.col("shingles").alias("item_shingles")), "item_id")
            .select("doc_id", "item_id", "start", (shared / total).alias("similarity"))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max_by("start", F.struct("similarity", -F.col("start"))).cast("long").alias("start_word"),
                 F.max("similarity").alias("similarity")))
