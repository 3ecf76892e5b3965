"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episodic.llm.common import stored, word_count

BUCKETS = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Words to take from each source, from ``sizes(source, source_size)``, one row per source.

    Sources in code-point order (NULL last) get the weights in turn and share
    the total of all sizes.  No source gives more than ``max_copies`` times its
    size; what it can't give goes to the others by weight.  That is one common
    rate of words per unit of weight, found from the sources ordered by the
    rate at which each is exhausted.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("limit_rate", "turn")
    ranked = (sizes.withColumn("turn", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(cycle, (F.col("turn") % len(weights) + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
              .withColumn("limit_rate", F.col("limit") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("spent", F.sum("limit").over(by_limit) - F.col("limit"))
              .withColumn("open_weight", F.sum("weight").over(everything)
                          - F.sum("weight").over(by_limit) + F.col("weight"))
              .withColumn("rate", (F.col("total") - F.col("spent")) / F.col("open_weight")))
    common_rate = F.min(F.when(F.col("rate") <= F.col("limit_rate"), F.struct("limit_rate", "turn", "rate")))
    return (ranked.withColumn("common", common_rate.over(everything)["rate"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3,
                  short_text: int = 100, seed: int = 0, whole_rows: bool = False) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, source, text)``.

    A source whose target is m times its size gives floor(m) whole copies of
    every document.  The rest comes from a Pareto order sample: documents are
    ranked by the odds of a random number over their inclusion odds, and taken
    in that order until their words reach what is left of the target.
    Inclusion odds grow with length, ``size / (size + short_text)``, so that
    fragments are the last to be repeated.

    The cut in that order comes from sums over 65,536 buckets of rank, and then
    over as many parts of the one bucket that the cut falls into.  No task
    sorts or holds a source, however large.

    Random numbers are a hash of doc_id and seed, so reruns agree; rows that
    repeat a doc_id are taken or left together.  NULL and empty texts have size
    0 and are never taken.  A NULL source counts as a source of its own.

    Returns doc_id, source, size, source_size, target, copies, taken, and with
    ``whole_rows`` a struct ``row`` of all columns of ``docs``, which saves
    joining the result to the documents again.
    """
    uniform = ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53)))
    weight = F.col("size") / (F.col("size") + F.lit(float(short_text)))
    ratio = uniform / (1 - uniform) / weight

    def ranked(*kept: Column) -> DataFrame:
        """Each document's size and its place in the order, by bucket and part."""
        return (docs.select(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"), *kept)
                .withColumn("place", F.when(F.col("size") > 0, ratio / (1 + ratio)) * BUCKETS)
                .withColumn("bucket", F.least(F.floor("place"), F.lit(BUCKETS - 1)).cast("int"))
                .withColumn("part", F.least(F.floor((F.col("place") - F.col("bucket")) * BUCKETS), F.lit(BUCKETS - 1))
                            .cast("int"))
                .drop("place"))

    sized = stored(ranked(), "mix-sizes")

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_copies)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))  # a source may have no words
    targets = stored(targets.withColumn("whole", whole.cast("int"))
                     .withColumn("open", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")

    def cut(sums: DataFrame, step: str) -> DataFrame:
        """The step in which the running total passes the open words, and what is open there."""
        upto = F.sum("words").over(Window.partitionBy("source").orderBy(step))
        return (sums.withColumn("upto", upto).where(F.col("upto") > F.col("open"))
                .groupBy("source").agg(F.min_by(F.struct(step, (F.col("open") - F.col("upto") + F.col("words"))
                                                         .alias("left"), "words"), step).alias("at"))
                .select("source", f"at.{step}", "at.left", "at.words"))

    def same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        renamed = right.withColumnRenamed("source", "right_source")
        return left.join(renamed, F.col("source").eqNullSafe(F.col("right_source")), how).drop("right_source")

    coarse = sized.where("size > 0").groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    first = stored(cut(same_source(coarse, targets.select("source", "open")), "bucket")
                   .select("source", F.col("bucket").alias("cut_bucket"), F.col("left").alias("open")), "mix-buckets")
    fine = (same_source(sized.where("size > 0"), first).where(F.col("bucket") == F.col("cut_bucket"))
            .groupBy("source", "part", "open").agg(F.sum("size").alias("words")))
    # The last part is taken when that brings the source nearer to its target.
    second = cut(fine, "part").select("source", F.col("part").alias("cut_part"),
                                      (F.col("left") * 2 >= F.col("words")).alias("last_in"))
    cuts = stored(same_source(same_source(targets, first.drop("open"), "left"), second, "left"), "mix-cuts")

    in_sample = (F.col("cut_bucket").isNull() & (F.col("open") > 0)
                 | (F.col("bucket") < F.col("cut_bucket"))
                 | (F.col("bucket") == F.col("cut_bucket"))
                 & (F.col("cut_part").isNull() | (F.col("part") < F.col("cut_part"))
                    | (F.col("part") == F.col("cut_part")) & F.col("last_in")))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(in_sample, F.lit(False)).cast("int")).otherwise(0)
    # Whole rows are ranked again as they are read, which saves a stored copy of the texts.
    documents = ranked(F.struct("*").alias("row")) if whole_rows else sized
    return (same_source(documents, cuts).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), *(["row"] if whole_rows else [])))
