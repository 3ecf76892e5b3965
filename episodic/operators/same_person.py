"""People who were probably entered twice: nearly the same name on the same series.

Comparing all people of a series with each other would fail on a long-running one,
so names only meet where they have a piece in common.  If one name turns into the
other by at most ``k`` edits and the shorter one is cut into ``k + 1`` pieces, at
least one piece stands unchanged in the longer one, shifted by at most ``k``
places.  People are joined on the series, both lengths and such a piece, which
loses no pair; Spark then counts the edits of those that met.

Most series have few people.  There all names are compared directly, which sends
each name once and not once for each of its pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.operators.people import series_people
from episodic.session import scratch_location
from episodic.sources.stages import materialize

# Names may differ by 3 edits in 20 characters of the longer one.
EDITS, CHARACTERS = 3, 20

# Cutting longer names costs more than it saves; they meet on series and lengths alone.
LONGEST_CUT = 60

# Up to so many names, all names of a series are compared with each other.
FEW = 50


def compared_name(name: Column) -> Column:
    """The name in lower case, without outer blanks and with one blank for each inner run of them."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def _pieces(names: DataFrame) -> DataFrame:
    """The pieces of names for each pair of lengths ``shorter`` and ``longer``; ``at`` is a piece's place in the shorter name."""
    cut = F.col("longer") <= LONGEST_CUT
    k = F.expr(f"{EDITS} * longer DIV {CHARACTERS}")
    pieces = (names.withColumn("k", k).withColumn("last", F.when(cut, F.col("k")).otherwise(0))
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("piece")))
    return (pieces.withColumn("at", F.expr("piece * shorter DIV (last + 1)"))
            .withColumn("size", F.when(cut, F.expr("(piece + 1) * shorter DIV (last + 1)") - F.col("at")).otherwise(0)))


def _text(start: Column) -> Column:
    return F.substring("name", (start + 1).cast("int"), F.col("size").cast("int"))


def _alike(pairs: DataFrame) -> DataFrame:
    """The pairs that can be one person, with the edits between their names; ``longer`` is the longer name's length."""
    return (pairs.where(F.coalesce(F.col("born") == F.col("other_born"), F.lit(True)))
            .withColumn("edits", F.levenshtein("name", "other_name").cast("long"))
            .where(CHARACTERS * F.col("edits") <= EDITS * F.col("longer"))
            .select("series_id", "person_id", "other_id", "edits"))


def _in_small_series(known: DataFrame) -> DataFrame:
    """Pairs found by comparing all names of a series."""
    others = known.select("series_id", *[F.col(name).alias(f"other_{name}") for name in ("person_id", "name", "born", "length")])
    others = others.withColumnRenamed("other_person_id", "other_id")
    longer, shorter = F.greatest("length", "other_length"), F.least("length", "other_length")
    return _alike(known.join(others, "series_id").where(F.col("person_id") < F.col("other_id")).withColumn("longer", longer)
                  .where(CHARACTERS * (longer - shorter) <= EDITS * longer))


def _in_crowded_series(known: DataFrame) -> DataFrame:
    """Pairs found by the pieces that their names have in common."""
    as_shorter = _pieces(known.withColumn("shorter", F.col("length")).withColumn(
        "longer", F.explode(F.expr(f"sequence(length, {CHARACTERS} * length DIV {CHARACTERS - EDITS})"))))
    as_longer = _pieces(known.withColumn("longer", F.col("length")).withColumn(
        "shorter", F.explode(F.expr(f"sequence(length - {EDITS} * length DIV {CHARACTERS}, length)"))))
    # Some unchanged piece has no more edits before it than pieces, and no more after it than pieces; only that one
    # is looked for.  The edits before it bound how far it shifts from the start, those after it how far from the end.
    before, after, shift = F.col("piece"), F.col("k") - F.col("piece"), F.col("longer") - F.col("shorter")
    places = F.when(F.col("longer") > LONGEST_CUT, F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.col("at") + F.greatest(-before, shift - after), F.col("at") + F.least(before, shift + after)))
    left = as_shorter.select("series_id", "shorter", "longer", "piece", _text(F.col("at")).alias("text"),
                             "person_id", "name", "born")
    right = as_longer.select("*", F.explode(places).alias("place")).select(
        "series_id", "shorter", "longer", "piece", _text(F.col("place")).alias("text"),
        F.col("person_id").alias("other_id"), F.col("name").alias("other_name"), F.col("born").alias("other_born"))

    # Of two names of one length, each is the shorter one once.
    once = (F.col("person_id") < F.col("other_id")) | ((F.col("shorter") < F.col("longer")) & (F.col("person_id") != F.col("other_id")))
    return _alike(left.join(right, ["series_id", "shorter", "longer", "piece", "text"]).where(once))


def probable_same_person(directors: DataFrame, writers: DataFrame, episodes: DataFrame,
                         name_basics: DataFrame) -> DataFrame:
    """Pairs of different people who share a series, and whose names and birth years allow that they are one.

    Names are compared by :func:`compared_name`; 20 times the edits between them
    may be 3 times the length of the longer one.  An unknown birth year fits any
    other.  People without a name are left out.  Where an id has several names, the
    closest ones count.

    Returns person_id (the smaller id), other_id, edits and shared_series.
    """
    names = name_basics.select(F.col("nconst").alias("person_id"), compared_name(F.col("primaryName")).alias("name"),
                               F.col("birthYear").alias("born")).where("name <> ''").distinct()
    known = (series_people(directors, writers, episodes).join(names, "person_id")
             .withColumn("length", F.char_length("name").cast("long")))
    known = materialize(known, scratch_location(directors.sparkSession, "series-names"))
    crowded = materialize(known.groupBy("series_id").count().where(F.col("count") > FEW).select("series_id"),
                          scratch_location(directors.sparkSession, "crowded-series"))
    met = (_in_small_series(known.join(crowded, "series_id", "left_anti"))
           .unionByName(_in_crowded_series(known.join(crowded, "series_id", "left_semi"))))

    per_series = met.groupBy(F.least("person_id", "other_id").alias("person_id"),
                             F.greatest("person_id", "other_id").alias("other_id"), "series_id").agg(F.min("edits").alias("edits"))
    return per_series.groupBy("person_id", "other_id").agg(F.min("edits").alias("edits"), F.count("*").alias("shared_series"))
