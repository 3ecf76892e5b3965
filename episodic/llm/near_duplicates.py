"""Near-duplicates by MinHash bands and sequential Bayesian verification."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.llm.common import TextFunction, map_texts, probably_wanted, stored
from episodic.llm.graph import components

SHINGLE = 5
PERCENT = 75  # two documents are linked when they share this much of their shingles
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 32  # signature positions compared at a time
MISS = 1e-6  # chance of dropping a pair that belongs together
BLOCK = 2_000_000  # shingles that one task compares at a time

_random = np.random.default_rng(11)
FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
STEPS = _random.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's 5-word shingles; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, words)), dtype=np.uint64)
    mixed = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for place, step in enumerate(STEPS):
        mixed = (mixed ^ hashes[place:place + len(mixed)]) * step
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        part = short[at:at + 1024, None] * FACTORS
        part += SHIFTS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of four signature values."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for column in lowest.reshape(BANDS, ROWS).T:
        key = (key ^ column) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def fewest_matches() -> dict[int, int]:
    """For n compared values, the fewest equal ones with which a pair stays in play.

    With a uniform prior, m equal values out of n leave the similarity a
    Beta(m + 1, n - m + 1) posterior.  A pair is dropped once less than ``MISS``
    of it lies at the threshold or above.
    """
    grid = np.linspace(0, 1, 20_001)[1:-1]
    above = grid >= PERCENT / 100
    limits = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[above].sum() >= MISS * density.sum():
                limits[n] = m
                break
    return limits


FEWEST_MATCHES = fewest_matches()


class Sets:
    """Signatures and shingle sets of one block, laid out for comparison with one set at a time."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray]):
        self.ids, self.sets = ids, sets
        self.sizes = np.array([len(s) for s in sets])
        self.signatures = np.stack([signature(s) for s in sets])

    def linked(self, shingles: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Indices of the sets linked with the given one."""
        rows = np.arange(len(self.sets))
        matches = np.zeros(len(rows), np.int64)
        for n, limit in FEWEST_MATCHES.items():
            matches += (self.signatures[rows, n - BATCH:n] == lowest[n - BATCH:n]).sum(axis=1)
            rows, matches = rows[matches >= limit], matches[matches >= limit]
            if not len(rows):
                return rows
        together = np.concatenate([self.sets[row] for row in rows])
        places = np.minimum(np.searchsorted(shingles, together), len(shingles) - 1)
        shared = np.add.reduceat((shingles[places] == together).astype(np.int64),
                                 np.concatenate(([0], np.cumsum(self.sizes[rows])[:-1])))
        return rows[100 * shared >= PERCENT * (self.sizes[rows] + len(shingles) - shared)]


def _unpacked(frame: pd.DataFrame) -> Sets:
    return Sets(frame["id"].to_numpy(), [np.frombuffer(s, dtype=np.uint64) for s in frame["shingles"]])


def link_to_pivot(frame: pd.DataFrame) -> pd.DataFrame:
    """For one block of a group: each member, and whether it is linked with the group's pivot."""
    group = _unpacked(frame)
    centre = int(np.flatnonzero(group.ids == frame["pivot"].iloc[0])[0])
    linked = np.zeros(len(group.ids), bool)
    linked[group.linked(group.sets[centre], group.signatures[centre])] = True
    return pd.DataFrame({"pivot": frame["pivot"], "id": group.ids, "linked": linked})


def link_the_rest(frame: pd.DataFrame) -> pd.DataFrame:
    """For one pair of blocks: links of the members that the pivot left out.

    Links that join nothing new are left out, so that there are fewer than members.
    """
    group = _unpacked(frame)
    root = {i: i for i in group.ids.tolist()}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in group.ids[frame["linked"].to_numpy()].tolist():
        root[i] = int(frame["pivot"].iloc[0])
    root.setdefault(int(frame["pivot"].iloc[0]), int(frame["pivot"].iloc[0]))
    found = []
    for row in np.flatnonzero(frame["asks"].to_numpy()):
        for other in group.linked(group.sets[row], group.signatures[row]):
            a, b = find(int(group.ids[row])), find(int(group.ids[other]))
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((int(group.ids[row]), int(group.ids[other])))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicates among ``docs(doc_id, text)``, with integer doc_ids.

    Two documents are linked when they share at least 75% of their distinct
    5-word shingles, in any letter case.  Linked documents, directly or through
    others, form a component.

    * Documents with equal sets become one class, so copies cost one row.
    * Classes that agree on one of 32 bands of four MinHash values are
      candidates.  A pair at the threshold misses all bands 5 times in a million.
    * In each band's bucket the class that shares most buckets with others is
      the pivot, and the other classes are compared with it.  In a group of
      copies of one text that settles nearly all.
    * Classes that are not linked with their pivot are compared with the rest of
      the pivot's group, in blocks of bounded size.  So no link is lost, and
      members that are already together are never compared.

    A comparison goes through the signatures in batches, drops a pair as soon as
    its similarity is improbable, and confirms the others on their full sets.

    NULL and empty texts have no shingles and are linked with nothing.  Rows
    that repeat a doc_id appear once each, with their own sets.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the
    component) and kept (doc_id = component_id).
    """
    def begin() -> TextFunction:
        def sketch(texts: list[str | None]) -> list[list]:
            sets = [shingle_set(text) for text in texts]
            return [[len(s) for s in sets],
                    [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    [band_keys(signature(s)) if len(s) else None for s in sets]]
        return sketch

    sketches = stored(map_texts(docs, {"n_shingles": "long", "digest": "binary", "bands": "array<long>"}, begin),
                      "sketches")
    classes = stored(sketches.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id")), "classes")
    rows = (sketches.select("doc_id", "digest", "bands").join(classes, "digest").where("doc_id = id")
            .select("id", F.explode("bands").alias("band")))
    counts = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(rows.join(counts, "band"), "buckets")

    scores = members.groupBy("id").agg(F.sum(F.log("n")).alias("score"))
    pivots = (members.join(scores, "id").groupBy("band")
              .agg(F.max(F.struct("score", -F.col("id"))).alias("top")).select("band", (-F.col("top.col2")).alias("pivot")))
    groups = stored(members.join(pivots, "band").select("pivot", "id").distinct(), "groups")

    wanted = groups.select(F.col("id").alias("doc_id")).distinct()
    # Not a semi-join: Spark would carry that out before the bitmap's join, over all texts.
    again = probably_wanted(docs.select("doc_id", "text"), wanted).join(wanted, "doc_id")
    sets = stored(map_texts(again, {"shingles": "binary"},
                            lambda: lambda texts: [[shingle_set(text).tobytes() for text in texts]])
                  .select(F.col("doc_id").alias("id"), (F.octet_length("shingles") / 8).alias("n"), "shingles")
                  .where("n > 0"), "shingle-sets")

    # Stored, so that the join has its own exchange and Spark can split a pivot with very many members.
    sized = stored(groups.join(sets.select("id", "n"), "id").groupBy("pivot").agg(
        F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members")), "group-sizes")
    placed = stored(groups.join(sized, "pivot").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")),
                    "blocks")
    # The pivot stands in every block of its group.
    starred = (placed.where("id <> pivot").select("pivot", "block", "id")
               .union(placed.where("id = pivot").select("pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "id")))
    star = stored(starred.join(sets, "id").groupBy("pivot", "block")
                  .applyInPandas(link_to_pivot, "pivot long, id long, linked boolean").where("id <> pivot"), "stars")

    open_groups = star.where("NOT linked").select("pivot").distinct()
    rest = (placed.where("members > 2").join(open_groups, "pivot", "left_semi")
            .join(star, ["pivot", "id"], "left").where("id <> pivot"))
    each_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = rest.where("NOT linked").select("pivot", "id", "linked", F.col("block").alias("asked_by"),
                                             each_block.alias("asked"), F.lit(True).alias("asks"))
    answering = rest.select("pivot", "id", "linked", each_block.alias("asked_by"), F.col("block").alias("asked"),
                            F.lit(False).alias("asks"))
    pairs = asking.union(answering).groupBy("pivot", "asked_by", "asked", "id", "linked").agg(F.max("asks").alias("asks"))
    more = (pairs.join(sets, "id").groupBy("pivot", "asked_by", "asked").applyInPandas(link_the_rest, "a long, b long"))

    links = star.where("linked").select(F.col("pivot").alias("a"), F.col("id").alias("b")).union(more)
    joined = components(links).select(F.col("node").alias("id"), "component")
    found = classes.join(joined, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (sketches.drop("bands").join(found, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
