"""Near-duplicates by SimHash fingerprints, found through an index in Gray-code order."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.llm.common import TextFunction, map_texts, stored
from episodic.llm.graph import components

SHINGLE = 3
SEED = 42
RADIUS = 3
FANOUT = 8  # children of an index node
QUERIES = 256  # fingerprints that go down the index together
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None) -> int:
    """SimHash of a text's 3-word shingles, repeats included: a bit is 1 if more than half of their XXH64 hashes set it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(words, words[1:], words[2:]) if len(words) >= SHINGLE else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def gray_rank(fingerprints: Column) -> Column:
    """Place of a 64-bit value in the sequence in which each value differs from the next in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints.bitwiseXOR(F.shiftrightunsigned(fingerprints, shift))
    return fingerprints


def gray_ranks(fingerprints: np.ndarray) -> np.ndarray:
    """The same for an array, as signed numbers, which is the order that Spark sorts by."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks.view(np.int64)


class GrayIndex:
    """Search tree over bit patterns that stand in Gray order.

    Neighbours in that order share most bits.  A node stands for a few children
    and holds the bits in which they all agree; the children keep only the bits
    that no node above them holds.  Going down, a query adds up the bits in which
    it differs, and leaves a whole group behind as soon as they exceed the radius.
    """

    def __init__(self, patterns: np.ndarray, masks: np.ndarray):
        levels = [(patterns, masks)]
        while len(patterns) > FANOUT:
            starts = np.arange(0, len(patterns), FANOUT)
            first = patterns[starts]
            odd = patterns ^ np.repeat(first, FANOUT)[:len(patterns)]
            masks = np.bitwise_and.reduceat(masks, starts) & ~np.bitwise_or.reduceat(odd, starts)
            patterns = first
            levels.append((patterns, masks))
        self.levels = []
        above = np.zeros(1, np.uint64)
        for patterns, masks in reversed(levels):
            held = np.repeat(above, FANOUT)[:len(patterns)]
            self.levels.append((patterns, masks & ~held))
            above = masks

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (place in ``queries``, place in the index) within the radius, a few queries at a time."""
        for at in range(0, len(queries), QUERIES):
            some = queries[at:at + QUERIES]
            rows, nodes = np.arange(len(some)), np.zeros(len(some), np.int64)
            apart = np.zeros(len(some), np.uint8)
            for patterns, masks in self.levels:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                rows, apart = np.repeat(rows, FANOUT), np.repeat(apart, FANOUT)
                there = nodes < len(patterns)
                rows, nodes, apart = rows[there], nodes[there], apart[there]
                apart = apart + np.bitwise_count((some[rows] ^ patterns[nodes]) & masks[nodes])
                close = apart <= RADIUS
                rows, nodes, apart = rows[close], nodes[close], apart[close]
            yield rows + at, nodes


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def link_slices(frame: pd.DataFrame) -> pd.DataFrame:
    """Links between the fingerprints of two slices, or within one.

    A link that joins nothing new is left out, so there are fewer links than
    fingerprints, however many of them lie close together.
    """
    # Sorted, as rows arrive in any order and the links that are left out depend on it.
    parts = {own: np.sort(np.frombuffer(b"".join(rows), np.uint64)) for own, rows in frame.groupby("lower")["fingerprints"]}
    queries, members = parts.get(True), parts.get(False)
    if frame["low"].iloc[0] == frame["high"].iloc[0]:
        members = queries
    found = []
    if queries is not None and members is not None:
        members = members[np.argsort(gray_ranks(members))]
        values = np.concatenate([queries, members])
        _, group = np.unique(values, return_inverse=True)
        for rows, places in GrayIndex(members, np.full(len(members), ALL_BITS)).near(queries):
            a, b = group[rows], group[len(queries) + places]
            while (apart := a != b).any():
                rows, places, a, b = rows[apart], places[apart], a[apart], b[apart]
                # Every group joins the smallest one that it touches, all at once.
                low, high = np.minimum(a, b), np.maximum(a, b)
                order = np.lexsort((low, high))
                first = order[np.concatenate(([True], high[order][1:] != high[order][:-1]))]
                found += zip(queries[rows[first]].view(np.int64).tolist(), members[places[first]].view(np.int64).tolist())
                lead = np.arange(len(values))
                lead[high[first]] = low[first]
                while (lead[lead] != lead).any():
                    lead = lead[lead]
                group, a, b = lead[group], lead[a], lead[b]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def fingerprint_links(fingerprints: DataFrame, per_slice: int = 64) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values within three bits of each other.

    The values are cut into slices of equal size in Gray order, about
    ``sqrt(n) / per_slice`` of them.  An index over the slices' shared bits tells
    each value which slices it can have neighbours in.  Two slices then meet in one
    task with only those values, in an index of their own.  So a task holds two
    slices at most, and a slice grows only with the square root of the input.
    """
    slices = max(1, math.ceil(math.sqrt(fingerprints.count()) / per_slice))
    cuts = [i / slices for i in range(1, slices)]
    bounds = np.array(fingerprints.agg(F.percentile_approx(gray_rank(F.col("fingerprint")), cuts, 100 * slices)).first()[0]
                      if cuts else [], np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.searchsorted(bounds, gray_ranks(_unsigned(batch.column(0))))
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), batch.column(0)], names=["slice", "fingerprint"])

    sliced = fingerprints.mapInArrow(cut, "slice int, fingerprint long")
    upper = sorted(sliced.groupBy("slice").agg(F.bit_and("fingerprint"), F.bit_or("fingerprint")).collect())
    numbers, shared, any_set = (np.array([row[i] for row in upper], np.int64) for i in range(3))
    agreed = ~(shared ^ any_set).view(np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = GrayIndex(shared.view(np.uint64), agreed)
        for batch in batches:
            values, home = _unsigned(batch.column(1)), batch.column(0).to_numpy()
            for rows, places in index.near(values):
                own, other = home[rows], numbers[places]
                meeting = np.stack([np.minimum(own, other), np.maximum(own, other), own <= other])
                kinds, kind = np.unique(meeting, axis=1, return_inverse=True)
                order = np.argsort(kind.ravel(), kind="stable")
                parts = np.split(values[rows[order]], np.cumsum(np.bincount(kind.ravel()))[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds[0], pa.int32()), pa.array(kinds[1], pa.int32()), pa.array(kinds[2].astype(bool)),
                     pa.array([part.tobytes() for part in parts], pa.binary())], names=["low", "high", "lower", "fingerprints"])

    meetings = sliced.mapInArrow(send, "low int, high int, lower boolean, fingerprints binary")
    return meetings.groupBy("low", "high").applyInPandas(link_slices, "a long, b long")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Groups of ``docs(doc_id, text)`` whose SimHash fingerprints differ in three bits or fewer, directly or through others.

    A-Z count as lower case and words are parted by blanks.  Texts under three
    words are one shingle; NULL texts and texts without words have fingerprint
    zero and are linked like any other.  Every distinct fingerprint takes part
    once, however many documents have it.  Rows that repeat a doc_id appear once
    each; a NULL doc_id is never the smallest of its group.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id (the
    smallest doc_id of the group).
    """
    def begin() -> TextFunction:
        return lambda texts: [[fingerprint(text) for text in texts]]

    prints = stored(map_texts(docs, {"fingerprint": "long"}, begin), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = fingerprint_links(classes.select("fingerprint"))
    joined = components(links).select(F.col("node").alias("fingerprint"), "component")
    grouped = classes.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
