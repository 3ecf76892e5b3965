"""Substring deduplication: texts are cut into chunks where their words say so, and chunks are compared by digest."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.llm.common import stored

DIGEST = np.random.default_rng(8).integers(0, 1 << 63, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8))
GEAR_BITS = 64  # a word leaves the rolling hash once it is shifted out of it
MOST_BITS = 1 << 29  # places in the bitmap of shared keys
BLOCK_WORDS = 1 << 10  # words of 64 bits that travel together; no bitmap is smaller

Point = tuple[int, int]


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * STEP + right) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def over_windows(values: np.ndarray, width: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over every window of ``width`` values, from windows of half the width."""
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = join(values[:-shift], values[shift:])
        span += shift
    return values


def gear_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The gear rolling hash ``hash = (hash << shift) + value`` after every word but the first ``width - 1``.

    The shift is such that a word's last bit leaves the hash ``width`` words later,
    so the hash depends on these words alone and finds its way back after an insertion.
    """
    shift = -(-GEAR_BITS // width)
    count = max(0, len(values) - width + 1)
    rolled = np.zeros(count, np.uint64)
    for place in range(width):
        rolled = (rolled << np.uint64(shift % GEAR_BITS)) + values[place:place + count]
    return rolled


def find_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, number of the text, and start and end in the text's bytes, of each word of all texts."""
    parts = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    raw = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    solid = np.concatenate(([False], ~BLANK[raw]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, ends
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(int(sizes.max()), STEP))
    letters = DIGEST[raw[solid[1:]]] * powers[np.arange(int(sizes.sum())) - np.repeat(firsts, sizes)]
    offsets = np.cumsum([0, *(len(part) + 1 for part in parts)])
    number = np.searchsorted(offsets, starts, "right") - 1
    hashes = _mixed(np.add.reduceat(letters, firsts), sizes.astype(np.uint64))
    return hashes, number, starts - offsets[number], ends - offsets[number]


def cut_chunks(texts: Sequence[str | None], width: int) -> tuple[np.ndarray, ...]:
    """Chunks of at least ``width`` words, cut where the lowest gear hash within ``width`` words changes.

    That hash is the chunk's key.  Cuts depend on nearby words only, so an
    insertion moves no cut beyond it.  A chunk goes on for ``width - 1`` words after the
    next one's start.  So every run of ``width`` words (a window) lies whole in one chunk.

    Returns the windows' hashes and first words; the chunks' first windows,
    numbers of windows, keys and digests; and what ``find_words`` returns.
    """
    words = find_words(texts)
    group = max(1, width * 2 // 5)
    hashes = over_windows(words[0], width, _mixed)
    keys = over_windows(gear_hashes(words[0], group), width - group + 1, np.minimum)
    number = words[1]
    first_words = np.flatnonzero(number[:len(hashes)] == number[len(number) - len(hashes):])
    hashes, keys, number = hashes[first_words], keys[first_words], number[first_words]
    if not len(hashes):
        return hashes, first_words, first_words, first_words, keys, hashes, *words
    new = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (number[1:] != number[:-1]))))
    counts = np.diff(np.append(new, len(hashes)))
    places = (np.arange(len(hashes)) - np.repeat(new, counts)).astype(np.uint64)
    digests = np.add.reduceat(_mixed(hashes, places), new)
    # Mixed, as the low bits of a gear hash tell only its last words.
    return hashes, first_words, new, counts, _mixed(keys[new], np.uint64(0)), digests, *words


def _map_slices(docs: DataFrame, columns: str, make: Callable[[pa.Array, list[str | None]], list]) -> DataFrame:
    names = ["doc_id", *(column.split()[0] for column in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(make(part.column(0), part.column(1).to_pylist()), names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {columns}")


def shared_keys(docs: DataFrame, width: int) -> DataFrame:
    """(key, varied): keys that two or more documents have, and whether their chunks differ."""
    def make(ids: pa.Array, texts: list[str | None]) -> list:
        _, first_words, new, _, keys, digests, _, number, _, _ = cut_chunks(texts, width)
        return [ids.take(pa.array(number[first_words[new]])), pa.array(keys.view(np.int64)), pa.array(digests.view(np.int64))]

    return (_map_slices(docs, "key long, digest long", make).groupBy("key")
            .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.min("digest").alias("c"), F.max("digest").alias("d"))
            .where("a < b").selectExpr("key", "c < d AS varied"))


def pack_words(frame: pd.DataFrame) -> pd.DataFrame:
    """One block of both bitmaps as bytes, from its words that aren't zero."""
    maps = np.zeros((2, BLOCK_WORDS), np.int64)
    maps[:, frame["word"].to_numpy() % BLOCK_WORDS] = frame[["shared", "varied"]].to_numpy().T
    return pd.DataFrame({"block": frame["block"].iloc[:1], "shared": [maps[0].tobytes()], "varied": [maps[1].tobytes()]})


def key_bitmaps(keys: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of all keys and of the varied ones, by the keys' low bits; of bounded size.

    They come to the driver as blocks of bytes, a partition at a time, so it never
    holds much more than the bitmaps themselves.
    """
    bits = min(MOST_BITS, 1 << max(16, (8 * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = (keys.groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(bit).alias("shared"), F.bit_or(F.when(F.col("varied"), bit).otherwise(F.lit(0).cast("long"))).alias("varied")))
    blocks = (words.withColumn("block", F.expr(f"word DIV {BLOCK_WORDS}")).groupBy("block")
              .applyInPandas(pack_words, "block long, shared binary, varied binary"))
    maps = np.zeros((2, bits // 64), np.int64)
    for block, *parts in blocks.toLocalIterator():
        for bitmap, part in zip(maps, parts):
            bitmap[block * BLOCK_WORDS:][:BLOCK_WORDS] = np.frombuffer(part, np.int64)
    return maps[0], maps[1]


def candidate_spans(docs: DataFrame, keys: DataFrame, width: int) -> DataFrame:
    """Spans that may stand in several documents, with a digest of their words.

    A chunk that is the same wherever its key occurs is one span.  Others, as
    at the ends of a passage, are given window by window.
    """
    maps = docs.sparkSession.sparkContext.broadcast(key_bitmaps(keys))

    def make(ids: pa.Array, texts: list[str | None]) -> list:
        hashes, first_words, new, counts, found, digests, _, number, starts, ends = cut_chunks(texts, width)
        shared, varied = maps.value
        place = (found & np.uint64(64 * len(shared) - 1)).astype(np.int64)
        is_shared, is_varied = ((bitmap[place >> 6] >> (place & 63)) & 1 == 1 for bitmap in (shared, varied))
        whole = is_shared & ~is_varied
        single = np.flatnonzero(np.repeat(is_varied, counts))
        first = first_words[np.concatenate((new[whole], single))]
        last = first_words[np.concatenate(((new + counts - 1)[whole], single))] + width - 1
        origin = np.searchsorted(number, number[first])
        return [ids.take(pa.array(number[first])), pa.array(np.concatenate((digests[whole], hashes[single])).view(np.int64)),
                *(pa.array(column.astype(np.int32)) for column in (first - origin, last + 1 - origin, starts[first], ends[last]))]

    return _map_slices(docs, "digest long, start_word int, end_word int, start_byte int, end_byte int", make)


def united(spans: list[tuple[Point, Point]]) -> list[tuple[Point, Point]]:
    """Sorted spans, with those that overlap or touch made one."""
    found: list[tuple[Point, Point]] = []
    for start, end in spans:
        if found and start[0] <= found[-1][1][0]:
            found[-1] = (found[-1][0], max(found[-1][1], end))
        else:
            found.append((start, end))
    return found


def split_passages(spans: list[tuple[Point, Point, bool]]) -> list[tuple[Point, Point, bool]]:
    """Passages (start, end, first) from spans (start, end, whether an earlier document has it).

    Points are (word, byte).  Words that an earlier document has in any of the spans are not first.
    """
    spans = sorted(spans)
    later = united([(start, end) for start, end, earlier in spans if earlier])
    found, at = [], 0
    for start, end in united([(start, end) for start, end, _ in spans]):
        while at < len(later) and later[at][0] < end:
            if start[0] < later[at][0][0]:
                found.append((start, later[at][0], True))
            found.append((*later[at], False))
            start = later[at][1]
            at += 1
        if start[0] < end[0]:
            found.append((start, end, True))
    return found


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Passages of at least ``min_words`` words that stand in two or more documents.

    A word belongs to a passage if any window of ``min_words`` words around it
    stands in another document, whatever blanks part the words.  So passages are
    found up to their last word, and text that merely repeats itself is none.

    ``first`` marks the copy to keep.  It is false for the words of every window
    that a document of lower id has, and a passage is split where that changes;
    a part that is first can then be shorter than ``min_words``.  When all that
    isn't first is taken out, one copy of each passage stays.

    Texts are cut into chunks by a gear rolling hash.  Chunks are compared by digest, and
    those whose key has several digests by the digests of their windows, which finds a
    passage's ends.  Digests are counted with partial sums, and each document's own
    spans are put in order afterwards, so no task holds all places of a passage.

    Returns doc_id, start_byte, end_byte, n_words and first.  NULL, empty and
    short texts have no passages; repeats inside one document don't count; rows
    that repeat a doc_id are one document.
    """
    keys = stored(shared_keys(docs, min_words), "shared-keys")
    spans = stored(candidate_spans(docs, keys, min_words), "candidate-spans")
    # Stored, so that the join has its own exchange and Spark can split the digests with very many copies.
    copies = stored(spans.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                    .where("first_doc < last_doc").select("digest", "first_doc"), "copied-spans")
    columns = ["start_word", "start_byte", "end_word", "end_byte"]
    own = (spans.join(copies, "digest").withColumn("earlier", F.coalesce(F.col("first_doc") < F.col("doc_id"), F.lit(True)))
           .groupBy("doc_id").agg(F.collect_list(F.struct(*columns, "earlier")).alias("spans")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column(1)
                fields = [column.to_pylist() for column in lists.flatten().flatten()]
                edges = np.cumsum([0, *lists.value_lengths().to_pylist()])
                every = [((a, b), (c, d), earlier) for a, b, c, d, earlier in zip(*fields)]
                found = [(row, *passage) for row in range(len(lists))
                         for passage in split_passages(every[edges[row]:edges[row + 1]])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([row for row, *_ in found], pa.int64())),
                     pa.array([start[1] for _, start, _, _ in found], pa.int32()),
                     pa.array([end[1] for _, _, end, _ in found], pa.int32()),
                     pa.array([end[0] - start[0] for _, start, end, _ in found], pa.int64()),
                     pa.array([first for *_, first in found], pa.bool_())],
                    names=["doc_id", "start_byte", "end_byte", "n_words", "first"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return own.mapInArrow(split, f"doc_id {kind}, start_byte int, end_byte int, n_words long, first boolean")
