"""The rolling hash and shared passages against plain versions, and cuts that insertions don't move."""

import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np

from episodic.llm.repeated_passages import cut_chunks, gear_hashes, key_bitmaps, repeated_passages
from tests.conftest import spark

__all__ = ["spark"]


def test_rolling_hash_follows_its_recurrence():
    values = np.random.default_rng(1).integers(0, 1 << 63, 50, dtype=np.uint64)
    rolled, every = 0, []
    for value in values.tolist():
        rolled = ((rolled << 8) + value) % (1 << 64)
        every.append(rolled)
    assert gear_hashes(values, 8).tolist() == every[7:]
    assert gear_hashes(values[:3], 8).size == 0 and gear_hashes(values, 1).tolist() == values.tolist()


def test_an_insertion_changes_only_the_chunks_around_it():
    rng = random.Random(2)
    words = [f"w{rng.randrange(5000)}" for _ in range(3000)]
    before, after = (set(cut_chunks([" ".join(text)], 20)[5].tolist())
                     for text in (words, words[:1500] + ["one", "more", "remark"] + words[1500:]))
    assert len(before) > 200 and len(before - after) < 10


def test_chunks_cover_every_window_of_their_own_text():
    texts = [None, "", "too short", " ".join(f"a{n % 50}" for n in range(90)), "\n".join("b" * 19), " ".join(f"c{n}" for n in range(20))]
    hashes, first_words, new, counts, *_, number, _, _ = cut_chunks(texts, 20)
    assert counts.sum() == len(hashes) == 71 + 1
    assert np.array_equal(number[first_words], number[first_words + 19])


def shared_words(rows, width):
    """By plain search: the words, as (doc_id, place), in runs of ``width`` that two documents have; and those to keep."""
    holders = defaultdict(set)
    runs = [(doc, at, tuple(words[at:at + width])) for doc, text in rows for words in [(text or "").split()]
            for at in range(len(words) - width + 1)]
    for doc, _, run in runs:
        holders[run].add(doc)
    copied = [(doc, at, doc > min(holders[run])) for doc, at, run in runs if len(holders[run]) > 1]
    every = {(doc, at + place) for doc, at, _ in copied for place in range(width)}
    return every, every - {(doc, at + place) for doc, at, later in copied if later for place in range(width)}


def test_passages_equal_a_plain_search(spark):
    """Made-up texts put together from a few pieces of 5 to 70 words, so that they share passages of all lengths."""
    rng = random.Random(3)
    pieces = [[f"w{rng.randrange(400)}" for _ in range(rng.randint(5, 70))] for _ in range(60)]
    rows = [(n, rng.choice([" ", "\n", " \t "]).join(word for _ in range(rng.randint(1, 6)) for word in rng.choice(pieces)))
            for n in range(120)]
    rows += [(500, rows[7][1]), (501, None), (502, ""), (503, "w1 " * 50)]
    texts, every, first = dict(rows), set(), set()
    for row in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        places = [n for n, word in enumerate(re.finditer(r"\S+", texts[row.doc_id])) if row.start_byte <= word.start() < row.end_byte]
        assert len(places) == row.n_words
        every |= {(row.doc_id, place) for place in places}
        first |= {(row.doc_id, place) for place in places if row.first}
    assert (every, first) == shared_words(rows, 20) and len(first) > 500


def test_bitmaps_hold_all_keys_in_little_memory(spark):
    keys = spark.range(500_000).selectExpr("xxhash64(id) AS key", "id % 3 = 0 AS varied").cache()
    tracemalloc.start()
    maps = key_bitmaps(keys)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    rows = keys.toPandas()
    for bitmap, marked in zip(maps, (rows["key"], rows["key"][rows["varied"]])):
        places = np.unique(marked.to_numpy() & (64 * len(bitmap) - 1))
        assert (np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")) == places).all()
    assert peak < 6 * sum(bitmap.nbytes for bitmap in maps)
