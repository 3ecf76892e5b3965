"""Fingerprints and their groups against comparing all pairs."""

import os
import re

import numpy as np
import pandas as pd
import xxhash

from episodic.llm.fingerprints import (ALL_BITS, RADIUS, GrayIndex, fingerprint, fingerprint_groups, gray_ranks,
                                       link_slices)
from episodic.llm.graph import components
from tests.conftest import data_dir, spark
from tests.llm.test_text_jobs import ODD

__all__ = ["data_dir", "spark"]


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id that each id reaches, by comparing every pair."""
    ids = sorted(prints)
    values = np.array([prints[doc] for doc in ids], np.uint64)
    smallest = np.arange(len(ids))
    near = np.bitwise_count(values[:, None] ^ values) <= RADIUS
    while True:
        spread = np.array([smallest[row].min() for row in near])
        if (spread == smallest).all():
            return {doc: ids[first] for doc, first in zip(ids, smallest)}
        smallest = spread


def test_groups_of_documents(spark, data_dir):
    odd = spark.createDataFrame([(doc, text, "x") for doc, text in ODD if doc is not None],
                                "doc_id long, text string, fingerprint string")
    for df in (spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")), odd):
        prints = {row.doc_id: plain_fingerprint(row.text) for row in df.collect()}
        groups = plain_groups(prints)
        found = {row[0]: tuple(row[1:]) for row in fingerprint_groups(df).collect()}
        assert found == {doc: (f"{prints[doc]:016x}", groups[doc]) for doc in prints}
    assert fingerprint_groups(odd.limit(0)).collect() == []


def test_null_ids_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (3, None), (4, " ")], "doc_id long, text string")
    found = sorted(((row.doc_id, row.component_id) for row in fingerprint_groups(df).collect()), key=str)
    assert found == [(3, 3), (4, 3), (5, 5), (5, 5), (None, 5)]


def test_index_finds_all_neighbours():
    """Random values, close ones, and a crowd of values that all lie near each other."""
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 63, 2000, dtype=np.uint64) * np.uint64(2)
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    values = np.unique(np.concatenate([values, values[:300] ^ np.uint64(5), (values[0] ^ bits[:, None] ^ bits).ravel()]))
    values = values[np.argsort(gray_ranks(values))]
    found = np.zeros((len(values), len(values)), bool)
    for rows, places in GrayIndex(values, np.full(len(values), ALL_BITS)).near(values):
        found[rows, places] = True
    assert (found == (np.bitwise_count(values[:, None] ^ values) <= RADIUS)).all()


def test_very_long_text():
    text = "one two three four " * 300_000
    assert fingerprint(text) == int(np.array(plain_fingerprint(text), np.uint64).view(np.int64))


def test_links_do_not_depend_on_the_order_of_rows():
    values = np.random.default_rng(3).permutation(256).astype(np.uint64)
    frame = pd.DataFrame({"low": 0, "high": 0, "lower": True, "fingerprints": [value.tobytes() for value in values]})
    assert link_slices(frame).equals(link_slices(frame[::-1]))


def test_links_that_differ_between_runs(spark):
    """Two spanning trees of one group: whichever is found, the group is whole."""
    runs = spark.sparkContext.accumulator(0)

    def find(frames):
        for _ in frames:
            runs.add(1)
            yield pd.DataFrame({"a": [3, 2], "b": [2, 1]})

    found = components(spark.range(1).repartition(1).mapInPandas(find, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1)]
    assert runs.value == 1
