"""Token alignment against a plain walk over both sides' tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from episodic.llm.token_alignment import Tokenizers, align_tokens, merge_path, overlaps
from tests.conftest import data_dir, spark

__all__ = ["data_dir", "spark"]

# Made-up texts with blanks of every kind, special tokens as plain text, and characters that a tokenizer changes.
ODD = [None, "", " ", "  ", " a", "a ", "a  b", "\n", "\n a", "a\n\n b", "a \n b", "<|endoftext|> x", "<s> a </s>", "x ▁ y",
       "don't  stop 's", "　a 　b", "\xa0 \xa0x", "a\x1cb \x1c c", "\x00 a", "é é", "\U0001F469‍\U0001F467",
       " " * 5000 + "x", "ab" * 4000, "​ ﻿", "１２ ﬁ", " " * 1_000_000 + "end", "word " * 500_000]


def walk(a, b, a_bytes, b_bytes):
    """Pairs of overlapping tokens and the groups' texts."""
    pairs, groups, at_a, at_b = [], [], 0, 0
    end_a = end_b = 0
    while at_a < len(a) or at_b < len(b):
        if end_a == end_b:
            groups.append(([], []))
        new_a, new_b = end_a <= end_b, end_b <= end_a
        if new_a:
            end_a += len(a_bytes[a[at_a]])
            groups[-1][0].append(a[at_a])
            at_a += 1
        if new_b:
            end_b += len(b_bytes[b[at_b]])
            groups[-1][1].append(b[at_b])
            at_b += 1
        pairs.append((a[at_a - 1], b[at_b - 1]))
    return pairs, ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups), len(groups)


def expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a_file, b_file = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    first, second = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    first.encode_special_tokens = True
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        known = Tokenizers(a.read(), b.read())
    found, counts = {}, Counter()
    for doc, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        joined = {b"".join(table[n] for n in ids) for table, ids in ((known.a_bytes, a), (known.b_bytes, b))}
        if joined != {(" " + (text or "")).encode()}:
            a = b = []
        found[doc] = (len(a), len(b), *walk(a, b, known.a_bytes, known.b_bytes))
        counts.update(found[doc][2])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {doc: (n_a, n_b, n_groups, len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs),
                  hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
            for doc, (n_a, n_b, pairs, groups, n_groups) in found.items()}


def aligned(df):
    return {row[0]: tuple(row[1:]) for row in align_tokens(df).collect()}


def test_odd_texts(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab \n\t.'1é世 　") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(doc, text, 0, "x") for doc, text in rows], "doc_id long, text string, n_a long, lot string")
    assert aligned(df) == expected(rows)


def test_documents(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    assert aligned(df) == expected([(row.doc_id, row.text) for row in df.collect()])


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "some text"), (1, "some text"), (None, "some")], "doc_id long, text string")
    rows = align_tokens(df).collect()
    assert sorted((row.n_a, row.count_sum) for row in rows) == [(1, 3), (2, 5), (2, 5)]
    assert align_tokens(df.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_pieces_of_the_merge(size):
    rng = np.random.default_rng(size)
    a, b = (np.unique(np.append(rng.integers(0, 3000, n), 3000)) for n in (900, 1500))
    cuts = merge_path(a, b, size)
    assert (np.diff(cuts.sum(axis=1)) <= size + 1).all() and tuple(cuts[-1]) == (len(a), len(b))
    ends = np.union1d(a, b)
    expected_pairs = np.searchsorted(a, ends), np.searchsorted(b, ends), np.isin(ends, a) & np.isin(ends, b)
    assert all((found == wanted).all() for found, wanted in zip(overlaps(a, b, size), expected_pairs))
