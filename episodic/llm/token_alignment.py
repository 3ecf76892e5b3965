"""Where the tokens of two tokenizers overlap, by merging their end positions."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episodic.llm.common import stored
from episodic.llm.token_lengths import SPLIT_PATTERN

PIECE = 1 << 16  # token ends that one piece of the merge covers
LOT = 1 << 22  # characters of the texts that are aligned together
WINDOW = 1 << 20  # characters of one text that are encoded at a time
ID_BITS = 20  # a pair of ids is one number, with B's id in these lowest bits

# The characters with Unicode's White_Space property.
WHITE_SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# Before a single blank that a word follows, both tokenizers start a new token.
BOUNDARY = re.compile(f"(?<=[^ ])(?= [^{WHITE_SPACE}])")
EMPTY = np.zeros(0, np.uint32)
LONG_BLANKS = re.compile(r"\s{1000}")


def byte_of_letter() -> dict[str, int]:
    """The letters that stand for single bytes in a byte-level vocabulary.

    A printable Latin-1 character stands for itself; the other bytes take the
    letters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE (A) and a SentencePiece BPE (B), with the bytes of their tokens."""

    def __init__(self, a_json: str, b_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        letters = byte_of_letter()
        special = {token.content for token in self.a.get_added_tokens_decoder().values()}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            self.a_bytes[number] = token.encode() if token in special else bytes(letters[c] for c in token)
        # The same merges in a faster encoder, which takes an earlier merge for the one with the lower id.
        merged = [self.a.token_to_id("".join(pair)) for pair in json.loads(a_json)["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the first tokenizer's ids don't follow its merges")
        ranks = {token: number for number, token in enumerate(self.a_bytes) if token.decode("utf-8", "replace") not in special}
        self.fast_a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        pieces = [self.b.id_to_piece(n) for n in range(len(self.b))]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(n) else piece.replace("▁", " ").encode()
                        for n, piece in enumerate(pieces)]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("a piece of the second tokenizer holds several words")

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a blank and the text; none if the tokens don't give the text back.

        A long text is encoded in parts that end before a word.  No token of
        either side reaches across that place.
        """
        text = " " + text if text else ""
        a, b, at = [], [], 0
        while at < len(text):
            stop = BOUNDARY.search(text, at + WINDOW)
            end = stop.start() if stop else len(text)
            part = text[at:end]
            # The fast encoder's pattern runs out of stack on very long runs of blanks.
            a.append(array("I", self.a.encode(part, add_special_tokens=False).ids if LONG_BLANKS.search(part)
                           else self.fast_a.encode_ordinary(part)))
            tokens = self.b.encode(part[1:], num_threads=1)  # it puts the first blank back
            # A's tokens are the text's bytes; B may change characters.
            if b"".join(map(self.b_bytes.__getitem__, tokens)) != part.encode():
                return EMPTY, EMPTY
            b.append(array("I", tokens))
            at = end
        return tuple(np.concatenate([np.frombuffer(part, np.uint32) for part in parts]) if parts else EMPTY
                     for parts in (a, b))


@lru_cache(maxsize=1)
def load_tokenizers(a_json: str, b_model: bytes) -> Tokenizers:
    """Loaded once in each Python worker, which Spark uses for many tasks."""
    return Tokenizers(a_json, b_model)


def merge_path(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> np.ndarray:
    """Cuts (i, j) that divide the merge of two sorted arrays into pieces of equal work.

    The first ``size`` values of the merge are ``a[:i]`` and ``b[:j]`` for one i on
    the diagonal i + j = size, found by binary search; so are all other cuts, at
    once and independently.  A value in both arrays stays in one piece.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, size)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        early = searching & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(early, middle + 1, low), np.where(searching & ~early, middle, high)
    i, j = np.append(low, len(a)), np.append(diagonal - low, len(b))
    tied = (i > 0) & (j < len(b))
    tied[tied] = a[i[tied] - 1] == b[j[tied]]
    return np.stack([i, j + tied], axis=1)


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of overlapping tokens, given both sides' sorted end positions, and whether both end there.

    Between two ends that follow each other lies one token of each side, so each
    distinct end gives one pair.  The pieces of the merge are independent.
    """
    found = []
    cuts = merge_path(a, b, size)
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        ends = np.concatenate([a[i:i_end], b[j:j_end]])
        order = np.argsort(ends, kind="stable")
        ends, from_a = ends[order], order < i_end - i
        new = np.append(True, ends[1:] != ends[:-1])[:len(ends)]
        before_a = np.cumsum(from_a) - from_a
        place = np.arange(len(ends))
        found.append((i + before_a[new], j + (place - before_a)[new], ~np.append(new[1:], True)[new]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


@dataclass
class Lot:
    """Texts that are aligned together: their token ids, one after another, and how many tokens each has."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray

    def align(self, tokenizers: Tokenizers) -> None:
        """Pairs of overlapping tokens, with the last pair of each group marked, and the pairs of each text."""
        a_ends, b_ends = (np.cumsum(np.array([len(token) for token in table], np.int64)[ids])
                          for table, ids in ((tokenizers.a_bytes, self.a), (tokenizers.b_bytes, self.b)))
        self.link_a, self.link_b, self.closes = overlaps(a_ends, b_ends)
        # A text ends with the pair that holds its last token of A.
        self.links_until = np.searchsorted(self.link_a, np.cumsum(self.n_a))
        self.groups_until = np.append(0, np.cumsum(self.closes))[self.links_until]

    def group_texts(self, labels: np.ndarray) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``, stitched from the pairs of all pieces.

        ``labels`` holds the ids in digits, followed by each of the three separators.
        """
        last_a, last_b = self.link_a[self.closes], self.link_b[self.closes]
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        line = np.empty(len(self.a) + len(self.b), np.int64)
        third = len(labels) // 3
        ids_a, ids_b = self.a.astype(np.int64), self.b.astype(np.int64)
        ids_a[last_a] += third
        ids_b[last_b] += 2 * third
        line[np.arange(len(ids_a)) + np.repeat(last_b + 1 - in_b, in_a)] = ids_a
        line[np.arange(len(ids_b)) + np.repeat(last_a + 1, in_b)] = ids_b
        digits = labels[line]
        used = digits != 0
        until = np.append(0, np.cumsum(used.sum(axis=1)))[np.append(0, np.cumsum(self.n_a + self.n_b))]
        whole = digits[used].tobytes()
        return [whole[start:max(start, end - 1)] for start, end in zip(until.tolist(), until[1:].tolist())]


def _labels(count: int) -> np.ndarray:
    """Rows of digits for all ids with a comma, then with a bar, then with a semicolon behind."""
    texts = np.array([f"{n}{mark}".encode() for mark in ",|;" for n in range(count)])
    return texts.view(np.uint8).reshape(len(texts), -1)


def _lots(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``LOT`` characters."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)) // LOT
    starts = np.flatnonzero(np.diff(sizes, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
        yield batch.slice(start, end - start)


def align_tokens(docs: DataFrame, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How the tokens of tokenizers A and B overlap in ``docs(doc_id, text)``.

    A encodes a blank and the text, B the text, before which it puts a blank
    itself.  Token ends that both share cut them into groups.  Two tokens are
    linked when their byte ranges overlap.  A pair of ids counts as many links as
    it has in all documents.

    ``a_file`` is a byte-level BPE of the tokenizers library, ``b_file`` a
    SentencePiece BPE with byte fallback, both under a million ids; by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.  The driver reads them
    and sends their bytes (about 4 MB) to the executors.

    * Texts are aligned in lots.  All ends of a lot are merged in pieces of equal
      work, so a long text costs no more than short ones of the same length.
    * The lots are stored with their distinct id pairs.  Only these are counted
      over all documents, and each lot gets its own pairs' counts back.

    NULL and empty texts, and texts that the tokens don't give back byte for
    byte, have no tokens.  Rows that repeat a doc_id appear and count once each.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose
    pair is the most frequent one of its B id, ties included), count_sum (the
    pair's count, summed over links) and groups_sha256 (of ``a1,a2|b1;a3|b2,b3``;
    empty without tokens).
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        a_json = file.read()
    with open(b_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((a_json, file.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(*shared.value)
        labels = _labels(max(len(tokenizers.a_bytes), len(tokenizers.b_bytes)))
        number = TaskContext.get().partitionId() << 32
        for part in (lot for batch in batches for lot in _lots(batch)):
            encoded = [tokenizers.encode(text) for text in part.column(1).to_pylist()]
            n_a, n_b = (np.array([len(ids[side]) for ids in encoded], np.int64) for side in (0, 1))
            lot = Lot(*(np.concatenate(ids) for ids in zip(*encoded)), n_a, n_b)
            lot.align(tokenizers)
            n_links, n_groups = np.diff(lot.links_until, prepend=0), np.diff(lot.groups_until, prepend=0)
            pairs = (lot.a[lot.link_a].astype(np.int64) << ID_BITS) + lot.b[lot.link_b]
            # The pairs of each text, each once, and then those of the lot.
            own, times = np.unique((np.repeat(np.arange(len(n_a)), n_links) << 2 * ID_BITS) + pairs, return_counts=True)
            codes, places = np.unique(own & ((1 << 2 * ID_BITS) - 1), return_inverse=True)
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in lot.group_texts(labels)]
            lists = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests,
                     "n_pairs": np.bincount(own >> 2 * ID_BITS, minlength=len(n_a))}
            packed = {"places": places.astype(np.uint32), "times": times.astype(np.uint32), "pairs": codes,
                      "totals": np.bincount(places, times, len(codes)).astype(np.int64)}
            number += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(n_a)], pa.int32()), part.column(0)),
                 *(pa.array([values]) for values in lists.values()),
                 *(pa.array([values.tobytes()], pa.binary()) for values in packed.values())],
                names=["lot", "doc_id", *lists, *packed])

    figures = ["n_a", "n_b", "n_groups", "n_links"]
    lots = stored(docs.select("doc_id", "text").mapInArrow(
        align, f"lot long, doc_id array<{kind}>, {', '.join(f'{name} array<long>' for name in figures)}, "
               "groups_sha256 array<string>, n_pairs array<long>, places binary, times binary, pairs binary, totals binary"),
        "aligned-lots")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                pairs, totals = (np.frombuffer(part, np.int64) for part in packed)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), lot)), pa.array(pairs), pa.array(totals)],
                                                 names=["lot", "pair", "total"])

    pairs = lots.select("lot", "pairs", "totals").mapInArrow(unpack, "lot long, pair long, total long")
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << ID_BITS) - 1))
    counts = (pairs.groupBy("pair").agg(F.sum("total").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(same_b)))
    answers = (pairs.join(counts, "pair").groupBy("lot")
               .agg(F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("known"))
               .select("lot", "known.count", "known.best"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of = {name: batch.column(name)[row] for name in batch.schema.names}
                text = np.repeat(np.arange(len(of["doc_id"].values)), of["n_pairs"].values.to_numpy())
                places, times = (np.frombuffer(of[name].as_py(), np.uint32) for name in ("places", "times"))
                count, best = (np.array(of[name].as_py() or [], np.int64)[places] for name in ("count", "best"))
                n_best, count_sum = (np.zeros(len(of["doc_id"].values), np.int64) for _ in range(2))
                np.add.at(n_best, text, times * best)
                np.add.at(count_sum, text, times * count)
                yield pa.RecordBatch.from_arrays(
                    [of["doc_id"].values, *(of[name].values for name in figures), pa.array(n_best), pa.array(count_sum),
                     of["groups_sha256"].values],
                    names=["doc_id", *figures, "n_best", "count_sum", "groups_sha256"])

    return lots.drop("pairs", "totals").join(answers, "lot", "left").drop("lot").mapInArrow(
        add_up, f"doc_id {kind}, {', '.join(f'{name} long' for name in figures)}, n_best long, count_sum long, "
                "groups_sha256 string")
