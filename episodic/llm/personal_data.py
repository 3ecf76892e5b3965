"""Find and mask personal data: fixed patterns, and spans that a trained tagger adds."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.llm.common import TextFunction, map_texts
from episodic.llm.tagger import PADDING, Tagger, char_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
MOST_WINDOWS = 20  # taken from one document to train on

Span = tuple[str, int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# What a text with a span of the patterns has, for a quick search in Spark.
HINT = r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]|[0-9](\.[0-9]{1,9}){3}|([0-9][ -]?){12}[0-9]|\+[0-9][ ().0-9-]{7,}[0-9]"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found outwards from each ``@`` so that long texts cost no retries."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def plausible(kind: str, part: str) -> bool:
    """Whether a string can be what its kind says."""
    digits = re.sub("[^0-9]", "", part)
    if kind == "ip":
        return all(len(n.lstrip("0")) <= 3 and int(n[-4:]) <= 255 for n in part.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the fixed patterns, by kind and then start."""
    found = [("email", *span) for span in emails(text)]
    if DIGIT.search(text):
        for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return found


def training_windows(text: str, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Windows of classes and labels around the spans of a text, and around its other digits.

    Half of the phone numbers lose their plus and half of the card numbers get
    separators, so that the tagger learns these by their shape and surroundings.
    """
    windows = []
    spans = pattern_spans(text)
    for kind, start, end in spans:
        part = text[start:end]
        if kind == "phone" and rng.random() < 0.5:
            part = part[1:]
        if kind == "card" and rng.random() < 0.5:
            part = rng.choice([".", " ", "-"]).join(re.findall(".{1,4}", re.sub("[^0-9]", "", part)))
        room = max(WINDOW - len(part), 1)
        before = text[max(0, start - int(rng.integers(0, room))):start]
        window = (before + part + text[end:end + WINDOW])[:WINDOW]
        labels = np.zeros(WINDOW, np.int64)
        labels[len(before):len(before) + len(part)] = KINDS.index(kind) + 1
        for other, a, b in spans:
            if a >= end:
                shift = len(before) + len(part) - end
                labels[min(a + shift, WINDOW):min(b + shift, WINDOW)] = KINDS.index(other) + 1
            elif b <= start:
                shift = len(before) - start
                labels[max(a + shift, 0):max(b + shift, 0)] = KINDS.index(other) + 1
        windows.append((_padded(char_classes(window)), labels))
    covered = np.zeros(len(text) + WINDOW, bool)
    for _, start, end in spans:
        covered[start:end] = True
    free = [m.start() for m in DIGIT.finditer(text)]
    for at in free[:: max(1, len(free) // 3)]:
        start = max(0, at - int(rng.integers(0, WINDOW)))
        if not covered[start:start + WINDOW].any():
            windows.append((_padded(char_classes(text[start:start + WINDOW])), np.zeros(WINDOW, np.int64)))
    return windows


def _padded(classes: np.ndarray) -> np.ndarray:
    return np.pad(classes, (0, WINDOW - len(classes)), constant_values=PADDING)


def fit_tagger(docs: DataFrame, sample: int = 5000) -> Tagger | None:
    """Train on the spans that the patterns label in a bounded sample of ``docs(doc_id, text)``.

    One in twenty of the ``sample`` are documents that seem to have personal data, however
    rare they are; the rest are any documents.  Both are those of lowest doc_id
    hash.  Returns None when there is no span to learn from.
    """
    texts = docs.where("text IS NOT NULL")
    hinted, others = (rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
                      for rows, size in ((texts.where(F.col("text").rlike(HINT)), sample // 20), (texts, sample - sample // 20)))
    chosen = hinted.union(others).distinct()

    def begin() -> TextFunction:
        def windows(texts: list[str | None]) -> list[list[bytes]]:
            pairs = [training_windows(text, np.random.default_rng(len(text)))[:MOST_WINDOWS] for text in texts]
            return [[np.array([p[part] for p in own], dtype="i1").tobytes() for own in pairs] for part in (0, 1)]
        return windows

    texts = texts.join(F.broadcast(chosen), "doc_id", "left_semi")
    # One row for each document, however often it is repeated.
    rows = (map_texts(texts, {"classes": "binary", "labels": "binary"}, begin)
            .groupBy("doc_id").agg(F.min(F.struct("classes", "labels")).alias("windows"))
            .select("doc_id", "windows.*").toPandas().sort_values("doc_id"))
    if rows.empty:
        return None
    classes, labels = (np.frombuffer(b"".join(rows[name]), dtype="i1").reshape(-1, WINDOW).astype(np.int64)
                       for name in ("classes", "labels"))
    if not labels.any():
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(classes, labels)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Every kind has a digit or an ``@``, so windows without one are settled
    without the tagger.  The others overlap by half.  Where two windows cover a
    character, the one in whose middle half it stands decides, and spans are read
    off the whole text afterwards, so that a window's edge never cuts one.
    """
    places, inputs = [], []
    for number, text in enumerate(texts):
        marks = {m.start() // STRIDE for m in re.finditer("[0-9@]", text)}
        for block in sorted({b for mark in marks for b in (mark - 1, mark) if b >= 0}):
            places.append((number, block * STRIDE))
            inputs.append(_padded(char_classes(text[block * STRIDE:block * STRIDE + WINDOW])))
    labels: dict[int, np.ndarray] = {}
    decoded = [tagger.decode(np.stack(inputs[at:at + 512])) for at in range(0, len(inputs), 512)]
    for middle in (False, True):
        for (number, start), window in zip(places, (row for part in decoded for row in part)):
            own = labels.setdefault(number, np.zeros(len(texts[number]), np.int64))
            a, b = (STRIDE // 2, WINDOW - STRIDE // 2) if middle else (0, WINDOW)
            own[start + a:start + b] = window[a:b][:max(0, len(own) - start - a)]
    found: list[list[Span]] = [[] for _ in texts]
    for number, own in labels.items():
        edges = np.flatnonzero(np.diff(np.concatenate(([0], own, [0]))))
        for start, end in zip(edges[:-1], edges[1:]):
            if not own[start]:
                continue
            kind, part = KINDS[own[start] - 1], texts[number][start:end]
            trimmed = part.strip(" \n.,;:-\"'|*#")
            start += part.index(trimmed) if trimmed else 0
            shape = {"email": r"\S+@\S+\.\S+", "ip": r"\d+(?:\.\d+){3}"}.get(kind, r"\+?\(?\d[\d ().-]*\d")
            if re.fullmatch(shape, trimmed, re.ASCII) and plausible(kind, trimmed):
                found[number].append((kind, int(start), int(start) + len(trimmed)))
    return found


def all_spans(texts: list[str | None], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text: the pattern spans, and these with the tagger's that overlap none of them."""
    base = [pattern_spans(text) if text else [] for text in texts]
    marked = [number for number, text in enumerate(texts) if text and re.search("[0-9@]", text)] if tagger else []
    every = [list(spans) for spans in base]
    for number, spans in zip(marked, tagged_spans([texts[n] for n in marked], tagger) if marked else []):
        every[number] += [s for s in spans if all(s[2] <= start or end <= s[1] for _, start, end in base[number])]
        every[number].sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return list(zip(base, every))


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Personal data in every row of ``docs(doc_id, text)``.

    Returns doc_id, base and spans: the pattern spans and all spans, each as
    ``kind:start:end`` in code points, by kind and then start, comma-joined.
    NULL and empty texts have none.
    """
    def begin() -> TextFunction:
        def told(spans: list[Span]) -> str:
            return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

        return lambda texts: [[told(spans) for spans in side] for side in zip(*all_spans(texts, tagger))]

    return map_texts(docs, {"base": "string", "spans": "string"}, begin)


def mask_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind, as in ``[EMAIL]``; other columns stay."""
    def masked(text: str | None, spans: list[Span]) -> str | None:
        done, parts = 0, []
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if end > done:
                parts += [text[done:max(start, done)], f"[{kind.upper()}]" if start >= done else ""]
                done = end
        return "".join(parts) + text[done:] if spans else text

    place = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(place).to_pylist()
                new = [masked(text, every) for text, (_, every) in zip(texts, all_spans(texts, tagger))]
                yield part.set_column(place, "text", pa.array(new, pa.string()))

    return docs.mapInArrow(mask, docs.schema)
