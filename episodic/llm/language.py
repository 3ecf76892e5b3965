"""Language identification by nearest centroid of TF-IDF weighted letter trigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episodic.llm.common import TextFunction, map_texts

BINS = 4096
PARTS = 64  # of a language, in which its training documents are looked for


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids (one row each, several per language) over IDF-weighted trigram bins."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


def trigram_counts(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, int]:
    """Counts of lower-case letter trigrams in ``BINS`` hashed bins, and their number.

    Anything but a letter counts as a blank, and blanks in a row as one.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(letters[codes], codes, np.uint32(32))
    codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)])).astype(np.uint32)
    blank = codes == 32
    codes = codes[~(blank & np.concatenate(([False], blank[:-1])))]
    if len(codes) < 3:
        return np.zeros(BINS, dtype=np.float32), 0
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return np.bincount(mixed >> np.uint32(20), minlength=BINS).astype(np.float32), len(codes) - 2


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centroids of a spherical k-means; fewer than ``clusters`` if there are fewer vectors."""
    chosen = np.random.default_rng(seed).permutation(len(vectors))[:clusters]
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k]
                                        for k in range(len(centroids))]))
    return centroids


def fit_languages(labelled: DataFrame, sample: int = 400, clusters: int = 3) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``; rows without a language are left out.

    At most ``sample`` documents of each language are used, those with the
    lowest hash of doc_id, so the fit costs the same for any corpus.  The
    executors turn them into trigram counts, and only these reach the driver.
    """
    chosen = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang").distinct()
    # First within parts of each language, so that no task gets the candidates of all others.
    for part in (F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)), F.lit(0)):
        order = Window.partitionBy("lang", part).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample).drop("place")

    def begin() -> TextFunction:
        letters = letter_table()
        return lambda texts: [[np.minimum(trigram_counts(text, letters)[0], 65535).astype("<u2").tobytes()
                               for text in texts]]

    counts = map_texts(labelled.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"), {"counts": "binary"}, begin)
    # One row for each document, however often it is repeated.
    rows = counts.groupBy("doc_id").agg(F.min("counts").alias("counts")).join(chosen, "doc_id").select("doc_id", "lang", "counts").toPandas().sort_values(["doc_id", "lang"])
    if rows.empty:
        return LanguageModel([], np.zeros((0, BINS), np.float32), np.ones(BINS, np.float32))
    counts = np.stack([np.frombuffer(c, dtype="<u2") for c in rows["counts"]]).astype(np.float32)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    tfidf = unit_rows(counts * weights)
    languages, centroids = [], []
    for language in sorted(set(rows["lang"])):
        own = cluster(tfidf[(rows["lang"] == language).to_numpy()], clusters)
        languages += [language] * len(own)
        centroids.append(own)
    return LanguageModel(languages, np.concatenate(centroids).astype(np.float32), weights)


def identify_languages(docs: DataFrame, model: LanguageModel, min_similarity: float = 0.2,
                       half_length: int = 600) -> DataFrame:
    """Nearest language for every row of ``docs(doc_id, text)``.

    Returns doc_id, lang_pred, score (cosine to the nearest centroid) and
    rejected.  A text is rejected when its distance is too large for any learnt
    language: a cosine under ``min_similarity``, or under less for short texts,
    which have few of their language's trigrams
    (``min_similarity * sqrt(n / (n + half_length))`` for n trigrams).  NULL
    texts and texts without a letter are ``und`` with score 0, and rejected; so
    is every text if the model was fitted on nothing.
    """
    scaled = np.ascontiguousarray((model.centroids * model.weights).T)
    weights, names = model.weights, np.array([*model.languages, "und"], dtype=object)

    def begin() -> TextFunction:
        letters = letter_table()

        def classify(texts: list[str | None]) -> list[np.ndarray]:
            best, cosine, size = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
            for row, text in enumerate(texts):
                counts, n = trigram_counts(text, letters)
                if n and len(names) > 1:
                    similarity = counts @ scaled / np.linalg.norm(counts * weights)
                    best[row], cosine[row], size[row] = similarity.argmax(), similarity.max(), n
            cosine = np.clip(cosine, 0, 1)
            far = cosine < min_similarity * np.sqrt(size / (size + half_length))
            return [names[best], cosine, far | (size == 0)]

        return classify

    return map_texts(docs, {"lang_pred": "string", "score": "double", "rejected": "boolean"}, begin)
