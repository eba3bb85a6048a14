"""Language identification by the nearest of several centroids per language.

A text is described by its letter trigrams: hashed, weighted by TF-IDF and
normalised. Each language has a few centroids, found by clustering texts of that
language, so that different kinds of text (prose, tables, capitals) each have a
near one. The nearest centroid by cosine names the language; a text far from all
of them is rejected. Cosines grow with the number of different trigrams, so how
far is too far depends on it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketlens.llm.tasks import annotate, sampled, slices

BUCKETS = 4096
UNKNOWN = "und"
# The limit for texts of some size is this part of the cosine that 99 in 100 labelled texts of that size reach.
MARGIN = 0.3
ENOUGH = 20  # labelled texts of one size that a limit is taken from
LETTER = regex.compile(r"\p{L}")
# Letters in lower case, and bytes of other alphabets as they are; all else is a space.
LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


def trigrams(text: bytes) -> np.ndarray:
    """Counts of the text's hashed byte trigrams; those inside white space don't count."""
    letters = b" ".join([b"", *text.translate(LETTERS).split(), b""])
    codes = np.frombuffer(letters, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(BUCKETS)
    codes = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return np.bincount(codes >> 20, minlength=BUCKETS).astype(float)


@dataclass
class LanguageModel:
    """Centroids (one per row), the language of each, the trigram weights, and the least cosine by size of text."""

    centroids: np.ndarray
    languages: list[str]
    weights: np.ndarray
    limits: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Normalised TF-IDF vectors of trigram counts; without trigrams all zero."""
        weighted = np.log1p(counts) * self.weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its cosine to the nearest centroid, 0 to 1, and the least cosine for its size."""
        counts = np.stack([trigrams(t) for t in texts])
        near = self.vectors(counts) @ self.centroids.T
        best = near.argmax(axis=1)
        return [self.languages[i] for i in best], np.clip(near[np.arange(len(best)), best], 0, 1), self.limits[sizes(counts)]


def sizes(counts: np.ndarray) -> np.ndarray:
    """Size class of each text: how often the number of its different trigrams can be halved."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)


def centres(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Cluster normalised vectors by cosine; starts from vectors far from those chosen before."""
    chosen = [vectors.mean(axis=0)]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(vectors[(vectors @ np.stack(chosen).T).max(axis=1).argmin()])
    found = np.stack(chosen)
    for _ in range(rounds):
        nearest = (vectors @ found.T).argmax(axis=1)
        found = np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c
                          for i, c in enumerate(found)])
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)
    return found


def least_cosines(vectors: np.ndarray, languages: np.ndarray, size: np.ndarray, clusters: int) -> np.ndarray:
    """The least cosine of a text of a known language, for each size class.

    Each half of the texts is held against centroids of the other half, since a
    text is always near a centroid that it is part of. A size with few texts has
    the limit of the next smaller one; the smallest have none.
    """
    half = np.arange(len(vectors)) % 2
    near = np.zeros(len(vectors))
    for part in (0, 1):
        found = [centres(vectors[(half != part) & (languages == lang)], clusters) for lang in set(languages[half != part])]
        if found:
            near[half == part] = (vectors[half == part] @ np.concatenate(found).T).max(axis=1)
    limits = np.zeros(BUCKETS.bit_length())
    for i in range(len(limits)):
        own = near[size == i]
        limits[i] = MARGIN * np.quantile(own, 0.01) if len(own) >= ENOUGH else limits[max(i - 1, 0)]
    return limits


def fit_languages(labelled: DataFrame, per_language: int = 400, clusters: int = 4) -> LanguageModel:
    """Learn centroids from ``labelled`` (doc_id, text, lang).

    The fit reads a bounded sample: of each language the ``per_language`` texts
    whose ids have the lowest hashes. Rows with a null id, text or language are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            counts = [trigrams(t).astype("<f4").tobytes() for t in rows.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([rows.column(0), pa.array(counts, pa.binary())], names=["lang", "counts"])

    sample = sampled(labelled, labelled, "lang", per_language).mapInArrow(count, "lang string, counts binary").collect()
    sample.sort(key=lambda r: (r.lang, bytes(r.counts)))
    counts = np.array([np.frombuffer(r.counts, "<f4") for r in sample], float).reshape(-1, BUCKETS)
    languages = np.array([r.lang for r in sample])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    model = LanguageModel(np.zeros((1, BUCKETS)), [UNKNOWN], weights, np.zeros(BUCKETS.bit_length()))
    vectors = model.vectors(counts)
    found = {lang: centres(vectors[languages == lang], clusters) for lang in sorted(set(languages))}
    if found:
        model.centroids = np.concatenate(list(found.values()))
        model.languages = [lang for lang, rows in found.items() for _ in rows]
        model.limits = least_cosines(vectors, languages, sizes(counts), clusters)
    return model


def identify(docs: DataFrame, model: LanguageModel, least: float = 0.05, keep: Sequence[str] | None = None) -> DataFrame:
    """Predict the language of the whole text of every row of ``docs``.

    Adds lang_pred, score (cosine to the nearest centroid) and rejected (the score
    is below ``least`` or below the model's limit for texts of that size). A text
    that is null or has no letter gets ``und`` and score 0 and is rejected. A text
    with letters always gets the nearest language; if the model knows none, it gets
    ``und`` and isn't rejected.
    ``keep`` names the columns to return beside these, by default all; columns
    with their names are replaced.
    """
    known = model.languages != [UNKNOWN]

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = [t or "" for t in column.to_pylist()]
        languages, scores, limits = model.predict([t.encode() for t in texts])
        letters = np.array([bool(LETTER.search(t)) for t in texts])
        scores = np.where(letters, scores, 0.0)
        return [pa.array([lang if ok else UNKNOWN for lang, ok in zip(languages, letters)], pa.string()),
                pa.array(scores), pa.array(~letters | (known & (scores < np.maximum(limits, least))))]

    fields = StructType().add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return annotate(docs, fields, compute, keep)
