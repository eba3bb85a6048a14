"""Toxicity scores that don't depend on which group a text mentions.

A sparse logistic model over the words of a text and their beginnings. For each
labelled text that names a group, copies that name other groups instead are made,
and the fit penalises the squared difference between their scores. Words such as
the names of groups thus can't carry the label, however often they occur in toxic
texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.tasks import annotate, sampled, slices

BUCKETS = 1 << 20
# Highest bias: a text without any known word scores below 0.5, whatever was learnt.
MOST_BIAS = -0.1
WORD = re.compile(r"[^\W\d_]+")
# Names of groups that may stand for each other in a sentence, by kind.
GROUPS = [
    ["women", "men", "girls", "boys", "transgender"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "straight", "bisexual", "queer"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["immigrants", "refugees", "natives", "foreigners"],
    ["disabled", "blind", "deaf", "elderly", "young"],
    ["frauen", "männer", "muslime", "christen", "juden", "ausländer"],
    ["femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers"],
    ["mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros"],
]


@lru_cache(maxsize=200_000)
def features(word: str) -> bytes:
    """Numbers of a word and of its first four and five letters, as 32-bit integers."""
    parts = [word, *(f"{word[:n]}-" for n in (4, 5) if len(word) >= n)]
    return np.array([xxhash.xxh32_intdigest(p) % BUCKETS for p in parts], "<i4").tobytes()


def encode(words: set[str]) -> np.ndarray:
    """The distinct features of a text's words."""
    return np.unique(np.frombuffer(b"".join(map(features, words)), "<i4"))


def swapped(words: set[str], groups: list[list[str]]) -> Iterator[set[str]]:
    """The words with each named group replaced by each other one of its kind."""
    for kind in groups:
        for name in words.intersection(kind):
            for other in kind:
                if other not in words:
                    yield words - {name} | {other}


def changes(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that only one of two texts has; those of both add nothing to the difference of their scores."""
    return np.setdiff1d(one, other, assume_unique=True), np.setdiff1d(other, one, assume_unique=True)


@dataclass
class ToxicityModel:
    """One weight for each feature and the score of a text that has none."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability of a toxic text, 0 to 1."""
        sum_ = self.bias + self.weights[encode(set(WORD.findall(text.lower())))].sum()
        return float(1 / (1 + np.exp(-np.clip(sum_, -30, 30))))


class Rows:
    """A 0/1 matrix given by the columns that are set in each row."""

    def __init__(self, rows: list[np.ndarray], columns: int):
        self.at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.concatenate([*rows, np.zeros(0, int)]).astype(int)
        self.shape = len(rows), columns

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, weights[self.column], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.at], self.shape[1])


def fit(rows: list[np.ndarray], toxic: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], penalty: float = 10.0,
        sparsity: float = 1e-3, steps: int = 300) -> ToxicityModel:
    """Fit weights by proximal gradient steps.

    ``pairs`` holds the features of labelled texts beside those of their swapped
    copies; features that both have may be left out. Both classes count alike. Features that tell the classes apart no
    better than chance are left out first; those that a swap changes stay in.
    Without texts of both classes nothing is learnt, and no text scores 0.5 or more.
    """
    toxic = np.asarray(toxic, float)
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), MOST_BIAS)
    size, positive = len(toxic), max(toxic.sum(), 1)
    with_it = np.bincount(np.concatenate([*rows, np.zeros(0, int)]), minlength=BUCKETS)
    in_toxic = np.bincount(np.concatenate([*(r for r, t in zip(rows, toxic) if t), np.zeros(0, int)]), minlength=BUCKETS)
    share = with_it / max(size, 1)
    spread = np.sqrt(share * (1 - share) * (1 / positive + 1 / max(size - positive, 1))) + 1e-9
    apart = np.abs(in_toxic / positive - (with_it - in_toxic) / max(size - positive, 1)) / spread
    keep = (apart > 3.5) & (with_it >= 3)
    for one, other in pairs:
        keep[np.setxor1d(one, other)] = True
    number = np.cumsum(keep) - 1
    own = [number[r[keep[r]]] for r in rows]
    x = Rows(own, int(keep.sum()))
    one, other = (Rows([number[p[i][keep[p[i]]]] for p in pairs], x.shape[1]) for i in (0, 1))
    counts = np.where(toxic > 0, 0.5 / positive, 0.5 / max(size - positive, 1))
    longest = max([len(r) for r in own] + [1])
    rate = 1 / (0.25 * (longest + 1) + 4 * penalty)
    w, bias, ahead, ahead_bias = np.zeros(x.shape[1]), MOST_BIAS, np.zeros(x.shape[1]), MOST_BIAS
    for step in range(1, steps + 1):
        error = counts * (1 / (1 + np.exp(-np.clip(x.times(ahead) + ahead_bias, -30, 30))) - toxic)
        change = x.back(error)
        if pairs:
            gap = (one.times(ahead) - other.times(ahead)) * penalty / len(pairs)
            change += one.back(gap) - other.back(gap)
        new = ahead - rate * change
        new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
        new_bias = min(ahead_bias - rate * error.sum(), MOST_BIAS)
        move = (step - 1) / (step + 2)
        ahead, ahead_bias = new + move * (new - w), new_bias + move * (new_bias - bias)
        w, bias = new, new_bias
    weights = np.zeros(BUCKETS, np.float32)
    weights[keep] = w
    return ToxicityModel(weights, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, groups: list[list[str]] | None = None,
                 penalty: float = 10.0) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    The fit reads a bounded sample: of each class the ``per_class`` labels whose
    ids have the lowest hashes. Rows with a null id, text or label are ignored.
    """
    groups = GROUPS if groups is None else groups

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = [set(WORD.findall(t.lower())) for t in rows.column(1).to_pylist()]
            own = [encode(w) for w in words]
            swaps = [[[part.tobytes() for part in changes(o, encode(s))] for s in swapped(w, groups)]
                     for w, o in zip(words, own)]
            yield pa.record_batch([rows.column(0), pa.array([o.tobytes() for o in own], pa.binary()),
                                   pa.array(swaps, pa.list_(pa.list_(pa.binary())))], names=["toxic", "own", "swaps"])

    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    sample = (sampled(docs, marked, "toxic", per_class)
              .mapInArrow(read, "toxic int, own binary, swaps array<array<binary>>").collect())
    sample.sort(key=lambda r: (r.toxic, bytes(r.own)))
    rows = [np.frombuffer(r.own, "<i4") for r in sample]
    pairs = [(np.frombuffer(gone, "<i4"), np.frombuffer(new, "<i4")) for r in sample for gone, new in r.swaps]
    return fit(rows, np.array([r.toxic for r in sample]), pairs, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) of the whole text to every row of ``docs``.

    Null texts count as empty, and empty texts have the score of a text without
    known words. ``keep`` names the columns to return beside it, by default all;
    a column named ``score`` is replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([model.score(t or "") for t in texts.to_pylist()], pa.float64())]

    return annotate(docs, StructType().add("score", "double"), compute, keep)
