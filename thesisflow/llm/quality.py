"""Quality classifier: nearest-neighbour voting in a latent semantic space.

A text becomes counts of hashed words, of character-shape triplets (``Aa.``, ``| a``) and of repeated passages.  A
truncated singular value decomposition of a bounded labelled sample maps these terms to a few dozen dimensions.  The
labelled vectors are broadcast (``2 * SAMPLE_PER_CLASS`` rows at most).  Every document is compared with all of them
by exact cosine products, block by block, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.llm import tables
from thesisflow.llm.labelled import fitted, held_out
from thesisflow.llm.textops import Words, mix, shingles, text_groups

WORD_TERMS = 512
SHAPE_TERMS = 1536
REPEAT_TERMS = 2
TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS
DIMENSIONS = 48
NEIGHBOURS = 15
# Similarity that the base rate of the labels adds to every vote; a text like no other gets the base rate.
PRIOR = 0.05


def _shapes() -> np.ndarray:
    """Class of each byte: letters, capitals, digits and white space are one class each, other signs their own."""
    shape = np.arange(256, dtype=np.int64)
    shape[[*range(97, 123), *range(128, 256)]] = ord("a")
    shape[65:91] = ord("A")
    shape[48:58] = ord("0")
    return shape


_SHAPE = _shapes()


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Relative frequencies of the terms of each text, damped by a square root: (texts, TERMS)."""
    n = len(offsets) - 1
    out = np.zeros((n, TERMS), dtype=np.float32)
    words = Words(data, offsets)
    hashes, per_text = words.hashes(), np.diff(words.bounds)
    text = np.repeat(np.arange(n), per_text)

    def put(owner: np.ndarray, term: np.ndarray, first: int, terms: int) -> None:
        counts = np.bincount(owner * terms + term, minlength=n * terms).reshape(n, terms)
        out[:, first:first + terms] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    put(text, (hashes >> np.uint64(40)).astype(np.int64) % WORD_TERMS, 0, WORD_TERMS)
    if len(data) > 2:
        shape = _SHAPE[data]
        code = (shape[:-2] * 16411 + shape[1:-1] * 257 + shape[2:]) % 1_000_003 % SHAPE_TERMS
        owner = np.repeat(np.arange(n), np.diff(offsets))
        inside = owner[:-2] == owner[2:]
        put(owner[:-2][inside], code[inside], WORD_TERMS, SHAPE_TERMS)
    for k, width in enumerate((1, 3)):
        runs, bounds = shingles(hashes, words.bounds, width)
        total = np.diff(bounds)
        owner = np.repeat(np.arange(n), total)
        distinct = np.unique(mix(runs + owner.astype(np.uint64)), return_index=True)[1]
        seen = np.bincount(owner[distinct], minlength=n)
        out[:, WORD_TERMS + SHAPE_TERMS + k] = 1 - seen / np.maximum(total, 1)
    return out


@dataclass
class NeighbourModel:
    """Term weights and axes of the latent space, and the labelled vectors in it.

    ``weights`` says how many labelled texts each vector stands for, on average 1.
    """

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = (counts - self.centre) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted vote of the nearest labelled texts for label 1."""
        if not len(self.vectors):
            return np.full(len(counts), 0.5)
        alike = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, alike.shape[1])
        near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(alike, near, axis=1), 0).astype(np.float64) ** 2
        weight *= self.weights[near]
        vote = (weight * self.labels[near]).sum(axis=1) + PRIOR * np.average(self.labels, weights=self.weights)
        return np.clip(vote / (weight.sum(axis=1) + PRIOR), 0, 1)


def _all_counts(texts: pa.ChunkedArray) -> np.ndarray:
    out = np.zeros((len(texts), TERMS), dtype=np.float32)
    for first, data, offsets in text_groups(texts):
        out[first:first + len(offsets) - 1] = term_counts(data, offsets)
    return out


def fit(sample: pa.Table) -> NeighbourModel:
    """Fit the latent space on labelled texts ``(text, label, weight)``."""
    counts = _all_counts(sample["text"])
    labels, weights = (sample[c].to_numpy().astype(np.float64) for c in ("label", "weight"))
    if not len(counts):
        return NeighbourModel(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32),
                              np.zeros((0, 1), np.float32), labels, weights)
    weights = weights / weights.mean()
    centre = counts.mean(axis=0)
    # Terms in few texts say more than those in all: the inverse document frequency.
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.3
    products = np.zeros((TERMS, TERMS))
    for low in range(0, len(counts), 256):  # in blocks, to need little memory
        centred = (counts[low:low + 256] - centre) * idf
        products += centred.T @ centred
    values, axes = np.linalg.eigh(products)
    axes = (idf[:, None] * axes[:, np.argsort(-values)[:DIMENSIONS]]).astype(np.float32)
    model = NeighbourModel(centre, axes, np.zeros((0, 1), np.float32), labels, weights)
    model.vectors = model.project(counts)
    return model


def quality_score(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function that scores a text column between 0 and 1, learnt from ``docs`` and ``labels``.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1).  Whole texts are read, of any length.  Null
    and empty texts are scored like a text without terms.  Without any labels every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(fitted(fit, docs, labels, "quality"))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [model.value.score(term_counts(data, offsets)) for _, data, offsets in text_groups(text)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, cut: float = 0.7) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from ``cut`` on).

    Repeated rows get equal scores, other columns are ignored, and an empty table gives an empty result.
    """
    score = quality_score(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= cut).cast("int")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the table of labels."""
    return quality_scores(tables.documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
