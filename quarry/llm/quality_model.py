"""Document quality by naive Bayes support vectors.

A text is described by which byte n-grams it holds and by how its words repeat. Each such indicator is scaled by the
log ratio of its smoothed counts in the two classes, and a linear hinge-loss model over the scaled indicators is fitted
by dual coordinate descent. A logistic curve through the margins of training rows kept aside turns them into
probabilities.

Training reads a bounded sample; every text is scored whole. Null and empty texts have no indicators and get the score
of the model's offset. Repeated rows get equal results, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import held_out
from quarry.llm.textbytes import byte_values, mix, schema_with, slices, text_buffers, word_hashes
from quarry.sources.tables import read_table

GRAMS = (2, 4)  # lengths of the byte n-grams
FEATURE_BITS = 18
KEEP_FROM = 0.3  # documents with at least this probability of label 1 are predicted to have it
_WORDS = byte_values(fold_case=False)


@dataclass(frozen=True)
class QualityModel:
    """Weights and squared scales by feature; two megabytes and a half."""

    weights: np.ndarray
    squares: np.ndarray
    offset: float
    slope: float
    shift: float


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct features of each text, as indexes below 2 ** FEATURE_BITS."""
    unseen = np.zeros(1 << FEATURE_BITS, np.int64)
    down = np.uint64(64 - FEATURE_BITS)
    wide = data.astype(np.uint64)
    grams = []
    for size in GRAMS:
        total = wide.copy()
        for k in range(1, size):
            total[:-k] |= wide[k:] << np.uint64(8 * k)
        grams.append((mix(total + np.uint64(size << 40)) >> down).astype(np.int64))
    words, bounds = word_hashes(data, offsets, _WORDS)
    same = np.zeros(len(words) + 4, np.int64)
    same[1 : len(words)] = words[1:] == words[:-1]
    repeats = same[1:-3] + 2 * same[2:-2] + 4 * same[3:-1]  # which of four words in a row equal the one before
    for a, b, first, last in zip(offsets[:-1], offsets[1:], bounds[:-1], bounds[1:]):
        found = np.concatenate([*(g[a : max(a, b - size + 1)] for g, size in zip(grams, GRAMS)), repeats[first : max(first, last - 3)]])
        order = np.arange(1, len(found) + 1)
        unseen[found] = order
        yield found[unseen[found] == order]


def _fit(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 8, cost: float = 1.0) -> QualityModel:
    """``labels``: 1 and -1. Every fifth row is kept aside for the logistic curve."""
    counts = {sign: np.ones(1 << FEATURE_BITS) for sign in (1, -1)}
    aside = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), bool)
    for row, label in zip(rows, labels):
        counts[int(label)][row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    scaled = [r / max(np.sqrt(r @ r), 1e-9) for r in (ratios[row] for row in rows)]
    weights, offset, alpha, order = np.zeros(1 << FEATURE_BITS), 0.0, np.zeros(len(rows)), np.random.default_rng(3)
    for _ in range(rounds):
        for i in order.permutation(np.flatnonzero(~aside)):
            slack = labels[i] * (weights[rows[i]] @ scaled[i] + offset) - 1
            new = min(max(alpha[i] - slack / 2, 0.0), cost)  # each row has length 1, and the offset's constant is 1
            if step := (new - alpha[i]) * labels[i]:
                alpha[i] = new
                weights[rows[i]] += step * scaled[i]
                offset += step
    margins = np.array([weights[row] @ s + offset for row, s in zip(rows, scaled)])
    x, y = (margins[aside], labels[aside] > 0) if aside.any() else (margins, labels > 0)
    slope, shift = 2.0, 0.0
    for _ in range(50):  # Newton steps; the pull towards slope 2 keeps separable samples finite
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
        v = p * (1 - p) + 1e-9
        gradient = np.array([(p - y) @ x + 0.1 * (slope - 2), (p - y).sum() + 0.1 * shift])
        hessian = np.array([[v @ (x * x) + 0.1, v @ x], [v @ x, v.sum() + 0.1]])
        slope, shift = np.array([slope, shift]) - np.linalg.solve(hessian, gradient)
    return QualityModel((weights * ratios).astype(np.float32), (ratios**2).astype(np.float32), offset, slope, shift)


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_documents: int = 8000) -> QualityModel:
    """Learn from ``documents(doc_id, text)`` and ``labels(doc_id, quality)``, whose quality is 0 or 1.

    At most ``max_documents`` labelled rows are used, those with the lowest id hashes. Rows without a label, and labels
    without a document, are left out. If they don't hold both labels, every text gets the same score, which follows from
    their number: 0.5 without any.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "quality").limit(max_documents))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    rows = [row.astype(np.int32) for batch in slices(iter(sample.to_batches())) for row in _features(*text_buffers(batch.column("text")))]
    signs = np.where(sample["quality"].to_numpy() > 0, 1, -1)
    if len(set(signs.tolist())) < 2:
        nothing = np.zeros(1 << FEATURE_BITS, np.float32)
        good = int((signs > 0).sum())
        return QualityModel(nothing, nothing, 0.0, 0.0, float(np.log((good + 1) / (len(signs) - good + 1))))
    return _fit(rows, signs)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for each row of ``documents(doc_id, text)``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            margins = [model.weights[row].sum(dtype=float) / max(np.sqrt(model.squares[row].sum(dtype=float)), 1e-9) + model.offset
                       for row in _features(*text_buffers(batch.column("text")))]
            chance = 1 / (1 + np.exp(-np.clip(model.slope * np.array(margins) + model.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(score, schema_with(columns.select("doc_id"), "score double"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_quality_model(documents, read_table(spark, source_dir, "labels").where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
