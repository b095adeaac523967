"""Text quality classifier learned from trusted positives and unlabelled web text.

The model is a logistic score over hashed byte pairs and a few shape statistics of the whole text.  It
minimises the non-negative positive-unlabelled risk (Kiryo et al., 2017): with class prior p,
``p * R+(positives) + max(0, R-(unlabelled) - p * R-(positives))``.  The prior is estimated from the share of
positives among labelled rows.  A last logistic step maps the score to the probability of the label.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import held_out, sample_rows, text_blocks

PAIR_BUCKETS = 512
SHAPES = 8
# Rows that the model is fitted on, at most about this many however large the corpus is; half of them labelled.
TRAINING_ROWS = 16_000
# Score from which a document counts as good.
THRESHOLD = 0.7


def features(text: str | None) -> np.ndarray:
    """Square roots of hashed byte-pair shares, and shape statistics, of one whole text."""
    out = np.zeros(PAIR_BUCKETS + SHAPES, np.float32)
    raw = np.frombuffer((text or "").encode(), np.uint8)
    if not len(raw):
        return out
    n = len(raw)
    pairs = (raw[:-1].astype(np.uint16) * np.uint16(31421) + raw[1:].astype(np.uint16) * np.uint16(6927)) >> np.uint16(7)
    out[:PAIR_BUCKETS] = np.sqrt(np.bincount(pairs, minlength=PAIR_BUCKETS) / n)
    of = np.bincount(raw, minlength=256)
    packed = sum(len(zlib.compress(raw[i:i + 32_768].tobytes(), 1)) for i in range(0, n, 32_768))
    spaces = of[32] + of[9:14].sum()
    out[PAIR_BUCKETS:] = (
        np.log1p(n) / 10, min(1.5, packed / n), of[65:91].sum() / n, of[97:123].sum() / n, of[48:58].sum() / n,
        (of[33:48].sum() + of[58:65].sum() + of[91:97].sum() + of[123:127].sum()) / n, spaces / n, of[10] / n)
    return out


def _feature_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, label, x): features of each row as little-endian 32-bit floats."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.record_batch([block.column("label"), pa.array(
                [features(t.as_py()).tobytes() for t in block.column("text")], pa.binary())], ["label", "x"])

    return docs.select("text", "label").mapInArrow(run, "label int, x binary")


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03,
           decay: float = 1e-4) -> np.ndarray:
    """Weights (bias last) that minimise the non-negative risk with the sigmoid loss, by Adam on all rows."""
    p, u = (np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (positive, unlabelled))
    w, m, v = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        slope_p, slope_u = p.T @ (sp * (1 - sp)) / len(p), u.T @ (su * (1 - su)) / len(u)
        negative = su.mean() - prior * sp.mean()  # the loss of a score s as a negative is s
        part = slope_u - prior * slope_p
        grad = (-prior * slope_p + part if negative >= 0 else -part) + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def _calibrate(z: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from score to label, by Newton steps with a small ridge."""
    x, w = np.column_stack([z, np.ones(len(z))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - label) + 0.1 * (w - (1, 0)))
    return max(float(w[0]), 1e-3), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> dict | None:
    """Fit on documents that are not held out; None without any positive.

    Labelled documents and unlabelled texts are sampled apart, about ``rows / 2`` of each, so few labels in a large
    corpus are all used.  Any document's text serves as unlabelled text, so a corpus may be labelled throughout.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    marked = docs.select("doc_id").where(~held_out(F.col("doc_id"))).join(marks, "doc_id", "left")
    known = sample_rows(marked.where("label IS NOT NULL"), "doc_id", rows // 2)
    texts = sample_rows(marked.withColumn("label", F.lit(None).cast("int")), "doc_id", rows // 2)
    chosen = known.union(texts).distinct()
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
    got = _feature_rows(sample).toArrow()
    if not got.num_rows:
        return None
    x = np.frombuffer(b"".join(got["x"].to_pylist()), "<f4").reshape(got.num_rows, -1).astype(np.float64)
    label = np.array([-1 if v is None else v for v in got["label"].to_pylist()])
    known = label >= 0
    if not (label == 1).any():
        return None
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    scale[:PAIR_BUCKETS] *= np.sqrt(PAIR_BUCKETS)  # all pairs together weigh as much as one shape statistic
    x = (x - mean) / scale
    prior = min(0.98, float((label[known] == 1).mean()))
    w = fit_pu(x[label == 1], x[~known], prior)
    slope, offset = _calibrate(x[known] @ w[:-1] + w[-1], label[known])
    return {"mean": mean, "scale": scale, "w": w * slope, "offset": offset, "prior": prior}


def _scores(texts: Iterable, model: dict | None) -> np.ndarray:
    if model is None:
        return np.full(len(texts), 0.5)
    x = (np.stack([features(t.as_py()) for t in texts]) - model["mean"]) / model["scale"]
    return _sigmoid(x @ model["w"][:-1] + model["w"][-1] + model["offset"])


def keep_good(docs: DataFrame, model: dict | None, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that reach ``threshold``, with all their columns; all of them without a model."""
    if model is None:
        return docs

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.filter(pa.array(_scores(block.column("text"), model) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def score(docs: DataFrame, model: dict | None, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; ``predicted`` is 1 from ``threshold`` on.

    Null and empty texts are scored like any text, with all features zero.  Without a model every score is 0.5.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            out = _scores(block.column("text"), model)
            yield pa.record_batch([block.column("doc_id"), block.column("held_out"), pa.array(out)],
                                  ["doc_id", "held_out", "score"])

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
