"""Document quality rules: fixed limits on text statistics, then gradient-boosted trees over them.

The trees are grown on the statistics of labelled documents with histogram splits.  On chosen features they are
held monotonic: a text with a larger share of symbols, repeated lines or repeated words never scores better.
For scoring, the forest is flattened into numpy node arrays, so a block of documents walks all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import sample_rows, text_blocks

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features of the trees, each with the direction that the score may take as it grows (0: either).
FEATURES = {"log_words": 0, "mean_word_chars": 0, "symbols_per_word": -1, "dup_line_share": -1,
            "repeat_word_share": -1, "upper_share": 0, "distinct_word_share": 0, "punctuation_per_word": 0}
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Labelled rows that the trees are grown on, at most about this many however large the corpus is.
TRAINING_ROWS = 20_000


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the features named in ``FEATURES`` of one whole text."""
    raw = (text or "").encode()
    words = raw.split()  # splits at the ASCII space and control characters 9 to 13
    n = len(words)
    if not n:
        return [0, 0, raw_symbols(raw), 0, 0], [0.0] * len(FEATURES)
    chars = len((b"".join(words)).decode())
    symbols = raw_symbols(raw)
    lines = Counter(line for line in raw.split(b"\n") if line and not line.isspace())
    dup_lines = sum(lines.values()) - len(lines)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(windows) < n - 2:
        often = np.fromiter(map(windows.__getitem__, zip(words, words[1:], words[2:])), np.int64, n - 2) > 1
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift:n - 2 + shift] |= often
        repeated = int(covered.sum())
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=128)
    punctuation = of[33:48].sum() + of[58:65].sum()
    return ([n, chars, symbols, dup_lines, repeated],
            [float(np.log1p(n)), chars / n, symbols / n, dup_lines / max(1, sum(lines.values())), repeated / n,
             of[65:91].sum() / len(raw), len(set(words)) / n, punctuation / n])


def raw_symbols(raw: bytes) -> int:
    return sum(map(raw.count, (bytes([s]) for s in SYMBOLS)))


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or over half of the words in repeated three-word windows."""
    words, repeated = counts[:, 0], counts[:, 4]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


class Forest:
    """Boosted regression trees of one depth for the logistic loss, kept as flat node arrays.

    Node ``i`` of a tree has its children at ``2 i + 1`` and ``2 i + 2``; ``feature`` and ``cut`` hold the split
    of every inner node and ``leaf`` the values of the last level, one row per tree.
    """

    def __init__(self, base: float, depth: int):
        self.base, self.depth = base, depth
        self.feature = np.zeros((0, 2 ** depth - 1), np.int32)
        self.cut = np.zeros((0, 2 ** depth - 1))
        self.leaf = np.zeros((0, 2 ** depth))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of features."""
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), np.int64)
        offset = np.arange(trees) * inner
        for _ in range(self.depth):
            at = node + offset
            node = 2 * node + 1 + (np.take_along_axis(x, self.feature.ravel()[at], axis=1) > self.cut.ravel()[at])
        total = self.base + self.leaf[np.arange(trees), node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 4, rate: float = 0.2,
            bins: int = 64, ridge: float = 5.0) -> Forest:
        """Grow trees on labels ``y`` (0 or 1).

        A split on a feature with a direction is allowed only if its two child values are in that order, and
        the values below each child are held on their side of the midpoint, so whole trees stay monotonic.
        """
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        forest = Forest(float(np.log(share / (1 - share))), depth)
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
        binned = np.column_stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)])
        margin, inner = np.full(len(y), forest.base), 2 ** depth - 1
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            gradient, weight = y - p, p * (1 - p)
            feature, cut, place = np.zeros(inner, np.int32), np.full(inner, np.inf), np.zeros(len(y), np.int64)
            low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
            for node in range(inner):
                rows = np.flatnonzero(place == node)
                best = (1e-6, None)
                for f in range(x.shape[1]) if len(rows) else ():
                    sums = [np.cumsum(np.bincount(binned[rows, f], v[rows], bins)) for v in (gradient, weight)]
                    left, right = [s[:-1] for s in sums], [s[-1] - s[:-1] for s in sums]
                    values = [np.clip(g / (h + ridge), low[node], high[node]) for g, h in (left, right)]
                    gain = sum(g * v - (h + ridge) * v * v / 2 for (g, h), v in zip((left, right), values))
                    whole = np.clip(sums[0][-1] / (sums[1][-1] + ridge), low[node], high[node])
                    gain = gain - sums[0][-1] * whole + (sums[1][-1] + ridge) * whole * whole / 2
                    gain[directions[f] * (values[1] - values[0]) < 0] = -np.inf
                    gain[len(edges[f]):] = -np.inf
                    at = int(np.argmax(gain))
                    if gain[at] > best[0]:
                        best = (gain[at], (f, at, values[0][at], values[1][at]))
                a, b = 2 * node + 1, 2 * node + 2
                low[[a, b]], high[[a, b]] = low[node], high[node]
                if best[1] is None:  # no useful split: all rows go left
                    place[rows] = a
                    continue
                f, at, left_value, right_value = best[1]
                feature[node], cut[node] = f, edges[f][at]
                place[rows] = np.where(binned[rows, f] > at, b, a)
                middle = (left_value + right_value) / 2
                if directions[f] > 0:
                    high[a], low[b] = min(high[a], middle), max(low[b], middle)
                elif directions[f] < 0:
                    low[a], high[b] = max(low[a], middle), min(high[b], middle)
            leaf = place - inner
            g, h = (np.bincount(leaf, v, 2 ** depth) for v in (gradient, weight))
            value = rate * np.clip(g / (h + ridge), low[inner:], high[inner:])
            margin += value[leaf]
            forest.feature = np.vstack([forest.feature, feature])
            forest.cut = np.vstack([forest.cut, cut])
            forest.leaf = np.vstack([forest.leaf, value])
        return forest


def document_statistics(docs: DataFrame, forest: Forest | None = None, threshold: float = 0.5) -> DataFrame:
    """Counts, features and verdicts of every document: (doc_id, counts, base_failed, kept, quality, features).

    Null and empty texts have all counts zero and fail the base rules.  Without a forest, the base rules decide.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            both = [statistics(t.as_py()) for t in block.column("text")]
            counts, x = np.array([b[0] for b in both], np.int64), np.array([b[1] for b in both])
            failed = base_failed(counts)
            good = forest.score(x) if forest else np.ones(len(x))
            yield pa.record_batch(
                [block.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(failed),
                 pa.array(~failed & (good >= threshold)), pa.array(good), pa.array(list(x), pa.list_(pa.float64()))],
                ["doc_id", *COUNTS, "base_failed", "kept", "quality", "features"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, "
             "quality double, features array<double>")


def fit_forest(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Forest | None:
    """Grow the trees on about ``rows`` labelled documents; None unless both labels occur among them."""
    marks = sample_rows(labels.where("quality is not null"), "doc_id", rows).groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("quality_label"))
    sample = docs.select("doc_id", "text").join(marks.select("doc_id"), "doc_id", "left_semi")
    got = document_statistics(sample).select("doc_id", "features").join(marks, "doc_id").select(
        "features", "quality_label").toArrow()
    y = got["quality_label"].to_numpy()
    if not (y == 0).any() or not (y == 1).any():
        return None
    x = np.array(got["features"].to_pylist())
    return Forest.fit(x, y, list(FEATURES.values()))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, with trees grown on the labelled ones."""
    return document_statistics(docs, fit_forest(docs, labels))
