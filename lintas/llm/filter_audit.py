"""How text filters overlap: what each removes in every order, and its fair share of the removals.

Five filters are judged on every document, removed or not, so a document is described by the set of filters it
fails.  Documents are counted once per part and set; everything else follows from those counts.

The removals are a cooperative game: the value v(S) of a coalition S of filters is the number of documents that
fail at least one of them.  Its potential (Hart and Mas-Colell, 1989) is found recursively over the 32 coalitions,
``P(S) = (v(S) + sum of P(S without i)) / |S|``, and a filter's Shapley value is the potential of all filters minus
the potential without it.  ``|S|! * P(S)`` is always whole, so integers suffice.  A step of an order removes the
difference between two coalitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Stored, text_blocks, word_chunks

FILTERS = "ABCDE"
COALITIONS = 1 << len(FILTERS)
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
# Parts whose rows are built at once; each has 600.
PARTS_AT_ONCE = 200


def failed_filters(text: str | None) -> int:
    """The filters A to D that a text fails, as bits 0 to 3: few words, few distinct words, many capitals, symbols."""
    text = text or ""
    raw, words, distinct = text.encode(), 0, set()
    for some in word_chunks(raw):
        words += len(some)
        distinct.update(some)
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return ((words < MIN_WORDS) + 2 * (100 * len(distinct) < MIN_DISTINCT_PERCENT * words)
            + 4 * (100 * capitals > MAX_CAPITALS_PERCENT * len(text)) + 8 * (len(raw.translate(None, SYMBOLS)) < len(raw)))


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, failed, documents, good, toxic): number of documents per part and set of failed filters.

    Bit 4 is filter E: an equal text exists under a smaller doc_id.  Rows without a doc_id never fail it, and rows
    that repeat a doc_id don't fail it because of each other.  Of repeated labels the highest counts.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.column("text").to_pylist()
            yield pa.record_batch([
                block.column("part"), block.column("doc_id"), pa.array(map(failed_filters, texts), pa.int32()),
                pa.array([hashlib.blake2b((t or "").encode(), digest_size=16).digest() for t in texts], pa.binary())],
                ["part", "doc_id", "failed", "digest"])

    key = docs.schema["doc_id"].dataType.simpleString()
    judged = Stored(docs.sparkSession, "audit").keep(
        docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "doc_id", "text")
        .mapInArrow(run, f"part string, doc_id {key}, failed int, digest binary"))
    # Joined by digest and doc_id, so that a text with very many copies is spread over all tasks.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (judged.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))
            .agg(F.count(F.lit(1)).alias("documents"), F.count_if(F.col("quality") == 1).alias("good"),
                 F.count_if(F.col("toxic") == 1).alias("toxic")))


def coalition_values(counts: np.ndarray) -> np.ndarray:
    """Documents that fail at least one filter of each coalition, from counts by exact set of failed filters."""
    sets = np.arange(COALITIONS)
    return counts @ ((sets[:, None] & sets[None, :]) > 0).astype(np.int64)


def shapley_sums(values: np.ndarray) -> np.ndarray:
    """Each filter's removals summed over all orders, by the potential of the game; ``values`` by coalition (last axis)."""
    potential = np.zeros_like(values)  # times the factorial of the coalition's size
    for group in range(1, COALITIONS):
        members = [1 << i for i in range(len(FILTERS)) if group >> i & 1]
        potential[..., group] = factorial(len(members) - 1) * values[..., group] + sum(
            potential[..., group ^ m] for m in members)
    everyone = COALITIONS - 1
    return np.stack([potential[..., everyone] - len(FILTERS) * potential[..., everyone ^ 1 << i]
                     for i in range(len(FILTERS))], axis=-1)


def audit(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_counts``; 600 rows per part.

    Columns: part, filter_order, step (from 1), kept (after the step), removed, redundant (fails the filter but was
    removed before), unique_fails (fails this filter only), good_lost, toxic_lost, shapley (removals by this filter
    summed over all orders).
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    used = np.array([[FILTERS.index(c) for c in order] for order in orders])
    after = np.cumsum(1 << used, axis=1)
    before, used, after = (after - (1 << used)).ravel(), used.ravel(), after.ravel()
    names = pa.array(np.repeat(orders, len(FILTERS)))
    steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))
    measures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PARTS_AT_ONCE):
                some = batch.slice(first, PARTS_AT_ONCE)
                found = np.zeros((some.num_rows, 3, COALITIONS), np.int64)
                for row, sets in enumerate(some.column("sets").to_pylist()):
                    for s in sets:
                        found[row, :, s["failed"]] = s["documents"], s["good"], s["toxic"]
                values = coalition_values(found)
                removed, good, toxic = (values[:, i, after] - values[:, i, before] for i in range(3))
                own = 1 << used
                columns = [found[:, 0].sum(axis=1)[:, None] - values[:, 0, after], removed, values[:, 0, own] - removed,
                           found[:, 0, own], good, toxic, shapley_sums(values[:, 0])[:, used]]
                parts = some.column("part").take(pa.array(np.repeat(np.arange(some.num_rows), len(used))))
                yield pa.record_batch([parts, pa.concat_arrays([names] * some.num_rows),
                                       pa.array(np.tile(steps, some.num_rows)), *(pa.array(c.ravel()) for c in columns)],
                                      ["part", "filter_order", "step", *measures])

    sets = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("sets"))
    return sets.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in measures))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Audit of the five filters over whole texts, per value of column ``part`` (null: empty string).

    Null texts count as empty.  An empty table gives no rows.
    """
    return audit(failure_counts(docs, labels, part))
