"""Benchmark items inside training documents, found with a size-partitioned MinHash containment search.

A test item leaks into a document when the document contains at least ``threshold`` of the item's distinct word
shingles.  Items are partitioned by size.  Each has a MinHash sketch, its smallest shingle hashes, as long as its
partition needs: of n shingles at most (1 - threshold) n may be missing, so one more than that many smallest
hashes cannot all be missing.  A document of any length that contains the item therefore hits its sketch, and
none is lost.  Hits are candidates; they are verified on the shingles themselves.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import Stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Sketch entries up to which the sketches are sent to every executor (16 bytes each); beyond, they are shuffled.
BROADCAST_ENTRIES = 500_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, make) -> Column:
    """One value of ``make(words of the shingle)`` for each place where a whole shingle starts, else null.

    The words are bound as the one element of an array, so that they are computed once and not for each shingle.
    """
    def of(w: Column) -> Column:
        last = F.size(w) - SHINGLE_WORDS
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: make(
            [F.get(w, i + j) for j in range(SHINGLE_WORDS)])))

    return F.get(F.transform(F.array(words), of), F.lit(0))


def _document_key() -> Column:
    """Names a document by its doc_id and text; rows equal in both are one document."""
    return F.xxhash64("doc_id", "text")


def item_sketches(items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(item_id, shingles, sketch) of every test item with at least one whole shingle."""
    words = items.select("item_id", _words(F.col("text")).alias("w"))
    shingled = (words.select("item_id", F.array_distinct(_shingles(F.col("w"), lambda s: F.concat_ws(" ", *s))).alias("shingles"),
                             F.array_distinct(_shingles(F.col("w"), lambda s: F.xxhash64(*s))).alias("hashes"))
                .where("shingles is not null"))
    partition = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))  # the largest size in the item's partition
    sketch_size = F.floor(partition * F.lit(1 - threshold) + 1e-9).cast("int") + 1
    return shingled.select("item_id", "shingles", F.slice(F.array_sort("hashes"), F.lit(1), sketch_size).alias("sketch"))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of document and contained test item: (doc_id, item_id, shared, containment, key).

    ``shared`` counts the item's distinct shingles in the document, ``containment`` is their share.  Null texts
    and texts or items of fewer than five words have no shingle and are in no pair.  Rows that repeat a document
    or an item give one pair.  ``key`` names the document also where its doc_id is null.
    """
    stored = Stored(docs.sparkSession, "leaks")
    items = stored.keep(item_sketches(items, threshold).distinct())
    sketches = items.select(F.explode("sketch").alias("hash"), "item_id").distinct()
    if sketches.count() <= BROADCAST_ENTRIES:
        sketches = F.broadcast(sketches)
    hashes = docs.select(_document_key().alias("key"), _words(F.col("text")).alias("w")).select(
        "key", F.explode(_shingles(F.col("w"), lambda s: F.xxhash64(*s))).alias("hash"))
    candidates = stored.keep(hashes.join(sketches, "hash").select("key", "item_id").distinct())
    # Stored candidates have a known size, so Spark broadcasts them only when they are small.
    hit = (docs.select("doc_id", "text", _document_key().alias("key"))
           .join(candidates.select("key").distinct(), "key", "left_semi")
           .select("doc_id", "key", F.array_distinct(_shingles(_words(F.col("text")), lambda s: F.concat_ws(" ", *s))).alias("own")))
    shared = F.size(F.array_intersect("shingles", "own"))
    return (hit.join(candidates, "key").join(items.select("item_id", "shingles"), "item_id")
            .select("doc_id", "item_id", shared.alias("shared"), (shared / F.size("shingles")).alias("containment"), "key")
            .where(F.col("containment") >= threshold).distinct())


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that contain no test item."""
    leaks = Stored(docs.sparkSession, "leaked").keep(find_leaks(docs, items, threshold).select(
        F.col("key").alias("__leak_key")).distinct())
    return docs.withColumn("__leak_key", _document_key()).join(leaks, "__leak_key", "left_anti").select(*docs.columns)
