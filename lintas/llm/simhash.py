"""SimHash near-duplicate groups, with pivot distance tables to discard pairs before they are verified.

A document's fingerprint is the bitwise majority of its shingles' hashes.  Fingerprints that differ in a few
bits are linked, and linked documents form a group.

Equal fingerprints are first reduced to one row each, so exact copies never meet each other.  Two
fingerprints at distance ``max_bits`` or less agree in at least ``BLOCKS - max_bits`` of ``BLOCKS`` bit
blocks, so they meet under at least one choice of that many blocks.  Where fingerprints meet, each has its
row of Hamming distances to fixed reference fingerprints.  By the triangle inequality, two rows that differ
by more than ``max_bits`` in any coordinate belong to fingerprints too far apart; those pairs are discarded,
and the survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Stored, components, text_blocks

HASH_SEED = 42
BLOCKS = 6
REFERENCES = np.array([xxhash.xxh64_intdigest(str(i), HASH_SEED) for i in range(16)], np.uint64)
# Shingles whose bits are counted at once; bounds memory on very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit majority fingerprint of the lower-cased (A-Z) word shingles; 0 for a text without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = zip(*(islice(words, i, None) for i in range(shingle_words))) if len(words) >= shingle_words \
        else iter([words])
    digest, total, ones = xxhash.xxh64_intdigest, 0, np.zeros(64, np.int64)
    while True:
        hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in islice(shingles, CHUNK)), np.dtype(">u8"))
        if not len(hashes):
            break
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in block.column("text")], np.uint64)
            yield pa.record_batch([block.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def linked_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all near fingerprints of equal key, as a spanning forest; ``keys`` are sorted."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    parent, links = np.arange(len(keys)), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return int(i)

    first, step = np.arange(len(keys)), 1
    while True:
        first = first[:np.searchsorted(first, len(keys) - step)]
        first = first[keys[first + step] == keys[first]]
        if not len(first):
            return links
        a, b = first, first + step
        for far in (lambda: np.abs(table[a] - table[b]).max(axis=1), lambda: np.bitwise_count(prints[a] ^ prints[b])):
            near = far() <= max_bits
            a, b = a[near], b[near]
        apart = parent[a] != parent[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist()):
            low, high = sorted((root(i), root(j)))
            if low != high:
                parent[high] = low
                links.append((i, j))
        parent[b] = parent[parent[b]]
        step += 1


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those at ``max_bits`` bits or fewer."""
    edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(sum(c)).view(np.int64)) for c in combinations(blocks, BLOCKS - max_bits)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(k: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
            pairs = np.array(linked_pairs(k, p, max_bits), np.int64).reshape(-1, 2)
            signed = p.view(np.int64)
            return pa.record_batch([pa.array(signed[pairs[:, 0]]), pa.array(signed[pairs[:, 1]])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if whole:
                yield linked(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        yield linked(keys, prints)

    keyed = distinct.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key"))
    return (keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns (doc_id, fingerprint, component_id), one row per input row; ``component_id`` is the smallest
    doc_id of the group.  Null and wordless texts have fingerprint 0 and are grouped like any other.  A null
    doc_id stays null and never names a group unless the group has no other; repeated rows are kept.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    stored = Stored(docs.sparkSession, "simhash")
    prints = stored.keep(fingerprints(docs, shingle_words))
    distinct = stored.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(near_links(distinct, max_bits), stored).withColumnRenamed("node", "fingerprint")
    member = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest doc_id, null last, then text hash.

    Of rows that are equal in both, any one is kept.
    """
    key = F.struct(docs["doc_id"].isNull().alias("missing"), docs["doc_id"].alias("doc_id"),
                   F.coalesce(F.md5(docs["text"].cast("string")), F.lit("")).alias("text_hash"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    # All keys but those of single rows that are kept; ``first`` marks keys of which one row is kept.
    copies = Stored(docs.sparkSession, "copies").keep(
        groups.groupBy(F.col("doc_id").alias("copy")).agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 OR NOT first").select("copy", "first"))
    kept = docs.join(copies, key == copies["copy"], "left_anti")
    repeated = copies.where("first")
    if repeated.isEmpty():
        return kept
    one = docs.join(repeated, key == repeated["copy"], "left_semi").groupBy(key.alias("copy")).agg(
        F.first(F.struct(*docs.columns)).alias("row"))
    return kept.union(one.select("row.*"))


def digest(groups: DataFrame) -> DataFrame:
    """The groups with fingerprints as 16 lower-case hexadecimal digits."""
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
