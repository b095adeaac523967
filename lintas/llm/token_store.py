"""Token ids in shard files with a minimal perfect hash index from document key to position.

A shard holds the documents of one key range in ascending order: their ids back to back, without separators.
Its index has one slot per distinct key and no empty slot.  A key's hash names a bucket; the bucket's stored
displacement turns the hash into the slot; the slot holds a fingerprint of the key, to recognise keys that are
not there, and the document's place.  A lookup therefore reads a fixed number of values whatever the shard's size.

Layout (little-endian): header, displacements, fingerprints, places, keys, starts, ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .common import by_file, text_blocks, work_path
from .encoding import shared_encoder
from .files import open_file, write_file

MAGIC = b"TOKSHRD1"
HEADER = struct.Struct("<8sQQQQ")  # magic, documents, ids, distinct keys, buckets
NO_KEY = np.iinfo(np.int64).min  # stands for a null doc_id
BUCKET_KEYS = 4
# Smaller blocks than the encoder's best, because the ids of a whole shard are in memory beside them.
ENCODER_BYTES = 8_000_000
END_ID = 2


def _mix(value: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the output."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _hashes(keys: np.ndarray) -> np.ndarray:
    return _mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _slots(hashes: np.ndarray, displacement: np.ndarray, size: int) -> np.ndarray:
    """Slot of each hash: a displacement below zero names the slot itself, others reseed the hash."""
    moved = _mix(hashes + displacement.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) % np.uint64(max(1, size))
    return np.where(displacement < 0, -displacement - 1, moved.astype(np.int64))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacement per bucket, and the slot of every key, for distinct ``keys``."""
    size, buckets = len(keys), len(keys) // BUCKET_KEYS + 1
    hashes = _hashes(keys)
    bucket = (hashes >> np.uint64(32)).astype(np.int64) % buckets
    displacement, free = np.zeros(buckets, np.int32), np.ones(size, bool)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=buckets)
    ends = np.cumsum(counts)
    tries = np.arange(64)
    for b in np.argsort(-counts, kind="stable"):
        own = hashes[order[ends[b] - counts[b]:ends[b]]]
        if len(own) < 2:
            break
        start = 0
        while True:  # look at many displacements at once
            slots = np.sort(_slots(own[None, :], (start + tries)[:, None], size), axis=1)
            good = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if good.any():
                at = int(good.argmax())
                displacement[b], free[slots[at]] = start + at, False
                break
            start += len(tries)
    single = np.flatnonzero(counts == 1)
    displacement[single] = -np.flatnonzero(free)[:len(single)] - 1
    return displacement, _slots(hashes, displacement[bucket], size)


def shard_parts(keys: np.ndarray, codes: list[np.ndarray]) -> list:
    """The parts of a shard file for documents in ascending order of ``keys``, which may repeat."""
    starts = np.concatenate([[0], np.cumsum([len(c) for c in codes])]).astype("<u8")
    distinct, first = np.unique(keys, return_index=True)
    displacement, slots = build_index(distinct)
    fingerprints, places = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    fingerprints[slots], places[slots] = _hashes(distinct).astype(np.uint32), first
    header = HEADER.pack(MAGIC, len(keys), int(starts[-1]), len(distinct), len(displacement))
    return [header, displacement.astype("<i4"), fingerprints, places, keys.astype("<i8"), starts, *codes]


class Shard:
    """Keyed access to one shard file; only the values that a lookup needs are read."""

    def __init__(self, path: str):
        self.file = open_file(path)
        magic, self.docs, self.ids, self.distinct, self.buckets = HEADER.unpack(self.file.read_at(HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        sizes = [4 * self.buckets, 4 * self.distinct, 4 * self.distinct, 8 * self.docs, 8 * self.docs + 8]
        self.at = np.cumsum([HEADER.size, *sizes]).tolist()

    def _values(self, section: int, kind: str, first: int, count: int) -> np.ndarray:
        width = np.dtype(kind).itemsize
        return np.frombuffer(self.file.read_at(width * count, self.at[section] + width * first), kind)

    def keys(self) -> np.ndarray:
        return self._values(3, "<i8", 0, self.docs)

    def load_index(self) -> None:
        """Read the whole index once, for many lookups."""
        self.index = [self._values(0, "<i4", 0, self.buckets), self._values(1, "<u4", 0, self.distinct),
                      self._values(2, "<u4", 0, self.distinct)]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of the first document of each key, or -1 where the key's fingerprint is not there."""
        if not self.distinct:
            return np.full(len(keys), -1)
        displacement, fingerprints, places = self.index
        hashes = _hashes(keys)
        slots = _slots(hashes, displacement[(hashes >> np.uint64(32)).astype(np.int64) % self.buckets], self.distinct)
        return np.where(fingerprints[slots] == hashes.astype(np.uint32), places[slots].astype(np.int64), -1)

    def get(self, key: int) -> np.ndarray | None:
        """Ids of the (first) document with this key, or None."""
        hashed = _hashes(np.array([key]))
        if not self.distinct:
            return None
        bucket = int(hashed[0] >> np.uint64(32)) % self.buckets
        slot = int(_slots(hashed, self._values(0, "<i4", bucket, 1), self.distinct)[0])
        if self._values(1, "<u4", slot, 1)[0] != hashed.astype(np.uint32)[0]:
            return None
        place = int(self._values(2, "<u4", slot, 1)[0])
        start, end = self._values(4, "<u8", place, 2).tolist()
        return self._values(5, "<u2", start, end - start)


def write_store(docs: DataFrame, path: str | None = None, tokenizer: str = "word_bpe_49k.json",
                tokenizer_dir: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode all texts and write them as shards in ascending doc_id order.

    Returns the list of shards, one row each: shard, path, documents, ids, start (ids in all shards before).
    Null texts are the end id alone.  Null doc_ids come first; documents that share a doc_id lie side by side,
    and a lookup finds the first.
    """
    spark = docs.sparkSession
    folder = path or work_path(spark, "tokens")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, codes, end = shared_encoder(tokenizer, tokenizer_dir), [], [], np.array([end_id], "<u2")
        for block in text_blocks(batches, block_bytes=ENCODER_BYTES):
            keys.append(block.column("doc_id").fill_null(NO_KEY).to_numpy(zero_copy_only=False))
            for code in encoder.encode(block.column("text")):
                codes += [np.concatenate([code, end])]
        if codes:
            shard = TaskContext.get().partitionId()
            target = f"{folder}/shard-{shard:06d}.tok"
            write_file(target, shard_parts(np.concatenate(keys), codes))
            yield pa.record_batch([[shard], [target], [len(codes)], [sum(map(len, codes))]],
                                  ["shard", "path", "documents", "ids"])

    ordered = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    shards = ordered.mapInArrow(run, "shard long, path string, documents long, ids long").collect()
    rows, start = [], 0
    for row in sorted(shards):
        rows.append((*row, start))
        start += row["ids"]
    return spark.createDataFrame(rows, "shard long, path string, documents long, ids long, start long")


def read_store(shards: DataFrame) -> DataFrame:
    """Every document of the listed shards, found by key: (doc_id, start, ids as unsigned 32-bit integers)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                shard = Shard(path)
                shard.load_index()
                keys = shard.keys()
                # Documents that repeat a key follow the one that the index names.
                change = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                repeat = np.arange(len(keys)) - np.repeat(change, np.diff(np.append(change, len(keys))))
                places = shard.places(keys) + repeat
                starts = shard._values(4, "<u8", 0, shard.docs + 1).astype(np.int64)
                for first in range(0, len(keys), 1000):
                    at = places[first:first + 1000]
                    ids = [shard._values(5, "<u2", starts[p], starts[p + 1] - starts[p]).astype("<u4").tobytes()
                           for p in at.tolist()]
                    names = keys[first:first + 1000]
                    yield pa.record_batch([pa.array(names, mask=names == NO_KEY), pa.array(base + starts[at]),
                                           pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return by_file(shards.select("path", "start")).mapInArrow(run, "doc_id long, start long, ids binary")


def store_and_read(docs: DataFrame) -> DataFrame:
    """Write a store of all documents below the shared checkpoint folder and read it back."""
    return read_store(write_store(docs))
