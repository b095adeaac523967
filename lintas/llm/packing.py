"""Hierarchical packing of documents into training sequences of several lengths.

Documents are encoded and routed to context-size tiers by length.  Full windows of the longest tier are cut
from long documents first.  Then the tiers are packed from longest to shortest: the longest piece left opens a
window of its tier, and the gap behind it is filled with the longest pieces of shorter tiers that fit.  When
none fits, the next longer piece is cut to close the gap, so every window but the last of a partition is full.

Windows of one tier are then dealt into step groups of equal token count, in turns by attention cost, so that
the workers of a training step finish together.

Partitions are packed block by block in bounded memory, without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_blocks
from .encoding import BLOCK_BYTES, REMEMBERED, shared_encoder

TIERS = (256, 512, 1024, 2048)
END_ID = 1
STEP_TOKENS = 32_768

# A piece is (length, document number, start); a window is (tier, pieces).
Piece = tuple[int, int, int]


def pack(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Pack pieces into full windows; also returns the pieces of the one window that could not be filled."""
    longest, windows, pool = tiers[-1], [], []
    for length, doc, start in pieces:
        while length >= longest:
            windows.append((longest, [(longest, doc, start)]))
            length, start = length - longest, start + longest
        if length:
            pool.append((length, doc, start))
    pool.sort()
    while pool:
        first = pool.pop()
        tier = next(t for t in tiers if t >= first[0])
        window, gap = [first], tier - first[0]
        while gap and pool:
            at = bisect_right(pool, (gap, float("inf"), 0))
            if at:
                piece = pool.pop(at - 1)
            else:  # nothing fits: cut the shortest piece
                length, doc, start = pool.pop(0)
                piece = (gap, doc, start)
                insort(pool, (length - gap, doc, start + gap))
            window.append(piece)
            gap -= piece[0]
        if gap:
            return windows, window
        windows.append((tier, window))
    return windows, []


def step_groups(windows: list[tuple[int, list[Piece]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group number per window: equal lengths and about equal attention cost within each group."""
    groups, following = [0] * len(windows), 0
    for tier in sorted({w[0] for w in windows}):
        order = sorted((i for i, w in enumerate(windows) if w[0] == tier),
                       key=lambda i: -sum(p[0] ** 2 for p in windows[i][1]))
        count = -(-len(order) * tier // step_tokens)
        for turn, i in enumerate(order):
            lap, place = divmod(turn, count)
            groups[i] = following + (place if lap % 2 == 0 else count - 1 - place)
        following += count
    return groups


def pack_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None,
                   end_id: int = END_ID, tiers: tuple[int, ...] = TIERS, remembered: int = REMEMBERED) -> DataFrame:
    """Pack whole texts, each with ``end_id`` behind it, into sequences of at most the longest tier.

    Returns one row per piece: doc_id, start (in the document), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset (in the sequence), tier and step_group.  Null and empty texts are the end id
    alone.  Rows with a null or repeated doc_id are packed like all others.
    ``remembered`` bounds the words whose ids each Python worker keeps.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, tokenizer_dir, remembered)
        base = TaskContext.get().partitionId() << 32
        names, ids, pieces, sequences, groups = [], [], [], 0, 0

        def rows(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal sequences, groups
            dealt, out = step_groups(windows), []
            for (tier, window), group in zip(windows, dealt):
                offset = 0
                for length, doc, start in window:
                    out.append((names[doc], start, length, ids[doc][start:start + length].astype("<u4").tobytes(),
                                len(ids[doc]), base + sequences, offset, tier, base + groups + group))
                    offset += length
                sequences += 1
            groups += max(dealt, default=-1) + 1
            return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * len(kinds), kinds)],
                                   ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "tier",
                                    "step_group"])

        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                 pa.int64()]
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            kinds[0] = block.column("doc_id").type
            for name, code in zip(block.column("doc_id").to_pylist(), encoder.encode(block.column("text"))):
                pieces.append((len(code) + 1, len(names), 0))
                names.append(name)
                ids.append(np.append(code, np.uint16(end_id)))
            windows, left = pack(pieces, tiers)
            yield rows(windows)
            # The window left open goes on with the next block; only its documents are kept.
            used = sorted({p[1] for p in left})
            names, ids = [names[i] for i in used], [ids[i] for i in used]
            pieces = [(length, used.index(doc), start) for length, doc, start in left]
            pa.default_memory_pool().release_unused()  # the worker lives on and later stages need the room
        if pieces:
            yield rows([(tiers[-1], pieces)])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
             "tier int, step_group long")


def piece_digests(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "tier", "step_group")
