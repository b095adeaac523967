"""Frequent phrases per language whose parts belong together, mined by partitioning (SON; Savasere et al., 1995).

A phrase that occurs ``support`` times in all has at least ``support / shards`` occurrences in one of the shards.
So each shard is mined completely at that lower support, the phrases frequent in any shard are united, and only
those are then counted over all texts, exactly and by their words.

Mining works on hashes.  A task counts the phrases of its texts and deals the counts over hash ranges; one range is
small enough for one task at any size of the corpus, because there is a range per ``RANGE_BYTES`` of text.  Two
phrases with equal hashes can only add a candidate too many, never lose one.  The united candidates are bits of a
filter of bounded size.  A fuller filter lets more infrequent phrases through to the exact count, which removes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import Stored, text_blocks

MAX_WORDS = 4
SUPPORT = 30
SHARDS = 6
CONTAINED_PERCENT = 80
TOP = 2000
SCORE_UNIT = 2_000_000
# Bytes of text per hash range, and bits of the candidate filter: per range, and in all.
RANGE_BYTES = 8_000_000
RANGE_BITS, FILTER_BITS = 1 << 21, 1 << 29
# Texts are counted in blocks of about this many bytes.
TEXT_BYTES = 8_000_000
SALTS = 64

# Characters that end a piece become line feeds, tabs become spaces, and A-Z is lower-cased.
PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")


class Phrases:
    """All phrases of some texts of one language, by length: ``starts`` in the word sequence and hashes."""

    def __init__(self, lang: str, texts: list[str]):
        joined = "\n".join(texts).encode().translate(PLAIN).replace(b"\n", b" \n ")
        words = pc.split_pattern(pa.array([joined], pa.large_binary()).cast(pa.large_string()), " ").values
        coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
        self.words, self.codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.gap = self.codes == pc.index(self.words, "\n").as_py()
        seed = xxhash.xxh64_intdigest(lang.encode())
        self.hashes = np.array([xxhash.xxh64_intdigest(w.encode(), seed) for w in self.words.to_pylist()], np.uint64)
        self.count = int((~self.gap).sum())

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words, starts, hashes) of all phrases with one word, two words, and so on."""
        starts = np.flatnonzero(~self.gap)
        hashes = self.hashes[self.codes[starts]] if len(starts) else np.empty(0, np.uint64)
        for n in range(1, MAX_WORDS + 1):
            yield n, starts, hashes
            goes_on = starts + n < len(self.codes)
            goes_on[goes_on] = ~self.gap[starts[goes_on] + n]
            starts = starts[goes_on]
            hashes = hashes[goes_on] * np.uint64(0x9E3779B97F4A7C15)
            hashes = (hashes ^ (hashes >> np.uint64(31))) + self.hashes[self.codes[starts + n]]

    def counted(self, n: int, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The distinct phrases of ``n`` words at these places, as text, and how often each occurs there."""
        names = self.codes[starts]
        for i in range(1, n):  # numbers below the count of places keep the combined numbers exact
            names = np.unique(names, return_inverse=True)[1] * len(self.words) + self.codes[starts + i]
        _, first, count = np.unique(names, return_index=True, return_counts=True)
        parts = [self.words.take(pa.array(self.codes[starts[first] + i])) for i in range(n)]
        return (pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if n > 1 else parts[0]), count


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose high and low halves both depend on every bit."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _split(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of each hash, and its place inside the range as a 32-bit number."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64), hashes.astype(np.uint32)


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Phrases]]:
    for block in text_blocks(batches, block_bytes=TEXT_BYTES):
        langs = block.column("lang")
        for lang in langs.unique().to_pylist():
            texts = block.column("text").filter(pc.equal(langs, lang)).to_pylist()
            yield lang, Phrases(lang, texts)


def candidate_filter(texts: DataFrame, support: int = SUPPORT, shards: int = SHARDS) -> tuple[int, bytes]:
    """Number of hash ranges, and the bits of all phrases that are frequent in at least one shard.

    ``texts`` has lang and text, neither null.  A shard is every ``shards``-th partition of the input.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = total // RANGE_BYTES + 1
    bits = max(8, min(RANGE_BITS, FILTER_BITS // ranges) // 8 * 8)
    local = -(-support // shards)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for _, phrases in _by_language(batches):
            hashes, counts = np.unique(np.concatenate([_mixed(h) for _, _, h in phrases]), return_counts=True)
            at, places = _split(hashes, ranges)
            counts = np.minimum(counts, local).astype(np.uint32)  # more makes no difference, and this is well compressed
            found, first = np.unique(at, return_index=True)
            ends = np.append(first[1:], len(at))
            yield pa.record_batch([
                pa.array(found), pa.array(np.full(len(found), shard, np.int32)),
                *(pa.array([c[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()) for c in (places, counts))],
                ["range", "shard", "places", "counts"])

    def mine(group: pa.Table) -> pa.Table:
        frequent = np.zeros(bits, bool)
        for shard in pc.unique(group["shard"]).to_pylist():
            own = group.filter(pc.equal(group["shard"], shard))
            places, counts = (np.frombuffer(b"".join(own[c].to_pylist()), kind)
                              for c, kind in (("places", np.uint32), ("counts", np.uint32)))
            order = np.argsort(places)
            places = places[order]
            first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
            often = np.add.reduceat(counts[order], first, dtype=np.int64) >= local
            frequent[places[first[often]].astype(np.uint64) * np.uint64(bits) >> np.uint64(32)] = True
        return pa.table({"range": group["range"][:1], "bits": [np.packbits(frequent).tobytes()]})

    mined = texts.mapInArrow(count, "range long, shard int, places binary, counts binary").groupBy("range").applyInArrow(
        mine, "range long, bits binary")
    found = {r["range"]: r["bits"] for r in mined.toLocalIterator()}  # FILTER_BITS at most in all
    return ranges, b"".join(bytes(found.get(i, bits // 8)) for i in range(ranges))


def phrase_counts(texts: DataFrame, support: int = SUPPORT, shards: int = SHARDS) -> DataFrame:
    """(lang, words, phrase, n): exact counts of all phrases of 1 to 4 words with ``support`` occurrences.

    The row with ``words`` 0 has the number of all words of the language.
    """
    spark = texts.sparkSession
    ranges, bits = candidate_filter(texts, support, shards)
    shared = spark.sparkContext.broadcast(bits)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.frombuffer(shared.value, np.uint8)
        size = len(wanted) * 8 // ranges
        for lang, phrases in _by_language(batches):
            yield row(lang, 0, pa.array([""], pa.large_string()), np.array([phrases.count]))
            for n, starts, hashes in phrases:
                at, places = _split(_mixed(hashes), ranges)
                bit = at * size + (places.astype(np.uint64) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
                found = starts[(wanted[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)]
                if len(found):
                    yield row(lang, n, *phrases.counted(n, found))

    def row(lang: str, n: int, names: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([lang] * len(names), pa.string()), pa.array(np.full(len(names), n, np.int32)),
                                names.cast(pa.string()), pa.array(counts.astype(np.int64))], ["lang", "words", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, words int, phrase string, n long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= support) | (F.col("words") == 0))


def _words(phrase: Column, first: int, count: int) -> Column:
    """``count`` words of a phrase, from the ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of all phrases of two words or more, from ``phrase_counts``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts before and after the cut where they hold together least.
    """
    phrases = counts.where("words > 1")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"),
                          "words")
    cuts = cuts.select("lang", "phrase", "a", "k", _words(F.col("phrase"), F.lit(1), F.col("k")).alias("left"),
                       _words(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    parts = counts.where("words > 0")
    left, right = (parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_UNIT}) div (cast(l as decimal(20, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def contained_phrases(counts: DataFrame, percent: int = CONTAINED_PERCENT) -> DataFrame:
    """(lang, phrase) of phrases that occur mostly, to ``percent`` at least, inside one longer phrase."""
    inner = [(first, n) for n in range(2, MAX_WORDS) for first in range(1, MAX_WORDS - n + 2)]
    inside = F.filter(F.array(*[F.when(F.col("words") >= F.greatest(F.lit(first + n - 1), F.lit(n + 1)),
                                       _words(F.col("phrase"), first, n)) for first, n in inner]), lambda p: p.isNotNull())
    longer = counts.where("words > 2").select("lang", F.explode(inside).alias("phrase"), "n").groupBy(
        "lang", "phrase").agg(F.max("n").alias("longest"))
    return counts.where("words > 1").join(longer, ["lang", "phrase"]).where(
        F.expr(f"cast(longest as decimal(20, 0)) * 100 >= cast(n as decimal(20, 0)) * {percent}")).select("lang", "phrase")


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: (lang, rank, phrase, a, l, r, n, score).

    Null languages are ``und``; null and empty texts have no words; repeated rows count as often as they occur.
    Ties go to the more frequent phrase, then to the first in byte order.  Languages without a frequent phrase have
    no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = Stored(docs.sparkSession, "phrases").keep(phrase_counts(texts, support, shards))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    left = scored_phrases(counts).join(contained_phrases(counts), ["lang", "phrase"], "left_anti")
    # The best of each salt first, so that a language is never sorted in one task.
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*best)
    found = left.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(
        F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
