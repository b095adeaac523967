"""URL filter: host and path rules first, then a character language-model ratio.

URLs that a rule decides are examples of accepted and rejected URLs.  Each class gets a variable-order Markov
model of characters: the estimate after a context of n characters is smoothed with that after n - 1.  A URL that
no rule fits is judged by the difference of its log-likelihoods per character, against a threshold calibrated on
examples kept apart.

Counts are exact and stay in Spark tables that grow with the URLs.  The longest context with its character is one
sequence of ``ORDERS`` bytes, whose ends are the shorter ones, so each sequence has one gain: the log-likelihood of
its last character as part of an accepted URL, less that as part of a rejected one.  URLs are scored in blocks; a
block gets the gains of its distinct sequences, so a sequence that all URLs share is joined once per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .common import Stored, held_out

ALLOW, BLOCK = "allow", "block"
ORDERS = 5  # contexts of 0 to 4 characters
SMOOTHING = 2.0
BLOCK_BITS = 12  # URLs are scored in blocks of at most 2 ** BLOCK_BITS
BINS, REACH = 400, 4.0  # calibration histogram of score differences from -REACH to REACH
PAD = b"\x01" * (ORDERS - 1)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL, both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.coalesce(F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.lit("")),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def apply_rules(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add host, path, rule and rule_verdict; the longest of the rules that fit wins.

    A rule is a host and the start of a path, like ``example.org/es/``; it fits subdomains too.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):  # later conditions win
        name, slash, start = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return pages.withColumns({"rule": rule, "rule_verdict": verdict})


def _sequences(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every character with the ``ORDERS - 1`` before it, as a number with the character lowest; and its URL's number."""
    raw = [PAD + (u or "").encode().lower() + b"\n" for u in urls]
    sizes = np.array([len(r) for r in raw], np.int64)
    text = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(raw)), sizes)
    at = np.flatnonzero(np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= len(PAD))
    sequence = np.zeros(len(at), np.int64)
    for back in range(ORDERS):
        sequence |= text[at - back] << (8 * back)
    return sequence, owner[at]


def count_sequences(rows: DataFrame) -> DataFrame:
    """(block, sequence, allowed, blocked, wanted): occurrences in examples of each class, and in URLs to be scored."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sequence, owner = _sequences(batch.column("url").to_pylist())
            blocks, block = np.unique(batch.column("block").to_numpy(), return_inverse=True)
            found, place = np.unique((block[owner] << (8 * ORDERS)) | sequence, return_inverse=True)
            role = batch.column("role").to_numpy()[owner]
            yield pa.record_batch(
                [pa.array(blocks[found >> (8 * ORDERS)]), pa.array(found & ((1 << (8 * ORDERS)) - 1)),
                 *(pa.array(np.bincount(place[role == r], minlength=len(found))) for r in range(3))],
                ["block", "sequence", "allowed", "blocked", "wanted"])

    role = F.when(F.col("example"), (F.col("rule_verdict") == BLOCK).cast("int")).otherwise(2)
    return rows.select("block", "url", role.alias("role")).mapInArrow(
        run, "block long, sequence long, allowed long, blocked long, wanted long")


def sequence_gains(counts: DataFrame) -> DataFrame:
    """(sequence, gain) from the occurrences (sequence, allowed, blocked) of distinct sequences."""
    chances = None
    for length in range(1, ORDERS + 1):
        end = F.col("sequence").bitwiseAND(F.lit((1 << 8 * length) - 1))
        level = counts.groupBy(end.alias("sequence")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        context = Window.partitionBy(F.shiftright("sequence", 8))  # at most 256 rows, one per character
        level = level.withColumns({f"all_{c}": F.sum(c).over(context) for c in ("allowed", "blocked")})
        if chances is None:
            level = level.withColumns({"if_allowed": F.lit(1 / 256), "if_blocked": F.lit(1 / 256)})
        else:
            shorter = F.col("sequence").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1))
            level = level.withColumn("end", shorter).join(chances.withColumnRenamed("sequence", "end"), "end")
        chances = level.select("sequence", *(
            ((F.col(c) + SMOOTHING * F.col(f"if_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"if_{c}")
            for c in ("allowed", "blocked")))
    return chances.select("sequence", (F.log("if_allowed") - F.log("if_blocked")).alias("gain"))


def score_urls(rows: DataFrame, stored: Stored) -> DataFrame:
    """Add ``score``, the mean gain of a URL's characters, to all rows but the examples that gains are learned from."""
    found = stored.keep(count_sequences(rows))
    counts = stored.keep(found.groupBy("sequence").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))
    gains = found.where("wanted > 0").select("block", "sequence").join(sequence_gains(counts), "sequence")

    def run(part: pa.Table, known: pa.Table) -> pa.Table:
        score, wanted = np.zeros(part.num_rows), ~part.column("example").to_numpy()
        if wanted.any():
            known = known.sort_by("sequence")
            sequence, owner = _sequences(part.column("url").filter(pa.array(wanted)).to_pylist())
            gain = known.column("gain").to_numpy()[np.searchsorted(known.column("sequence").to_numpy(), sequence)]
            score[wanted] = np.bincount(owner, gain) / np.bincount(owner)
        return part.append_column("score", pa.array(score, mask=~wanted))

    return rows.groupBy("block").cogroup(gains.groupBy("block")).applyInArrow(
        run, StructType([*rows.schema, StructField("score", DoubleType())]))


def find_threshold(examples: DataFrame) -> float:
    """The score that best parts accepted from rejected examples (rule_verdict, score)."""
    place = F.floor((F.col("score") + REACH) / (2 * REACH) * BINS)
    bins = F.greatest(F.lit(0), F.least(F.lit(BINS - 1), place)).cast("int")
    seen = np.zeros((2, BINS))
    for blocked, at, n in examples.groupBy((F.col("rule_verdict") == BLOCK).alias("blocked"), bins.alias("bin")).count().collect():
        seen[int(blocked), at] = n
    share = np.cumsum(seen, axis=1) / np.maximum(1, seen.sum(axis=1, keepdims=True))
    # Below the threshold lie many rejected and few accepted URLs; the middle of the best stretch is taken.
    gain = np.concatenate([[0], share[1] - share[0]])
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(best.mean() / BINS * 2 * REACH - REACH) if gain.max() > 0 else 0.0


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Verdict on every page's URL: (page_id, host, path, rule, verdict, score).

    ``score`` is the model's difference per character, null where a rule decides.  A null URL is judged like an
    empty one.  When the rules decide no URL of one class, all others are allowed.
    """
    stored = Stored(pages.sparkSession, "urls")
    # Blocks are numbered by position, which is fixed once the rows are stored.
    rows = stored.keep(apply_rules(pages.select("page_id", "url"), rules).withColumns({
        "example": F.col("rule_verdict").isNotNull() & ~held_out(F.col("url")),
        "block": F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)}))
    if rows.where("example").select("rule_verdict").distinct().count() == 2:
        scored = stored.keep(score_urls(rows, stored))
        threshold = find_threshold(scored.where("rule_verdict IS NOT NULL AND NOT example"))
    else:
        scored, threshold = rows.withColumn("score", F.lit(0.0)), 0.0
    learned = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"),
                         F.when(F.col("rule_verdict").isNull(), F.col("score")).alias("score"))
