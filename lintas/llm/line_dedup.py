"""Repeated runs of lines across a corpus, found with a suffix array over line ids.

Lines are replaced by ids; lines that occur once end every run, so only repeated lines take part.  Distributed
prefix doubling sorts the suffixes: from ranks by the first k lines, the pair of ranks at i and i + k gives the
rank by the first 2 k lines.  Suffixes whose first 2 k lines occur nowhere else drop out of each round.

Suffixes with a common prefix of at least n lines are an interval of the suffix array, named by the ranks of the
prefix's first and last power-of-two windows.  A run counts from ``min_words`` words on.  For every line, the
shortest such run that starts or ends there is looked up in its interval; where the interval has an earlier
member, the run is a later copy.  Copies that overlap or touch are joined to maximal runs and deleted.  Every
deleted line still stands where it first occurred.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import Stored

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _document_key() -> Column:
    """Names a document by its doc_id and text; rows equal in both are one document."""
    return F.xxhash64("doc_id", "text")


def _word_count(line: Column) -> Column:
    """Number of words between spaces, tabs and carriage returns."""
    plain = F.replace(F.replace(line, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    return F.size(F.array_remove(F.split(plain, " "), ""))


def _ranked(groups: DataFrame, by: list[str], stored: Stored) -> DataFrame:
    """Distinct groups with a rank in the order of ``by``, stored so that ranks never change."""
    ordered = groups.repartitionByRange(*by).sortWithinPartitions(*by)
    return stored.keep(ordered.withColumn("rank", F.monotonically_increasing_id()))


def suffix_ranks(docs: DataFrame, min_words: int, stored: Stored) -> tuple[DataFrame, DataFrame]:
    """Repeated lines (doc_id, key, place, line, words), and ranks (key, place, level, rank) of repeated windows.

    ``place`` counts the lines with a word; a window of ``level`` starts at its place and has 2 ** level lines.
    """
    lines = (docs.select("doc_id", _document_key().alias("key"), F.posexplode(F.split("text", "\n")).alias("line", "value"))
             .select("doc_id", "key", "line", _word_count(F.col("value")).alias("words"),
                     F.unhex(F.md5("value")).alias("value")).where("words > 0"))
    lines = stored.keep(lines)
    repeated = lines.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("value")
    ranked = _ranked(repeated, ["value"], stored)
    in_document = Window.partitionBy("key").orderBy("line")
    # Rows that repeat a document repeat its lines; one of each is enough.
    placed = (lines.dropDuplicates(["key", "line"]).withColumn("place", F.row_number().over(in_document))
              .join(ranked, "value").select("doc_id", "key", "place", "line", "words", "rank"))
    first = stored.keep(placed)
    level, ranks = 0, first.select("key", "place", "rank")
    levels = [ranks.withColumn("level", F.lit(0))]
    while 2 << level <= min_words:
        step = 1 << level
        ahead = Window.partitionBy("key").orderBy("place")
        pairs = (ranks.select("key", "place", "rank", F.lead("rank", step).over(ahead).alias("next"),
                              F.lead("place", step).over(ahead).alias("at"))
                 .where(F.col("at") == F.col("place") + step))
        classes = pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        names = _ranked(classes.select(F.col("rank").alias("left"), F.col("next").alias("right")), ["left", "right"], stored)
        ranks = stored.keep(pairs.join(names.withColumnRenamed("rank", "named"), [
            F.col("rank") == F.col("left"), F.col("next") == F.col("right")]).select(
            "key", "place", F.col("named").alias("rank")))
        if ranks.isEmpty():
            break
        level += 1
        levels.append(ranks.withColumn("level", F.lit(level)))
    every = levels[0]
    for more in levels[1:]:
        every = every.unionByName(more)
    return first, every


def shortest_runs(place: np.ndarray, words: np.ndarray, ranks: dict[int, dict[int, int]],
                  min_words: int) -> list[tuple[int, int, int, int]]:
    """Of one document: (place, lines, rank of first window, rank of last window) of each repeated shortest run.

    The runs are the shortest with ``min_words`` words that start at a line, and those that end at a line.
    """
    runs = set()
    for part in np.split(np.arange(len(place)), np.flatnonzero(np.diff(place) != 1) + 1):
        total = np.concatenate([[0], np.cumsum(words[part])])
        size = len(part)
        ends = np.searchsorted(total, total[:-1] + min_words)  # lines [i, end) reach the limit
        starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
        found = [(i, e - i) for i, e in enumerate(ends.tolist()) if e <= size]
        found += [(s, e + 1 - s) for e, s in enumerate(starts.tolist()) if s >= 0]
        runs.update((int(place[part[i]]), n) for i, n in found)
    out = []
    for start, n in sorted(runs):
        level = n.bit_length() - 1
        named = ranks.get(level, {})
        pair = named.get(start), named.get(start + n - (1 << level))
        if None not in pair:
            out.append((start, n, *pair))
    return out


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, stored: Stored | None = None) -> DataFrame:
    """Maximal runs of lines that are later copies: (doc_id, key, first_line, last_line), lines counted from 0.

    Documents are ordered by doc_id, null last.  Lines are compared exactly; lines without a word are skipped.
    """
    stored = stored or Stored(docs.sparkSession, "lines")
    lines, ranks = suffix_ranks(docs, min_words, stored)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, own, levels in zip(*(batch.column(c).to_pylist() for c in ("key", "own", "levels"))):
                by_level: dict[int, dict[int, int]] = {}
                for r in levels:
                    by_level.setdefault(r["level"], {})[r["place"]] = r["rank"]
                own = sorted((o["place"], o["words"]) for o in own)
                place, words = (np.array(c) for c in zip(*own))
                out += [(key, *r) for r in shortest_runs(place, words, by_level, min_words)]
            columns = list(zip(*out)) or [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["key", "place", "n", "head", "tail"])

    own = lines.groupBy("key").agg(F.collect_list(F.struct("place", "words")).alias("own"))
    levels = ranks.groupBy("key").agg(F.collect_list(F.struct("level", "place", "rank")).alias("levels"))
    runs = own.join(levels, "key").mapInArrow(run, "key long, place long, n long, head long, tail long")
    edges = lines.select("doc_id", "key", "place", "line")
    runs = stored.keep(runs.join(edges, ["key", "place"]).withColumn(
        "at", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "place")))
    firsts = runs.groupBy("n", "head", "tail").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("copies"))
    # Stored, so that Spark can split the join where one run has very many copies.
    firsts = stored.keep(firsts.where("copies > 1"))
    later = (runs.join(firsts, ["n", "head", "tail"]).where(~F.col("at").eqNullSafe(F.col("first")))
             .select("key", F.col("place").alias("start"), (F.col("place") + F.col("n") - 1).alias("end")))
    # Join runs that overlap or touch.
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("key").orderBy("start", "end")
    islands = (later.withColumn("new", F.coalesce((F.col("start") > F.max("end").over(before) + 1).cast("int"), F.lit(1)))
               .withColumn("island", F.sum("new").over(upto))
               .groupBy("key", "island").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    heads = edges.select("doc_id", "key", F.col("place").alias("start"), F.col("line").alias("first_line"))
    tails = edges.select("key", F.col("place").alias("end"), F.col("line").alias("last_line"))
    return islands.join(heads, ["key", "start"]).join(tails, ["key", "end"]).select(
        "doc_id", "key", "first_line", "last_line")


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document with later copies of repeated line runs cut out of its text.

    Adds ``cut_runs``, the deleted (first_line, last_line) pairs, null where nothing was cut.  Null and empty
    texts pass unchanged.  An earlier column ``cut_runs`` is replaced.  Rows that repeat a document are cut alike.
    """
    docs, stored = docs.drop("cut_runs"), Stored(docs.sparkSession, "lines")
    cuts = stored.keep(repeated_runs(docs, min_words, stored).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("cut_runs")))
    kept = F.filter(F.split("text", "\n"), lambda _, n: ~F.exists(
        "cut_runs", lambda r: (n >= r.first_line) & (n <= r.last_line)))
    # The merge join keeps the plan, and what it needs on disk, alike at every size.
    joined = docs.withColumn("__cut_key", _document_key()).join(
        cuts.withColumnRenamed("key", "__cut_key").hint("merge"), "__cut_key", "left")
    text = F.when(F.col("cut_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("text", text).select(*docs.columns, "cut_runs")
