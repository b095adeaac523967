"""Helpers shared by the corpus operators: stored intermediate tables, bounded samples, connected components."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Documents are handed to numpy code in blocks of about this many bytes of text.
BLOCK_BYTES = 4_000_000
SPACES = re.compile(rb"[ \t-\r]")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` files or folders."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def work_path(spark: SparkSession, label: str) -> str:
    """A path below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


class Stored:
    """Intermediate tables of one job, written to shared storage so that lost executors cost no lineage."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root, self.count = spark, work_path(spark, label), 0

    def put(self, frame: DataFrame) -> tuple[DataFrame, str]:
        """Write ``frame`` and return the stored copy with its path."""
        path, self.count = f"{self.root}/{self.count}", self.count + 1
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path), path

    def keep(self, frame: DataFrame) -> DataFrame:
        return self.put(frame)[0]

    def drop(self, path: str) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        if path.startswith(self.root + "/"):
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def by_file(files: DataFrame) -> DataFrame:
    """Spread a list of files, with their names in ``path``, over as many partitions as there are files.

    The number is given because Spark would merge partitions that hold nothing but short names.
    """
    return files.repartition(max(1, files.count()), "path")


def held_out(key: Column) -> Column:
    """True for the quarter of keys kept apart to measure models; keys that are null count as held out."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(4)) == 2, F.lit(True))


def sample_rows(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of their key, or all when there are no more than that."""
    total = frame.count()
    if total <= rows:
        return frame
    return frame.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < int(rows / total * (1 << 30)))


def text_blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``block_bytes`` of text, and at least one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        start = size = 0
        for i, n in enumerate(sizes):
            if size and size + n > block_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)


def word_chunks(raw: bytes, chunk_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text between spaces, tabs and line breaks (x09 to x0D), in lists of bounded size."""
    start = 0
    while start < len(raw):
        space = SPACES.search(raw, start + chunk_bytes)
        end = space.end() if space else len(raw)
        yield raw[start:end].split()
        start = end


def components(links: DataFrame, stored: Stored) -> DataFrame:
    """Connected components of undirected ``links`` (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node that can be reached.  Alternating large-star and small-star steps
    (Kiveris et al., 2014) turn every component into a star around its smallest node in a logarithmic number
    of rounds.  Each round groups with partial aggregation, so a node with very many links is no hot task.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if large else edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        joined = both.join(least, "a")
        if large:
            return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))).where(F.col("a") != F.col("b"))

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, path = stored.put(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .distinct())
    seen = mark(edges)
    while seen[0]:
        following, new_path = stored.put(star(star(edges, True).distinct(), False).distinct())
        stored.drop(path)
        edges, path = following, new_path
        now = mark(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
