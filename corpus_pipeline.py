"""From raw web documents to packed training sequences.

Every stage reads what its predecessor kept, and its result is written before the next one starts, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintas.llm import decontamination, line_dedup, packing, quality_classifier, simhash
from lintas.llm.common import Stored, table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.keep_good(docs, quality_classifier.fit(docs, table(spark, sf_dir, "labels")))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated line runs; documents of which no word is left go."""
    cut = line_dedup.delete_repeated_lines(docs).where(F.col("cut_runs").isNull() | F.col("text").rlike(line_dedup.WORD))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("cut_runs").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences, with their token ids."""
    return packing.pack_documents(docs, remembered=40_000)  # earlier stages have filled the executors' memory


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    stored, docs = Stored(spark, "corpus"), table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored.keep(stage(spark, docs, sf_dir))
    return docs
