"""Corpus jobs by name: each reads its tables from a folder and returns the operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (collocations, decontamination, filter_audit, html_extraction, language_id, line_dedup, packing,
               quality_classifier, quality_rules, simhash, token_store, url_filter, warc)
from .common import table

# Host and path rules of the URL filter; see url_filter.apply_rules.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece with a checksum of its ids."""
    return packing.piece_digests(packing.pack_documents(table(spark, folder, "documents")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and list the records read back."""
    return warc.archive_and_read(table(spark, folder, "pages"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("key")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of rules and trees."""
    judged = quality_rules.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "quality")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language_id.identify_languages(table(spark, folder, "documents"))


def cut_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated line runs, and the runs that were cut."""
    return line_dedup.delete_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def index_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to an indexed store and list its documents with checksums."""
    read = token_store.store_and_read(table(spark, folder, "documents"))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.digest(simhash.near_duplicates(table(spark, folder, "documents")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good training text."""
    documents = table(spark, folder, "documents")
    return quality_classifier.score(documents, quality_classifier.fit(documents, table(spark, folder, "labels")))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract_main_text(table(spark, folder, "pages"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))
