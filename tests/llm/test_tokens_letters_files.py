"""Special tokens, letters, parallel reads of written files, and a corpus in which every document has a label."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lintas.llm import encoding, language_id, quality_classifier, token_store, warc


@pytest.mark.parametrize("name", encoding.FILES)
def test_ids_equal_those_of_the_untouched_tokenizer(name):
    pick = random.Random(3)
    parts = ["The", " the", "<|endoftext|>", "<|startoftext|>", "<|end", "\n", "  ", "don't", "é½", "東京", ".", ", ", "x9", "\t"]
    texts = ["".join(pick.choices(parts, k=pick.choice((1, 5, 40)))) for _ in range(400)] + ["", "long words " * 200_000]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    wanted = [code.ids for code in plain.encode_batch(texts, add_special_tokens=False)]
    got = encoding.Encoder(name).encode(pa.array([*texts, None]))
    assert [ids.tolist() for ids in got] == [*wanted, []]


def test_only_letters_make_words():
    assert language_id.word_parts("½ ² Ⅳ 12 _ !") == []
    assert language_id.word_parts("Über½Maß x²y") == ["über", "maß", "x", "y"]


def test_files_are_read_by_as_many_tasks_as_there_are(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1)
    pages = spark.range(12).select(F.col("id").alias("page_id"), F.lit("http://a/b").alias("url"),
                                   F.concat(F.lit("<p>"), F.col("id").cast("string")).alias("html")).repartition(12)
    archives = warc.write_archives(pages)
    records = warc.read_archives(archives)
    assert records.rdd.getNumPartitions() == archives.count() > 4
    shards = token_store.write_store(spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text")))
    assert token_store.read_store(shards).rdd.getNumPartitions() == shards.count()


def test_fully_labelled_corpus_is_scored(spark):
    pick = random.Random(1)
    good = [" ".join(pick.choices(["river", "house", "walks", "the", "of", "green"], k=60)) + "." for _ in range(300)]
    junk = ["".join(pick.choices("#$%&*| XQZ01", k=300)) for _ in range(150)]  # made up as unreadable text
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    got = quality_classifier.score(docs, quality_classifier.fit(docs, labels)).where("held_out").toPandas()
    assert ((got.predicted == 1) == (got.doc_id < 300)).mean() > 0.95


def test_risk_falls_along_its_gradient():
    """The fitted weights have a lower non-negative risk than any small step away from them."""
    pick = np.random.default_rng(0)
    positive, unlabelled = pick.normal(1, 1, (300, 2)), np.vstack([pick.normal(1, 1, (200, 2)), pick.normal(-1, 1, (200, 2))])

    def risk(w):
        sp, su = (1 / (1 + np.exp(-(x @ w[:2] + w[2]))) for x in (positive, unlabelled))
        return 0.5 * (1 - sp).mean() + max(0, su.mean() - 0.5 * sp.mean()) + 5e-5 * w @ w

    fitted = quality_classifier.fit_pu(positive, unlabelled, 0.5, steps=4000)
    assert all(risk(fitted) <= risk(fitted + step) + 1e-4 for step in pick.normal(0, 0.3, (200, 3)))
