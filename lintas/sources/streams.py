"""The three event topics as a stream or a batch, in one record shape.

Record shape: topic, partition, offset, key, value (JSON text), timestamp
(broker append time, UTC wall clock).  A broker source reads every topic from
the earliest offset; a file source reads record files dropped into a folder,
which is how tests and replays feed the same transforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.events import TOPICS
from .tables import SCHEMAS

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def _from_broker(raw: DataFrame) -> DataFrame:
    return raw.select(
        "topic", F.col("partition").cast("int").alias("partition"), F.col("offset").cast("long").alias("offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))


def read_event_stream(spark: SparkSession, path: str | None = None, *,
                      max_files_per_trigger: int | None = None, broker_options: dict | None = None,
                      topics: tuple[str, ...] = tuple(TOPICS.values())) -> DataFrame:
    """Streaming records of the event topics.

    With ``broker_options`` (for example ``kafka.bootstrap.servers``) the topics
    are subscribed from the earliest offset; otherwise parquet record files in
    ``path`` (one file, or a folder of them) are read as they arrive.
    """
    if broker_options is not None:
        raw = (spark.readStream.format("kafka").options(**broker_options)
               .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load())
        return _from_broker(raw)
    reader = spark.readStream.schema(SCHEMAS["topic_records"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_pattern(path))


def _pattern(path: str) -> str:
    """The path as a pattern: Spark streams from a folder or a pattern, not from one file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The files of a table as they arrive; ``folder`` holds ``<name>.parquet``, a file or a folder."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(_pattern(f"{folder}/{name}.parquet"))


def read_events(spark: SparkSession, folder: str | None = None, *,
                broker_options: dict | None = None,
                topics: tuple[str, ...] = tuple(TOPICS.values())) -> DataFrame:
    """All records of the event topics so far, as a batch; ``folder`` holds the table ``topic_records``."""
    if broker_options is not None:
        raw = (spark.read.format("kafka").options(**broker_options).option("subscribe", ",".join(topics))
               .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
        return _from_broker(raw)
    return spark.read.schema(SCHEMAS["topic_records"]).parquet(f"{folder}/topic_records.parquet")
