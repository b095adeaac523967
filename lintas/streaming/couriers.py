"""Live board of all couriers, kept current from the stream of courier requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import couriers as C
from ..sources.sinks import replace_rows, table_exists


class CourierBoard:
    """Keeps what the requests so far say of each courier in ``root``; ``couriers`` is the table the stream starts from."""

    def __init__(self, spark: SparkSession, root: str, couriers: DataFrame):
        self.spark, self.path, self.couriers = spark, f"{root}/activity", couriers

    def apply(self, changed: DataFrame, batch_id: int) -> None:
        """Replace the rows of the couriers that a batch is about."""
        replace_rows(changed, self.path, ["courier_id"])

    def board(self) -> DataFrame:
        """One row per courier, after the last batch."""
        if table_exists(self.spark, self.path):
            activity = self.spark.read.parquet(self.path)
        else:
            activity = C.courier_activity(self.spark.createDataFrame([], "courier_id string, seq long, kind string, "
                "name string, zone string, status string, vehicle_type string, latitude double, longitude double, "
                "requested_at timestamp_ntz"))
        return C.live_couriers(self.couriers, activity)


def start_courier_stream(requests: DataFrame, board: CourierBoard, checkpoint: str, available_now: bool = True):
    """Aggregate the requests per courier in the stream's state; each batch passes on the couriers that changed."""
    writer = (C.courier_activity(requests).writeStream.outputMode("update").foreachBatch(board.apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
