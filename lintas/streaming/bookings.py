"""Bookings of a request stream: every request is booked once, and no waybill is given out twice.

Orders are stored by month.  A waybill names its city and second, and a request that is delivered again has its old
time, so a batch compares itself with the orders of its own months only, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import booking
from ..operators.events import TOPICS
from ..sources.sinks import event_records, table_exists, write_batch

MONTH = "yyMM"


class BookingDesk:
    """Books batches of requests into ``root``; ``orders`` are the orders that exist before the stream starts."""

    def __init__(self, spark: SparkSession, root: str, orders: DataFrame):
        self.spark, self.root = spark, root
        if not table_exists(spark, f"{root}/earlier/_SUCCESS"):
            # The month stands before the time and the last four characters of a waybill.
            month = F.expr(f"try_cast(substring(awb, length(awb) - {booking.SUFFIX_LENGTH + 11}, 4) as int)").alias("month")
            orders.select("awb", month).write.mode("overwrite").partitionBy("month").parquet(f"{root}/earlier")

    def stored(self, months: list[int], before: int) -> DataFrame:
        """(request_id, awb) of all orders of these months that batches before ``before`` have not booked themselves."""
        earlier = self.spark.read.schema("awb string, month int").parquet(f"{self.root}/earlier").where(F.col("month").isin(months))
        found = earlier.select(F.lit(None).cast("long").alias("request_id"), "awb")
        if before and table_exists(self.spark, f"{self.root}/orders"):
            booked = self.spark.read.parquet(f"{self.root}/orders").where(
                (F.col("batch_id") < before) & F.col("month").isin(months))
            found = found.union(booked.select("request_id", "awb"))
        return found

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Book a batch, store its orders and publish their events.  A batch that runs again gives the same orders."""
        dated = batch.select(F.date_format("requested_at", MONTH).cast("int").alias("month"))
        months = [r["month"] for r in dated.distinct().collect()]
        booked = booking.book_new_orders(batch, self.stored(months, batch_id)).withColumn(
            "month", F.date_format("created_at", MONTH).cast("int"))
        write_batch(booked, f"{self.root}/orders", batch_id, ["month"])
        orders = self.spark.read.schema(booked.schema).parquet(f"{self.root}/orders/batch_id={batch_id}")
        write_batch(event_records(booking.order_events(orders), TOPICS["order"]), f"{self.root}/events", batch_id)

    def orders(self) -> DataFrame:
        """All orders booked so far, with their requests."""
        return self.spark.read.parquet(f"{self.root}/orders").select("request_id", *booking.ORDER_TABLE_COLUMNS)


def start_booking_stream(requests: DataFrame, desk: BookingDesk, checkpoint: str, available_now: bool = True):
    writer = requests.writeStream.foreachBatch(desk.apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
