"""Delivery-time estimates as customers would have got them from a model refitted after every delivery.

A replay of the whole event log without replaying it: each event says what its shipment adds to or takes from the
training set, running sums of these differences give the moment sums after any event, and each order is scored by
the model of the last delivery before it.  Running values are taken inside hours and carried from hour to hour in
a table with one row per hour, so neither a busy waybill nor the whole log passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import hours_between
from ..session import checkpoint_root
from . import eta, warehouse
from .ordering import hour_number
from .skew import salted_join


def _carried(rows: DataFrame, keys: list[str], last: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``last`` (a struct that starts with ``seq``) of earlier hours of the same keys."""
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()  # read twice below
    hours = rows.groupBy(*keys, "hour").agg(F.max(last).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(hours.select(*keys, "hour", F.max("_last").over(earlier).alias(name)), [*keys, "hour"])


def training_changes(log: DataFrame, fold: DataFrame, couriers: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Events that set a shipment's status, from its start on, with the delivery time it trains the model with.

    ``hours`` is that time after the event and ``hours_before`` the one until then, null while the shipment is not
    in the training set.  Copies of a record count once.  ``refit`` marks deliveries and ``is_start`` the order event that started the shipment.
    """
    shipments = fold.select("awb", "start", "created_at", F.col("status").alias("stored_status"),
                            F.struct(*eta.training_features()).alias("x"))
    events = warehouse.marked_events(log, couriers, ("order", "shipping", "tracking")).where(
        "route <> 'shipping' OR known_courier").select("awb", "route", "seq", "event_at", "status").dropDuplicates(["awb", "seq"])
    rows = salted_join(events, shipments, "awb", hot, [F.col("seq.partition"), F.col("seq.offset")]).where(
        F.col("seq") >= F.col("start"))
    status = (F.when(F.col("route") == "order", F.col("stored_status"))
              .when(F.col("route") == "tracking", F.col("status")))
    refit = (F.col("route") == "tracking") & (F.upper("status") == "DELIVERED")
    rows = rows.select("awb", "seq", "event_at", "created_at", "x", hour_number(F.col("seq.instant")).alias("hour"),
                       F.coalesce(status == "DELIVERED", F.lit(False)).alias("trains"),
                       F.coalesce(refit, F.lit(False)).alias("refit"), (F.col("seq") == F.col("start")).alias("is_start"))
    upto = Window.partitionBy("awb", "hour").orderBy("seq")
    delivery = F.when(F.col("refit"), F.struct("seq", "event_at"))
    rows = _carried(rows, ["awb"], delivery, "earlier").withColumn(
        "delivery", F.greatest("earlier", F.max(delivery).over(upto.rowsBetween(Window.unboundedPreceding, 0))))
    rows = rows.withColumn("hours", F.when(F.col("trains"), hours_between(F.col("delivery.event_at"), F.col("created_at"))))
    rows = _carried(rows, ["awb"], F.struct("seq", "hours"), "previous")
    first = F.row_number().over(upto) == 1
    return rows.select("awb", "seq", "hour", "x", "refit", "is_start", "hours", F.when(first, F.col("previous.hours"))
                       .otherwise(F.lag("hours").over(upto)).alias("hours_before"))


def _differences() -> list[Column]:
    """What an event changes in each of the model's moment sums."""
    x = [F.col(f"x.{name}").cast("double") for name in eta.FEATURES]
    n = F.col("hours").isNotNull().cast("int") - F.col("hours_before").isNotNull().cast("int")
    y = F.coalesce("hours", F.lit(0.0)) - F.coalesce("hours_before", F.lit(0.0))
    sums = {"n": n.cast("bigint"), "sy": y}
    sums |= {f"sx{i}": n * x[i] for i in range(4)} | {f"sxy{i}": y * x[i] for i in range(4)}
    sums |= {f"sxx{i}{j}": n * x[i] * x[j] for i in range(4) for j in range(i, 4)}
    return [sums[name].alias(name) for name in eta.SUM_COLUMNS]


def models_at_start(changes: DataFrame) -> DataFrame:
    """(awb, moment sums) of the model in force when each shipment started; none before the first model."""
    kept = changes.where("refit OR is_start OR NOT hours <=> hours_before").select(
        "awb", "seq", "hour", "refit", "is_start", *_differences())
    hourly = kept.groupBy("hour").agg(*[F.sum(c).alias(c) for c in eta.SUM_COLUMNS])
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hourly.select("hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                     for c in eta.SUM_COLUMNS])
    upto = Window.partitionBy("hour").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    running = kept.join(before, "hour").select("awb", "seq", "hour", "refit", "is_start", *[
        (F.col(f"{c}_before") + F.coalesce(F.sum(c).over(upto), F.lit(0))).alias(c) for c in eta.SUM_COLUMNS])
    model = F.when(F.col("refit") & (F.col("n") >= eta.MIN_TRAINING_ROWS), F.struct("seq", *eta.SUM_COLUMNS))
    dated = _carried(running.withColumn("model", model), [], F.col("model"), "earlier").withColumn(
        "model", F.coalesce(F.last("model", ignorenulls=True).over(upto), F.col("earlier")))
    return dated.where("is_start AND model IS NOT NULL").dropDuplicates(["awb"]).select(
        "awb", *[F.col(f"model.{c}").alias(c) for c in eta.SUM_COLUMNS])


def eta_per_delivery(log: DataFrame, fold: DataFrame, couriers: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Every started shipment with the estimate its customer would have been told, and the actual hours.

    ``hot`` (column ``awb``) names waybills whose events are spread over several tasks.
    """
    sums = models_at_start(training_changes(log, fold, couriers, hot))
    models = eta.fit_from_sums(sums, ["awb"], "awb string").withColumnRenamed("n_rows", "training_rows")
    scored = eta.score_with_own_model(fold.join(models, "awb", "left"), eta.TARGET)
    return scored.select("awb", "predicted_hours", "source", "training_rows", F.col(eta.TARGET).alias("actual_hours"))
