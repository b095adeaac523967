"""Keep the warehouse and the ETA model current from the event topics.

Each micro-batch is decoded once and appended to the event log (by batch id).
Only the waybills it touches are folded again, from their full history in the
log, and their fact rows replace the old ones in a new fact version; training
rows are maintained the same way and the model is refitted from moment sums.
Predictions are stored when a shipment is first loaded and kept afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.locations import LEVELS
from ..operators import eta, events, reports, warehouse
from ..sources.sinks import read_latest, write_batch, write_version


# Waybill hash buckets of the event log: more buckets prune more per batch but write more files.
FOLD_STATE_SCHEMA = (
    "awb string, start struct<instant:timestamp_ntz,rank:int,partition:int,offset:bigint>, "
    "last_order struct<instant:timestamp_ntz,rank:int,partition:int,offset:bigint>, started_at timestamp_ntz, "
    "order_events bigint, notification_count bigint, "
    "last_dispatch struct<seq:struct<instant:timestamp_ntz,rank:int,partition:int,offset:bigint>,"
    "courier_id:string,vehicle_type:string>, "
    "last_track struct<seq:struct<instant:timestamp_ntz,rank:int,partition:int,offset:bigint>,"
    "status:string,location:string>, "
    "last_delivery struct<seq:struct<instant:timestamp_ntz,rank:int,partition:int,offset:bigint>,"
    "event_at:timestamp_ntz>")
LOG_BUCKETS = "lintas.stream.logBuckets"
DEFAULT_LOG_BUCKETS = 32


class IncrementalWarehouse:
    """Warehouse tables under ``root``, updated one micro-batch at a time.

    The event log (kept for audit and replay) is partitioned by a hash bucket
    of the waybill.  The shipment fold itself is maintained as mergeable
    per-waybill state, so a batch costs its own events, the waybills it touches
    and the small pending table, not the history.
    """

    def __init__(self, spark: SparkSession, root: str, orders: DataFrame, couriers: DataFrame,
                 inbound: DataFrame, warehouses: DataFrame, keep_facts: bool = True):
        self.spark, self.root = spark, root
        self.orders, self.couriers, self.inbound, self.warehouses = orders, couriers, inbound, warehouses
        self.keep_facts = keep_facts

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def latest(self, name: str, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest written before batch ``before``: what a replayed batch starts from."""
        return read_latest(self.spark, self.path(name), before=before)

    def _write(self, name: str, frame: DataFrame, batch_id: int) -> DataFrame:
        return self.spark.read.schema(frame.schema).parquet(write_version(frame, self.path(name), batch_id))

    def log(self) -> DataFrame:
        return self.spark.read.parquet(self.path("event_log")).drop("batch_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        buckets_n = int(self.spark.conf.get(LOG_BUCKETS, str(DEFAULT_LOG_BUCKETS)))
        log_rows = events.event_log(batch).withColumn(
            "awb_bucket", F.pmod(F.xxhash64("awb"), F.lit(buckets_n)))
        write_batch(log_rows, self.path("event_log"), batch_id, partition_by=["awb_bucket"])
        written = self.spark.read.parquet(f"{self.path('event_log')}/batch_id={batch_id}").drop("awb_bucket")
        fold, touched = self._merge_state(written, batch_id)
        fold = fold.persist()
        self._update_training(fold, touched, batch_id, written)
        if self.keep_facts:
            self._update_facts(fold, touched, batch_id, written)
        fold.unpersist()

    def _merge_state(self, written: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Merge one batch into the per-waybill fold state; return fold rows of changed waybills.

        The state keeps each started waybill's start, last order event and the
        reduced later events (counts and last-of structs), all of which merge.
        Shipping and tracking events that precede their waybill's start (or
        whose waybill has not started) wait in a small pending table and are
        folded once a start precedes them, so no batch re-reads the log.
        """
        orders = self.orders
        batch_orders = (written.where(F.col("route") == "order").join(orders.select("awb"), "awb", "left_semi")
                        .groupBy("awb").agg(F.min("seq").alias("o_start"), F.max("seq").alias("o_last"),
                                            F.min(F.struct("seq", "event_at")).getField("event_at").alias("o_at"),
                                            F.count(F.lit(1)).alias("o_n")))
        marked = warehouse.marked_events(written, self.couriers)
        pending = self.latest("pending", batch_id)
        candidates = marked if pending is None else pending.unionByName(marked)
        touched = batch_orders.select("awb").unionByName(candidates.select("awb")).distinct()
        state = self.latest("fold_state", batch_id)
        old = (state.join(touched, "awb", "left_semi") if state is not None
               else self.spark.createDataFrame([], FOLD_STATE_SCHEMA))
        starts = old.join(batch_orders, "awb", "full_outer").select(
            "awb",
            F.least("start", "o_start").alias("start"),
            F.greatest("last_order", "o_last").alias("last_order"),
            F.when(F.col("start").isNull() | (F.col("o_start") < F.col("start")), F.col("o_at"))
            .otherwise(F.col("started_at")).alias("started_at"),
            (F.coalesce("order_events", F.lit(0)) + F.coalesce("o_n", F.lit(0))).alias("order_events"),
            F.col("notification_count").alias("old_count"), F.col("last_dispatch").alias("old_dispatch"),
            F.col("last_track").alias("old_track"), F.col("last_delivery").alias("old_delivery"))
        positioned = candidates.join(starts.select("awb", "start"), "awb", "left")
        folded_now = warehouse.reduce_later_events(positioned.where(F.col("seq") > F.col("start")).drop("start"))
        write_version(positioned.where(F.col("start").isNull() | (F.col("seq") < F.col("start"))).drop("start"),
                      self.path("pending"), batch_id)
        merged = starts.join(folded_now, "awb", "left").select(
            "awb", "start", "last_order", "started_at", "order_events",
            (F.coalesce("old_count", F.lit(0)) + F.coalesce("notification_count", F.lit(0)))
            .alias("notification_count"),
            F.greatest("old_dispatch", "last_dispatch").alias("last_dispatch"),
            F.greatest("old_track", "last_track").alias("last_track"),
            F.greatest("old_delivery", "last_delivery").alias("last_delivery"))
        kept = None if state is None else state.join(touched, "awb", "left_anti")
        written_state = self._write("fold_state", merged if kept is None else kept.unionByName(merged), batch_id)
        changed = written_state.join(touched, "awb", "left_semi")
        packages = self.inbound.select(F.col("resi").alias("awb"), F.col("warehouse_id").alias("inbound_hub"))
        with_hub = (orders.join(packages, "awb", "left")
                    .withColumn("order_hub", F.coalesce("inbound_hub", F.lit(warehouse.DEFAULT_HUB)))
                    .drop("inbound_hub"))
        fold = warehouse.fold_columns(changed.join(with_hub, "awb", "inner"), orders.columns)
        return fold, changed.select("awb")

    def _replace(self, name: str, fresh: DataFrame, touched: DataFrame, batch_id: int) -> DataFrame:
        previous = self.latest(name, batch_id)
        merged = fresh if previous is None else previous.join(touched, "awb", "left_anti").unionByName(fresh)
        return self._write(name, merged, batch_id)

    def _update_training(self, fold: DataFrame, touched: DataFrame, batch_id: int, written: DataFrame) -> None:
        previous = self.latest("training", batch_id)
        fresh = eta.eta_training_set(fold)
        changed = fresh.limit(1).count() > 0 or (
            previous is not None and previous.join(touched, "awb", "left_semi").limit(1).count() > 0)
        delivered = written.where((F.col("route") == "tracking")
                                  & (F.upper(F.col("status")) == "DELIVERED")).limit(1).count() > 0
        training = self._replace("training", fresh, touched, batch_id)
        if changed or delivered:
            model = eta.fit_eta_model(training)
            if model.limit(1).count() > 0:
                write_version(model, self.path("model"), batch_id)

    def model(self) -> DataFrame | None:
        return self.latest("model")

    def _update_facts(self, fold: DataFrame, touched: DataFrame, batch_id: int, written: DataFrame) -> None:
        previous = self.latest("fact_shipment", batch_id)
        model = self.model()
        if model is None:
            model = self.spark.createDataFrame([], eta.MODEL_SCHEMA)
        fresh_pred = eta.predict_eta(fold.select(*self.orders.columns), model)
        if previous is not None:
            kept = previous.select("awb", F.col("predicted_duration_hours").alias("kept"))
            fresh_pred = fresh_pred.join(kept, "awb", "left").select(
                "awb", F.coalesce("kept", "predicted_hours").alias("predicted_hours"))
        fact = warehouse.shipment_fact(fold, fresh_pred)
        fact = fact.persist()
        self._replace("fact_shipment", fact, touched, batch_id)
        self._update_totals(fact, previous, touched, batch_id, written)
        fact.unpersist()
        notes = warehouse.fact_notification(written).withColumn("month", F.floor(F.col("date_key") / 100))
        write_batch(notes, self.path("fact_notification"), batch_id, partition_by=["month"])
        self._grow("dim_warehouse", warehouse.dim_warehouse(self.warehouses, fold, written), ["warehouse_id"],
                   batch_id)
        self._grow("dim_location", warehouse.dim_location(fold), list(LEVELS), batch_id)
        self._grow("dim_notification_type", warehouse.dim_notification_type(warehouse.fact_notification(written)),
                   ["channel", "event_type"], batch_id)
        self._update_services(written, batch_id)

    def _update_totals(self, fact: DataFrame, previous: DataFrame | None, touched: DataFrame, batch_id: int,
                       written: DataFrame) -> None:
        """Correct the dashboard's totals by what the changed shipments counted before and count now."""
        changes = [reports.shipment_totals(fact), reports.notification_totals(warehouse.fact_notification(written))]
        if previous is not None:
            changes.append(reports.shipment_totals(previous.join(touched, "awb", "left_semi"), -1))
        totals = self.latest("totals", batch_id)
        self._write("totals", reports.merge_totals(changes if totals is None else [totals, *changes]), batch_id)

    def _grow(self, name: str, fresh: DataFrame, keys: list[str], batch_id: int) -> None:
        """Insert-only dimension: rows of new natural keys are added, existing rows stay."""
        old = self.latest(name, batch_id)
        merged = fresh if old is None else old.unionByName(fresh.join(old.select(*keys), keys, "left_anti"))
        write_version(merged.dropDuplicates(keys), self.path(name), batch_id)

    def _update_services(self, written: DataFrame, batch_id: int) -> None:
        """Keep each service's first and last matched order event, and the dimension they give."""
        events_now = warehouse.matched_order_event_rows(written, self.orders).select(
            "service_type", "seq", "has_insurance", "has_packing")
        old = self.latest("service_state", batch_id)
        rows = events_now if old is None else old.unionByName(events_now)
        ends = rows.groupBy("service_type").agg(F.min(F.struct("seq", "has_insurance", "has_packing")).alias("a"),
                                                F.max(F.struct("seq", "has_insurance", "has_packing")).alias("b"))
        state = ends.select("service_type", F.explode(F.array("a", "b")).alias("e")).select(
            "service_type", "e.seq", "e.has_insurance", "e.has_packing").dropDuplicates()
        stored = self._write("service_state", state, batch_id)
        write_version(warehouse.dim_service(stored), self.path("dim_service"), batch_id)

    def dashboard(self) -> DataFrame | None:
        """Dashboard record after the last batch, for a poll every few seconds: it reads the totals, not the facts."""
        totals = self.latest("totals")
        return None if totals is None else reports.dashboard_from_totals(totals)

    def batch_handler(self):
        return lambda batch, batch_id: self.apply(batch, batch_id)


def start_warehouse_stream(records: DataFrame, state: IncrementalWarehouse, checkpoint: str,
                           available_now: bool = True):
    writer = records.writeStream.foreachBatch(state.batch_handler()).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
