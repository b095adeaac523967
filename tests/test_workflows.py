"""Jobs with side effects write their tables and publish their events."""

import json

from lintas.plans import workflows


def test_booking_dispatch_inbound_and_notifications(spark, sf001, tmp_path):
    root = str(tmp_path)
    stored = workflows.book_and_announce(spark, sf001, f"{root}/orders", topic_folder=f"{root}/topics")
    published = spark.read.parquet(f"{root}/topics").where("topic = 'logistics.events.order'")
    assert published.count() == stored.count() > 0
    first = published.first()
    assert json.loads(first.value)["awb"] == first.key

    rows = workflows.dispatch_and_announce(spark, sf001, f"{root}/ops", 1, topic_folder=f"{root}/topics")
    assigned = rows.where("outcome = 'assigned'").count()
    assert spark.read.parquet(f"{root}/topics").where("topic = 'logistics.events.shipping'").count() == assigned
    again = workflows.dispatch_and_announce(spark, sf001, f"{root}/ops", 2)
    # every courier assigned in the first run is now ON_DUTY, so none is assigned twice
    first_ids = {r.courier_id for r in rows.where("outcome = 'assigned'").collect()}
    second_ids = {r.courier_id for r in again.where("outcome = 'assigned'").collect()}
    assert not first_ids & second_ids

    packages = workflows.inbound_and_announce(spark, sf001, f"{root}/hub", 1, topic_folder=f"{root}/topics")
    assert packages.where("status = 'AT_HUB'").count() > 0

    log = workflows.log_notifications(spark, sf001, f"{root}/notes")
    assert log.count() > 0
    assert spark.read.parquet(f"{root}/notes/outbox").select("channel").distinct().count() == 2
    assert spark.read.parquet(f"{root}/notes/rejected_counts").count() > 0


def test_published_events_are_accepted_and_orders_announced_once(spark, sf001, tmp_path):
    from lintas.operators import events, notifications

    root = str(tmp_path)
    for _ in range(2):
        stored = workflows.book_and_announce(spark, sf001, f"{root}/orders", topic_folder=f"{root}/topics",
                                             messages_path=f"{root}/messages")
    assert spark.read.parquet(f"{root}/messages").count() == stored.where("sender_email <> ''").count() > 0
    rows = workflows.dispatch_and_announce(spark, sf001, f"{root}/ops", 1, topic_folder=f"{root}/topics")
    workflows.inbound_and_announce(spark, sf001, f"{root}/hub", 1, topic_folder=f"{root}/topics")
    records = spark.read.parquet(f"{root}/topics").selectExpr(
        "topic", "0 partition", "monotonically_increasing_id() offset", "key", "value",
        "timestamp_ntz'2026-01-01' timestamp").cache()
    assert records.where("topic like '%order'").count() == stored.count()
    reasons = {r.reject_reason for r in notifications.validate_notification_events(records).select("reject_reason").distinct().collect()}
    assert "malformed" not in reasons
    log = events.event_log(records)
    assigned = {(r.order_id, r.courier_id) for r in rows.where("outcome = 'assigned'").collect()}
    assert {(r.awb, r.courier_id) for r in log.where("route = 'shipping'").collect()} == assigned
    assert log.where("route = 'tracking'").select("location").distinct().count() > 1


def test_tables_keep_what_earlier_runs_stored(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from lintas.sources.sinks import write_version

    root = str(tmp_path)
    first = workflows.refresh_shipments(spark, sf001, root, 1)
    # Made-up state: one shipment has a courier and an outdated price, one is not loaded yet.
    known, missing = (r.awb for r in first.orderBy("awb").take(2))
    changed = first.where(F.col("awb") != missing).withColumn(
        "courier_id", F.when(F.col("awb") == known, "C-1").otherwise(F.col("courier_id"))).withColumn(
        "tarif_total", F.when(F.col("awb") == known, F.lit(-1)).otherwise(F.col("tarif_total")).cast("decimal(18,4)"))
    write_version(changed, f"{root}/shipments", 2)
    price = first.where(F.col("awb") == known).first().tarif_total
    again = workflows.refresh_shipments(spark, sf001, root, 3)
    row = again.where(F.col("awb") == known).first()
    assert (row.courier_id, row.tarif_total) == ("C-1", price)
    assert again.count() == first.count() and again.where(F.col("awb") == missing).count() == 1

    couriers = [sorted(map(tuple, workflows.update_couriers(spark, sf001, root, v).collect()), key=str) for v in (1, 2)]
    assert couriers[0] and {r[0] for r in couriers[0]} == {r[0] for r in couriers[1]}

    total = spark.read.parquet(f"{sf001}/tracking_logs.parquet").count()
    for batch in (1, 1, 2):
        scans = workflows.record_scans(spark, sf001, root, batch)
    rejected = spark.read.parquet(f"{root}/rejected_scans").agg(F.sum("scans")).first()[0]
    assert scans.count() + rejected == 2 * total

    sizes = [[t.count() for t in workflows.store_manifests(spark, sf001, root, batch)] for batch in (1, 1, 2)]
    assert sizes[0] == sizes[1] == sizes[2] and all(sizes[0])

    models = [workflows.save_eta_model(spark, sf001, root, v).first() for v in (1, 2)]
    assert models[0].n_rows == models[1].n_rows >= 3


def test_dead_letters_are_retried_and_given_up(spark, sf001, tmp_path):
    runs = [{(r.state, r.attempts): r["count"] for r in workflows.store_dead_letters(spark, sf001, str(tmp_path), v)
             .groupBy("state", "attempts").count().collect()} for v in range(1, 7)]
    total = sum(runs[0].values())
    assert total and runs[0] == {("retry", 1): total} and runs[1] == {("retry", 2): total}
    assert runs[4] == runs[5] == {("abandoned", 5): total}


def test_courier_history_and_exhausted_events_are_stored_once(spark, sf001, tmp_path):
    from lintas.plans import operations_jobs

    root = str(tmp_path)
    first, second = (workflows.update_courier_history(spark, sf001, root, v) for v in (1, 2))
    whole = set(map(tuple, operations_jobs.courier_history(spark, sf001).collect()))
    assert set(map(tuple, first.collect())) == set(map(tuple, second.collect())) == whole

    letters = [workflows.store_exhausted_events(spark, sf001, root, v).count() for v in (1, 2)]
    assert letters[0] == letters[1] > 0
    replayed = workflows.store_dead_letters(spark, sf001, root, 3)
    assert replayed.where("reason = 'retries_exhausted' AND state = 'retry'").count() == 0
