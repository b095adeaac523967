"""Dashboard figures and warehouse reports over the shipment and notification facts.

All reports are grouped aggregations over the fact tables; Spark plans them
as partial (map-side) plus final aggregates, so hot groups never gather raw
rows in one task.  Averages of money use the decimal sum over a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .warehouse import NO_COURIER, hub_profiles

NO_DATA_MONTH = "No Data"


def _dbl(c: Column) -> Column:
    return c.cast("double")


def _avg_or_zero(c: Column) -> Column:
    return F.coalesce(_dbl(F.avg(c)), F.lit(0.0))


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole).otherwise(F.lit(0.0))


def _year_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("year", F.year("created_at").cast("int")) \
        .withColumn("month_num", F.month("created_at").cast("int"))


def _month_name(month_num: Column) -> Column:
    return F.date_format(F.make_date(F.lit(2000), month_num, F.lit(1)), "MMMM")


# ---------------------------------------------------------------- dashboard

def kpi_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("total_delivery"),
        F.coalesce(_dbl(F.sum("tarif_total")), F.lit(0.0)).alias("total_revenue"),
        _avg_or_zero(F.col("actual_duration_hours")).alias("avg_duration_hours"))


def kpi_notifications(notifications: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return notifications.agg(
        n.alias("notification_count"),
        _pct(F.count_if(F.col("success")), n).alias("notification_success_rate"))


def _with_courier(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("courier_id") != NO_COURIER)


def kpi_drivers(fact: DataFrame) -> DataFrame:
    return _with_courier(fact).agg(
        _avg_or_zero(F.col("driver_earnings")).alias("avg_driver_earnings"),
        _avg_or_zero(F.col("driver_rating")).alias("avg_driver_rating"))


def kpi_active_drivers(fact: DataFrame) -> DataFrame:
    return _with_courier(fact).agg(F.count_distinct("courier_id").alias("active_drivers"))


def shipment_kpis(fact: DataFrame) -> DataFrame:
    """Totals, driver averages and active drivers in one pass over the fact."""
    courier = F.col("courier_id") != NO_COURIER
    return fact.agg(
        F.count(F.lit(1)).alias("total_delivery"),
        F.coalesce(_dbl(F.sum("tarif_total")), F.lit(0.0)).alias("total_revenue"),
        _avg_or_zero(F.col("actual_duration_hours")).alias("avg_duration_hours"),
        _avg_or_zero(F.when(courier, F.col("driver_earnings"))).alias("avg_driver_earnings"),
        _avg_or_zero(F.when(courier, F.col("driver_rating"))).alias("avg_driver_rating"),
        F.count_distinct(F.when(courier, F.col("courier_id"))).alias("active_drivers"))


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Shipments per month name, years merged; one ``No Data`` row when there are none."""
    month = F.month("created_at").cast("int")
    counts = fact.groupBy(month.alias("month_num")).agg(F.count(F.lit(1)).alias("shipments"))
    months = counts.select("month_num", _month_name(F.col("month_num")).alias("month_name"), "shipments")
    empty = (fact.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)
             .select(F.lit(0).alias("month_num"), F.lit(NO_DATA_MONTH).alias("month_name"),
                     F.lit(0).cast("bigint").alias("shipments")))
    return months.unionByName(empty)


def service_distribution(fact: DataFrame) -> DataFrame:
    return fact.groupBy("service_type").agg(F.count(F.lit(1)).alias("shipments"))


def warehouse_distribution(fact: DataFrame) -> DataFrame:
    return fact.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("shipments"))


def channel_rates(notifications: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    success = _pct(F.count_if(F.col("success")), n)
    return notifications.groupBy("channel").agg(success.alias("success_pct")) \
        .withColumn("failure_pct", F.lit(100.0) - F.col("success_pct"))


def _aligned(df: DataFrame, order_col: str, names: list[tuple[str, str]]) -> DataFrame:
    """One row holding parallel, equally ordered arrays of a small grouped result."""
    fields = [order_col] + [c for c, _ in names if c != order_col]
    rows = F.sort_array(F.collect_list(F.struct(*fields)))
    agg = df.agg(rows.alias("rows"))
    return agg.select(*[F.transform("rows", _field_getter(c)).alias(alias) for c, alias in names])


def _field_getter(name: str):
    def get(row: Column) -> Column:
        return row.getField(name)
    return get


def side_by_side(parts: list[DataFrame]) -> DataFrame:
    """One row holding the columns of several one-row frames (a union and one reduction, no join)."""
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = [c for part in parts for c in part.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def dashboard_snapshot(fact: DataFrame, notifications: DataFrame) -> DataFrame:
    """Eight totals and nine aligned lists as one row, all from the same fact lineage.

    Each part is a one-row frame, and the lists are bounded by the number of
    months, services, hubs and channels.
    """
    parts = [
        shipment_kpis(fact), kpi_notifications(notifications),
        _aligned(monthly_volume(fact), "month_num", [("month_name", "months"), ("shipments", "month_counts")]),
        _aligned(service_distribution(fact), "service_type",
                 [("service_type", "services"), ("shipments", "service_counts")]),
        _aligned(warehouse_distribution(fact), "warehouse_id",
                 [("warehouse_id", "warehouses"), ("shipments", "warehouse_counts")]),
        _aligned(channel_rates(notifications), "channel",
                 [("channel", "channels"), ("success_pct", "channel_success"),
                  ("failure_pct", "channel_failure")]),
    ]
    out = side_by_side(parts)
    return out.select(*DASHBOARD_COLUMNS)


DASHBOARD_COLUMNS = [
    "total_delivery", "total_revenue", "avg_duration_hours", "notification_count", "notification_success_rate",
    "avg_driver_earnings", "avg_driver_rating", "active_drivers", "months", "month_counts", "services",
    "service_counts", "warehouses", "warehouse_counts", "channels", "channel_success", "channel_failure",
]


# ---------------------------------------------------------------- dashboard kept by differences

# Sums behind the dashboard's averages: name, column of the fact, and whether only shipments with a courier count.
SUMMED = (("revenue", "tarif_total", False), ("hours", "actual_duration_hours", False),
          ("earnings", "driver_earnings", True), ("rating", "driver_rating", True))


def shipment_totals(fact: DataFrame, sign: int = 1) -> DataFrame:
    """What shipments add to the dashboard (``sign`` 1) or take away from it (-1).

    One row per kind (``month``, ``service``, ``warehouse``, ``courier``) and key with its number of shipments; services
    also carry the sums, as exact decimals, and the number of values in each.
    """
    courier, service = F.col("courier_id") != NO_COURIER, F.col("kind") == "service"
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key")) for kind, key in (
        ("month", F.month("created_at")), ("service", F.col("service_type")), ("warehouse", F.col("warehouse_id")),
        ("courier", F.when(courier, F.col("courier_id"))))])
    rows = fact.select("*", F.inline(keys)).where((F.col("kind") != "courier") | F.col("key").isNotNull())
    sums = []
    for name, column, with_courier in SUMMED:
        value = F.when(service & courier if with_courier else service, F.col(column).cast("decimal(28, 9)"))
        sums += [(F.coalesce(F.sum(value), F.lit(0)) * sign).cast("decimal(38, 9)").alias(name),
                 (F.count(value) * sign).alias(f"{name}_values")]
    return rows.groupBy("kind", "key").agg((F.count(F.lit(1)) * sign).alias("shipments"), *sums)


def notification_totals(notifications: DataFrame) -> DataFrame:
    """The same for notifications: per ``channel`` the number sent, and of those the successful ones."""
    return notifications.groupBy(F.lit("channel").alias("kind"), F.col("channel").alias("key")).agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if("success").alias("revenue_values"))


def merge_totals(parts: list[DataFrame]) -> DataFrame:
    """Totals after adding up several; keys that nothing is left of go."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    measures = [c for c in parts[0].columns if c not in ("kind", "key")]
    return every.groupBy("kind", "key").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(parts[0].schema[c].dataType).alias(c) for c in measures]).where("shipments <> 0")


def dashboard_from_totals(totals: DataFrame) -> DataFrame:
    """The row of :func:`dashboard_snapshot`, from totals alone."""
    def of(kind: str) -> DataFrame:
        return totals.where(F.col("kind") == kind)

    def average(name: str) -> Column:
        count = F.sum(f"{name}_values")
        return F.coalesce(F.when(count > 0, _dbl(F.sum(name)) / count), F.lit(0.0))

    def lists(kind: str, order: Column, names: str, counts: str) -> DataFrame:
        return _aligned(of(kind).select(order.alias("key"), "shipments"), "key", [("key", names), ("shipments", counts)])

    months = of("month").select(F.col("key").cast("int").alias("month_num"), "shipments").select(
        "month_num", _month_name(F.col("month_num")).alias("month_name"), "shipments")
    if months.isEmpty():
        months = totals.sparkSession.createDataFrame([(0, NO_DATA_MONTH, 0)], months.schema)
    rates = of("channel").withColumn("success_pct", _pct(F.col("revenue_values"), F.col("shipments")))
    channels = rates.select("key", "success_pct", (F.lit(100.0) - F.col("success_pct")).alias("failure_pct"))
    sent = F.coalesce(F.sum("shipments"), F.lit(0))
    parts = [
        of("service").agg(F.coalesce(F.sum("shipments"), F.lit(0)).alias("total_delivery"),
                          F.coalesce(_dbl(F.sum("revenue")), F.lit(0.0)).alias("total_revenue"),
                          average("hours").alias("avg_duration_hours"), average("earnings").alias("avg_driver_earnings"),
                          average("rating").alias("avg_driver_rating")),
        of("courier").agg(F.count(F.lit(1)).alias("active_drivers")),
        of("channel").agg(sent.alias("notification_count"), _pct(F.coalesce(F.sum("revenue_values"), F.lit(0)), sent).alias(
            "notification_success_rate")),
        _aligned(months, "month_num", [("month_name", "months"), ("shipments", "month_counts")]),
        lists("service", F.col("key"), "services", "service_counts"),
        lists("warehouse", F.col("key"), "warehouses", "warehouse_counts"),
        _aligned(channels, "key", [("key", "channels"), ("success_pct", "channel_success"), ("failure_pct", "channel_failure")])]
    return side_by_side(parts).select(*DASHBOARD_COLUMNS)


def snapshot_json(snapshot: DataFrame) -> DataFrame:
    """The dashboard record as one JSON document, as the metrics endpoint serves it."""
    return snapshot.select(F.to_json(F.struct(*snapshot.columns)).alias("json"))


# ---------------------------------------------------------------- reports

def report_volume_revenue(fact: DataFrame) -> DataFrame:
    total = F.sum("tarif_total")
    return (_year_month(fact).groupBy("year", "month_num", "service_type")
            .agg(F.count(F.lit(1)).alias("shipments"), _dbl(total).alias("total_tariff"))
            .withColumn("avg_tariff", F.col("total_tariff") / F.col("shipments")))


def report_driver_performance(fact: DataFrame) -> DataFrame:
    return (_year_month(_with_courier(fact))
            .groupBy("year", "month_num", F.col("origin_province"))
            .agg(_dbl(F.avg("driver_earnings")).alias("avg_earnings"),
                 _dbl(F.avg("driver_rating")).alias("avg_rating"),
                 F.count_distinct("courier_id").alias("drivers")))


def report_hub_congestion(fact: DataFrame, warehouses: DataFrame) -> DataFrame:
    named = hub_profiles(fact.select("warehouse_id", "order_status"), warehouses)
    return named.groupBy("warehouse_name", "order_status").agg(F.count(F.lit(1)).alias("shipments"))


def report_geographic_flows(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("origin_province", "destination_city_kabupaten")
            .agg(F.count(F.lit(1)).alias("shipments"), _dbl(F.sum("tarif_total")).alias("revenue")))


def report_notification_success(notifications: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    ok = F.count_if(F.col("success"))
    return (notifications.groupBy("channel", "event_type")
            .agg(total.alias("total"), _pct(ok, total).alias("success_pct"),
                 ok.alias("success_count"), F.count_if(~F.col("success")).alias("failure_count")))


def report_eta_accuracy(fact: DataFrame) -> DataFrame:
    """MAE of (actual - predicted) and mean actual hours per year, month and service."""
    delivered = _year_month(fact).where(F.col("actual_duration_hours").isNotNull())
    error = F.col("actual_duration_hours") - F.col("predicted_duration_hours")
    return (delivered.groupBy("year", "month_num", "service_type")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.avg(F.abs(error)).alias("mae_hours"),
                 F.avg("actual_duration_hours").alias("avg_duration_hours")))


def report_hub_throughput(fact: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Hub rows, region subtotals and a grand total of shipments and average weight."""
    named = hub_profiles(fact.select("warehouse_id", "package_weight"), warehouses)
    level = F.grouping_id("region", "warehouse_name")
    rolled = (named.rollup("region", "warehouse_name")
              .agg(level.alias("g"), F.count(F.lit(1)).alias("shipments"),
                   _dbl(F.avg("package_weight")).alias("avg_weight")))
    return rolled.select(
        F.when(F.col("g") == 0, F.lit("hub")).when(F.col("g") == 1, F.lit("region"))
        .otherwise(F.lit("total")).alias("level"),
        "region", "warehouse_name", "shipments", "avg_weight")


def report_scorecard(fact: DataFrame, notifications: DataFrame) -> DataFrame:
    shipments = fact.agg(
        F.coalesce(_dbl(F.sum("tarif_total")), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("parcels"),
        _avg_or_zero(F.col("distance_km")).alias("avg_distance_km"))
    n = F.count(F.lit(1))
    notes = notifications.agg(_pct(F.count_if(F.col("success")), n).alias("notification_success_pct"))
    return side_by_side([shipments, notes])


def report_revenue_trend(fact: DataFrame) -> DataFrame:
    """Monthly revenue with the change from the previous calendar month (not the previous row)."""
    monthly = (_year_month(fact).groupBy("year", "month_num")
               .agg(_dbl(F.sum("tarif_total")).alias("revenue"))
               .withColumn("m_index", F.col("year") * 12 + F.col("month_num") - 1))
    prior = monthly.select((F.col("m_index") + 1).alias("m_index"), F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prior, "m_index", "left")
    change = F.col("revenue") - F.col("prev_revenue")
    return joined.select(
        "year", "month_num", "revenue", "prev_revenue", change.alias("change"),
        F.when(F.col("prev_revenue") != 0, F.lit(100.0) * change / F.col("prev_revenue")).alias("change_pct"))


def report_destination_volume(fact: DataFrame) -> DataFrame:
    return fact.groupBy("destination_province").agg(F.count(F.lit(1)).alias("shipments"))


# Documented aggregate of each shipment measure.
MEASURE_AGGREGATES = {
    "tarif_total": ("sum", "avg"), "distance_km": ("sum", "avg"), "package_weight": ("avg",),
    "volumetric_weight": ("avg",), "predicted_duration_hours": ("avg",),
    "actual_duration_hours": ("avg",), "eta_prediction_error": ("avg",),
    "driver_earnings": ("sum", "avg"), "driver_rating": ("avg",), "notification_count": ("sum",),
}


def report_measures(fact: DataFrame, by: list[str]) -> DataFrame:
    """Every fact measure with its documented aggregate, grouped by ``by``.

    Adds the shipment count, distinct active couriers and mean absolute ETA error.
    """
    aggs = [F.count(F.lit(1)).alias("shipments"),
            F.count_distinct(F.when(F.col("courier_id") != NO_COURIER, F.col("courier_id")))
            .alias("active_drivers"),
            F.avg(F.abs("eta_prediction_error")).alias("mae_hours")]
    for measure, functions in MEASURE_AGGREGATES.items():
        for fn in functions:
            agg = F.sum(measure) if fn == "sum" else F.avg(measure)
            aggs.append(_dbl(agg).alias(f"{fn}_{measure}"))
    return fact.groupBy(*by).agg(*aggs)


def shipment_sla_breaches(deliveries: DataFrame, promises: DataFrame) -> DataFrame:
    """Delivered shipments against their promised time, in fractional hours late."""
    joined = deliveries.join(promises.where(F.col("promised_at").isNotNull()), "awb", "inner")
    late = F.timestamp_diff("MICROSECOND", F.col("promised_at"), F.col("delivered_at")) / F.lit(3.6e9)
    return joined.select("awb", "promised_at", "delivered_at", late.alias("hours_late"),
                         (late > 0).alias("late"))


def courier_workload(log: DataFrame, couriers: DataFrame, fold: DataFrame) -> DataFrame:
    """Per courier and day: dispatch events naming the courier, and deliveries of the shipments it holds.

    Dispatches are shipping events with a known courier on their day (wall clock);
    deliveries are started shipments whose current courier is that courier, on
    the day of their delivery.  Both sides are reduced per (courier, day) first.
    """
    known = couriers.select(F.col("id").alias("courier_id")).distinct()
    dispatches = (log.where((F.col("route") == "shipping") & F.col("courier_id").isNotNull())
                  .join(known, "courier_id", "left_semi")
                  .groupBy("courier_id", F.to_date("event_at").alias("day"))
                  .agg(F.count(F.lit(1)).alias("dispatches")))
    deliveries = (fold.where((F.col("courier_id") != NO_COURIER) & F.col("delivered_at").isNotNull())
                  .groupBy("courier_id", F.to_date("delivered_at").alias("day"))
                  .agg(F.count(F.lit(1)).alias("deliveries")))
    return (dispatches.join(deliveries, ["courier_id", "day"], "full_outer")
            .select("courier_id", "day", F.coalesce("dispatches", F.lit(0)).alias("dispatches"),
                    F.coalesce("deliveries", F.lit(0)).alias("deliveries")))
