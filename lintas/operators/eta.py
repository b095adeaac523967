"""Delivery-time estimates: heuristic, linear model, and its walk-forward backtest.

The model is ordinary least squares with an intercept over four features
(distance, weight, volumetric weight, express flag).  Training never moves
rows: Spark reduces the training set to its moment sums (count, sums, cross
products), and a 4x4 minimum-norm solve turns one row of sums into one row of
coefficients.  The walk-forward form keeps daily sums, runs a cumulative
window over days (one row per calendar day, whatever the data volume) and
solves once per day, so each order is scored by a model that saw only
deliveries completed before its order day.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rating import volumetric_weight
from ..functions.timefmt import round_half_up

FEATURES = ["distance_km", "package_weight", "volumetric_weight", "is_express"]
TARGET = "actual_duration_hours"
MIN_TRAINING_ROWS = 3
# Heuristic: km per hour divisor, hours factor for express / other services, hours per kg,
# and the floor; model predictions are floored at MIN_MODEL_HOURS.
HEURISTIC_KM = 50.0
HEURISTIC_EXPRESS_FACTOR, HEURISTIC_OTHER_FACTOR = 2.0, 5.0
HEURISTIC_HOURS_PER_KG = 0.5
MIN_HEURISTIC_HOURS = 1.0
MIN_MODEL_HOURS = 0.5
MODEL_COLUMNS = ["intercept", "w_distance", "w_weight", "w_volumetric", "w_express", "n_rows"]
MODEL_SCHEMA = ("intercept double, w_distance double, w_weight double, w_volumetric double, "
                "w_express double, n_rows bigint")
_PAIRS = [(i, j) for i in range(4) for j in range(i, 4)]

# The per-batch solver runs in Python workers; ship this module's code with the
# task so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_express(service: Column) -> Column:
    return F.when(service == "EXPRESS", F.lit(1)).otherwise(F.lit(0))


def heuristic_hours(distance: Column, weight: Column, service: Column) -> Column:
    factor = F.when(service == "EXPRESS", F.lit(HEURISTIC_EXPRESS_FACTOR)).otherwise(
        F.lit(HEURISTIC_OTHER_FACTOR))
    h = distance / F.lit(HEURISTIC_KM) * factor + F.lit(HEURISTIC_HOURS_PER_KG) * weight
    return round_half_up(F.greatest(F.lit(MIN_HEURISTIC_HOURS), h), 2)


def eta_heuristic(orders: DataFrame) -> DataFrame:
    return orders.select("awb", heuristic_hours(F.col("distance"), F.col("package_weight"),
                                                F.col("service_type")).alias("heuristic_hours"))


def _as_fact_measure(c: Column) -> Column:
    """Measures enter the model as the fact stores them: decimal(18,4), read back as double."""
    return c.cast("decimal(18,4)").cast("double")


def training_features() -> list[Column]:
    """The model's features, from the columns of an order."""
    return [_as_fact_measure(F.col("distance")).alias("distance_km"),
            _as_fact_measure(F.col("package_weight")).alias("package_weight"),
            _as_fact_measure(volumetric_weight(F.col("package_length"), F.col("package_width"),
                                               F.col("package_height"))).alias("volumetric_weight"),
            is_express(F.col("service_type")).alias("is_express")]


def eta_training_set(fold: DataFrame) -> DataFrame:
    """Delivered shipments (status exactly DELIVERED) with a delivery time."""
    return fold.where((F.col("order_status") == "DELIVERED") & F.col(TARGET).isNotNull()).select(
        "awb", *training_features(), F.col(TARGET), "delivered_at")


def moment_sums(training: DataFrame, *group_cols: str) -> DataFrame:
    """Count, sums and cross-product sums of features and target (per group if given)."""
    x = [F.col(f).cast("double") for f in FEATURES]
    y = F.col(TARGET)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(4)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(4)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}{j}") for i, j in _PAIRS]
    grouped = training.groupBy(*group_cols) if group_cols else training.groupBy()
    return grouped.agg(*aggs)


SUM_COLUMNS = (["n", "sy"] + [f"sx{i}" for i in range(4)] + [f"sxy{i}" for i in range(4)]
               + [f"sxx{i}{j}" for i, j in _PAIRS])


def solve_from_sums(row: pd.Series) -> tuple[float, ...] | None:
    """Minimum-norm least squares with intercept from moment sums; None under 3 rows."""
    n = float(row["n"])
    if not np.isfinite(n) or n < MIN_TRAINING_ROWS:
        return None
    sx = np.array([row[f"sx{i}"] for i in range(4)], dtype=float)
    mean_x, mean_y = sx / n, float(row["sy"]) / n
    cov = np.zeros((4, 4))
    for i, j in _PAIRS:
        cov[i, j] = cov[j, i] = float(row[f"sxx{i}{j}"]) / n - mean_x[i] * mean_x[j]
    cxy = np.array([float(row[f"sxy{i}"]) / n - mean_x[i] * mean_y for i in range(4)])
    w = np.linalg.pinv(cov, rcond=1e-12, hermitian=True) @ cxy
    b = mean_y - float(w @ mean_x)
    return (b, *[float(v) for v in w], int(n))


def _solve_batches(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for _, row in pdf.iterrows():
            coef = solve_from_sums(row)
            if coef is not None:
                out.append([row[k] for k in keys] + list(coef))
        yield pd.DataFrame(out, columns=keys + MODEL_COLUMNS)


def fit_from_sums(sums: DataFrame, keys: list[str] | None = None, key_schema: str = "") -> DataFrame:
    """Coefficient rows from rows of moment sums; rows with under 3 training rows give none."""
    keys = keys or []
    schema = (key_schema + ", " if key_schema else "") + MODEL_SCHEMA
    return sums.select(*keys, *SUM_COLUMNS).mapInPandas(
        lambda it: _solve_batches(it, keys), schema)


def fit_eta_model(training: DataFrame) -> DataFrame:
    """One coefficient row fitted on all training rows, or no row with under 3."""
    return fit_from_sums(moment_sums(training))


def model_prediction(model_row: str, distance: Column, weight: Column, volumetric: Column,
                     express: Column) -> Column:
    def m(name: str) -> Column:
        return F.col(f"{model_row}.{name}")

    raw = (m("intercept") + m("w_distance") * distance + m("w_weight") * weight
           + m("w_volumetric") * volumetric + m("w_express") * express)
    return round_half_up(F.greatest(F.lit(MIN_MODEL_HOURS), raw), 2)


def predict_eta(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Predicted hours per order from the model (a table of at most one row), else the heuristic."""
    coef = F.broadcast(model.select(F.struct(*MODEL_COLUMNS).alias("model"), F.lit(1).alias("_m")))
    scored = orders.withColumn("_m", F.lit(1)).join(coef, "_m", "left")
    vol = volumetric_weight(F.col("package_length"), F.col("package_width"), F.col("package_height"))
    has_model = F.col("model").isNotNull()
    return scored.select(
        "awb",
        F.when(has_model, model_prediction("model", F.col("distance"), F.col("package_weight"), vol,
                                           is_express(F.col("service_type"))))
        .otherwise(heuristic_hours(F.col("distance"), F.col("package_weight"), F.col("service_type")))
        .alias("predicted_hours"),
        F.when(has_model, F.lit("model")).otherwise(F.lit("heuristic")).alias("source"))


def daily_models(training: DataFrame, order_days: DataFrame) -> DataFrame:
    """Per order day d: training_rows and the model fitted on deliveries of days before d.

    Delivery days (with their moment sums) and order days (with zero sums) are
    stacked into one day-level table, and one running window sums everything
    strictly before each day; that table has a few thousand rows at most,
    whatever the data volume.  Days with fewer than 3 earlier deliveries have
    null coefficients.
    """
    daily = moment_sums(training.withColumn("day", F.to_date("delivered_at")), "day") \
        .withColumn("is_order_day", F.lit(False))
    zero = {c: F.lit(0).cast("bigint" if c == "n" else "double") for c in SUM_COLUMNS}
    days = order_days.select("day").distinct().select(
        "day", *[zero[c].alias(c) for c in SUM_COLUMNS], F.lit(True).alias("is_order_day"))
    stacked = daily.unionByName(days).withColumn("day_no", F.unix_date("day"))
    before = Window.orderBy("day_no").rangeBetween(Window.unboundedPreceding, -1)
    cumulative = (stacked.select("day", "is_order_day",
                                 *[F.coalesce(F.sum(c).over(before), zero[c]).alias(c) for c in SUM_COLUMNS])
                  .where("is_order_day").drop("is_order_day"))
    models = fit_from_sums(cumulative, ["day"], "day date").drop("n_rows")
    return cumulative.select("day", F.col("n").alias("training_rows")).join(models, "day", "left")


def eta_walk_forward(fold: DataFrame, training: DataFrame) -> DataFrame:
    """Score each started waybill with the model of its order day (or the heuristic)."""
    waybills = fold.select("awb", F.to_date("started_at").alias("day"), "distance", "package_weight",
                           "package_length", "package_width", "package_height", "service_type")
    models = daily_models(training, waybills)
    return score_with_own_model(waybills.join(models, "day", "left"))


def score_with_own_model(waybills: DataFrame, *more: str) -> DataFrame:
    """Predicted hours of orders that each carry the coefficients of their model, null for the heuristic.

    ``training_rows`` is the number of rows behind the model; ``more`` names further columns to keep.
    """
    vol = volumetric_weight(F.col("package_length"), F.col("package_width"), F.col("package_height"))
    has_model = F.col("intercept").isNotNull()
    coef = F.struct(*[F.col(c) for c in MODEL_COLUMNS if c != "n_rows"])
    scored = waybills.withColumn("coef", coef)
    return scored.select(
        "awb", F.coalesce("training_rows", F.lit(0)).cast("bigint").alias("training_rows"),
        F.when(has_model, model_prediction("coef", F.col("distance"), F.col("package_weight"), vol,
                                           is_express(F.col("service_type"))))
        .otherwise(heuristic_hours(F.col("distance"), F.col("package_weight"), F.col("service_type")))
        .alias("predicted_hours"),
        F.when(has_model, F.lit("model")).otherwise(F.lit("heuristic")).alias("source"), *more)
