"""Plan checks: built-in expressions only, no cartesian products, pruned scans."""

import pytest

from lintas.plans import operations_jobs, warehouse_jobs

JOBS = [
    (warehouse_jobs, "shipment_status_fold"), (warehouse_jobs, "kpi_totals"), (warehouse_jobs, "dashboard_snapshot"),
    (warehouse_jobs, "report_hub_throughput"), (warehouse_jobs, "report_scorecard"), (operations_jobs, "dead_letters"),
    (operations_jobs, "quote_tariffs"), (operations_jobs, "auto_dispatch"), (operations_jobs, "list_orders"),
    (operations_jobs, "notification_log"), (operations_jobs, "tracking_histories"),
]


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_rows_or_cartesian(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(warehouse_jobs.kpi_totals(spark, sf001))
    scans = [line for line in plan.split("\n") if "parcel_orders.parquet" in line]
    assert scans and all("sender_name" not in line and "recipient_address" not in line for line in scans)
