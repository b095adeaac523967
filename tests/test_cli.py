"""The command-line runner finds every job and writes its result."""

import pandas as pd

from lintas.__main__ import jobs, main


def test_list_and_run(spark, sf001, tmp_path, capsys):
    names = jobs()
    assert {"shipment_status_fold", "auto_dispatch", "stream_scans", "dashboard_snapshot"} <= set(names)
    assert main(["--list"]) == 0
    assert "kpi_totals" in capsys.readouterr().out
    out = tmp_path / "kpi"
    assert main(["kpi_totals", sf001, str(out)]) == 0
    assert len(pd.read_parquet(out)) == 1
