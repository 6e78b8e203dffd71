"""The command-line runner and the job catalogue."""

import os

from kassa.__main__ import main
from kassa.jobs import catalogue


def test_list_and_run_a_job(spark, small, tmp_folder, capsys):
    assert main(["list"]) == 0
    assert "daily_sales_by_mall" in capsys.readouterr().out
    out = os.path.join(tmp_folder, "daily")
    assert main(["daily_sales_by_mall", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == catalogue()["daily_sales_by_mall"](spark, small).count()
