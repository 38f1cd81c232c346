"""The command line runs jobs, the rebuild and the refresh on the current session."""

import os

from hirelake.__main__ import main
from tests.conftest import data_root


def test_job_writes_result(spark, tmp_path):
    out = str(tmp_path / "top")
    assert main(["job", "top_titles", os.path.join(data_root(), "sf0.001"), "--out", out], spark) == 0
    assert spark.read.parquet(out).count() == 10


def test_unknown_job(spark):
    assert main(["job", "nothing_here", os.path.join(data_root(), "sf0.001")], spark) == 2


def test_rebuild_and_refresh(spark):
    base = os.path.join(data_root(), "sf0.001")
    assert main(["rebuild", base, "cli_test"], spark) == 0
    assert main(["refresh", "cli_test"], spark) == 0
    assert spark.table("cli_test.kpi_top_titles").columns == ["title", "industry", "cnt"]
