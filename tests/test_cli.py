"""The command line: a single job and the full load, run in-process."""

from __future__ import annotations

import os
import tempfile

from helpers import data_dir
from portolan.__main__ import main


def test_run_one_job(spark, capsys):
    assert main(["run", "climate.arrivals_by_climate", data_dir("sf0.001")]) == 0
    assert "temperate" in capsys.readouterr().out


def test_load_and_write(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="portolan-cli-"), "star")
    assert main(["load", data_dir("sf0.001"), out]) == 0
    assert os.path.isdir(os.path.join(out, "immigration_fact.parquet"))
    target = os.path.join(out, "by_state")
    assert main(["run", "places.arrivals_by_state", data_dir("sf0.001"), "--write", target]) == 0
    assert spark.read.parquet(target).count() > 0
