"""The command-line entry point: reports and runs."""

import os
import tempfile

from strata_etl.__main__ import main
from tests.conftest import data_dir


def test_report_and_run(spark, capsys):
    folder = os.path.join(data_dir(), "sf0.001")
    assert main(["report", "latest_update", "--inputs", folder]) == 0
    assert "update_id" in capsys.readouterr().out
    assert main(["report", "no_such_job", "--inputs", folder]) == 2
    root = tempfile.mkdtemp(prefix="cli-")
    assert main(["run", "--inputs", folder, "--root", root, "--statuses", "F,O"]) == 0
    out = capsys.readouterr().out
    assert "generation 0" in out and "orders_count" in out
    assert os.path.isdir(os.path.join(root, "gen=0", "tables", "gold", "gold_status_o"))
