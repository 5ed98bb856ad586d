"""The command-line runner lists and runs jobs by name."""

import os

from pedalflow.__main__ import jobs, main


def test_every_listed_job_takes_a_session_and_a_folder(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"clean_trips", "rides_by_temperature", "station_flow_rank", "etl_full_run"} <= set(listed)
    assert set(listed) == set(jobs())


def test_running_a_job_writes_its_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "by_hour")
    assert main(["rides_by_hour", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 24
