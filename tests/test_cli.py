"""The command line lists the jobs and runs one."""

import os
import tempfile

from pedalspark import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in listed}
    assert {"fct_bike_weather_hourly", "quality_report", "station_snapshot_load"} <= names
    assert all(len(line.split()) > 1 for line in listed)


def test_runs_a_job_to_parquet(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "hourly")
    assert cli.main(["run", "wet_hours", tiny_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["datum_hour", "rain_type", "is_wet"] and written.count() > 0
