"""The job registry and the command line."""

import inspect

from volumecast.__main__ import main
from volumecast.plans import  quality


def test_list_command(capsys):
    main(["list"])
    out = capsys.readouterr().out.split()
    assert "next_30_day_totals" in out and "queue_backlog" in out


def test_run_writes_a_new_folder_only(spark, data_root, scratch):
    out = scratch + "/volume"
    main(["run", "queue_volume", f"{data_root}/sf0.001", "--output", out])
    rows = spark.read.parquet(out).collect()
    assert sorted(r.series for r in rows) == ["Customer Service Queue 1", "Customer Service Queue 2", "Other"]
    try:
        main(["run", "queue_volume", f"{data_root}/sf0.001", "--output", out])
        raise AssertionError("an existing output folder must not be replaced")
    except Exception as e:
        assert "already exists" in str(e) or "PATH_ALREADY_EXISTS" in str(e)
