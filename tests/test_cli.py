"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import os

from tablekit.__main__ import available_jobs, main


def test_every_analysis_is_a_job():
    jobs = available_jobs()
    for name in ("flight_answers", "shift_coworkers", "course_enrolment", "brand_counts", "value_counts", "row_at"):
        assert name in jobs and jobs[name][1]


def test_run_writes_the_result(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "answers")
    main(["run", "flight_answers", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 1


def test_list_prints_jobs(capsys):
    main(["list"])
    assert "cancellations_by_airline" in capsys.readouterr().out
