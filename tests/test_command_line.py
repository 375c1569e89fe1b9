"""The command-line runner."""

import os
import subprocess
import sys

import pytest

from linetally.__main__ import find_job
from linetally.plans import record_jobs


def test_jobs_are_found_by_name():
    assert find_job("record_keep_job") is record_jobs.record_keep_job
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("parsed_lines")


def test_runs_a_job(sf0001, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    out = os.path.join(scratch, "counts")
    cmd = [sys.executable, "-m", "linetally", "record_count_job", sf0001, "--out", out, "--param", 'keys=["status"]', "--show", "3"]
    done = subprocess.run(cmd, capture_output=True, text=True, env=env, timeout=600, cwd=scratch)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "status:" in done.stdout
    assert os.path.isdir(out)
