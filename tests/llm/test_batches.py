"""Saved results: what a job leaves on the disk and in the session."""

import os
import tempfile
import time
from pathlib import Path

from linetally.llm.batches import SAVING, written


def shuffle_files(spark):
    roots = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return {x for root in roots.split(",") for x in Path(root).glob("**/blockmgr-*/*/shuffle_*.data")}


def test_shuffle_files_are_gone_once_the_result_is_saved(spark):
    before = shuffle_files(spark)
    saved = written(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.time() + 10
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert all(spark.conf.get(key, None) is None for key in SAVING)
    assert saved.count() == 1000
