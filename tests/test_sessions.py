"""Stored tables survive a new session whose catalog has forgotten them."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {root!r})
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "2")
             .config("spark.sql.warehouse.dir", {warehouse!r})
             .config("spark.checkpoint.dir", {checkpoints!r}).getOrCreate())
    from encore.plans import engagement, models, storage
    from encore.sources.landing import land_listen_drops
    folder = {folder!r}
    storage.write_partitioned_listens(spark, folder).count()
    models.build_models(spark, folder).count()
    engagement.daily_kpis(spark, folder).count()
    # made-up delivered lines: the first session lands two files, the second only one
    lines = [("a.csv", 1, "1,2,3,2024-01-01,5,Radio,30,True,False,False"),
             ("b.csv", 1, "4,5,6,2024-01-02,7,Search,40,False,False,True")]
    drops = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    if {first}:
        land_listen_drops(spark, drops, "session_test")
    else:
        land_listen_drops(spark, drops.where("file_name = 'a.csv'"), "session_test")
    print("landed", spark.table("session_test.delivered_lines").count())
    """
)


def _run(first: bool, warehouse: str, checkpoints: str, folder: str) -> str:
    code = SCRIPT.format(root=ROOT, warehouse=warehouse, checkpoints=checkpoints, folder=folder, first=first)
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout


def test_second_session_replaces_and_keeps_partitions(small_dir):
    scratch = tempfile.mkdtemp(prefix="sessions-")
    warehouse, checkpoints = os.path.join(scratch, "wh"), os.path.join(scratch, "ck")
    assert "landed 2" in _run(True, warehouse, checkpoints, small_dir)
    # the new session adopts the stored tables: re-landing file a keeps file b
    assert "landed 2" in _run(False, warehouse, checkpoints, small_dir)
