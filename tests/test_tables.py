"""What stored results leave on disk."""

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys, time
from pathlib import Path
from pyspark.sql import SparkSession
from quarry.sources.tables import checkpointed

folder = Path(sys.argv[1])
spark = (
    SparkSession.builder.master("local[2]")
    .config("spark.ui.enabled", "false")
    .config("spark.checkpoint.dir", str(folder / "shared"))
    .getOrCreate()
)
counts = checkpointed(spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count())
left = lambda: list(folder.rglob("shuffle_*.data"))
until = time.time() + 10
while left() and time.time() < until:
    time.sleep(0.1)
print("left", len(left()), "rows", counts.count())
spark.stop()
"""


def test_shuffle_files_go_when_their_result_is_stored(workdir):
    root = str(Path(__file__).parents[1])
    env = os.environ | {"SPARK_LOCAL_DIRS": f"{workdir}/local", "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", JOB, workdir], env=env, capture_output=True, text=True, timeout=120)
    assert "left 0 rows 10" in done.stdout, done.stdout + done.stderr
