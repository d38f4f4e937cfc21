"""Where jobs keep the tables, checkpoints and quarantine output they write.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``. Only when that setting is
unset and Spark runs in local mode (tests, a laptop) does the library create a private folder and set
it; on a cluster an unset setting is an error, because a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, setting a private one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running skyledger jobs")
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="skyledger-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
