"""Session settings and the shared work folder.

Streaming checkpoints and materialised intermediate tables go under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach.  A folder is only created here when that setting is missing and
Spark runs in local mode (tests, a laptop); on a cluster the setting is
required, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Settings the jobs are designed for: adaptive execution re-plans joins and
# coalesces partitions from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (per-term, per-document and per-session counts) can
    # outgrow executor memory; RocksDB keeps it on local disk with
    # incremental checkpoints to the shared checkpoint folder.
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "wordloom", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, from the session's ``spark.checkpoint.dir``.

    The folder is also registered with the SparkContext when it is not yet,
    so ``DataFrame.checkpoint`` can use it.  When the setting is missing and
    Spark runs locally, a fresh temporary folder is made and registered; on
    a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="wordloom-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, as stateful processors need, whatever the session has set."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, RECOMMENDED_CONF[STATE_PROVIDER])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/wordloom/{name}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``wordloom`` importable in Python workers in local mode.

    Jobs that run Python code on executors (grouped pandas state) need the
    package there.  On a cluster it must be installed on the executors or
    passed with ``spark-submit --py-files``; in local mode, where workers
    may not share the driver's import path, the package is zipped and added
    with ``addPyFile`` once per application.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_wordloom_shipped", False) or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="wordloom-pyfiles-"), "wordloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._wordloom_shipped = True
