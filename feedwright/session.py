"""Session set-up and the shared folder that jobs write state to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a stand-alone job starts with. Adaptive execution re-plans joins
# and aggregations at run time: it coalesces small shuffle partitions, splits
# skewed ones (hot item codes, hot customer accounts) and turns a sort-merge
# join into a broadcast join only when the measured side is small.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "feedwright", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the job defaults plus ``conf``.

    An already active session is returned as it is: its owner configured it.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session may
    run without it; it then gets a fresh private folder, since a folder on one
    machine is useless to executors elsewhere.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for checkpoints and job tables")
    folder = tempfile.mkdtemp(prefix="feedwright-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Arrow-batched stages run functions of this package in Python workers.
    A local session may have found the package on a path its workers do not
    see, so a zip of it is added to the session's Python files once per
    application (``addPyFile`` serves it from the driver). On a cluster the
    package is deployed with the job instead (``spark-submit --py-files`` or
    an installed wheel), so nothing is staged on any one machine.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="feedwright-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "feedwright"), "zip",
                                  root_dir=os.path.dirname(pkg_dir),
                                  base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
