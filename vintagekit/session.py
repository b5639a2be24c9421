"""Session settings and the shared working folder.

Jobs that write (the processing store, landing, exports) put their output under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Partition values such as batch IDs stay text.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # A task writes the files of up to so many partition values side by side; only beyond that it sorts its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC session zone, ANSI, AQE)."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    ship_package(spark)
    return spark


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Executor-side steps (archive unpacking, file writes) run library functions inside
    ``mapInPandas``; the package is zipped and added with ``addPyFile`` unless the
    workers can already import it.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    import vintagekit

    pkg_dir = os.path.dirname(os.path.abspath(vintagekit.__file__))
    # Spark sends this driver-side file to every executor.
    target = os.path.join(tempfile.mkdtemp(prefix="vintagekit-"), "vintagekit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _shipped.add(app)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if configured is None and current.isDefined():
        configured = current.get()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.removeprefix("file:")


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    path = os.path.join(shared_dir(spark), "vintagekit", kind, uuid.uuid4().hex)
    return path


def together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Runs independent Spark actions side by side and returns their results.

    All have ended when it returns or raises the error of the first that failed.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]
    return [action.result() for action in running]
