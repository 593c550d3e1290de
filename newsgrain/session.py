"""Session helpers: building a session and making the package importable on executors."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Bytes of one batch of rows on its way to a Python function; one larger row goes alone.
BATCH_BYTES = 4 << 20

_SHIPPED: set[str] = set()


def build_session(master: str | None = None, app_name: str = "newsgrain", shuffle_partitions: int | None = None,
                  **conf: str) -> SparkSession:
    """A session with adaptive execution on (runtime re-planning, skew-join splitting)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        defaults["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in {**defaults, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def bounded_batches(spark: SparkSession) -> Iterator[None]:
    """Run the enclosed actions with batches of BATCH_BYTES for Python functions.

    Spark holds every batch outside its heap, several times over while it grows, so large
    rows in its usual batches of 64 MB take more memory than an executor may have left.
    The session's own setting is restored afterwards.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Python functions that run on executors (pandas UDFs, stateful streaming
    functions) are pickled by reference to their module, so the workers need
    the package. In a local session this zips the package and adds it with
    addPyFile. On a cluster the package must already reach the executors
    (spark-submit --py-files newsgrain.zip, or installed in their environment),
    so nothing is written to a machine-local folder there.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="newsgrain-code-"), "newsgrain.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
