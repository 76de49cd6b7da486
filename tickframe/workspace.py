"""Where jobs keep files they write: bar text files, CSV exports, stores, stream state.

Everything lives below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), or below ``spark.tickframe.output.dir`` when that is set.
A machine-local folder is only used when neither is set and Spark runs in local mode.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.tickframe.output.dir"
SHIP_CONF = "spark.tickframe.shipPackage"


def shared_root(spark: SparkSession) -> str:
    """The shared folder that job outputs and streaming checkpoints go under."""
    conf = spark.conf
    root = conf.get(OUTPUT_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.tickframe.output.dir) to a folder "
                "every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tickframe-")
        spark.conf.set(OUTPUT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/checkpoints")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """A checkpoint of a table in the shared folder, which is set up where none is."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs; reruns over the same inputs reuse it."""
    key = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/tickframe/{job}/{key}"


def local_path(path: str) -> str | None:
    """The POSIX path behind a ``file:`` URI or a bare path; None for other file systems."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (once per application).

    Python UDFs refer to their functions by module, so workers must import
    ``tickframe``. When it is not installed on the executors, the package's source is
    zipped on the driver and distributed with ``SparkContext.addPyFile``; executors get
    it from Spark's file server, never from the driver's folder. Set
    ``spark.tickframe.shipPackage`` to ``false`` where the package is installed on
    every executor.
    """
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    if spark.conf.get(SHIP_CONF, "true").lower() == "false":
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import tickframe

    package = os.path.dirname(os.path.abspath(tickframe.__file__))
    parent = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="tickframe-py-"), "tickframe.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
