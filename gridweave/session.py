"""Session helpers: ship the package to Python workers and find the checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``gridweave`` importable by Python workers of this session (once per session).

    The package is zipped and added with ``addPyFile`` so Arrow steps work on
    executors that do not share the driver's working directory.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="gridweave-pkg-")
    path = os.path.join(out_dir, "gridweave.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("gridweave", os.path.relpath(full, root)))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the files one job run writes.

    It is named under ``spark.gridweave.output.dir`` if set, else beside the
    session's shared checkpoint folder, keeping that folder's scheme (HDFS,
    object store or a shared mount); Spark's writers create it. Each call
    gets its own folder, so runs never overwrite each other unless the
    caller names ``out_dir``. Only a local-mode session with neither setting
    falls back to a temporary folder on this machine.
    """
    base = spark.conf.get("spark.gridweave.output.dir", None)
    if not base:
        ckpt = checkpoint_dir(spark)
        if ckpt:
            base = f"{ckpt.rstrip('/')}/gridweave-output"
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.gridweave.output.dir or spark.checkpoint.dir to a folder all executors share")
        base = tempfile.mkdtemp(prefix="gridweave-output-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
