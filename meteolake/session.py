"""Session helpers: the UTC time zone and the shared work folder.

All times in the lake are UTC. Jobs pin the session zone so that date and hour
derivations never depend on where the driver runs.

Jobs that must cut lineage or stage output write under the folder named by
``spark.checkpoint.dir``: on a cluster that is a shared, durable location that every
executor can reach. Only when it is unset (local runs and tests) do we make one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session.

    Of repeated keys in a JSON object the last one counts, as in most JSON parsers.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; made only when unset, and only in local mode.

    On a cluster a folder made here would exist on one machine only.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.sparkContext.master
        if not is_local(master):
            raise ValueError(f"spark.checkpoint.dir must name a shared folder on master {master}")
        root = tempfile.mkdtemp(prefix="meteolake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    else:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root


def is_local(master: str) -> bool:
    """True when driver and tasks run in one process (``local``, ``local[8]``)."""
    return master == "local" or master.startswith("local[")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return join_path(root, "meteolake-work", f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)
