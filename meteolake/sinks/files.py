"""Write whole documents to exact file paths from the executors.

Bronze keeps one file per grid hour at a fixed path, which Spark's partitioned writers
cannot name. Here each task writes its rows' documents through a PyArrow file system
(local, HDFS or S3 alike) into a hidden folder; once all are written, they are moved onto the
final paths. So a reader never sees a truncated file, an existing file is replaced whole, and
an I/O error fails the job before it replaces anything.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.session import checkpoint_root

WRITE_REPORT_SCHEMA = "request_id bigint, path string, records bigint"


def qualified(root: str, default_fs: str) -> str:
    """A root with the scheme that PyArrow knows; a bare path lies on the default file system."""
    if "://" not in root and not root.startswith("file:"):
        if default_fs.startswith("file:"):
            return root
        root = default_fs.rstrip("/") + "/" + root.lstrip("/")
    scheme, colon, rest = root.partition("://")
    return "s3://" + rest if colon and scheme in ("s3a", "s3n") else root


def _filesystem(root: str):
    from pyarrow import fs as pafs
    if "://" in root and not root.startswith("file://"):
        return pafs.FileSystem.from_uri(root)
    if root.startswith("file://"):
        root = root[len("file://"):]
    elif root.startswith("file:"):
        root = root[len("file:"):]
    return pafs.LocalFileSystem(), root


def _stager(root: str, folder: str):
    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(root)
        fs.create_dir(f"{base.rstrip('/')}/{folder}", recursive=True)
        for pdf in batches:
            names = []
            for path, document in zip(pdf["path"], pdf["document"]):
                name = None if document is None else f"{folder}/{uuid.uuid4().hex}"
                if name:
                    packed = "gzip" if path and path.endswith(".gz") else None
                    with fs.open_output_stream(f"{base.rstrip('/')}/{name}", compression=packed) as out:
                        out.write(document.encode("utf-8"))
                names.append(name)
            yield pdf[["request_id", "path", "records"]].assign(staged=names)
    return write_partition


def _publisher(root: str):
    def move_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs
        fs, base = _filesystem(root)
        base = base.rstrip("/")
        for pdf in batches:
            for path, staged in zip(pdf["path"], pdf["staged"]):
                # A repeated task may find its files moved already.
                if fs.get_file_info(f"{base}/{staged}").type != pafs.FileType.NotFound:
                    fs.create_dir(f"{base}/{path}".rsplit("/", 1)[0], recursive=True)
                    fs.move(f"{base}/{staged}", f"{base}/{path}")
            yield pdf[["path"]]
    return move_partition


# The task-side writer is shipped by value, so executors need not have this package
# installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_documents(documents: DataFrame, root: str, order_by: list[str]) -> DataFrame:
    """Write each row's ``document`` to ``root/path``; return ``(request_id, path, records)``.

    Documents whose path ends in ``.gz`` are compressed. Of several rows with one path the last in ``order_by`` order is written. All documents first
    go into a hidden folder of this call. Only when every task has written its own are they moved
    into place, so a job that fails while writing leaves every old file as it was. Moving is one
    rename a file; if that is interrupted, running the job again completes it.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    root = qualified(root, spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///"))
    folder = f".staging-{uuid.uuid4().hex}"
    by_path = Window.partitionBy("path").orderBy(*[F.col(c).desc() for c in order_by or ["request_id"]])
    last = (documents.withColumn("_place", F.row_number().over(by_path))
            .select("request_id", "path", "records", F.when(F.col("_place") == 1, F.col("document")).alias("document")))
    try:
        staged = last.mapInPandas(_stager(root, folder), WRITE_REPORT_SCHEMA + ", staged string").checkpoint(eager=True)
        (staged.where("staged is not null").mapInPandas(_publisher(root), "path string")
         .write.format("noop").mode("overwrite").save())
    finally:
        fs, base = _filesystem(root)
        made = f"{base.rstrip('/')}/{folder}"
        if fs.get_file_info(made).type != FileType.NotFound:
            fs.delete_dir(made)
    return staged.drop("staged")
