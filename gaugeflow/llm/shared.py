"""Tables and files that one run keeps in the folder shared by the whole cluster.

Stages that must not be computed twice are written as Parquet below ``spark.checkpoint.dir`` and
read back, so a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

_SENT_TO: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per application."""
    app = spark.sparkContext.applicationId
    if app in _SENT_TO:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="gaugeflow-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    _SENT_TO.add(app)


def run_folder(spark: SparkSession, what: str) -> str:
    """A new folder name for one run under ``spark.checkpoint.dir``.

    Where the setting is absent, a temporary folder serves a local session; on a cluster a
    machine-local folder would be invisible to the other machines, so that is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        base = tempfile.mkdtemp(prefix="gaugeflow-")
    return f"{base.rstrip('/')}/{what}-{uuid.uuid4().hex}"


def written(df: DataFrame, what: str) -> DataFrame:
    """The same rows, read back from a table written in the shared folder."""
    path = run_folder(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" in uri or uri.startswith("file:"):
        return pafs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/")
                                        and not uri.startswith("file://") else uri)
    return pafs.LocalFileSystem(), uri
