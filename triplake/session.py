"""Session helpers: input tables, the shared work folder and its files.

Jobs that write intermediate tables put them below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), in a fresh sub-folder per run, so
a lost executor or a rerun never sees another run's files.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    conf = spark.sparkContext.getConf()
    configured = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own disk is shared.
        local = tempfile.mkdtemp(prefix="triplake-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs that write intermediate tables need a shared folder"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/triplake/{name}-{uuid.uuid4().hex[:12]}"


def utc_session(spark: SparkSession) -> None:
    """Interpret zoned timestamps in UTC, as the stream jobs and reports expect."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block; the earlier ones come back after it."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def file_sizes(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, bytes) of every data file below ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        s = it.next()
        name = s.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append((s.getPath().toString(), int(s.getLen())))
    return out


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _file_system(spark, path)
    fs.create(p, True).close()


def drop_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder; call it only for one that the same run created."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)
