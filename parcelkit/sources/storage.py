"""Where intermediate tables live, and how a job stores one and reads it back.

Long plans (the extract feeds prepare, prepare feeds split, split feeds every
model) are cut by writing a Parquet table into the shared folder the cluster
names in ``spark.checkpoint.dir``. A written table survives executor loss and
lets later jobs scan columns instead of recomputing joins and shuffles.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_stored: dict[tuple, str] = {}
_own_paths: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The folder for stored tables: ``spark.checkpoint.dir`` of the session.

    On a cluster the setting must name shared storage; the library never picks
    a machine-local folder there. Only a local-mode session without the setting
    gets a fresh temporary folder of its own, which is then registered as the
    session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
        )
    with _lock:
        current = sc.getCheckpointDir()
        if not current:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelkit-"))
            current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_table_path(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no other run uses."""
    path = f"{shared_dir(spark)}/parcelkit/{label}-{uuid.uuid4().hex[:12]}"
    with _lock:
        _own_paths.add(path)
    return path


def delete_table(spark: SparkSession, path: str) -> None:
    """Deletes an intermediate table of this run that no later step reads.

    Only paths that :func:`new_table_path` made up in this process are accepted.
    """
    with _lock:
        if path not in _own_paths:
            raise ValueError(f"{path} is not an intermediate table of this run")
        _own_paths.discard(path)
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at a fresh ``path`` and returns the stored table.

    The shuffle files of the write are deleted with its end. Otherwise those of all
    steps of a job stay on the executors' disks until the driver collects its garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(DELETE_SHUFFLES, None)
    conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        conf.unset(DELETE_SHUFFLES) if before is None else conf.set(DELETE_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def input_fingerprint(spark: SparkSession, paths: Iterable[str]) -> tuple:
    """Identity of input tables: every file's path, size and modification time.

    The listing comes from the file system that Spark itself reads, so it holds
    for local paths, ``file:`` URIs and object stores alike; a path that can't
    be listed is an error, never an identity.
    """
    out = []
    for path in paths:
        fs, hpath = _file_system(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            f = files.next()
            out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def stored_table(
    spark: SparkSession,
    label: str,
    key: tuple,
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Reads a table stored earlier in this application for the same ``key``,
    or builds, stores and registers it.

    The key must identify the inputs (see :func:`input_fingerprint`) and every
    parameter of the build, so a changed input or setting never hits a stale
    table. A hit also requires the ``_SUCCESS`` marker of a finished write.
    """
    full_key = (spark.sparkContext.applicationId, label, key)
    with _lock:
        path = _stored.get(full_key)
    if path is not None and _has_success(spark, path):
        return spark.read.parquet(path)
    path = new_table_path(spark, label)
    df = write_and_read(build(), path)
    with _lock:
        _stored[full_key] = path
    return df


def _has_success(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path + "/_SUCCESS")
    return bool(fs.exists(hpath))
