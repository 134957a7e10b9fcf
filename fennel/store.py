"""Materialised intermediate tables.

Jobs that depend on the same upstream result (the rating fact, the hold-out split, a
fitted model) write it once as Parquet and read it back, so later stages start from a
short lineage and a lost executor only recomputes from the written table. Tables live
under the folder named by ``spark.checkpoint.dir`` (a shared folder on a cluster), in a
sub-folder unique to this process, so a run never overwrites or deletes anything it did
not create itself.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.RLock()
_RUN_ID = uuid.uuid4().hex[:12]
_TABLES: dict[tuple[str, str], str] = {}
_OBJECTS: dict[tuple[str, str], object] = {}
_LOCAL_ROOT: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from the session's settings.

    A cluster session must name a shared folder in ``spark.checkpoint.dir``. Only a
    ``local`` session that names none gets a private scratch folder of its own, which is
    shared by every job of the process.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "fennel needs a shared folder for intermediate tables: set "
                "spark.checkpoint.dir (or SparkContext.setCheckpointDir) on the session")
        global _LOCAL_ROOT
        with _LOCK:
            if _LOCAL_ROOT is None:
                _LOCAL_ROOT = tempfile.mkdtemp(prefix="fennel-local-")
            root = _LOCAL_ROOT
    return root.rstrip("/")


def run_folder(spark: SparkSession) -> str:
    """This process's own folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/fennel-{_RUN_ID}"


def _key_suffix(key: str) -> str:
    return hashlib.sha1(key.encode()).hexdigest()[:10]


def table_path(spark: SparkSession, name: str, key: str) -> str:
    return f"{run_folder(spark)}/{name}-{_key_suffix(key)}"


def state_path(spark: SparkSession, name: str, key: str) -> str:
    """Folder of state that outlives this process, the same for every run over the same input."""
    return f"{checkpoint_root(spark)}/fennel-state/{name}-{_key_suffix(key)}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{run_folder(spark)}/rdd-checkpoints")


def materialise(spark: SparkSession, name: str, key: str,
                build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
    """Write ``build()`` once per (name, key) in this process and return the written table.

    ``key`` identifies the inputs and parameters (e.g. source folder and seed); the same
    key in the same process returns the table already written. Tables are compressed with
    zstd, which takes a fifth less disk for ratings than Parquet's default, in no more time.
    """
    cache_key = (name, key)
    with _LOCK:
        path = _TABLES.get(cache_key)
    if path is None:
        # Each attempt has a folder of its own, so a failed write blocks no later one.
        path = f"{table_path(spark, name, key)}-{new_id()}"
        df = build()
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        with _LOCK:
            _TABLES[cache_key] = path
    return spark.read.parquet(path)


def remember(name: str, key: str, build: Callable[[], object]) -> object:
    """Build a small driver-side object (fitted model handle, parameter row) once per key."""
    cache_key = (name, key)
    with _LOCK:
        if cache_key in _OBJECTS:
            return _OBJECTS[cache_key]
    value = build()
    with _LOCK:
        _OBJECTS.setdefault(cache_key, value)
        return _OBJECTS[cache_key]


def source_key(*parts: object) -> str:
    """Identity of a job input: folder paths are normalised so equal folders share tables."""
    out = []
    for part in parts:
        if isinstance(part, str) and os.path.exists(part):
            out.append(os.path.realpath(part))
        else:
            out.append(repr(part))
    return "|".join(out)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def new_id() -> str:
    return uuid.uuid4().hex[:10]


def latest_version(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and path of the newest complete version ``v=<number>-<time written>`` in ``folder``.

    A version is complete once Spark has marked the write as successful; folders that a
    stopped job left half-written are passed over.
    """
    done = []
    for name in list_children(spark, folder):
        m = re.fullmatch(r"v=(\d+)-(\d+)", name)
        if m and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            done.append((int(m[1]), int(m[2]), f"{folder}/{name}"))
    return (max(done)[0], max(done)[2]) if done else None


def new_version(folder: str, number: int) -> str:
    """Path for one attempt to write version ``number``."""
    return f"{folder}/v={number}-{time.time_ns()}"
