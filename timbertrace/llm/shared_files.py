"""Files of numpy arrays in the folder that a cluster shares, and memory maps of them."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The address of a fresh folder under spark.checkpoint.dir.

    The setting is read from the session. A local-mode session without it gets a folder of
    its own; on a cluster a missing setting is an error, as a machine's own folder is not seen
    by the others.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set options of the session for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_once(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, which cuts its lineage.

    The shuffles behind it are freed as soon as it is written, as nothing reads them again.
    """
    path, schema = new_folder(spark, purpose), frame.schema
    with settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        frame.write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    stored.written_to = path
    return stored


def discard(spark: SparkSession, *frames: DataFrame) -> None:
    """Remove the folders that write_once made for frames which nothing reads any more."""
    for frame in frames:
        path = spark._jvm.org.apache.hadoop.fs.Path(frame.written_to)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def save_array(folder: str, name: str, values: np.ndarray) -> str:
    """Write one array as raw bytes under a name of its own, so that a repeated task does no harm."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    system, inner = _open(path)
    system.create_dir(os.path.dirname(inner), recursive=True)
    with system.open_output_stream(inner) as out:
        out.write(np.ascontiguousarray(values).tobytes())
    return path


@lru_cache(maxsize=4096)
def map_array(path: str, dtype: str) -> np.ndarray:
    """Map an array that save_array wrote into memory.

    Where the shared folder is not part of the file system, the file is first copied to a
    temporary one, which is unlinked at once and so goes with the process.
    """
    system, inner = _open(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.asarray(np.memmap(inner, dtype=dtype, mode="r")) if os.path.getsize(inner) else np.zeros(0, dtype=dtype)
    with tempfile.TemporaryFile() as copy, system.open_input_stream(inner) as stream:
        while part := stream.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.asarray(np.memmap(copy, dtype=dtype, mode="r")) if copy.tell() else np.zeros(0, dtype=dtype)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else path
    return fs.FileSystem.from_uri(path)
