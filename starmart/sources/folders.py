"""Folder operations on any Hadoop-compatible file system, and scratch space in the cluster's shared folder."""

import atexit
import json
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import InvalidRequest

Materializer = Callable[[DataFrame], DataFrame]

COMPRESSION = "zstd"


class Folder:
    """Hadoop FileSystem wrapper for listing a folder and reading and writing small JSON documents in it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        if set(self.location) & set("*?[]{}\\"):
            raise InvalidRequest(
                f"Spark would read {self.location} as a pattern; choose a plainer name"
            )
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str) -> Any:
        return self._path_class(f"{self.location}/{name}")

    def paths(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in ascending order."""
        matching_paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or ()
        )
        return [
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in matching_paths
        ]

    def size(self, name: str) -> int:
        """Return the size of a file or folder in bytes."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def stamp(self, name: str) -> str:
        """Return a fingerprint of a file or folder, based on its modification time, file count and size."""
        status = self._files.getFileStatus(self._path(name))
        summary = self._files.getContentSummary(self._path(name))
        return f"{status.getModificationTime()}:{summary.getFileCount()}:{summary.getLength()}"

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: Any) -> None:
        """Write a JSON document atomically. Raises FileExistsError if the target already exists."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield the path of a uniquely named temporary subfolder, which is deleted on exit."""
        name = f"scratch-{uuid4().hex}"
        try:
            yield f"{self.location}/{name}"
        finally:
            self._files.delete(self._path(name), True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in `spark.checkpoint.dir`.

    A local session that names none gets a temporary folder, which lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="starmart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder for a job with no explicit output location."""
    return f"{get_shared_folder(spark)}/starmart-{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed once and survives executor loss."""
    spark = rows.sparkSession
    path = f"{folder}/{uuid4().hex}" if folder else generate_output_path(spark, "rows")
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` function that writes to a temporary folder, which is deleted on exit."""
    with Folder(spark, get_shared_folder(spark)).temporary_child() as folder:
        yield partial(materialize, folder=folder)
