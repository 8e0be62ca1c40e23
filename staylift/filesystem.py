"""File system operations not covered by the DataFrame API, for any Hadoop-compatible path."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

PathLike = str | os.PathLike[str]


def join(directory: PathLike, *parts: str) -> str:
    """Join path components onto `directory`, which may be a URI."""
    return "/".join([os.fspath(directory).rstrip("/"), *parts])


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        fs, hadoop_path = _resolve_hadoop_path(spark, configured_dir)
        if not (current_dir or "").startswith(fs.makeQualified(hadoop_path).toString()):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylift-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def exists(spark: SparkSession, path: PathLike) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, directory: PathLike) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of `path` that changes when any file is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return files_df.selectExpr(
        f"concat_ws(' ', count(*), sum(length), {digest})"
    ).first()[0]


def write_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write to `path` atomically, failing if it already exists.

    `write_fn` writes to a hidden sibling staging path that is then renamed, so an interrupted
    write leaves only a `_pending-*` entry, which readers skip.
    """
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists; choose a new output folder.")
    staging_path = join(target.getParent().toString(), f"_pending-{uuid.uuid4().hex}")
    write_fn(staging_path)
    if fs.exists(target) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target
    ):
        raise OSError(f"Could not publish {path}; is another job writing there?")


def rename_file_extensions(
    spark: SparkSession, directory: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of Spark output files in a directory to match their actual format."""
    fs, _ = _resolve_hadoop_path(spark, directory)
    for name in children(spark, directory):
        if name.endswith(old_ext):
            names = (name, name.removesuffix(old_ext) + new_ext)
            if not fs.rename(
                *(_resolve_hadoop_path(spark, join(directory, n))[1] for n in names)
            ):
                raise OSError(f"Could not rename {name} in {directory}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically."""

    def write(staging_path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    write_atomically(spark, path, write)


def read_text(spark: SparkSession, path: PathLike) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: PathLike):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
