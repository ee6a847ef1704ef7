"""Folder operations on any file system available through the session's Hadoop configuration."""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrameWriter, SparkSession

# Codec for event-level Parquet tables. They are mostly random IDs, which Snappy cannot compress.
COMPACT_CODEC = "zstd"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the names in a folder that are visible to Spark readers; empty if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def count_numbered_paths(spark: SparkSession, prefix: str) -> int:
    """Count ``PREFIX0``, ``PREFIX1``, ... by binary search, avoiding a listing. Assumes no gaps."""

    def is_missing(index: int) -> bool:
        return not exists(spark, f"{prefix}{index}")

    upper_bound = next(2**power - 1 for power in count() if is_missing(2**power - 1))
    return bisect_left(
        range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents, unless they exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Like :func:`make_temporary_folder`, but delete the folder when the ``with`` block exits."""
    folder = make_temporary_folder(spark, parent, label)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def claim_output_path(spark: SparkSession, target: str) -> None:
    """Mark ``target`` as a job output. Raise if it already exists without a marker."""
    parent, name = qualify_path(spark, target).rsplit("/", 1)
    marker = f"{parent}/_outputs/{name}"
    if exists(spark, target) and not exists(spark, marker):
        raise FileExistsError(
            f"{target} is not the output of an earlier run, so it is not replaced"
        )
    make_folder(spark, marker)


@contextmanager
def replacing(spark: SparkSession, folder: str, names: Sequence[str]) -> Iterator[str]:
    """Yield a hidden staging folder and move its outputs into place if the block succeeds.

    A failed write leaves the previous outputs intact. The folder is marked as updating only during
    the final renames. Replaced outputs are kept under ``_replaced``.
    """
    for name in names:
        claim_output_path(spark, f"{folder}/{name}")
    run_id = uuid.uuid4().hex
    staging = f"{folder}/_unfinished-{run_id}"
    backup = f"{folder}/_replaced/{run_id}"
    make_folder(spark, staging)
    yield staging
    make_folder(spark, f"{folder}/_updating")
    for name in names:
        _swap(spark, f"{staging}/{name}", f"{folder}/{name}", f"{backup}/{name}")
    move(spark, staging, f"{backup}/_staging")
    move(spark, f"{folder}/_updating", f"{backup}/_updated")


def replace(
    spark: SparkSession,
    target: str,
    writer: DataFrameWriter,
    data_format: str = "parquet",
) -> None:
    """Write one job output to a staging folder, then swap it in for the previous version."""
    folder, name = qualify_path(spark, target).rsplit("/", 1)
    claim_output_path(spark, target)
    run_id = uuid.uuid4().hex
    writer.save(f"{folder}/_unfinished-{run_id}", data_format)
    _swap(
        spark,
        f"{folder}/_unfinished-{run_id}",
        target,
        f"{folder}/_replaced/{run_id}/{name}",
    )


def _swap(spark: SparkSession, new: str, target: str, retired: str) -> None:
    if exists(spark, target):
        move(spark, target, retired)
    if exists(spark, new):
        move(spark, new, target)


def is_updating(spark: SparkSession, folder: str) -> bool:
    """Return whether an update of the folder is in progress or was interrupted."""
    return exists(spark, f"{folder}/_updating")


def write_once(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Call ``write`` to create the folder ``target``, unless it exists. Return whether it ran.

    Output goes to a hidden staging folder that is renamed only once it is complete, so readers
    never see a partial write. Like Spark's streaming checkpoints, this requires a file system
    with atomic renames.
    """
    if exists(spark, target):
        return False
    staging = f"{target.rsplit('/', 1)[0]}/_unfinished-{uuid.uuid4().hex}"
    write(staging)
    move(spark, staging, target)
    return True
