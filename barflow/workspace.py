"""Shared scratch space for intermediate tables.

A table read by several downstream steps is materialized once under ``spark.checkpoint.dir``. Unlike a cache, it
survives executor loss, and unlike a row-based checkpoint, it is columnar, so each reader scans only what it needs.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_managed_folders: set[str] = set()
_run_folders: dict[str, str] = {}
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def reserve_folder(parent: str, name: str) -> str:
    """Reserve a unique path under ``parent``. The library only ever deletes paths reserved this way."""
    folder = f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _managed_folders.add(folder)
    return folder


def remove_managed_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` if this process reserved it with :func:`reserve_folder`; otherwise do nothing."""
    if folder in _managed_folders:
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)
        _managed_folders.discard(folder)


def reserve_scratch_folder(spark: SparkSession, name: str) -> str:
    """Reserve a new folder in the session's shared checkpoint directory."""
    folder = reserve_folder(_scratch_root(spark), name)
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders reserved inside the block. DataFrames backed by them become invalid."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            remove_managed_folder(spark, folder)


def releases_scratch[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate a job to run inside a :func:`scratch_scope`.

    The job must take a DataFrame or SparkSession as its first argument and write out all its results.
    """

    @functools.wraps(job)
    def wrapper(source: DataFrame | SparkSession, *args, **kwargs) -> R:
        with scratch_scope(
            source.sparkSession if isinstance(source, DataFrame) else source
        ):
            return job(source, *args, **kwargs)

    return wrapper


def stage(
    df: DataFrame, name: str = "stage", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` in scratch space and return a DataFrame that reads it back."""
    return save_parquet(df, reserve_scratch_folder(df.sparkSession, name), partition_by)


def save_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet, and return a DataFrame that reads it back."""
    parquet_writer(df).save(folder, partitionBy=list(partition_by) or None, **options)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for double columns.

    Doubles rarely repeat, and attempting to dictionary-encode them dominates the cost of the write.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.write.format("parquet").options(**encoding_options)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder`` on any Hadoop file system, or ``[]`` if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def move_into(spark: SparkSession, location: str, folder: str) -> None:
    fs, source_path = _get_fs_and_path(spark, location)
    _, target_path = _get_fs_and_path(spark, f"{folder}/{source_path.getName()}")
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {location} into {folder}")


def folder_bytes(spark: SparkSession, folder: str) -> int:
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _scratch_root(spark: SparkSession) -> str:
    """Return this run's subfolder of the shared directory. It is deleted when the application exits."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    if shared_dir not in _run_folders:
        folder = reserve_folder(shared_dir, "barflow")
        fs, path = _get_fs_and_path(spark, folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _run_folders[shared_dir] = folder
    return _run_folders[shared_dir]
