"""Task-level file I/O in a shared folder, for formats that Spark has no writer for.

Each task attempt writes to unique file names and returns them as rows. Spark commits those rows as a manifest.
Readers open only the files it lists, so orphaned files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from barflow.models.shards import ship_module_to_executors
from barflow.workspace import qualify_path, save_parquet

ship_module_to_executors(__name__)


def resolve_data_folder(spark: SparkSession, folder: str) -> str:
    """Return the data directory for the manifest in ``folder``, fully qualified so it resolves on every node."""
    return f"{qualify_path(spark, folder)}/files"


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write ``files`` and commit the manifest. Fails if ``folder`` already has one."""
    return save_parquet(files, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    name = uuid.uuid4().hex + suffix
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    return f"{folder}/{name}", fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(location: str) -> pa.NativeFile:
    """Open for random access. A file on a mounted file system is memory-mapped, so all workers share its pages."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[pafs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?s)(?:file:)?/+(.*)", location):
        return pafs.LocalFileSystem(use_mmap=True), f"/{local_match[1]}"
    return pafs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
