"""File system operations that the DataFrame API does not provide. None of them deletes or overwrites files."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    """Return the ``FileStatus`` of each entry directly under ``folder`` matching a glob ``pattern``, sorted by name."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(glob_path) or ()


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of entries directly under ``folder`` that match a glob ``pattern``."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry directly under ``folder`` matches a glob ``pattern``."""
    return len(_glob_status(spark, folder, pattern)) > 0


def read_manifest(spark: SparkSession, folder: str, version: int | None = None) -> dict:
    """Read the JSON manifest for ``version`` (default: latest) from ``folder``; return a version 0 stub if missing."""
    statuses = _glob_status(
        spark, folder, "*.json" if version is None else f"{version:012d}.json"
    )
    if not statuses:
        return {"version": 0}
    file_system, _ = _resolve_hadoop_path(spark, folder)
    stream = file_system.open(statuses[len(statuses) - 1].getPath())
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def add_manifest(spark: SparkSession, folder: str, manifest: dict) -> None:
    """Atomically write a manifest under its ``version``, failing if that version already exists."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/{uuid.uuid4().hex}.draft"
    )
    _, final_path = _resolve_hadoop_path(
        spark, f"{folder}/{manifest['version']:012d}.json"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(manifest, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(final_path) or not file_system.rename(temp_path, final_path):
        raise RuntimeError(
            f"Another writer has already stored version {manifest['version']} in {folder}"
        )
