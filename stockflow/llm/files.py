"""Binary files that tasks write to, and read from, the cluster's shared folder.

A task writes a file of its own name and reports it as a row of a manifest. Only files in
a committed manifest are ever read, so a lost or repeated task leaves nothing behind that
counts.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stockflow.session import stage


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """Address of a new file of the running task, and how to open it."""
    name = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(name)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return name, system, path


def committed(manifest: DataFrame, prefix: str) -> DataFrame:
    """Write all files of a manifest and return it, read back."""
    return stage(manifest, prefix)


def one_task_each(manifest: DataFrame) -> DataFrame:
    """The manifest dealt out so that its files are read side by side."""
    return manifest.repartition(max(1, manifest.count()))
