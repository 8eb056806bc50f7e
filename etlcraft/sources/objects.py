"""Files opened by tasks: their names come as rows and never gather on the driver."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileInfo, FileSystem, FileType
from pyspark.sql import DataFrame

from etlcraft.sinks import fs

_OBJECT = "source_file string, file_size long, file_modified long, body string"


def open_store(root: str) -> tuple[FileSystem, str]:
    """The file system that holds ``root`` (a path, or an address such as ``hdfs://`` or ``s3://``), and the path there."""
    store, path = FileSystem.from_uri(root[5:] if root.startswith("file:/") else root)
    return store, path.rstrip("/")


def modified_ms(info: FileInfo) -> int:
    """When a file last changed, in whole milliseconds as Spark's file metadata has it."""
    return info.mtime_ns // 1_000_000


def read_objects(names: DataFrame, root: str, column: str = "name") -> DataFrame:
    """The text of each file below ``root`` that ``column`` names: source_file, file_size, file_modified, body.

    Names without a file give no row; repeated names give one.  A file must
    fit in a task's memory.
    """
    uri = fs.qualify(names.sparkSession, root)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(uri)
        for batch in batches:
            for name in batch[column]:
                info = store.get_file_info(f"{base}/{name}")
                if info.type == FileType.File:
                    with store.open_input_stream(info.path) as stream:
                        body = stream.read().decode("utf-8", "replace")
                    yield pd.DataFrame({"source_file": [name], "file_size": [info.size], "file_modified": [modified_ms(info)], "body": [body]})

    spread = names.select(column).dropna().distinct()
    return spread.repartition(spread.sparkSession.sparkContext.defaultParallelism, column).mapInPandas(read, _OBJECT)
